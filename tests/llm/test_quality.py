import re
from collections import Counter

from macroframe.llm.quality import clean_lines
from macroframe.llm.queries import quality_report
from tests.building import rows, count_by
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    random_strings,
    random_sentence,
)


def measures(text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        repeated_word_count,
        len(words) < 10 or 100 * repeated_word_count > 20 * len(words),
    )


def test_quality_metrics_match_brute_force(spark, tables):
    fragments = [
        "a ",
        "b ",
        "A ",
        "é.",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\x1c",
        " ",
        "#",
        "😀",
        "c d e f g ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_strings(fragments, 400, 60),
        random_sentence(1, 150_000),
        "no " * 200_000,
    ]
    report_df = quality_report(spark, tables(documents=list(enumerate(texts))))
    assert rows(report_df, *report_df.columns[:7]) == [
        (n, *measures(text or "")) for n, text in enumerate(texts)
    ]
    assert report_df.filter("kept AND base_failed").isEmpty()


def test_each_rule_removes_matching_lines_and_preserves_others(spark):
    first = random_sentence(1, 12)
    second = f'  "{random_sentence(2, 90)}"\r'
    invalid_lines_by_rule = {
        "navigation": ["Home | World news | Sport", "» Read more"],
        "boilerplate": ["This site uses cookies.", "© 2020 Someone.", first],
        "symbols": ["win$$$ now###."],
        "shouting": ["BUY!! NOW!!"],
        "punctuation": ["a heading", "Yes. and then it trails off without an end"],
    }
    valid_lines = [
        first,
        "",
        second,
        "这是一个句子。",
        "这是另一个句子。然后",
        f"{random_sentence(3, 9)} more",
    ]
    text = "\n".join(
        [*valid_lines[:3], *sum(invalid_lines_by_rule.values(), []), *valid_lines[3:]]
    )
    (cleaned,) = clean_lines(documents(spark, [text])).collect()
    assert cleaned.clean_text == "\n".join(valid_lines)
    assert cleaned.removed_lines.asDict() == {
        rule: len(lines) for rule, lines in invalid_lines_by_rule.items()
    }
    assert cleaned.kept


def test_document_at_loss_threshold_is_kept(spark):
    valid_line = "a b c d e f g h i j k."
    cleaned_df = clean_lines(
        documents(spark, [f"{valid_line}\n{'x' * 8}", f"{valid_line}\n{'x' * 9}", None])
    )
    assert collect_column(cleaned_df, "kept") == [True, False, False]
    assert collect_column(cleaned_df, "lost_share") == [8 / 20, 9 / 21, 0]
    assert collect_column(cleaned_df, "clean_text") == [valid_line, valid_line, ""]


def test_quality_filter_agrees_with_labels(spark, sample):
    labeled_df = quality_report(spark, sample).join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    good_counts, bad_counts = (
        count_by(labeled_df.filter(predicate), "kept")
        for predicate in ("quality = 1 AND NOT base_failed", "quality = 0")
    )
    assert (
        good_counts[True] >= 0.99 * good_counts.total()
        and bad_counts[False] >= 0.97 * bad_counts.total()
    )
