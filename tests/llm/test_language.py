from zlib import crc32

import numpy as np
from pyspark.sql.functions import avg, expr

from macroframe.llm.language import identify_language, train_language_model
from macroframe.llm.queries import language_report, read_documents
from macroframe.session import create_small_df
from tests.building import rows
from tests.llm.corpus import collect_column, documents, random_strings

SYLLABLES = {
    "aa": ["ka", "ki", "na ", "to"],
    "bb": ["sch", "ung ", "ka", "ü"],
    "cc": ["до", "ра ", "на", "to"],
}


def make_labelled_df(spark, examples):
    return create_small_df(
        spark,
        [(n, *row) for n, row in enumerate(examples)],
        "doc_id bigint, text string, lang string",
    )


def generate_examples(counts):
    return [
        (text, lang)
        for lang, count in counts.items()
        for text in random_strings(SYLLABLES[lang], count, 20)
    ]


def test_scores_match_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    def char_ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[start : start + n]
            for n in (1, 2, 3, 4)
            for start in range(len(padded) - n + 1)
        }

    def cosine_kernel(left_texts, right_texts):
        pairs = [
            [(char_ngrams(a), char_ngrams(b)) for b in right_texts] for a in left_texts
        ]
        return np.array(
            [[len(a & b) / (len(a) * len(b)) ** 0.5 for a, b in row] for row in pairs]
        )

    examples = generate_examples({"aa": 9, "bb": 7, "cc": 5})
    texts = [text for text, _ in examples]
    targets = [[lang == label for lang in SYLLABLES] for _, label in examples]
    query_texts = ["Kaki schung", "дора to", "x"]
    expected = cosine_kernel(query_texts, texts) @ np.linalg.solve(
        cosine_kernel(texts, texts) + 0.1 * np.eye(len(texts)), targets
    )
    model = train_language_model(make_labelled_df(spark, examples), ridge=0.1)
    np.testing.assert_allclose(model.scores(query_texts), expected, atol=1e-4)


def test_handles_class_imbalance_and_marks_texts_without_letters_undetermined(spark):
    examples = [
        *generate_examples({"aa": 600, "bb": 3, "cc": 1}),
        (None, "dd"),
        ("123", "dd"),
        ("words", None),
    ]
    model = train_language_model(
        make_labelled_df(spark, examples), rows_per_language=20, landmarks=12
    )
    texts = ["kakina toki", "SCHUNG Ü", "нара " * 200_000, None, "", "12 !? 😀"]
    result_df = identify_language(documents(spark, texts), model)
    assert model.languages == ("aa", "bb", "cc")
    assert collect_column(result_df, "lang_pred") == [
        "aa",
        "bb",
        "cc",
        "und",
        "und",
        "und",
    ]
    assert [0 < score <= 1 for score in collect_column(result_df, "score")] == [
        True
    ] * 3 + [False] * 3


def test_ties_break_alphabetically_and_empty_training_set_predicts_undetermined(spark):
    docs = documents(spark, ["same"])
    tied_model = train_language_model(
        make_labelled_df(spark, [("same", "zz"), ("same", "yy")])
    )
    assert collect_column(identify_language(docs, tied_model), "lang_pred") == ["yy"]
    assert collect_column(
        identify_language(docs, train_language_model(make_labelled_df(spark, []))),
        "lang_pred",
    ) == ["und"]


def test_held_out_accuracy(spark, sample):
    report_df = language_report(spark, sample).join(
        read_documents(spark, sample), "doc_id"
    )
    assert (
        report_df.filter("held_out").agg(avg(expr("int(lang_pred = lang)"))).first()[0]
        >= 0.98
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    examples = generate_examples({"aa": 40})
    held_out_mask = [crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(40)]
    relabelled = [
        (text, "hidden" if is_held_out else lang)
        for (text, lang), is_held_out in zip(examples, held_out_mask)
    ]
    make_labelled_df(spark, relabelled).write.parquet(f"{tmp_path}/documents.parquet")
    actual = rows(
        language_report(spark, str(tmp_path)), "doc_id", "held_out", "lang_pred"
    )
    assert actual == [
        (doc_id, is_held_out, "aa") for doc_id, is_held_out in enumerate(held_out_mask)
    ]
