import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from macroframe.llm import bagminhash, joins
from macroframe.llm.bagminhash import (
    build_shingle_bags,
    compute_signatures,
    pairwise_similarities,
)
from macroframe.llm.components import merge_components
from macroframe.llm.near_duplicates import (
    MatchConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from macroframe.session import create_small_df
from tests.building import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    lowercase_words,
    random_strings,
    random_words,
)


def shingle_counts(text):
    words = lowercase_words(text)
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def similarity(a, b):
    return (a & b).total() / max((a | b).total(), 1)


def brute_force_clusters(texts):
    bags, labels = [shingle_counts(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and (
            (texts[a] or "") == (texts[b] or "") or similarity(bags[a], bags[b]) >= 0.8
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def generate_near_duplicates(seed, count, num_words, edit_counts):
    """Generate texts by replacing a few words of earlier ones, so many pairs fall near the similarity threshold."""
    rng = random.Random(seed)
    variants = [random_words(seed, num_words)]
    for n in range(count):
        variants.append(list(rng.choice(variants)))
        for position in rng.sample(range(num_words), rng.choice(edit_counts)):
            variants[-1][position] = f"edit{n}"
    return [" ".join(words) for words in variants]


@pytest.mark.parametrize(
    "left, right",
    [((1, 1, 0), (0, 1, 1)), ((3, 1, 7), (5, 1, 2)), ((900, 0, 33), (700, 4, 47))],
)
def test_signature_agreement_estimates_weighted_jaccard_similarity(left, right):
    def make_texts(weights):
        return pa.array(
            [
                " ".join(f"w{n}x{trial} " * w for n, w in enumerate(weights))
                for trial in range(200)
            ]
        )

    left_bags = build_shingle_bags(make_texts(left), 1)
    right_bags = build_shingle_bags(make_texts(right), 1)
    jaccard = sum(map(min, left, right)) / sum(map(max, left, right))
    agreement = (
        compute_signatures(left_bags, 128) == compute_signatures(right_bags, 128)
    ).mean(axis=1)
    assert left_bags[0].similarity(right_bags[0]) == jaccard
    assert agreement.mean() == pytest.approx(jaccard, abs=0.012)
    assert agreement.var() == pytest.approx(jaccard * (1 - jaccard) / 128, rel=0.35)


def test_signatures_are_independent_of_batching():
    bags = build_shingle_bags(
        pa.array(["", "one", " ".join(random_words(1, 900)), "la " * 5000]), 5
    )
    assert compute_signatures(bags, 64).tolist() == [
        compute_signatures([bag], 64)[0].tolist() for bag in bags
    ]


def test_pairwise_similarities_are_exact_with_small_matrix_blocks(monkeypatch):
    monkeypatch.setattr(bagminhash, "MATRIX_CELLS", 100)
    texts = random_strings(["a ", "b "], 12, 200)
    actual = pairwise_similarities(build_shingle_bags(pa.array(texts), 5))
    assert all(
        actual[a, b] == similarity(shingle_counts(texts[a]), shingle_counts(texts[b]))
        for a, b in combinations(range(12), 2)
    )


@pytest.mark.parametrize("lot_texts, broadcast_bytes", [(192, 1 << 20), (6, 0)])
def test_clusters_match_brute_force(spark, monkeypatch, lot_texts, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    boilerplate = [
        " ".join(random_words(7, 60) + random_words(100 + n, 5 + n % 12))
        for n in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_near_duplicates(1, 90, 80, (1, 2, 3)),
        *generate_near_duplicates(2, 60, 200, (0, 1)),
        *boilerplate,
        "A!",
        "!?",
    ]
    random.Random(0).shuffle(texts)
    result_df = near_duplicate_classes(
        documents(spark, texts),
        matching=MatchConfig(lot_texts=lot_texts, crowded_lots=3),
    )
    expected = brute_force_clusters(texts)
    assert (
        collect_column(result_df, "class_id") == expected
        and 30 < len(set(expected)) < 150
    )


def test_clustering_uses_shingle_counts_inclusive_threshold_and_full_text(spark):
    prefix = random_words(1, 60_000)
    words = random_words(2, 14)
    long_texts = [
        " ".join(prefix + suffix)
        for suffix in (
            random_words(3, 60_000),
            random_words(4, 60_000),
            random_words(3, 59_000),
        )
    ]
    texts = [
        "la " * 104,
        "la " * 84,
        "la " * 67,
        " ".join(words),
        " ".join(words[:12]),
        *long_texts,
    ]
    assert collect_column(
        near_duplicate_classes(documents(spark, texts)), "class_id"
    ) == [0, 0, 2, 3, 3, 5, 6, 5]


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text = " ".join(random_words(1, 50))
    input_rows = [
        (None, text),
        (7, text + " x"),
        (7, text + " x"),
        (7, text + " y"),
        (7, "other"),
        (None, "b"),
        (None, "b"),
    ]
    docs = create_small_df(
        spark,
        [(*row, "mine") for row in input_rows],
        "doc_id bigint, text string, address string",
    )
    deduplicated = rows(drop_near_duplicates(docs))
    assert [
        (doc_id, len(doc_text), address)
        for doc_id, doc_text, address in sorted(
            deduplicated, key=lambda row: len(row[1])
        )
    ] == [
        (None, 1, "mine"),
        (7, 5, "mine"),
        (7, len(text) + 2, "mine"),
    ]


def test_long_chain_merges_into_one_connected_component(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges_df = create_small_df(
        spark, [*zip(nodes, nodes[1:]), (501, 500)], "a bigint, b bigint"
    )
    components_df = merge_components(
        create_small_df(spark, [(600, 150)], "node bigint, root bigint"), edges_df
    )
    assert rows(components_df, "node", "root") == [
        *((node, 0) for node in range(1, 200)),
        (501, 500),
        (600, 0),
    ]
