"""Exact BM25 keyword search (Robertson and Zaragoza, 2009), without stop word removal.

Joining queries to postings on the token would be close to a cross join, because nearly all queries and
documents contain words like "the". Instead, corpus statistics are computed with aggregations and the
corpus is searched in shards, each returning only its top-k documents per query. Within a shard,
only documents that can still reach the top k are fully scored (MaxScore; Turtle and Flood, 1995).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    log,
    sort_array,
    struct,
)

from macroframe.functions.text import tokens
from macroframe.operators.ranking import top_k
from macroframe.operators.tiles import TileSide, search_tiles
from macroframe.parallelism import skew_join, spread
from macroframe.sources.scratch import materialize

K1 = 1.2
B = 0.75

# Scores are rounded to this many decimals for ranking. Ties go to the lower document id.
SCORE_DECIMALS = 6
TIE_MARGIN = 2 * 10.0**-SCORE_DECIMALS

SHARD_TOKENS = 1_000_000
BATCH_TERMS = 100_000
COMMON_TOKEN_FRACTION = 0.1


@dataclass(frozen=True)
class Corpus:
    """Tokenized, non-empty documents, materialized once for reuse across searches."""

    documents: DataFrame
    size: int
    mean_length: float

    @classmethod
    def of(cls, documents: DataFrame) -> "Corpus":
        """Build a corpus by tokenizing a DataFrame of ``doc_id`` and ``text``."""
        tokenized = spread(documents).select(
            "doc_id", tokens(col("text")).alias("tokens")
        )
        non_empty_docs = materialize(
            tokenized.withColumn("length", F.size("tokens"))
        ).filter(col("length") > 0)
        doc_count, mean_length = non_empty_docs.agg(count("*"), avg("length")).first()
        return cls(non_empty_docs, doc_count, mean_length or 1.0)

    def search(
        self,
        queries: DataFrame,
        k: int,
        shard_tokens: int = SHARD_TOKENS,
        batch_terms: int = BATCH_TERMS,
    ) -> DataFrame:
        """Return the top ``k`` hits (``hit_no``, ``doc_id``, ``score``) for each (``query_id``, ``text``) row.

        Only documents that share a token with the query are returned.
        """
        hits = search_tiles(
            TileSide(
                materialize(self._weigh(queries)),
                "query_id",
                batch_terms,
                F.size("terms"),
            ),
            TileSide(self.documents, "doc_id", shard_tokens, col("length")),
            scope=[],
            search=partial(_search_shard, mean_length=self.mean_length, k=k),
            schema="query_id bigint, doc_id bigint, score double, level double",
        )
        top_hits = top_k(
            hits, ["query_id"], [desc("level"), "doc_id"], k, rank="hit_no"
        )
        return top_hits.select("query_id", "hit_no", "doc_id", "score")

    def _weigh(self, queries: DataFrame) -> DataFrame:
        """Build each query's ``terms``: its distinct tokens that occur in the corpus, with their ``idf``."""
        query_tokens = queries.select(
            "query_id", explode(array_distinct(tokens(col("text")))).alias("token")
        )
        doc_freq = count("*")
        token_idfs = (
            self.documents.select(explode(array_distinct("tokens")).alias("token"))
            .groupBy("token")
            .agg(log(1 + (self.size - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf"))
        )
        terms = sort_array(collect_list(struct("token", "idf"))).alias("terms")
        return (
            skew_join(query_tokens, token_idfs, "token").groupBy("query_id").agg(terms)
        )


class Posting(NamedTuple):
    """A token's posting list in a shard: matching ``rows``, saturated term frequencies and their upper bound.

    Common tokens are stored densely for direct lookup: ``rows`` is None and ``weights`` has an entry for every row.
    """

    rows: np.ndarray | None
    weights: np.ndarray
    highest: float


def _build_postings(
    shard: pa.Table, vocabulary: pa.Array, mean_length: float
) -> Iterator[Posting]:
    doc_lengths = shard["length"].to_numpy()
    token_ids = (
        pc.index_in(pc.list_flatten(shard["tokens"]), vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    token_row_keys = token_ids.astype(np.int64) * len(shard) + np.repeat(
        np.arange(len(shard)), doc_lengths
    )
    token_row_keys, term_freq = np.unique(
        token_row_keys[token_ids >= 0], return_counts=True
    )
    token_ids, row_ids = np.divmod(token_row_keys, len(shard))
    tf_weights = (
        term_freq
        * (K1 + 1)
        / (term_freq + K1 * (1 - B + B * doc_lengths[row_ids] / mean_length))
    )
    offsets = np.searchsorted(token_ids, np.arange(1, len(vocabulary)))
    for rows, weights in zip(np.split(row_ids, offsets), np.split(tf_weights, offsets)):
        if len(rows) > COMMON_TOKEN_FRACTION * len(shard):
            yield Posting(None, np.bincount(rows, weights, len(shard)), weights.max())
        else:
            yield Posting(rows, weights, K1 + 1)


def _search_shard(
    batch: pa.Table, shard: pa.Table, mean_length: float, k: int
) -> pa.Table:
    shard = shard.sort_by("doc_id")
    terms = pc.list_flatten(batch["terms"]).combine_chunks()
    encoded = terms.field("token").dictionary_encode()
    postings = list(_build_postings(shard, encoded.dictionary, mean_length))
    weighted_terms = zip(
        encoded.indices.to_numpy().tolist(), terms.field("idf").to_numpy().tolist()
    )

    rows, scores = [], []
    for term_count in pc.list_value_length(batch["terms"]).to_pylist():
        query_terms = [
            (postings[token_id], idf)
            for token_id, idf in islice(weighted_terms, term_count)
        ]
        candidates, score = score_candidates(query_terms, len(shard), k)
        top_indices = _top_k_rows(score, k)
        rows.append(candidates[top_indices])
        scores.append(score[top_indices])

    score = np.concatenate(scores)
    return pa.table(
        {
            "query_id": np.repeat(
                batch["query_id"].to_numpy(), [len(top_rows) for top_rows in rows]
            ),
            "doc_id": shard["doc_id"].take(np.concatenate(rows)),
            "score": score,
            "level": score.round(SCORE_DECIMALS),
        }
    )


def score_candidates(
    terms: list[tuple[Posting, float]], doc_count: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted row indices and exact scores of the top-``k`` candidates for the (posting, idf) terms.

    Scoring only the rare terms gives a lower bound on the k-th best score. Rows that cannot reach it even with the
    maximum weight of every common term are pruned before the common terms are scored.
    """
    scores = np.zeros(doc_count)
    common_terms = [(posting, idf) for posting, idf in terms if posting.rows is None]
    for posting, idf in terms:
        if posting.rows is not None:
            scores[posting.rows] += idf * posting.weights
    threshold = np.partition(scores, -k)[-k] if k < doc_count else 0.0
    max_common_score = sum(idf * posting.highest for posting, idf in common_terms)
    rows = np.flatnonzero(scores >= threshold - max_common_score - TIE_MARGIN)
    return rows, sum(
        (idf * posting.weights[rows] for posting, idf in common_terms), scores[rows]
    )


def _top_k_rows(scores: np.ndarray, k: int) -> np.ndarray:
    rows = np.flatnonzero(scores)
    if len(rows) <= k:
        return rows
    rounded_scores = scores[rows].round(SCORE_DECIMALS)
    threshold = np.partition(rounded_scores, -k)[-k]
    return np.concatenate(
        [rows[rounded_scores > threshold], rows[rounded_scores == threshold]]
    )[:k]
