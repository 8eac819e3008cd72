"""Find near-duplicates among texts that share an LSH bucket, without materializing every pair as a row.

1. Compare each node with the leader of one of its buckets. This merges a cluster of nearly identical texts of any
   size with one comparison per member. The join is salted to spread a hot leader's members across tasks.
2. Prune, at linear cost, buckets that are still oversized and span several components. Members with too many unique
   shingles to match any other are dropped, which empties buckets that share only boilerplate. The rest are compared
   within random chunks, which merges loosely connected clusters.
3. Search the remainder exhaustively in *tiles* (pairs of chunks), first by signature and then by text. Pairs within
   a component are skipped, and each tile returns only the edges that merge components.

The first two steps are optimizations that reduce the work of the third; they do not change the components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from macroframe.llm.bagminhash import Bag, build_shingle_bags, pairwise_similarities
from macroframe.llm.batches import counts_to_offsets, iter_batch_slices
from macroframe.llm.components import merge_components, flatten, replace_with_roots
from macroframe.llm.joins import salted_join
from macroframe.llm.words import GOLDEN_GAMMA
from macroframe.operators.keys import bloom_filter_rows
from macroframe.parallelism import never_broadcast, spread_by
from macroframe.sources.scratch import materialize

BUCKET_KEY = ["band", "bucket"]
_TILE_KEY = [*BUCKET_KEY, "low_lot", "high_lot"]


@dataclass(frozen=True)
class MatchConfig:
    """Similarity and partitioning settings for the near-duplicate search.

    With the defaults, the false negative rate is about four in a million for a pair exactly at the threshold, and
    below one in a hundred million at 0.85. A chunk (``lot`` in field and column names) holds about ``lot_texts``
    texts or ``lot_shingles`` shingles, whichever limit is reached first. A bucket is oversized if it has more than
    ``crowded_lots`` chunks. These three settings do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5
    lot_texts: int = 192
    lot_shingles: int = 500_000
    crowded_lots: int = 32

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots

    @property
    def least_agreement(self) -> float:
        """Minimum matching signature slots: five standard deviations below the expected count at the threshold."""
        return self.slots * self.threshold - 5 * math.sqrt(
            self.slots * self.threshold * (1 - self.threshold)
        )

    def bags(self, texts: pa.Array) -> list[Bag]:
        return [
            bag
            for part in iter_batch_slices(texts)
            for bag in build_shingle_bags(texts[part], self.shingle_words)
        ]

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        return np.frombuffer(
            b"".join(signatures.to_numpy(zero_copy_only=False)), "<u2"
        ).reshape(-1, self.slots)


class BucketSearch:
    """Near-duplicate search over ``sketches`` ``(node, size, signature)`` and ``texts`` ``(node, text)``."""

    def __init__(self, sketches: DataFrame, texts: DataFrame, matching: MatchConfig):
        self._sketches = sketches
        self._texts = never_broadcast(texts)
        self._matching = matching

    def classes(self, members: DataFrame) -> DataFrame:
        """Cluster ``(band, bucket, node, leader)`` rows into a flat ``(node, root)`` forest, one tree per component."""
        forest = flatten(self._follow_leaders(members))
        cost = math.inf
        for iteration in count():
            labeled = self._classed(members, forest)
            buckets = materialize(_plan_bucket_chunks(labeled, self._matching))
            oversized = buckets.filter(
                col("inner") + col("outer") > self._matching.crowded_lots
            )
            prev_cost = cost
            cost = oversized.agg(
                F.sum(col("outer") * (col("inner") + col("outer")))
            ).first()[0]
            if not cost or cost > prev_cost / 2:
                return merge_components(
                    forest,
                    self._links(_replicate_to_tiles(labeled.join(buckets, BUCKET_KEY))),
                )

            flagged = materialize(
                self._mark_hopeless(labeled.join(oversized, BUCKET_KEY))
            )
            members = members.join(
                flagged.filter("is_hopeless"), [*BUCKET_KEY, "node"], "left_anti"
            )
            forest = materialize(
                merge_components(
                    forest,
                    self._links(
                        _assign_to_single_tile(
                            flagged.filter("NOT is_hopeless"), iteration
                        )
                    ),
                )
            )

    def _follow_leaders(self, members: DataFrame) -> DataFrame:
        """Return at most one verified edge per node, to the lowest-id highly similar leader, else the most similar."""
        matching = self._matching

        @arrow_udf("bigint")
        def count_matching_slots(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                (matching.unpack(left) == matching.unpack(right)).sum(axis=1)
            )

        @arrow_udf("boolean")
        def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
            pairs = (
                zip(matching.bags(left[part]), matching.bags(right[part]))
                for part in iter_batch_slices(left, right)
            )
            return pa.array(
                [
                    a.similarity(b) >= matching.threshold
                    for part in pairs
                    for a, b in part
                ],
                pa.bool_(),
            )

        def join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
            pairs = materialize(pairs)
            node_values = never_broadcast(
                bloom_filter_rows(values.toDF("node", "own"), pairs, "node")
            )
            return salted_join(pairs, values.toDF("leader", "theirs"), "leader").join(
                node_values, "node"
            )

        pairs = members.filter("node != leader").select("node", "leader").distinct()
        with_signatures = join_pair_values(pairs, self._sketches.drop("size"))
        scored = with_signatures.withColumn(
            "agreed", count_matching_slots.asNondeterministic()("own", "theirs")
        )
        slot_deficit = greatest(
            lit(0),
            math.ceil(matching.slots * (1 + matching.threshold) / 2) - col("agreed"),
        )
        candidates = scored.filter(col("agreed") >= matching.least_agreement)
        best_pairs = candidates.groupBy("node").agg(
            F.min(struct(slot_deficit, "leader"))["leader"].alias("leader")
        )
        verified = join_pair_values(best_pairs, self._texts).filter(
            is_near_duplicate.asNondeterministic()("own", "theirs")
        )
        return verified.select("node", col("leader").alias("root"))

    def _classed(self, members: DataFrame, forest: DataFrame) -> DataFrame:
        node_roots = replace_with_roots(
            self._sketches.select("node", "size", col("node").alias("root")),
            "root",
            forest,
        )
        return members.select(*BUCKET_KEY, "node").join(node_roots, "node")

    def _mark_hopeless(self, members: DataFrame) -> DataFrame:
        """Flag members whose similarity upper bound is below the threshold.

        A member can only overlap on shingles that occur in another text, and no text in its bucket is smaller than
        ``smallest``.
        """
        texts = spread_by(self._texts.join(members.select("node"), "node", "left_semi"))
        shingles = texts.mapInArrow(
            partial(_explode_shingles, self._matching),
            "node long, shingle long, weight long",
        )
        shingle_counts = shingles.groupBy("shingle").agg(
            F.count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min("weight").alias("weight"),
        )
        unique_weights = (
            shingle_counts.filter("holders = 1")
            .groupBy("node")
            .agg(F.sum("weight").alias("private"))
        )

        max_overlap = col("size") - coalesce("private", lit(0))
        max_similarity = max_overlap / (
            col("size") + greatest("smallest", max_overlap) - max_overlap
        )
        return members.join(unique_weights, "node", "left").withColumn(
            "is_hopeless", max_similarity < self._matching.threshold
        )

    def _links(self, tile_rows: DataFrame) -> DataFrame:
        """Return edges ``(a, b)`` between the roots of components that have near-duplicates in the same tile."""

        def group_by_tile(df: DataFrame) -> DataFrame:
            return (
                spread_by(df, *_TILE_KEY)
                .groupBy(_TILE_KEY)
                .agg(collect_list(struct(df.columns)).alias("seats"))
            )

        tile_rows = tile_rows.select(*_TILE_KEY, "lot", "node", "root").join(
            never_broadcast(self._sketches), "node"
        )
        candidates = group_by_tile(tile_rows).mapInArrow(
            partial(_filter_candidates, self._matching), tile_rows.schema
        )
        with_texts = group_by_tile(candidates.join(self._texts, "node"))
        return with_texts.mapInArrow(
            partial(_verify_candidates, self._matching), "a long, b long"
        )


def _plan_bucket_chunks(members: DataFrame, matching: MatchConfig) -> DataFrame:
    """Count chunks per multi-component bucket: ``inner`` for its ``largest`` component, ``outer`` for the rest."""
    padded_size = greatest("size", lit(matching.lot_shingles // matching.lot_texts))
    components = members.groupBy(*BUCKET_KEY, "root").agg(
        F.sum(padded_size).alias("room"), F.min("size").alias("smallest")
    )
    buckets = components.groupBy(BUCKET_KEY).agg(
        F.max(struct("room", "root"))["root"].alias("largest"),
        ceil(F.max("room") / matching.lot_shingles).alias("inner"),
        ceil((F.sum("room") - F.max("room")) / matching.lot_shingles).alias("outer"),
        F.min("smallest").alias("smallest"),
    )
    return buckets.filter("outer > 0")


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile that includes its chunk. Inner chunks are never paired with each other."""
    inner = col("inner")
    outer = col("outer")
    in_largest = col("root") == col("largest")
    chunk = when(in_largest, outer + _hash_to_chunk(inner)).otherwise(
        _hash_to_chunk(outer)
    )
    paired_chunks = sequence(
        lit(0), when(in_largest, outer).otherwise(outer + inner) - 1
    )
    replicated = members.select(
        "*", chunk.alias("lot"), explode(paired_chunks).alias("partner")
    )
    return replicated.withColumns(
        {"low_lot": least("lot", "partner"), "high_lot": greatest("lot", "partner")}
    )


def _assign_to_single_tile(members: DataFrame, seed: int) -> DataFrame:
    """Hash-partition members into chunks regardless of component, with one tile per chunk."""
    chunk = _hash_to_chunk(col("inner") + col("outer"), seed)
    return members.withColumns(dict.fromkeys(["lot", "low_lot", "high_lot"], chunk))


def _hash_to_chunk(n_chunks: Column, seed: int = 0) -> Column:
    return pmod(xxhash64("node", "band", lit(seed)), n_chunks)


def _explode_shingles(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in (
        input_batch[part]
        for input_batch in batches
        for part in iter_batch_slices(input_batch["text"])
    ):
        bags = matching.bags(batch["text"])
        columns = {
            "node": np.repeat(
                batch["node"].to_numpy(), [len(bag.shingles) for bag in bags]
            ),
            "shingle": np.concatenate([bag.shingles for bag in bags]).view(np.int64),
            "weight": np.concatenate([bag.weights for bag in bags]),
        }
        yield pa.record_batch(columns)


def _filter_candidates(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep the tile rows that belong to a candidate pair; only these need to be joined to their text."""
    for batch in batches:
        tile_rows = batch["seats"].flatten()
        is_candidate = np.zeros(len(tile_rows), bool)
        for pairs in _find_candidate_pairs(batch["seats"], matching):
            is_candidate[pairs] = True
        yield pa.RecordBatch.from_struct_array(tile_rows.filter(is_candidate))


def _verify_candidates(
    matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tile_rows, pairs_by_tile = batch["seats"].flatten(), _find_candidate_pairs(
            batch["seats"], matching
        )
        edges = [
            edge
            for pairs in pairs_by_tile
            for edge in _find_merge_edges(tile_rows, pairs, matching)
        ]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
        )


def _find_candidate_pairs(
    tiles: pa.ListArray, matching: MatchConfig
) -> Iterator[np.ndarray]:
    """Yield, per tile, the index pairs of rows in different components that pass the size and signature filters.

    Tiles with no candidates are skipped. A pair that shares several buckets is emitted only for the first band.
    """
    tile_rows = tiles.flatten()
    signatures = matching.unpack(tile_rows.field("signature"))
    band_keys = np.zeros((len(tile_rows), matching.bands), np.uint64)
    for slot in range(matching.band_slots):
        band_keys *= GOLDEN_GAMMA
        band_keys += signatures[:, slot :: matching.band_slots]
    band, chunk, low_chunk, high_chunk, root, size = (
        tile_rows.field(name).to_numpy()
        for name in ("band", "lot", "low_lot", "high_lot", "root", "size")
    )
    for start, end in pairwise(
        counts_to_offsets(tiles.value_lengths().to_numpy()).tolist()
    ):
        left, right = (
            start + np.flatnonzero(chunk[start:end] == side[start])
            for side in (low_chunk, high_chunk)
        )
        compare_roots = (
            np.less if low_chunk[start] == high_chunk[start] else np.not_equal
        )
        size_ratio = np.minimum.outer(size[left], size[right]) / np.maximum.outer(
            size[left], size[right]
        )
        rows, columns = np.nonzero(
            compare_roots.outer(root[left], root[right])
            & (size_ratio >= matching.threshold)
        )
        pairs = np.column_stack([left[rows], right[columns]])
        prev_band_keys = band_keys[:, : band[start]]
        pairs = pairs[
            (prev_band_keys[pairs[:, 0]] != prev_band_keys[pairs[:, 1]]).all(axis=1)
        ]
        n_matching_slots = (signatures[pairs[:, 0]] == signatures[pairs[:, 1]]).sum(
            axis=1, dtype=np.uint16
        )
        if len(pairs := pairs[n_matching_slots >= matching.least_agreement]):
            yield pairs


def _find_merge_edges(
    tile_rows: pa.StructArray, pairs: np.ndarray, matching: MatchConfig
) -> Iterator[tuple[int, int]]:
    """Verify a tile's candidate pairs by text similarity and yield edges between components it has not yet merged."""
    row_indices, local_pairs = np.unique(pairs, return_inverse=True)
    local_pairs = local_pairs.reshape(-1, 2)
    roots = tile_rows.field("root").to_numpy()[row_indices]
    is_match = (
        pairwise_similarities(matching.bags(tile_rows.field("text").take(row_indices)))
        >= matching.threshold
    )
    for a, b in local_pairs[is_match[local_pairs[:, 0], local_pairs[:, 1]]].tolist():
        if roots[a] != roots[b]:
            yield roots[a], roots[b]
            roots[roots == roots[b]] = roots[a]
