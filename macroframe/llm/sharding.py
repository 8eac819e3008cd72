"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam 2018).

Each shard owns many virtual nodes on a hash ring. A row starts at the first node clockwise of its key's hash and
advances until it finds a shard with capacity. All rows in an *arc* (the range between two adjacent nodes) share the
same probe sequence, so row counts are enough to allocate them. Spark counts and ranks the rows; the driver-side
allocation uses only the counts.
"""

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    explode,
    get,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from macroframe.functions.arrays import let
from macroframe.llm.expressions import nested_literal, temp_column_name
from macroframe.parallelism import task_count

LANES_PER_TASK = 4
_ALLOCATIONS_SCHEMA = "array<struct<arc:int,lane:int,first:bigint,count:bigint,shard:int,slot:bigint,hops:int>>"


class ShardAllocation(NamedTuple):
    """Maps ``count`` rows of a lane, from rank ``first``, to shard slots from ``slot``, skipping ``hops`` nodes."""

    arc: int
    lane: int
    first: int
    count: int
    shard: int
    slot: int
    hops: int


def build_hash_ring(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return the ``(position, shard)`` nodes in clockwise order. A shard's nodes are independent of other shards."""

    def hash_node(shard: int, node: int) -> int:
        return int.from_bytes(
            hashlib.blake2b(f"{shard}:{node}".encode(), digest_size=8).digest(),
            "big",
            signed=True,
        )

    return sorted(
        (hash_node(shard, node), shard)
        for shard in range(shards)
        for node in range(virtual_nodes)
    )


def compute_shard_capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Return each shard's row capacity. Without slack, capacities sum to ``rows``, so every shard is filled."""
    if slack:
        return [math.ceil((1 + slack) * rows / shards)] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def assign_shards(
    rows: DataFrame,
    shards: int = 16,
    key: str = "doc_id",
    row_id: str = "doc_id",
    virtual_nodes: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Add ``shard``, ``slot`` (contiguous from 0 in each shard) and ``hops`` (the number of full nodes skipped).

    No shard exceeds ``1 + slack`` times the mean row count, rounded up. Without slack, counts differ by at most one;
    with more slack, fewer rows are reassigned when rows or shards are added.

    Null is treated like any other key. Rows with the same key start at the same node and overflow in order of their
    ``row_id`` hash. That hash also salts skewed arcs into buckets (*lanes*) that are ranked in separate tasks.
    Duplicate rows each get a slot; the order among rows with the same key and id is unspecified.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    spark = rows.sparkSession
    positions, owners = zip(*build_hash_ring(shards, virtual_nodes))
    arc_col, lane_col, rank_col, alloc_col = (temp_column_name() for _ in range(4))

    bucketed_df = rows.withColumn(
        arc_col, _find_next_ring_point(xxhash64(key), positions)
    )
    arc_counts = dict(bucketed_df.groupBy(arc_col).count().collect())
    total_rows = sum(arc_counts.values())
    rows_per_lane = max(1.0, total_rows / (LANES_PER_TASK * task_count(spark)))
    lanes_per_arc = nested_literal(
        [math.ceil(arc_counts.get(i, 0) / rows_per_lane) for i in range(len(owners))],
        "array<int>",
    )
    row_hash = shiftrightunsigned(xxhash64(row_id, lit("turn")), 32)
    bucketed_df = bucketed_df.withColumn(
        lane_col, shiftright(row_hash * lanes_per_arc[col(arc_col)], 32).cast("int")
    )

    # The number of allocations is bounded by nodes + extra lanes + shards, regardless of the row count.
    allocations = _allocate_to_shards(
        sorted(bucketed_df.groupBy(arc_col, lane_col).count().collect()),
        owners,
        compute_shard_capacities(total_rows, shards, slack),
    )
    alloc_df = spark.range(0, 1, 1, 1).select(
        explode(
            nested_literal([a._asdict() for a in allocations], _ALLOCATIONS_SCHEMA)
        ).alias(alloc_col)
    )

    ranked_df = bucketed_df.withColumn(
        rank_col,
        row_number().over(
            Window.partitionBy(arc_col, lane_col).orderBy(row_hash, row_id, key)
        )
        - 1,
    )
    alloc = col(alloc_col)
    offset = col(rank_col) - alloc["first"]
    join_condition = (
        (col(arc_col) == alloc["arc"])
        & (col(lane_col) == alloc["lane"])
        & (offset >= 0)
        & (offset < alloc["count"])
    )
    result_cols = {
        "shard": alloc["shard"],
        "slot": alloc["slot"] + offset,
        "hops": alloc["hops"],
    }
    return (
        ranked_df.join(broadcast(alloc_df), join_condition)
        .withColumns(result_cols)
        .drop(arc_col, lane_col, rank_col, alloc_col)
    )


def _find_next_ring_point(position: Column, ring_positions: tuple[int, ...]) -> Column:
    """Binary search for the index of the first node at or after ``position``, wrapping around the ring."""
    ring = nested_literal(ring_positions, "array<bigint>")
    steps = lit([1 << bit for bit in reversed(range(len(ring_positions).bit_length()))])

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(get(ring, index + step - 1) < target, index + step).otherwise(
                index
            )

        return aggregate(steps, lit(0), advance) % len(ring_positions)

    return let(position, binary_search)


def _allocate_to_shards(
    lane_counts: list[tuple[int, int, int]],
    owners: tuple[int, ...],
    capacities: list[int],
) -> Iterator[ShardAllocation]:
    """Allocate pending rows one hop at a time, so each shard takes its own rows before any overflow."""
    loads = [0] * len(capacities)
    pending = [(arc, lane, 0, count) for arc, lane, count in lane_counts]
    for hops in range(len(owners)):
        overflow = []
        for arc, lane, first_rank, count in pending:
            shard = owners[(arc + hops) % len(owners)]
            allocated = min(count, capacities[shard] - loads[shard])
            if allocated:
                yield ShardAllocation(
                    arc, lane, first_rank, allocated, shard, loads[shard], hops
                )
                loads[shard] += allocated
            if allocated < count:
                overflow.append((arc, lane, first_rank + allocated, count - allocated))
        pending = overflow
