"""Scatter-gather search for cases where both the query set and the collection may be large.

Within each scope, the collection is partitioned into *shards* and the queries into *batches* of bounded
size. Each *tile* (one batch and one shard) is searched by one task, which emits only the top hits per query,
so the cross product is never materialized as rows. A small scope is a single tile, while a skewed scope is
split across as many tasks as it needs. Nothing is broadcast.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macroframe.parallelism import skew_join, spread, spread_by

HIGH_REPLICATION_FACTOR = 16


@dataclass(frozen=True)
class TileSide:
    """One side of a tiled search, hash-partitioned on ``id_column`` into partitions of about ``capacity``.

    Capacity is measured in rows, or as the sum of ``weight`` if one is given.
    """

    rows: DataFrame
    id_column: str
    capacity: int
    weight: Column | None = None

    def count_parts(self, scope: Sequence[str], output_column: str) -> DataFrame:
        total_size = count("*") if self.weight is None else F.sum(self.weight)
        partition_count = greatest(ceil(total_size / self.capacity), lit(1))
        return self.rows.groupBy(*scope).agg(
            partition_count.cast("int").alias(output_column)
        )


def search_tiles(
    queries: TileSide,
    collection: TileSide,
    scope: Sequence[str],
    search: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run ``search(batch, shard)`` on every tile and return the combined rows. Neither argument is ever empty.

    If ``scope`` columns are given, a query is compared only with collection rows that match it on those columns.
    """
    batch_counts = queries.count_parts(scope, "batch")
    shard_counts = collection.count_parts(scope, "shard")
    if scope:
        grid = batch_counts.join(shard_counts, list(scope))
        query_df, collection_df = (
            skew_join(side.rows, grid, list(scope)) for side in (queries, collection)
        )
    else:
        batch_count = batch_counts.first().batch
        shard_count = shard_counts.first().shard
        counts = {"batch": lit(batch_count), "shard": lit(shard_count)}
        query_df = queries.rows.withColumns(counts)
        collection_df = collection.rows.withColumns(counts)
        # Repartition a heavily replicated side first, so its few scan tasks don't do all the replication.
        query_df = (
            spread(query_df) if shard_count > HIGH_REPLICATION_FACTOR else query_df
        )
        collection_df = (
            spread(collection_df)
            if batch_count > HIGH_REPLICATION_FACTOR
            else collection_df
        )

    tile_key = [*scope, "batch", "shard"]
    query_df = spread_by(
        _assign_tiles(query_df, queries.id_column, "batch", "shard"), *tile_key
    )
    collection_df = spread_by(
        _assign_tiles(collection_df, collection.id_column, "shard", "batch"), *tile_key
    )
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def search_tile(batch: pa.Table, shard: pa.Table) -> pa.Table:
        return search(batch, shard) if len(batch) and len(shard) else empty_result

    return (
        query_df.groupBy(tile_key)
        .cogroup(collection_df.groupBy(tile_key))
        .applyInArrow(search_tile, schema)
    )


def _assign_tiles(
    df: DataFrame, id_column: str, this_side: str, other_side: str
) -> DataFrame:
    """Convert partition counts to ids: hash each row on ``this_side`` and replicate it across ``other_side``."""
    partitioned = df.withColumn(
        this_side, pmod(xxhash64(id_column), this_side).cast("int")
    )
    return partitioned.withColumn(
        other_side, explode(sequence(lit(0), col(other_side) - 1))
    )
