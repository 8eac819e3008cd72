"""Ranking, deduplication, running totals and row numbering without sorting a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from macroframe.session import create_small_df
from macroframe.sources.scratch import materialize


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1.

    Spark applies the limit in every map task before the shuffle, so even a huge group shuffles only ``k`` rows
    per task.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank, row_number().over(window)).filter(col(rank) <= k)


def latest_by_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Keep the highest-version row per key. Using an aggregate allows partial aggregation before the shuffle."""
    value_columns = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), struct(*version_columns)).alias("winner")
    )
    return latest.select(*keys, "winner.*").select(df.columns)


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    amount: Column,
    output_column: str,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, including the current row.

    ``bucket`` is a coarse version of the sort key, such as the minute of a timestamp; a null bucket sorts last.
    Rows are summed within their bucket, and only the bucket totals go through the group-level window, so
    a huge group can be split across as many tasks as it has buckets.
    """
    bucketed = df.withColumn(
        "_block", struct(bucket.isNull().alias("is_null"), bucket.alias("value"))
    )
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = (
        bucketed.groupBy(*keys, "_block")
        .agg(F.sum(amount).alias("_total"))
        .select(
            *keys,
            "_block",
            coalesce(F.sum("_total").over(preceding_buckets), lit(0)).alias("_carried")
        )
    )
    within_bucket = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.withColumn(output_column, F.sum(amount).over(within_bucket))
        .join(bucket_offsets, [*keys, "_block"])
        .select(
            *df.columns, (col(output_column) + col("_carried")).alias(output_column)
        )
    )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Assign consecutive row numbers from 1 across the whole table. ``order_by`` must have no ties.

    The rows are range-partitioned, sorted and materialized, which keeps the partitions stable across task
    retries. A row's number is its position in its partition plus the row count of all preceding partitions.
    Only one summary row per partition is collected and broadcast.
    """
    id_columns = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    ordered = materialize(df.orderBy(*order_by).withColumns(id_columns))
    partition_stats = sorted(
        ordered.groupBy("_range").agg(count("*"), F.max("_serial")).collect()
    )
    end_rows = accumulate(size for _, size, _ in partition_stats)
    offsets = [
        (partition_id, end - max_id)
        for (partition_id, _, max_id), end in zip(partition_stats, end_rows)
    ]

    joined = ordered.join(
        broadcast(create_small_df(df.sparkSession, offsets, "_range int, _shift long")),
        "_range",
    )
    return joined.select(
        (col("_serial") + col("_shift")).alias(output_column), *df.columns
    )
