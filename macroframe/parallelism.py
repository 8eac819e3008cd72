"""Helpers for parallelism and data skew that keep executors evenly loaded."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from macroframe.session import is_local_session

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def task_count(spark: SparkSession) -> int:
    """Return the task count for full parallelism: one per core or, on a cluster, per shuffle partition if higher."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local_session(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work, but only if it would leave at least half the cores idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df


def spread_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to full parallelism before a step that is compute-heavy for its input size.

    Adaptive query execution sizes tasks by input bytes and would give such a step too few tasks.
    """
    return rows.repartition(task_count(rows.sparkSession), *keys)


def skew_join(
    rows: DataFrame, aggregated: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a DataFrame aggregated by the join key.

    Spark broadcasts a small aggregate, and otherwise splits a skewed partition across tasks, but only if both
    sides come directly from a shuffle. An aggregation's output does not, so it is repartitioned first. The
    next step must not group by the same key, or Spark will leave the skewed partition unsplit.
    """
    return rows.join(spread_by(aggregated), on, how)


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a side that grows with the data is not broadcast.

    Spark estimates size from the files. Daily values compress so well that millions of rows look small, and
    rows added by an ``explode`` are not counted at all.
    """
    return rows.hint("merge")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
