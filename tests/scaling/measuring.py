"""Helpers for inspecting Spark shuffle metrics and physical plans."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def force_evaluation(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
