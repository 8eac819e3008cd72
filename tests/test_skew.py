"""Test that partitions stay balanced when one key has half the rows. Auto-broadcast is off to mimic a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    raise_error,
    spark_partition_id,
    when,
    xxhash64,
)

from macroframe.operators.histories import with_history_no
from macroframe.operators.ranking import running_total
from macroframe.operators.series import latest_values_for_series
from macroframe.parallelism import skew_join

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with one hot key, with the AQE skew thresholds scaled down to match the data size."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session.range(NUM_ROWS, numPartitions=16).withColumn(
        "key", expr("if(id % 2 = 0, -1, id div 10)")
    )


def assert_balanced_partitions(df):
    partition_stats = (
        df.groupBy(spark_partition_id())
        .agg(count("*"), F.max(xxhash64(*df.columns)))
        .collect()
    )
    sizes = [size for _, size, _ in partition_stats]
    assert sum(sizes) == NUM_ROWS and max(sizes) < 0.15 * NUM_ROWS


def test_skew_join_with_aggregate_splits_hot_key(skewed):
    counts_df = skewed.groupBy("key").count()
    assert_balanced_partitions(skew_join(skewed, counts_df, "key"))
    with pytest.raises(AssertionError):
        assert_balanced_partitions(skewed.join(counts_df, "key"))


def test_running_total_splits_hot_key(skewed):
    assert_balanced_partitions(
        running_total(skewed, ["key"], expr("id div 200"), ["id"], lit(1), "number")
    )


def test_history_numbering_splits_hot_session_across_partitions(skewed):
    sent_at = expr("timestamp_ntz'2023-01-01' + id * interval 5 seconds").alias(
        "sent_at"
    )
    messages_df = skewed.select(
        col("id").alias("message_id"), col("key").alias("session_id"), sent_at
    )
    assert_balanced_partitions(with_history_no(messages_df, ttl=600))


def test_latest_values_parses_only_selected_series_and_aggregates_before_shuffle(
    skewed, capsys
):
    is_selected = col("series_id") < 100
    log_df = skewed.selectExpr(
        "key AS series_id",
        "date_from_unix_date(int(id % 50)) AS obs_date",
        "id AS fetched_at",
    )
    observations_df = log_df.withColumn(
        "raw_value",
        when(is_selected, "1").otherwise(raise_error("a stranger was parsed")),
    )
    latest_df = latest_values_for_series(
        log_df.filter(is_selected).select("series_id"), observations_df
    )
    assert latest_df.agg(F.sum("value")).first()[0] == 25 + 100 * 5

    latest_df.explain()
    plan_nodes = re.findall(
        r"Exchange hashpartitioning|partial_max_by|BroadcastHashJoin|Range",
        capsys.readouterr().out,
    )
    assert plan_nodes[: plan_nodes.index("Range")][-3:] == [
        "Exchange hashpartitioning",
        "partial_max_by",
        "BroadcastHashJoin",
    ]
