from pyspark.sql.functions import spark_partition_id

from macroframe import parallelism
from macroframe.llm import joins
from tests.building import rows, count_by


def test_salted_join_matches_all_rows_and_spreads_hot_key_across_partitions(
    spark, monkeypatch
):
    for module in (parallelism, joins):
        monkeypatch.setattr(module, "task_count", lambda _: 32)
    skewed_df = spark.range(6000).selectExpr(
        "id AS node", "if(id % 2 = 0, 0, id) AS leader"
    )
    lookup_df = spark.range(5000).selectExpr(
        "id AS leader", "concat('text ', id) AS text"
    )
    joined_df = joins.salted_join(skewed_df, lookup_df, "leader")
    assert rows(joined_df, "node", "text") == [
        (n, f"text {n % 2 * n}") for n in range(6000) if n % 2 * n < 5000
    ]
    assert (
        max(
            count_by(
                joined_df.filter("node % 2 = 0").select(
                    spark_partition_id().alias("task")
                ),
                "task",
            ).values()
        )
        < 1000
    )
