"""Tests for physical plan properties that determine whether a job scales on a large cluster."""

import re

import pytest

from macroframe.jobs import JOBS


@pytest.fixture
def plan_of(spark, small_sample, capsys):
    """Return a function that captures the physical plan of a job's result with auto broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(name: str) -> str:
        JOBS[name](session, small_sample).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "first_day"),
    [
        ("peak_unemployment", "2022-01-01"),
        ("prior_month_production", "2023-07-01"),
        ("recent_two_year_yields", "2023-02-02"),
        ("median_short_rates", "2022-01-01"),
        ("select_series", "2020-01-01"),
        ("resample_daily", "2000-12-31"),
    ],
)
def test_date_filters_are_pushed_down(plan_of, name, first_day):
    assert f"GreaterThanOrEqual(obs_date,{first_day})" in plan_of(name)


def test_unused_columns_are_pruned(plan_of):
    assert set(
        re.findall(r"ReadSchema: struct<(.*)>", plan_of("peak_qatar_production"))
    ) == {
        "area_id:bigint",
        "area_id:bigint,obs_date:date,qatngdpmombd:double",
    }


def test_date_lookup_prunes_year_partitions(plan_of):
    assert re.search(
        r"PartitionFilters: .*obs_year#\d+ >= 2022.*<= 2023",
        plan_of("write_date_partitioned"),
    )


def test_top_k_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of("lowest_ten_year_yields"))
    assert "TakeOrderedAndProject" in plan_of("query_capped")


def test_json_payload_is_parsed_once(plan_of):
    assert plan_of("chat_transcript").count("from_json(") == 1


@pytest.mark.parametrize(
    "name",
    [
        "prepare_daily_panel",
        "revision_history",
        "join_cycles",
        "contraction_impact",
        "sort_by_date",
        "knn_join",
        "knn_one_collection",
        "search_documents",
        "message_log",
        "assemble_prompts",
    ],
)
def test_plan_has_no_cross_join_single_partition_or_row_wise_python_udf(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython", plan_of(name)
    )
