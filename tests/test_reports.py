"""Tests for report parameters, ad-hoc SQL and sketch error bounds."""

from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from macroframe.operators.statements import InvalidStatementError
from macroframe.plans.reports import named
from macroframe.plans.reports.adhoc import describe_tables, query_capped
from macroframe.plans.reports.measures import extreme_days, range_summary, select_series
from macroframe.plans.reports.sketches import (
    approx_download_overlap,
    approx_frequent_questions,
    approx_yield_quantiles,
)
from macroframe.plans.reports.yields import largest_yield_moves
from tests.building import timestamp_at, day, rows


def test_default_report_periods_are_relative_to_run_date(spark, tables):
    indicator_rows = [
        (1, date(year, 12, 31), float(year)) for year in (2021, 2022, 2023)
    ]
    production_rows = [
        {"area_id": 1, "obs_date": obs_date, "ipn213111s": value}
        for _, obs_date, value in indicator_rows
    ]
    data_dir = tables(
        economic_indicators=[*indicator_rows, (2, day(0), 1.0)],
        production_data=production_rows,
    )

    assert rows(named.peak_unemployment(spark, data_dir)) == [(1, 2022), (2, None)]
    assert rows(named.peak_unemployment(spark, data_dir, year=2021)) == [
        (1, 2021),
        (2, None),
    ]
    assert rows(named.peak_unemployment(spark, data_dir, today=date(2024, 1, 31))) == [
        (1, 2023),
        (2, 1),
    ]
    assert rows(
        named.prior_month_production(spark, data_dir, today=date(2024, 1, 31))
    ) == [(1, 2023)]


def test_date_range_includes_start_and_excludes_end(spark, tables):
    data_dir = tables(
        economic_indicators=[
            (1, day(n), float(v)) for n, v in enumerate([0, 3, 1, 10, 2, -1])
        ]
    )
    summary_df = range_summary(spark, data_dir, day(1), day(5)).where("day_count > 0")
    assert rows(summary_df) == [(1, "unrate", 4, 1, 10, 4, 2.5)]
    lowest_df = extreme_days(
        spark, data_dir, k=2, lowest=True, start=day(1), end=day(5)
    )
    assert rows(lowest_df) == [(1, "UNRATE", 1, day(2), 1), (1, "UNRATE", 2, day(4), 2)]


def test_unknown_ticker_raises(spark, tables):
    with pytest.raises(ValueError, match="DGS11"):
        select_series(spark, tables(), tickers=["DGS10", "DGS11"])


def test_yield_moves_tied_at_top_k_threshold_are_still_ranked(spark, tables):
    yields_by_area = {1: [0, 9, 0], 2: [0, -5, -5], 3: [0, 5, 6], 4: [0, 1, 2]}
    yield_rows = [
        (area, day(n), float(level))
        for area, series in yields_by_area.items()
        for n, level in enumerate(series)
    ]
    moves_df = largest_yield_moves(spark, tables(yield_curve_prices=yield_rows), k=3)
    assert rows(moves_df, "place", "area_id", "yield_move") == [
        (1, 1, 9),
        (2, 1, -9),
        (3, 2, -5),
    ]


def test_describe_tables_includes_empty_tables(spark, tables):
    description_df = describe_tables(spark, tables()).where(
        "table_name = 'business_cycles' AND column_no = 7"
    )
    assert rows(description_df) == [
        ("business_cycles", 7, 0, "phase", "string", None, None)
    ]


def test_query_preserves_order_and_applies_row_limit(spark, tables):
    data_dir = tables(economic_indicators=[(1, day(n), float(n)) for n in range(30)])
    sql = "WITH t AS (SELECT unrate, '{x}' AS tag FROM Economic_Indicators) SELECT * FROM t ORDER BY 1 DESC; "
    assert rows(query_capped(spark, data_dir, sql, cap=2)) == [
        (1, 29, "{x}"),
        (2, 28, "{x}"),
    ]
    assert not spark.catalog.listTables()


# Synthetic examples of unsafe SQL.
@pytest.mark.parametrize(
    "sql",
    [
        "DROP TABLE economic_indicators",
        "CREATE TABLE t USING parquet LOCATION '{path}' AS SELECT 1 AS x",
        "INSERT OVERWRITE DIRECTORY '{path}' USING csv SELECT 1",
        "WITH t AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{path}' USING csv SELECT * FROM t",
        "SELECT 1) INSERT OVERWRITE DIRECTORY '{path}' USING csv (SELECT 1",
        "SELECT 1; DROP TABLE economic_indicators",
        "SET spark.sql.shuffle.partitions = 1",
        "EXECUTE IMMEDIATE 'DROP TABLE t'",
        "SELECT java_method('java.lang.System', 'getenv')",
        "SELECT TRANSFORM(1) USING 'touch {path}'",
        "SELECT * FROM text.`{path}`",
        "",
    ],
)
def test_unsafe_and_non_query_statements_are_rejected(spark, tables, location, sql):
    with pytest.raises(InvalidStatementError):
        query_capped(spark, tables(), sql.format(path=location))
    assert not Path(location).exists()


def test_approx_quantiles_are_observed_values_within_rank_error(spark, sample):
    yields_pdf = pd.read_parquet(f"{sample}/yield_curve_prices.parquet").melt(
        ["area_id", "obs_date"]
    )
    yields_pdf = yields_pdf[np.isfinite(yields_pdf.value)]
    groups = dict(
        list(
            yields_pdf.groupby(
                ["variable", pd.to_datetime(yields_pdf.obs_date).dt.year]
            ).value
        )
    )

    estimates = approx_yield_quantiles(spark, sample).collect()
    assert len(estimates) == len(groups)
    for maturity, year, count, *quantiles in estimates:
        values = np.sort(groups[maturity, year])
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles):
            ranks = np.flatnonzero(values == estimate) + 1
            assert np.abs(ranks - probability * count).min() <= 0.001 * count + 1


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tables
):
    downloads = [
        (series_id, day(n), None, timestamp_at(0))
        for series_id in range(300)
        for n in range(200)
    ]
    baseline = approx_download_overlap(
        spark, tables(series_observations=downloads)
    ).first()
    with_duplicates = approx_download_overlap(
        spark, tables(series_observations=downloads[::-1] + downloads)
    ).first()

    assert (
        baseline.row_count,
        with_duplicates.row_count,
        baseline.series_estimate,
    ) == (60_000, 120_000, 300)
    assert (
        baseline.point_estimate
        == with_duplicates.point_estimate
        == pytest.approx(60_000, rel=0.05)
    )


def test_question_at_frequency_threshold_is_found_despite_long_tail(spark, tables):
    texts = ["Peak  rate?"] * 5 + ["peak rate"] * 5 + ["rare"] * 4 + ["?", None]
    texts += [f"question {n}" for n in range(4986)]
    data_dir = tables(
        user_questions=[
            (n, 1, None, timestamp_at(0), text) for n, text in enumerate(texts)
        ]
    )
    assert rows(approx_frequent_questions(spark, data_dir)) == [("peak rate", 10)]
