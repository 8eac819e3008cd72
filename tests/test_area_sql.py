"""Tests for running single-area SQL statements across multiple areas."""

import json
import re
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from macroframe.defaults import TODAY
from macroframe.operators import area_sql
from macroframe.operators.adhoc_sql import run_read_only_query
from macroframe.operators.area_sql import StatementRunner
from macroframe.operators.statements import InvalidStatementError
from macroframe.plans.reports.adhoc import query_capped
from macroframe.session import create_small_df
from macroframe.sources.tables import queryable_tables
from tests.building import day, rows

# Area 1 has the most rows and the latest dates. Area 3 has no cycles, and area 4 has no data.
INDICATORS = [
    (a, day(n), float(10 * a + n * 7 % 11), float(n % 3) or None)
    for a in (1, 2, 3)
    for n in range(90 // a)
]
CYCLES = [
    (
        10 * area + n,
        area,
        None,
        None,
        day(area + 9 * n),
        day(2 * area + 10 * n),
        ("Contraction", "Expansion")[n % 2],
    )
    for area in (1, 2)
    for n in range(4)
]
DAILY_TABLE_NAME = "economic_indicators"
LAST_CONTRACTION_CLAUSE = (
    "FROM business_cycles WHERE phase = 'Contraction' ORDER BY 1 DESC LIMIT 1"
)
STATEMENTS = [
    f"SELECT max(unrate) AS top, count(*) AS days FROM {DAILY_TABLE_NAME} WHERE obs_date < :today;",
    f"SELECT * FROM {DAILY_TABLE_NAME} ORDER BY obs_date",
    f"SELECT unrate FROM {DAILY_TABLE_NAME} ORDER BY unrate DESC, obs_date LIMIT 5",
    f"SELECT unrate AS `the rate`, '😀{{}}' AS s FROM {DAILY_TABLE_NAME} e ORDER BY payems DESC NULLS FIRST, `the rate`, e.obs_date",
    f"SELECT area_id, unrate FROM {DAILY_TABLE_NAME} WHERE obs_date = (SELECT MAX(obs_date) FROM {DAILY_TABLE_NAME})",
    f"SELECT unrate FROM {DAILY_TABLE_NAME} WHERE obs_date IN (SELECT start_date {LAST_CONTRACTION_CLAUSE}) OR obs_date IN (SELECT end_date {LAST_CONTRACTION_CLAUSE})"
    " ORDER BY obs_date",
    "SELECT start_date FROM business_cycles WHERE area_id = :area ORDER BY datediff(end_date, start_date) DESC LIMIT 3",
    f"SELECT count(*) AS n FROM {DAILY_TABLE_NAME} WHERE obs_date NOT IN (SELECT end_date FROM business_cycles)"
    " AND EXISTS (SELECT * FROM business_cycles WHERE area_id = :area)",
    f"WITH high AS (SELECT * FROM {DAILY_TABLE_NAME} WHERE unrate > (SELECT avg(unrate) FROM {DAILY_TABLE_NAME}))"
    " SELECT (SELECT min(unrate) FROM high) - (SELECT count(*) FROM high) AS odd",
    f"SELECT phase, median(unrate) AS m FROM {DAILY_TABLE_NAME} JOIN business_cycles ON obs_date >= start_date"
    " GROUP BY phase ORDER BY count(*), 1",
    f"SELECT unrate - lag(unrate) OVER (ORDER BY obs_date) AS change FROM {DAILY_TABLE_NAME} ORDER BY obs_date LIMIT 3",
    f"SELECT payems FROM {DAILY_TABLE_NAME} UNION SELECT count(*) FROM business_cycles UNION ALL SELECT -1 ORDER BY -payems",
]


@pytest.fixture
def stored(spark, tables):
    return queryable_tables(
        spark, tables(economic_indicators=INDICATORS, business_cycles=CYCLES)
    )


def run(spark, stored, requests, **options):
    requests_df = create_small_df(
        spark,
        [(n, *request) for n, request in enumerate(requests)],
        "n int, area_id long, sql string",
    )
    results = rows(
        StatementRunner(spark, stored, TODAY, **options).run(requests_df),
        "n",
        "row_count",
        "result",
        "sql_error",
    )
    return [row[1:] for row in results]


def test_results_match_querying_each_area_in_isolation(spark, stored, monkeypatch):
    monkeypatch.setattr(area_sql, "STATEMENTS_PER_FETCH", 8)
    requests = [(area, sql) for sql in STATEMENTS for area in (1, 2, 3, 4)]
    for (area, sql), (row_count, result, error) in zip(
        requests, run(spark, stored, requests), strict=True
    ):
        area_tables = {
            name: table.filter(table.area_id == area) for name, table in stored.items()
        }
        expected = (
            run_read_only_query(spark, sql, area_tables, {"area": area, "today": TODAY})
            .toArrow()
            .to_pylist()
        )
        assert (sql, error, row_count) == (sql, None, len(expected))
        assert json.loads(result) == json.loads(json.dumps(expected, default=str)), sql


def test_errors_are_isolated_per_statement_and_area(spark, stored):
    division_sql = f"SELECT 10 / (min(unrate) - 10) AS x FROM {DAILY_TABLE_NAME}"
    raise_error_sql = f"SELECT if(min(unrate) = 20, raise_error('twenty'), 1) AS x FROM {DAILY_TABLE_NAME}"
    scalar_subquery_sql = f"SELECT (SELECT unrate FROM {DAILY_TABLE_NAME} WHERE obs_date >= '{day(44)}') AS x"
    cases = [
        (1, division_sql, '[{"x":null}]', None),
        (2, division_sql, '[{"x":1.0}]', None),
        (1, raise_error_sql, '[{"x":1}]', None),
        (2, raise_error_sql, None, "twenty"),
        (3, raise_error_sql, '[{"x":1}]', None),
        (1, scalar_subquery_sql, None, "more than one row"),
        (2, scalar_subquery_sql, '[{"x":20.0}]', None),
        (1, None, None, None),
        (1, f"SELECT nothing FROM {DAILY_TABLE_NAME}", None, "UNRESOLVED_COLUMN"),
        (1, f"DROP TABLE {DAILY_TABLE_NAME}", None, "read-only"),
        (
            1,
            f"SELECT (SELECT max(phase) FROM business_cycles WHERE end_date = obs_date) FROM {DAILY_TABLE_NAME}",
            None,
            "around",
        ),
        (
            1,
            f"SELECT phase FROM {DAILY_TABLE_NAME} LEFT JOIN business_cycles ON end_date = obs_date",
            None,
            "inner joins",
        ),
    ]
    results = run(spark, stored, [case[:2] for case in cases])
    for (_, result, error), (*_, expected_result, expected_error) in zip(
        results, cases, strict=True
    ):
        assert result == expected_result
        assert expected_error in error if expected_error else error is None


def test_capped_result_reports_total_row_count(spark, stored):
    assert run(spark, stored, [(1, STATEMENTS[2].replace("LIMIT 5", ""))], cap=1) == [
        (90, '[{"unrate":20.0}]', None)
    ]


def test_each_statement_uses_one_plan_with_equi_joins_for_all_areas(spark, stored):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        if "row_count" in writer._df.columns:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", write_spy):
        run(
            spark,
            stored,
            [(area, STATEMENTS[n]) for n in (2, 4, 5, 9) for area in range(300)],
        )
    assert len(plans) == 4 and not re.search(
        "Cartesian|NestedLoop|SinglePartition", "".join(plans)
    )


def test_storage_errors_propagate(spark, tables):
    data_dir = tables(economic_indicators=INDICATORS)
    stored = queryable_tables(spark, data_dir)
    # Deliberately corrupt the Parquet file.
    Path(data_dir, f"{DAILY_TABLE_NAME}.parquet").write_bytes(b"damaged")
    with pytest.raises(Exception, match="FAILED_READ_FILE|could not run"):
        run(spark, stored, [(1, STATEMENTS[0])])


@pytest.mark.parametrize(
    "sql",
    [
        f"SELECT min(area_id) AS identifier FROM {DAILY_TABLE_NAME}",
        f"SELECT min(area_id) /* does not reflect revisions */ FROM {DAILY_TABLE_NAME}",
        f"SELECT min(area_id) FROM {DAILY_TABLE_NAME}; -- done",
        "SELECT id FROM range(1, 2), explode(array(1)), VALUES (1) WHERE transform(array(1), x -> x)[0] = 1",
    ],
)
def test_allows_safe_queries_containing_suspicious_keywords(spark, tables, sql):
    assert rows(
        query_capped(spark, tables(economic_indicators=INDICATORS), sql).toDF(
            "row_no", "x"
        )
    ) == [(1, 1)]


@pytest.mark.parametrize(
    "sql",
    [
        f"SELECT * FROM text./**/`{__file__}`",
        f"SELECT (SELECT count(*) FROM IDENTIFIER('text.`' || '{__file__}`'))",
        "SELECT * FROM global_temp.private_notes",
        "WITH x AS (SELECT IDENTIFIER('ref' || 'lect')('java.lang.System', 'getenv', 'HOME')) SELECT * FROM x",
        f"SELECT 1 FROM {DAILY_TABLE_NAME} WHERE EXISTS (SELECT try_reflect('java.lang.System', 'nanoTime'))",
        f"SELECT TRANSFORM (unrate) USING 'cat' FROM {DAILY_TABLE_NAME}",
        "BEGIN SELECT 1; END",
        "EXECUTE IMMEDIATE 'SELECT 1'",
        "SET a = b",
    ],
)
def test_rejects_file_access_unlisted_tables_and_code_execution_even_if_obfuscated(
    spark, stored, sql
):
    spark.range(1).createOrReplaceGlobalTempView("private_notes")
    with pytest.raises(InvalidStatementError):
        run_read_only_query(spark, sql, stored)
