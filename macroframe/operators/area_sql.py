"""Run a SQL statement for many areas at once, restricting each area to its own rows.

The statement becomes a lateral subquery over the requesting areas, with every table filtered by area. Spark
decorrelates it into one plan of joins, aggregates and windows keyed by area. It cannot decorrelate nested subqueries,
so each of those is first evaluated per area in the same way and passed in as a precomputed value.
"""

import uuid
from collections.abc import Iterator
from datetime import date
from functools import partial
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    when,
)

from macroframe.functions.text import json_object
from macroframe.operators.adhoc_sql import (
    QueryGuard,
    escape_braces,
    with_table_definitions,
)
from macroframe.operators.statements import (
    EXISTS,
    IN,
    SCALAR,
    InvalidStatementError,
    SortKey,
    Statement,
    summarize_error,
)
from macroframe.parallelism import run_concurrently
from macroframe.session import create_isolated_session, create_small_df
from macroframe.sources.files import Folder
from macroframe.sources.scratch import new_working_folder, materialize

# Number of statements fetched from the executors per batch.
STATEMENTS_PER_FETCH = 256

# Maximum number of bisections per statement to isolate the areas whose data makes it fail.
MAX_SPLITS = 32

# Matches a trailing semicolon or comment line, which would prevent deduplication of identical statements.
TRAILING_COMMENT_PATTERN = r""";?(\n--[^\n'"`*]*)?\s*\z"""

# Constructs that Spark cannot decorrelate by area, phrased as guidance for the query author.
LIMITATIONS = (
    "Use inner joins or UNION ALL, not outer or anti joins. "
    "A subquery in an expression must select one column and not refer to the query around it."
)

OUTCOME_SCHEMA = (
    "run_key string, area_id bigint, row_count bigint, result string, sql_error string"
)

_SUBQUERY_VALUES = {
    SCALAR: "any_value(cell) AS value, count(*) > 1 AS is_ambiguous FROM ({}) AS found(cell)",
    IN: "collect_set(struct(cell)).cell AS value, false AS is_ambiguous FROM ({}) AS found(cell)",
    EXISTS: "count(*) > 0 AS value, false AS is_ambiguous FROM ({})",
}
_SCALAR_SUBQUERY_ERROR = "a subquery that is used as a value returned more than one row"

# SQLSTATE classes for cardinality violations, data exceptions and user-raised errors.
_DATA_ERROR_SQLSTATE_CLASSES = ("21", "22", "P0")


class StatementRunner:
    """Runs a DataFrame of (``area_id``, ``sql``) requests, using one plan per distinct statement.

    Each request is evaluated as if the tables contained only its area's rows. ``:area`` and ``:today`` are available
    as parameters. Division by zero and failed casts return null. Violating ``LIMITATIONS`` produces a statement
    error that explains how to fix the query. Cluster failures are raised.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: dict[str, DataFrame],
        today: date,
        cap: int | None = None,
    ):
        self._spark = spark
        self._lenient = create_isolated_session(
            spark, {"spark.sql.ansi.enabled": "false"}
        )
        self._tables = {
            name: _rebind_to_session(self._lenient, df) for name, df in tables.items()
        }
        self._guard = QueryGuard(self._lenient, tables)
        self._today, self.cap = today, cap

    def check(self, requests: DataFrame) -> DataFrame:
        """Validate statements without reading any tables. Adds ``sql_error``, which is null for valid queries."""
        return self._process(requests, execute=False).drop("row_count", "result")

    def run(self, requests: DataFrame) -> DataFrame:
        """Run each request, setting either ``sql_error`` or ``row_count`` and ``result`` (all null for null ``sql``).

        ``result`` is a JSON array of rows in the statement's sort order, limited to ``cap`` rows if set.
        """
        return self._process(requests, execute=True)

    def _process(self, requests: DataFrame, execute: bool) -> DataFrame:
        normalized_sql = regexp_replace("sql", TRAILING_COMMENT_PATTERN, "")
        keyed_requests = materialize(
            requests.withColumn("run_key", sha2(normalized_sql, 256))
        )
        request_areas = _rebind_to_session(
            self._lenient, keyed_requests.select("run_key", "area_id")
        )

        output_dir = new_working_folder(self._spark, "statements")
        Folder(self._spark, output_dir).make("verdicts")
        runs = (
            keyed_requests.select("run_key", normalized_sql.alias("sql"))
            .dropna()
            .distinct()
            .toLocalIterator()
        )
        while batch := list(islice(runs, STATEMENTS_PER_FETCH)):
            attempts = (
                partial(
                    self._attempt, run, request_areas, output_dir if execute else None
                )
                for run in batch
            )
            run_errors = zip(
                (run.run_key for run in batch), run_concurrently(self._spark, attempts)
            )
            run_errors_df = create_small_df(
                self._spark, run_errors, "run_key string, sql_error string"
            )
            run_errors_df.write.parquet(f"{output_dir}/verdicts", mode="append")

        outcomes = self._spark.read.schema(OUTCOME_SCHEMA).parquet(
            output_dir, recursiveFileLookup=True
        )
        failures = (
            outcomes.filter("area_id IS NULL")
            .select("run_key", col("sql_error").alias("failure"))
            .dropna()
        )
        sql_error = when(
            col("result").isNull(), coalesce("sql_error", "failure")
        ).alias("sql_error")
        results = keyed_requests.join(failures, "run_key", "left").join(
            outcomes, ["run_key", "area_id"], "left"
        )
        return results.select(*requests.columns, "row_count", "result", sql_error)

    def _attempt(
        self, run: Row, askers: DataFrame, output_dir: str | None
    ) -> str | None:
        """Validate a statement and write its outcomes to ``output_dir`` if set. Return the error for areas with none."""
        areas = (
            askers.filter(col("run_key") == run.run_key)
            .select(col("area_id").alias("_area"))
            .distinct()
        )
        try:
            statement, columns = self._guard.admit(
                run.sql, {"area": 0, "today": self._today}
            )
            errors = (
                list(
                    self._write_apart(
                        run.run_key, statement, columns, areas, output_dir
                    )
                )
                if output_dir
                else []
            )
        except (InvalidStatementError, AnalysisException) as error:
            return summarize_error(error)
        return min(errors, default=None)

    def _write_apart(
        self,
        run_key: str,
        statement: Statement,
        columns: list[str],
        areas: DataFrame,
        output_dir: str,
    ) -> Iterator[str]:
        """Write the outcomes. On a data error, bisect the areas to isolate the failing ones and yield their errors."""
        queue, split_count = [areas], 0
        for subset in queue:
            outcomes = self._outcomes(statement, columns, subset).withColumn(
                "run_key", lit(run_key)
            )
            try:
                outcomes.write.parquet(f"{output_dir}/{uuid.uuid4().hex}")
            except PySparkException as error:
                if not (error.getSqlState() or "").startswith(
                    _DATA_ERROR_SQLSTATE_CLASSES
                ):
                    raise RuntimeError(f"could not run {statement.text}") from error
                min_area, max_area = subset.agg(F.min("_area"), F.max("_area")).first()
                if (
                    min_area == max_area
                    or (split_count := split_count + 1) > MAX_SPLITS
                ):
                    yield summarize_error(error)
                else:
                    in_lower_half = col("_area") <= (min_area + max_area) // 2
                    queue += [
                        subset.filter(in_lower_half),
                        subset.filter(~in_lower_half),
                    ]

    def _outcomes(
        self, statement: Statement, columns: list[str], areas: DataFrame
    ) -> DataFrame:
        """Build each area's outcome. Shuffles lose row order, so rows carry their sort keys and are sorted last."""
        sort_keys = statement.sort_keys()
        positions = {name.lower(): i for i, name in enumerate(columns)}
        positions |= {str(i + 1): i for i in range(len(columns))}
        extra_sort_exprs = [
            key.sql for key in sort_keys if key.sql.strip("`").lower() not in positions
        ]
        positions |= {
            sql.strip("`").lower(): i
            for i, sql in enumerate(extra_sort_exprs, len(columns))
        }
        sort_order = [
            (f"c{positions[key.sql.strip('`').lower()]}", key) for key in sort_keys
        ]

        aliases = ", ".join(
            f"c{i}" for i in range(len(columns) + len(extra_sort_exprs))
        )
        collect_sql = f"collect_list(struct(*)) AS rows FROM ({{}}) AS found({aliases})"
        rows_by_area = self._per_area(
            collect_sql, statement.also_selecting(extra_sort_exprs), areas
        )

        def with_json(row: Column) -> Column:
            return row.withField(
                "json",
                json_object(
                    *(row[f"c{i}"].alias(name) for i, name in enumerate(columns))
                ),
            )

        json_rows = array_sort(
            transform("rows", with_json),
            lambda left, right: _compare_rows(left, right, sort_order),
        )["json"]
        limited_rows = (
            json_rows if self.cap is None else F.slice(json_rows, 1, self.cap)
        )
        is_valid = ~col("_is_ambiguous")
        outcomes = rows_by_area.select(
            col("_area").cast("bigint").alias("area_id"),
            when(is_valid, size("rows").cast("bigint")).alias("row_count"),
            when(
                is_valid, concat(lit("["), array_join(limited_rows, ","), lit("]"))
            ).alias("result"),
            when(~is_valid, _SCALAR_SUBQUERY_ERROR).alias("sql_error"),
        )
        try:
            outcomes._jdf.queryExecution().optimizedPlan()
        except (PySparkException, Py4JJavaError) as error:
            raise InvalidStatementError(summarize_error(error)) from None
        return outcomes

    def _per_area(self, agg_template: str, sql: str, areas: DataFrame) -> DataFrame:
        """Evaluate ``SELECT <agg_template>`` per area, replacing ``{}`` with the query over that area's rows."""
        body, subqueries = Statement(self._lenient, sql).with_values_from("_asker")
        outer_df = areas.withColumn("_is_ambiguous", lit(False))
        for i, (kind, subquery) in enumerate(subqueries):
            values = self._per_area(_SUBQUERY_VALUES[kind], subquery, areas)
            is_ambiguous = col("_is_ambiguous") | col("is_ambiguous")
            values = values.select(
                "_area",
                col("value").alias(f"_value_{i}"),
                is_ambiguous.alias("is_ambiguous"),
            )
            outer_df = (
                outer_df.join(values, "_area")
                .withColumn("_is_ambiguous", is_ambiguous)
                .drop("is_ambiguous")
            )

        # Comparing an expression (area_id + 0) makes Spark join each table to the full outer rows by area. With the
        # bare column, it would cross join the table's rows with the precomputed subquery values of all areas.
        area_ctes = {
            name: f"SELECT * FROM {{{name}}} WHERE area_id + 0 = _asker._area"
            for name in self._tables
        }
        lateral = "SELECT " + agg_template.format(
            with_table_definitions(area_ctes, escape_braces(body))
        )
        query = f"SELECT _area, _is_ambiguous, answer.* FROM {{askers}} AS _asker, LATERAL ({lateral}) AS answer"
        try:
            return self._lenient.sql(
                query, args={"today": self._today}, askers=outer_df, **self._tables
            )
        except AnalysisException as error:
            raise InvalidStatementError(
                f"The query cannot be run by area. {LIMITATIONS} {summarize_error(error)}"
            ) from None


def _compare_rows(
    left: Column, right: Column, sort_order: list[tuple[str, SortKey]]
) -> Column:
    """Compare two rows by their sort keys, breaking ties on their JSON so the result is deterministic."""
    comparison = (
        when(left["json"] < right["json"], -1)
        .when(left["json"] > right["json"], 1)
        .otherwise(0)
    )
    for name, key in reversed(sort_order):
        a, b = left[name], right[name]
        has_null = a.isNull() | b.isNull()
        sorts_first = when(has_null, a.isNull() == key.nulls_first).otherwise(
            (a < b) != key.descending
        )
        comparison = (
            when(a.eqNullSafe(b), comparison).when(sorts_first, -1).otherwise(1)
        )
    return comparison


def _rebind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame to another session through a global temp view."""
    view_name = f"rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
