"""Schema inspection and read-only ad hoc SQL queries for the stored tables."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    from_json,
    inline,
    lit,
    lower,
    posexplode_outer,
    sort_array,
    struct,
    to_json,
    when,
)

from macroframe.defaults import MAX_RESULT_ROWS
from macroframe.functions.numbers import to_number
from macroframe.operators.adhoc_sql import limit_and_number_rows, run_read_only_query
from macroframe.operators.reshape import union_all
from macroframe.schemas import DAILY_TABLES, DAY_KEY
from macroframe.sources.jdbc import Database, database_tables
from macroframe.sources.tables import queryable_tables, read_table

TABLE_KEYS = {
    **{table.name: DAY_KEY for table in DAILY_TABLES},
    "business_cycles": ["cycle_id"],
}
COLUMN_LIST_TYPE = (
    "array<struct<column_no: int, column_name: string, data_type: string>>"
)

DEEPEST_INVERSIONS = """
    SELECT /*+ MERGE(economic_indicators) */ area_id, obs_date, dgs10 - dgs2 AS spread, unrate
    FROM yield_curve_prices LEFT JOIN economic_indicators USING (area_id, obs_date)
    WHERE dgs2 IS NOT NULL AND dgs10 IS NOT NULL
    ORDER BY spread, area_id, obs_date
"""


def query_capped(
    spark: SparkSession,
    data_dir: str,
    sql: str = DEEPEST_INVERSIONS,
    cap: int = MAX_RESULT_ROWS,
    database: Database | None = None,
) -> DataFrame:
    """Run a read-only query against the stored tables, or ``database`` if given, and return the first ``cap`` rows.

    Statements other than read-only queries are rejected.
    """
    if database:
        tables = {
            name: table.read()
            for name, table in database_tables(spark, database).items()
        }
    else:
        tables = queryable_tables(spark, data_dir)
    return limit_and_number_rows(run_read_only_query(spark, sql, tables), cap)


def describe_tables(
    spark: SparkSession,
    data_dir: str,
    samples: int = 3,
    database: Database | None = None,
) -> DataFrame:
    """Return the schema and first rows of each queryable table, as stored in its files or in ``database``.

    The result has one row per column and sample. An empty table gets a single null sample with ``sample_no`` 0.
    """
    if database:
        sources = [
            (table.read(), name, table.key)
            for name, table in database_tables(spark, database).items()
        ]
    else:
        sources = [
            (read_table(spark, data_dir, name, declared=False), name, key)
            for name, key in TABLE_KEYS.items()
        ]
    samples_df = union_all(_sample_table(*source, samples) for source in sources)
    sample_value = from_json("sample.json", "map<string, string>")[col("column_name")]
    is_double = col("data_type") == "double"
    return (
        samples_df.select(
            "table_name",
            "columns",
            posexplode_outer("samples").alias("index", "sample"),
        )
        .select("table_name", "index", "sample", inline("columns"))
        .select(
            "table_name",
            "column_no",
            coalesce(col("index") + 1, lit(0)).alias("sample_no"),
            lower("column_name").alias("column_name"),
            "data_type",
            when(is_double, to_number(sample_value)).alias("number_value"),
            when(~is_double, sample_value).alias("text_value"),
        )
    )


def _sample_table(
    table: DataFrame, table_name: str, key_cols: list[str], num_samples: int
) -> DataFrame:
    """Return a single row with the table's schema in ``columns`` and its first rows as JSON in ``samples``."""
    column_metadata = [
        {"column_no": column_no, "column_name": column_name, "data_type": data_type}
        for column_no, (column_name, data_type) in enumerate(table.dtypes, 1)
    ]
    # Computing the upper bound reads only one column, and filtering on it lets the full-width scan skip most data.
    max_sample_key = (
        table.select(key_cols[0])
        .orderBy(key_cols[0])
        .limit(num_samples)
        .agg(F.max(key_cols[0]))
        .scalar()
    )
    return (
        table.filter(col(key_cols[0]) <= max_sample_key)
        .orderBy(key_cols)
        .limit(num_samples)
        .agg(
            lit(table_name).alias("table_name"),
            from_json(lit(json.dumps(column_metadata)), COLUMN_LIST_TYPE).alias(
                "columns"
            ),
            sort_array(
                collect_list(struct(*key_cols, to_json(struct("*")).alias("json")))
            ).alias("samples"),
        )
    )
