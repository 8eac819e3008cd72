"""Starter examples for seeding a new installation: a question and its SQL for each named report."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, explode, lit

from macroframe.defaults import TODAY
from macroframe.functions.dates import timestamp_ntz_literal
from macroframe.operators.area_sql import StatementRunner
from macroframe.operators.embedding import EmbeddingModel, hashed_token_model
from macroframe.operators.examples import DOCUMENT_KEY, latest_example_documents
from macroframe.operators.ranking import number_rows
from macroframe.operators.reshape import union_all
from macroframe.plans.reports.named import SHORT_MATURITIES
from macroframe.plans.retrieval.vector_table import search_by_text, store_vector_table
from macroframe.schemas import MATURITIES, SCHEMAS
from macroframe.session import create_small_df
from macroframe.sources.scratch import job_folder, materialize
from macroframe.sources.tables import queryable_tables, read_table
from macroframe.sources.versioned import VersionedTable

_THIS_YEAR = "trunc(:today, 'year')"
_LAST_YEAR = "year(obs_date) = year(:today) - 1"


def _aggregate_sql(table: str, agg_expr: str, date_filter: str, alias: str) -> str:
    return f"SELECT area_id, {agg_expr} FILTER (WHERE {date_filter}) AS {alias} FROM {table} GROUP BY area_id"


def _unpivot_maturities_sql(maturities: tuple[str, ...]) -> str:
    pairs = ", ".join(f"'{name}', {name}" for name in maturities)
    return f"LATERAL VIEW stack({len(maturities)}, {pairs}) yields AS maturity, rate"


# Maps each report name to a question and a SQL statement that returns the report's rows for one area.
STARTER_EXAMPLES = {
    "peak_unemployment": (
        "How high did unemployment climb last year?",
        _aggregate_sql("economic_indicators", "max(unrate)", _LAST_YEAR, "max_unrate"),
    ),
    "prior_month_production": (
        "What did the drilling output index average in the month before this one?",
        _aggregate_sql(
            "production_data",
            "avg(ipn213111s)",
            "trunc(obs_date, 'month') = add_months(trunc(:today, 'month'), -1)",
            "mean_production",
        ),
    ),
    "lowest_ten_year_yields": (
        "On which five days since January was the ten-year yield lowest?",
        "SELECT area_id, row_number() OVER (ORDER BY dgs10 NULLS LAST, obs_date) AS place, obs_date, dgs10 "
        f"FROM yield_curve_prices WHERE obs_date >= {_THIS_YEAR} ORDER BY place LIMIT 5",
    ),
    "quarter_indicators": (
        "Give me every indicator for each day of the first quarter.",
        f"SELECT * FROM economic_indicators WHERE obs_date >= {_THIS_YEAR} "
        f"AND obs_date < add_months({_THIS_YEAR}, 3) ORDER BY obs_date",
    ),
    "latest_saudi_production": (
        "What is the newest figure for Saudi oil output?",
        "SELECT area_id, obs_date, saungdpmombd FROM production_data ORDER BY obs_date DESC LIMIT 1",
    ),
    "recession_unemployment": (
        "Where did unemployment stand when the latest recession began and when it ended?",
        "SELECT area_id, obs_date, unrate, obs_date <=> began AS is_start, obs_date <=> ended AS is_end "
        "FROM economic_indicators, (SELECT max(start_date) AS began, max(end_date) AS ended FROM business_cycles "
        "WHERE phase = 'Contraction') WHERE obs_date IN (began, ended) ORDER BY obs_date",
    ),
    "mean_participation": (
        "What was mean labour force participation last year?",
        _aggregate_sql(
            "economic_indicators", "avg(civpart)", _LAST_YEAR, "mean_civpart"
        ),
    ),
    "recent_two_year_yields": (
        "How has the two-year yield moved from day to day in the past six months?",
        "SELECT area_id, obs_date, row_number() OVER (ORDER BY obs_date) AS row_no, dgs2, "
        "dgs2 - lag(dgs2) OVER (ORDER BY obs_date) AS dgs2_change "
        "FROM yield_curve_prices WHERE obs_date >= add_months(:today, -6) ORDER BY obs_date",
    ),
    "peak_qatar_production": (
        "At what level did production in Qatar peak last year?",
        _aggregate_sql(
            "production_data", "max(qatngdpmombd)", _LAST_YEAR, "max_production"
        ),
    ),
    "longest_expansions": (
        "Which three expansions since 2000 lasted longest?",
        "SELECT area_id, row_number() OVER (ORDER BY duration_days DESC, start_date) AS place, start_date, end_date, "
        "duration_days FROM (SELECT DISTINCT area_id, start_date, end_date, datediff(end_date, start_date) AS "
        "duration_days FROM business_cycles WHERE phase = 'Expansion' AND start_date >= '2000-01-01' "
        "AND end_date IS NOT NULL) ORDER BY place LIMIT 3",
    ),
    "median_short_rates": (
        "What was the median of each short-term rate last year?",
        f"SELECT area_id, maturity, count(rate) FILTER (WHERE {_LAST_YEAR}) AS day_count, "
        f"median(rate) FILTER (WHERE {_LAST_YEAR}) AS median_yield "
        f"FROM yield_curve_prices {_unpivot_maturities_sql(SHORT_MATURITIES)} GROUP BY area_id, maturity ORDER BY maturity",
    ),
    "last_cycle_yield_curve": (
        "What did the yield curve look like on average over the last full business cycle?",
        "WITH cycle AS (SELECT down.start_date AS cycle_start, up.end_date AS cycle_end "
        "FROM business_cycles down JOIN business_cycles up ON up.start_date = down.end_date "
        "WHERE down.phase = 'Contraction' AND up.phase = 'Expansion' "
        "AND down.start_date IS NOT NULL AND up.end_date IS NOT NULL ORDER BY 1 DESC, 2 DESC LIMIT 1) "
        "SELECT area_id, maturity, cycle_start, cycle_end, count(rate) AS day_count, avg(rate) AS mean_yield "
        "FROM yield_curve_prices JOIN cycle ON obs_date >= cycle_start AND obs_date < cycle_end "
        f"{_unpivot_maturities_sql(MATURITIES)} GROUP BY ALL ORDER BY maturity",
    ),
}


def add_starter_examples(
    tables: dict[str, DataFrame], location: str, model: EmbeddingModel, today: date
) -> DataFrame:
    """Append missing starter examples to ``sql_examples`` under ``location`` and return the updated table.

    Covers every area in ``tables``. Existing examples are kept and take precedence over a starter with the same
    question. The vector table is rebuilt from all examples.
    """
    areas = union_all(df.select("area_id") for df in tables.values()).distinct()
    spark = areas.sparkSession
    examples_table = VersionedTable(
        spark, f"{location}/sql_examples", SCHEMAS["sql_examples"]
    )
    rows = [(name, *starter) for name, starter in STARTER_EXAMPLES.items()]
    starters = create_small_df(
        spark, rows, "query_name string, question string, sql_query string"
    ).withColumns(
        {
            "embedding": model.embed(col("question")),
            "added_at": timestamp_ntz_literal(datetime.combine(today, time())),
        }
    )
    expected = areas.withColumn(
        "query_name", explode(lit(list(STARTER_EXAMPLES)))
    ).join(broadcast(starters), "query_name")
    missing = materialize(
        expected.join(examples_table.read(), DOCUMENT_KEY, "left_anti")
    )
    max_id = (
        examples_table.read().select(coalesce(F.max("example_id"), lit(0))).scalar()
    )
    numbered = number_rows(missing, ["area_id", "query_name"], "number")
    examples_table.append(numbered.withColumn("example_id", max_id + col("number")))
    store_vector_table(examples_table.read(), location, model)
    return examples_table.read()


def seed_examples(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    model: EmbeddingModel = hashed_token_model(),
    today: date = TODAY,
) -> DataFrame:
    """Seed every area with the starter examples and smoke-test their routing and SQL.

    Returns each example with ``routed_query`` (the report its question is routed to), plus the
    ``row_count`` and JSON ``answer`` from running its stored SQL for the area.
    """
    location = job_folder(spark, location)
    tables = queryable_tables(spark, data_dir)
    examples = add_starter_examples(tables, location, model, today)
    is_starter = col("question").isin(
        [question for question, _ in STARTER_EXAMPLES.values()]
    )
    starters = latest_example_documents(examples.filter(is_starter)).withColumnRenamed(
        "example_id", "question_id"
    )

    top_hits = search_by_text(
        starters, read_table(spark, location, "vector_table"), model, k=1
    )
    routes = top_hits.join(examples, "example_id").select(
        "question_id", col("query_name").alias("routed_query")
    )
    results = StatementRunner(spark, tables, today).run(
        starters.withColumn("sql", col("sql_query"))
    )
    return results.join(routes, "question_id", "left").select(
        "area_id",
        "query_name",
        "question",
        "sql_query",
        "routed_query",
        "row_count",
        col("result").alias("answer"),
    )
