"""Table names, keys and schemas.

An *area* is a country, region or market. Its series fall into three *groups*, one for each daily
table, and a series populates the measure column whose upper-cased name matches its ticker.
"""

from dataclasses import dataclass

DAY_KEY = ["area_id", "obs_date"]
GROUP_KEY = ["area_id", "target_table"]
OBSERVATION_KEY = ["series_id", "obs_date"]

EXPANSION = "Expansion"
CONTRACTION = "Contraction"

# The measure columns of the three daily tables, in schema order.
INDICATOR_MEASURES = ("unrate", "payems", "icsa", "civpart", "indpro")
MATURITIES = (
    "dgs1mo",
    "dgs3mo",
    "dgs6mo",
    "dgs1",
    "dgs2",
    "dgs3",
    "dgs5",
    "dgs7",
    "dgs10",
    "dgs20",
    "dgs30",
)
PRODUCTION_MEASURES = (
    "saungdpmombd",
    "arengdpmombd",
    "irnngdpmombd",
    "saunxgo",
    "qatngdpmombd",
    "kazngdpmombd",
    "irqnxgo",
    "irnnxgo",
    "kwtngdpmombd",
    "ipn213111s",
    "pcu213111213111",
    "dpccrv1q225sbea",
)

# The order in which production series are fetched and staged: the table's last measure comes fifth.
PRODUCTION_FETCH_ORDER = (
    "saungdpmombd",
    "arengdpmombd",
    "irnngdpmombd",
    "saunxgo",
    "dpccrv1q225sbea",
    "qatngdpmombd",
    "kazngdpmombd",
    "irqnxgo",
    "irnnxgo",
    "kwtngdpmombd",
    "ipn213111s",
    "pcu213111213111",
)

# The term of each maturity, in years.
MATURITY_YEARS = (1 / 12, 0.25, 0.5, 1, 2, 3, 5, 7, 10, 20, 30)


@dataclass(frozen=True)
class DailyTable:
    """A wide table with one row per area and calendar day."""

    name: str
    measures: tuple[str, ...]
    fetch_order: tuple[str, ...]

    @property
    def tickers(self) -> list[str]:
        return [name.upper() for name in self.measures]

    @property
    def schema(self) -> str:
        return ", ".join(
            [
                "area_id bigint",
                "obs_date date",
                *(f"{name} double" for name in self.measures),
            ]
        )


INDICATORS = DailyTable("economic_indicators", INDICATOR_MEASURES, INDICATOR_MEASURES)
YIELDS = DailyTable("yield_curve_prices", MATURITIES, MATURITIES)
PRODUCTION = DailyTable("production_data", PRODUCTION_MEASURES, PRODUCTION_FETCH_ORDER)
DAILY_TABLES = (INDICATORS, YIELDS, PRODUCTION)

NUMBERED_CYCLES_SCHEMA = "area_id bigint, cycle_no int, peak_month date, trough_month date, start_date date, end_date date, phase string"

SCHEMAS = {
    **{table.name: table.schema for table in DAILY_TABLES},
    "business_cycles": (
        "cycle_id bigint, area_id bigint, peak_month date, trough_month date, "
        "start_date date, end_date date, phase string"
    ),
    "series_catalog": (
        "series_id bigint, area_id bigint, target_table string, ticker string, "
        "fetch_position int, frequency string"
    ),
    "series_observations": "series_id bigint, obs_date date, raw_value string, fetched_at timestamp_ntz",
    "series_files": "file_id bigint, series_id bigint, fetched_at timestamp_ntz, csv_text string",
    "staged_lines": (
        "area_id bigint, target_table string, staged_at timestamp_ntz, line_no int, csv_line string"
    ),
    "sql_examples": (
        "example_id bigint, area_id bigint, added_at timestamp_ntz, question string, "
        "sql_query string, query_name string, embedding array<float>"
    ),
    "user_questions": (
        "question_id bigint, area_id bigint, session_id string, asked_at timestamp_ntz, "
        "question string, embedding array<float>, reviewed_query string"
    ),
    "chat_messages": (
        "message_id bigint, session_id string, sent_at timestamp_ntz, logged_at timestamp_ntz, payload string"
    ),
    "finance_articles": "article_id bigint, page_url string, headline string, article_text string",
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
