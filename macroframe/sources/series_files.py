"""Parse raw downloads: one CSV file per series, with the header ``DATE,<ticker>`` and no quoting."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    instr,
    lit,
    locate,
    posexplode,
    regexp_count,
    split,
    substring,
    substring_index,
    when,
)

from macroframe.defaults import LOAD_START
from macroframe.functions.dates import parse_date
from macroframe.functions.numbers import cell_value
from macroframe.functions.text import has_text

ACCEPTED = "accepted"

# Deduplication order: for each series and date, the cell that sorts last by these columns is the latest.
CELL_VERSION = ["fetched_at", "file_id", "line_no"]


def classify_files(files_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Split each file into ``lines`` and assign a ``status``: unlisted, empty, bad_header or accepted."""
    joined_df = files_df.join(
        catalog.select("series_id", "target_table", "ticker"), "series_id", "left"
    )
    status = (
        when(col("ticker").isNull(), "unlisted")
        .when(~has_text(col("csv_text")), "empty")
        .when(get("lines", 0) != concat(lit("DATE,"), "ticker"), "bad_header")
        .otherwise(ACCEPTED)
    )
    return joined_df.withColumn("lines", split("csv_text", r"\r?\n")).select(
        "file_id",
        "series_id",
        "fetched_at",
        "target_table",
        "lines",
        status.alias("status"),
    )


def line_date(line: Column) -> Column:
    """Parse a line's date. Return null unless the line has exactly two fields and the first is a valid date."""
    has_two_fields = (instr(line, ",") == 11) & (locate(",", line, 12) == 0)
    return when(has_two_fields, parse_date(substring(line, 1, 10)))


def parse_lines(classified_df: DataFrame) -> DataFrame:
    """Parse ``classify_files`` output into one row per data line of an accepted file and one per rejected file.

    ``reason`` is null for valid lines. Otherwise it holds the rejection reason, and ``line`` holds the raw text.
    """
    is_accepted = col("status") == ACCEPTED
    lines_to_parse = when(is_accepted, col("lines")).otherwise(array(get("lines", 0)))
    lines_df = (
        classified_df.select(
            "file_id",
            "series_id",
            "fetched_at",
            "status",
            posexplode(lines_to_parse).alias("index", "line"),
        )
        .filter(~is_accepted | ((col("index") > 0) & (col("line") != "")))
        .withColumn("obs_date", when(is_accepted, line_date(col("line"))))
    )
    is_valid = col("obs_date").isNotNull()
    rejection_reason = (
        when(~is_accepted, col("status"))
        .when(regexp_count("line", lit(",")) != 1, "bad_field_count")
        .otherwise("bad_date")
    )
    return lines_df.select(
        "file_id",
        (col("index") + 1).alias("line_no"),
        "series_id",
        "fetched_at",
        "obs_date",
        cell_value(substring_index("line", ",", -1)).alias("value"),
        when(~is_valid, rejection_reason).alias("reason"),
        when(~is_valid, col("line")).alias("line"),
    )


def valid_cells(lines_df: DataFrame, today: date) -> DataFrame:
    """Return valid parsed lines within the load date range. Rows with null values are kept to mark gaps to fill."""
    should_load = col("reason").isNull() & col("obs_date").between(LOAD_START, today)
    return lines_df.filter(should_load).drop("reason", "line")


def invalid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the parsed rows for rejected files and malformed lines."""
    return lines_df.filter(col("reason").isNotNull()).drop("obs_date", "value")
