"""Date parsing, formatting and range predicates.

Range predicates compare the column directly with constants so they are pushed down to the Parquet scan;
``year(column) = 2022`` would prevent predicate pushdown.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    date_add,
    dayofmonth,
    floor,
    lit,
    make_dt_interval,
    month,
    substring,
    trunc,
    when,
)

ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Staging files store dates as midnight timestamps.
MIDNIGHT = " 00:00:00"


def parse_date(text: Column, suffix: str = "") -> Column:
    """Parse a date formatted exactly as ``YYYY-MM-DD`` plus ``suffix``. Return null if malformed or invalid."""
    return when(
        text.rlike(rf"\A{ISO_DATE}\Q{suffix}\E\z"),
        substring(text, 1, 10).try_cast("date"),
    )


def format_date(date_col: Column, suffix: str = "") -> Column:
    """Format a date as ``YYYY-MM-DD`` plus ``suffix``. Inverse of ``parse_date``."""
    return concat(date_col.cast("string"), lit(suffix))


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that is independent of the session and system time zones."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_interval(seconds: int) -> Column:
    """Return a day-time interval of the given number of seconds."""
    return make_dt_interval(secs=lit(seconds))


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, independent of the session time zone."""
    elapsed = timestamp - timestamp_ntz_literal(datetime.min)
    return floor(elapsed.cast("bigint") / bucket_seconds)


def month_start(date_col: Column, month_offset: int = 0) -> Column:
    """Truncate a date to the start of its month, optionally shifted by ``month_offset`` months."""
    first_day = trunc(date_col, "month")
    return add_months(first_day, month_offset) if month_offset else first_day


def shift_months(date_col: Column, months: int, overflow: bool = False) -> Column:
    """Shift a date by ``months``, preserving the day of the month.

    A day past the end of the target month is clamped to its last day or, with ``overflow``, rolls over into the
    next month as in SQLite. Six months before 31 August 2023 is 28 February, or 3 March with ``overflow``.
    """
    if overflow:
        return date_add(month_start(date_col, months), dayofmonth(date_col) - 1)
    return add_months(date_col, months)


def month_number(date_col: Column) -> Column:
    """Return a sequential month index, for range window frames over calendar months."""
    return F.year(date_col) * 12 + month(date_col)


def in_range(
    date_col: Column, start: date | Column | None, end: date | Column | None
) -> Column:
    """Check whether a date is in the half-open range ``[start, end)``. None means unbounded on that side."""
    start_condition = lit(True) if start is None else date_col >= start
    return start_condition if end is None else start_condition & (date_col < end)


def in_year(date_col: Column, year: int) -> Column:
    """Check whether a date is in the given calendar year."""
    return date_col.between(date(year, 1, 1), date(year, 12, 31))
