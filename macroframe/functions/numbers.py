"""Numeric parsing of raw input cells. Anything that is not a finite number becomes null."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, lit, nullif, when

# An ASCII decimal with optional sign and exponent. A plain cast would also accept "7d", "0x1p4" and "NaN".
DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# Missing-value marker used in downloaded files.
MISSING_CELL = "."

INFINITY = float("inf")


def finite(name: str) -> Column:
    """Replace NaN and infinite values in the named column with null (Spark orders NaN above infinity)."""
    return expr(f"if(abs(`{name}`) < double('infinity'), `{name}`, null) AS `{name}`")


def strip_quotes(cell: Column) -> Column:
    """Strip leading and trailing single quotes."""
    return btrim(cell, lit("'"))


def to_number(text: Column) -> Column:
    """Parse a decimal string as a double, ignoring surrounding ASCII spaces. Return null if invalid or non-finite."""
    number = when(text.rlike(rf"\A *+{DECIMAL} *+\z"), text).cast("double")
    # Unlike a conditional, ``nullif`` evaluates its argument once, so the regex runs only once.
    return nullif(nullif(number, lit(INFINITY)), lit(-INFINITY))


def cell_value(cell: Column) -> Column:
    """Parse a downloaded cell as a number. Return null if it is missing or malformed."""
    return to_number(strip_quotes(cell))
