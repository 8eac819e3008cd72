"""Column expressions shared by the corpus operators. All of them run in the JVM."""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from macroframe.functions.arrays import let


def temp_column_name() -> str:
    """Generate a random temporary column name to avoid collisions with input columns."""
    return (
        f"_{uuid.uuid4().hex[:12].translate(str.maketrans('0123456789', 'ghijklmnop'))}"
    )


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def content_hash(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text."""
    return unhex(sha2(text, 256))


def nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested Python value as a single literal, regardless of how many elements it has."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative ``combine`` function.

    The stride doubles in each pass (Hillis and Steele 1986); appending totals one by one would be quadratic.
    """

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            totals,
            lambda x, i: when(
                i >= stride, combine(get(totals, i - stride), x)
            ).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return let(values, scan)


def find_match_spans(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = length
) -> Column:
    """Return the leftmost non-overlapping matches of a pattern as ``(start, end, text)``. Matches must be non-empty.

    ``length_fn`` measures substring length, in code points by default. End offsets are exclusive.
    """

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        deltas = zip_with(
            gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
        )
        ends = when(
            size(matches) > 0, prefix_scan(deltas, lambda a, b: a + b)
        ).otherwise(F.array())
        return zip_with(
            ends,
            matches,
            lambda end, match: struct(
                (end - length_fn(match)).alias("start"),
                end.alias("end"),
                match.alias("text"),
            ),
        )

    return let(regexp_extract_all(text, pattern, 0), build_spans)
