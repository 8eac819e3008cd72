"""Key lookups and primary key validation, since Parquet does not enforce key constraints."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    getbit,
    lit,
    pmod,
    shiftright,
    unix_date,
    xxhash64,
)

from macroframe.parallelism import never_broadcast, skew_join

# Maximum number of 64-bit words in the ``bloom_filter_rows`` bitmap (4 MB).
BITMAP_WORDS = 1 << 19


class PrimaryKeyError(ValueError):
    """Raised when rows to be written have a null or duplicate primary key."""


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that contain a null or are duplicated, with their ``row_count``."""
    has_null = reduce(or_, (col(name).isNull() for name in key))
    return (
        df.groupBy(*key)
        .agg(count("*").alias("row_count"))
        .filter(has_null | (col("row_count") > 1))
    )


def require_primary_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``df`` if its key is non-null and unique; otherwise raise ``PrimaryKeyError``."""
    if dict(df.dtypes).get(key[-1]) == "date" and _is_valid_date_key(df, key):
        return df
    violation = find_key_violations(df, key).first()
    if violation is not None:
        raise PrimaryKeyError(f"null or repeated key: {violation.asDict()}")
    return df


def mark_stored(df: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """Add ``is_stored``, indicating whether the row's key exists in ``stored``, where keys must be unique.

    The last key column must be a date. Stored dates are shuffled as 64-day bitmaps, and no keys are broadcast.
    """
    *key_prefix, date_column = key
    word, bit = _word_and_bit(date_column)
    bitmaps = _build_date_bitmaps(stored, key).drop("_rows")
    joined = skew_join(
        never_broadcast(df.withColumn("_word", word)),
        bitmaps,
        [*key_prefix, "_word"],
        "left",
    )
    return joined.select(
        *df.columns, getbit("_bits", bit).eqNullSafe(1).alias("is_stored")
    )


def bloom_filter_rows(df: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
    """Filter ``df`` to rows whose ``column`` value may occur in ``lookup``, without shuffling ``df``.

    Broadcasts a single-hash Bloom filter of bounded size. The false positive rate is about 3% for a million
    values and rises with more, but there are no false negatives.
    """
    hashed = xxhash64(column)
    word = pmod(shiftright(hashed, 6), BITMAP_WORDS)
    bit = pmod(hashed, 64).cast("int")
    bitmap = lookup.groupBy(word.alias("_word")).agg(_bitmap_agg(bit))
    return df.join(
        broadcast(bitmap),
        (word == col("_word")) & (getbit("_bits", bit) == 1),
        "left_semi",
    )


def _is_valid_date_key(df: DataFrame, key: Sequence[str]) -> bool:
    """Check that a key ending in a date column is non-null and unique, without shuffling one row per day."""
    has_null = reduce(or_, (col(name).isNull() for name in (*key[:-1], "_word")))
    return (
        _build_date_bitmaps(df, key)
        .filter(has_null | (bit_count("_bits") < col("_rows")))
        .isEmpty()
    )


def _build_date_bitmaps(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a date bitmap (``_bits``) and row count (``_rows``) per key prefix and 64-day range (``_word``)."""
    *key_prefix, date_column = key
    word, bit = _word_and_bit(date_column)
    return df.groupBy(*key_prefix, word.alias("_word")).agg(
        _bitmap_agg(bit), count("*").alias("_rows")
    )


def _word_and_bit(date_column: str) -> tuple[Column, Column]:
    epoch_day = unix_date(date_column)
    return shiftright(epoch_day, 6), pmod(epoch_day, 64)


def _bitmap_agg(bit: Column) -> Column:
    return bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit)).alias("_bits")
