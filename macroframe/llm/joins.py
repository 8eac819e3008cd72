"""Helpers for joining lists of selected documents to the corpus."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from macroframe.llm.expressions import temp_column_name
from macroframe.operators.keys import bloom_filter_rows
from macroframe.parallelism import never_broadcast, spread_by, task_count
from macroframe.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 32


def prepare_corpus_join(df: DataFrame) -> DataFrame:
    """Materialize the narrow side of a corpus join and estimate its size.

    If it is small enough, broadcast it to avoid shuffling the texts. Otherwise a shuffle join is used.
    """
    df = materialize(df)
    size_bytes = (
        df.agg(F.sum(octet_length(to_json(struct("*"))) + _ROW_BYTES)).first()[0] or 0
    )
    return broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def salted_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Join a materialized, narrow ``df`` with arbitrary key skew to a wide ``lookup_df`` with one row per key.

    Spark splits skewed partitions by join input size, so it misses those with a small input and a large output.
    Keys with more rows than the per-task average are salted here, and their lookup row is replicated for each salt.
    There are fewer hot keys than tasks, which bounds the size of the broadcast hot key list.
    """
    rows_per_task = max(1, math.ceil(df.count() / task_count(df.sparkSession)))
    n_salts_col = temp_column_name()
    salt_col = temp_column_name()
    hot_keys = (
        df.groupBy(key)
        .agg(ceil(count("*") / rows_per_task).alias(n_salts_col))
        .filter(col(n_salts_col) > 1)
    )
    n_salts = coalesce(n_salts_col, lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return spread_by(
            side.join(broadcast(hot_keys), key, "left")
            .withColumn(salt_col, salt)
            .drop(n_salts_col),
            key,
            salt_col,
        )

    salted_df = add_salt(df, pmod(xxhash64(*df.columns), n_salts))
    replicated_df = add_salt(
        bloom_filter_rows(lookup_df, df, key), explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(never_broadcast(replicated_df), [key, salt_col]).drop(
        salt_col
    )
