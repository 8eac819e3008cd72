"""Joins on key and date that pack daily rows into blocks to reduce shuffle size.

A row-level shuffle repeats the key on every row and separates consecutive days, whose values are mostly identical.
A block stores one key's days within a fixed date range as arrays, so it holds the key once and compresses well.
Input order affects only the size reduction, not the result.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    collect_list,
    date_from_unix_date,
    datediff,
    explode,
    flatten,
    floor,
    pmod,
    shiftright,
    struct,
    unix_date,
)
from pyspark.sql.types import StructType

from macroframe.parallelism import never_broadcast, spread_by

# A day's offset within its block fits in one byte.
BLOCK_DAYS = 128
BLOCKS_PER_BATCH = 256


def join_days(
    rows: DataFrame, tables: Sequence[DataFrame], key: Sequence[str]
) -> DataFrame:
    """Left join ``rows`` to each table on ``key`` and ``obs_date``. The join key must be unique in each table."""
    left_columns = _get_value_columns(rows, key)
    right_columns = {
        f"_days_{i}": _get_value_columns(table, key) for i, table in enumerate(tables)
    }

    def unpack(blocks: pa.RecordBatch) -> pa.RecordBatch:
        left_indices = _flat_day_indices(blocks["_day"])
        block_indices, day_offsets = np.divmod(left_indices, BLOCK_DAYS)
        dates = (
            blocks["_block"].to_numpy()[block_indices] * BLOCK_DAYS + day_offsets
        ).astype("<M8[D]")
        columns = {name: blocks[name].take(block_indices) for name in key} | {
            "obs_date": pa.array(dates)
        }
        columns |= {name: blocks[name].flatten() for name in left_columns}
        for days_column, names in right_columns.items():
            right_indices = _flat_day_indices(blocks[days_column])
            positions = np.full(len(blocks) * BLOCK_DAYS, -1)
            positions[right_indices] = np.arange(len(right_indices))
            match_indices = pa.array(
                positions[left_indices], mask=positions[left_indices] < 0
            )
            columns |= {
                name: blocks[name].flatten().take(match_indices) for name in names
            }
        return pa.record_batch(columns)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                unpack(batch.slice(i, BLOCKS_PER_BATCH))
                for i in range(0, len(batch), BLOCKS_PER_BATCH)
            )

    joined = _pack_partial_blocks(rows, key)
    fields = [rows.schema[name] for name in (*key, "obs_date", *left_columns)]
    for table, (days_column, names) in zip(tables, right_columns.items()):
        joined = joined.join(
            _build_blocks(table, key, days_column), [*key, "_block"], "left"
        )
        fields += [table.schema[name] for name in names]
    return joined.mapInArrow(unpack_batches, StructType(fields).toNullable())


def distinct_days(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``key`` and ``obs_date``."""
    blocks = _build_blocks(rows.select(*key, "obs_date"), key, "_days")
    days = blocks.withColumn("_day", explode(array_distinct("_days")))
    return days.select(
        *key,
        date_from_unix_date(F.col("_block") * BLOCK_DAYS + F.col("_day")).alias(
            "obs_date"
        ),
    )


def look_up_days(rows: DataFrame, table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left join like ``join_days``, for unordered rows that would not benefit from packing.

    Shuffles by 16-day bucket instead of by date, so the table's consecutive days stay in the same partition.
    """
    date_bucket = shiftright(unix_date("obs_date"), 4)
    aliases = {name: f"_their_{name}" for name in (*key, "_stretch")}
    right = table.withColumn("_stretch", date_bucket).withColumnsRenamed(
        aliases | {"obs_date": "_their_date"}
    )
    # Use datediff because Spark would add a plain date equality to the shuffle key.
    same_day = datediff("obs_date", "_their_date") == 0
    join_condition = [
        *(F.col(name) == F.col(alias) for name, alias in aliases.items()),
        same_day,
    ]
    joined = rows.withColumn("_stretch", date_bucket).join(
        never_broadcast(right), join_condition, "left"
    )
    return joined.select(*rows.columns, *_get_value_columns(table, key))


def _get_value_columns(rows: DataFrame, key: Sequence[str]) -> list[str]:
    return [name for name in rows.columns if name not in (*key, "obs_date")]


def _with_block_position(rows: DataFrame) -> DataFrame:
    epoch_day = unix_date("obs_date")
    block = floor(epoch_day / BLOCK_DAYS).cast("int")
    day_offset = pmod(epoch_day, BLOCK_DAYS).cast("tinyint")
    return rows.withColumns({"_block": block, "_day": day_offset})


def _flat_day_indices(days: pa.ListArray) -> np.ndarray:
    """Return the flat index of each day: ``row index * BLOCK_DAYS + day offset``."""
    lengths = days.value_lengths().fill_null(0).to_numpy()
    return (
        np.repeat(np.arange(len(days)) * BLOCK_DAYS, lengths)
        + days.flatten().to_numpy()
    )


def _pack_partial_blocks(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Pack a block's consecutive rows into arrays and repartition by block. A groupBy would sort all rows first."""
    block_key = [*key, "_block"]
    array_cols = ["_day", *_get_value_columns(rows, key)]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            is_boundary = np.zeros(len(batch) + 1, bool)
            is_boundary[[0, -1]] = True
            for col in batch.select(block_key).columns:
                is_boundary[1:-1] |= (
                    pc.not_equal(col[1:], col[:-1])
                    .fill_null(True)
                    .to_numpy(zero_copy_only=False)
                )
            offsets = pa.array(np.flatnonzero(is_boundary), pa.int32())
            lists = [
                pa.ListArray.from_arrays(offsets, batch[name]) for name in array_cols
            ]
            yield pa.record_batch(
                [*batch.select(block_key).take(offsets[:-1]).columns, *lists],
                [*block_key, *array_cols],
            )

    positioned = _with_block_position(rows).select(*block_key, *array_cols)
    schema = positioned.select(
        *block_key, *(array(name).alias(name) for name in array_cols)
    ).schema.toNullable()
    return spread_by(positioned.mapInArrow(pack_batches, schema), *block_key)


def _build_blocks(rows: DataFrame, key: Sequence[str], days: str) -> DataFrame:
    """Return one row per key and block, with value arrays aligned to the day offsets in the ``days`` column."""
    aliases = {"_day": days} | {name: name for name in _get_value_columns(rows, key)}
    grouped = (
        _pack_partial_blocks(rows, key)
        .groupBy(*key, "_block")
        .agg(collect_list(struct(*aliases)).alias("_pieces"))
    )
    arrays = (
        flatten(F.col("_pieces")[name]).alias(alias) for name, alias in aliases.items()
    )
    return never_broadcast(grouped.select(*key, "_block", *arrays))
