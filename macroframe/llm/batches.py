"""Helpers for applying vectorized kernels to a column in size-limited slices."""

from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from macroframe.llm.expressions import temp_column_name

Kernel = Callable[[pa.Array], Mapping[str, object]]

# Intermediate arrays are tens of times larger than the input text; this size keeps them roughly within the CPU cache.
SLICE_BYTES = 1 << 19
ROW_OVERHEAD_BYTES = 256


class BroadcastObject:
    """An object of bounded size, broadcast with its code so the package need not be installed on executors."""

    def __init__(self, spark: SparkSession, value: Any):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> Any:
        return cloudpickle.loads(self._pickled.value)


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices, each exceeding ``target_size`` by at most the size of its last item."""
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def iter_batch_slices(*columns: pa.Array) -> Iterator[slice]:
    """Iterate over row slices of about ``SLICE_BYTES`` elements each, summed across the string or list columns."""
    sizes = np.full(len(columns[0]), ROW_OVERHEAD_BYTES)
    for values in columns:
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        sizes += length_func(values).fill_null(0).to_numpy()
    return split_by_size(sizes, SLICE_BYTES)


def repeat_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each index ``i`` ``counts[i]`` times. Return the indices and their zero-based positions in each run."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def to_list_array(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Group consecutive ``values`` into lists with lengths given by ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def apply_kernel(
    df: DataFrame, input_col: Column, kernel: Kernel, output_ddl: str
) -> DataFrame:
    """Apply ``kernel`` to slices of ``input_col`` and add its outputs as the ``output_ddl`` columns, matched by name.

    Only ``input_col`` is serialized to the Python workers, and no shuffle is needed.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch):
                outputs = kernel(batch[row_slice])
                yield pa.StructArray.from_arrays(
                    [pa.array(outputs[f.name], f.type) for f in fields], fields=fields
                )

    # Mark the UDF nondeterministic, or Spark would inline and re-evaluate it in every filter on its output.
    kernel_udf = arrow_udf(compute, schema).asNondeterministic()
    struct_name = temp_column_name()
    output_cols = {name: col(struct_name)[name] for name in schema.names}
    return (
        df.withColumn(struct_name, kernel_udf(input_col))
        .withColumns(output_cols)
        .drop(struct_name)
    )
