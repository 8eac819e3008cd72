"""Validation and arithmetic for embedding vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    get,
    lit,
    size,
    sort_array,
    sqrt,
    transform,
    when,
    zip_with,
)

from macroframe.functions.arrays import let
from macroframe.functions.numbers import INFINITY


def is_vector(embedding: Column, dimensions: int) -> Column:
    """Check that the array consists of exactly ``dimensions`` finite numbers. Never returns null."""
    # Nulls sort first and NaN sorts last, so checking both extremes validates the whole array.
    is_valid = (
        (size(embedding) == dimensions)
        & (get(sort_array(embedding), 0) > -INFINITY)
        & (array_max(embedding) < INFINITY)
    )
    return coalesce(is_valid, lit(False))


def squared_norm(vector: Column) -> Column:
    """Return the squared L2 norm, computed in double precision."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def unit_length(vector: Column) -> Column:
    """Return the L2-normalized vector as floats, or null for a zero vector."""

    def normalize(values: Column, norm: Column) -> Column:
        return when(norm > 0, transform(values, lambda x: (x / norm).cast("float")))

    return let(
        vector,
        lambda values: let(
            sqrt(squared_norm(values)), lambda norm: normalize(values, norm)
        ),
    )


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance, computed in double precision."""
    return squared_norm(zip_with(left, right, lambda a, b: a.cast("double") - b))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to the rows of a float64 matrix. Runs on executors."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
