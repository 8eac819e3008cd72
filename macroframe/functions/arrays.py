"""Array expressions that are not built into Spark."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    get,
    lit,
    sequence,
    shiftright,
    sort_array,
    transform,
    when,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly or inside lambdas."""
    return transform(array(value), func)[0]


def sorted_median(values: Column) -> Column:
    """Return the exact median of a sorted array without nulls, or null if the array is empty."""
    size = F.size(values)
    return (
        get(values, shiftright(size - 1, 1)) / 2 + get(values, shiftright(size, 1)) / 2
    )


def histogram(buckets: Column, num_buckets: int) -> Column:
    """Count occurrences of each bucket index below ``num_buckets``, using one sort instead of a pass per bucket.

    Bucket indices are mapped to odd numbers and sorted together with even sentinels. Each count is the
    number of elements between two adjacent sentinels.
    """
    sentinels = sequence(lit(0), lit(2 * num_buckets), lit(2))
    merged = sort_array(
        concat(sentinels, transform(buckets, lambda bucket: 2 * bucket + 1))
    )
    sentinel_positions = array_compact(
        transform(merged, lambda value, pos: when(value % 2 == 0, pos))
    )

    def count_between(positions: Column) -> Column:
        return transform(
            F.slice(positions, 2, num_buckets), lambda pos, i: pos - positions[i] - 1
        )

    return let(sentinel_positions, count_between)
