"""Size-bounded sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64

# The pre-filter oversamples by this factor so that random variation rarely leaves too few rows.
OVERSAMPLING_FACTOR = 1.2


def uniform(*columns: str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2.0**53


def bounded_sample(df: DataFrame, sample_key: Column, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest ``sample_key``, a value produced by ``uniform``.

    Rows are pre-filtered within their partitions. A plain top-k would send ``max_rows`` rows from every task to a
    single task.
    """
    return (
        df.filter(sample_key * df.count() < OVERSAMPLING_FACTOR * max_rows)
        .orderBy(sample_key)
        .limit(max_rows)
    )
