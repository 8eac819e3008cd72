"""Reshape DataFrames between wide and long formats."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def summarize_measures(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    label: str = "measure",
    **aggregates: str,
) -> DataFrame:
    """Compute ``aggregates`` per group and measure. Each is SQL with ``{value}`` as a placeholder for the measure.

    The wide rows are aggregated first and only the results are unpivoted, which avoids multiplying
    the row count by the number of measures before the shuffle.
    """
    fields = ", ".join(
        f"{aggregate} AS {name}" for name, aggregate in aggregates.items()
    )
    wide = df.groupBy(*keys).agg(
        *(expr(f"struct({fields.format(value=name)}) AS {name}") for name in measures)
    )
    return wide.unpivot(list(keys), list(measures), label, "summary").select(
        *keys, label, "summary.*"
    )
