"""Connected components by hooking and pointer jumping. Each step is a join, materialized to shared storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from macroframe.sources.scratch import materialize


def replace_with_roots(df: DataFrame, column: str, forest: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root in a ``(node, root)`` forest. Unmatched nodes are unchanged."""
    root_lookup = forest.select(col("node").alias(column), col("root").alias("_next"))
    return (
        df.join(root_lookup, column, "left")
        .withColumn(column, coalesce("_next", column))
        .select(df.columns)
    )


def flatten(forest: DataFrame) -> DataFrame:
    """Point every node in a ``(node, root)`` forest directly at the root of its tree. Each pass halves the depth."""
    forest = materialize(forest)
    while not forest.join(
        forest.select(col("node").alias("root")), "root", "left_semi"
    ).isEmpty():
        forest = materialize(replace_with_roots(forest, "root", forest))
    return forest


def merge_components(forest: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the trees of a flat forest along ``edges`` ``(a, b)`` between roots. The smallest node becomes the root.

    Each root hooks onto its smallest neighbor. A root that has no smaller neighbor and gains no child will have a
    smaller neighbor in the next pass, so the number of trees in a component at least halves every two passes.
    """
    while True:
        oriented_edges = edges.select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        )
        edges = materialize(oriented_edges.filter("a != b"))
        if edges.isEmpty():
            return forest
        new_roots = flatten(
            edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("root"))
        )
        forest = replace_with_roots(forest, "root", new_roots).unionByName(new_roots)
        edges = replace_with_roots(
            replace_with_roots(edges, "a", new_roots), "b", new_roots
        )
