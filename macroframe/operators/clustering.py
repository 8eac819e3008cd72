"""k-means over an ``embedding`` column. Only the centres, ``k`` vectors, ever leave the executors."""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct

from macroframe.functions.nearest import find_nearest_neighbours
from macroframe.functions.vectors import as_matrix
from macroframe.sources.scratch import materialize

SEED = 1
MAX_ITERATIONS = 200
VECTORS_PER_TASK = 200_000
MIN_TASKS = 8
SAMPLES_PER_CELL = 64
CELL_ITERATIONS = 4


def nearest_centre(embedding: Column, centres: np.ndarray) -> Column:
    """The ``index`` of the nearest centre and the squared ``distance`` to it."""

    @arrow_udf("index int, distance double")
    def assign(vectors: pa.Array) -> pa.Array:
        _, index, distance = find_nearest_neighbours(as_matrix(vectors), centres, 1)
        return pa.StructArray.from_arrays(
            [index.astype(np.int32), distance], ["index", "distance"]
        )

    return assign(embedding)


def fit_centres(vectors: DataFrame, k: int) -> np.ndarray:
    """Centres of ``k`` non-empty clusters (fewer only with fewer distinct vectors), refined until stable.

    Copies are folded into one weighted vector. Seeding depends on how rows are laid out, so the layout is
    derived from the data alone, and the same vectors give the same centres on any cluster.
    """
    distinct = materialize(
        vectors.groupBy("embedding").agg(F.count("*").cast("double").alias("copies"))
    )
    count = distinct.count()
    if count <= k:
        return np.array(
            sorted(row.embedding for row in distinct.take(k)), dtype=np.float64
        )

    tasks = max(MIN_TASKS, math.ceil(count / VECTORS_PER_TASK))
    laid_out = distinct.repartition(tasks, "embedding").sortWithinPartitions(
        "embedding"
    )
    centres = _fit(
        laid_out,
        KMeans(k=k, seed=SEED, maxIter=MAX_ITERATIONS, tol=1e-5, weightCol="copies"),
    )
    return _reseed_empty_clusters(distinct, centres, k)


def fit_approximate_centres(vectors: DataFrame, count: int, k: int) -> np.ndarray:
    """Up to ``k`` distinct centres that split ``count`` vectors into cells, learnt quickly from a sample."""
    sample = vectors.sample(fraction=min(1.0, SAMPLES_PER_CELL * k / count), seed=SEED)
    return np.unique(
        _fit(
            sample, KMeans(k=k, seed=SEED, maxIter=CELL_ITERATIONS, initMode="random")
        ),
        axis=0,
    )


def _fit(vectors: DataFrame, estimator: KMeans) -> np.ndarray:
    return np.array(
        estimator.fit(
            vectors.withColumn("features", array_to_vector("embedding"))
        ).clusterCenters()
    )


def _reseed_empty_clusters(
    vectors: DataFrame, centres: np.ndarray, k: int
) -> np.ndarray:
    """While fewer than ``k`` centres have members, make the worst-served vector a centre of its own."""
    while True:
        assigned = vectors.select(
            "embedding", nearest_centre(col("embedding"), centres).alias("centre")
        )
        worst = F.max(struct("centre.distance", "embedding")).alias("worst")
        clusters = sorted(assigned.groupBy("centre.index").agg(worst).collect())
        centres = centres[[cluster["index"] for cluster in clusters]]
        if len(centres) == k:
            return centres
        centres = np.vstack(
            [centres, max(cluster.worst for cluster in clusters).embedding]
        )
