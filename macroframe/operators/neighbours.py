"""Nearest neighbour search by squared Euclidean distance.

Queries have columns ``query_id`` and ``embedding``; candidates have ``candidate_id`` and ``embedding``.
Vectors must be finite and of equal dimension. Hits are rows of (``query_id``, ``candidate_id``, ``distance``,
``hit_no``), ranked nearest first, with ties broken by the lower candidate id.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    rint,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from macroframe.functions.nearest import (
    MATMUL_ERROR_BOUND,
    STRIP_CELLS,
    limit_duplicate_vectors,
    find_bidirectional_neighbours,
    find_nearest_neighbours,
    rank_within_groups,
    approximate_squared_distances,
    squared_norms,
)
from macroframe.functions.vectors import as_matrix
from macroframe.operators.clustering import nearest_centre, fit_approximate_centres
from macroframe.operators.ranking import top_k
from macroframe.operators.tiles import TileSide, search_tiles
from macroframe.parallelism import skew_join, spread_by
from macroframe.sources.scratch import materialize, materialize_all

TILE_ROWS = 4096
CELL_ROWS = 128
_HIT_SCHEMA = "query_id bigint, candidate_id bigint, distance double"

# Centroids are sent to every task, so cap the size of the centroid matrix (16 MB).
MAX_CENTROID_ELEMENTS = 1 << 21

# Cells are grouped into regions so that a query is shuffled once per region instead of once per probed cell.
REGIONS = 16
REGION_BATCH_ROWS = 1 << 16
REGION_SHARD_ELEMENTS = 1 << 22


def nearest_within(
    queries: DataFrame,
    candidates: DataFrame,
    scope: Sequence[str],
    k: int,
    tile_rows: int = TILE_ROWS,
    decimals: int | None = None,
) -> DataFrame:
    """Return each query's exact ``k`` nearest neighbours among candidates matching on the ``scope`` columns.

    A query that appears in several scopes gets the top ``k`` across all of them. If ``decimals`` is set, distances
    that are equal when rounded to that many decimal places are treated as ties.
    """

    def search(batch: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("candidate_id")
        vectors = as_matrix(shard["embedding"])
        eligible = limit_duplicate_vectors(vectors, k)
        query_idx, hit_idx, distances = find_nearest_neighbours(
            as_matrix(batch["embedding"]), vectors[eligible], k, decimals
        )
        return pa.table(
            {
                "query_id": batch["query_id"].take(query_idx),
                "candidate_id": shard["candidate_id"].take(eligible[hit_idx]),
                "distance": distances,
            }
        )

    hits = search_tiles(
        TileSide(
            queries.select(*scope, "query_id", "embedding"), "query_id", tile_rows
        ),
        TileSide(
            candidates.select(*scope, "candidate_id", "embedding"),
            "candidate_id",
            tile_rows,
        ),
        scope,
        search,
        _HIT_SCHEMA,
    )
    return _top_k_hits(hits, k, decimals)


def nearest_in_collection(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    dimensions: int,
    radius_factor: float = 1.0,
    cell_rows: int = CELL_ROWS,
    mutual: bool = False,
) -> DataFrame:
    """Return each query's ``k`` nearest candidates, using an inverted file (IVF) search to avoid a cross join.

    Query vectors are deduplicated, and at most ``k`` copies of each candidate vector are kept. Candidates are
    partitioned into k-means cells of about ``cell_rows`` rows or more. Each query searches its own cell, then
    probes cells whose boundary is within ``radius_factor`` times the distance to its current k-th hit. A factor
    of 1 is exact, since no skipped cell can contain a closer hit; lower values trade recall for speed.

    Set ``mutual`` for a self-join, where queries and candidates have the same vectors and ids. Cells that heavily
    probe each other are then compared once for both directions, which helps when few cells can be pruned.
    """
    candidates, unique_queries = materialize_all(
        top_k(candidates, ["embedding"], ["candidate_id"], k).drop("place"),
        queries.groupBy("embedding").agg(F.min("query_id").alias("query_id")),
    )
    count = candidates.count()
    num_cells = 2 + min(
        count // cell_rows, 4 * math.isqrt(count), MAX_CENTROID_ELEMENTS // dimensions
    )
    centroids = (
        fit_approximate_centres(candidates, count, num_cells)
        if count
        else np.zeros((1, dimensions))
    )
    hits = _search_cells(
        unique_queries, candidates, centroids, k, radius_factor, mutual
    )

    hits_by_vector = hits.join(unique_queries, "query_id").drop("query_id")
    return queries.join(hits_by_vector, "embedding").select(hits.columns)


def _search_cells(
    queries: DataFrame,
    candidates: DataFrame,
    centroids: np.ndarray,
    k: int,
    radius_factor: float,
    mutual: bool,
) -> DataFrame:
    cell = nearest_centre(col("embedding"), centroids)["index"]
    queries, candidates = materialize_all(
        queries.withColumn("cell", cell), candidates.withColumn("cell", cell)
    )

    hits = materialize(nearest_within(queries, candidates, ["cell"], k))
    kth_hits = hits.filter(col("hit_no") == k).select(
        "query_id", col("distance").alias("bound")
    )
    bounded = queries.join(kth_hits, "query_id", "left").withColumn(
        "bound", coalesce("bound", lit(math.inf))
    )
    probes = materialize(
        bounded.withColumn(
            "visited", _cells_within_radius(sqrt("bound") * radius_factor, centroids)
        )
    )
    if mutual:
        cell_pairs = materialize(_find_cell_pairs(probes))
        hits = hits.unionByName(
            _search_cell_pairs(candidates, probes, cell_pairs, k),
            allowMissingColumns=True,
        )
        searched_cells = cell_pairs.groupBy("cell").agg(
            collect_list("twin").alias("settled")
        )
        pending_cells = array_except("visited", coalesce("settled", array()))
        probes = (
            skew_join(probes, searched_cells, "cell", "left")
            .withColumn("visited", pending_cells)
            .drop("settled")
        )
        probes = materialize(probes.filter(size("visited") > 0))
    return _top_k_hits(
        hits.drop("hit_no").unionByName(
            _search_probed_cells(probes, candidates, k, centroids.shape[1])
        ),
        k,
    )


def _search_probed_cells(
    probes: DataFrame, candidates: DataFrame, k: int, dimensions: int
) -> DataFrame:
    """Search each query's ``visited`` cells and return its ``k`` nearest candidates within ``bound``, per tile."""

    def search(batch: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("cell", "ascending"), ("candidate_id", "ascending")])
        ids = shard["candidate_id"].to_numpy()
        cells = shard["cell"].to_numpy()
        queries = as_matrix(batch["embedding"])
        bounds = batch["bound"].to_numpy()
        visited = batch["visited"].combine_chunks()
        probe_rows = np.repeat(np.arange(len(batch)), visited.value_lengths())
        probe_cells = visited.flatten().to_numpy()

        hits = [(probe_rows[:0], ids[:0], bounds[:0])]
        for cell in np.intersect1d(cells, probe_cells):
            start, end = np.searchsorted(cells, [cell, cell + 1])
            query_rows = probe_rows[probe_cells == cell]
            vectors = as_matrix(shard["embedding"][start:end])
            eligible = limit_duplicate_vectors(vectors, k)
            query_idx, neighbours, distances = find_nearest_neighbours(
                queries[query_rows], vectors[eligible], k
            )
            in_bound = distances <= bounds[query_rows[query_idx]]
            hits.append(
                (
                    query_rows[query_idx[in_bound]],
                    ids[start + eligible[neighbours[in_bound]]],
                    distances[in_bound],
                )
            )

        query_idx, neighbours, distances = map(np.concatenate, zip(*hits))
        order = np.lexsort((neighbours, distances, query_idx))
        top_idx = order[rank_within_groups(query_idx[order]) < k]
        query_ids = batch["query_id"].take(query_idx[top_idx])
        return pa.table(
            {
                "query_id": query_ids,
                "candidate_id": neighbours[top_idx],
                "distance": distances[top_idx],
            }
        )

    regions = array_distinct(transform("visited", lambda cell: cell % REGIONS))
    region_cells = F.filter(
        "visited", lambda cell: cell % REGIONS == col("region")
    ).alias("visited")
    region_probes = probes.withColumn("region", explode(regions))
    region_probes = region_probes.select(
        "region", "query_id", "embedding", "bound", region_cells
    )
    members = candidates.select(
        (col("cell") % REGIONS).alias("region"), "cell", "candidate_id", "embedding"
    )
    shard_rows = REGION_SHARD_ELEMENTS // dimensions
    query_side = TileSide(region_probes, "query_id", min(REGION_BATCH_ROWS, shard_rows))
    return search_tiles(
        query_side,
        TileSide(members, "candidate_id", shard_rows),
        ["region"],
        search,
        _HIT_SCHEMA,
    )


def _find_cell_pairs(probes: DataFrame) -> DataFrame:
    """Return ``(cell, twin)`` pairs, in both orders, where probing each other costs more than one full comparison."""
    cell_sizes = probes.groupBy("cell").agg(F.count("*").alias("size"))
    probe_counts = (
        probes.select("cell", explode("visited").alias("twin"))
        .groupBy("cell", "twin")
        .count()
    )
    pair_window = Window.partitionBy(least("cell", "twin"), greatest("cell", "twin"))
    cost = F.sum(col("count") / col("size")).over(pair_window)
    return (
        probe_counts.join(cell_sizes, "cell")
        .withColumn("cost", cost)
        .filter("cost > 1")
        .select("cell", "twin")
    )


def _search_cell_pairs(
    candidates: DataFrame, probes: DataFrame, cell_pairs: DataFrame, k: int
) -> DataFrame:
    """Find hits between paired cells within each query's bound, comparing one size-limited block of each at a time."""

    def search(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("candidate_id")
        ids, is_left, bounds = (
            tile[name].to_numpy() for name in ("candidate_id", "is_left", "bound")
        )
        query_idx, hit_idx, distances = find_bidirectional_neighbours(
            as_matrix(tile["embedding"]), is_left, bounds, k
        )
        return pa.table(
            {
                "query_id": ids[query_idx],
                "candidate_id": ids[hit_idx],
                "distance": distances,
            }
        )

    block_counts = TileSide(candidates, "candidate_id", TILE_ROWS).count_parts(
        ["cell"], "parts"
    )
    blocks = block_counts.select(
        "cell", explode(sequence(lit(0), col("parts") - 1)).alias("part")
    )
    paired_blocks = cell_pairs.join(
        blocks.select(col("cell").alias("twin"), struct("cell", "part").alias("block")),
        "twin",
    )
    partners = (
        paired_blocks.groupBy("cell")
        .agg(collect_list("block").alias("partners"))
        .join(block_counts, "cell")
    )

    # Only the first copy of a vector acts as a query; duplicates get a negative bound so they receive no hits.
    bounds = probes.select(col("query_id").alias("candidate_id"), "bound")
    members = skew_join(
        spread_by(candidates.join(bounds, "candidate_id", "left")), partners, "cell"
    )
    own_block = struct(
        "cell", pmod(xxhash64("candidate_id"), "parts").cast("int").alias("part")
    )
    tile_assignments = members.withColumn("partner", explode("partners")).select(
        least(own_block, "partner").alias("left"),
        greatest(own_block, "partner").alias("right"),
        (own_block < col("partner")).alias("is_left"),
        coalesce("bound", lit(-1.0)).alias("bound"),
        "candidate_id",
        "embedding",
    )
    return (
        spread_by(tile_assignments, "left", "right")
        .groupBy("left", "right")
        .applyInArrow(search, _HIT_SCHEMA)
    )


def _cells_within_radius(radius: Column, centroids: np.ndarray) -> Column:
    """Return the cells, excluding the query's own, that may contain a vector within ``radius`` of the query.

    Any other cell lies entirely beyond the hyperplane midway between its centroid and that of the query's cell.
    The query's distance to that hyperplane is (d(other)^2 - d(own)^2) / (2 * distance between the centroids).
    """
    centroid_sq_norms = squared_norms(centroids)
    chunk_size = max(1, STRIP_CELLS // len(centroids))

    def compute_probe_mask(
        queries: np.ndarray, own_cells: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        rows = np.arange(len(queries))
        error = MATMUL_ERROR_BOUND * (
            centroid_sq_norms
            + (centroid_sq_norms[own_cells] + squared_norms(queries))[:, None]
        )
        distances = approximate_squared_distances(queries, centroids)
        centroid_distances = np.sqrt(
            np.abs(approximate_squared_distances(centroids[own_cells], centroids))
            + error
        )
        centroid_distances[rows, own_cells] = np.nan
        return (
            distances - distances[rows, own_cells][:, None] - error
            <= 2 * radii[:, None] * centroid_distances
        )

    @arrow_udf("array<int>")
    def find_cells_to_probe(
        embeddings: pa.Array, cells: pa.Array, radii: pa.Array
    ) -> pa.Array:
        columns = as_matrix(embeddings), cells.to_numpy(), radii.to_numpy()
        chunks = (
            [column[i : i + chunk_size] for column in columns]
            for i in range(0, len(cells), chunk_size)
        )
        probe_cells = [
            np.flatnonzero(row).astype(np.int32)
            for chunk in chunks
            for row in compute_probe_mask(*chunk)
        ]
        return pa.array(probe_cells, pa.list_(pa.int32()))

    return find_cells_to_probe("embedding", "cell", radius)


def _top_k_hits(hits: DataFrame, k: int, decimals: int | None = None) -> DataFrame:
    distance = (
        col("distance") if decimals is None else rint(col("distance") * 10**decimals)
    )
    return top_k(hits, ["query_id"], [distance, "candidate_id"], k, rank="hit_no")
