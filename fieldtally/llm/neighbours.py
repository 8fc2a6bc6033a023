"""Exact top-k inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, VLDB 2012).

Rows and queries are assigned to the cell of their nearest pivot, and queries in neighbouring cells are grouped.
Per-cell summary statistics bound how far a row can be from its pivot and still be a candidate for a group.
Only candidate rows are shuffled to each group, which is then processed in tiles of bounded size.

Pruning effectiveness depends on how clustered the vectors are. For unclustered vectors every group
needs every cell, and the join degrades to a blocked full scan.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    col,
    desc,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from fieldtally.llm.corpus import read_corpus
from fieldtally.llm.steps import bounded_sample, broadcast_model, store, stores_result
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.ordering import top_n_per_group
from fieldtally.operators.partitioning import get_shuffle_partitions, deterministic_salt

# Maximum number of scores a task holds in memory at once.
_MAX_SCORES_PER_BLOCK = 2**22

_NO_SCORE = np.iinfo(np.int64).min

# Bounds are computed in doubles and widened by this relative tolerance, which far exceeds any rounding error.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class VoronoiLayout:
    """Partitioning parameters for the kNN join. They affect performance only, not the result."""

    pivots: int = 256
    sample_rows: int = 20_000
    group_queries: int = 4_096
    tile_rows: int = 32_768


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert integer vectors to a matrix with one row per vector, zero-padded to ``dim`` columns."""
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def _pairwise_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            _squared_norms(vectors)[:, None]
            + _squared_norms(pivots)
            - 2 * (vectors @ pivots.T),
            0,
        )
    )


def _iter_block_slices(count: int, scores_per_row: int) -> Iterator[slice]:
    block_size = max(1, _MAX_SCORES_PER_BLOCK // max(scores_per_row, 1))
    return (slice(start, start + block_size) for start in range(0, count, block_size))


def _choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Run a few k-means iterations and return the centroids in greedy nearest-neighbour order."""
    pivots = np.unique(sample[:count], axis=0).astype(float)
    for _ in range(4):
        _, labels = np.unique(
            _pairwise_distances(sample, pivots).argmin(axis=1), return_inverse=True
        )
        pivots = (
            np.column_stack([np.bincount(labels, column) for column in sample.T])
            / np.bincount(labels)[:, None]
        )
    distances = _pairwise_distances(pivots, pivots)
    order = [0]
    while len(order) < len(pivots):
        distances[:, order[-1]] = np.inf
        order.append(distances[order[-1]].argmin())
    return pivots[order]


def _assign_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's ``cell``, ``distance`` to that cell's pivot and ``norm``, and checkpoint the result."""
    pivots_broadcast = broadcast_model(vectors.sparkSession, pivots)

    @arrow_udf("cell long, distance double, norm double")
    def find_nearest_pivot(batch: pa.Array) -> pa.Array:
        matrix = _to_padded_matrix(batch, pivots_broadcast.value.shape[1])
        distances = _pairwise_distances(matrix, pivots_broadcast.value)
        fields = [
            distances.argmin(axis=1),
            distances.min(axis=1),
            np.sqrt(_squared_norms(matrix)),
        ]
        return pa.StructArray.from_arrays(fields, ["cell", "distance", "norm"])

    return store(
        vectors.select("*", find_nearest_pivot("vector").alias("place")).select(
            "vec_id", "vector", "place.*"
        )
    )


@dataclass(frozen=True)
class _CellSummary:
    """Each cell's pivot, row count, radius and maximum norm, plus the rows nearest each pivot (``witnesses``)."""

    pivots: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    norms: np.ndarray
    witness_ids: np.ndarray
    witnesses: np.ndarray

    def rings(
        self, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on a top-k candidate's distance from its pivot, per query and cell."""
        query_norms = np.sqrt(_squared_norms(queries))[:, None]
        margin = _TOLERANCE * (query_norms + self.norms.max() + 1)
        scores = np.where(
            ids[:, None] == self.witness_ids, -np.inf, queries @ self.witnesses.T
        )
        score_threshold = (
            np.partition(scores, -k, axis=1)[:, -k, None]
            if scores.shape[1] >= k
            else -np.inf
        )
        # Any row that meets the score threshold lies within this distance of the query.
        search_radius = (
            np.sqrt(np.maximum(query_norms**2 + self.norms**2 - 2 * score_threshold, 0))
            + margin
        )

        dists = _pairwise_distances(queries, self.pivots)
        pivot_dists = _pairwise_distances(self.pivots, self.pivots)[
            dists.argmin(axis=1)
        ]
        # No row in a cell is closer to the query than the hyperplane halfway between their two pivots.
        crosses_plane = (
            dists**2 - dists.min(axis=1, keepdims=True) ** 2
            <= 2 * (pivot_dists + margin) * search_radius
        )
        meets_norm_bound = (query_norms + margin) * (
            self.norms + margin
        ) >= score_threshold
        is_candidate = (
            (self.sizes > 0)
            & (dists - search_radius <= self.radii)
            & crosses_plane
            & meets_norm_bound
        )
        return np.where(is_candidate, dists - search_radius, np.inf), np.where(
            is_candidate, dists + search_radius, -np.inf
        )


def _summarise_cells(rows: DataFrame, pivots: np.ndarray, k: int) -> _CellSummary:
    cell_stats = np.zeros((len(pivots), 3))
    for cell, *stats in (
        rows.groupBy("cell")
        .agg(F.count("*"), F.max("distance"), F.max("norm"))
        .collect()
    ):
        cell_stats[cell] = stats
    # Take k + 1 rows because self-matches are excluded.
    nearest = top_n_per_group(
        rows, ["cell"], ["distance", "vec_id"], k + 1, "place"
    ).toArrow()
    witnesses = _to_padded_matrix(nearest["vector"], pivots.shape[1]).astype(float)
    return _CellSummary(pivots, *cell_stats.T, nearest["vec_id"].to_numpy(), witnesses)


def _assign_query_groups(
    queries: DataFrame, num_cells: int, group_queries: int
) -> DataFrame:
    """Split queries, in cell order, into groups of about ``group_queries``. A large cell spans several groups."""
    counts = dict(queries.groupBy("cell").count().collect())
    offsets = lit(np.cumsum([0, *(counts.get(cell, 0) for cell in range(num_cells))]))
    start, end = (offsets[col("cell").cast("int") + step] for step in (0, 1))
    return queries.withColumn(
        "group", floor((start + pmod(xxhash64("vec_id"), end - start)) / group_queries)
    )


def _routes(queries: DataFrame, summary: _CellSummary, k: int) -> DataFrame:
    """Return the pivot distance range (``inner`` to ``outer``) to search for each ``group`` and candidate ``cell``."""
    summary_broadcast = broadcast_model(queries.sparkSession, summary)

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = summary_broadcast.value
        for batch in batches:
            for block in (
                batch[row_slice]
                for row_slice in _iter_block_slices(len(batch), len(cells.witnesses))
            ):
                groups = block["group"].to_numpy()
                vectors = _to_padded_matrix(block["vector"], cells.pivots.shape[1])
                inner, outer = cells.rings(block["vec_id"].to_numpy(), vectors, k)
                for group in np.unique(groups):
                    bounds = {
                        "inner": inner[groups == group].min(axis=0),
                        "outer": outer[groups == group].max(axis=0),
                    }
                    keys = {
                        "group": np.full(len(cells.sizes), group),
                        "cell": np.arange(len(cells.sizes)),
                    }
                    yield pa.record_batch(
                        {**keys, **bounds, "rows": cells.sizes}
                    ).filter(bounds["inner"] <= bounds["outer"])

    partitioned = queries.repartition("group").sortWithinPartitions("group")
    block_bounds = partitioned.mapInArrow(
        compute_bounds, "group long, cell long, inner double, outer double, rows double"
    )
    return block_bounds.groupBy("group", "cell", "rows").agg(
        F.min("inner").alias("inner"), F.max("outer").alias("outer")
    )


def _top_k_in_tile(queries: pa.Table, rows: pa.Table, k: int, dim: int) -> pa.Table:
    """Return the ``k`` highest-scoring ``rows`` for each query."""
    rows = rows.sort_by("vec_id")
    query_ids = queries["query_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    query_matrix = _to_padded_matrix(queries["query"], dim)
    row_matrix = _to_padded_matrix(rows["vector"], dim)
    if (
        _squared_norms(query_matrix).max(initial=0)
        * _squared_norms(row_matrix).max(initial=0)
        < 2.0**104
    ):
        # Doubles represent inner products in this range exactly and are much faster to multiply.
        query_matrix = query_matrix.astype(float)
        row_matrix = row_matrix.astype(float)

    matches = [np.zeros((3, 0), np.int64)]
    k = min(k, len(row_ids))
    for block in _iter_block_slices(len(query_matrix) if k else 0, len(row_ids)):
        scores = (query_matrix[block] @ row_matrix.T).astype(np.int64)
        scores[query_ids[block, None] == row_ids] = _NO_SCORE
        kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
        higher = scores > kth_score
        tied = scores == kth_score
        tied &= (
            tied.cumsum(axis=1, dtype=np.int32) <= k - higher.sum(axis=1, keepdims=True)
        ) & (kth_score != _NO_SCORE)
        query_idx, row_idx = np.nonzero(higher | tied)
        matches.append(
            np.stack(
                [query_idx + block.start, row_ids[row_idx], scores[query_idx, row_idx]]
            )
        )
    query_idx, vec_id, score = np.concatenate(matches, axis=1)
    query_keys = {
        name: queries[name].take(query_idx) for name in ("query_id", "query_hash")
    }
    return pa.table({**query_keys, "vec_id": vec_id, "score": score})


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed.filter(col("vec_id").isNotNull() & (squared_norm < 2.0**62))


@stores_result
def top_inner_products(
    queries: DataFrame, rows: DataFrame, k: int, layout: VoronoiLayout = VoronoiLayout()
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for the top ``k`` rows per query.

    Both inputs need ``vec_id`` and an integer ``vector``. Ties are broken by ascending id. Rows with the query's
    own id are excluded; if fewer than ``k`` remain, all are returned.

    Shorter vectors are zero-padded. A vector is dropped if it, its id or any component is null, or if its norm
    is at least 2 ** 31, where a score could overflow. Duplicate rows are retained, but duplicate queries count
    once; distinct queries that share an id are ranked separately. If either input is empty, so is the result.
    """
    queries = store(_filter_valid_vectors(queries).distinct())
    rows = store(_filter_valid_vectors(rows))
    if queries.isEmpty() or rows.isEmpty():
        return rows.selectExpr(
            "vec_id AS query_id", "1 AS rank", "vec_id", "vec_id AS score"
        ).limit(0)
    dim = max(queries.union(rows).agg(F.max(size("vector"))).first()[0], 1)
    pivots = _choose_pivots(
        _to_padded_matrix(
            bounded_sample(rows, layout.sample_rows).toArrow()["vector"], dim
        ),
        layout.pivots,
    )
    queries = _assign_query_groups(
        _assign_cells(queries, pivots), len(pivots), layout.group_queries
    )
    rows = _assign_cells(rows, pivots)

    # Use enough tiles per group to bound the tile size and, with few groups, to fully utilise the cluster.
    num_groups = math.ceil(queries.count() / layout.group_queries)
    min_tiles = math.ceil(
        rows.sparkSession.sparkContext.defaultParallelism / num_groups
    )
    num_tiles = greatest(
        ceil(F.sum("rows").over(Window.partitionBy("group")) / layout.tile_rows),
        lit(min_tiles),
    )
    routes = store(
        _routes(queries, _summarise_cells(rows, pivots, k), k).withColumn(
            "tiles", num_tiles.cast("int")
        )
    )

    candidates = lookup_join(rows, routes, ["cell"], "inner").filter(
        col("distance").between(col("inner"), col("outer"))
    )
    candidates = candidates.select(
        "group",
        deterministic_salt(rows, col("tiles")).alias("tile"),
        "vec_id",
        "vector",
    )
    tiled_queries = queries.join(
        routes.select("group", "tiles").distinct(), "group"
    ).select(
        "group",
        explode(sequence(lit(0), col("tiles") - 1)).alias("tile"),
        col("vec_id").alias("query_id"),
        xxhash64("vector").alias("query_hash"),
        col("vector").alias("query"),
    )
    # An explicit partition count stops AQE from coalescing tiles, which are small but expensive to compute.
    tiled_queries, candidates = (
        df.repartition(get_shuffle_partitions(df), "group", "tile")
        for df in (tiled_queries, candidates)
    )
    tile_top_k = (
        tiled_queries.groupBy("group", "tile")
        .cogroup(candidates.groupBy("group", "tile"))
        .applyInArrow(
            lambda left, right: _top_k_in_tile(left, right, k, dim),
            "query_id long, query_hash long, vec_id long, score long",
        )
    )
    ranked = top_n_per_group(
        tile_top_k, ["query_id", "query_hash"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def quantise(embedding: Column, scale: int = 64) -> Column:
    """Quantise each component to floor(scale * x), or null if that is not a finite 64-bit integer."""

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(embedding, quantise_component)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Return the ``k`` nearest neighbours in the corpus for each embedding whose id is divisible by ``query_every``."""
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", quantise(col("embedding")).alias("vector")
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )
