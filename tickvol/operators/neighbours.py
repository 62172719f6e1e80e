"""Approximate nearest neighbour search between two vector tables, using an inverted file (IVF) index.

Points are partitioned into k-means cells, and each query probes only the cells with the nearest centroids.
The probe count is calibrated by running an exact search on a bounded sample of queries and finding how many cells
are needed to reach the target recall. Distances are always exact. Each probe returns only its top-k points, so
query-point pairs are never materialized as rows. Large cells are split into tiles.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tickvol.operators.slicing import array_literal, task_count
from tickvol.workspace import materialize, ship_library

logger = logging.getLogger(__name__)

# Approximate maximum number of points per tile. The same limit applies to queries.
TILE_ROWS = 4096

# Limits each vector sample collected to the driver, and therefore the centroids serialized with the tasks.
MAX_SAMPLE_ELEMENTS = 16_000_000
CALIBRATION_QUERIES = 256

_CELLS_PER_SQRT_N = 4
_SAMPLES_PER_CELL = 32
_KMEANS_STEPS = 8
_DISTANCES_PER_BATCH = 2_000_000
# Used for task sizing: computing this many distances costs about as much as shuffling one row.
_DISTANCES_PER_ROW = 50
# Widens the candidate threshold by more than the rounding error of the squared distances.
_ROUNDING_TOLERANCE = 1e-12


def nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    count: int,
    recall: float = 0.96,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours per query by Euclidean distance, breaking ties by lowest id.

    ``recall`` is the target fraction of true neighbours found. Both inputs are materialized tables with a unique
    ``id`` and a ``vector``. The result has ``query_id``, ``rank_no``, ``id`` and ``distance``.
    """
    ship_library(points.sparkSession)
    n_points, n_dims = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n_points:
        raise ValueError("there are no points to search")
    max_vectors = max(1, MAX_SAMPLE_ELEMENTS // n_dims)
    n_cells = math.ceil(min(_CELLS_PER_SQRT_N * math.sqrt(n_points), max_vectors / 8))
    centroids = _k_means(
        _sample(points, min(_SAMPLES_PER_CELL * n_cells, max_vectors)), n_cells
    )

    points = materialize(
        points.withColumn("cell", _nearest_cells(centroids, 1)[0]), "located"
    )
    cell_sizes = _cell_sizes(points, len(centroids))
    n_probes = _estimate_n_probes(
        _sample(queries, min(CALIBRATION_QUERIES, max_vectors)),
        points,
        centroids,
        count,
        recall,
    )
    # Probing at least ``count`` non-empty cells guarantees enough candidates.
    probed_cell = F.explode(
        _nearest_cells(centroids, max(n_probes, count + int((cell_sizes == 0).sum())))
    )
    probes = queries.select("id", "vector", probed_cell.alias("cell"))
    return _select_top_k(
        _probe_cells(probes, points, cell_sizes, count, tile_rows), count
    )


def _sample(df: DataFrame, size: int) -> np.ndarray:
    """Collect a deterministic sample of the vectors with the lowest id hashes."""
    hashed = df.withColumn(
        "draw", F.expr(f"shiftrightunsigned(xxhash64(id), 1) / {2**63}D")
    )
    candidates = hashed.where(F.col("draw") <= (2 * size + 32) / max(df.count(), 1))
    return np.array(
        candidates.orderBy("draw").limit(size).toArrow()["vector"].to_numpy().tolist()
    )


def _k_means(sample: np.ndarray, n_cells: int) -> np.ndarray:
    centroids = np.unique(sample[:n_cells], axis=0)
    for _ in range(_KMEANS_STEPS):
        cells = np.concatenate(
            [
                sq_distances.argmin(axis=1)
                for _, sq_distances in _squared_distances(sample, centroids)
            ]
        )
        centroids = pd.DataFrame(sample).groupby(cells).mean().to_numpy()
    return centroids


def _nearest_cells(centroids: np.ndarray, n_cells: int) -> Column:
    @F.pandas_udf("array<int>")
    def find_nearest_cells(vectors: pd.Series) -> pd.Series:
        return pd.Series(
            list(_rank_cells(np.stack(vectors), centroids, n_cells)), dtype=object
        )

    return find_nearest_cells("vector")


def _rank_cells(vectors: np.ndarray, centroids: np.ndarray, n_cells: int) -> np.ndarray:
    batches = (
        sq_distances.argsort(axis=1, kind="stable")
        for _, sq_distances in _squared_distances(vectors, centroids)
    )
    return np.vstack([batch[:, :n_cells].astype(np.int32) for batch in batches])


def _cell_sizes(df: DataFrame, n_cells: int) -> np.ndarray:
    cells, sizes = df.groupBy("cell").count().toArrow().columns
    return np.bincount(cells.to_numpy(), sizes.to_numpy(), n_cells).astype(np.int64)


def _estimate_n_probes(
    query_sample: np.ndarray,
    points: DataFrame,
    centroids: np.ndarray,
    count: int,
    recall: float,
) -> int:
    """Estimate how many cells to probe per query to reach the target ``recall`` on ``query_sample``."""
    if not len(query_sample):
        return 1
    queries = pd.DataFrame(
        {"id": range(len(query_sample)), "vector": list(query_sample)}
    )

    def search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _search_tile(queries, batch, count).merge(batch[["id", "cell"]])

    ground_truth = _select_top_k(
        points.mapInPandas(
            search_batches, "query_id bigint, id bigint, distance double, cell int"
        ),
        count,
    ).toArrow()
    cell_ranks = _rank_cells(query_sample, centroids, len(centroids)).argsort(axis=1)
    required_probes = (
        cell_ranks[ground_truth["query_id"].to_numpy(), ground_truth["cell"].to_numpy()]
        + 1
    )
    return int(np.quantile(required_probes, recall, method="higher"))


def _probe_cells(
    probes: DataFrame,
    points: DataFrame,
    cell_sizes: np.ndarray,
    count: int,
    tile_rows: int,
) -> DataFrame:
    """Find each query's nearest points per probed cell, splitting cells with many points or queries into tiles."""
    query_counts = _cell_sizes(probes, len(cell_sizes))
    n_pairs = int(query_counts.astype(float) @ cell_sizes)
    logger.info("Comparing %d pairs of vectors", n_pairs)
    n_salts = {
        "query_piece": query_counts // tile_rows + 1,
        "point_piece": cell_sizes // tile_rows + 1,
    }
    n_cell_salts = {
        name: F.get(array_literal(counts.tolist(), IntegerType()), "cell")
        for name, counts in n_salts.items()
    }
    n_tasks = task_count(points.sparkSession, n_pairs // _DISTANCES_PER_ROW)

    def group_by_tile(df: DataFrame, salt_col: str, other_salt_col: str):
        """Salt rows by id, replicate them across all salt values of the other side and group by tile."""
        tile_keys = ["cell", *n_salts]
        salted = df.select(
            "cell",
            "id",
            "vector",
            F.pmod(F.hash("id"), n_cell_salts[salt_col]).alias(salt_col),
        )
        replicated = salted.withColumn(
            other_salt_col,
            F.explode(F.sequence(F.lit(0), n_cell_salts[other_salt_col] - 1)),
        )
        return replicated.repartition(n_tasks, *tile_keys).groupBy(*tile_keys)

    cogrouped = group_by_tile(probes, "query_piece", "point_piece").cogroup(
        group_by_tile(points, "point_piece", "query_piece")
    )
    schema = "query_id bigint, id bigint, distance double"
    return cogrouped.applyInPandas(
        lambda tile_queries, tile_points: _search_tile(
            tile_queries, tile_points, count
        ),
        schema,
    )


def _select_top_k(candidates: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return candidates.withColumn("rank_no", rank).where(F.col("rank_no") <= count)


def _squared_distances(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield squared distances from batches of ``left`` rows to all ``right`` rows, using matrix multiplication."""
    centroid = right.mean(axis=0)
    left, right = left - centroid, right - centroid
    sq_norms = (right**2).sum(axis=1)
    batch_size = max(1, _DISTANCES_PER_BATCH // len(right))
    for start in range(0, len(left), batch_size):
        batch = left[start : start + batch_size]
        yield slice(start, start + batch_size), np.maximum(
            (batch**2).sum(axis=1)[:, None] + sq_norms - 2 * batch @ right.T, 0
        )


def _search_tile(
    queries: pd.DataFrame, points: pd.DataFrame, count: int
) -> pd.DataFrame:
    """Select top-k candidates by matrix multiplication, allowing for rounding error, then rerank by exact distance."""
    if queries.empty or points.empty:
        return pd.DataFrame({"query_id": [], "id": [], "distance": []})
    query_vectors = np.stack(queries["vector"])
    point_vectors = np.stack(points["vector"])
    point_ids = points["id"].to_numpy()
    k = min(count, len(points))
    neighbour_ids, neighbour_distances = [], []
    for batch_slice, sq_distances in _squared_distances(query_vectors, point_vectors):
        thresholds = np.partition(sq_distances, k - 1, axis=1)[
            :, k - 1
        ] + _ROUNDING_TOLERANCE * sq_distances.max(axis=1)
        for vector, is_candidate in zip(
            query_vectors[batch_slice], sq_distances <= thresholds[:, None]
        ):
            distances = np.linalg.norm(point_vectors[is_candidate] - vector, axis=1)
            top_k = np.lexsort((point_ids[is_candidate], distances))[:k]
            neighbour_ids.append(point_ids[is_candidate][top_k])
            neighbour_distances.append(distances[top_k])
    query_ids = np.repeat(queries["id"].to_numpy(), k)
    return pd.DataFrame(
        {
            "query_id": query_ids,
            "id": np.hstack(neighbour_ids),
            "distance": np.hstack(neighbour_distances),
        }
    )
