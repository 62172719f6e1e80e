"""Near-duplicate vector detection using spherical-cap filters, with verification in double precision.

Each vector is list-decoded to all the filters it passes, and vectors that share a filter are compared. To avoid
pairwise joins within dense clusters, identical vectors are deduplicated into one weighted vector, and vectors with
the same nearest filter are grouped into a *cell* that is joined once, on the union of its members' filters.

Each cell has a bounding ball centred on its lowest-id vector. The balls often suffice to show that all or none of
the vector pairs between two cells match. Only the remaining cell pairs need exact cosines, which are computed in
tiles of bounded size.

In dense regions, a *hot* filter has too many cells for a self-join. Its cells are also partitioned into tiles, and
their balls are compared by matrix multiplication, so only pairs that may match are emitted as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvol.llm.arrays import (
    iter_chunk_slices,
    is_first_in_row,
    make_list_array,
    mix64,
    sizes_to_offsets,
    value_lengths,
    make_struct_array,
)
from tickvol.llm.cap_filters import (
    TRIAL_PAIRS,
    ProductCode,
    design_code,
    normalize_rows,
)
from tickvol.llm.components import connected_components, star_edges, with_component
from tickvol.llm.tasks import (
    Columns,
    broadcast_if_small,
    chunked_udf,
    map_batches,
    materialize,
    estimate_num_tasks,
)

MAX_DIMENSIONS = 64
TILE_VECTORS = 512
MAX_JOINED_CELLS = 16

_ELEMENTS_PER_CHUNK = 1 << 16
# Angular safety margin for bounding-ball checks, well above the rounding error of an arc cosine.
_MARGIN = 1e-5
_VALID_VECTOR_PREDICATE = (
    "label IS NOT NULL AND exists(vector, x -> x != 0) "
    "AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
)


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.995,
    seed: int = 0,
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each vector in a ``vec_id, embedding, label`` table.

    Vectors with the same label and dimension are linked if they are found to have a cosine similarity of at least
    ``min_cosine``. A pair exactly at the threshold is found with probability about ``recall``, and a closer pair with
    higher probability. Pairs below it are never linked. ``component_id`` is the smallest id in the connected
    component, and that vector is marked ``kept``.

    A vector has no links if its label is null, or if it is null, empty or zero or has a null or non-finite element.
    Rows with a null id are dropped. Rows that share an id are deduplicated, keeping the greatest by label and then
    by elements. Other columns are ignored, and empty input returns no rows.

    The filters are fitted to a sample of ``TRIAL_PAIRS`` vectors per dimension. Every vector is then indexed.
    """
    if not (0 < min_cosine <= 1 and 0 < recall <= 1):
        raise ValueError("min_cosine and recall must be above 0 and at most 1")
    content = F.struct(
        "label", F.col("embedding").cast("array<double>").alias("vector")
    )
    by_id = embeddings.where("vec_id IS NOT NULL").groupBy(
        F.col("vec_id").cast("bigint").alias("vec_id")
    )
    vectors = materialize(
        by_id.agg(F.max(content).alias("content")).select("vec_id", "content.*"),
        "vectors",
    )
    valid_vectors = vectors.where(_VALID_VECTOR_PREDICATE)
    codes = _design_codes(valid_vectors, min_cosine, recall, seed)

    quantize_udf = chunked_udf(
        partial(_normalize_and_quantize, codes=codes),
        "unit array<double>, nearest bigint",
        _ELEMENTS_PER_CHUNK,
    )
    deduplicated = valid_vectors.groupBy("label", "vector").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("weight")
    )
    points, cells = _assign_cells(
        materialize(
            deduplicated.withColumn("place", quantize_udf("vector")), "distinct"
        ),
        tile_vectors,
    )
    max_angle = math.acos(min_cosine)
    candidates = _cells_sharing_a_filter(
        _list_passed_filters(points, codes), cells, max_angle, tile_vectors
    )
    pairs = materialize(_prune_cell_pairs(candidates, cells, max_angle), "cell-pairs")
    edges = _fully_connected_cell_edges(pairs.where("all_link"), points).union(
        _tiled_edges(pairs.where("NOT all_link"), points, min_cosine)
    )
    edges = materialize(edges, "found")

    counts = edges.groupBy("first").agg(F.sum("n_reached").alias("n_reached"))
    with_counts = points.select("label", "vector", "first", "weight").join(
        counts, "first", "left"
    )
    n_links = (F.col("weight") - 1 + F.zeroifnull("n_reached")).alias("n_links")
    members = materialize(
        valid_vectors.join(with_counts, ["label", "vector"]).select(
            "vec_id", "first", n_links
        ),
        "members",
    )
    components = connected_components(
        edges.select("first", "other").union(members.select("vec_id", "first"))
    )
    all_vectors = (
        vectors.select("vec_id")
        .join(members.drop("first"), "vec_id", "left")
        .fillna(0, "n_links")
    )
    return with_component(all_vectors, "vec_id", components).withColumn(
        "kept", F.expr("vec_id = component_id")
    )


def _design_codes(
    valid_vectors: DataFrame, min_cosine: float, recall: float, seed: int
) -> Broadcast:
    """Design and broadcast one product code per dimension, sized for the label with the most vectors."""
    label_counts = valid_vectors.groupBy(
        "label", F.size("vector").alias("dimension")
    ).count()
    dimension_stats = (
        label_counts.groupBy("dimension")
        .agg(F.max("count"), F.sum("count"))
        .limit(MAX_DIMENSIONS + 1)
        .collect()
    )
    if len(dimension_stats) > MAX_DIMENSIONS:
        raise ValueError(
            f"the vectors have more than {MAX_DIMENSIONS} different lengths"
        )
    codes = {}
    sample_key = F.xxhash64("vec_id") / 2.0**64 + 0.5
    for dimension, max_label_count, n_vectors in dimension_stats:
        oversampled = valid_vectors.where(
            (F.size("vector") == dimension) & (sample_key < 2 * TRIAL_PAIRS / n_vectors)
        )
        raw_sample = (
            oversampled.orderBy(sample_key, "vec_id")
            .limit(TRIAL_PAIRS)
            .toArrow()["vector"]
            .combine_chunks()
        )
        sample = normalize_rows(raw_sample.flatten().to_numpy().reshape(-1, dimension))
        codes[dimension] = design_code(
            dimension, max_label_count, min_cosine, recall, seed, sample
        )
    return valid_vectors.sparkSession.sparkContext.broadcast(codes)


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of vectors for each distinct dimension."""
    lengths = value_lengths(vectors)
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield indices, vectors.take(indices).flatten().to_numpy().reshape(-1, length)


def _normalize_and_quantize(
    vectors: pa.ListArray, codes: Broadcast[Mapping[int, ProductCode]]
) -> pa.StructArray:
    offsets = sizes_to_offsets(value_lengths(vectors))
    flat_values = np.empty(offsets[-1])
    nearest = np.empty(len(vectors), np.int64)
    for indices, matrix in _group_by_dimension(vectors):
        flat_values[offsets[indices, None] + np.arange(matrix.shape[1])] = (
            unit_vectors
        ) = normalize_rows(matrix)
        nearest[indices] = codes.value[matrix.shape[1]].best(unit_vectors)
    return make_struct_array(
        unit=make_list_array(flat_values, offsets), nearest=nearest
    )


def _angle(left: str, right: str) -> Column:
    cosine = F.expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, term) -> total + term)"
    )
    return F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0)))


def _assign_cells(
    deduplicated: DataFrame, tile_vectors: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct vectors with their ``cell`` and ``tile``, and each cell's bounding ball.

    A cell is identified by its smallest vector id.
    """
    cell_keys = ["label", "dimension", "nearest"]
    quantized = deduplicated.select(
        "*", "place.*", F.size("vector").alias("dimension")
    ).drop("place")
    centres = quantized.groupBy(*cell_keys).agg(
        F.min("first").alias("cell"),
        F.min_by("unit", "first").alias("centre"),
        F.ceil(F.count("*") / tile_vectors).alias("n_tiles"),
        F.sum("weight").alias("cell_weight"),
    )
    centres = materialize(centres, "centres")
    point_cols = {
        "tile": F.pmod(F.xxhash64("first"), "n_tiles"),
        "angle": _angle("unit", "centre"),
    }
    points = quantized.join(centres, cell_keys).withColumns(point_cols)
    points = materialize(
        points.select(
            "label",
            "dimension",
            "vector",
            "unit",
            "first",
            "weight",
            "cell",
            *point_cols,
        ),
        "points",
    )
    radii = points.groupBy("cell").agg(
        F.max("angle").alias("radius"), F.count("*").alias("n_points")
    )
    return points, materialize(centres.drop("nearest").join(radii, "cell"), "cells")


def _list_passed_filters(
    points: DataFrame, codes: Broadcast[Mapping[int, ProductCode]]
) -> DataFrame:
    def decode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in iter_chunk_slices(
            value_lengths(batch["unit"]), _ELEMENTS_PER_CHUNK
        ):
            space_hashes, cell_ids = (
                batch[name][chunk].to_numpy() for name in ("space", "cell")
            )
            for indices, unit_vectors in _group_by_dimension(batch["unit"][chunk]):
                matched_rows, filters = codes.value[unit_vectors.shape[1]].decode(
                    unit_vectors
                )
                join_keys = mix64(filters) + space_hashes[indices[matched_rows]].view(
                    np.uint64
                )
                is_first = is_first_in_row(cell_ids[indices[matched_rows]], join_keys)
                yield join_keys[is_first].view(np.int64), cell_ids[
                    indices[matched_rows]
                ][is_first]

    keyed_points = points.select(
        F.xxhash64("label", "dimension").alias("space"), "cell", "unit"
    )
    return materialize(
        map_batches(
            keyed_points, decode_batch, "filter bigint, cell bigint"
        ).distinct(),
        "filters",
    )


def _cells_sharing_a_filter(
    cell_filters: DataFrame, cells: DataFrame, widest: float, tile_vectors: int
) -> DataFrame:
    """Return cell pairs that share a filter. For hot filters, keep only pairs whose bounding balls allow a match."""
    hot_filters = materialize(
        cell_filters.groupBy("filter").count().where(F.col("count") > MAX_JOINED_CELLS),
        "crowded-filters",
    )
    sparse = cell_filters.join(
        broadcast_if_small(hot_filters, hot_filters), "filter", "left_anti"
    )
    sparse_pairs = (
        sparse.join(sparse.toDF("filter", "other_cell"), "filter")
        .where("cell < other_cell")
        .drop("filter")
    )
    tile_counts = hot_filters.withColumn(
        "n_tiles", F.ceil(F.col("count") / tile_vectors)
    )
    if not (
        n_replicated_rows := tile_counts.agg(F.expr("sum(count * n_tiles)")).first()[0]
    ):
        return sparse_pairs.distinct()

    balls = cells.select("cell", F.struct("cell", "radius", "centre").alias("ball"))
    replicated = (
        cell_filters.join(broadcast_if_small(tile_counts, hot_filters), "filter")
        .join(balls, "cell")
        .selectExpr(
            "*",
            "pmod(xxhash64(cell), n_tiles) AS tile",
            "explode(sequence(0L, n_tiles - 1)) AS partner",
        )
        .selectExpr(
            "filter",
            "least(tile, partner) AS low",
            "greatest(tile, partner) AS high",
            "ball",
        )
    )
    n_tasks = estimate_num_tasks(
        cells.sparkSession,
        8 * n_replicated_rows * cells.agg(F.max("dimension")).first()[0],
    )
    partition_keys = ["filter", "low", "high"]
    tiles = (
        replicated.repartition(n_tasks, *partition_keys)
        .groupBy(*partition_keys)
        .agg(F.collect_list("ball").alias("balls"))
    )
    return sparse_pairs.union(
        map_batches(
            tiles,
            partial(_find_nearby_balls, widest=widest),
            "cell bigint, other bigint",
        )
    ).distinct()


def _find_nearby_balls(batch: pa.RecordBatch, widest: float) -> Iterator[Columns]:
    for balls in batch["balls"]:
        cell_ids, radii, centres = balls.values.flatten()
        for indices, matrix in _group_by_dimension(centres):
            ids, padded_radii = (
                cell_ids.to_numpy()[indices],
                radii.to_numpy()[indices] + widest / 2 + _MARGIN,
            )
            is_near = (
                matrix @ matrix.T
                >= np.cos(np.minimum(padded_radii[:, None] + padded_radii, np.pi))
                - _MARGIN
            )
            yield [ids[side] for side in np.nonzero(is_near & (ids[:, None] < ids))]


def _prune_cell_pairs(
    candidates: DataFrame, cells: DataFrame, widest: float
) -> DataFrame:
    """Add self-pairs for multi-vector cells, then drop pairs whose bounding balls are over ``widest`` radians apart."""
    pairs = candidates.union(cells.where("n_points > 1").select("cell", "cell"))
    other_cells = cells.toDF(*(f"other_{name}" for name in cells.columns))
    joined = (
        pairs.join(cells, "cell")
        .join(other_cells, "other_cell")
        .withColumn("angle", _angle("centre", "other_centre"))
    )
    combined_radius = F.col("radius") + F.col("other_radius") + _MARGIN
    comparable = joined.where("label = other_label AND dimension = other_dimension")
    nearby_pairs = comparable.where(F.col("angle") - combined_radius <= widest)
    return nearby_pairs.withColumn(
        "all_link", F.col("angle") + combined_radius <= widest
    ).drop("centre", "other_centre")


def _fully_connected_cell_edges(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Return ``first, other, n_reached`` edges for cell pairs in which all vectors match.

    ``n_reached`` is the number of other vectors the edge contributes to the neighbour count of ``first``.
    """
    reversed_pairs = pairs.where("cell != other_cell").select(
        "other_cell", "cell", "cell_weight"
    )
    symmetric_pairs = pairs.select("cell", "other_cell", "other_cell_weight").union(
        reversed_pairs
    )
    agg_exprs = F.expr("sum(other_cell_weight) AS total"), F.expr(
        "any(cell = other_cell) AS with_own"
    )
    with_totals = points.join(
        materialize(symmetric_pairs.groupBy("cell").agg(*agg_exprs), "reach"), "cell"
    )
    intra_cell_edges = with_totals.selectExpr(
        "first", "cell AS other", "total - if(with_own, weight, 0) AS n_reached"
    )
    return intra_cell_edges.union(pairs.selectExpr("cell", "other_cell", "0L"))


def _tiled_edges(pairs: DataFrame, points: DataFrame, min_cosine: float) -> DataFrame:
    """Return ``first, other, n_reached`` edges for cell pairs by computing cosine similarities tile by tile."""
    tiles = points.groupBy("cell", "tile").agg(
        F.collect_list(F.struct("first", "weight", "unit")).alias("points")
    )
    tile_pairs = (
        pairs.withColumn("tile", F.expr("explode(sequence(0L, n_tiles - 1))"))
        .withColumn(
            "other_tile",
            F.expr(
                "explode(sequence(if(cell = other_cell, tile, 0L), other_n_tiles - 1))"
            ),
        )
        .join(tiles, ["cell", "tile"])
        .join(
            tiles.toDF("other_cell", "other_tile", "other_points"),
            ["other_cell", "other_tile"],
        )
        .selectExpr(
            "points", "other_points", "cell = other_cell AND tile = other_tile AS same"
        )
    )
    return map_batches(
        tile_pairs,
        partial(_multiply_tiles, min_cosine=min_cosine),
        "first bigint, other bigint, n_reached bigint",
    )


def _multiply_tiles(batch: pa.RecordBatch, min_cosine: float) -> Iterator[Columns]:
    def unpack_tile(tile: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, weights, unit_vectors = tile.values.flatten()
        return (
            ids.to_numpy(),
            weights.to_numpy(),
            unit_vectors.flatten().to_numpy().reshape(len(ids), -1),
        )

    edge_chunks = []
    for tile, other_tile, is_same_tile in zip(*batch.columns):
        (ids, weights, unit_vectors), (other_ids, other_weights, other_unit_vectors) = (
            unpack_tile(tile),
            unpack_tile(other_tile),
        )
        is_match = (unit_vectors @ other_unit_vectors.T >= min_cosine) & (
            ids[:, None] != other_ids
        )
        row_indices, col_indices = np.nonzero(is_match)
        nodes, roots = star_edges(ids[row_indices], other_ids[col_indices])
        edge_chunks += [
            (nodes, roots, np.zeros_like(roots)),
            (ids, ids, is_match @ other_weights),
        ]
        if not is_same_tile.as_py():
            edge_chunks.append((other_ids, other_ids, weights @ is_match))
    yield [np.concatenate(column) for column in zip(*edge_chunks)]
