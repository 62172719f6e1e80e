"""Volatility co-movement across stocks: market levels, correlations, clusters and the common factor."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tickvol.functions.numeric import stable_mean
from tickvol.operators.labels import bucket_labels
from tickvol.operators.neighbours import nearest_neighbours
from tickvol.operators.ordered import sum_of, with_running, with_totals
from tickvol.operators.pairs import pair_statistics
from tickvol.operators.skew import salted_join
from tickvol.operators.slicing import DUPLICATE_COUNT, array_literal
from tickvol.operators.splits import DEFAULT_SEED
from tickvol.sources.schemas import BUCKET
from tickvol.workspace import materialize, create_small_df

# Vectors have one entry per stock. This limit is checked before anything of that size is collected to the
# driver or sent to executors; it is many times the number of listed companies.
MAX_STOCKS = 1_000_000

MIN_SHARED_TIMES = 3

# MLlib's eigensolver searches a subspace of twice the requested number of components. If only the first is
# requested, it fails to converge when the top two eigenvalues are close.
_N_COMPONENTS = 10

# Correlations that match to this many decimal places are treated as equal for clustering.
_PROFILE_DIGITS = 12
_PROFILE_CELLS_PER_TASK = 4_000_000


def market_volatility(features: DataFrame) -> DataFrame:
    """Compare each bucket's ``vol`` with all stocks at the same time id and with its own stock's mean.

    ``features`` is a materialized feature table.
    """
    stock_means = features.groupBy("stock_id").agg(
        stable_mean("vol").alias("stock_vol")
    )
    levels = salted_join(features.select(*BUCKET, "vol"), stock_means, ["stock_id"])
    ranked = with_running(
        materialize(levels, "levels").withColumn("descending", F.negative("vol")),
        ["time_id"],
        ["descending", "stock_id"],
        before={"n_above": sum_of(DUPLICATE_COUNT)},
        total={"n_stocks": sum_of(DUPLICATE_COUNT), "vol_sum": sum_of("vol")},
    )
    median_term = F.expr(
        "vol / 2 * (int(n_above = (n_stocks - 1) div 2) + int(n_above = n_stocks div 2))"
    )
    return with_totals(
        ranked, ["time_id"], {"market_median": sum_of(median_term)}
    ).selectExpr(
        *BUCKET,
        "vol",
        "n_stocks",
        "vol_sum / n_stocks AS market_vol",
        "market_median",
        "int(n_above + 1) AS vol_rank",
        "stock_vol",
        "try_divide(vol, stock_vol) AS relative_vol",
    )


def stock_correlations(targets: DataFrame) -> DataFrame:
    """Compute the label correlation of each pair of stocks over their shared time ids."""
    labels = materialize(bucket_labels(targets), "labels")
    pairs = pair_statistics(labels, "stock_id", ["time_id"], "target").where(
        "id_a < id_b"
    )
    correlation = f"if(n >= {MIN_SHARED_TIMES}, correlation, NULL) AS correlation"
    return pairs.selectExpr(
        "id_a AS stock_a", "id_b AS stock_b", "n AS n_times", correlation
    )


def stock_clusters(
    correlations: DataFrame,
    n_clusters: int = 5,
    n_starts: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster stocks by their rows of the correlation matrix, using the best of several k-means runs.

    ``cluster_id`` is the cluster's smallest stock id. ``distance`` is a stock's distance from its centroid.
    """
    profiles, n_stocks = _correlation_profiles(correlations)
    distinct_vectors = [
        row.vector
        for row in profiles.select("vector").distinct().limit(n_clusters + 1).collect()
    ]
    if len(distinct_vectors) <= n_clusters:
        centroids = sorted(distinct_vectors)
    else:
        centroids = _kmeans_centres(
            profiles, n_stocks, n_clusters, range(seed, seed + n_starts)
        )

    sq_distance = "aggregate(zip_with(vector, centre, (x, c) -> pow(x - c, 2)), 0D, (total, term) -> total + term)"
    assignments = (
        profiles.withColumn(
            "centres", array_literal(centroids, ArrayType(DoubleType()))
        )
        .selectExpr(
            "stock_id",
            f"transform(centres, centre -> sqrt({sq_distance})) AS distances",
        )
        .selectExpr(
            "stock_id",
            "array_min(distances) AS distance",
            "array_position(distances, distance) AS centre_no",
        )
    )
    clusters = assignments.groupBy("centre_no").agg(
        F.expr("min(stock_id) AS cluster_id"), F.expr("count(*) AS cluster_size")
    )
    return assignments.join(clusters, "centre_no").select(
        "stock_id", "cluster_id", "cluster_size", "distance"
    )


def market_factor(features: DataFrame) -> DataFrame:
    """Compute each stock's loading on the first principal component of the standardized ``vol``.

    ``features`` is a materialized feature table. Missing buckets are imputed with the stock's mean. MLlib reduces
    the time-by-stock matrix on the executors, and also distributes the iterations when there are very many stocks.
    """
    spark = features.sparkSession
    schema = "stock_id bigint, n_buckets bigint, loading double, explained_share double"
    stock_stats = features.groupBy("stock_id").agg(
        F.expr("count(*) AS n_buckets"),
        F.expr("avg(vol) AS mean"),
        F.expr("if(min(vol) < max(vol), stddev_pop(vol), 0) AS deviation"),
    )
    stocks = _collect_stocks(stock_stats.where("deviation > 0"))
    if stocks.empty:
        return create_small_df(spark, [], schema)

    standardized = _with_positions(features, stocks).withColumn(
        "value", F.expr("(vol - mean) / deviation")
    )
    vectors = _stock_vectors(standardized, "time_id", np.zeros(len(stocks)))
    matrix_rows = materialize(vectors, "standardized").select(
        array_to_vector("vector").alias("vector")
    )
    matrix = RowMatrix(
        MLUtils.convertVectorColumnsFromML(matrix_rows), numCols=len(stocks)
    )
    svd = matrix.computeSVD(min(len(stocks), _N_COMPONENTS))

    loadings = svd.V.toArray()[:, 0]
    loadings = loadings if loadings.sum() >= 0 else -loadings
    # Each standardized stock's sum of squares equals its bucket count, so the total count is the trace.
    explained_share = float(svd.s[0] ** 2 / stocks["n_buckets"].sum())
    result = zip(
        stocks["stock_id"],
        stocks["n_buckets"],
        loadings,
        [explained_share] * len(stocks),
    )
    return create_small_df(spark, result, schema)


def similar_times(train: DataFrame, test: DataFrame, count: int = 5) -> DataFrame:
    """Find the ``count`` nearest ``train`` time ids for each ``test`` time id, by ``vol`` across stocks.

    Both inputs are materialized feature tables. Only stocks present in both are used, and missing buckets
    are imputed with the stock's mean in ``train``.
    """
    stock_means = train.groupBy("stock_id").agg(stable_mean("vol").alias("mean"))
    stocks = _collect_stocks(
        stock_means.join(test.select("stock_id").distinct(), "stock_id")
    )
    if stocks.empty:
        schema = (
            "test_time_id bigint, rank_no int, train_time_id bigint, distance double"
        )
        return create_small_df(train.sparkSession, [], schema)

    def build_time_vectors(features: DataFrame) -> DataFrame:
        entries = _with_positions(features, stocks, "left").selectExpr(
            "time_id AS id", "position", "vol AS value"
        )
        return materialize(
            _stock_vectors(entries, "id", stocks["mean"].to_numpy()), "moments"
        )

    neighbours = nearest_neighbours(
        build_time_vectors(test), build_time_vectors(train), count
    )
    return neighbours.selectExpr(
        "query_id AS test_time_id", "rank_no", "id AS train_time_id", "distance"
    )


def _collect_stocks(per_stock: DataFrame) -> pd.DataFrame:
    """Collect a per-stock table to the driver, sorted by id and indexed by a ``position`` column."""
    stocks = per_stock.limit(MAX_STOCKS + 1).toArrow()
    if stocks.num_rows > MAX_STOCKS:
        raise ValueError(
            f"vectors over more than {MAX_STOCKS} stocks are not supported"
        )
    return (
        stocks.sort_by("stock_id")
        .to_pandas()
        .assign(position=np.arange(stocks.num_rows))
    )


def _with_positions(
    df: DataFrame, stocks: pd.DataFrame, how: str = "inner"
) -> DataFrame:
    schema = ", ".join(
        f"{name} {'double' if dtype == float else 'bigint'}"
        for name, dtype in stocks.dtypes.items()
    )
    stock_lookup = create_small_df(
        df.sparkSession, stocks.itertuples(index=False), schema
    )
    return df.join(F.broadcast(stock_lookup), "stock_id", how)


def _stock_vectors(entries: DataFrame, key: str, default: np.ndarray) -> DataFrame:
    """Build a dense ``vector`` per key from at most one ``value`` per ``position``, filling gaps from ``default``."""

    def build_vector(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        vector = default.copy()
        vector[positions] = values
        return vector

    @F.pandas_udf("array<double>")
    def densify(positions: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series(list(map(build_vector, positions, values)), dtype=object)

    entry_list = F.expr(
        "collect_list(if(position IS NULL, NULL, struct(position, value))) AS entries"
    )
    return (
        entries.groupBy(key)
        .agg(entry_list)
        .select(key, densify("entries.position", "entries.value").alias("vector"))
    )


def _correlation_profiles(correlations: DataFrame) -> tuple[DataFrame, int]:
    """Return each stock's correlation matrix row as ``vector`` (0 for missing entries), and the stock count."""
    symmetric_pairs = materialize(correlations, "correlations").selectExpr(
        "stack(2, stock_a, stock_b, stock_b, stock_a) AS (owner, stock_id)",
        f"round(coalesce(correlation, 0), {_PROFILE_DIGITS}) AS value",
    )
    stock_ids = symmetric_pairs.select("stock_id").distinct()
    stocks = _collect_stocks(stock_ids)
    diagonal = stock_ids.selectExpr("stock_id AS owner", "stock_id", "1D AS value")
    entries = _with_positions(symmetric_pairs.unionByName(diagonal), stocks)
    profiles = _stock_vectors(
        entries, "owner", np.zeros(len(stocks))
    ).withColumnRenamed("owner", "stock_id")
    return materialize(profiles, "profiles"), len(stocks)


def _kmeans_centres(
    profiles: DataFrame, n_stocks: int, n_clusters: int, seeds: range
) -> list[list[float]]:
    # MLlib samples initial centroids per partition, so reproducibility requires fixed partitioning and row order.
    partitioned = profiles.repartition(
        1 + n_stocks**2 // _PROFILE_CELLS_PER_TASK, "stock_id"
    )
    points = (
        partitioned.sortWithinPartitions("stock_id")
        .select(array_to_vector("vector").alias("features"))
        .persist()
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=n_clusters, seed=seed, tol=0, maxIter=1000).fit(points)

    try:
        with ThreadPoolExecutor(len(seeds)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(points.sparkSession)(fit_kmeans), seed
                )
                for seed in seeds
            ]
        models = [future.result() for future in futures]
        models.sort(key=lambda model: model.summary.trainingCost)
        best_model = next(
            (
                model
                for model in models
                if np.count_nonzero(model.summary.clusterSizes) == n_clusters
            ),
            models[0],
        )
    finally:
        points.unpersist()
    return [centroid.tolist() for centroid in best_model.clusterCenters()]
