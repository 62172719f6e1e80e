import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, measure_row_io, run_reference_sql
from tickvol.models.blending import minimize_on_simplex
from tickvol.operators.distributions import feature_screening
from tickvol.operators.market import market_factor, stock_clusters
from tickvol.operators.neighbours import nearest_neighbours
from tickvol.operators.pairs import pair_statistics
from tickvol.plans import market
from tickvol.workspace import materialize, create_small_df


def test_screening_ranks_each_feature_over_non_missing_rows(spark):
    rng = np.random.default_rng(0)
    target = np.where(rng.random(600) < 0.3, 0.5, rng.random(600).round(2))
    noisy = (target + rng.normal(size=600)).round(1)
    features = {
        "whole": noisy,
        "gappy": np.where(target < 0.4, np.nan, noisy),
        "flat": 1.0,
        "absent": np.nan,
    }
    pdf = pd.DataFrame(
        {
            "stock_id": np.arange(600) % 7,
            "time_id": np.arange(600),
            "target": target,
            **features,
        }
    )
    pdf = pd.concat([pdf, pdf[:50]], ignore_index=True).assign(lone=pd.Series([1.0]))
    feature_cols = [*features, "lone"]
    schema = f"stock_id bigint, time_id bigint, target double, {', '.join(f'{name} double' for name in feature_cols)}"
    df = create_small_df(spark, pdf.itertuples(index=False), schema).withColumn(
        "lone", F.expr("nanvl(lone, NULL)")
    )

    expected = []
    for name in feature_cols:
        pairs = pdf[[name, "target"]].dropna()
        has_variance = pairs[name].nunique() > 1
        corrs = [
            float(pairs.corr(method).iloc[0, 1]) if has_variance else None
            for method in ("pearson", "spearman")
        ]
        expected.append((name, len(pairs), len(pdf) - len(pairs), *corrs))
    assert_same_rows(feature_screening(df, feature_cols), expected)
    assert feature_screening(df.limit(0), feature_cols).isEmpty()


def test_screening_writes_one_row_per_bucket_and_shuffles_each_value_once(spark):
    feature_cols = [f"x{i}" for i in range(10)]
    exprs = (
        F.rand(100 * seed).alias(name)
        for seed, name in enumerate(["target", *feature_cols])
    )
    df = materialize(
        spark.range(20_000)
        .selectExpr("id % 7 AS stock_id", "id AS time_id")
        .select("*", *exprs),
        "x",
    )
    row_io = measure_row_io(
        spark, lambda: feature_screening(df, feature_cols).collect()
    )
    assert (
        row_io.written == 20_000
        and row_io.read <= 7 * 20_000
        and row_io.shuffled < 1.5 * len(feature_cols) * 20_000
    )


def test_pair_statistics_are_independent_of_block_size(spark):
    rng = np.random.default_rng(0)
    matrix = pd.DataFrame(
        np.where(rng.random((60, 11)) < 0.6, 1000 + rng.normal(size=(60, 11)), np.nan)
    )
    matrix[4] = 1000.1
    rows = [(*key, value) for key, value in matrix.stack().items()]
    df = create_small_df(spark, rows, "time bigint, stock bigint, x double")
    expected = []
    for a, b in itertools.combinations_with_replacement(matrix.columns, 2):
        x, y = (
            matrix[stock][matrix[a].notna() & matrix[b].notna()] for stock in (a, b)
        )
        correlation = None if 4 in (a, b) else float(x.corr(y))
        expected.append(
            (
                a,
                b,
                len(x),
                correlation,
                (x * y).mean(),
                (y * y).mean(),
                int((y - x > 0.5).sum()),
            )
        )
    for series_per_block in (3, 256):
        stats_df = pair_statistics(df, "stock", ["time"], "x", 0.5, series_per_block)
        actual_df = stats_df.select(
            "id_a",
            "id_b",
            "n",
            "correlation",
            "mean_product",
            "mean_square_b",
            "nearer_a",
        )
        assert_same_rows(actual_df, expected)


@pytest.mark.parametrize(("n_points", "width"), [(3, 2), (900, 1), (900, 6)])
def test_nearest_neighbours_are_exact_with_many_duplicate_points(
    spark, n_points, width
):
    rng = np.random.default_rng(1)
    points = np.vstack(
        [rng.lognormal(size=(n_points, width)), np.ones((n_points // 2, width))]
    )
    queries = np.vstack(
        [
            rng.lognormal(size=(80, width)),
            np.ones((1, width)),
            points[:2],
            np.full((1, width), 1e4),
        ]
    )
    expected = []
    for query_id, query in enumerate(queries):
        distances = np.linalg.norm(points - query, axis=1)
        nearest = np.argsort(distances, kind="stable")[:5].tolist()
        expected += [
            (query_id, rank, point_id, float(distances[point_id]))
            for rank, point_id in enumerate(nearest, 1)
        ]
    schema = "id bigint, vector array<double>"
    input_dfs = [
        create_small_df(spark, enumerate(matrix.tolist()), schema)
        for matrix in (queries, points)
    ]
    knn_df = nearest_neighbours(*input_dfs, count=5, recall=1.0, tile_rows=40)
    assert_same_rows(knn_df.select("query_id", "rank_no", "id", "distance"), expected)


@pytest.mark.parametrize("data", ["small", "medium", "large", "messy"])
def test_similar_times_has_high_recall(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact = run_reference_sql(data_dir, "exact_similar_times")
    approx = market.similar_times(spark, data_dir).toPandas()
    kth_distance = approx.test_time_id.map(exact.groupby("test_time_id").distance.max())
    assert (
        len(approx) == len(exact)
        and (approx.distance <= kth_distance * (1 + 1e-9)).mean() >= 0.93
    )
    matched = approx.merge(exact, on=["test_time_id", "train_time_id"])
    assert matched.distance_x.to_numpy() == pytest.approx(
        matched.distance_y.to_numpy(), rel=1e-9
    )


def test_fraction_of_pairs_compared_decreases_with_point_count(spark, caplog):
    rng = np.random.default_rng(0)
    compared_fractions = []
    schema = "id bigint, vector array<double>"
    for n_points in (1000, 20_000):
        # Synthetic cross-sections of 80 stocks: one market factor, four sector factors and noise.
        factors = rng.normal(size=(n_points + 1000, 85))
        vectors = np.exp(
            0.5 * factors[:, :1]
            + 0.25 * factors[:, 1:5].repeat(20, axis=1)
            + 0.25 * factors[:, 5:]
        )
        queries, points = vectors[:1000], vectors[1000:]
        input_dfs = [
            create_small_df(spark, enumerate(matrix.tolist()), schema)
            for matrix in (queries, points)
        ]
        with caplog.at_level("INFO", "tickvol"):
            knn_pdf = nearest_neighbours(*input_dfs, count=5).toPandas()
        sq_distances = (
            (queries**2).sum(axis=1)[:, None]
            + (points**2).sum(axis=1)
            - 2 * queries @ points.T
        )
        assert (
            knn_pdf.distance**2
            <= np.partition(sq_distances, 4)[knn_pdf.query_id, 4] + 1e-9
        ).mean() >= 0.93
        compared_fractions.append(caplog.records[-1].args[0] / sq_distances.size)
    assert (
        compared_fractions[1] < 0.6 * compared_fractions[0]
        and compared_fractions[1] < 0.1
    )


def reference_leading_factor(features: pd.DataFrame) -> list[tuple]:
    vol = features.pivot(index="time_id", columns="stock_id", values="vol")
    vol = vol.loc[:, vol.nunique() > 1]
    standardized = ((vol - vol.mean()) / vol.std(ddof=0)).fillna(0).to_numpy()
    eigvals, eigvecs = np.linalg.eigh(standardized.T @ standardized)
    loadings = eigvecs[:, -1] * np.sign(eigvecs[:, -1].sum())
    return list(
        zip(
            vol.columns,
            vol.count(),
            loadings.tolist(),
            itertools.repeat(float(eigvals[-1] / eigvals.sum())),
        )
    )


@pytest.mark.parametrize("data", ["medium", "messy"])
def test_market_factor_matches_leading_eigenvector(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(
        market.market_factor(spark, data_dir),
        reference_leading_factor(run_reference_sql(data_dir, "book_features")),
        1e-7,
    )


@pytest.mark.parametrize(("n_stocks", "n_times"), [(12, 3000), (150, 600), (150, 3)])
def test_market_factor_handles_small_eigengap(spark, n_stocks, n_times):
    noise_df = spark.range(n_stocks * n_times).selectExpr(
        f"id % {n_stocks} AS stock_id",
        f"id div {n_stocks} AS time_id",
        "abs(xxhash64(id) / 1e21) AS vol",
    )
    assert_same_rows(
        market_factor(noise_df), reference_leading_factor(noise_df.toPandas()), 1e-5
    )


def test_stocks_with_disjoint_time_ids_have_no_common_factor(spark):
    disjoint_df = spark.range(240).selectExpr(
        "id div 2 AS stock_id", "id AS time_id", "double(id % 2) AS vol"
    )
    factor = market_factor(disjoint_df).toPandas()
    assert (factor.loading**2).sum() == pytest.approx(
        1
    ) and factor.explained_share.max() == pytest.approx(1 / 120)


def test_single_stock_factor_explains_all_variance(spark):
    rows = [(1, 1, 0.1), (1, 2, 0.3), (2, 1, 0.2)]
    features_df = create_small_df(
        spark, rows, "stock_id bigint, time_id bigint, vol double"
    )
    assert_same_rows(market_factor(features_df), [(1, 2, 1.0, 1.0)])


def lloyd_cost(points: np.ndarray, rng: np.random.Generator) -> float:
    centroids = points[rng.choice(len(points), 5, replace=False)]
    for _ in range(30):
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = (
            pd.DataFrame(points).groupby(sq_distances.argmin(axis=1)).mean().to_numpy()
        )
    return sq_distances.min(axis=1).sum()


@pytest.mark.parametrize("data", ["small", "medium", "messy"])
def test_clusters_converge_to_near_optimal_cost(spark, request, data):
    data_dir = request.getfixturevalue(data)
    upper_triangle = run_reference_sql(data_dir, "stock_correlations").pivot(
        index="stock_a", columns="stock_b", values="correlation"
    )
    corr_matrix = upper_triangle.add(upper_triangle.T, fill_value=0).fillna(0)
    corr_matrix += np.eye(len(corr_matrix))
    result_pdf = (
        market.stock_clusters(spark, data_dir)
        .toPandas()
        .set_index("stock_id")
        .sort_index()
    )
    centroids = corr_matrix.groupby(result_pdf.cluster_id).mean()
    distances = np.linalg.norm(
        corr_matrix.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert len(centroids) == 5 and list(result_pdf.index) == list(corr_matrix.index)
    for cluster_id, members in result_pdf.groupby("cluster_id"):
        assert (
            cluster_id == members.index.min()
            and (members.cluster_size == len(members)).all()
        )
    assert result_pdf.distance.to_numpy() == pytest.approx(
        distances.min(axis=1), abs=1e-9
    )
    rng = np.random.default_rng(0)
    assert (result_pdf.distance**2).sum() <= 1.2 * min(
        lloyd_cost(corr_matrix.to_numpy(), rng) for _ in range(60)
    )


def test_small_input_yields_one_cluster_per_correlation_profile(spark):
    rows = [(1, 2, 1.0), (1, 3, 0.2), (2, 3, 0.2), (3, 4, None)]
    clusters_df = stock_clusters(
        create_small_df(
            spark, rows, "stock_a bigint, stock_b bigint, correlation double"
        )
    )
    assert_same_rows(
        clusters_df, [(1, 1, 2, 0.0), (2, 1, 2, 0.0), (3, 3, 1, 0.0), (4, 4, 1, 0.0)]
    )


@pytest.mark.parametrize("seed", range(40))
def test_blend_weights_are_optimal_on_simplex(seed):
    rng = np.random.default_rng(seed)
    n_runs = rng.integers(1, 12)
    errors = rng.normal(size=(rng.integers(1, 30), n_runs)) + rng.normal(size=n_runs)
    errors *= 10.0 ** rng.integers(-2, 4, n_runs)
    errors = np.column_stack([errors, errors[:, 0]])
    gram = errors.T @ errors
    weights = minimize_on_simplex(gram)
    scale = np.sqrt(gram.diagonal())
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert (
        gram @ weights >= weights @ gram @ weights - 1e-8 * scale * (weights @ scale)
    ).all()
