"""Test that bagging and GOSS sample individual buckets during distributed passes, independently of partitioning."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    build_design_matrix,
    r2,
    rmspe,
    run_reference_sql,
    fit_weighted_least_squares,
)
from tickvol.jobs import boosted
from tickvol.models import row_blocks, sampling, store
from tickvol.models.explaining import with_round_assignments
from tickvol.models.params import BoostingParams
from tickvol.models.row_boosting import RowBooster, fit_on_rows
from tickvol.models.trees import to_feature_columns
from tickvol.operators.membership import Splits
from tickvol.operators.training import WIDE_FEATURES
from tickvol.plans.dataset import Dataset

KEY = ["stock_id", "time_id"]
FEATURES = ["a", "b", "c"]
SAMPLING_PARAMS = [
    BoostingParams(max_depth=2, n_estimators=3, **settings)
    for settings in (
        {"bagging_fraction": 0.5},
        {"neg_bagging_fraction": 0.3},
        {"boosting": "goss"},
    )
]


def make_synthetic_rows(spark, n_partitions=1):
    """Generate synthetic buckets whose target depends on two of the three features, plus noise."""
    a, b, c, noise = (f"(hash(id, {salt}) / pow(2, 31))" for salt in range(4))
    base_exprs = [
        "id % 7 AS stock_id",
        "id div 7 AS time_id",
        "1 + id % 5 AS weight",
        "id % 4 = 0 AS is_test",
    ]
    value_exprs = [
        f"{a} AS a",
        f"{b} AS b",
        f"{c} AS c",
        f"5 + {a} + sin(3 * {b}) + {noise} AS target",
    ]
    return spark.range(0, 4000, 1, n_partitions).selectExpr(*base_exprs, *value_exprs)


def replay_predictions(pdf, weight_multiplier=lambda residual: 1):
    """Recompute the predictions after each round from the recorded sample masks and leaf assignments."""
    train = pdf[~pdf.is_test]
    stages = [np.full(len(pdf), np.average(train.target, weights=train.weight))]
    for in_bag, leaves in zip(
        np.stack(pdf.drawn).T, np.stack(pdf.leaves).T, strict=True
    ):
        residual = pdf.target - stages[-1]
        weight = pdf.weight * in_bag * weight_multiplier(residual)
        stages.append(
            stages[-1]
            + np.bincount(leaves, weight * residual)[leaves]
            / np.bincount(leaves, weight)[leaves]
        )
    return stages[1:]


def test_fits_are_identical_across_partitionings(spark):
    def fit_models(df, block_bytes):
        return RowBooster(
            Splits.holdout(df, F.col("is_test")), FEATURES, 7, block_bytes=block_bytes
        ).fit(SAMPLING_PARAMS)

    baseline = fit_models(make_synthetic_rows(spark), 1 << 20)
    assert (
        baseline
        == fit_models(make_synthetic_rows(spark, 5), 100_000)
        == fit_models(make_synthetic_rows(spark, 3).orderBy("c"), 40_000)
    )
    assert len({str(fit.model) for [fit] in baseline}) == len(SAMPLING_PARAMS)


def test_multi_stage_aggregation_matches_single_block_fit(spark):
    splits = Splits.holdout(make_synthetic_rows(spark), F.col("is_test"))
    params = BoostingParams(n_estimators=1)
    single_block, multi_block = (
        RowBooster(splits, FEATURES, 7, block_bytes=size).fit([params])
        for size in (1 << 20, 5400)
    )
    assert single_block == multi_block


def test_fit_tolerates_cache_eviction_and_cleans_up_caches_and_checkpoints(
    spark, monkeypatch
):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoint_counts = []
    booster = RowBooster(
        Splits.holdout(make_synthetic_rows(spark), F.col("is_test")),
        FEATURES,
        7,
        block_bytes=150_000,
    )
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    baseline = booster.fit(SAMPLING_PARAMS)
    original_sums = row_blocks.RowBlocks.sums
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before

    def sums_after_cache_eviction(blocks, requests):
        checkpoint_counts.append(len(list(shared_dir.glob("*/blocks"))))
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_sums(blocks, requests)

    monkeypatch.setattr(row_blocks.RowBlocks, "sums", sums_after_cache_eviction)
    monkeypatch.setattr(row_blocks, "UPDATES_PER_CHECKPOINT", 2)
    monkeypatch.setattr("tickvol.models.row_boosting._PASSES_PER_UPDATE", 2)
    assert booster.fit(SAMPLING_PARAMS) == baseline
    assert max(checkpoint_counts) == 1 and not list(shared_dir.glob("*/blocks"))


def test_sampling_is_unbiased_and_independent_across_buckets_rounds_and_seeds():
    keys = np.arange(100_000)
    params = BoostingParams(bagging_fraction=0.5)
    draws = [
        sampling.RoundSample(params, *seed_and_round).lots(keys)
        for seed_and_round in ((1, 1), (1, 2), (2, 1))
    ]
    masks = np.array([*draws, np.roll(draws[0], 1)]) < 0.5
    assert masks.mean(axis=1) == pytest.approx(0.5, abs=0.01) and np.allclose(
        np.corrcoef(masks), np.eye(4), atol=0.02
    )


def test_goss_keeps_large_residuals_and_upweights_sampled_small_residuals():
    rng = np.random.default_rng(0)
    residual = rng.laplace(size=100_000) / 1000
    weight = rng.integers(1, 9, 100_000)
    threshold = sampling.least_large(
        sampling.residual_magnitude_histogram(residual, weight, reach=0.5), reach=0.5
    )
    multiplier = sampling.RoundSample(
        BoostingParams(boosting="goss"), 0, 1, threshold
    ).emphasis(np.arange(100_000), residual)
    assert ((multiplier == 1) == (abs(residual) >= threshold)).all()
    fractions = [
        np.average(values, weights=weight)
        for values in (multiplier == 1, multiplier > 1, multiplier)
    ]
    assert fractions == pytest.approx([0.2, 0.1, 1.0], rel=0.06) and fractions[0] >= 0.2


def test_bagging_by_residual_sign_can_be_replayed(spark):
    params = BoostingParams(n_estimators=4, neg_bagging_fraction=0.25)
    df = make_synthetic_rows(spark, 3)
    fit = fit_on_rows(df, F.col("is_test"), FEATURES, params, seed=3, keep="all")
    assignments = with_round_assignments(
        df, ~F.col("is_test"), fit.model, fit.start, params, seed=3
    ).toPandas()
    expected = fit.model.predict(to_feature_columns(assignments[FEATURES]))
    assert replay_predictions(
        assignments, lambda residual: np.where(residual > 0, 1, 4)
    )[-1] == pytest.approx(expected, rel=1e-9)
    train = assignments[~assignments.is_test]
    sample_rates = train.drawn.str[0].groupby(train.target > fit.start).mean().tolist()
    assert sample_rates == [pytest.approx(0.25, abs=0.04), 1]


@pytest.mark.parametrize("data", ["medium", "large"])
def test_bagged_job_records_sampled_buckets_for_each_tree(
    spark, request, tmp_path, data
):
    folder = request.getfixturevalue(data)
    result = boosted.train_bagged(
        spark, Dataset(spark, folder).inputs, str(tmp_path)
    ).toPandas()
    pdf = result.merge(
        run_reference_sql(folder, "wide_training_set")[[*KEY, *WIDE_FEATURES]],
        "outer",
        KEY,
        validate="1:1",
    )
    in_bag = np.stack(pdf.drawn)
    is_test = pdf.is_test.to_numpy()
    stages = replay_predictions(pdf)

    assert (
        is_test.sum() == -(-len(pdf) // 5)
        and not in_bag[is_test].any()
        and np.stack(pdf.leaves).max() < 16
    )
    assert in_bag[~is_test].mean(axis=0) == pytest.approx(0.5, abs=0.06)
    assert len(np.unique(in_bag[~is_test], axis=0)) > 0.99 * (~is_test).sum()
    errors = [rmspe(pdf[is_test], stage[is_test]) for stage in stages]
    assert set(pdf.best_round) == {np.argmin(errors) + 1} == {len(stages) - 20}
    assert pdf.prediction.to_numpy() == pytest.approx(stages[-21], rel=1e-8)
    assert (
        r2(pdf, pdf.prediction)
        > r2(pdf, build_design_matrix(pdf) @ fit_weighted_least_squares(pdf)) - 0.2
    )

    model = store.load_model(spark, str(tmp_path / "model.json"))
    assert (model.features, len(model.trees)) == (WIDE_FEATURES, len(stages) - 20)
    assert json.loads((tmp_path / "curve.json").read_text())[
        "test_rmspe"
    ] == pytest.approx(errors)
    assert (
        json.loads((tmp_path / "settings.json").read_text())["params"][
            "bagging_fraction"
        ]
        == 0.5
    )
