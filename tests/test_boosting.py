import dataclasses
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import mse, rmspe, run_reference_sql
from tickvol.models import scoring, store
from tickvol.models.grid_boosting import GridBooster, fit_on_grid
from tickvol.models.params import BoostingParams
from tickvol.models.row_boosting import RowBooster, fit_on_rows
from tickvol.models.trees import Node, TreeModel, walk
from tickvol.operators.distributions import quantile_edges
from tickvol.operators.splits import shuffled
from tickvol.plans import boosted as queries
from tickvol.plans.dataset import Dataset
from tickvol.workspace import create_small_df

FEATURES = ("vol", "vol2")
ROW_SCHEMA = "vol double, vol2 double, target double, weight bigint"
CORNER_ROWS = [(0, 0, 1, 1), (1, 0, 5, 1), (0, 1, 3, 1), (1, 1, 7, 1)]


def columns(pdf: pd.DataFrame) -> dict:
    return {name: pdf[name].to_numpy() for name in FEATURES}


def fit_on_all_rows(df, params, fit_fn=fit_on_grid):
    """Fit a model using every row for both training and testing."""
    train_test_df = df.selectExpr(
        "*", "0 AS stock_id", "0 AS time_id", "explode(array(false, true)) AS is_test"
    )
    return fit_fn(train_test_df, F.col("is_test"), FEATURES, params, seed=0)


def brute_force_stumps(pdf: pd.DataFrame) -> list[tuple]:
    """Fit reference boosted stumps by brute force and return each round's split, leaf values and errors."""
    weight, n = pdf.weight.to_numpy(float), len(pdf)
    candidates = [
        (name, threshold)
        for name in FEATURES
        for threshold in sorted(
            {np.sort(pdf[name])[-(-j * n // 255) - 1] for j in range(1, 255)}
        )
        if threshold < pdf[name].max()
    ]
    left_masks = np.array([pdf[name] <= threshold for name, threshold in candidates])
    leaf_weights = np.stack([left_masks * weight, ~left_masks * weight])
    prediction = np.full(n, np.average(pdf.target, weights=weight))
    min_gain = 1e-12 * mse(pdf, prediction) * weight.sum()
    rounds = []
    while len(rounds) < 2000 and (
        not rounds or len(rounds) - np.argmin([r[-1] for r in rounds]) <= 100
    ):
        leaf_values = (
            leaf_weights
            @ (pdf.target.to_numpy() - prediction)
            / leaf_weights.sum(axis=2)
        )
        gains = (leaf_values**2 * leaf_weights.sum(axis=2)).sum(axis=0)
        if gains.max() <= min_gain:
            break
        best_split = np.flatnonzero(gains >= gains.max() * (1 - 1e-9))[0]
        prediction = prediction + np.where(
            left_masks[best_split], *leaf_values[:, best_split]
        )
        errors = math.sqrt(mse(pdf, prediction)), rmspe(pdf, prediction)
        rounds.append(
            (
                len(rounds) + 1,
                *candidates[best_split],
                *leaf_values[:, best_split],
                *errors,
            )
        )
    return rounds


@pytest.fixture(scope="module")
def splits(spark, medium):
    return shuffled(Dataset(spark, medium).training(), n_splits=1)


@pytest.fixture(scope="module")
def split(splits):
    return splits.by_side()


@pytest.fixture(scope="module")
def boosters(splits):
    return {
        "grid": GridBooster(splits, FEATURES, seed=0),
        "rows": RowBooster(splits, FEATURES, seed=0),
    }


@pytest.mark.parametrize("data", ["small", "messy"])
def test_grid_stumps_match_brute_force(spark, request, data):
    folder = request.getfixturevalue(data)
    expected = brute_force_stumps(run_reference_sql(folder, "weighted_training_set"))
    actual = queries.fit_boosted_stumps(spark, folder).collect()
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert np.allclose(
        [row[2:] for row in actual],
        [row[2:] for row in expected],
        rtol=1e-7,
        atol=1e-15,
    )


@pytest.mark.parametrize("fit", [fit_on_grid, fit_on_rows])
@pytest.mark.parametrize(
    ("params", "expected"),
    [
        (BoostingParams(n_estimators=1), [2, 6, 2, 6]),
        (BoostingParams(n_estimators=2), [1, 5, 3, 7]),
        (BoostingParams(n_estimators=1, learning_rate=0.5), [3, 5, 3, 5]),
        (BoostingParams(n_estimators=1, max_depth=2), [1, 5, 3, 7]),
        (BoostingParams(n_estimators=1, max_depth=2, num_leaves=2), [2, 6, 2, 6]),
        (BoostingParams(patience=2, min_data_in_leaf=3), [4, 4, 4, 4]),
    ],
)
def test_predictions_on_two_binary_features(spark, fit, params, expected):
    df = create_small_df(spark, CORNER_ROWS, ROW_SCHEMA)
    predictions = df.select(scoring.predict(fit_on_all_rows(df, params, fit).model))
    assert [row[0] for row in predictions.collect()] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("penalty", "step"),
    [
        ({"reg_lambda": 2.0}, 1.0),
        ({"reg_alpha": 1.0}, 1.5),
        ({"min_split_gain": 17.0}, 0.0),
    ],
)
def test_regularization_shrinks_leaf_values_or_prevents_split(spark, penalty, step):
    model = fit_on_all_rows(
        create_small_df(spark, CORNER_ROWS, ROW_SCHEMA),
        BoostingParams(n_estimators=1, **penalty),
    ).model
    assert model.predict(
        {"vol": np.array([0, 1]), "vol2": np.zeros(2)}
    ) == pytest.approx([4 - step, 4 + step])


@pytest.mark.parametrize("fit", [fit_on_grid, fit_on_rows])
@pytest.mark.parametrize(("keep", "expected"), [("best", [1, 5]), ("refit", [2, 6])])
def test_refit_includes_validation_rows(spark, fit, keep, expected):
    df = create_small_df(spark, CORNER_ROWS, ROW_SCHEMA).selectExpr(
        "*", "int(vol) AS stock_id", "int(vol2) AS time_id"
    )
    model = fit(
        df, F.col("vol2") == 1, FEATURES, BoostingParams(n_estimators=1), 0, keep
    ).model
    assert model.predict(
        {"vol": np.array([0, 1]), "vol2": np.zeros(2)}
    ) == pytest.approx(expected)


def test_constant_target_produces_constant_model(spark):
    fit = fit_on_all_rows(
        create_small_df(spark, [(n, n % 3, 0.1, n + 1) for n in range(30)], ROW_SCHEMA),
        BoostingParams(),
    )
    assert [len(tree) for tree in fit.model.trees.values()] == [1] and len(
        fit.test_rmspe
    ) == 1


@pytest.mark.parametrize("learner", ["grid", "rows"])
def test_reported_metrics_match_best_model(split, boosters, learner):
    variants = [{}, {"colsample_bytree": 0.1}]
    if learner == "rows":
        variants += [
            {"boosting": "dart"},
            {"boosting": "goss"},
            {"pos_bagging_fraction": 0.5},
        ]
    base_params = {
        "max_depth": 3,
        "num_leaves": 5,
        "min_data_in_leaf": 200,
        "learning_rate": 0.5,
    }
    pdf = split.toPandas()
    train, test = pdf[~pdf.is_test], pdf[pdf.is_test]

    for [fit] in boosters[learner].fit(
        [BoostingParams(**base_params, **variant) for variant in variants]
    ):
        assert len(fit.model.trees) == fit.best_round == len(fit.test_rmspe) - 20
        assert fit.best_rmspe == pytest.approx(
            rmspe(test, fit.model.predict(columns(test))), rel=1e-9
        )
        train_rmse = math.sqrt(mse(train, fit.model.predict(columns(train))))
        assert fit.train_rmse[fit.best_round - 1] == pytest.approx(train_rmse, rel=1e-9)
        assert fit.best_rmspe < 0.6 * rmspe(
            test, np.average(train.target, weights=train.weight)
        )
        for tree in fit.model.trees.values():
            leaf_weights = train.weight.groupby(
                walk(tree, columns(train)) + np.zeros(len(train))
            ).sum()
            assert (
                max(tree) < 16 and len(leaf_weights) <= 5 and leaf_weights.min() >= 200
            )


@pytest.mark.parametrize("learner", ["grid", "rows"])
def test_batched_trial_matches_standalone_trial(boosters, learner):
    trials = [
        BoostingParams(max_depth=1 + n % 3, colsample_bytree=0.5, n_estimators=5 + n)
        for n in range(20)
    ]
    assert boosters[learner].fit(trials)[17] == boosters[learner].fit([trials[17]])[0]


@pytest.mark.parametrize("block_bytes", [1 << 20, 40_000])
def test_row_booster_matches_grid_booster(spark, medium, monkeypatch, block_bytes):
    monkeypatch.setattr("tickvol.models.row_blocks.UPDATES_PER_CHECKPOINT", 2)
    monkeypatch.setattr("tickvol.models.row_boosting._PASSES_PER_UPDATE", 3)
    trials = [
        BoostingParams(
            max_depth=4,
            num_leaves=7,
            n_estimators=4,
            learning_rate=0.5,
            min_data_in_leaf=99,
        ),
        BoostingParams(
            n_estimators=14,
            colsample_bytree=0.5,
            reg_alpha=0.1,
            reg_lambda=9.0,
            min_child_samples=30,
        ),
    ]
    df_with_nulls = (
        Dataset(spark, medium)
        .training()
        .withColumn("vol2", F.expr("if(target < 0.008, vol2, NULL)"))
    )
    splits = shuffled(df_with_nulls, n_splits=2)
    row_fits = RowBooster(splits, FEATURES, 0, "rmse", block_bytes=block_bytes).fit(
        trials
    )
    grid_fits = GridBooster(splits, FEATURES, 0, "rmse").fit(trials)

    def get_tree_structure(fit):
        return [(*node[:4], node[5]) for node in fit.model.nodes()]

    for fit, expected in zip(sum(row_fits, []), sum(grid_fits, []), strict=True):
        assert get_tree_structure(fit) == get_tree_structure(
            expected
        ) and fit.train_rmse == pytest.approx(expected.train_rmse)
        assert fit.scores == pytest.approx(
            expected.test_rmse
        ) and fit.test_rmspe == pytest.approx(expected.test_rmspe)
    assert (
        len(row_fits[0][0].model.trees[1]) == 2 * 7 - 1
        and not row_fits[0][0].model.trees[1][1].default_left
    )


def test_exceeding_tree_depth_limit_raises(spark, monkeypatch):
    monkeypatch.setattr("tickvol.models.growth.DEEPEST_TREE", 3)
    df = create_small_df(spark, [(n, 0, 9.0**n, 1) for n in range(5)], ROW_SCHEMA)
    assert (
        len(
            fit_on_all_rows(
                df.limit(4), BoostingParams(max_depth=99, n_estimators=1), fit_on_rows
            ).model.trees[1]
        )
        == 7
    )
    with pytest.raises(ValueError, match="deeper than 3"):
        fit_on_all_rows(df, BoostingParams(max_depth=99, n_estimators=1), fit_on_rows)


def test_row_booster_early_stopping_respects_patience(split):
    df_with_nulls = split.withColumn("vol2", F.when(F.col("weight") > 1, F.col("vol2")))
    fit = fit_on_rows(
        df_with_nulls,
        F.col("is_test"),
        FEATURES,
        BoostingParams(max_depth=2, patience=4),
        seed=0,
    )
    test = df_with_nulls.where("is_test").toPandas()
    assert len(fit.model.trees) == fit.best_round == len(fit.test_rmspe) - 4
    assert fit.best_rmspe == pytest.approx(
        rmspe(test, fit.model.predict(columns(test)))
    )
    assert (np.diff(fit.train_rmse) < 0).all()


def test_bin_edges_are_exact_with_many_duplicate_values(spark):
    values = np.concatenate(
        [np.random.default_rng(0).normal(size=2000), np.zeros(1500)]
    )
    df = create_small_df(
        spark, [(value,) for value in [*values, None, math.nan]], "x double"
    )
    edges_by_group = quantile_edges(
        df, ["x"], 255, mask="1 + if(x >= 0, 2, 0) + if(x > 2, 4, 0)", n_groups=4
    )
    for edges, group_values in zip(
        edges_by_group, [values, values[values >= 0], values[values > 2]]
    ):
        assert edges["x"] == sorted(
            {
                np.sort(group_values)[-(-j * len(group_values) // 255) - 1]
                for j in range(1, 255)
            }
        )
    assert edges_by_group[3] == {"x": []}


def test_malformed_tree_returns_zero_and_missing_value_goes_left():
    tree = {
        1: Node("vol", 1.0),
        2: Node(leaf_value=5.0),
        3: Node("vol", 2.0),
        6: Node("vol2", math.nan),
    }
    values = np.array([1.0, math.nan, 1.5, 3.0])
    assert walk(tree, {"vol": values, "vol2": values}).tolist() == [5, 5, 0, 0]


def test_model_save_load_round_trip_is_lossless(spark, tmp_path):
    tree = {
        1: Node("vol", 0.1 + 0.2),
        2: Node(leaf_value=math.inf),
        3: Node(leaf_value=1e-320),
    }
    model = TreeModel(FEATURES, {3: tree})
    store.save_model(spark, model, str(tmp_path / "model.json"))
    assert store.load_models(spark, str(tmp_path)) == [model]


def test_large_model_store_is_loaded_in_batches(spark, messy):
    nodes = spark.read.parquet(f"{messy}/model_nodes.parquet")
    batches = list(store.load_models_in_batches(nodes, max_nodes=100))
    sizes = [sum(len(model.nodes()) for model in batch.values()) for batch in batches]
    assert (
        max(sizes) <= 100
        and sum(sizes) == nodes.count()
        and sum(map(len, batches)) == 9
    )
