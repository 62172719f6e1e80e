"""Tests for tuning and cross-validation on selected features, published trees, model promotion and attribution."""

import json

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    as_training_folder,
    assert_same_rows,
    build_design_matrix,
    mse,
    r2,
    rmspe,
    run_reference_sql,
    fit_weighted_least_squares,
)
from tickvol.jobs import predict, promotion
from tickvol.jobs.predict import ModelSource
from tickvol.jobs.runs import TrainingInputs
from tickvol.models import store
from tickvol.models.params import BoostingParams
from tickvol.models.trees import Node, TreeModel, walk
from tickvol.operators.training import WIDE_FEATURES
from tickvol.plans import boosted as queries
from tickvol.plans.dataset import Dataset

KEY = ["stock_id", "time_id"]


def columns(pdf: pd.DataFrame) -> dict:
    return {name: pdf[name].to_numpy() for name in ("vol", "vol2")}


def reference_wide_predictions(pdf: pd.DataFrame) -> np.ndarray:
    design = np.column_stack(
        [pdf[list(WIDE_FEATURES)].astype(float).fillna(0), np.ones(len(pdf))]
    )
    sqrt_weight = np.sqrt(pdf.weight.to_numpy(float))
    return (
        design
        @ np.linalg.lstsq(
            design * sqrt_weight[:, None], pdf.target * sqrt_weight, rcond=None
        )[0]
    )


@pytest.mark.parametrize(("data", "margin"), [("medium", 0.25), ("large", 0.1)])
def test_wide_kfold_groups_folds_by_time_id(spark, request, data, margin):
    data_dir = request.getfixturevalue(data)
    result_pdf = (
        queries.wide_grouped_kfold_job(spark, data_dir)
        .drop("target", "weight")
        .toPandas()
    )
    pdf = run_reference_sql(data_dir, "wide_training_set").merge(
        result_pdf, "outer", KEY, validate="1:1"
    )
    assert pdf.groupby("time_id").fold.nunique().eq(1).all() and pdf.fold.nunique() == 5
    assert r2(pdf, pdf.prediction) > r2(pdf, reference_wide_predictions(pdf)) - margin
    for _, fold in pdf.groupby("fold"):
        expected = np.average(
            abs(fold.prediction - fold.target), weights=fold.weight
        ), rmspe(fold, fold.prediction)
        assert (
            fold.fold_mae.unique().item(),
            fold.fold_rmspe.unique().item(),
        ) == pytest.approx(expected)


def test_best_wide_trial_is_close_to_least_squares_baseline(spark, large):
    pdf = run_reference_sql(large, "wide_training_set")
    best = queries.wide_tune_job(spark, large).where("is_best").first()
    variance = mse(pdf, np.average(pdf.target, weights=pdf.weight))
    assert (
        best.median_score**2
        <= mse(pdf, reference_wide_predictions(pdf)) + 0.1 * variance
    )


def test_wide_scoring_uses_test_set_features_and_correlates_with_linear_baseline(
    spark, large, tmp_path
):
    scores = queries.wide_score_job(spark, large)
    test_dir = as_training_folder(large, tmp_path)
    expected = run_reference_sql(test_dir, "book_features").merge(
        run_reference_sql(test_dir, "trade_features"), "left", KEY
    )
    expected = expected.assign(
        market_vol=expected.groupby("time_id").vol.transform("mean")
    )
    compare_cols = ["row_id", "vol", "trade_vol", "market_vol"]
    assert_same_rows(
        scores.select(compare_cols),
        expected[compare_cols].replace(np.nan, None).to_numpy().tolist(),
    )
    scores = scores.toPandas()
    baseline = pd.Series(
        build_design_matrix(scores)
        @ fit_weighted_least_squares(run_reference_sql(large, "weighted_training_set"))
    )
    assert (
        np.isfinite(scores.target).all()
        and scores.target.rank().corr(baseline.rank()) >= 0.65
    )


def test_published_node_statistics_match_training_data(spark, medium):
    pdf = run_reference_sql(medium, "weighted_training_set")
    nodes = queries.tuned_fold_models(spark, medium).collect()
    params = json.loads(
        pd.read_parquet(f"{medium}/model_runs.parquet")
        .set_index("run_id")
        .params_json[nodes[0][0]]
    )
    fold_ids = 5 * (pdf.time_id.rank(method="dense") - 1) // pdf.time_id.nunique()
    for fold in range(5):
        train_pdf, fold_nodes = pdf[fold_ids != fold], {
            node[2:4]: node for node in nodes if node.fold == fold
        }
        residual = train_pdf.target
        for tree_no, tree in TreeModel.from_nodes(
            [], (node[2:7] for node in fold_nodes.values())
        ).trees.items():
            node_weights = {1: train_pdf.weight}
            for node_id, node in sorted(tree.items()):
                weight_sum = node_weights[node_id].sum()
                residual_sum = (node_weights[node_id] * residual).sum()
                assert fold_nodes[tree_no, node_id][-2:] == (
                    weight_sum,
                    pytest.approx(residual_sum, abs=1e-10),
                )
                if node.feature:
                    is_right = train_pdf[node.feature] > node.threshold
                    node_weights |= {
                        2 * node_id: node_weights[node_id] * ~is_right,
                        2 * node_id + 1: node_weights[node_id] * is_right,
                    }
                else:
                    regularized = (
                        np.sign(residual_sum)
                        * max(abs(residual_sum) - params["reg_alpha"], 0)
                        / (weight_sum + params["reg_lambda"])
                    )
                    assert node.leaf_value == pytest.approx(
                        regularized if tree_no else residual_sum / weight_sum, abs=1e-12
                    )
                    assert weight_sum >= params["min_data_in_leaf"]
            residual = residual - walk(tree, columns(train_pdf))


def test_all_settings_reports_outcome_of_each_stored_setting():
    stored = {
        "max_depth": 2,
        "reg_alpha": 0.5,
        "reg_lambda": "9",
        "n_estimators": 7.5,
        "learning_rate": 0.1,
        "gpu": 0,
    }
    params, outcomes = store.TuningRun(
        1, BoostingParams(max_depth=2), stored
    ).all_settings()
    assert params == BoostingParams(max_depth=2, reg_alpha=0.5, n_estimators=7)
    assert list(outcomes.values()) == ["applied"] * 2 + ["overridden"] * 3 + [
        "without effect"
    ]


def test_promotion_requires_better_challenger_and_recovers_from_interruption(
    spark, small, tmp_path, monkeypatch
):
    dataset = Dataset(spark, small)
    champion_source = ModelSource(registry=str(tmp_path / "registry"))
    constant_model = TreeModel(("vol", "vol2"), {1: {1: Node(leaf_value=1.0)}})
    store.publish_models(spark, [constant_model], champion_source.registry)

    def retrain(run_name):
        job_args = (
            dataset.path("target_lines"),
            champion_source,
            str(tmp_path / run_name),
            champion_source.registry,
        )
        return promotion.retrain_and_promote(
            spark, dataset.inputs, *job_args
        ).toPandas()

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "publish_models", raise_interrupted)
        retrain("first")
    assert champion_source.load(spark) == [constant_model]

    first_run = retrain("first")
    test_pdf = first_run[first_run.is_test]
    labels_pdf = first_run.merge(run_reference_sql(small, "target_upsert"), on=KEY)
    assert first_run.promoted.all() and labels_pdf.target_x.to_numpy() == pytest.approx(
        labels_pdf.target_y.to_numpy()
    )
    assert test_pdf.champion_rmspe.iloc[0] == pytest.approx(rmspe(test_pdf, 1.0))
    assert test_pdf.challenger_rmspe.iloc[0] == pytest.approx(
        rmspe(test_pdf, test_pdf.challenger_prediction)
    )
    second_run = retrain("second")
    assert not second_run.promoted.any() and second_run.champion_prediction.equals(
        second_run.challenger_prediction
    )


@pytest.mark.parametrize("data", ["small", "messy"])
def test_contributions_match_shapley_values_over_background_data(spark, request, data):
    data_dir = request.getfixturevalue(data)
    background_pdf = run_reference_sql(data_dir, "weighted_training_set")
    models = Dataset(spark, data_dir).latest_models("kfold").load(spark)

    def predict_mean(**fixed_features):
        predictions = [
            model.predict(columns(background_pdf.assign(**fixed_features)))
            for model in models
        ]
        return np.average(np.mean(predictions, axis=0), weights=background_pdf.weight)

    result = queries.prediction_contributions(spark, data_dir).collect()
    base = predict_mean()
    expected = []
    for row_id, vol, vol2, *_ in result:
        pred = predict_mean(vol=vol, vol2=vol2)
        a = predict_mean(vol=vol)
        b = predict_mean(vol2=vol2)
        expected.append(
            (
                row_id,
                vol,
                vol2,
                pred,
                base,
                (a - base + pred - b) / 2,
                (b - base + pred - a) / 2,
            )
        )
    assert_same_rows(result, expected)
    assert len(result) == len(run_reference_sql(data_dir, "fold_ensemble_score"))


def test_score_rejects_model_with_unknown_feature(spark, small, tmp_path):
    store.save_model(
        spark,
        TreeModel(("luck",), {1: {1: Node(leaf_value=1.0)}}),
        str(tmp_path / "model.json"),
    )
    with pytest.raises(ValueError, match="luck"):
        predict.score(
            spark,
            f"{small}/book_test.parquet",
            ModelSource(f"{tmp_path}/model.json"),
            f"{tmp_path}/out",
        )
