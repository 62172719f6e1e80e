"""End-to-end tests for the boosting jobs, covering holdout accuracy and saved artifacts."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    build_design_matrix,
    mse,
    r2,
    rmspe,
    run_reference_sql,
    fit_weighted_least_squares,
)
from tickvol.jobs import boosted, predict
from tickvol.jobs.predict import ModelSource
from tickvol.jobs.runs import TrainingInputs
from tickvol.plans import boosted as queries
from tickvol.plans.dataset import Dataset
from tickvol.plans.training_sets import holdout_split, kfold_split

KEY = ["stock_id", "time_id"]


def with_features(result_df, data_dir) -> pd.DataFrame:
    features = run_reference_sql(data_dir, "weighted_training_set")[
        [*KEY, "vol", "vol2"]
    ]
    merged = result_df.toPandas().merge(features, on=KEY, validate="1:1")
    assert len(merged) == len(features)
    return merged


def read_json(path):
    return json.loads(path.read_text())


def read_csv(folder) -> pd.DataFrame:
    return pd.concat(
        pd.read_csv(part_file, float_precision="round_trip")
        for part_file in folder.glob("*.csv")
    )


@pytest.mark.parametrize(
    ("job", "data"),
    [(boosted.train_boosted, "large"), (boosted.train_wide_boosted, "medium")],
)
def test_single_model_is_accurate_and_can_be_loaded_for_scoring(
    spark, request, tmp_path, job, data
):
    data_dir = request.getfixturevalue(data)
    inputs = Dataset(spark, data_dir).inputs
    result_df = job(spark, inputs, str(tmp_path / "run"))
    rows = with_features(result_df, data_dir)
    train = rows[~rows.is_test]
    test = rows[rows.is_test]

    assert_same_rows(
        result_df.select(*KEY, "is_test"),
        holdout_split(spark, data_dir).select(*KEY, "is_test"),
    )
    for split in (train, test):
        assert (
            r2(split, split.prediction)
            > r2(split, build_design_matrix(split) @ fit_weighted_least_squares(train))
            - 0.15
        )
    expected_metrics = {
        "mae": np.average(abs(test.prediction - test.target), weights=test.weight),
        **{
            metric.__name__: metric(test, test.prediction)
            for metric in (mse, r2, rmspe)
        },
    }
    assert (
        read_json(tmp_path / "run/metrics.json")
        == pytest.approx(expected_metrics)
        == rows[list(expected_metrics)].iloc[0].to_dict()
    )
    curve = read_json(tmp_path / "run/curve.json")["validation_rmspe"]
    assert rows.rounds[0] == np.argmin(curve) + 1 == len(curve) - 100

    model_source = ModelSource(str(tmp_path / "run/model.json"))
    predict.score(
        spark, inputs.book, model_source, str(tmp_path / "scored"), inputs.trades
    )
    saved_predictions = read_csv(tmp_path / "scored/predictions")
    assert list(saved_predictions.columns) == ["row_id", "target"]
    row_ids = rows.stock_id.astype(str) + "-" + rows.time_id.astype(str)
    assert (
        saved_predictions.set_index("row_id").target[row_ids].tolist()
        == rows.prediction.tolist()
    )


def test_holdout_targets_do_not_leak_into_training(spark, small, tmp_path):
    predictions = []
    for factor in (1, 50):
        table_path = str(tmp_path / f"table-{factor}")
        scaled_target = F.expr(f"target * if(is_test, {factor}, 1)")
        holdout_split(spark, small).withColumn("target", scaled_target).write.parquet(
            table_path
        )
        result_df = boosted.train_boosted(
            spark,
            TrainingInputs(weighted_table=table_path),
            str(tmp_path / f"run-{factor}"),
        )
        predictions.append(sorted(result_df.select(*KEY, "prediction").collect()))
    assert predictions[0] == predictions[1]


def test_cross_validation_curves(spark, medium):
    rows = run_reference_sql(medium, "weighted_training_set")
    variance = mse(rows, np.average(rows.target, weights=rows.weight))
    curves = queries.boosted_cross_validate(spark, medium).collect()
    assert [curve.split_no for curve in curves] == list(range(5))
    for curve in curves:
        assert (curve.n_train + curve.n_test, curve.n_test) == (
            len(rows),
            -(-len(rows) // 5),
        )
        assert (
            curve.best_round
            == np.argmin(curve.test_rmspe) + 1
            == len(curve.test_rmspe) - 20
        )
        assert (np.diff(curve.train_rmse) <= 0).all()
        assert (
            curve.train_rmse[-1] ** 2
            <= mse(rows, build_design_matrix(rows) @ fit_weighted_least_squares(rows))
            + 0.2 * variance
        )


def test_adaptive_search_improves_in_later_waves(spark, medium):
    trials = queries.adaptive_tuning(spark, medium).toPandas()
    assert trials.groupby("wave_no").size().tolist() == [20, 10, 10, 10, 10]
    assert set(trials.boosting) == {"gbdt", "dart", "goss"}
    assert (
        trials[trials.wave_no >= 3].median_rmspe.median()
        < trials[trials.wave_no == 0].median_rmspe.median()
    )


def test_boosted_and_linear_predictions_are_rank_correlated(spark, medium):
    boosted_scores = queries.boosted_score_job(spark, medium).toPandas()
    scores = boosted_scores.merge(
        run_reference_sql(medium, "linear_score_job"), "outer", "row_id"
    )
    assert (
        scores.notna().all(axis=None)
        and scores.target_x.rank().corr(scores.target_y.rank()) > 0.8
    )


def test_skips_invalid_parameter_files(spark, messy):
    assert {row.params_run_id for row in queries.kfold_job(spark, messy).collect()} == {
        21
    }
