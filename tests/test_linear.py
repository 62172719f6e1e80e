import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    build_design_matrix,
    mse,
    rmspe,
    run_reference_sql,
    fit_weighted_least_squares,
)
from tickvol.jobs import linear as jobs
from tickvol.models import linear
from tickvol.models.store import load_model
from tickvol.operators.training import WIDE_FEATURES
from tickvol.plans import linear as queries
from tickvol.plans.dataset import Dataset
from tickvol.workspace import create_small_df

KEY = ["stock_id", "time_id"]
FEATURES = ["vol", "vol2"]


def fit(spark, rows):
    df = create_small_df(
        spark, rows, "vol double, vol2 double, target double, weight bigint"
    )
    return linear.fit_linear(df, FEATURES)


def test_fit_recovers_exact_coefficients(spark):
    model = fit(spark, [(0, 0, 1, 1), (1, 0, 5, 2), (0, 1, 3, 3), (1, 1, 7, 4)])
    assert model.coefficients() == pytest.approx(
        {"w_vol": 4, "w_vol2": 2, "intercept": 1}
    )


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([], id="no rows"),
        pytest.param(
            [(0.0011, 0.0052, 1, 3), (0.0037, 0.0013, 2, 700)], id="two points"
        ),
        pytest.param(
            [(0.00110, 0.0052, 1, 3), (0.00111, 0.0013, 2, 700)], id="two close points"
        ),
        pytest.param(
            [(0.1, 0.1 * n, n * n, n) for n in range(1, 9)], id="constant feature"
        ),
        pytest.param(
            [(0.0, 0.1 * n, n * n, n) for n in range(1, 9)], id="zero feature"
        ),
        pytest.param(
            [(0.1 * n, 0.3 * n + 0.7, n * n, n) for n in range(1, 9)], id="collinear"
        ),
    ],
)
def test_rank_deficient_fit_returns_none(spark, rows):
    assert fit(spark, rows) is None


def test_two_point_fits_are_always_rank_deficient(spark):
    rng = np.random.default_rng(0)
    rows = [
        (i // 2, *rng.uniform(0.001, 0.002, 3), int(rng.integers(1, 500)))
        for i in range(4000)
    ]
    df = create_small_df(
        spark,
        rows,
        "pair bigint, vol double, vol2 double, target double, weight bigint",
    )
    assert linear.fit_by_group(df, ["pair"], FEATURES).dropna().count() == 0


@pytest.mark.parametrize("n_features", [1, 6])
def test_fit_supports_any_number_of_features(spark, n_features):
    values = np.random.default_rng(0).normal(size=(50, n_features + 1))
    features = [f"x{n}" for n in range(n_features)]
    df = create_small_df(
        spark, values, ", ".join(f"{name} double" for name in [*features, "target"])
    )
    model = linear.fit_linear(df, features, weight="1")
    expected = np.linalg.lstsq(
        np.column_stack([values[:, :-1], np.ones(50)]), values[:, -1], rcond=None
    )[0]
    assert [*model.weights, model.intercept] == pytest.approx(expected)


@pytest.mark.parametrize(
    "job", [jobs.fit_on_all, jobs.train_linear, jobs.train_linear_by_epochs]
)
def test_job_saves_model_and_settings(spark, small, tmp_path, job):
    inputs = Dataset(spark, small).inputs
    result_row = job(spark, inputs, str(tmp_path)).first()
    assert load_model(
        spark, str(tmp_path / "model.json")
    ) == linear.LinearModel.from_row(result_row, FEATURES)
    assert (
        json.loads((tmp_path / "settings.json").read_text())["inputs"]["book"]
        == inputs.book
    )
    with pytest.raises(FileExistsError):
        job(spark, inputs, str(tmp_path))


def test_cross_validation_fits_on_each_training_split(spark, messy):
    features_pdf = run_reference_sql(messy, "weighted_training_set")[[*KEY, *FEATURES]]
    result_pdf = (
        queries.linear_cross_validate(spark, messy)
        .toPandas()
        .merge(features_pdf, on=KEY)
    )
    assert result_pdf.groupby("split_no").size().tolist() == [len(features_pdf)] * 5
    for _, split in result_pdf.groupby("split_no"):
        test_pdf = split[split.is_test]
        assert split.prediction.to_numpy() == pytest.approx(
            build_design_matrix(split)
            @ fit_weighted_least_squares(split[~split.is_test])
        )
        assert split.split_rmspe.to_numpy() == pytest.approx(
            rmspe(test_pdf, test_pdf.prediction)
        )


@pytest.mark.parametrize(
    ("query", "unit"),
    [(queries.time_grouped_kfold, ["time_id"]), (queries.linear_kfold, KEY)],
)
def test_out_of_fold_predictions_use_model_trained_on_other_folds(
    spark, messy, query, unit
):
    features_pdf = run_reference_sql(messy, "weighted_training_set")[[*KEY, *FEATURES]]
    result_pdf = query(spark, messy).toPandas().merge(features_pdf, on=KEY)
    assert (
        len(result_pdf) == len(features_pdf)
        and (result_pdf.groupby(unit).fold.nunique() == 1).all()
    )
    for fold, test_pdf in result_pdf.groupby("fold"):
        assert test_pdf.prediction.to_numpy() == pytest.approx(
            build_design_matrix(test_pdf)
            @ fit_weighted_least_squares(result_pdf[result_pdf.fold != fold])
        )
        assert test_pdf.fold_rmspe.to_numpy() == pytest.approx(
            rmspe(test_pdf, test_pdf.prediction)
        )


@pytest.mark.parametrize("data", ["medium", "messy"])
def test_epoch_training_converges_with_early_stopping(spark, request, data):
    data_dir = request.getfixturevalue(data)
    pdf = run_reference_sql(data_dir, "tail_split").assign(weight=1)
    train_pdf = pdf[~pdf.is_validation]
    val_pdf = pdf[pdf.is_validation]
    history = queries.linear_epoch_training(spark, data_dir).first()
    best_coefs = [history.w_vol, history.w_vol2, history.intercept]
    best_idx = history.best_epoch - 1

    assert (history.n_train, history.n_validation) == (len(train_pdf), len(val_pdf))
    assert best_idx == np.argmin(history.validation_mse)
    assert (
        len(history.train_mse)
        == len(history.validation_mse)
        == min(300, history.best_epoch + 20)
    )
    assert history.train_mse[best_idx] == pytest.approx(
        mse(train_pdf, build_design_matrix(train_pdf) @ best_coefs), rel=1e-9
    )
    assert history.validation_mse[best_idx] == pytest.approx(
        mse(val_pdf, build_design_matrix(val_pdf) @ best_coefs), rel=1e-9
    )
    assert min(history.train_mse) <= mse(
        train_pdf,
        build_design_matrix(train_pdf) @ fit_weighted_least_squares(train_pdf),
    ) + 0.05 * train_pdf.target.var(ddof=0)


@pytest.mark.parametrize("validation_level", [0.002, 0.012])
def test_epoch_training_converges_under_validation_distribution_shift(
    spark, validation_level
):
    df = spark.range(8000).selectExpr(
        "id >= 5600 AS is_validation", "rand(1) / 200 AS vol", "rand(2) / 200 AS vol2"
    )
    target = F.expr(
        f"if(is_validation, {validation_level}D, 0.005D) + vol / 5 + randn(3) / 5000"
    )
    labelled_df = df.withColumns({"target": target, "weight": F.lit(1)})
    split_moments = sorted(
        labelled_df.groupBy("is_validation").agg(*linear.moments(FEATURES)).collect()
    )
    history = linear.train_by_epochs(
        *split_moments, FEATURES, max_epochs=300, patience=20, learning_rate=0.1
    )
    train_pdf = labelled_df.where("NOT is_validation").toPandas()
    assert min(history.train_mse) <= mse(
        train_pdf,
        build_design_matrix(train_pdf) @ fit_weighted_least_squares(train_pdf),
    ) + 0.05 * train_pdf.target.var(ddof=0)


def test_fit_on_large_input_is_independent_of_partitioning(spark):
    uniform_sql = "pmod(xxhash64(id, {}), 1000003) / 1e8".format
    exprs = [
        f"{uniform_sql(1)} AS vol",
        f"{uniform_sql(2)} AS vol2",
        f"{uniform_sql(1)} + {uniform_sql(3)} AS target",
    ]
    partitioned_dfs = (
        spark.range(0, 2_000_000, 1, n).selectExpr(*exprs, "1 + id % 20 AS weight")
        for n in (1, 5, 16)
    )
    assert len({linear.fit_linear(df, FEATURES) for df in partitioned_dfs}) == 1


@pytest.mark.parametrize("data", ["small", "messy"])
def test_backtest_matches_refit_before_each_time_id(spark, request, data):
    data_dir = request.getfixturevalue(data)
    pdf = run_reference_sql(data_dir, "weighted_training_set").assign(prediction=np.nan)
    expected = []
    for time_id, test_pdf in pdf.groupby("time_id"):
        train_pdf = pdf[pdf.time_id < time_id]
        step_rmspe = None
        if len(train_pdf) >= 10:
            pdf.loc[test_pdf.index, "prediction"] = prediction = build_design_matrix(
                test_pdf
            ) @ fit_weighted_least_squares(train_pdf)
            step_rmspe = rmspe(test_pdf, prediction)
        cum_rmspe = rmspe(pdf.dropna(), pdf.dropna().prediction) if step_rmspe else None
        expected.append(
            (
                time_id,
                len(train_pdf),
                len(test_pdf),
                step_rmspe,
                rmspe(test_pdf, test_pdf.vol),
                cum_rmspe,
            )
        )
    assert_same_rows(queries.walk_forward_backtest(spark, data_dir), expected)


def test_forward_selection_matches_refit_of_each_candidate(spark, small, tmp_path):
    pdf = run_reference_sql(small, "wide_training_set").fillna(0)
    pdf = pdf.assign(mean_depth=7.0, local_vol=2 * pdf.vol + 1)
    pdf.to_parquet(tmp_path / "wide.parquet")
    fold_ids = 5 * (pdf.time_id.rank(method="dense") - 1) // pdf.time_id.nunique()

    def score_folds(features):
        design = pdf[features].assign(one=1).to_numpy(float)
        sqrt_weight = np.sqrt(pdf.weight.to_numpy(float))
        design = design / abs(design).max(axis=0)
        for is_test in (fold_ids == k for k in range(5)):
            coefs = np.linalg.lstsq(
                (design * sqrt_weight[:, None])[~is_test],
                (pdf.target * sqrt_weight)[~is_test],
                rcond=0,
            )[0]
            yield rmspe(pdf[is_test], design[is_test] @ coefs)

    expected = []
    candidates = [
        name for name in WIDE_FEATURES if name not in ("mean_depth", "local_vol")
    ]
    while candidates:
        cv_scores = {
            name: list(score_folds([*(step[1] for step in expected), name]))
            for name in candidates
        }
        candidates.remove(
            best_feature := min(cv_scores, key=lambda name: np.median(cv_scores[name]))
        )
        expected.append(
            (
                len(expected) + 1,
                best_feature,
                cv_scores[best_feature],
                np.median(cv_scores[best_feature]),
            )
        )
    n_selected = min(expected, key=lambda step: step[-1])[0]
    inputs = jobs.TrainingInputs(weighted_table=str(tmp_path / "wide.parquet"))
    steps_df = jobs.select_features(spark, inputs, str(tmp_path / "run"))
    assert_same_rows(
        steps_df, [(*step, step[0] <= n_selected) for step in expected], tolerance=1e-7
    )
    saved_settings = jobs.CrossValidation().updated_from(
        spark, str(tmp_path / "run/features.json")
    )
    assert saved_settings.features == [step[1] for step in expected[:n_selected]]
