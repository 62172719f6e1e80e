"""Jobs that train one boosted model. Each leaves ``settings.json`` and ``model.json``."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.functions import metrics
from tickvol.jobs.runs import RunFolder, TrainingInputs, has_enough_buckets
from tickvol.models.explaining import with_round_assignments
from tickvol.models.grid_boosting import fit_on_grid
from tickvol.models.params import BoostedFit, BoostingParams, default_depth
from tickvol.models.row_boosting import fit_on_rows
from tickvol.models.scoring import predict
from tickvol.models.store import save_model
from tickvol.operators.features import BOOK_FEATURES
from tickvol.operators.splits import DEFAULT_SEED, holdout_split, nested_holdout_split
from tickvol.operators.training import WIDE_FEATURES
from tickvol.sources.schemas import BUCKET
from tickvol.sources.writers import write_table
from tickvol.workspace import frees_scratch, create_small_df

logger = logging.getLogger(__name__)

SINGLE_FIT_PARAMS = BoostingParams(
    max_depth=default_depth(len(BOOK_FEATURES)), patience=100
)
WIDE_FIT_PARAMS = BoostingParams(
    max_depth=default_depth(len(WIDE_FEATURES)), patience=100
)
# Set a minimum leaf size: a leaf fitted to a few sampled buckets would overfit their noise at the full learning rate.
BAGGED_FIT_PARAMS = BoostingParams(
    max_depth=WIDE_FIT_PARAMS.max_depth, bagging_fraction=0.5, min_child_samples=20
)

_HOLDOUT_SCHEMA = """stock_id bigint, time_id bigint, target double, weight bigint, is_test boolean,
    prediction double, rounds int, mae double, mse double, r2 double, rmspe double"""
_BAGGED_SCHEMA = """stock_id bigint, time_id bigint, target double, weight bigint, is_test boolean,
    drawn array<boolean>, leaves array<int>, best_round int, prediction double"""
_STUMPS_SCHEMA = """round_no int, feature string, threshold double, left_value double, right_value double,
    rmse double, rmspe double"""


@dataclass(frozen=True)
class HoldoutConfig:
    """Validation and test split settings for a single model.

    Attributes:
        test_share: the fraction of buckets held out to evaluate the final model.
        validation_share: the fraction of the remaining buckets used to select the number of trees.
        refit: whether to refit the model on all non-test buckets with the selected number of trees.
    """

    test_share: float = 0.3
    validation_share: float = 0.2
    refit: bool = True


@frees_scratch
def train_boosted(
    spark: SparkSession,
    inputs: TrainingInputs,
    output: str,
    params: BoostingParams = SINGLE_FIT_PARAMS,
    holdout: HoldoutConfig = HoldoutConfig(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a boosted model on order-book volatility features, evaluate it on held-out buckets and save it."""
    run = RunFolder(
        spark,
        output,
        "train-boosted",
        inputs,
        params=params,
        holdout=holdout,
        seed=seed,
    )
    return _train_on_holdout(
        run,
        inputs.stored_weighted(spark),
        BOOK_FEATURES,
        fit_on_grid,
        params,
        holdout,
        seed,
    )


@frees_scratch
def train_wide_boosted(
    spark: SparkSession,
    inputs: TrainingInputs,
    output: str,
    params: BoostingParams = WIDE_FIT_PARAMS,
    holdout: HoldoutConfig = HoldoutConfig(refit=False),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a boosted model on book, trade, liquidity and market features, evaluate it and save it."""
    run = RunFolder(
        spark,
        output,
        "train-wide",
        inputs,
        WIDE_FEATURES,
        params=params,
        holdout=holdout,
        seed=seed,
    )
    training_df = inputs.stored(spark, WIDE_FEATURES)
    return _train_on_holdout(
        run, training_df, WIDE_FEATURES, fit_on_rows, params, holdout, seed
    )


@frees_scratch
def train_bagged(
    spark: SparkSession,
    inputs: TrainingInputs,
    output: str,
    features: Sequence[str] = WIDE_FEATURES,
    params: BoostingParams = BAGGED_FIT_PARAMS,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a boosted model, subsampling individual buckets each round, and record each tree's sample.

    Early stopping uses the test set, and the saved model is truncated to its best round. For every round trained,
    the ``predictions`` table records whether a bucket was sampled (``drawn``) and which leaf it reached (``leaves``).
    """
    if params.boosting != "gbdt":
        raise ValueError(
            f"this job records the draws of bagging, which {params.boosting} does not allow"
        )
    run = RunFolder(
        spark,
        output,
        "train-bagged",
        inputs,
        features,
        params=params,
        test_share=test_share,
        seed=seed,
    )
    training_df = inputs.stored(spark, features)
    empty_df = create_small_df(spark, [], _BAGGED_SCHEMA)
    if not has_enough_buckets(training_df):
        return empty_df
    split_df = holdout_split(training_df, test_share, seed)
    is_test = F.col("is_test")
    fit = fit_on_rows(split_df, is_test, features, params, seed, keep="all")
    model = fit.model.first(fit.best_round)
    save_model(spark, model, run / "model.json")
    run.write_json(
        "curve.json",
        {
            "best_round": fit.best_round,
            "train_rmse": fit.train_rmse,
            "test_rmspe": fit.scores,
        },
    )

    assignments_df = with_round_assignments(
        split_df, ~is_test, fit.model, fit.start, params, seed
    )
    scored_df = assignments_df.withColumns(
        {"best_round": F.lit(fit.best_round), "prediction": predict(model)}
    )
    return write_table(scored_df.select(empty_df.columns), run / "predictions")


@frees_scratch
def fit_stumps(
    spark: SparkSession,
    inputs: TrainingInputs,
    output: str,
    n_estimators: int = SINGLE_FIT_PARAMS.n_estimators,
    patience: int = SINGLE_FIT_PARAMS.patience,
) -> DataFrame:
    """Fit boosted depth-1 trees on all labelled data and return each stump with the training errors after its round."""
    params = BoostingParams(max_depth=1, n_estimators=n_estimators, patience=patience)
    run = RunFolder(spark, output, "fit-stumps", inputs, params=params)
    training_df = inputs.stored_weighted(spark)
    if training_df.isEmpty():
        return create_small_df(spark, [], _STUMPS_SCHEMA)
    fit = fit_on_grid(
        training_df, F.lit(False), BOOK_FEATURES, params, DEFAULT_SEED, keep="all"
    )
    save_model(spark, fit.model, run / "model.json")
    return create_small_df(spark, _build_stump_rows(fit), _STUMPS_SCHEMA)


def _train_on_holdout(
    run: RunFolder,
    training_df: DataFrame,
    features: Sequence[str],
    learner: Callable[..., BoostedFit],
    params: BoostingParams,
    holdout: HoldoutConfig,
    seed: int,
) -> DataFrame:
    """Train, evaluate and save a model, writing ``curve.json``, ``metrics.json`` and per-bucket ``predictions``."""
    if not has_enough_buckets(training_df):
        return create_small_df(run.spark, [], _HOLDOUT_SCHEMA)
    split_df = nested_holdout_split(
        training_df, holdout.test_share, holdout.validation_share, seed
    )
    keep_mode = "refit" if holdout.refit else "best"
    fit = learner(
        split_df.where("NOT is_test"),
        F.col("is_validation"),
        features,
        params,
        seed,
        keep_mode,
    )
    save_model(run.spark, fit.model, run / "model.json")
    curve = {
        "train_rmse": fit.train_rmse,
        "validation_rmse": fit.test_rmse,
        "validation_rmspe": fit.test_rmspe,
    }
    run.write_json("curve.json", {"best_round": fit.best_round, **curve})

    scored_df = split_df.select(
        *BUCKET,
        *features,
        "target",
        "weight",
        "is_test",
        predict(fit.model).alias("prediction"),
    )
    predictions_df = write_table(scored_df, run / "predictions")
    metric_exprs = metrics.measures(
        ["mae", "mse", "r2", "rmspe"], "target", "prediction", "weight"
    )
    test_metrics = predictions_df.where("is_test").agg(*metric_exprs).first().asDict()
    run.write_json("metrics.json", test_metrics)
    logger.info("Kept %d trees; test errors: %s", fit.best_round, test_metrics)
    metric_literals = {
        name: F.lit(value).cast("double") for name, value in test_metrics.items()
    }
    return predictions_df.drop(*features).withColumns(
        {"rounds": F.lit(fit.best_round), **metric_literals}
    )


def _build_stump_rows(fit: BoostedFit) -> list[tuple]:
    """Return one row per stump with its split and two leaf values, excluding the initial prediction."""
    rows = []
    for (round_no, stump), rmse, rmspe in zip(
        fit.model.trees.items(), fit.test_rmse, fit.test_rmspe, strict=True
    ):
        if stump[1].feature:
            base_score = fit.start if round_no == 1 else 0.0
            left_value = stump[2].leaf_value - base_score
            right_value = stump[3].leaf_value - base_score
            rows.append(
                (
                    round_no,
                    stump[1].feature,
                    stump[1].threshold,
                    left_value,
                    right_value,
                    rmse,
                    rmspe,
                )
            )
    return rows
