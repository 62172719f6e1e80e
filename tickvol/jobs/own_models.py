"""Jobs that train, validate and score in one run, with custom features, categorical columns, metric and splitter."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.jobs.predict import ModelSource, score
from tickvol.jobs.runs import (
    RunFolder,
    TrainingInputs,
    load_feature_sources,
    build_valid_splits,
)
from tickvol.models import store
from tickvol.models.hooks import Metric, resolve_metric, get_hook_name
from tickvol.models.linear_validation import Objective, validate_objective, fit_splits
from tickvol.models.params import BoostedFit, BoostingParams
from tickvol.models.scoring import Model, predict_with_all, predict_with_selected
from tickvol.models.tuning import score_summary
from tickvol.models.validation import CrossValidation
from tickvol.operators.feature_sets import extra_features, compute_features
from tickvol.operators.membership import Splits
from tickvol.operators.splits import DEFAULT_SEED, latest_held_out
from tickvol.sources.schemas import BUCKET
from tickvol.sources.writers import write_table
from tickvol.workspace import frees_scratch, create_small_df


@frees_scratch
def validate_and_score(
    spark: SparkSession,
    inputs: TrainingInputs,
    unseen_book: str,
    output: str,
    unseen_trades: str | None = None,
    params: BoostingParams = BoostingParams(),
    splits: CrossValidation = CrossValidation(learner="rows"),
    carry_extras: bool = True,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit and save one model per split, then score each split's test set and an unseen book with the saved models.

    With ``carry_extras``, the bucket mean of every non-standard numeric column, whether stored in the book or derived,
    is added as a feature. The run writes ``models``, each split's per-round loss in ``curves.json``, a summary of the
    best losses in ``metrics.json``, and the ``predictions`` table. If a split lacks training or test rows, nothing
    is trained.
    """
    splits = _with_extra_features(spark, inputs, splits) if carry_extras else splits
    # Fail fast on an invalid book, before training starts.
    unseen_sources = load_feature_sources(
        spark, unseen_book, unseen_trades, splits.features, inputs.extra_columns
    )
    settings = {
        "unseen_book": unseen_book,
        "unseen_trades": unseen_trades,
        "params": params,
        "splits": splits,
    }
    run = RunFolder(
        spark,
        output,
        "validate-score",
        inputs,
        splits.features,
        splits.categorical,
        **settings,
        seed=seed,
    )
    training_df = inputs.stored(spark, splits.features, splits.categorical)
    feature_schema = training_df.select(
        *dict.fromkeys([*BUCKET, *splits.features])
    ).schema
    if not (split_data := build_valid_splits(training_df, splits, seed)):
        result_ddl = "best_round int, best_loss double, prediction double"
        return create_small_df(
            spark,
            [],
            f"split_no int, side string, {feature_schema.toDDL()}, {result_ddl}",
        )

    fits = _fit_and_record(run, split_data, params, splits, seed)
    store.save_models(spark, [fit.model for fit in fits], run / "models")
    models = store.load_models(spark, run / "models")
    split_metrics = {
        "best_round": [fit.rounds_learnt for fit in fits],
        "best_loss": [fit.best_score for fit in fits],
    }
    predictions_df = _predict_test_and_unseen(
        split_data,
        compute_features(*unseen_sources, splits.features),
        models,
        split_metrics,
    )
    return write_table(predictions_df, run / "predictions")


@frees_scratch
def validate_linear(
    spark: SparkSession,
    inputs: TrainingInputs,
    unseen_book: str,
    output: str,
    unseen_trades: str | None = None,
    objective: Objective = "mse",
    splits: CrossValidation = CrossValidation(learner="rows"),
    carry_extras: bool = True,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit and save one linear model per split, then score each split's test set and an unseen book with them.

    Accepts the same columns, metric and splitter as ``validate_and_score``, giving boosted models a baseline on
    identical splits. Each fit minimizes ``objective``, and the metric is reported as the split's ``loss``. Missing
    values are treated as zero, and the learner is ignored. The run writes ``models``, ``metrics.json`` and the
    ``predictions`` table. If a split lacks training or test rows, nothing is trained.
    """
    validate_objective(objective)
    if splits.categorical:
        raise ValueError(
            f"a linear model takes numbers, not the categories of {', '.join(splits.categorical)}"
        )
    splits = (
        _with_extra_features(spark, inputs, replace(splits, learner="rows"))
        if carry_extras
        else splits
    )
    unseen_sources = load_feature_sources(
        spark, unseen_book, unseen_trades, splits.features, inputs.extra_columns
    )
    settings = {
        "unseen_book": unseen_book,
        "unseen_trades": unseen_trades,
        "objective": objective,
        "splits": splits,
    }
    run = RunFolder(
        spark, output, "validate-linear", inputs, splits.features, **settings, seed=seed
    )
    training_df = inputs.stored(spark, splits.features)
    if not (split_data := build_valid_splits(training_df, splits, seed)):
        feature_ddl = training_df.select(
            *dict.fromkeys([*BUCKET, *splits.features])
        ).schema.toDDL()
        return create_small_df(
            spark,
            [],
            f"split_no int, side string, {feature_ddl}, loss double, prediction double",
        )

    store.save_models(
        spark,
        fit_splits(split_data, {name: name for name in splits.features}, objective),
        run / "models",
    )
    models = store.load_models(spark, run / "models")
    metric = resolve_metric(splits.metric)(
        *map(F.col, ("target", "prediction", "weight"))
    ).cast("double")
    losses = [
        loss
        for _, loss in sorted(
            _predict_test_rows(split_data, models)
            .groupBy("split_no")
            .agg(metric)
            .collect()
        )
    ]
    run.write_json("metrics.json", score_summary(losses))
    predictions_df = _predict_test_and_unseen(
        split_data,
        compute_features(*unseen_sources, splits.features),
        models,
        {"loss": losses},
    )
    return write_table(predictions_df, run / "predictions")


@frees_scratch
def train_with_categories(
    spark: SparkSession,
    inputs: TrainingInputs,
    unseen_book: str,
    output: str,
    unseen_trades: str | None = None,
    features: Sequence[str] = ("vol", "measured_trade_vol", "stock_id"),
    categorical: Sequence[str] = ("stock_id",),
    params: BoostingParams = BoostingParams(),
    validation_share: float = 0.2,
    metric: str | Metric = "rmspe",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train trees with categorical splits and learned default directions for missing values, then score an unseen book.

    The latest ``validation_share`` of the time ids determines the number of trees. ``model.json`` stores each node's
    category set and default direction, so stocks unseen in training can be scored too. The CSV files are written to
    ``scoring/predictions``.
    """
    splitter = partial(latest_held_out, test_share=validation_share)
    splits = CrossValidation(
        splitter=splitter,
        features=features,
        learner="rows",
        metric=metric,
        categorical=categorical,
    )
    load_feature_sources(
        spark, unseen_book, unseen_trades, features, inputs.extra_columns
    )
    settings = {
        "unseen_book": unseen_book,
        "unseen_trades": unseen_trades,
        "params": params,
        "splits": splits,
    }
    run = RunFolder(
        spark,
        output,
        "train-categorical",
        inputs,
        features,
        categorical,
        **settings,
        seed=seed,
    )
    training_df = inputs.stored(spark, features, categorical)
    if not (split_data := build_valid_splits(training_df, splits, seed)):
        feature_ddl = training_df.select(*features).schema.toDDL()
        return create_small_df(
            spark,
            [],
            f"row_id string, {feature_ddl}, best_round int, best_loss double, target double",
        )

    [fit] = _fit_and_record(run, split_data, params, splits, seed)
    store.save_model(spark, fit.model, run / "model.json")
    model_source = ModelSource(run / "model.json")
    scores_df = score(
        spark,
        unseen_book,
        model_source,
        run / "scoring",
        unseen_trades,
        inputs.extra_columns,
    )
    metric_cols = F.lit(fit.rounds_learnt).alias("best_round"), F.lit(
        fit.best_score
    ).alias("best_loss")
    return scores_df.select("row_id", *features, *metric_cols, "target")


def _with_extra_features(
    spark: SparkSession, inputs: TrainingInputs, splits: CrossValidation
) -> CrossValidation:
    if not inputs.book:
        return splits
    extras = extra_features(
        load_feature_sources(spark, inputs.book, None, (), inputs.extra_columns)[0]
    )
    return replace(splits, features=list(dict.fromkeys([*splits.features, *extras])))


def _predict_test_rows(split_data: Splits, models: Sequence[Model]) -> DataFrame:
    return (
        split_data.by_side()
        .where("is_test")
        .withColumn("prediction", predict_with_selected(models, "split_no"))
    )


def _predict_test_and_unseen(
    split_data: Splits,
    unseen_df: DataFrame,
    models: Sequence[Model],
    split_metrics: Mapping[str, list],
) -> DataFrame:
    """Return each split's predictions for its test set and ``unseen_df``, with its ``split_metrics`` as columns."""
    exploded_predictions = F.posexplode(predict_with_all(models)).alias(
        "split_no", "prediction"
    )
    scored_dfs = {
        "test": _predict_test_rows(split_data, models),
        "unseen": unseen_df.select("*", exploded_predictions),
    }
    metric_cols = [
        F.get(F.lit(values), "split_no").alias(name)
        for name, values in split_metrics.items()
    ]
    scored_test_df, scored_unseen_df = (
        df.select(
            "split_no",
            F.lit(side).alias("side"),
            *unseen_df.columns,
            *metric_cols,
            "prediction",
        )
        for side, df in scored_dfs.items()
    )
    return scored_test_df.union(scored_unseen_df)


def _fit_and_record(
    run: RunFolder,
    split_data: Splits,
    params: BoostingParams,
    splits: CrossValidation,
    seed: int,
) -> list[BoostedFit]:
    [fits] = splits.booster(split_data, seed).fit([params])
    run.write_json(
        "curves.json",
        {
            "metric": get_hook_name(splits.metric),
            "splits": [fit.scores for fit in fits],
        },
    )
    run.write_json("metrics.json", score_summary([fit.best_score for fit in fits]))
    return fits
