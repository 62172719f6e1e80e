"""Jobs that score an unseen book and write the predictions file."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tickvol.functions.prices import row_id
from tickvol.jobs.folds import train_folds
from tickvol.jobs.runs import (
    RunFolder,
    TrainingInputs,
    load_feature_sources,
    has_enough_buckets,
    build_valid_splits,
)
from tickvol.jobs.search import tune
from tickvol.models import explaining, store
from tickvol.models.scoring import Model, ensemble_predictions
from tickvol.models.trees import TreeModel
from tickvol.models.validation import CrossValidation
from tickvol.operators.feature_sets import compute_features
from tickvol.operators.features import BOOK_FEATURES, book_features
from tickvol.operators.splits import DEFAULT_SEED
from tickvol.sources import files, schemas
from tickvol.sources.readers import read_book, read_table
from tickvol.sources.writers import write_predictions_csv, write_table
from tickvol.workspace import frees_scratch, create_small_df

logger = logging.getLogger(__name__)

_SCORES_SCHEMA = "row_id string, vol double, vol2 double, fold_predictions array<double>, target double"
_PARTS_SCHEMA = """row_id string, vol double, vol2 double, prediction double, base_value double, vol_part double,
    vol2_part double"""


@dataclass(frozen=True)
class ModelSource:
    """Location of the saved models to score with. Predictions from multiple models are averaged.

    Attributes:
        model: a model file, or a folder of them such as the ``models`` of a k-fold run.
        runs: alternative to ``model``; a table of earlier runs. The latest run that saved a model is used.
        nodes: the table with the tree nodes of those runs.
        kind: the kind of run to look for in ``runs``.
        registry: alternative to ``model``; a folder that the retraining job publishes to. Its current model is used.
    """

    model: str | None = None
    runs: str | None = None
    nodes: str | None = None
    kind: Literal["single", "kfold"] = "single"
    registry: str | None = None

    def load(self, spark: SparkSession) -> list[Model]:
        """Load the models, or return an empty list if no run of the requested kind saved one."""
        if self.model:
            return store.load_models(spark, self.model)
        if self.registry:
            return store.load_current_models(spark, self.registry)
        return store.latest_models(*self._tables(spark), self.kind)

    def run_id(self, spark: SparkSession) -> int | None:
        """Return the id of the run that produced the models, or None if they do not come from ``runs``."""
        return (
            None
            if self.model or self.registry
            else store.latest_run_id(*self._tables(spark), self.kind)
        )

    def _tables(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        if not (self.runs and self.nodes):
            raise ValueError(
                "give a model path, a registry, or the tables of runs and nodes"
            )
        return read_table(spark, self.runs, schemas.MODEL_RUNS), read_table(
            spark, self.nodes, schemas.MODEL_NODES
        )


@frees_scratch
def score(
    spark: SparkSession,
    book: str,
    models: ModelSource,
    output: str,
    trades: str | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Score every bucket of a book with saved models and write ``row_id,target`` as CSV.

    The CSV files are written to ``predictions`` in ``output``; ``scores`` also holds the features and per-model
    predictions. ``trades`` is only required for models that use trade features. A model trained with ``extra_columns``
    needs the same definitions.
    """
    files.require_absent(spark, output)
    read_book(spark, book)
    if not (loaded_models := models.load(spark)):
        logger.warning(
            "No run of kind %s has left a model, so nothing was scored", models.kind
        )
        return create_small_df(spark, [], _SCORES_SCHEMA)

    feature_names = tuple(
        dict.fromkeys(
            [
                *BOOK_FEATURES,
                *(name for model in loaded_models for name in model.features),
            ]
        )
    )
    sources = load_feature_sources(spark, book, trades, feature_names, extra_columns)
    features_df = compute_features(*sources, feature_names).withColumn(
        "row_id", row_id()
    )
    predictions_df = ensemble_predictions(features_df, loaded_models).select(
        "row_id", *feature_names, "fold_predictions", "target"
    )
    scores_df = write_table(predictions_df, files.join(output, "scores"))
    write_predictions_csv(scores_df, files.join(output, "predictions"))
    return scores_df


@frees_scratch
def explain(
    spark: SparkSession,
    inputs: TrainingInputs,
    unseen_book: str,
    models: ModelSource,
    output: str,
) -> DataFrame:
    """Decompose saved tree models' predictions into a base value (the training mean) and per-feature contributions."""
    files.require_absent(spark, output)
    loaded_models = models.load(spark)
    background_df = inputs.stored_weighted(spark)
    all_numeric_trees = all(
        isinstance(model, TreeModel) and not model.categorical
        for model in loaded_models
    )
    if not all_numeric_trees or not all(
        set(model.features) <= set(BOOK_FEATURES) for model in loaded_models
    ):
        raise ValueError(
            f"only tree models of {' and '.join(BOOK_FEATURES)} can be explained"
        )
    if not loaded_models or background_df.isEmpty():
        logger.warning(
            "There are no models or no training data, so nothing was explained"
        )
        return create_small_df(spark, [], _PARTS_SCHEMA)
    unseen_df = book_features(read_book(spark, unseen_book)).select(
        "row_id", *BOOK_FEATURES
    )
    return write_table(
        explaining.prediction_contributions(unseen_df, background_df, loaded_models),
        output,
    )


@frees_scratch
def tune_train_and_score(
    spark: SparkSession,
    inputs: TrainingInputs,
    unseen_book: str,
    output: str,
    n_trials: int = 10,
    splits: CrossValidation = CrossValidation(),
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
    unseen_trades: str | None = None,
) -> DataFrame:
    """Tune, train fold models with the best parameters and score an unseen book. Rerun to resume if interrupted."""
    features = splits.features
    categorical = splits.categorical
    # Fail fast on an invalid book, before tuning starts.
    load_feature_sources(
        spark, unseen_book, unseen_trades, features, inputs.extra_columns
    )
    unseen_paths = {"unseen_book": unseen_book, "unseen_trades": unseen_trades}
    settings = {
        **unseen_paths,
        "n_trials": n_trials,
        "splits": splits,
        "n_folds": n_folds,
        "seed": seed,
    }
    run = RunFolder(
        spark,
        output,
        "tune-kfold-score",
        inputs,
        features,
        categorical,
        resume=True,
        **settings,
    )

    training_path = run.stage(
        "training_set",
        lambda folder: write_table(inputs.weighted(spark, features), folder),
    )
    shared_inputs = TrainingInputs(weighted_table=training_path)
    training_df = shared_inputs.weighted(spark, features)
    has_custom_splitter = not splits.has_built_in_splitter
    if (
        not has_enough_buckets(training_df, n_folds)
        or has_custom_splitter
        and not build_valid_splits(training_df, splits, seed)
    ):
        return create_small_df(spark, [], _SCORES_SCHEMA)

    tuning_dir = run.stage(
        "tuning",
        lambda folder: tune(spark, shared_inputs, folder, n_trials, splits, seed=seed),
    )
    best_params_path = files.join(tuning_dir, "params.json")
    fold_config = replace(
        splits,
        n_splits=n_folds,
        splitter="kfold" if splits.splitter == "shuffle" else splits.splitter,
    )
    kfold_dir = run.stage(
        "kfold",
        lambda folder: train_folds(
            spark,
            shared_inputs,
            folder,
            best_params_path,
            splits=fold_config,
            seed=seed,
        ),
    )
    models = ModelSource(files.join(kfold_dir, "models"))
    scoring_args = (unseen_trades, inputs.extra_columns)
    scoring_dir = run.stage(
        "scoring",
        lambda folder: score(spark, unseen_book, models, folder, *scoring_args),
    )
    return spark.read.parquet(files.join(scoring_dir, "scores"))
