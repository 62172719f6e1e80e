"""Jobs that train or select a Spark ML pipeline, and score a book using only the saved pipeline."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession

from tickvol.functions import metrics
from tickvol.functions.prices import row_id
from tickvol.jobs.boosted import SINGLE_FIT_PARAMS, HoldoutConfig
from tickvol.jobs.runs import (
    RunFolder,
    TrainingInputs,
    has_enough_buckets,
    build_valid_splits,
)
from tickvol.models.hooks import Metric
from tickvol.models.params import BoostingParams
from tickvol.models.stages import (
    BookFeatures,
    BoostedTrees,
    FeatureAssembler,
    ForecastEvaluator,
    LeastSquares,
)
from tickvol.models.validation import CrossValidation, Learner, check_learner
from tickvol.operators.feature_sets import needs_trades
from tickvol.operators.features import BOOK_FEATURES
from tickvol.operators.splits import DEFAULT_SEED, holdout_split, nested_holdout_split
from tickvol.sources import files
from tickvol.sources.readers import read_book
from tickvol.sources.writers import write_predictions_csv, write_table
from tickvol.workspace import frees_scratch, create_small_df

_ERROR_METRICS = ["mae", "mse", "r2", "rmspe"]
_CANDIDATES_SCHEMA = (
    "model string, mean_score double, std_score double, is_best boolean"
)


@frees_scratch
def train_pipeline(
    spark: SparkSession,
    inputs: TrainingInputs,
    output: str,
    features: Sequence[str] = BOOK_FEATURES,
    categorical: Sequence[str] = (),
    learner: Learner = "grid",
    metric: str | Metric = "rmspe",
    params: BoostingParams = SINGLE_FIT_PARAMS,
    holdout: HoldoutConfig = HoldoutConfig(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a boosted model as a Spark ML pipeline, save it as ``pipeline``, and return its test metrics.

    The saved ``PipelineModel`` transforms a raw book into predictions, so its features must come from the book alone.
    """
    check_learner(learner, features, metric, categorical)
    book_stage = _make_book_stage(features, inputs)
    settings = {
        "learner": learner,
        "metric": metric,
        "params": params,
        "holdout": holdout,
        "seed": seed,
    }
    run = RunFolder(
        spark, output, "train-pipeline", inputs, features, categorical, **settings
    )
    training_df = inputs.stored(spark, features, categorical)
    schema = ", ".join(f"{name} double" for name in _ERROR_METRICS)
    if not has_enough_buckets(training_df):
        return create_small_df(spark, [], schema)

    index_cols = {name: f"{name}_category" for name in categorical}
    column_params = {"weightCol": "weight", "validationIndicatorCol": "is_validation"}
    training_params = {
        "learner": learner,
        "metric": metric,
        "refit": holdout.refit,
        "seed": seed,
    }
    stages = [
        *(
            StringIndexer(inputCol=name, outputCol=index_col, handleInvalid="keep")
            for name, index_col in index_cols.items()
        ),
        FeatureAssembler(inputCols=[index_cols.get(name, name) for name in features]),
        BoostedTrees(**column_params, **training_params, **dataclasses.asdict(params)),
    ]
    split_df = nested_holdout_split(
        training_df, holdout.test_share, holdout.validation_share, seed
    )
    pipeline_model = Pipeline(stages=stages).fit(split_df.where("NOT is_test"))
    PipelineModel([book_stage, *pipeline_model.stages]).save(run / "pipeline")

    scored_test_df = pipeline_model.transform(split_df.where("is_test"))
    test_metrics = scored_test_df.agg(
        *metrics.measures(_ERROR_METRICS, "target", "prediction", "weight")
    ).first()
    run.write_json("metrics.json", test_metrics.asDict())
    return create_small_df(spark, [test_metrics], schema)


@frees_scratch
def select_pipeline(
    spark: SparkSession,
    inputs: TrainingInputs,
    output: str,
    features: Sequence[str] = BOOK_FEATURES,
    learner: Learner = "grid",
    metric: str | Metric = "rmspe",
    params: BoostingParams = SINGLE_FIT_PARAMS,
    n_folds: int = 3,
    validation_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cross-validate two linear models and a boosted model, and save the best as ``pipeline``.

    Folds are blocks of consecutive time ids. The number of trees is chosen on ``validation_share`` of each training
    set, so the test fold does not leak into training. The model with the lowest mean ``metric`` is refitted on all
    buckets; ties go to a linear model. The candidates' scores are returned and written to ``candidates.json``.
    """
    splits = CrossValidation(
        n_folds,
        splitter="time_blocks",
        features=features,
        learner=learner,
        metric=metric,
    )
    book_stage = _make_book_stage(features, inputs)
    settings = {
        "splits": splits,
        "params": params,
        "validation_share": validation_share,
        "seed": seed,
    }
    run = RunFolder(spark, output, "select-pipeline", inputs, features, **settings)
    if not (
        split_data := build_valid_splits(inputs.stored(spark, features), splits, seed)
    ):
        return create_small_df(spark, [], _CANDIDATES_SCHEMA)

    boosting_params = {
        "learner": learner,
        "metric": metric,
        "refit": True,
        "seed": seed,
        **dataclasses.asdict(params),
    }
    candidates = {
        "linear_mse": LeastSquares(weightCol="weight", objective="mse"),
        "linear_rmspe": LeastSquares(weightCol="weight", objective="rmspe"),
        "boosted": BoostedTrees(
            weightCol="weight",
            validationIndicatorCol="is_validation",
            **boosting_params,
        ),
    }
    pipeline = Pipeline(stages=[])
    assembler = FeatureAssembler(inputCols=list(features))
    validator = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=[
            {pipeline.stages: [assembler, stage]} for stage in candidates.values()
        ],
        evaluator=ForecastEvaluator(weightCol="weight", metric=metric),
        numFolds=n_folds,
        foldCol="fold",
        parallelism=len(candidates),
    )
    folds_df = holdout_split(split_data.rows, validation_share, seed).withColumnRenamed(
        "is_test", "is_validation"
    )
    cv_model = validator.fit(folds_df)
    PipelineModel([book_stage, *cv_model.bestModel.stages]).save(run / "pipeline")

    scores = list(zip(candidates, cv_model.avgMetrics, cv_model.stdMetrics))
    best = min(scores, key=lambda score: score[1])
    candidates_df = create_small_df(
        spark, [(*score, score is best) for score in scores], _CANDIDATES_SCHEMA
    )
    run.write_json("candidates.json", [row.asDict() for row in candidates_df.collect()])
    return candidates_df


@frees_scratch
def score_with_pipeline(
    spark: SparkSession, book: str, pipeline: str, output: str
) -> DataFrame:
    """Score every bucket of a book with a saved pipeline, and write ``row_id,target`` as CSV to ``predictions``."""
    files.require_absent(spark, output)
    files.require_present(spark, pipeline)
    predictions_df = PipelineModel.load(pipeline).transform(
        read_book(spark, book, with_extras=True)
    )
    scores_df = predictions_df.select(
        row_id().alias("row_id"), predictions_df["prediction"].alias("target")
    )
    scores_df = write_table(scores_df, files.join(output, "scores"))
    write_predictions_csv(scores_df, files.join(output, "predictions"))
    return scores_df


def _make_book_stage(features: Sequence[str], inputs: TrainingInputs) -> BookFeatures:
    if needs_trades(features):
        raise ValueError(
            "a pipeline has one input, the book; use train-wide or train-categorical for trade features"
        )
    return BookFeatures(
        features=list(features), extra_columns=list(inputs.extra_columns)
    )
