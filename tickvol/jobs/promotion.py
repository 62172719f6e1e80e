"""Retrain on corrected labels, and promote the new model only if it outperforms the saved one."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.functions.metrics import rmspe
from tickvol.jobs.boosted import SINGLE_FIT_PARAMS, HoldoutConfig, train_boosted
from tickvol.jobs.predict import ModelSource
from tickvol.jobs.prepare import upsert_labels
from tickvol.jobs.runs import RunFolder, TrainingInputs, has_enough_buckets
from tickvol.models import store
from tickvol.models.params import BoostingParams
from tickvol.models.scoring import ensemble_predictions
from tickvol.operators.splits import DEFAULT_SEED
from tickvol.operators.training import weighted_training_set
from tickvol.sources import files, schemas
from tickvol.sources.readers import read_table
from tickvol.sources.writers import write_table
from tickvol.workspace import frees_scratch, scratch_path, create_small_df

logger = logging.getLogger(__name__)

_SCHEMA = """stock_id bigint, time_id bigint, target double, weight bigint, is_test boolean, champion_run_id bigint,
    champion_prediction double, challenger_prediction double, champion_rmspe double, challenger_rmspe double,
    promoted boolean"""


@frees_scratch
def retrain_and_promote(
    spark: SparkSession,
    inputs: TrainingInputs,
    lines: str,
    champion: ModelSource,
    output: str,
    publish_to: str,
    params: BoostingParams = SINGLE_FIT_PARAMS,
    holdout: HoldoutConfig = HoldoutConfig(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a challenger on corrected labels, evaluate it against the champion, and publish the winner.

    ``lines`` is the table of raw label lines. The winner becomes the current model of the registry ``publish_to``.
    If the job is interrupted, the current model remains loadable; rerun the job to resume.
    """
    read_table(spark, lines, schemas.TARGET_LINES)
    settings = {
        "lines": lines,
        "champion": champion,
        "params": params,
        "holdout": holdout,
        "seed": seed,
    }
    run = RunFolder(
        spark,
        output,
        "retrain-promote",
        inputs,
        resume=True,
        publish_to=publish_to,
        **settings,
    )
    empty_df = create_small_df(spark, [], _SCHEMA)

    def write_corrected_training_set(folder: str) -> None:
        features_df, trades_df, _ = inputs.read(spark)
        labels_df = upsert_labels(
            spark, lines, scratch_path(spark, "labels"), inputs.targets
        )
        write_table(
            weighted_training_set(
                features_df, trades_df, labels_df.select(*schemas.TARGETS.names)
            ),
            folder,
        )

    corrected_inputs = TrainingInputs(
        weighted_table=run.stage("training_set", write_corrected_training_set)
    )
    if not has_enough_buckets(corrected_inputs.weighted(spark)):
        return empty_df
    challenger_dir = run.stage(
        "challenger",
        lambda folder: train_boosted(
            spark, corrected_inputs, folder, params, holdout, seed
        ),
    )
    comparison_dir = run.stage(
        "contest",
        lambda folder: _compare_champion_challenger(
            spark, champion, challenger_dir, folder
        ),
    )
    winning_models = store.load_models(spark, files.join(comparison_dir, "winner"))
    run.stage(
        "publishing", lambda _: store.publish_models(spark, winning_models, publish_to)
    )

    decision = files.read_json(spark, files.join(comparison_dir, "decision.json"))
    predictions_df = spark.read.parquet(files.join(comparison_dir, "predictions"))
    result_df = predictions_df.withColumns(
        {name: F.lit(value) for name, value in decision.items()}
    )
    return result_df.select(
        *(F.col(field.name).cast(field.dataType) for field in empty_df.schema)
    )


def _compare_champion_challenger(
    spark: SparkSession, champion: ModelSource, challenger_dir: str, output: str
) -> None:
    """Compare both models by test RMSPE, and write their ``predictions``, ``decision.json`` and the ``winner``."""
    df = spark.read.parquet(files.join(challenger_dir, "predictions"))
    df = df.withColumnsRenamed(
        {"target": "label", "prediction": "challenger_prediction"}
    )
    champion_models = champion.load(spark)
    df = (
        ensemble_predictions(df, champion_models)
        if champion_models
        else df.withColumn("target", F.lit(None).cast("double"))
    )
    renamed_df = df.withColumnRenamed(
        "target", "champion_prediction"
    ).withColumnRenamed("label", "target")
    predictions_df = write_table(
        renamed_df.drop("fold_predictions"), files.join(output, "predictions")
    )

    rmspe_cols = [
        rmspe("target", f"{name}_prediction", "weight")
        for name in ("champion", "challenger")
    ]
    champion_rmspe, challenger_rmspe = (
        predictions_df.where("is_test").agg(*rmspe_cols).first()
    )
    promoted = champion_rmspe is None or challenger_rmspe < champion_rmspe
    decision = {
        "champion_run_id": champion.run_id(spark),
        "champion_rmspe": champion_rmspe,
        "challenger_rmspe": challenger_rmspe,
    }
    files.write_json(
        spark, files.join(output, "decision.json"), {**decision, "promoted": promoted}
    )
    winning_models = (
        store.load_models(spark, files.join(challenger_dir, "model.json"))
        if promoted
        else champion_models
    )
    store.save_models(spark, winning_models, files.join(output, "winner"))
    logger.info(
        "The challenger was %s: %s",
        "promoted" if promoted else "not promoted",
        decision,
    )
