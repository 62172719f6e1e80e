"""Streaming jobs that update features and predictions from ticks, accepting arbitrarily late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickvol.jobs.predict import ModelSource
from tickvol.jobs.refresh import FeatureStore
from tickvol.models.scoring import ensemble_predictions
from tickvol.operators.features import BOOK_FEATURES
from tickvol.sources import files, schemas
from tickvol.sources.stored_table import StoredTable
from tickvol.streaming.runner import Pace, read_stream, start_stream


def stream_features(
    spark: SparkSession, inbox: str, output: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Update the ``features`` table as ticks arrive, recomputing buckets affected by late ticks."""
    store = FeatureStore(spark, output, pace.keep_versions)
    return start_stream(
        read_stream(spark, inbox, schemas.BOOK, pace), output, store.merge, pace
    )


def stream_predictions(
    spark: SparkSession,
    inbox: str,
    models: ModelSource,
    output: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Upsert the latest prediction for each bucket into the ``predictions`` table as ticks arrive."""
    loaded_models = models.load(spark)
    if not loaded_models:
        raise ValueError(f"no run of kind {models.kind} has left a model")
    store = FeatureStore(spark, output, pace.keep_versions)
    predictions = StoredTable(
        spark, files.join(output, "predictions"), ["row_id"], pace.keep_versions
    )

    def process_batch(ticks: DataFrame, batch_id: int) -> None:
        store.merge(ticks, batch_id)
        if predictions.position < store.features.version:
            scored_df = ensemble_predictions(
                store.features.read(since_version=predictions.position), loaded_models
            )
            predictions.upsert(
                scored_df.select("row_id", *BOOK_FEATURES, "target"),
                store.features.version,
            )

    return start_stream(
        read_stream(spark, inbox, schemas.BOOK, pace), output, process_batch, pace
    )
