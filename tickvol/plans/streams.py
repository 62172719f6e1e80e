"""Queries that replay stored tables through the streaming jobs and return the final tables.

Each job is stopped after every batch and restarted for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvol.models.linear import coefficient_names
from tickvol.operators.features import BOOK_FEATURES
from tickvol.plans.dataset import Dataset
from tickvol.sources import files
from tickvol.sources.stored_table import StoredTable
from tickvol.streaming import book, closing, totals
from tickvol.streaming.replay import (
    split_batches_by_arrival,
    split_batches_by_hash,
    replay,
)
from tickvol.workspace import scratch_path, create_small_df

N_BATCHES = 3


def stream_book_features(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order book and return the final feature table."""
    input_path, output = _get_stream_paths(spark)
    replay(
        {input_path: _get_tick_batches(spark, folder, "book_train")},
        lambda: book.stream_features(spark, input_path, output),
    )
    return _read_result(spark, output, "features")


def stream_closed_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order book and return the closed buckets, each emitted once."""
    input_path, output = _get_stream_paths(spark)
    replay(
        {input_path: _get_tick_batches(spark, folder, "book_train")},
        lambda: closing.stream_closed_buckets(spark, input_path, output),
    )
    return _read_result(spark, output, "closed")


def stream_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the test book and return the final predictions from the latest saved model."""
    model_source = Dataset(spark, folder).latest_models("single")
    if not model_source.load(spark):
        return create_small_df(
            spark, [], "row_id string, vol double, vol2 double, target double"
        )
    input_path, output = _get_stream_paths(spark)
    replay(
        {input_path: _get_tick_batches(spark, folder, "book_test")},
        lambda: book.stream_predictions(spark, input_path, model_source, output),
    )
    return _read_result(spark, output, "predictions")


def stream_labelled_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trades and labels and return the labelled, weighted buckets."""
    dataset = Dataset(spark, folder)
    input_path, output = _get_stream_paths(spark)
    batches_by_path = {
        files.join(input_path, "trades"): split_batches_by_arrival(
            dataset.read("trade_train"), "trade_id", N_BATCHES
        ),
        files.join(input_path, "targets"): split_batches_by_hash(
            dataset.read("train_targets"), N_BATCHES
        ),
    }
    replay(
        batches_by_path,
        lambda: totals.stream_labelled_buckets(spark, *batches_by_path, output),
    )
    return _read_result(spark, output, "buckets")


def stream_error_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the forecasts and return error metrics per run and stock."""
    dataset = Dataset(spark, folder)
    input_path, output = _get_stream_paths(spark)
    batches_by_path = {
        input_path: split_batches_by_hash(dataset.read("past_forecasts"), N_BATCHES)
    }
    replay(
        batches_by_path,
        lambda: totals.stream_forecast_errors(
            spark, input_path, dataset.path("train_targets"), output
        ),
    )
    return _read_result(spark, output, "errors").select(
        "run_id", "stock_id", "n_rows", "n_scored", "bias", "mae", "rmspe"
    )


def stream_linear_refit(spark: SparkSession, folder: str) -> DataFrame:
    """Refit the linear model as labels stream in and return the final coefficients."""
    dataset = Dataset(spark, folder)
    input_path, output = _get_stream_paths(spark)
    batches_by_path = {
        input_path: split_batches_by_hash(dataset.read("train_targets"), N_BATCHES)
    }
    replay(
        batches_by_path,
        lambda: totals.stream_linear_fit(
            spark, input_path, dataset.inputs.book, dataset.inputs.trades, output
        ),
    )
    return _read_result(spark, output, "fit").select(
        "n_labels", "total_weight", *coefficient_names(BOOK_FEATURES)
    )


def _get_stream_paths(spark: SparkSession) -> tuple[str, str]:
    return scratch_path(spark, "inbox"), scratch_path(spark, "stream")


def _get_tick_batches(spark: SparkSession, folder: str, table: str) -> list[DataFrame]:
    return split_batches_by_arrival(
        Dataset(spark, folder).read(table), "tick_id", N_BATCHES
    )


def _read_result(spark: SparkSession, output: str, table: str) -> DataFrame:
    return StoredTable(spark, files.join(output, table)).read()
