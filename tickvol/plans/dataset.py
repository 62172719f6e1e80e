"""Access to the standard tables in a data directory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickvol.jobs.predict import ModelSource, score
from tickvol.jobs.runs import TrainingInputs
from tickvol.operators.features import book_features
from tickvol.sources import files, schemas
from tickvol.sources.readers import read_book, read_table, read_targets, read_trades
from tickvol.workspace import materialize, scratch_path, create_small_df

_READERS = {
    "book_train": read_book,
    "book_test": read_book,
    "trade_train": read_trades,
    "train_targets": read_targets,
}
_PREDICTIONS = "row_id string, target double"
_SCHEMAS = {
    "past_forecasts": schemas.FORECASTS,
    "round_logs": schemas.ROUND_LOGS,
    "book_listing": schemas.BOOK_LISTING,
}


@dataclass(frozen=True)
class Dataset:
    """Paths and readers for the tables in ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return files.join(self.folder, f"{table_name}.parquet")

    def read(self, table_name: str) -> DataFrame:
        if table_name in _READERS:
            return _READERS[table_name](self.spark, self.path(table_name))
        return read_table(self.spark, self.path(table_name), _SCHEMAS[table_name])

    def stored_features(self, book_table: str = "book_train") -> DataFrame:
        """Materialize an order book's features so that repeated reads do not recompute them."""
        return materialize(
            book_features(self.read(book_table)).drop("row_id"), "features"
        )

    @property
    def inputs(self) -> TrainingInputs:
        return TrainingInputs(
            self.path("book_train"),
            self.path("trade_train"),
            self.path("train_targets"),
        )

    def training(self) -> DataFrame:
        """Materialize and return the weighted training set."""
        return self.inputs.stored_weighted(self.spark)

    def latest_models(self, kind: str) -> ModelSource:
        return ModelSource(
            runs=self.path("model_runs"), nodes=self.path("model_nodes"), kind=kind
        )

    def train_and_score(
        self, train_fn: Callable[..., DataFrame], schema: str = _PREDICTIONS
    ) -> DataFrame:
        """Run a training job and score the test tables. Return an empty DataFrame if no model was saved."""
        run_path = scratch_path(self.spark, "run")
        empty_df = create_small_df(self.spark, [], schema)
        train_fn(self.spark, self.inputs, run_path)
        model_path = files.join(run_path, "model.json")
        if not files.exists(self.spark, model_path):
            return empty_df
        book_path = self.path("book_test")
        trades_path = self.path("trade_test")
        return score(
            self.spark,
            book_path,
            ModelSource(model_path),
            files.join(run_path, "scoring"),
            trades_path,
        ).select(empty_df.columns)
