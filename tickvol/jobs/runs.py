"""Shared training job utilities: input loading and a run folder that records settings and completed stages."""

from __future__ import annotations

import dataclasses
import itertools
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickvol import __version__
from tickvol.functions.prices import row_id
from tickvol.models.hooks import get_hook_name
from tickvol.models.validation import CrossValidation
from tickvol.operators import training
from tickvol.operators.feature_sets import (
    validate_features,
    compute_features,
    needs_trades,
    with_extra_columns,
)
from tickvol.operators.features import BOOK_FEATURES
from tickvol.operators.membership import Splits
from tickvol.operators.training_store import TrainingStore
from tickvol.sources import files, schemas
from tickvol.sources.readers import (
    read_book,
    read_table,
    read_targets,
    read_trade_keys,
    read_trades,
)
from tickvol.workspace import materialize

logger = logging.getLogger(__name__)

# Minimum number of buckets for a meaningful train/test split.
MIN_BUCKETS = 10


@dataclass(frozen=True)
class TrainingInputs:
    """Input paths for a training job.

    Attributes:
        book: the order book, as one Parquet table or one folder per stock.
        trades: the executed trades, in either of the same layouts.
        targets: the labels, as Parquet or as CSV with a header.
        weighted_table: a precomputed training set to use instead of the three raw inputs. Any of its columns can
            be a feature.
        training_store: a store of sharded features, trade counts and labels to use instead of the raw inputs.
        extra_columns: derived order book columns, each as ``<SQL expression> AS <name>``. The feature
            ``mean_<name>`` is the column's mean per bucket.
    """

    book: str | None = None
    trades: str | None = None
    targets: str | None = None
    weighted_table: str | None = None
    training_store: str | None = None
    extra_columns: Sequence[str] = ()

    @property
    def is_prepared(self) -> bool:
        """Whether the features are precomputed."""
        return bool(self.weighted_table or self.training_store)

    def check(
        self,
        spark: SparkSession,
        features: Sequence[str],
        categorical: Sequence[str] = (),
    ) -> None:
        """Raise if an input table is missing or lacks a column required by ``features``."""
        if self.is_prepared:
            self._prepared(spark, features, categorical)
            return
        book_path, trades_path, targets_path = self._raw_paths()
        load_feature_sources(
            spark, book_path, trades_path, features, self.extra_columns
        )
        read_trade_keys(spark, trades_path)
        read_targets(spark, targets_path)

    def stored(
        self,
        spark: SparkSession,
        features: Sequence[str],
        categorical: Sequence[str] = (),
    ) -> DataFrame:
        """Return the weighted training set for ``features``, materializing it unless it is precomputed."""
        if self.is_prepared:
            return self._prepared(spark, features, categorical)
        return materialize(self.weighted(spark, features), "training-set")

    def tables(
        self, spark: SparkSession, features: Sequence[str]
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the requested per-bucket features, the trade keys and the targets."""
        book_path, trades_path, targets_path = self._raw_paths()
        trade_keys = read_trade_keys(spark, trades_path)
        labels = read_targets(spark, targets_path)
        sources = load_feature_sources(
            spark, book_path, trades_path, features, self.extra_columns
        )
        return compute_features(*sources, features), trade_keys, labels

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the order book volatility features with ``row_id``, the trade keys and the targets."""
        features, trade_keys, labels = self.tables(spark, BOOK_FEATURES)
        return features.withColumn("row_id", row_id()), trade_keys, labels

    def weighted(
        self, spark: SparkSession, features: Sequence[str] = BOOK_FEATURES
    ) -> DataFrame:
        """Return the weighted training set."""
        if self.is_prepared:
            return self._prepared(spark, features)
        return training.weighted_training_set(*self.tables(spark, features))

    def stored_weighted(self, spark: SparkSession) -> DataFrame:
        """Return the weighted training set, computed once for jobs that read it repeatedly."""
        return self.stored(spark, BOOK_FEATURES)

    def distinct_rows(self, spark: SparkSession) -> DataFrame:
        """Return the deduplicated per-trade training rows, with each row's occurrence count in ``weight``."""
        features, trades, targets = self.read(spark)
        return training.distinct_training_rows(
            training.traded_buckets(features.drop("row_id"), trades), targets
        )

    def _prepared(
        self,
        spark: SparkSession,
        features: Sequence[str],
        categorical: Sequence[str] = (),
    ) -> DataFrame:
        path = self.weighted_table or self.training_store
        schema = schemas.weighted_training_set(
            [name for name in features if name not in categorical]
        )
        if self.weighted_table:
            df = read_table(
                spark, path, schema, also=lambda field: field.name in categorical
            )
        else:
            df = TrainingStore(spark, path).weighted_training_set()
        columns = list(dict.fromkeys([*schemas.BUCKET, *features, "target", "weight"]))
        schemas.check_columns(df.columns, columns, path)
        return df.select(*columns)

    def _raw_paths(self) -> tuple[str, str, str]:
        if not (self.book and self.trades and self.targets):
            raise ValueError(
                "this job needs the paths of the book, the trades and the targets"
            )
        return self.book, self.trades, self.targets


def load_feature_sources(
    spark: SparkSession,
    book_path: str,
    trades_path: str | None,
    features: Sequence[str],
    extra_columns: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame | None]:
    """Load the order book with extra columns, and the trades if needed. Raise if ``features`` cannot be computed."""
    ticks = with_extra_columns(
        read_book(spark, book_path, with_extras=True), extra_columns
    )
    trades = (
        read_trades(spark, trades_path)
        if trades_path and needs_trades(features)
        else None
    )
    validate_features(ticks, trades, features)
    return ticks, trades


def has_enough_buckets(training_set: DataFrame, n_folds: int = 0) -> bool:
    """Return whether the training set is large enough to split, logging a warning if not."""
    n_buckets = training_set.count()
    n_required = max(MIN_BUCKETS, n_folds)
    if n_buckets < n_required:
        logger.warning(
            "Only %d labelled buckets; at least %d are needed to train",
            n_buckets,
            n_required,
        )
    return n_buckets >= n_required


def build_valid_splits(
    training_set: DataFrame, cv: CrossValidation, seed: int
) -> Splits | None:
    """Return the splits if each has both training and test rows; otherwise log a warning and return ``None``."""
    time_ids = training_set.select("time_id").distinct()
    if not cv.has_built_in_splitter:
        if not (splits := cv.split(training_set, seed)).has_empty_side():
            return splits
        logger.warning(
            "The splitter %s leaves a split without training or test rows",
            get_hook_name(cv.splitter),
        )
    elif cv.is_by_time and time_ids.limit(cv.n_splits).count() < cv.n_splits:
        logger.warning("There are too few time ids for %d folds", cv.n_splits)
    elif has_enough_buckets(
        training_set, 0 if cv.splitter == "shuffle" else cv.n_splits
    ):
        return cv.split(training_set, seed)
    return None


class RunFolder:
    """The output folder of one run. Opening it records the run's settings in ``settings.json``.

    A folder belongs to one run. With ``resume``, a run with the very same settings may carry on in it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        job: str,
        inputs: TrainingInputs,
        features: Sequence[str] = BOOK_FEATURES,
        categorical: Sequence[str] = (),
        *,
        resume: bool = False,
        **settings: Any,
    ):
        # Validate before writing, so a mistyped path or missing column leaves the output folder reusable.
        inputs.check(spark, features, categorical)
        self.spark, self.path = spark, path
        data_config = {
            "inputs": inputs,
            "features": features,
            "categorical": categorical,
        }
        run_config = json.loads(
            json.dumps(
                {"job": job, "version": __version__, **data_config, **settings},
                default=_as_json,
            )
        )
        if resume and files.exists(spark, self / "settings.json"):
            if self.read_json("settings.json") != run_config:
                raise ValueError(
                    f"{path} holds a run with other settings; choose a new output folder"
                )
        else:
            self.write_json("settings.json", run_config)

    def __truediv__(self, name: str) -> str:
        return files.join(self.path, name)

    def read_json(self, name: str) -> Any:
        return files.read_json(self.spark, self / name)

    def write_json(self, name: str, document: Any) -> None:
        files.write_json(self.spark, self / name, document)

    def stage(self, name: str, run_stage: Callable[[str], Any]) -> str:
        """Call ``run_stage`` with a dedicated output folder unless the stage is complete, and return the folder.

        Output from an interrupted attempt is left in place. Retries write to ``<name>-2``, and so on.
        """
        success_marker = f"finished/{name}.json"
        if files.exists(self.spark, self / success_marker):
            logger.info("Stage %s has already finished", name)
            return self / self.read_json(success_marker)["folder"]
        candidates = (
            name if attempt == 1 else f"{name}-{attempt}"
            for attempt in itertools.count(1)
        )
        folder = next(
            candidate
            for candidate in candidates
            if not files.exists(self.spark, self / candidate)
        )
        logger.info("Running stage %s in %s", name, self / folder)
        run_stage(self / folder)
        self.write_json(success_marker, {"folder": folder})
        return self / folder


def _as_json(setting: Any) -> Any:
    if callable(setting):
        return get_hook_name(setting)
    return {
        field.name: getattr(setting, field.name)
        for field in dataclasses.fields(setting)
    }
