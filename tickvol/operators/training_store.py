"""Co-partitioned storage of features, trade counts and labels for building training sets without a shuffle.

Features require sorting all ticks and rarely change, while labels are corrected often. The three tables are therefore
stored separately: new labels are shuffled once on write, and later training jobs join them shard by shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvol.operators import training
from tickvol.operators.slicing import task_count
from tickvol.sources import files
from tickvol.sources.schemas import BUCKET
from tickvol.sources.sharded import is_sharded, read_sharded, shard_count, write_sharded
from tickvol.workspace import materialize


class TrainingStore:
    """A directory containing the ``features`` and ``trades`` tables and a versioned ``labels`` table.

    Each table has one row per bucket, so skew in the raw trades or labels does not affect shard sizes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    @classmethod
    def create(
        cls, features: DataFrame, trades: DataFrame, targets: DataFrame, path: str
    ) -> TrainingStore:
        """Write a new store, deriving the shard count from the number of buckets."""
        store = cls(features.sparkSession, path)
        files.require_absent(store.spark, path)
        features = materialize(features, "features")
        n_shards = task_count(store.spark, features.count())
        write_sharded(features, store / "features", BUCKET, n_shards)
        write_sharded(training.trade_counts(trades), store / "trades", BUCKET, n_shards)
        store.relabel(targets)
        return store

    def __truediv__(self, name: str) -> str:
        return files.join(self.path, name)

    def relabel(self, targets: DataFrame) -> None:
        """Write a new version of the labels. It becomes visible only once complete; earlier versions are retained."""
        version = len(files.list_names(self.spark, self / "labels")) + 1
        n_shards = shard_count(self.spark, self / "features")
        write_sharded(
            training.mean_labels(targets),
            self / f"labels/{version:06d}",
            BUCKET,
            n_shards,
        )

    def weighted_training_set(self) -> DataFrame:
        """Return the same rows as ``training.weighted_training_set``, using per-shard sort-merge joins."""
        versions = [
            f"labels/{name}"
            for name in reversed(files.list_names(self.spark, self / "labels"))
        ]
        latest = next(
            (name for name in versions if is_sharded(self.spark, self / name)), None
        )
        if latest is None:
            raise FileNotFoundError(
                f"there is no finished training store at {self.path}"
            )
        tables = (
            read_sharded(self.spark, self / name).hint("merge")
            for name in ("features", "trades", latest)
        )
        return training.joined_training_set(*tables)
