"""Queries that build and split the training sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvol.jobs import prepare
from tickvol.jobs.linear import load_labelled_rows
from tickvol.operators import leakage, splits, training
from tickvol.plans.dataset import Dataset
from tickvol.sources.schemas import BUCKET
from tickvol.workspace import materialize, scratch_path


def labelled_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Join each trade to its bucket's target."""
    dataset = Dataset(spark, folder)
    return training.labelled_trades(
        dataset.read("trade_train"), dataset.read("train_targets")
    )


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training set with one row of labelled features per trade."""
    return prepare.build_training_set(
        spark, Dataset(spark, folder).inputs, scratch_path(spark, "training")
    )


def weighted_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training set with one weighted row of labelled features per bucket."""
    return prepare.build_weighted_training_set(
        spark, Dataset(spark, folder).inputs, scratch_path(spark, "training")
    )


def wide_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Build the weighted training set with book, trade, liquidity and market features."""
    return prepare.build_wide_training_set(
        spark, Dataset(spark, folder).inputs, scratch_path(spark, "training")
    )


def sharded_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Build the weighted training set by joining co-partitioned tables without a shuffle."""
    return prepare.build_training_store(
        spark, Dataset(spark, folder).inputs, scratch_path(spark, "store")
    )


def relabelled_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Apply label updates to the weighted training set without rewriting the stored features."""
    dataset = Dataset(spark, folder)
    store_path = scratch_path(spark, "store")
    labels_path = scratch_path(spark, "labels")
    prepare.build_training_store(spark, dataset.inputs, store_path)
    prepare.upsert_labels(
        spark, dataset.path("target_lines"), labels_path, dataset.inputs.targets
    )
    return prepare.relabel_training_store(spark, store_path, labels_path)


def bucket_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which buckets the training joins drop or duplicate, and why."""
    dataset = Dataset(spark, folder)
    return training.bucket_coverage(
        dataset.read("book_train"),
        dataset.read("trade_train"),
        dataset.read("train_targets"),
    )


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Create a random 70/30 holdout split of the training buckets."""
    return splits.holdout_split(Dataset(spark, folder).training())


def row_holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Report the buckets that leak across train and test when per-trade rows are split 70/30."""
    row_counts_df = (
        bucket_coverage(spark, folder)
        .selectExpr(*BUCKET, "n_training_rows AS n_rows")
        .where("n_rows > 0")
    )
    return leakage.row_holdout_leakage(materialize(row_counts_df, "bucket-sizes"))


def shuffle_split(spark: SparkSession, folder: str) -> DataFrame:
    """Create five independent 80/20 splits of the training buckets."""
    return splits.shuffle_split(_bucket_weights(spark, folder)).select(
        "split_no", *BUCKET, "weight", "is_test"
    )


def kfold_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each training bucket to one of five folds."""
    return splits.kfold_split(_bucket_weights(spark, folder))


def tail_split(spark: SparkSession, folder: str) -> DataFrame:
    """Number the training rows in stock and time order and hold out the last 30% for validation."""
    split_df = splits.tail_split(
        load_labelled_rows(spark, Dataset(spark, folder).inputs)
    )
    return split_df.select("row_no", *BUCKET, "vol", "vol2", "target", "is_validation")


def _bucket_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return training bucket weights. Volatility is not needed, so use only the book's keys to avoid sorting ticks."""
    dataset = Dataset(spark, folder)
    weighted_df = training.weighted_training_set(
        training.book_buckets(dataset.read("book_train")),
        dataset.read("trade_train"),
        dataset.read("train_targets"),
    )
    return materialize(weighted_df.select(*BUCKET, "weight"), "bucket-weights")
