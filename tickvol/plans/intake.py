"""Queries that ingest, validate, profile and compact the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvol.jobs import prepare
from tickvol.operators import compaction
from tickvol.plans.dataset import Dataset
from tickvol.workspace import scratch_path


def book_folder_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order book partitioned by stock and summarize each partition."""
    return prepare.load_book(
        spark, Dataset(spark, folder).path("book_train"), scratch_path(spark, "book")
    )


def book_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report order book data quality issues per stock."""
    return prepare.check_book(
        spark, Dataset(spark, folder).path("book_train"), scratch_path(spark, "quality")
    )


def target_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw label lines and return each line's values or rejection reason."""
    return prepare.load_labels(
        spark,
        Dataset(spark, folder).path("target_lines"),
        scratch_path(spark, "labels"),
    )


def target_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all incremental label batches and return the updated label table."""
    dataset = Dataset(spark, folder)
    labels_path = scratch_path(spark, "labels")
    return prepare.upsert_labels(
        spark, dataset.path("target_lines"), labels_path, dataset.path("train_targets")
    )


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each training input column: value range, missing values and whether it is integer-valued."""
    dataset = Dataset(spark, folder)
    table_names = ("book_train", "trade_train", "train_targets")
    return compaction.numeric_profile(
        spark, {name: dataset.read(name) for name in table_names}
    )


def distinct_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate distinct count of each order book column."""
    return compaction.distinct_value_profile(Dataset(spark, folder).read("book_train"))


def fill_missing_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing trade values with a sentinel just below each column's minimum."""
    return compaction.fill_with_sentinels(Dataset(spark, folder).read("trade_train"))


def downcast_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order book downcast to the smallest types that fit and return a per-column report."""
    return prepare.compact_table(
        spark,
        Dataset(spark, folder).path("book_train"),
        scratch_path(spark, "narrow-book"),
    )


def footprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each input table's logical size before and after downcasting."""
    dataset = Dataset(spark, folder)
    table_names = ("book_train", "book_test", "trade_train", "train_targets")
    return compaction.footprint_report(
        spark, {name: dataset.read(name) for name in table_names}
    )
