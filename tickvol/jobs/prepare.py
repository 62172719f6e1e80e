"""Jobs that load, check and compact raw data, and build feature and training tables from it."""

from __future__ import annotations

import functools
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.jobs.runs import TrainingInputs
from tickvol.operators import compaction, labels, quality
from tickvol.operators.features import BOOK_FEATURES, book_features
from tickvol.operators.slicing import task_count
from tickvol.operators.ticks import Scope
from tickvol.operators.training import WIDE_FEATURES, training_set
from tickvol.operators.training_store import TrainingStore
from tickvol.sources import files, schemas
from tickvol.sources.id_ranges import IdRanges
from tickvol.sources.readers import (
    read_book,
    read_stock_folders,
    read_table,
    read_targets,
)
from tickvol.sources.stored_table import StoredTable
from tickvol.sources.writers import write_table
from tickvol.workspace import frees_scratch, materialize, create_small_df


def load_book(spark: SparkSession, book: str, table: str) -> DataFrame:
    """Write a book partitioned by stock, overwriting any previous load, and return per-partition statistics."""
    book_df = read_book(spark, book)
    # Range partitioning gives a small stock one file and a large stock many. Salting with the source partition id
    # lets even identical rows be split across partitions.
    sort_cols = ["stock_id", "time_id", "tick_id"]
    n_tasks = task_count(spark, book_df.count())
    partitioned_df = book_df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(n_tasks, *sort_cols, "_origin")
    stored_table = StoredTable(spark, table)
    stored_table.replace(
        partitioned_df.drop("_origin").sortWithinPartitions(*sort_cols),
        partition_by=["stock_id"],
    )

    folder_col = F.expr("element_at(split(_metadata.file_path, '/'), -2) AS folder")
    min_max_cols = [
        F.expr(f"{agg}({name}) AS {agg}_{name}")
        for name in ("time_id", "tick_id")
        for agg in ("min", "max")
    ]
    count_cols = [
        F.count("*").alias("n_rows"),
        F.count_distinct("time_id").alias("n_times"),
    ]
    return (
        stored_table.read()
        .groupBy(folder_col, "stock_id")
        .agg(*count_cols, *min_max_cols)
    )


@frees_scratch
def check_book(spark: SparkSession, book: str, output: str) -> DataFrame:
    """Count a book's data quality issues per stock, and quarantine rows with missing time fields."""
    book_df = read_book(spark, book)
    write_table(
        quality.get_rows_missing_time(book_df), files.join(output, "quarantine")
    )
    return write_table(
        quality.book_quality_report(book_df), files.join(output, "report")
    )


def compact_table(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Copy a Parquet table with missing values filled and numeric types downcast, and return a per-column report."""
    files.require_absent(spark, output)
    source_df = spark.read.parquet(table)
    source_profiles = compaction.profile_columns(source_df)
    output_profiles = compaction.profile_columns(
        write_table(compaction.downcast(source_df, source_profiles), output)
    )
    report = []
    for old, new in zip(source_profiles, output_profiles, strict=True):
        sentinel = compaction.plan_downcast(old).sentinel
        change = (
            old.name,
            old.type_name,
            new.type_name,
            old.n_missing - new.n_missing,
            sentinel,
        )
        report.append((*change, new.n_rows, new.minimum, new.maximum, new.mean))
    schema = """column_name string, old_type string, new_type string, n_filled bigint, sentinel double,
        n_rows bigint, min_value double, max_value double, mean_value double"""
    return create_small_df(spark, report, schema)


def load_labels(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Parse raw label lines into a typed table, and quarantine invalid lines with their rejection reason."""
    is_invalid = "startswith(status, 'bad_')"
    label_cols = schemas.TARGETS.names
    parsed_df = labels.parse_target_lines(
        read_table(spark, lines, schemas.TARGET_LINES)
    )
    pruned_df = parsed_df.withColumn(
        "line_text", F.expr(f"if({is_invalid}, line_text, NULL)")
    )
    parsed_df = write_table(pruned_df, files.join(output, "lines"))
    write_table(
        parsed_df.where("status = 'ok'").select(*label_cols, "line_id", "file_name"),
        files.join(output, "labels"),
    )
    write_table(
        parsed_df.where(is_invalid).drop(*label_cols), files.join(output, "quarantine")
    )
    return parsed_df.drop("line_text")


@frees_scratch
def upsert_labels(
    spark: SparkSession, lines: str, table: str, targets: str | None = None
) -> DataFrame:
    """Upsert raw label lines into a stored label table. A new table is initialized from ``targets``."""
    stored_table = StoredTable(spark, table, schemas.BUCKET)
    if not stored_table.exists:
        initial_df = (
            read_targets(spark, targets)
            if targets
            else create_small_df(spark, [], schemas.TARGETS)
        )
        stored_table.replace(labels.init_labels(initial_df))
    parsed_df = labels.parse_target_lines(
        read_table(spark, lines, schemas.TARGET_LINES)
    )
    parsed_df = materialize(
        parsed_df.select(*schemas.TARGETS.names, "line_id"), "parsed-lines"
    )
    stored_table.upsert(
        labels.get_label_upserts(
            stored_table.read(within=IdRanges.of(parsed_df, "time_id")), parsed_df
        )
    )
    return labels.with_change_type(stored_table.read())


def build_features(
    spark: SparkSession, book: str, output: str, scope: Scope = "stock"
) -> DataFrame:
    """Write the realized volatility of every bucket of a book."""
    files.require_absent(spark, output)
    return write_table(book_features(read_book(spark, book), scope), output)


def build_folder_features(
    spark: SparkSession, folders: list[str], output: str, scope: Scope = "stock"
) -> DataFrame:
    """Write the realized volatility of every bucket in the given stock partition folders.

    Each folder is computed once, independently of the others, and its rows appear as many times as it is listed.
    """
    files.require_absent(spark, output)
    folder_groups = defaultdict(list)
    for folder, n_copies in Counter(folders).items():
        folder_groups[folder.rpartition("/")[0], n_copies].append(folder)
    if not folder_groups:
        raise ValueError("list at least one folder that ends in stock_id=N")
    feature_dfs = (
        book_features(read_stock_folders(spark, paths), scope).selectExpr(
            "*", f"explode(sequence(1, {n_copies})) AS copy"
        )
        for (_, n_copies), paths in folder_groups.items()
    )
    return write_table(
        functools.reduce(DataFrame.unionByName, feature_dfs).drop("copy"), output
    )


@frees_scratch
def build_training_set(
    spark: SparkSession, inputs: TrainingInputs, output: str
) -> DataFrame:
    """Write the labelled training table, with each bucket repeated once per trade."""
    files.require_absent(spark, output)
    return write_table(training_set(*inputs.read(spark)), output)


@frees_scratch
def build_weighted_training_set(
    spark: SparkSession, inputs: TrainingInputs, output: str
) -> DataFrame:
    """Write the training table with one row per bucket, weighted by its repeat count."""
    files.require_absent(spark, output)
    return write_table(inputs.weighted(spark), output)


@frees_scratch
def build_wide_training_set(
    spark: SparkSession, inputs: TrainingInputs, output: str
) -> DataFrame:
    """Write the weighted training table with book, trade, liquidity and market features."""
    files.require_absent(spark, output)
    return write_table(inputs.weighted(spark, WIDE_FEATURES), output)


@frees_scratch
def build_training_store(
    spark: SparkSession,
    inputs: TrainingInputs,
    output: str,
    features: Sequence[str] = BOOK_FEATURES,
) -> DataFrame:
    """Store co-partitioned features, trade counts and labels, so that training jobs join them without a shuffle."""
    files.require_absent(spark, output)
    return TrainingStore.create(
        *inputs.tables(spark, features), output
    ).weighted_training_set()


def relabel_training_store(spark: SparkSession, store: str, targets: str) -> DataFrame:
    """Replace a training store's labels, for example with the upserted label table. Features are left unchanged."""
    training_store = TrainingStore(spark, store)
    training_store.relabel(read_targets(spark, targets))
    return training_store.weighted_training_set()
