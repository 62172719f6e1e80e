"""Run Arrow code in Spark tasks on bounded chunks, and materialize the results so they survive executor loss."""

from __future__ import annotations

import itertools
import math
import operator
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickvol.functions.numeric import ColumnOrName
from tickvol.llm.arrays import iter_chunk_slices, value_lengths
from tickvol.llm.worker_memory import release_freed_memory
from tickvol.workspace import scratch_path, scratch_scope, ship_library

CHUNK_BYTES = 1 << 20
ROW_BYTES = 64
TASK_BYTES = 16 << 20
MAX_BROADCAST_KEYS = 100_000
MAX_BROADCAST_ROWS = 1_000_000

# Parquet is written and read one row group at a time, so tables with large values need small row groups.
SMALL_ROW_GROUPS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "2",
}

_ROWS_PER_BATCH = 256
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Sequence[Sequence]


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to compressed Parquet in shared scratch storage and read it back, allowing shuffle file cleanup."""
    return _write(df, scratch_path(df.sparkSession, purpose))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate scratch tables it created."""
    path = scratch_path(spark, purpose)
    with scratch_scope(spark):
        return _write(build_df(), path)


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.options(**SMALL_ROW_GROUPS).parquet(path, compression="zstd")
    finally:
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(
    df: DataFrame, purpose: str, key: str, n_buckets: int
) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so a later join on that key shuffles only the other side.

    Each task writes one file per bucket it has rows for, so this works best with a few large rows. Spark reads
    bucketing metadata from the catalog, so the table is registered there just long enough to be loaded.
    """
    spark = df.sparkSession
    table_name = f"tickvol_scratch_{uuid.uuid4().hex}"
    writer = df.write.options(**SMALL_ROW_GROUPS).bucketBy(n_buckets, key)
    writer.saveAsTable(
        table_name, "parquet", path=scratch_path(spark, purpose), compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def estimate_text_bytes(df: DataFrame, column: str = "text") -> int:
    """Estimate the shuffle size in bytes of a text column and its row ids. Triggers a scan of the column."""
    return (
        df.agg(F.sum(F.zeroifnull(F.octet_length(column)) + ROW_BYTES)).first()[0] or 0
    )


def estimate_num_tasks(spark: SparkSession, n_bytes: int | None) -> int:
    """Estimate the task count for ``n_bytes`` of data. Spark coalesces shuffle partitions but never adds any."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil((n_bytes or 0) / TASK_BYTES)
    )


def broadcast_if_small(df: DataFrame, upper_bound_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``upper_bound_df`` is small.

    ``df`` should have only a few numeric columns, and ``upper_bound_df`` be materialized with at least as many rows.
    """
    return F.broadcast(df) if upper_bound_df.count() <= MAX_BROADCAST_ROWS else df


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def chunked_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_size: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of whole rows.

    Each chunk holds about ``chunk_size`` bytes or elements of the first argument.
    """
    ship_library(SparkSession.active())

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = iter_chunk_slices(value_lengths(columns[0]), chunk_size)
        result = pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )
        release_freed_memory()
        return result

    return F.arrow_udf(apply_in_chunks, return_type)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty record batch. It must yield batches of columns in ``schema`` order."""
    ship_library(df.sparkSession)
    build_batch = make_batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from map(build_batch, func(batch))
        release_freed_memory()

    return df.mapInArrow(process_partition, schema)


def map_group_batches(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but call ``func`` once per group with an iterator over that group's batches."""
    ship_library(df.sparkSession)
    build_batch = make_batch_builder(schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, func(batches))
        release_freed_memory()

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single record batch. The caller must ensure group sizes are bounded."""
    return map_group_batches(
        df,
        keys,
        lambda batches: [func(to_record_batch(pa.Table.from_batches(batches)))],
        schema,
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[..., Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Cogroup both DataFrames and apply ``func`` for each key present in ``left``. Group sizes must be bounded."""
    ship_library(left.sparkSession)
    build_batch = make_batch_builder(schema)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        results = (
            func(to_record_batch(left_group), to_record_batch(right_group))
            if len(left_group)
            else []
        )
        table = pa.Table.from_batches(map(build_batch, results), arrow_schema)
        release_freed_memory()
        return table

    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(process_cogroup, schema)
    )


def map_sorted_groups(
    df: DataFrame,
    n_keys: int,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Group consecutive rows by their first ``n_keys`` columns and flat-map ``func`` over the groups.

    ``df`` must be partitioned and sorted by those columns. Groups are streamed row by row, so they can be of any
    size, and many small groups cost no more than a few large ones.
    """
    ship_library(df.sparkSession)
    build_batch = make_batch_builder(schema)
    get_key = operator.itemgetter(slice(n_keys))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        results = (
            row
            for _, group in itertools.groupby(input_rows, get_key)
            for row in func(group)
        )
        while batch_rows := list(itertools.islice(results, _ROWS_PER_BATCH)):
            yield build_batch(zip(*batch_rows))
        release_freed_memory()

    return df.mapInArrow(process_partition, schema)


def to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], schema=table.schema
    )


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(list(columns), schema=arrow_schema)


def with_salt_count(
    df: DataFrame, key: str, weight: Column, capacity: int, *extra_aggs: Column
) -> DataFrame:
    """Add ``n_parts``, the number of salt buckets a key needs for each to hold about ``capacity`` total ``weight``.

    Eagerly scans ``df`` once. Only skewed keys (those needing several buckets) are joined back, by broadcast if there
    are few. They also get the ``extra_aggs`` columns, which are null for all other keys.
    """
    skewed_keys = (
        df.groupBy(key)
        .agg(F.ceil(F.sum(weight) / capacity).alias("n_parts"), *extra_aggs)
        .where("n_parts > 1")
    )
    collected_keys = skewed_keys.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if len(collected_keys) <= MAX_BROADCAST_KEYS:
        skewed_keys = F.broadcast(
            df.sparkSession.createDataFrame(collected_keys, skewed_keys.schema)
        )
    return df.join(skewed_keys, key, "left").fillna(1, "n_parts")


def with_salt(
    df: DataFrame, key: str, row_id: ColumnOrName, weight: Column, capacity: int
) -> DataFrame:
    """Add ``part``, a salt hashed from ``row_id`` that splits each key into buckets of about ``capacity`` weight."""
    counted_df = with_salt_count(df, key, weight, capacity)
    return counted_df.withColumn("part", F.pmod(F.xxhash64(row_id), "n_parts")).drop(
        "n_parts"
    )
