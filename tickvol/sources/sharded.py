"""Parquet tables hash-partitioned by key, so that joins and aggregations on that key avoid a shuffle.

This uses Spark bucketing. In this project a bucket is a stock's ten-minute window, so Spark's buckets are called
*shards*. Spark reads bucketing metadata only from its catalog, so the layout is saved in a sidecar file and the table
is registered in the catalog only while it is being written or opened. Any later session can read it, with or without
a metastore, and other readers see a plain folder of Parquet files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickvol.sources import files

_LAYOUT = "_layout.json"


def write_sharded(
    df: DataFrame, path: str, key_columns: Sequence[str], n_shards: int
) -> None:
    """Write a new table with one sorted file per shard. The layout file marks the write as complete."""
    spark = df.sparkSession
    files.require_absent(spark, path)
    writer = (
        df.repartition(n_shards, *key_columns)
        .write.bucketBy(n_shards, *key_columns)
        .sortBy(*key_columns)
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(table_name, "parquet", path=files.qualify_path(spark, path))
    layout = {
        "columns": df.schema.toNullable().toDDL(),
        "key": key_columns,
        "n_shards": n_shards,
    }
    files.write_json(spark, files.join(path, _LAYOUT), layout)


def read_sharded(spark: SparkSession, path: str) -> DataFrame:
    layout = files.read_json(spark, files.join(path, _LAYOUT))
    key = ", ".join(f"`{column}`" for column in layout["key"])
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({layout["columns"]}) USING parquet
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {int(layout["n_shards"])} BUCKETS LOCATION '{location}'"""
        )
        return spark.table(table_name)


def is_sharded(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, files.join(path, _LAYOUT))


def shard_count(spark: SparkSession, path: str) -> int:
    return files.read_json(spark, files.join(path, _LAYOUT))["n_shards"]


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its data files are not deleted."""
    table_name = f"tickvol_sharded_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
