"""Read a folder of incoming Parquet files as a stream and pass each micro-batch to a job.

Every streaming job keeps its checkpoint and stored tables in one output folder, and resumes from the
checkpoint when restarted on that folder. Spark may then replay the last batch, so each table records
the last batch id it committed to avoid double counting.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickvol.sources import files
from tickvol.sources.readers import cast_to, scan_schema
from tickvol.sources.schemas import check_schema
from tickvol.sources.stored_table import StoredTable
from tickvol.workspace import scratch_scope


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and version retention settings for a stream.

    Attributes:
        every_seconds: the processing-time trigger interval. By default the job processes the available
            files and stops.
        max_files_per_batch: the maximum number of files per micro-batch. By default there is no limit.
        keep_versions: the number of recent table versions that stay readable. Files that this run wrote for older
            versions are deleted.
    """

    every_seconds: int | None = None
    max_files_per_batch: int | None = None
    keep_versions: int = 100


def read_stream(
    spark: SparkSession, path: str, schema: StructType, config: Pace
) -> DataFrame:
    """Read the files in ``path`` as a stream. Files present at startup are validated against ``schema``."""
    actual_schema = (
        spark.read.parquet(path).schema
        if files.glob_exists(spark, files.join(path, "[^_.]*"))
        else schema
    )
    check_schema(actual_schema, schema, path)
    reader = spark.readStream.schema(scan_schema(actual_schema, schema))
    if config.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", config.max_files_per_batch)
    return cast_to(reader.parquet(path), schema)


def start_stream(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    config: Pace,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's new or updated rows and its batch id."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": f"{config.every_seconds} seconds"}
        if config.every_seconds
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", files.join(output, "checkpoint")
    )
    return writer.foreachBatch(process_with_cleanup).trigger(**trigger).start()


def get_or_create_static_table(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return a static lookup table, built and saved on the first run so that all batches join to the same data."""
    table = StoredTable(spark, path)
    if not table.exists:
        table.replace(build())
    return table.read()
