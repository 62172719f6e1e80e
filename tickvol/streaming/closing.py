"""Emit each bucket's volatility once, as soon as a tick with a later time id arrives for its stock.

State is stored in a table of ticks because per-key operator state would route all of a stock's ticks
through one task. The table holds each stock's open bucket, plus the preceding tick as that bucket's opening
price. Batches must arrive in ``tick_id`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickvol.operators.features import bucket_volatility
from tickvol.operators.ordered import min_of, with_running
from tickvol.operators.skew import salted_join
from tickvol.operators.ticks import HAS_TIME_KEYS, TICK_KEY, with_wap
from tickvol.sources import files, schemas
from tickvol.sources.schemas import BUCKET
from tickvol.sources.stored_table import StoredTable
from tickvol.streaming.runner import Pace, read_stream, start_stream
from tickvol.workspace import materialize

_PRICED_TICK_COLUMNS = [*TICK_KEY, "wap1", "wap2"]

# Sentinel arrival value that sorts ticks carried over from earlier batches before any tick id.
_EARLIER_BATCH = -(2**63)


class BucketCloser:
    """Maintains the ``closed``, ``late`` and ``open`` tables under one folder."""

    def __init__(
        self, spark: SparkSession, path: str, keep_versions: int | None = None
    ):
        paths = (files.join(path, name) for name in ("closed", "late", "open"))
        self.closed, self.late, self.open = (
            StoredTable(spark, p, keep_versions=keep_versions) for p in paths
        )

    def take_batch(self, book: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. State is committed last, so retrying an interrupted batch yields the same rows."""
        if batch_id <= self.open.position:
            return
        ticks = with_wap(book.where(HAS_TIME_KEYS)).withColumn(
            "arrival", F.col("tick_id")
        )
        if self.open.exists:
            state_df = self.open.read().withColumn("arrival", F.lit(_EARLIER_BATCH))
            ticks = ticks.unionByName(state_df, allowMissingColumns=True)
        closures = _find_bucket_closures(ticks)
        flagged_df = salted_join(ticks, closures, BUCKET).withColumn(
            "is_late", F.expr("(arrival > closed_by) IS TRUE")
        )
        # Only the late-data side output needs the quote columns, so omit them for on-time ticks.
        quotes = F.when(F.col("is_late"), F.struct(*schemas.QUOTE_COLUMNS)).alias(
            "quotes"
        )
        flagged_df = materialize(
            flagged_df.select(*_PRICED_TICK_COLUMNS, "closed_by", "is_late", quotes),
            "ticks",
        )
        on_time_df = flagged_df.where("NOT is_late")

        if batch_id > self.late.position:
            self.late.append(
                flagged_df.where("is_late").select(*TICK_KEY, "quotes.*"), batch_id
            )
        if batch_id > self.closed.position:
            volatility = bucket_volatility(
                on_time_df.select(*_PRICED_TICK_COLUMNS)
            ).drop("row_id")
            self.closed.append(
                volatility.join(
                    closures.where(F.col("closed_by") > _EARLIER_BATCH), BUCKET
                ),
                batch_id,
            )
        self.open.replace(_ticks_to_keep(on_time_df), batch_id)


def stream_closed_buckets(
    spark: SparkSession, inbox: str, output: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Append each bucket to the ``closed`` table when it closes, and its late-arriving ticks to ``late``."""
    closer = BucketCloser(spark, output, pace.keep_versions)
    return start_stream(
        read_stream(spark, inbox, schemas.BOOK, pace), output, closer.take_batch, pace
    )


def _find_bucket_closures(ticks: DataFrame) -> DataFrame:
    """Return each bucket with ``closed_by``: the first arrival in a later bucket of its stock, or null if open."""
    buckets = ticks.groupBy(*BUCKET).agg(F.min("arrival").alias("opened"))
    buckets_with_sort_key = materialize(buckets, "buckets").withColumn(
        "backwards", F.bitwise_not("time_id")
    )
    closures = with_running(
        buckets_with_sort_key,
        ["stock_id"],
        ["backwards"],
        {"closed_by": min_of("opened")},
    )
    return materialize(closures.select(*BUCKET, "closed_by"), "closings")


def _ticks_to_keep(on_time_df: DataFrame) -> DataFrame:
    last_closed_ticks = (
        on_time_df.where("closed_by IS NOT NULL")
        .groupBy("stock_id")
        .agg(
            F.expr(
                "max(struct(time_id, seconds_in_bucket, tick_id, wap1, wap2)) AS tick"
            )
        )
        .select("stock_id", "tick.*")
    )
    return (
        on_time_df.where("closed_by IS NULL")
        .select(*last_closed_ticks.columns)
        .unionByName(last_closed_ticks)
    )
