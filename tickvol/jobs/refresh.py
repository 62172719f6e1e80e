"""Incrementally update a feature table from batches of new and late-arriving ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.operators.features import bucket_volatility, prune_to_ids
from tickvol.operators.ordered import with_previous
from tickvol.operators.skew import salted_join
from tickvol.operators.slicing import with_count_below
from tickvol.operators.ticks import tick_prices
from tickvol.sources import files
from tickvol.sources.id_ranges import IdRanges
from tickvol.sources.readers import read_book
from tickvol.sources.schemas import BUCKET
from tickvol.sources.stored_table import StoredTable
from tickvol.workspace import frees_scratch, materialize

# Initial search radius for a new tick's neighbouring buckets, in multiples of the typical time id spacing.
NEARBY_STEPS = 8


class FeatureStore:
    """A persisted feature table and the tick prices it was computed from.

    A late tick can fall between any two existing ticks, so its bucket must be recomputed from the
    ticks. It can also change the first return of the stock's next bucket. No other row is rewritten, and only
    the time ids around the new ticks are read.
    """

    def __init__(
        self, spark: SparkSession, path: str, keep_versions: int | None = None
    ):
        self.ticks = StoredTable(
            spark, files.join(path, "ticks"), keep_versions=keep_versions
        )
        self.features = StoredTable(
            spark, files.join(path, "features"), BUCKET, keep_versions
        )

    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Ingest a batch of order book rows. Feature updates are idempotent and recover from an interrupted merge.

        Return ``new_ticks`` per bucket: the ticks ingested, including duplicates. The result may be a scratch table.
        """
        if batch_id is None or batch_id > self.ticks.position:
            self.ticks.append(tick_prices(batch_df), batch_id)
        return self._catch_up()

    def compact(self) -> None:
        """Compact each table into one part, range-partitioned by time so that merges scan less data."""
        self._catch_up()
        ticks = (
            self.ticks.read()
            .distinct()
            .repartitionByRange("time_id", "stock_id", "tick_id")
        )
        self.ticks.replace(ticks)
        self.features.replace(
            self.features.read().repartitionByRange("time_id", "stock_id"),
            self.ticks.version,
        )

    def _catch_up(self) -> DataFrame:
        """Process the ticks appended since the tick table version last recorded by the feature table."""
        new_ticks = self.ticks.read(since_version=self.features.position)
        new_tick_counts = new_ticks.groupBy(*BUCKET).agg(
            F.count("*").alias("new_ticks")
        )
        if self.features.position == self.ticks.version:
            return new_tick_counts
        if not self.features.exists:
            self.features.replace(
                bucket_volatility(self.ticks.read()), self.ticks.version
            )
            return new_tick_counts

        changed_buckets = materialize(new_tick_counts, "touched")
        required = _buckets_to_read(changed_buckets, self.features)
        # All new ticks with a stock id are required and already persisted, so only existing ticks need filtering.
        candidates = self.ticks.read(
            within=IdRanges.of(required, "time_id"),
            until_version=self.features.position,
        )
        existing = materialize(
            salted_join(candidates, required.select(*BUCKET), BUCKET, "left_semi"),
            "earlier-ticks",
        )
        ticks = new_ticks.dropna(subset="stock_id").unionByName(existing)
        updates = bucket_volatility(ticks).join(
            required.where("is_affected"), BUCKET, "left_semi"
        )
        self.features.upsert(updates, self.ticks.version)
        return changed_buckets


@frees_scratch
def refresh_features(spark: SparkSession, book: str, store: str) -> DataFrame:
    """Merge a batch of new and late-arriving ticks into a feature store, creating it if it does not exist."""
    feature_store = FeatureStore(spark, store)
    feature_store.merge(read_book(spark, book))
    return feature_store.features.read()


@frees_scratch
def compact_store(spark: SparkSession, store: str) -> DataFrame:
    """Compact a feature store to one part per table and deduplicate its ticks. Stop its streaming query first."""
    feature_store = FeatureStore(spark, store)
    feature_store.compact()
    return feature_store.features.read()


def _buckets_to_read(changed_buckets: DataFrame, features: StoredTable) -> DataFrame:
    """Return the buckets that new ticks can affect, plus each one's predecessor, which supplies the opening price."""
    buckets = _find_neighbouring_buckets(changed_buckets, features)
    required = (
        with_previous(buckets, ["stock_id"], ["time_id"], ["time_id", "is_touched"])
        .where("is_touched OR prev_is_touched")
        .selectExpr(
            "stock_id",
            "stack(2, time_id, true, prev_time_id, false) AS (time_id, is_affected)",
        )
        .dropna()
        .groupBy(*BUCKET)
        .agg(F.expr("max(is_affected) AS is_affected"))
    )
    return materialize(required, "needed-buckets")


def _find_neighbouring_buckets(
    changed_buckets: DataFrame, features: StoredTable
) -> DataFrame:
    """Return the changed buckets and a superset of their previous and next stored buckets.

    A stock's full history is scanned only if it has no neighbour nearby, such as when it is new or was halted.
    """

    def union_with_changed(stored: DataFrame) -> DataFrame:
        combined = changed_buckets.selectExpr(*BUCKET, "true AS is_touched").union(
            stored.selectExpr(*BUCKET, "false")
        )
        return materialize(
            combined.groupBy(*BUCKET).agg(F.expr("max(is_touched) AS is_touched")),
            "buckets",
        )

    new_ranges = IdRanges.of(changed_buckets, "time_id")
    stored_ranges = features.time_ranges
    spacing = min(
        (ranges.spacing for ranges in [new_ranges, *stored_ranges] if ranges.spacing),
        default=1,
    )
    windows = new_ranges.widened(NEARBY_STEPS * spacing)
    nearby = union_with_changed(features.read(within=windows))

    endpoints = [
        endpoint
        for ranges in stored_ranges
        for bounds in ranges.bounds
        for endpoint in bounds
    ]
    windowed = with_count_below(
        nearby, "window", F.col("time_id"), [upper for _, upper in windows.bounds]
    )
    boundary_flags = windowed.groupBy("stock_id", "window").agg(
        F.expr(
            f"min_by(is_touched, time_id) AND min(time_id) > {min(endpoints, default=0)}L AS opens"
        ),
        F.expr(
            f"max_by(is_touched, time_id) AND max(time_id) < {max(endpoints, default=0)}L AS closes"
        ),
    )
    isolated = boundary_flags.where("opens OR closes")
    if isolated.isEmpty():
        return nearby
    return union_with_changed(
        prune_to_ids(features.read(), isolated, "stock_id")
        .select(*BUCKET)
        .union(nearby.select(*BUCKET))
    )
