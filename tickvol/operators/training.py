"""Training tables: bucket features joined to trades and labels.

Labels are joined to features through trades, so a bucket yields one row per pair of trade row and label
row, and buckets without trades are dropped. Trades and labels are pre-aggregated per bucket before any
join, which prevents a heavily traded bucket from causing a row explosion in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.functions.numeric import is_finite, stable_mean
from tickvol.operators.labels import filter_valid_targets
from tickvol.operators.skew import many_to_many_join, repeat_rows, salted_join
from tickvol.operators.ticks import HAS_TIME_KEYS
from tickvol.sources.schemas import BUCKET

WIDE_FEATURES = (
    "vol",
    "vol2",
    "local_vol",
    "vol_from_300",
    "trade_vol",
    "total_shares",
    "mean_spread",
    "mean_depth",
    "mean_imbalance",
    "market_vol",
)


def labelled_trades(trades: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each trade to its bucket's ``target``, producing one row per matching label row."""
    labels = targets.select(*BUCKET, "target").dropna(subset=BUCKET)
    return many_to_many_join(trades.dropna(subset=BUCKET), labels, BUCKET).select(
        *trades.columns, "target"
    )


def book_buckets(book: DataFrame) -> DataFrame:
    """Return the distinct keys of buckets that have at least one tick, and therefore have features."""
    return book.where(HAS_TIME_KEYS).select(*BUCKET).distinct()


def trade_counts(trades: DataFrame) -> DataFrame:
    """Count the trade rows per bucket as ``n_trades``."""
    return (
        trades.dropna(subset=BUCKET)
        .groupBy(*BUCKET)
        .agg(F.count("*").alias("n_trades"))
    )


def mean_labels(targets: DataFrame) -> DataFrame:
    """Aggregate valid labels into a mean ``target`` and a count ``n_targets`` for each bucket that has any."""
    aggs = stable_mean("target").alias("target"), F.count("*").alias("n_targets")
    return filter_valid_targets(targets).groupBy(*BUCKET).agg(*aggs)


def traded_buckets(features: DataFrame, trades: DataFrame) -> DataFrame:
    """Return the feature rows of buckets that have trades, with the trade count in ``n_trades``."""
    return features.join(trade_counts(trades), BUCKET)


def distinct_training_rows(traded_features: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row per traded bucket and distinct ``target``, with its training row count as ``weight``."""
    labelled = salted_join(
        targets.select(*BUCKET, "target").dropna(subset=BUCKET), traded_features, BUCKET
    )
    return labelled.groupBy(*traded_features.drop("n_trades").columns, "target").agg(
        F.sum("n_trades").alias("weight")
    )


def training_set(
    features: DataFrame, trades: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return feature rows with their unmodified ``target``, repeated once per pair of trade row and label row."""
    distinct_rows = distinct_training_rows(traded_buckets(features, trades), targets)
    return repeat_rows(distinct_rows, "weight", [*BUCKET, "target"]).select(
        *features.columns, "target"
    )


def with_label_and_weight(traded_features: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the mean ``target``, ``n_targets`` and ``weight`` to traded buckets, dropping those with no valid target."""
    return _with_weight(traded_features.join(mean_labels(targets), BUCKET))


def weighted_training_set(
    features: DataFrame, trades: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return one row per bucket, with the mean of its valid targets and its training row count as ``weight``.

    A weighted least-squares fit on this table equals an unweighted fit on the repeated rows.
    """
    return joined_training_set(features, trade_counts(trades), mean_labels(targets))


def joined_training_set(
    features: DataFrame, counts: DataFrame, labels: DataFrame
) -> DataFrame:
    """Build the ``weighted_training_set`` from the per-bucket outputs of ``trade_counts`` and ``mean_labels``."""
    return _with_weight(features.join(counts, BUCKET).join(labels, BUCKET)).drop(
        "row_id", "n_trades", "n_targets"
    )


def bucket_coverage(
    book: DataFrame, trades: DataFrame, targets: DataFrame
) -> DataFrame:
    """Report input row counts, training row count and any exclusion reason for every bucket in any input."""
    counts = [
        book.groupBy(*BUCKET).agg(F.count("seconds_in_bucket").alias("n_ticks")),
        trades.groupBy(*BUCKET).agg(F.count("*").alias("n_trades")),
        targets.groupBy(*BUCKET).agg(
            F.count("*").alias("n_targets"),
            F.count_distinct(F.when(is_finite("target"), F.col("target"))).alias(
                "n_target_values"
            ),
        ),
    ]
    tick_stats, trade_stats, target_stats = (df.dropna(subset=BUCKET) for df in counts)
    return (
        tick_stats.join(trade_stats, BUCKET, "full")
        .join(target_stats, BUCKET, "full")
        .fillna(0, ["n_ticks", "n_trades", "n_targets", "n_target_values"])
        .selectExpr(
            "*",
            "if(n_ticks > 0, n_trades * n_targets, 0) AS n_training_rows",
            """CASE WHEN n_ticks = 0 THEN 'no_book' WHEN n_trades = 0 THEN 'no_trades'
                    WHEN n_target_values = 0 THEN 'no_target' WHEN n_target_values > 1 THEN 'conflict'
                    ELSE 'ok' END AS status""",
        )
    )


def _with_weight(labelled: DataFrame) -> DataFrame:
    return labelled.withColumn("weight", F.expr("n_trades * n_targets"))
