"""Queries that compute prices, returns and features from order book and trade data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvol.jobs import prepare
from tickvol.jobs.refresh import FeatureStore
from tickvol.operators import features, microstructure, ticks
from tickvol.plans.dataset import Dataset
from tickvol.sources.schemas import BUCKET
from tickvol.streaming.replay import split_batches_by_arrival
from tickvol.workspace import scratch_path


def book_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute realized volatility per bucket at both order book levels."""
    return prepare.build_features(
        spark,
        Dataset(spark, folder).path("book_train"),
        scratch_path(spark, "features"),
    )


def book_features_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge ticks into the feature store in two batches and compare features before and after the second."""
    initial_batch, incremental_batch = split_batches_by_arrival(
        Dataset(spark, folder).read("book_train"), "tick_id", 2
    )
    store = FeatureStore(spark, scratch_path(spark, "feature-store"))
    store.merge(initial_batch)
    before_df = store.features.read().selectExpr(
        *BUCKET, "vol AS old_vol", "vol2 AS old_vol2"
    )
    new_tick_counts_df = store.merge(incremental_batch)
    after_df = store.features.read().select(*BUCKET, "vol", "vol2")
    return (
        after_df.join(before_df, BUCKET, "left")
        .join(new_tick_counts_df, BUCKET, "left")
        .fillna(0, "new_ticks")
    )


def listed_stock_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute features for the stocks in each caller's folder listing."""
    dataset = Dataset(spark, folder)
    return features.listed_stock_features(
        dataset.read("book_listing"), dataset.read("book_train")
    )


def tick_wap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weighted average price (WAP) of each snapshot at both order book levels."""
    return ticks.with_wap(Dataset(spark, folder).read("book_train")).select(
        *ticks.TICK_KEY, "wap1", "wap2"
    )


def tick_log_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute tick-level log returns over each stock's full history."""
    return ticks.tick_log_returns(Dataset(spark, folder).read("book_train"))


def ticks_with_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each tick with prices, returns and its bucket's volatility."""
    return ticks.ticks_with_volatility(Dataset(spark, folder).read("book_train"))


def bucket_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean of each quote column per bucket."""
    return features.bucket_means(Dataset(spark, folder).read("book_train"))


def bucket_local_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute intra-bucket volatility, reporting the boundary return from the previous bucket separately."""
    breakdown_df = features.volatility_breakdown(
        Dataset(spark, folder).read("book_train"), window_starts=[]
    )
    return breakdown_df.select(
        *BUCKET, "local_vol", "local_vol2", "boundary_return", "boundary_return2"
    )


def closing_window_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute volatility over the last 75%, 50% and 25% of each bucket."""
    breakdown_df = features.volatility_breakdown(
        Dataset(spark, folder).read("book_train")
    )
    return breakdown_df.select(
        *BUCKET,
        "vol",
        *(f"vol_from_{start}" for start in features.CLOSING_WINDOW_STARTS),
    )


def resampled_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute volatility from prices resampled at 1, 10 and 60 second intervals."""
    return microstructure.resampled_volatility(
        Dataset(spark, folder).read("book_train")
    )


def jump_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the upside, downside and jump components of each bucket's volatility."""
    return microstructure.jump_features(Dataset(spark, folder).read("book_train"))


def liquidity_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute spread, depth and order imbalance per bucket."""
    return microstructure.liquidity_features(Dataset(spark, folder).read("book_train"))


def trade_features(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trading activity per bucket."""
    return microstructure.trade_features(Dataset(spark, folder).read("trade_train"))


def trade_quote_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match each trade to the prevailing quote (as-of join)."""
    dataset = Dataset(spark, folder)
    return microstructure.trade_quote_match(
        dataset.read("trade_train"), dataset.read("book_train")
    )
