"""Queries for market-wide statistics and feature distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvol.operators import distributions, market, ticks
from tickvol.operators.features import BOOK_FEATURES
from tickvol.operators.training import WIDE_FEATURES
from tickvol.plans.dataset import Dataset
from tickvol.plans.training_sets import wide_training_set


def market_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each bucket's volatility with the market at the same time ID and with its stock's typical level."""
    return market.market_volatility(Dataset(spark, folder).stored_features())


def market_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each stock's exposure to the common volatility factor."""
    return market.market_factor(Dataset(spark, folder).stored_features())


def stock_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations of target volatility between stocks."""
    return market.stock_correlations(Dataset(spark, folder).read("train_targets"))


def stock_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group stocks into five clusters by volatility correlation."""
    return market.stock_clusters(stock_correlations(spark, folder))


def similar_times(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of each test time ID among the training time IDs."""
    dataset = Dataset(spark, folder)
    return market.similar_times(
        dataset.stored_features(), dataset.stored_features("book_test")
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure per-stock feature drift between the training and test books."""
    dataset = Dataset(spark, folder)
    return distributions.feature_drift(
        dataset.stored_features(), dataset.stored_features("book_test"), BOOK_FEATURES
    )


def feature_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the association between each of the ten candidate features and the target."""
    return distributions.feature_screening(
        wide_training_set(spark, folder), WIDE_FEATURES
    )


def return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute tick return quantiles per stock, including the tails."""
    return distributions.return_quantiles(
        ticks.tick_log_returns(Dataset(spark, folder).read("book_train"))
    )
