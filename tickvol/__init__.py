"""Volatility features, models and forecasts from order-book snapshots, on Spark."""

__version__ = "0.1.0"
