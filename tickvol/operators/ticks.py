"""Per-tick prices and returns.

A tick is an order book row with a non-null time id and second. Each stock's ticks are sorted by time id,
second and tick id, so late-arriving rows are ordered correctly and results do not depend on input order.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.functions.prices import level_wap, log_return
from tickvol.operators.ordered import sum_of, with_previous, with_totals
from tickvol.operators.slicing import SLICE, Slicing
from tickvol.sources.schemas import BUCKET, QUOTE_COLUMNS

# "stock" computes a bucket's first return from the last tick of the previous bucket; "bucket" does not.
Scope = Literal["stock", "bucket"]

TICK_KEY = ["tick_id", "stock_id", "time_id", "seconds_in_bucket"]
ORDER_IN_BUCKET = ["seconds_in_bucket", "tick_id"]
HAS_TIME_KEYS = "time_id IS NOT NULL AND seconds_in_bucket IS NOT NULL"

# Maps each order book level to its volatility column.
VOLATILITY_OF_LEVEL = {1: "vol", 2: "vol2"}


def with_wap(book: DataFrame) -> DataFrame:
    """Add the weighted average prices ``wap1`` and ``wap2``."""
    return book.withColumns(
        {f"wap{level}": level_wap(level) for level in VOLATILITY_OF_LEVEL}
    )


def tick_prices(book: DataFrame) -> DataFrame:
    """Return ticks with only the columns needed for volatility: the keys, ``wap1`` and ``wap2``."""
    return with_wap(book.where(HAS_TIME_KEYS)).select(*TICK_KEY, "wap1", "wap2")


def best_level_prices(book: DataFrame) -> DataFrame:
    """Return the keys and ``wap1`` of ticks that have a level-1 price."""
    return book.select(*TICK_KEY, level_wap(1).alias("wap1")).where(
        f"{HAS_TIME_KEYS} AND wap1 IS NOT NULL"
    )


def with_log_returns(
    prices: DataFrame,
    scope: Scope = "stock",
    *,
    keep_copies: bool = False,
    slicing: Slicing | None = None,
) -> DataFrame:
    """Add ``log_return1``, ``log_return2`` and ``opens_bucket`` to ticks that have the WAP columns.

    A return is null for the first tick and wherever either price is missing. Prices are not forward-filled,
    so one missing price produces two null returns.
    """
    if scope not in ("stock", "bucket"):
        raise ValueError(f"scope must be 'stock' or 'bucket', got {scope!r}")
    group, order = (
        (BUCKET, ORDER_IN_BUCKET)
        if scope == "bucket"
        else (["stock_id"], ["time_id", *ORDER_IN_BUCKET])
    )
    lagged = with_previous(
        prices,
        group,
        order,
        ["time_id", "wap1", "wap2"],
        keep_copies=keep_copies,
        slicing=slicing,
    )
    returns = {
        f"log_return{level}": log_return(f"wap{level}", f"prev_wap{level}")
        for level in VOLATILITY_OF_LEVEL
    }
    opens_bucket = F.expr("prev_time_id IS DISTINCT FROM time_id")
    return lagged.withColumns({**returns, "opens_bucket": opens_bucket}).drop(
        "prev_time_id", "prev_wap1", "prev_wap2"
    )


def tick_log_returns(book: DataFrame, scope: Scope = "stock") -> DataFrame:
    """Return the keys and log returns of every tick, including duplicates."""
    return with_log_returns(tick_prices(book), scope, keep_copies=True).select(
        *TICK_KEY, "log_return1", "log_return2"
    )


def ticks_with_volatility(book: DataFrame, scope: Scope = "stock") -> DataFrame:
    """Return every tick with its prices, log returns and bucket volatility, filling missing values with zero."""
    prices = with_wap(book.where(HAS_TIME_KEYS))
    slicing = Slicing.measure(prices, [*BUCKET, *ORDER_IN_BUCKET])
    ticks = with_log_returns(prices, scope, keep_copies=True, slicing=slicing)
    boundary_ticks = with_log_returns(
        slicing.around_seams(prices, BUCKET), scope, keep_copies=True, slicing=slicing
    )
    filled = ticks.fillna(
        0, [*QUOTE_COLUMNS, "wap1", "wap2", "log_return1", "log_return2"]
    )
    variances = {
        name: sum_of(F.pow(f"log_return{level}", 2))
        for level, name in VOLATILITY_OF_LEVEL.items()
    }
    with_variances = with_totals(
        filled.drop("opens_bucket"), BUCKET, variances, boundary_ticks
    )
    return with_variances.withColumns({name: F.sqrt(name) for name in variances}).drop(
        SLICE
    )
