"""Realized volatility and quote averages per bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.functions.numeric import stable_mean
from tickvol.functions.prices import realized_volatility, row_id, stock_id_from_path
from tickvol.operators.skew import repeat_rows, salted_join
from tickvol.operators.slicing import DUPLICATE_COUNT, is_in
from tickvol.operators.ticks import (
    HAS_TIME_KEYS,
    VOLATILITY_OF_LEVEL,
    Scope,
    tick_prices,
    with_log_returns,
)
from tickvol.sources.schemas import BUCKET, QUOTE_COLUMNS
from tickvol.workspace import materialize

BOOK_FEATURES = ("vol", "vol2")
CLOSING_WINDOW_STARTS = (150, 300, 450)

# Maximum number of IDs pushed down as a scan filter, which enables partition pruning and row group skipping.
MAX_PUSHDOWN_IDS = 10_000


def bucket_volatility(prices: DataFrame, scope: Scope = "stock") -> DataFrame:
    """Compute ``vol``, ``vol2``, ``row_id`` and the distinct tick count per bucket from ``tick_prices`` rows."""
    vol_aggs = [
        realized_volatility(f"log_return{level}").alias(name)
        for level, name in VOLATILITY_OF_LEVEL.items()
    ]
    return (
        with_log_returns(prices, scope)
        .groupBy(*BUCKET)
        .agg(*vol_aggs, row_id().alias("row_id"), F.count("*").alias("n_ticks"))
    )


def book_features(
    book: DataFrame, scope: Scope = "stock", extra_means: Sequence[str] = ()
) -> DataFrame:
    """Build the feature table: each bucket's realized volatility at both book levels, and its ``row_id``.

    ``extra_means`` lists additional numeric book columns to include as bucket means.
    """
    features = bucket_volatility(tick_prices(book), scope).drop("n_ticks")
    return (
        features.join(bucket_means(book, extra_means).drop("n_ticks"), BUCKET)
        if extra_means
        else features
    )


def volatility_breakdown(
    book: DataFrame, window_starts: Sequence[int] = CLOSING_WINDOW_STARTS
) -> DataFrame:
    """Compute each bucket's volatility and its components. Select the columns you need; the rest are pruned.

    ``boundary_return`` is the bucket's first return, measured from the previous bucket, and
    ``local_vol`` is the volatility of the remaining returns. Level 2 has the same columns with a ``2``
    suffix. ``vol_from_<s>`` is the level-1 volatility from second ``s`` onward.
    """
    is_first_tick = F.col("opens_bucket")
    aggs = []
    for level, suffix in ((1, ""), (2, "2")):
        returns = F.col(f"log_return{level}")
        aggs += [
            realized_volatility(returns).alias(f"vol{suffix}"),
            realized_volatility(F.when(~is_first_tick, returns)).alias(
                f"local_vol{suffix}"
            ),
            F.zeroifnull(F.sum(F.when(is_first_tick, returns))).alias(
                f"boundary_return{suffix}"
            ),
        ]
    for start in window_starts:
        window_returns = F.expr(
            f"if(seconds_in_bucket >= {int(start)}, log_return1, NULL)"
        )
        aggs.append(realized_volatility(window_returns).alias(f"vol_from_{start}"))
    return with_log_returns(tick_prices(book)).groupBy(*BUCKET).agg(*aggs)


def bucket_means(
    book: DataFrame, columns: Sequence[str] = tuple(QUOTE_COLUMNS), stable: bool = False
) -> DataFrame:
    """Compute ``n_ticks`` and ``mean_<column>`` per bucket, treating missing values as zero.

    ``stable`` means are more expensive but bitwise reproducible, which tree model features require.
    """
    mean = (lambda name: stable_mean(F.col(name).cast("double"))) if stable else F.avg
    filled = book.where(HAS_TIME_KEYS).fillna(0, list(columns))
    means = [mean(name).alias(f"mean_{name}") for name in columns]
    return filled.groupBy(*BUCKET).agg(F.count("*").alias("n_ticks"), *means)


def listed_stock_features(listing: DataFrame, book: DataFrame) -> DataFrame:
    """Return the features of the stocks in each folder list, repeated for each occurrence in the list.

    A stock's features are computed once, however many lists it is in, and unlisted stocks are skipped.
    """
    stocks = listing.select(
        "list_name", stock_id_from_path("folder_path").alias("stock_id")
    ).dropna(subset="stock_id")
    features = materialize(
        book_features(prune_to_ids(book, stocks, "stock_id")), "listed-features"
    )
    stock_counts = stocks.groupBy("list_name", "stock_id").agg(
        F.count("*").alias(DUPLICATE_COUNT)
    )
    repeated = repeat_rows(
        salted_join(features, stock_counts, ["stock_id"]),
        DUPLICATE_COUNT,
        ["list_name", *BUCKET],
    )
    return repeated.select("list_name", *features.columns)


def prune_to_ids(df: DataFrame, ids_df: DataFrame, column: str) -> DataFrame:
    """Filter a scan to the non-null IDs in ``ids_df``, or to their min/max range if there are too many to push down."""
    ids = [
        row[0]
        for row in ids_df.select(column)
        .distinct()
        .limit(MAX_PUSHDOWN_IDS + 1)
        .collect()
    ]
    if len(ids) > MAX_PUSHDOWN_IDS:
        return df.where(
            F.col(column).between(*ids_df.agg(F.min(column), F.max(column)).first())
        )
    return df.where(is_in(column, ids))
