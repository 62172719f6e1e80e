"""Intra-bucket microstructure features: trading, liquidity, resampled prices, jumps and trade-quote matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvol.functions.numeric import is_positive, stable_mean, stable_sum
from tickvol.functions.prices import log_return, realized_volatility
from tickvol.operators.ordered import max_of, with_previous, with_running
from tickvol.operators.slicing import SLICE, Slicing
from tickvol.operators.ticks import (
    HAS_TIME_KEYS,
    ORDER_IN_BUCKET,
    TICK_KEY,
    best_level_prices,
)
from tickvol.sources.schemas import BUCKET, BUCKET_SECONDS


def trade_features(trades: DataFrame) -> DataFrame:
    """Compute trade, share and order counts, VWAP and trade price volatility per bucket.

    Trades without time keys, a positive price or positive shares are filtered out, and the rest are
    deduplicated. ``total_shares`` is null if it overflows 64 bits.
    """
    valid_trades = trades.where(f"{HAS_TIME_KEYS} AND shares > 0").where(
        is_positive("price")
    )
    lagged = with_previous(
        valid_trades, BUCKET, ["seconds_in_bucket", "trade_id"], ["price"]
    )
    return (
        lagged.withColumn("log_return", log_return("price", "prev_price"))
        .groupBy(*BUCKET)
        .agg(
            F.expr("count(*) AS n_trades"),
            F.expr("try_sum(shares) AS total_shares"),
            F.expr("sum(coalesce(order_count, 0)) AS total_orders"),
            F.expr("sum(price * shares) / sum(double(shares)) AS vwap"),
            realized_volatility("log_return").alias("trade_vol"),
        )
    )


def liquidity_features(book: DataFrame) -> DataFrame:
    """Compute the relative spread, depth and order imbalance of the best quotes per bucket.

    Only valid quotes are used: within the bucket's time range, not crossed and with positive bid and ask sizes.
    ``timed_spread`` weights each quote by the seconds until the next one, or until the bucket ends.
    """
    quotes = book.where(
        f"""time_id IS NOT NULL AND seconds_in_bucket >= 0 AND seconds_in_bucket < {BUCKET_SECONDS}
        AND 0 < bid_price1 AND bid_price1 <= ask_price1 AND ask_price1 < double('infinity')
        AND bid_size1 > 0 AND ask_size1 > 0"""
    ).selectExpr(
        *TICK_KEY,
        "(ask_price1 - bid_price1) / (bid_price1 + (ask_price1 - bid_price1) / 2) AS spread",
        "double(bid_size1) + ask_size1 AS depth",
        "(double(bid_size1) - ask_size1) / (double(bid_size1) + ask_size1) AS imbalance",
    )
    # A spread change applies to the rest of the bucket, so the time integral of the spread is the sum of each
    # change times the seconds remaining. This needs only the previous quote, not the bucket's final quote.
    change_in_area = F.expr(
        f"(spread - coalesce(prev_spread, 0)) * ({BUCKET_SECONDS} - seconds_in_bucket)"
    )
    return (
        with_previous(quotes, BUCKET, ORDER_IN_BUCKET, ["spread"])
        .groupBy(*BUCKET)
        .agg(
            F.expr("count(*) AS n_quotes"),
            stable_mean("spread").alias("mean_spread"),
            F.expr("avg(depth) AS mean_depth"),
            stable_mean("imbalance").alias("mean_imbalance"),
            F.expr("max(spread) AS max_spread"),
            (
                stable_sum(change_in_area)
                / (BUCKET_SECONDS - F.min("seconds_in_bucket"))
            ).alias("timed_spread"),
        )
    )


def resampled_volatility(
    book: DataFrame, steps: Sequence[int] = (1, 10, 60)
) -> DataFrame:
    """Compute the volatility of level-1 prices forward-filled onto a regular grid, per bucket and step.

    Larger steps reduce microstructure noise but preserve real price moves. The grid is never materialized: a
    point without a new tick has a zero return, so only the last tick at or before each point is needed.
    """
    if any(step < 1 or BUCKET_SECONDS % step for step in steps):
        raise ValueError(
            f"every step must divide {BUCKET_SECONDS} seconds, got {list(steps)}"
        )
    clamped_seconds = F.expr(
        f"least(greatest(seconds_in_bucket, 0), {BUCKET_SECONDS + 1})"
    )
    ticks = _downsample_skewed_buckets(
        best_level_prices(book).withColumn("at", clamped_seconds)
    )

    bucket_window = Window.partitionBy(*BUCKET).orderBy(*ORDER_IN_BUCKET)
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    grid_log_prices = {
        f"price_{step}": F.expr(
            f"if(ceil(at / {step}) < ceil(next_at / {step}), ln(wap1), NULL)"
        )
        for step in steps
    }
    log_returns = {
        f"move_{step}": F.col(f"price_{step}")
        - F.last(f"price_{step}", True).over(preceding_window)
        for step in steps
    }
    grid_stats = [
        F.struct(
            F.lit(step).alias("step_seconds"),
            F.expr(
                f"{BUCKET_SECONDS // step + 1} - ceil(min(at) / {step}) AS n_points"
            ),
            realized_volatility(f"move_{step}").alias("vol"),
        )
        for step in steps
    ]
    return (
        ticks.withColumn(
            "next_at", F.lead("at", 1, BUCKET_SECONDS + 1).over(bucket_window)
        )
        .withColumns(grid_log_prices)
        .withColumns(log_returns)
        .groupBy(*BUCKET)
        .agg(F.array(*grid_stats).alias("grids"))
        .select(*BUCKET, F.inline_outer("grids"))
    )


def jump_features(book: DataFrame) -> DataFrame:
    """Compute upside, downside, bipower and jump volatility for each bucket with at least two returns.

    Bipower variation (Barndorff-Nielsen and Shephard, 2004) multiplies adjacent absolute returns, making it
    robust to isolated jumps. Realized volatility in excess of bipower volatility is attributed to jumps.
    """
    returns = (
        with_previous(best_level_prices(book), BUCKET, ORDER_IN_BUCKET, ["wap1"])
        .where("prev_wap1 IS NOT NULL")
        .withColumn("move", log_return("wap1", "prev_wap1"))
    )
    slice_window = Window.partitionBy(SLICE, *BUCKET).orderBy(*ORDER_IN_BUCKET)
    partial_aggs = (
        returns.withColumns(
            {
                "before": F.lag("move").over(slice_window),
                "after": F.lead("move").over(slice_window),
            }
        )
        .groupBy(SLICE, *BUCKET)
        .agg(
            F.expr("count(*) AS n_returns"),
            F.expr("sum(if(move > 0, move * move, 0)) AS up"),
            F.expr("sum(if(move < 0, move * move, 0)) AS down"),
            F.expr("max(abs(move)) AS largest"),
            F.expr("sum(abs(move * coalesce(before, 0))) AS products"),
            F.expr("max(if(before IS NULL, abs(move), NULL)) AS first_size"),
            F.expr("max(if(after IS NULL, abs(move), NULL)) AS last_size"),
        )
    )
    prev_slice_abs_return = F.lag("last_size", 1, 0.0).over(
        Window.partitionBy(*BUCKET).orderBy(SLICE)
    )
    return (
        partial_aggs.withColumn("size_before_cut", prev_slice_abs_return)
        .groupBy(*BUCKET)
        .agg(
            F.expr("sum(n_returns) AS n_returns"),
            F.expr("sqrt(sum(up)) AS up_vol"),
            F.expr("sqrt(sum(down)) AS down_vol"),
            F.expr("max(largest) AS max_abs_return"),
            F.expr(
                "sqrt(pi() / 2 * sum(products + size_before_cut * first_size)) AS bipower_vol"
            ),
        )
        .where("n_returns >= 2")
        .withColumn(
            "jump_vol", F.expr("greatest(hypot(up_vol, down_vol) - bipower_vol, 0)")
        )
    )


def trade_quote_match(trades: DataFrame, book: DataFrame) -> DataFrame:
    """Match each distinct trade to its prevailing quote, adding the quote's age and the relative price gap.

    This is an as-of join. Trades and quotes are unioned into one sequence per bucket, quotes first
    within a second, and the latest quote is forward-filled. This avoids generating trade-quote pairs.
    """
    time_keys = [*BUCKET, "seconds_in_bucket"]
    trades = trades.select("trade_id", *time_keys, "price")
    events = (
        best_level_prices(book)
        .selectExpr(*time_keys, "0 AS is_trade", "tick_id AS id", "wap1 AS price")
        .unionByName(
            trades.where(HAS_TIME_KEYS).selectExpr(
                *time_keys, "1 AS is_trade", "trade_id AS id", "price"
            )
        )
    )
    latest_events = {
        "quote": max_of(
            F.expr("if(is_trade = 0, struct(seconds_in_bucket, id, price), NULL)")
        ),
        "trade": max_of(
            F.expr("if(is_trade = 1, struct(seconds_in_bucket, id), NULL)")
        ),
    }
    matched = (
        with_running(
            events, BUCKET, ["seconds_in_bucket", "is_trade", "id"], latest_events
        )
        .where("is_trade = 1 AND trade.id IS DISTINCT FROM id")
        .select(
            F.expr("id AS trade_id"),
            *time_keys,
            "price",
            F.expr("quote.id AS tick_id"),
            F.expr("quote.price AS wap1"),
            F.expr("bigint(seconds_in_bucket) - quote.seconds_in_bucket AS quote_age"),
            F.when(is_positive("price"), F.expr("price / quote.price - 1")).alias(
                "price_gap"
            ),
        )
    )
    return matched.unionByName(
        trades.where(f"NOT ({HAS_TIME_KEYS})").distinct(), allowMissingColumns=True
    )


def _downsample_skewed_buckets(ticks: DataFrame) -> DataFrame:
    """Downsample skewed buckets to the last tick per second (``at``), then repartition by bucket."""
    slicing = Slicing.measure(ticks, BUCKET)
    if slicing.crowded:
        is_skewed = slicing.is_crowded()
        last_tick = F.max(F.struct(*ORDER_IN_BUCKET, "wap1")).alias("last")
        downsampled = (
            ticks.where(is_skewed)
            .groupBy(*BUCKET, "at")
            .agg(last_tick)
            .select(*BUCKET, "at", "last.*")
        )
        ticks = ticks.where(~is_skewed).unionByName(downsampled)
    return ticks.repartition(slicing.n_tasks, *BUCKET)
