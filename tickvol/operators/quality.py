"""Data quality checks on the raw order book, run before feature engineering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.functions.prices import level_wap
from tickvol.operators.ordered import max_of, with_running
from tickvol.operators.slicing import DUPLICATE_COUNT
from tickvol.operators.ticks import HAS_TIME_KEYS, TICK_KEY
from tickvol.sources.schemas import BUCKET_SECONDS, PRICE_COLUMNS, SIZE_COLUMNS


def get_rows_missing_time(book: DataFrame) -> DataFrame:
    """Return rows with a null ``time_id`` or ``seconds_in_bucket``, which are excluded from all features."""
    return book.where(f"NOT ({HAS_TIME_KEYS})")


def book_quality_report(book: DataFrame) -> DataFrame:
    """Return each stock's row count and the number of rows that fail each quality check.

    A row is late if an earlier-arriving row of the same stock has a later event time. A row can fail
    several checks.
    """
    is_finite = {name: f"abs({name}) < double('infinity')" for name in PRICE_COLUMNS}
    is_complete = " AND ".join(
        [*is_finite.values(), *(f"{name} IS NOT NULL" for name in SIZE_COLUMNS)]
    )
    flagged = book.select(
        *TICK_KEY,
        F.expr(f"({is_complete}) IS NOT TRUE AS incomplete"),
        F.isnull(level_wap(1)).alias("no_wap"),
        F.expr(
            f"{is_finite['bid_price1']} AND {is_finite['ask_price1']} AND bid_price1 > ask_price1 AS crossed"
        ),
    )
    event_time = f"if({HAS_TIME_KEYS}, struct(time_id, seconds_in_bucket), NULL)"
    with_running_max = with_running(
        flagged,
        ["stock_id"],
        ["tick_id"],
        {"latest_moment": max_of(F.expr(event_time)), "latest_tick": max_of("tick_id")},
    )

    def count_rows_where(condition: str, alias: str):
        return F.expr(f"sum(if({condition}, {DUPLICATE_COUNT}, 0)) AS {alias}")

    return with_running_max.groupBy("stock_id").agg(
        F.expr(f"sum({DUPLICATE_COUNT}) AS n_rows"),
        F.expr(
            f"sum({DUPLICATE_COUNT}) - count_if(latest_tick IS DISTINCT FROM tick_id) AS n_repeats"
        ),
        count_rows_where(f"NOT ({HAS_TIME_KEYS})", "n_unplaced"),
        count_rows_where(
            f"seconds_in_bucket < 0 OR seconds_in_bucket >= {BUCKET_SECONDS}",
            "n_out_of_range",
        ),
        count_rows_where("incomplete", "n_incomplete"),
        count_rows_where("no_wap", "n_no_wap"),
        count_rows_where("crossed", "n_crossed"),
        count_rows_where(f"latest_moment > {event_time}", "n_late"),
    )
