"""Column expressions for prices, returns, volatility and identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickvol.functions.numeric import ColumnOrName, as_column, is_positive, stable_sum

# Matches the stock ID after the last '=' in a folder path. Limited to 18 digits so it fits a 64-bit integer.
_STOCK_FOLDER_PATTERN = r"=([0-9]{1,18})\z"


def wap(
    bid_price: ColumnOrName,
    ask_price: ColumnOrName,
    bid_size: ColumnOrName,
    ask_size: ColumnOrName,
) -> Column:
    """Return the weighted average price of a quote if it is finite and positive, otherwise null.

    Each price is weighted by the opposite side's size, so a larger bid size moves the result towards the ask.
    """
    bid_qty = as_column(bid_size).cast("double")
    ask_qty = as_column(ask_size).cast("double")
    price = F.try_divide(
        as_column(bid_price) * ask_qty + as_column(ask_price) * bid_qty,
        bid_qty + ask_qty,
    )
    return F.when(is_positive(price), price)


def level_wap(level: int) -> Column:
    """Return the weighted average price at an order-book level, using the standard column names."""
    return wap(
        f"bid_price{level}", f"ask_price{level}", f"bid_size{level}", f"ask_size{level}"
    )


def log_return(price: ColumnOrName, previous_price: ColumnOrName) -> Column:
    """Return the change in log price, or null if either price is null."""
    return F.ln(price) - F.ln(previous_price)


def realized_volatility(returns: ColumnOrName) -> Column:
    """Aggregate function: return the square root of the sum of squared returns, treating nulls as zero."""
    returns = as_column(returns)
    return F.sqrt(F.coalesce(stable_sum(returns * returns), F.lit(0.0)))


def row_id(
    stock_id: ColumnOrName = "stock_id", time_id: ColumnOrName = "time_id"
) -> Column:
    """Return the bucket identifier used in prediction files, such as ``7-1050``."""
    return F.concat_ws("-", stock_id, time_id)


def stock_id_from_path(path: ColumnOrName) -> Column:
    """The stock that a folder path like ``book/stock_id=7`` names; null if it names none."""
    return F.regexp_extract(path, _STOCK_FOLDER_PATTERN, 1).try_cast("bigint")
