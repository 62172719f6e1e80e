"""Compute features by name, with the same logic for training and scoring. Only requested features are computed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tickvol.functions.numeric import stable_mean
from tickvol.operators.features import (
    BOOK_FEATURES,
    CLOSING_WINDOW_STARTS,
    bucket_means,
    volatility_breakdown,
)
from tickvol.operators.microstructure import liquidity_features, trade_features
from tickvol.operators.skew import salted_join
from tickvol.sources.schemas import BOOK, BUCKET, SchemaError
from tickvol.workspace import materialize

VOLATILITY_FEATURES = (
    *BOOK_FEATURES,
    "local_vol",
    "local_vol2",
    *(f"vol_from_{s}" for s in CLOSING_WINDOW_STARTS),
)
LIQUIDITY_FEATURES = (
    "mean_spread",
    "mean_depth",
    "mean_imbalance",
    "max_spread",
    "timed_spread",
)
# ``measured_trade_vol`` equals ``trade_vol`` for buckets with at least two trades; otherwise it is null rather than 0.
TRADE_FEATURES = ("trade_vol", "measured_trade_vol", "total_shares", "total_orders")
BUILT_IN_FEATURES = (
    *BUCKET,
    *VOLATILITY_FEATURES,
    "market_vol",
    *LIQUIDITY_FEATURES,
    *TRADE_FEATURES,
)


def with_extra_columns(book: DataFrame, definitions: Sequence[str]) -> DataFrame:
    """Add custom columns, each defined as ``<SQL expression> AS <name>``. Later ones may reference earlier ones."""
    try:
        extended = book.selectExpr("*", *definitions) if definitions else book
    except AnalysisException as error:
        raise SchemaError(
            f"an extra column cannot be computed from the book: {error.getMessage()}"
        ) from error
    names = [name.lower() for name in extended.columns]
    if len(set(names)) < len(names) or not all(
        name.isidentifier() for name in names[len(book.columns) :]
    ):
        raise SchemaError(
            "every extra column needs a new name, as in 'ask_price2 - bid_price2 AS spread2'"
        )
    return extended


def averaged_columns(book: DataFrame) -> dict[str, str]:
    """Map ``mean_<column>`` feature names to the book's numeric columns, excluding built-in feature names."""
    numeric_cols = (
        field.name for field in book.schema if isinstance(field.dataType, NumericType)
    )
    return {
        f"mean_{name}": name
        for name in numeric_cols
        if f"mean_{name}" not in BUILT_IN_FEATURES
    }


def extra_features(book: DataFrame) -> list[str]:
    """Return the bucket-mean feature names for numeric columns outside the standard book schema."""
    return [
        feature
        for feature, column in averaged_columns(book).items()
        if column not in BOOK.names
    ]


def needs_trades(features: Sequence[str]) -> bool:
    return not set(features).isdisjoint(TRADE_FEATURES)


def validate_features(
    book: DataFrame, trades: DataFrame | None, features: Sequence[str]
) -> None:
    """Raise if any feature cannot be computed from these tables. No rows are read."""
    if unknown := [
        name
        for name in features
        if name not in (*BUILT_IN_FEATURES, *averaged_columns(book))
    ]:
        supported = f"{', '.join(BUILT_IN_FEATURES)}, and mean_<column> for a numeric column of the book"
        raise SchemaError(
            f"the feature(s) {', '.join(unknown)} cannot be computed; there are {supported}"
        )
    if trades is None and needs_trades(features):
        raise ValueError(
            "trade features are wanted; give the trades that go with the book"
        )


def compute_features(
    book: DataFrame, trades: DataFrame | None, features: Sequence[str]
) -> DataFrame:
    """Return the keys and requested features of every book bucket; null where a bucket has no valid trade or quote.

    ``mean_<column>`` averages a book column over the bucket's rows, treating missing values as zero.
    """
    validate_features(book, trades, features)
    volatility_cols = [
        name for name in VOLATILITY_FEATURES if name in {"vol", *features}
    ]
    df = volatility_breakdown(book).select(*BUCKET, *volatility_cols)
    if "market_vol" in features:
        df = materialize(df, "volatility")
        df = salted_join(
            df,
            df.groupBy("time_id").agg(stable_mean("vol").alias("market_vol")),
            ["time_id"],
        )
    if needs_trades(features):
        trade_df = trade_features(trades).withColumn(
            "measured_trade_vol", F.expr("if(n_trades > 1, trade_vol, NULL)")
        )
        df = df.join(trade_df, BUCKET, "left")
    if not set(features).isdisjoint(LIQUIDITY_FEATURES):
        df = df.join(liquidity_features(book), BUCKET, "left")
    if mean_cols := [
        column for name, column in averaged_columns(book).items() if name in features
    ]:
        df = df.join(bucket_means(book, mean_cols, stable=True), BUCKET)
    return df.select(*dict.fromkeys([*BUCKET, *features]))
