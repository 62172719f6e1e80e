"""Schema definitions and validation for the input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# A bucket is a ten-minute window for one stock. Its time id is an opaque identifier shared by all stocks.
BUCKET = ["stock_id", "time_id"]
BUCKET_SECONDS = 600

PRICE_COLUMNS = ["bid_price1", "ask_price1", "bid_price2", "ask_price2"]
SIZE_COLUMNS = ["bid_size1", "ask_size1", "bid_size2", "ask_size2"]
QUOTE_COLUMNS = PRICE_COLUMNS + SIZE_COLUMNS

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_STRING = StringType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


BOOK = _build_schema(
    tick_id=_LONG,
    stock_id=_LONG,
    time_id=_LONG,
    seconds_in_bucket=_INT,
    **dict.fromkeys(PRICE_COLUMNS, _DOUBLE),
    **dict.fromkeys(SIZE_COLUMNS, _INT),
)
TRADES = _build_schema(
    trade_id=_LONG,
    stock_id=_LONG,
    time_id=_LONG,
    seconds_in_bucket=_INT,
    price=_DOUBLE,
    shares=_LONG,
    order_count=_INT,
)
TRADE_KEYS = _build_schema(stock_id=_LONG, time_id=_LONG)
TARGETS = _build_schema(stock_id=_LONG, time_id=_LONG, target=_DOUBLE)
TARGET_LINES = _build_schema(line_id=_LONG, file_name=_STRING, line_text=_STRING)
FORECASTS = _build_schema(
    run_id=_LONG, fold=_INT, stock_id=_LONG, time_id=_LONG, prediction=_DOUBLE
)
ROUND_LOGS = _build_schema(
    search_id=_LONG,
    trial_no=_INT,
    split_no=_INT,
    round_no=_INT,
    rmse=_DOUBLE,
    rmspe=_DOUBLE,
)
MODEL_RUNS = _build_schema(
    run_id=_LONG, kind=_STRING, started_at=TimestampNTZType(), params_json=_STRING
)
MODEL_NODES = _build_schema(
    run_id=_LONG,
    fold=_INT,
    tree_no=_INT,
    node_no=_INT,
    feature=_STRING,
    threshold=_DOUBLE,
    leaf_value=_DOUBLE,
)
BOOK_LISTING = _build_schema(list_name=_STRING, folder_path=_STRING)


def weighted_training_set(features: Sequence[str]) -> StructType:
    """Return the schema that training jobs use to read a saved training table."""
    feature_types = {name: _DOUBLE for name in features if name not in BUCKET}
    return _build_schema(
        stock_id=_LONG, time_id=_LONG, **feature_types, target=_DOUBLE, weight=_LONG
    )


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def check_columns(actual: list[str], required: list[str], source: str) -> None:
    missing = [name for name in required if name not in actual]
    if missing:
        raise SchemaError(
            f"{source} lacks the required column(s) {', '.join(missing)}; it has {', '.join(actual)}"
        )


def check_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise ``SchemaError`` unless every expected column is present with a compatible type."""
    check_columns(actual.names, expected.names, source)
    type_mismatches = [
        f"{field.name} is {actual[field.name].dataType.simpleString()}, not {field.dataType.simpleString()}"
        for field in expected
        if not _is_compatible_type(actual[field.name].dataType, field.dataType)
    ]
    if type_mismatches:
        raise SchemaError(
            f"{source} has columns of the wrong type: {'; '.join(type_mismatches)}"
        )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(expected, IntegralType):
        return isinstance(actual, IntegralType)
    if isinstance(expected, DoubleType):
        return isinstance(actual, NumericType)
    if isinstance(expected, TimestampNTZType):
        return isinstance(actual, (TimestampNTZType, TimestampType))
    return actual == expected
