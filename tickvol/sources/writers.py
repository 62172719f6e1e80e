"""Output writers. None of them overwrites an existing path."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet and read it back, so that downstream steps do not recompute ``df``."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per row, including null fields, and return the written table."""
    df.write.json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")


def write_predictions_csv(predictions: DataFrame, path: str) -> None:
    """Write only the ``row_id`` and ``target`` columns to a folder of CSV files, each with a header."""
    predictions.select("row_id", "target").write.csv(path, header=True)
