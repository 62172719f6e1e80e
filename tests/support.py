"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.plans import sql
from tickvol.sources import schemas
from tickvol.workspace import create_small_df


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def run_reference_sql(folder: str, name: str) -> pd.DataFrame:
    """Run the named reference query in DuckDB and return the result."""
    return connect_duckdb(folder).sql(sql.statement(name)).df()


def as_training_folder(folder: str, tmp_path: Path) -> str:
    """Copy the test tables under the training table names, so the same SQL can compute their features."""
    for table in ("book_train", "book_test", "trade_train"):
        connect_duckdb(folder).sql(
            f"COPY {table.replace('train', 'test')} TO '{tmp_path}/{table}.parquet'"
        )
    return str(tmp_path)


def make_flat_book(spark: SparkSession, ticks: Iterable[Sequence]) -> DataFrame:
    """Build a book from ``(tick_id, stock_id, time_id, second, price)``. Level 1 WAP is ``price``; level 2 is constant."""
    rows = [(*key, price, price, 1.0, 1.0, 1, 1, 1, 1) for *key, price in ticks]
    return create_small_df(spark, rows, schemas.BOOK)


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, ignoring order, with a relative tolerance on floating-point values."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(actual, expected)
        if not _is_close(row, expected_row, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ, such as\n{mismatches[0][0]}\n{mismatches[0][1]}"


def assert_matches_sql(result: DataFrame, folder: str, statement: str) -> None:
    expected = connect_duckdb(folder).sql(statement)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


def largest_task_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, as a measure of skew."""
    return (
        rows.withColumn("task", F.spark_partition_id())
        .toPandas()["task"]
        .value_counts(normalize=True)
        .max()
    )


def measure_row_io(
    spark: SparkSession, action: Callable[[], object]
) -> SimpleNamespace:
    """Run ``action`` and return the number of rows its Spark jobs ``read`` from files, ``shuffled`` and wrote (``written``)."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from the status store early, so some may be missing.
    stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    counters = {
        "read": "inputRecords",
        "shuffled": "shuffleWriteRecords",
        "written": "outputRecords",
    }
    return SimpleNamespace(
        **{
            name: sum(getattr(stage, metric)() for stage in stages)
            for name, metric in counters.items()
        }
    )


def fit_weighted_least_squares(rows: pd.DataFrame) -> np.ndarray:
    """Fit weighted least squares with NumPy and return ``w_vol, w_vol2, intercept``."""
    sqrt_weight = np.sqrt(rows["weight"].to_numpy(float))
    return np.linalg.lstsq(
        build_design_matrix(rows) * sqrt_weight[:, None],
        rows["target"] * sqrt_weight,
        rcond=None,
    )[0]


def build_design_matrix(rows: pd.DataFrame) -> np.ndarray:
    return np.column_stack([rows["vol"], rows["vol2"], np.ones(len(rows))])


def rmspe(rows: pd.DataFrame, prediction) -> float:
    return math.sqrt(
        np.average((prediction / rows["target"] - 1) ** 2, weights=rows["weight"])
    )


def mse(rows: pd.DataFrame, prediction) -> float:
    return np.average((prediction - rows["target"]) ** 2, weights=rows["weight"])


def r2(rows: pd.DataFrame, prediction) -> float:
    return 1 - mse(rows, prediction) / mse(
        rows, np.average(rows["target"], weights=rows["weight"])
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-5
        )
    return actual == expected
