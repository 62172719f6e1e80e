"""Backfill a streaming job from stored tables, one batch at a time. Every row is replayed once, unchanged."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# A batch may be written by only a few tasks. Small row groups let many more tasks read it in parallel.
_ROW_GROUP_BYTES = 8 * 1024 * 1024


def split_batches_by_arrival(
    df: DataFrame, arrival_column: str, n_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``n_batches`` batches that cover equal ranges of the integer ``arrival_column``."""
    min_arrival, max_arrival = (
        value or 0
        for value in df.agg(F.min(arrival_column), F.max(arrival_column)).first()
    )
    upper_bounds = [
        min_arrival + (max_arrival - min_arrival) * i // n_batches
        for i in range(1, n_batches + 1)
    ]
    lower_filters = [
        "true",
        *(f"{arrival_column} > {upper}L" for upper in upper_bounds),
    ]
    return [
        df.where(f"{lower} AND {arrival_column} <= {upper}L")
        for lower, upper in zip(lower_filters, upper_bounds)
    ]


def split_batches_by_hash(df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a table with no arrival order into ``n_batches`` roughly equal batches by row hash."""
    batch_index = F.pmod(F.xxhash64(*df.columns), F.lit(n_batches))
    return [df.where(batch_index == i) for i in range(n_batches)]


def replay(
    batches_by_path: Mapping[str, Sequence[DataFrame]],
    start_query: Callable[[], StreamingQuery],
) -> None:
    """Repeatedly append the next batch to each input folder and run the query until it has caught up."""
    for next_batches in zip(*batches_by_path.values(), strict=True):
        for input_path, batch_df in zip(batches_by_path, next_batches):
            batch_df.write.mode("append").option(
                "parquet.block.size", _ROW_GROUP_BYTES
            ).parquet(input_path)
        start_query().awaitTermination()
