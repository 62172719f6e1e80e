"""Summarize an ID column as a small set of ranges for file and row group pruning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 64
# Maximum number of distinct IDs to collect individually. Above this, IDs are aggregated into equal-width bins.
MAX_LISTED_IDS = 10_000

_SMALLEST, _LARGEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class IdRanges:
    """Sorted, inclusive (start, end) ID ranges in ``bounds``. ``spacing`` is the median gap between IDs or bins.

    ``n_rows`` is the source row count, including rows with a null ID.
    """

    bounds: Sequence[Sequence[int]]
    spacing: int = 0
    n_rows: int = 0

    @classmethod
    def of(cls, df: DataFrame, column: str) -> IdRanges:
        """Build ranges covering the non-null IDs, splitting at the largest gaps so outliers do not widen a range."""
        ids_df = df.select(F.col(column).alias("id"))
        row_count = F.count("*").alias("n_rows")
        id_counts_df = (
            ids_df.groupBy("id")
            .agg(row_count)
            .selectExpr("id AS low", "id AS high", "n_rows")
        )
        # Fetch two extra rows: one for the null ID group and one to detect that the limit is exceeded.
        bins = id_counts_df.limit(MAX_LISTED_IDS + 2).toArrow()
        if len(bins.drop_null()) > MAX_LISTED_IDS:
            min_id, max_id = ids_df.agg(F.min("id"), F.max("id")).first()
            bin_index = F.expr(f"id div {(max_id - min_id) // MAX_LISTED_IDS + 1}L")
            bins = (
                ids_df.groupBy(bin_index)
                .agg(F.min("id").alias("low"), F.max("id").alias("high"), row_count)
                .toArrow()
            )
        lows, highs = (
            np.sort(bins[bound].drop_null().to_numpy()) for bound in ("low", "high")
        )
        gaps = (lows[1:] - highs[:-1]).view(np.uint64)
        spacing = int(np.sort(gaps)[(len(gaps) - 1) // 2]) if len(gaps) else 0
        largest_gap_indices = np.sort(np.argsort(gaps, kind="stable")[1 - MAX_RANGES :])
        split_indices = largest_gap_indices[gaps[largest_gap_indices] > 1]
        starts = np.append(lows[:1], lows[split_indices + 1])
        ends = np.append(highs[split_indices], highs[-1:])
        return cls(
            list(zip(starts.tolist(), ends.tolist())),
            spacing,
            int(bins["n_rows"].to_numpy().sum()),
        )

    def widened(self, margin: int) -> IdRanges:
        """Return the ranges expanded by ``margin`` on both sides, merging any that overlap."""
        bounds: list[list[int]] = []
        for start, end in self.bounds:
            if not bounds or start - margin > bounds[-1][1]:
                bounds.append([max(start - margin, _SMALLEST), end])
            bounds[-1][1] = min(end + margin, _LARGEST)
        return IdRanges(bounds, self.spacing, self.n_rows)

    def overlaps(self, other: IdRanges) -> bool:
        return any(
            start <= high and low <= end
            for start, end in self.bounds
            for low, high in other.bounds
        )

    def holds(self, column: str) -> Column:
        """Return a predicate that matches IDs in any range and can be pushed down to the scan."""
        predicates = (
            f"{column} >= {start}L AND {column} <= {end}L" for start, end in self.bounds
        )
        # A single up-front null check halves the generated code, which is otherwise too large for the JVM to compile.
        return F.col(column).isNotNull() & F.expr(" OR ".join(predicates) or "false")
