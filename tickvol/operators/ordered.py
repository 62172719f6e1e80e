"""Skew-tolerant window functions over groups of any size.

Each function is equivalent to a regular window partitioned by ``group_cols``, but runs within the slices
(range partitions) of :mod:`tickvol.operators.slicing` and corrects the results across slice boundaries. The
input is shuffled once. It is also scanned beforehand to choose the boundaries, so pass a materialized table,
or a filter or projection of one. Group and order columns must not be null.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tickvol.functions.numeric import ColumnOrName
from tickvol.operators.skew import repeat_rows
from tickvol.operators.slicing import DUPLICATE_COUNT, SLICE, Slicing, array_literal


class Reduction(NamedTuple):
    """An aggregate that can be computed per slice; ``merge`` combines two partial results."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[ColumnOrName, ColumnOrName], Column]


def sum_of(value: ColumnOrName) -> Reduction:
    """Build a sum reduction, which yields 0 for empty input."""
    return Reduction(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def min_of(value: ColumnOrName) -> Reduction:
    """Build a reduction that yields the minimum non-null value, or null if there is none."""
    return Reduction(value, F.min, F.least)


def max_of(value: ColumnOrName) -> Reduction:
    """Build a reduction that yields the maximum non-null value, or null if there is none."""
    return Reduction(value, F.max, F.greatest)


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    values: Sequence[str],
    *,
    keep_copies: bool = False,
    slicing: Slicing | None = None,
) -> DataFrame:
    """Add a ``prev_<name>`` lag column for each of ``values``, taken from the previous row in the group.

    The last order column must identify a row within its group: rows with the same value are duplicates.
    They are deduplicated unless ``keep_copies`` is set, in which case they are treated as consecutive rows.
    The result keeps ``SLICE``. Pass ``slicing`` to reuse precomputed boundaries.

    Each boundary row is replicated to the next slice to supply its first lag value, then dropped there.
    """
    slicing = slicing or Slicing.measure(df, [*group_cols, *order_cols])
    labelled = slicing.label(slicing.fold_crowds(df).drop(DUPLICATE_COUNT))
    slice_offsets = F.when(slicing.is_cut(), F.expr("array(0, 1)")).otherwise(
        F.expr("array(0)")
    )
    overlapping = labelled.withColumn("_guest", F.explode(slice_offsets)).withColumn(
        SLICE, F.expr(f"{SLICE} + _guest")
    )

    slice_window = Window.partitionBy(SLICE, *group_cols).orderBy(*order_cols)
    lags = {f"prev_{name}": F.lag(name).over(slice_window) for name in values}
    lagged = slicing.distribute(overlapping).withColumns(
        {**lags, "_prev_id": F.lag(order_cols[-1]).over(slice_window)}
    )
    row_filter = (
        "_guest = 0"
        if keep_copies
        else f"_guest = 0 AND _prev_id IS DISTINCT FROM {order_cols[-1]}"
    )
    lagged = lagged.where(row_filter).drop("_guest", "_prev_id")
    if keep_copies and slicing.crowded:
        return lagged.unionByName(_restore_duplicates(df, slicing, values))
    return lagged


def with_running(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    before: Mapping[str, Reduction],
    total: Mapping[str, Reduction] | None = None,
) -> DataFrame:
    """Add aggregates over the group's preceding rows (``before``) and over the whole group (``total``).

    Rows with the same group and order keys should be duplicates. Duplicates that would fill a slice are
    collapsed into one row, so every row has ``DUPLICATE_COUNT``, the number of input rows it represents.
    The reductions may use that column. The result keeps ``SLICE``.
    """
    slicing = Slicing.measure(df, [*group_cols, *order_cols])
    labelled = slicing.label(slicing.fold_crowds(df))
    boundary_groups = slicing.near_cuts(labelled, group_cols)
    return _aggregate_across_slices(
        boundary_groups,
        slicing.distribute(labelled),
        group_cols,
        order_cols,
        before,
        total or {},
    )


def with_totals(
    sliced: DataFrame,
    group_cols: Sequence[str],
    total: Mapping[str, Reduction],
    boundary_groups: DataFrame | None = None,
) -> DataFrame:
    """Add whole-group aggregates to the output of a function in this module, reusing its slices.

    ``group_cols`` must be a prefix of the slicing key. ``boundary_groups`` is a cheaper source for the rows
    of groups that span multiple slices; without it, ``sliced`` is computed twice.
    """
    return _aggregate_across_slices(
        sliced if boundary_groups is None else boundary_groups,
        sliced,
        group_cols,
        [],
        {},
        total,
    )


def with_mean_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    id_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the 1-based rank of ``value_col`` within its group. Tied rows get their mean rank.

    ``id_cols`` uniquely identify rows within a group, so that large sets of ties can also be split across slices.
    """
    slicing = Slicing.measure(df, [*group_cols, value_col, *id_cols])
    # Ties can span slices only if their value equals the slice's lower or upper boundary.
    boundary_values = array_literal(
        [boundary[value_col] for boundary in slicing.cuts],
        slicing.key_type[value_col].dataType,
    )
    at_lower_bound, at_upper_bound = (
        F.col(value_col) == F.get(boundary_values, F.col(SLICE) + offset)
        for offset in (-1, 0)
    )
    labelled = slicing.label(df).withColumn(
        "_end", F.when(at_lower_bound, -1).when(at_upper_bound, 1).otherwise(0)
    )

    # Offset each rank by the number of smaller values and half the ties in other slices (at most six offsets per slice).
    join_keys = [SLICE, *group_cols, "_end"]
    counts = labelled.groupBy(*join_keys).agg(
        F.count("*").alias("_n"), F.min(value_col).alias("_least")
    )
    group_window = Window.partitionBy(*group_cols)
    tie_window = Window.partitionBy(*group_cols, "_least")
    n_preceding, n_preceding_ties = (
        F.zeroifnull(
            F.sum("_n").over(
                window.orderBy(SLICE).rangeBetween(Window.unboundedPreceding, -1)
            )
        )
        for window in (group_window, tie_window)
    )
    rank_offset = (
        n_preceding
        - n_preceding_ties
        + (F.sum("_n").over(tie_window) - F.col("_n")) / 2
    )
    rank_offsets = counts.select(*join_keys, rank_offset.alias("_shift")).where(
        "_shift != 0"
    )

    slice_window = Window.partitionBy(SLICE, *group_cols).orderBy(value_col)
    ranked = slicing.distribute(labelled).withColumn(
        "_rank", (F.rank().over(slice_window) + F.count("*").over(slice_window)) / 2
    )
    joined = ranked.join(F.broadcast(rank_offsets), join_keys, "left")
    return joined.selectExpr(
        *df.columns, f"_rank + coalesce(_shift, 0) AS {output_col}"
    )


def with_mean_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    id_cols: Sequence[str],
    rank_filters: Mapping[str, Column],
    slicing: Slicing | None = None,
) -> DataFrame:
    """Add a mean rank column per entry in ``rank_filters``, ranking the matching rows and leaving the rest null.

    All ranks share one shuffle, but ``with_mean_rank`` is cheaper for a single unfiltered rank. Pass ``slicing`` to
    reuse precomputed boundaries.
    """
    slicing = slicing or Slicing.measure(df, [*group_cols, value_col, *id_cols])
    labelled = slicing.label(df)
    before, preceding_ties, total_ties = (
        {
            f"{prefix}_{name}": sum_of(is_ranked.cast("int"))
            for name, is_ranked in rank_filters.items()
        }
        for prefix in ("_before", "_earlier_ties", "_ties")
    )
    ranked = _aggregate_across_slices(
        labelled,
        slicing.distribute(labelled),
        group_cols,
        [value_col, *id_cols],
        before,
        {},
    )
    boundary_groups = labelled.where(
        F.col(value_col).isin({boundary[value_col] for boundary in slicing.cuts})
    )
    with_tie_counts = _aggregate_across_slices(
        boundary_groups,
        ranked,
        [*group_cols, value_col],
        id_cols,
        preceding_ties,
        total_ties,
    )
    ranks = (
        F.when(
            is_ranked,
            F.expr(f"_before_{name} - _earlier_ties_{name} + (_ties_{name} + 1) / 2"),
        ).alias(name)
        for name, is_ranked in rank_filters.items()
    )
    return with_tie_counts.select(*df.columns, *ranks)


def with_offsets(
    df: DataFrame, order_cols: Sequence[str], size_col: ColumnOrName
) -> tuple[DataFrame, int]:
    """Add ``offset``, the cumulative sum of ``size_col`` over all preceding rows. Also return the grand total.

    ``order_cols`` must form a unique key.
    """
    slicing = Slicing.measure(df, order_cols)
    labelled = slicing.label(df)
    slice_totals = dict(labelled.groupBy(SLICE).agg(F.sum(size_col)).collect())
    slice_starts = list(
        itertools.accumulate(
            (slice_totals.get(slice_no, 0) for slice_no in range(slicing.n_slices)),
            initial=0,
        )
    )
    preceding_window = (
        Window.partitionBy(SLICE)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.get(array_literal(slice_starts, LongType()), SLICE) + F.zeroifnull(
        F.sum(size_col).over(preceding_window)
    )
    return (
        slicing.distribute(labelled).withColumn("offset", offset).drop(SLICE),
        slice_starts[-1],
    )


def _restore_duplicates(
    df: DataFrame, slicing: Slicing, values: Sequence[str]
) -> DataFrame:
    """Recreate the duplicates removed by ``fold_crowds`` in separate slices, using their own values as lags."""
    removed_counts = slicing.crowds(df).withColumn(
        DUPLICATE_COUNT, F.col(DUPLICATE_COUNT) - 1
    )
    duplicates = repeat_rows(removed_counts, DUPLICATE_COUNT, slicing.key_type.names)
    slice_no = F.expr(
        f"cast(-1 - copy_no div {math.ceil(slicing.n_rows / slicing.n_tasks)} AS int)"
    )
    lags = {f"prev_{name}": F.col(name) for name in values}
    return duplicates.withColumns({**lags, SLICE: slice_no}).drop(
        DUPLICATE_COUNT, "copy_no"
    )


def _aggregate_across_slices(
    boundary_groups: DataFrame,
    partitioned: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    before: Mapping[str, Reduction],
    total: Mapping[str, Reduction],
) -> DataFrame:
    """Aggregate within each slice, then merge in the partial aggregates from the group's other slices.

    Only groups that cross a boundary span multiple slices, and ``boundary_groups`` must include all their rows.
    At most two rows per slice are broadcast, regardless of the number of groups.
    """
    reductions = {**before, **total}

    def build_window(
        name: str, partition_cols: Sequence[str], sort_cols: Sequence[str]
    ):
        window = Window.partitionBy(*partition_cols)
        return (
            window.orderBy(*sort_cols).rowsBetween(Window.unboundedPreceding, -1)
            if name in before
            else window
        )

    partial_aggs = boundary_groups.groupBy(SLICE, *group_cols).agg(
        *(
            reduction.aggregate(reduction.value).alias(name)
            for name, reduction in reductions.items()
        )
    )
    cross_slice_aggs = partial_aggs.select(
        SLICE,
        *group_cols,
        F.count("*").over(Window.partitionBy(*group_cols)).alias("_n_slices"),
        *(
            reduction.aggregate(name)
            .over(build_window(name, group_cols, [SLICE]))
            .alias(f"_outer_{name}")
            for name, reduction in reductions.items()
        ),
    ).where("_n_slices > 1")

    local_aggs = {
        name: reduction.aggregate(reduction.value).over(
            build_window(name, [SLICE, *group_cols], order_cols)
        )
        for name, reduction in reductions.items()
    }
    merged_aggs = {
        name: reduction.merge(f"_outer_{name}", name)
        for name, reduction in before.items()
    }
    merged_aggs |= {name: F.coalesce(f"_outer_{name}", name) for name in total}
    return (
        partitioned.withColumns(local_aggs)
        .join(F.broadcast(cross_slice_aggs), [SLICE, *group_cols], "left")
        .withColumns(merged_aggs)
        .select(*partitioned.columns, *reductions)
    )
