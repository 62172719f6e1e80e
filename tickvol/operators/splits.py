"""Deterministic train/test splits with exact sizes.

A random split orders the rows by a seeded hash of their key and divides that order at exact positions.
Only the boundary rows have to be looked up. A row's assignment is then a function of its own key, so
the table is neither sorted nor shuffled, and the result does not depend on row order or cluster size.

The input is scanned several times and should be materialized. Keys must be unique and non-null.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvol.operators.membership import Splits
from tickvol.operators.ordered import with_offsets
from tickvol.operators.skew import repeat_rows, salted_join
from tickvol.operators.slicing import array_literal, task_count, with_count_below
from tickvol.sources.schemas import BUCKET
from tickvol.workspace import materialize

DEFAULT_SEED = 42
TAIL_ORDER = (*BUCKET, "target")

# A hash range holds about a quarter of a slice, so the few ranges that contain a boundary are cheap to sort.
_EXTRA_RANGE_BITS = 2


def assign_random_parts(
    rows: DataFrame,
    keys: Sequence[str],
    sizes_fn: Callable[[int], Sequence[int]],
    seed: int,
    n_splits: int = 1,
) -> DataFrame:
    """Randomly assign each row to a ``part``, once per ``split_no``.

    ``sizes_fn`` maps the row count to the exact sizes of parts 0, 1, ...; the remaining rows form a final part.
    """
    n_rows = rows.count()
    keyed = _with_random_sort_keys(rows, keys, seed, n_splits)
    part_ends = list(itertools.accumulate(sizes_fn(n_rows)))
    positions = [end for end in part_ends if end > 0]
    assigned = with_count_below(
        keyed, "part", F.col("_ticket"), _find_sort_keys_at(keyed, positions, n_rows)
    )
    # The count includes the boundaries of earlier splits and omits leading empty parts, so correct for both.
    part = F.expr(f"part - split_no * {len(positions)} + {part_ends.count(0)}")
    return assigned.withColumn("part", part).drop("_ticket")


def ceil_fraction(n_rows: int, fraction: float) -> int:
    """Return ``ceil(fraction * n_rows)`` without floating-point error."""
    if not 0 < fraction < 1:
        raise ValueError(f"a share must lie between 0 and 1, got {fraction}")
    return math.ceil(Fraction(str(fraction)) * n_rows)


def shuffle_split(
    rows: DataFrame,
    n_splits: int = 5,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = tuple(BUCKET),
) -> DataFrame:
    """Return each row once per ``split_no``, with an ``is_test`` flag. Splits are sampled independently."""
    assigned = assign_random_parts(
        rows, keys, lambda n: [ceil_fraction(n, test_share)], seed, n_splits
    )
    return assigned.withColumn("is_test", F.expr("part = 0")).drop("part")


def shuffled(
    rows: DataFrame,
    n_splits: int = 5,
    test_share: float = 0.2,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = tuple(BUCKET),
) -> Splits:
    """Return the same splits as ``shuffle_split`` without replicating rows."""
    n_rows = rows.count()
    keyed = _with_random_sort_keys(rows, keys, seed, n_splits)
    last_test_keys = _find_sort_keys_at(
        keyed, [ceil_fraction(n_rows, test_share)] if n_rows else [], n_rows
    )
    bounds = array_literal(last_test_keys, keyed.schema["_ticket"].dataType)
    return Splits.holdout(
        rows,
        *(
            _random_sort_key(str(n), keys, seed) <= F.get(bounds, n)
            for n in range(n_splits)
        ),
    )


def expanding_windows(
    rows: DataFrame, n_blocks: int = 7, gap: int = 1, order: str = "time_id"
) -> Splits:
    """Divide the ``order`` values into blocks. Split s trains on blocks 0 to s and tests on block ``s + gap + 1``."""
    if gap < 0:
        raise ValueError(f"a gap cannot be negative, got {gap}")
    blocks = blocked_kfold_split(rows, order, n_blocks).withColumnRenamed(
        "fold", "block"
    )
    block = F.col("block")
    return Splits.where(
        blocks,
        [
            (block <= last, block == last + gap + 1)
            for last in range(n_blocks - gap - 1)
        ],
    )


def latest_held_out(
    rows: DataFrame, test_share: float = 0.2, order: str = "time_id"
) -> Splits:
    """Return one split that holds out the highest ``test_share`` of the distinct ``order`` values, rounded up."""
    groups, n_groups = with_offsets(
        materialize(rows.select(order).distinct(), "groups"), [order], F.lit(1)
    )
    test_groups = groups.where(
        F.col("offset") >= n_groups - ceil_fraction(n_groups, test_share)
    )
    [test_start] = test_groups.agg(F.min(order)).first()
    return Splits.holdout(rows, F.col(order) >= F.lit(test_start))


def holdout_split(
    rows: DataFrame,
    test_share: float = 0.3,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = tuple(BUCKET),
) -> DataFrame:
    """Add ``is_test``, true for exactly ``test_share`` of the rows, rounded up."""
    return shuffle_split(rows, 1, test_share, seed, keys).drop("split_no")


def nested_holdout_split(
    rows: DataFrame,
    test_share: float = 0.3,
    validation_share: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split buckets like ``holdout_split``, and flag ``validation_share`` of the training set as ``is_validation``."""

    def get_part_sizes(n_rows: int) -> list[int]:
        n_test = ceil_fraction(n_rows, test_share)
        return [n_test, ceil_fraction(n_rows - n_test, validation_share)]

    flags = {"is_test": F.expr("part = 0"), "is_validation": F.expr("part = 1")}
    return (
        assign_random_parts(rows, BUCKET, get_part_sizes, seed)
        .withColumns(flags)
        .drop("split_no", "part")
    )


def kfold_split(
    rows: DataFrame,
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = tuple(BUCKET),
) -> DataFrame:
    """Assign each row a random ``fold``. Fold sizes differ by at most one row, with the larger folds first."""
    if n_folds < 2:
        raise ValueError(f"at least two folds are needed, got {n_folds}")
    assigned = assign_random_parts(
        rows,
        keys,
        lambda n: [n // n_folds + (fold < n % n_folds) for fold in range(n_folds - 1)],
        seed,
    )
    return assigned.withColumnRenamed("part", "fold").drop("split_no")


def grouped_kfold_split(
    rows: DataFrame, group_col: str, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each group a random ``fold``, so that no group appears in both the training and test sets."""
    groups = materialize(rows.select(group_col).distinct(), "groups")
    return salted_join(
        rows, kfold_split(groups, n_folds, seed, [group_col]), [group_col]
    ).select(*rows.columns, "fold")


def blocked_kfold_split(rows: DataFrame, group_col: str, n_folds: int = 5) -> DataFrame:
    """Add ``fold`` by dividing the groups, in ascending order, into contiguous blocks of equal size."""
    groups, n_groups = with_offsets(
        materialize(rows.select(group_col).distinct(), "groups"), [group_col], F.lit(1)
    )
    folds = groups.selectExpr(
        group_col, f"int({int(n_folds)} * offset div {max(n_groups, 1)}L) AS fold"
    )
    return salted_join(rows, folds, [group_col]).select(*rows.columns, "fold")


def folds_as_splits(rows: DataFrame, n_folds: int) -> DataFrame:
    """Expand ``fold`` into the ``shuffle_split`` output format, where split ``k`` tests on fold ``k``."""
    return rows.withColumn("split_no", _numbers(n_folds)).withColumn(
        "is_test", F.expr("fold = split_no")
    )


def tail_split(
    rows: DataFrame, validation_share: float = 0.3, order: Sequence[str] = TAIL_ORDER
) -> DataFrame:
    """Repeat each row ``weight`` times, add a 1-based ``row_no`` and flag the trailing rows as ``is_validation``."""
    offsets_df, n_rows = with_offsets(rows, order, "weight")
    numbered = repeat_rows(offsets_df, "weight", order).withColumn(
        "row_no", F.expr("offset + copy_no + 1")
    )
    is_validation = F.col("row_no") > n_rows - ceil_fraction(n_rows, validation_share)
    return numbered.withColumn("is_validation", is_validation).drop(
        "weight", "offset", "copy_no"
    )


def weighted_tail_split(
    rows: DataFrame, validation_share: float = 0.3, order: Sequence[str] = TAIL_ORDER
) -> DataFrame:
    """Split like ``tail_split`` without repeating rows. The boundary row's ``weight`` is divided between both sets."""
    offsets_df, n_rows = with_offsets(rows, order, "weight")
    n_train = n_rows - ceil_fraction(n_rows, validation_share)
    return (
        offsets_df.withColumn(
            "_head", F.expr(f"least(greatest({n_train}L - offset, 0), weight)")
        )
        .withColumn("is_validation", F.expr("explode(array(false, true))"))
        .withColumn("weight", F.expr("if(is_validation, weight - _head, _head)"))
        .where("weight > 0")
        .drop("offset", "_head")
    )


def _numbers(count: int) -> Column:
    if count < 1:
        raise ValueError(f"at least one split is needed, got {count}")
    return F.expr(f"explode(sequence(0, {count - 1}))")


def _random_sort_key(split_no: str, keys: Sequence[str], seed: int) -> Column:
    """Build the sort key that defines a split's seeded random order."""
    keys_sql = ", ".join(keys)
    return F.expr(
        f"struct({split_no} AS split_no, xxhash64({int(seed)}, {split_no}, {keys_sql}) AS hash, {keys_sql})"
    )


def _with_random_sort_keys(
    rows: DataFrame, keys: Sequence[str], seed: int, n_splits: int
) -> DataFrame:
    return rows.withColumn("split_no", _numbers(n_splits)).withColumn(
        "_ticket", _random_sort_key("split_no", keys, seed)
    )


def _find_sort_keys_at(
    keyed: DataFrame, positions: Sequence[int], n_rows: int
) -> list[dict]:
    """Return the sort keys at the given 1-based positions of each split, ordered by split.

    The first pass counts rows in equal-width hash ranges to locate the range containing each position. The
    second pass sorts only those ranges. Hashes are uniformly distributed, so no range is large.
    """
    if not positions:
        return []
    range_bits = task_count(keyed.sparkSession, n_rows).bit_length() + _EXTRA_RANGE_BITS
    binned = keyed.selectExpr(
        "split_no",
        f"shiftright(_ticket.hash, {64 - range_bits}) AS range_no",
        "_ticket",
    )
    counts = (
        binned.groupBy("split_no", "range_no")
        .count()
        .toArrow()
        .to_pandas()
        .sort_values("range_no")
    )

    locations = []
    for split_no, ranges in counts.groupby("split_no"):
        range_offsets = (ranges["count"].cumsum() - ranges["count"]).tolist()
        for position in positions:
            range_idx = bisect.bisect_left(range_offsets, position) - 1
            locations.append(
                (
                    split_no,
                    ranges["range_no"].iat[range_idx],
                    position - range_offsets[range_idx],
                )
            )

    in_range = [
        f"split_no = {split_no} AND range_no = {range_no}"
        for split_no, range_no, _ in locations
    ]
    at_rank = [
        f"{condition} AND rank = {rank}"
        for condition, (_, _, rank) in zip(in_range, locations, strict=True)
    ]
    rank = F.row_number().over(
        Window.partitionBy("split_no", "range_no").orderBy("_ticket")
    )
    boundary_rows = (
        binned.where(" OR ".join(in_range))
        .withColumn("rank", rank)
        .where(" OR ".join(at_rank))
    )
    sort_keys = {
        (row.split_no, row.range_no, row.rank): row["_ticket"].asDict()
        for row in boundary_rows.collect()
    }
    return [sort_keys[location] for location in locations]
