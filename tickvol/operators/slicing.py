"""Range-partition a table into slices of roughly equal size.

A window partitioned by stock puts that stock's whole history into one task. Slice boundaries are chosen by
row count instead, regardless of groups: a large stock, bucket or even second is spread over as many tasks as
its size requires. The boundaries come from a small sample of the key columns. The sample only affects load
balancing, never the results.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType, StructType

from tickvol.workspace import create_small_df

SLICE = "_slice"
DUPLICATE_COUNT = "copies"

ROWS_PER_SLICE_SETTING = "spark.tickvol.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 4_000_000

# Together these bound the size of the sample and of every per-slice table that is collected or broadcast.
MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 64
# The first pass samples about this many leading rows of a partition, and lowers its rate after this many partitions.
_HEAD_ROWS = 1024
_FULL_RATE_PARTITIONS = 8192


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for ``n_rows`` rows: at least one per core, capped by ``n_rows`` and ``MAX_SLICES``."""
    rows_per_slice = int(
        spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE))
    )
    target_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_slice)
    )
    return max(1, min(target_tasks, n_rows, MAX_SLICES))


def array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build an array literal. Passing it as a single JSON string keeps long arrays cheap to construct."""
    return F.from_json(
        F.lit(json.dumps(list(values))), ArrayType(element_type).simpleString()
    )


def is_in(expression: str, integers: Iterable[int]) -> Column:
    """Build an ``IN`` predicate over integers. A single SQL string keeps long lists cheap to construct."""
    in_list = ", ".join(f"{value}L" for value in sorted(set(integers)))
    return F.expr(f"{expression} IN ({in_list})" if in_list else "false")


def with_count_below(
    df: DataFrame, output_col: str, value: Column, bounds: Sequence
) -> DataFrame:
    """Add ``output_col``, the number of sorted ``bounds`` less than ``value``, or 0 if ``value`` is null.

    Uses a binary search that resolves one bit of the result per projection, so it stays within whole-stage
    codegen. Each step embeds only the bounds it can reach, so every bound appears in the plan once.
    """
    result = df.withColumns({"_sought": value, output_col: F.lit(0)})
    value_type = result.schema["_sought"].dataType
    for bit in reversed(range(len(bounds).bit_length())):
        pivots = array_literal(bounds[2**bit - 1 :: 2 ** (bit + 1)], value_type)
        next_bit = F.when(F.get(pivots, output_col) < F.expr("_sought"), 1).otherwise(0)
        result = result.withColumn(output_col, F.shiftleft(output_col, 1) + next_bit)
    return result.drop("_sought")


@dataclass(frozen=True)
class Slicing:
    """Range partition boundaries and hot keys of a table.

    Attributes:
        key_type: the schema of the sort key, made up of numeric or string columns.
        n_rows: the table's row count.
        n_tasks: the target number of tasks for a table of this size.
        cuts: sorted, distinct boundary keys taken from actual rows. Each is the inclusive upper bound of its slice.
        crowded: the hot keys, which fill at least one slice each and cannot be split by a boundary. Maps each
            key's hash to the number of slices it would fill.
    """

    key_type: StructType
    n_rows: int
    n_tasks: int
    cuts: list[dict]
    crowded: dict[int, float]

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> Slicing:
        """Count and sample the keys to find boundaries and hot keys. This scans ``df``, so materialize it first."""
        keys_df = df.select(*keys)
        n_rows, n_tasks, sample = _count_and_sample(keys_df)

        hashes, counts = np.unique(sample["_hash"].to_numpy(), return_counts=True)
        is_hot = counts >= SAMPLES_PER_SLICE
        hot_keys = dict(
            zip(hashes[is_hot].tolist(), (counts[is_hot] / SAMPLES_PER_SLICE).tolist())
        )
        # Hot-key rows are deduplicated before slicing, so the boundaries only need to balance the remaining rows.
        remaining = sample.filter(
            pa.array(~np.isin(sample["_hash"], hashes[is_hot]))
        ).select(keys)
        ordered = remaining.sort_by([(key, "ascending") for key in keys])
        quantiles = (
            ordered.take(np.arange(1, n_tasks) * len(ordered) // n_tasks).to_pylist()
            if len(ordered)
            else []
        )
        bounds = list({tuple(bound.values()): bound for bound in quantiles}.values())
        return cls(keys_df.schema, n_rows, n_tasks, bounds, hot_keys)

    @property
    def n_slices(self) -> int:
        return len(self.cuts) + 1

    @property
    def key_hash(self) -> str:
        """SQL expression for the hash of a row's key. Keys are cast so that the hash is consistent across tables."""
        typed_keys = (
            f"cast({key.name} AS {key.dataType.simpleString()})"
            for key in self.key_type
        )
        return f"xxhash64({', '.join(typed_keys)})"

    def is_crowded(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return is_in(self.key_hash, self.crowded)

    def is_cut(self) -> Column:
        """Return a predicate for rows at their slice's upper bound (the last slice has none). Requires ``SLICE``."""
        return F.equal_null(
            F.get(array_literal(self.cuts, self.key_type), SLICE),
            F.struct(*self.key_type.names),
        )

    def near_cuts(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Return a superset of the rows in groups that span a slice boundary, using predicate pushdown."""
        for name in group_cols:
            if isinstance(self.key_type[name].dataType, IntegralType):
                df = df.where(is_in(name, (bound[name] for bound in self.cuts)))
        return df

    def around_seams(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Return the rows of groups that span multiple slices, and of the group preceding each.

        ``group_cols`` must be an integer prefix of the sort key. There are at most four such groups per slice.
        """
        spanning_keys = {
            tuple(bound[name] for name in group_cols) for bound in self.cuts
        }
        if self.crowded:
            spanning_keys |= set(
                map(
                    tuple,
                    df.where(self.is_crowded())
                    .select(*group_cols)
                    .distinct()
                    .collect(),
                )
            )
        bounds = [dict(zip(group_cols, key)) for key in sorted(spanning_keys)]
        group_key = F.struct(*group_cols)
        candidates = df.select(*group_cols).where(
            is_in(group_cols[0], (key[0] for key in spanning_keys))
        )
        indexed = with_count_below(candidates.distinct(), "_next", group_key, bounds)
        is_before = group_key < F.get(array_literal(bounds, candidates.schema), "_next")
        preceding_groups = (
            indexed.where(is_before).groupBy("_next").agg(F.max(group_key)).collect()
        )
        selected_keys = spanning_keys | {tuple(key) for _, key in preceding_groups}

        keys_df = create_small_df(df.sparkSession, selected_keys, candidates.schema)
        for position, name in enumerate(group_cols):
            df = df.where(is_in(name, (key[position] for key in selected_keys)))
        return df.join(F.broadcast(keys_df), list(group_cols), "left_semi").select(
            *df.columns
        )

    def crowds(self, df: DataFrame) -> DataFrame:
        """Return the distinct hot-key rows, with their number of occurrences in ``DUPLICATE_COUNT``."""
        return (
            df.where(self.is_crowded())
            .groupBy(*df.columns)
            .agg(F.count("*").alias(DUPLICATE_COUNT))
        )

    def fold_crowds(self, df: DataFrame) -> DataFrame:
        """Deduplicate hot-key rows with map-side aggregation and add ``DUPLICATE_COUNT``. All other rows get 1."""
        with_count = df.withColumn(DUPLICATE_COUNT, F.expr("1L"))
        return (
            with_count.where(~self.is_crowded()).unionByName(self.crowds(df))
            if self.crowded
            else with_count
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column. It depends only on the row's key, so it is deterministic across task retries."""
        return with_count_below(df, SLICE, F.struct(*self.key_type.names), self.cuts)

    def distribute(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition by ``SLICE``, with one partition per slice."""
        return sliced_df.repartitionById(self.n_slices, SLICE)


def _count_and_sample(keys_df: DataFrame) -> tuple[int, int, pa.Table]:
    """Return the row count, the task count and a uniform sample of the keys with their ``_hash``.

    The sampling rate depends on the row count. The counting pass therefore uses the rate for large tables,
    oversamples leading rows and downsamples afterwards. A second pass runs only if that sample is too small.
    """
    spark = keys_df.sparkSession
    keys = keys_df.columns
    base_rate = SAMPLES_PER_SLICE / int(
        spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE))
    )
    partition = "(shiftright(_id, 33) + 1)"
    row_no = f"((_id & {2**33 - 1}) + 1)"
    rate = f"greatest({base_rate}D * least(1, {_FULL_RATE_PARTITIONS} / {partition}), {_HEAD_ROWS} / {partition} / {row_no})"
    numbered = keys_df.selectExpr(
        "*", "rand(0) AS _draw", "monotonically_increasing_id() AS _id"
    )
    with_rate = numbered.withColumn("_rate", F.expr(rate))
    # Unsampled rows collapse into a single all-null group.
    grouped = with_rate.groupBy(
        *(
            F.expr(f"if(_draw < _rate, {name}, NULL) AS {name}")
            for name in [*keys, "_draw"]
        )
    )
    sample = grouped.agg(
        F.count("*").alias("_n"), F.min("_rate").alias("_rate")
    ).withColumn("_hash", F.xxhash64(*keys))
    sample = sample.toArrow()

    n_rows = int(sample["_n"].to_numpy().sum())
    n_tasks = task_count(spark, n_rows)
    fraction = min(1.0, n_tasks * SAMPLES_PER_SLICE / max(n_rows, 1))
    if sample["_rate"].to_numpy().min(initial=1) < 0.9 * fraction:
        return (
            n_rows,
            n_tasks,
            keys_df.sample(fraction, seed=0)
            .withColumn("_hash", F.xxhash64(*keys))
            .toArrow(),
        )
    return (
        n_rows,
        n_tasks,
        sample.filter(pa.array(sample["_draw"].to_numpy() < fraction)),
    )
