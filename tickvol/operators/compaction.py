"""Profile the numeric columns of any table, fill missing values and downcast their types.

Profiling takes one pass over the table and yields a few statistics per column. Filling and
downcasting are then plain projections. Columns of other types, such as strings, are left unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvol.functions.numeric import is_finite
from tickvol.workspace import create_small_df

# Bytes per value. The integer types are listed from narrow to wide.
INTEGER_WIDTHS = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8}
TYPE_WIDTHS = {**INTEGER_WIDTHS, "float": 4, "double": 8}
FLOAT_MAX = float(np.finfo(np.float32).max)
BYTES_PER_MB = 1024 * 1024

# A sketch of 2**16 registers has a standard error of 0.4%.
_SKETCH_BITS = 16


@dataclass(frozen=True)
class ColumnProfile:
    """Summary statistics for a numeric column. The minimum, maximum and mean cover only its finite values, if any."""

    name: str
    type_name: str
    n_rows: int
    n_missing: int
    n_infinite: int
    n_fractional: int
    minimum: int | float | None
    maximum: int | float | None
    mean: float | None

    @property
    def is_integral(self) -> bool:
        return (
            self.minimum is not None and self.n_infinite == 0 and self.n_fractional == 0
        )


@dataclass(frozen=True)
class DowncastPlan:
    """A column's target type and the sentinel for its missing values (None if nothing is filled)."""

    type_name: str
    sentinel: int | float | None = None


def profile_columns(df: DataFrame) -> list[ColumnProfile]:
    """Profile every numeric column in one pass."""
    columns = _numeric_columns(df)
    if not columns:
        return []
    row = df.agg(
        *(
            _build_profile_aggregate(_quote_identifier(name), type_name)
            for name, type_name in columns
        )
    ).first()
    return [
        ColumnProfile(name, type_name, *stats)
        for (name, type_name), stats in zip(columns, row)
    ]


def fill_with_sentinels(df: DataFrame) -> DataFrame:
    """Replace null and NaN with the column's minimum minus one, and list each row's ``filled_columns``.

    Integer columns are widened to 64 bits. A column is not filled if it has no finite value, or if its
    sentinel would overflow 64 bits.
    """
    fill_exprs, fill_markers = {}, []
    for profile in profile_columns(df):
        is_integer = profile.type_name in INTEGER_WIDTHS
        type_name = "bigint" if is_integer else profile.type_name
        sentinel = (
            None
            if profile.minimum is None or not profile.n_missing
            else profile.minimum - 1
        )
        if (
            sentinel is not None
            and is_integer
            and not _fits_type("bigint", sentinel, sentinel)
        ):
            sentinel = None
        fill_exprs[profile.name] = _downcast_column(
            profile, DowncastPlan(type_name, sentinel)
        )
        if sentinel is not None:
            fill_markers.append(
                F.when(
                    F.isnull(_nan_to_null(profile.name, profile.type_name)),
                    F.lit(profile.name),
                )
            )
    return df.withColumn("filled_columns", F.concat_ws(",", *fill_markers)).withColumns(
        fill_exprs
    )


def plan_downcast(profile: ColumnProfile) -> DowncastPlan:
    """Choose the narrowest signed integer type for integral columns, else ``float``. Keep the type if nothing fits."""
    unchanged = DowncastPlan(profile.type_name)
    if profile.minimum is None:
        return unchanged
    minimum = int(profile.minimum) if profile.is_integral else profile.minimum
    sentinel = minimum - 1 if profile.n_missing else None
    minimum = minimum if sentinel is None else sentinel
    candidates = INTEGER_WIDTHS if profile.is_integral else ["float"]
    return next(
        (
            DowncastPlan(name, sentinel)
            for name in candidates
            if _fits_type(name, minimum, profile.maximum)
        ),
        unchanged,
    )


def downcast(df: DataFrame, profiles: list[ColumnProfile] | None = None) -> DataFrame:
    """Fill missing values and downcast numeric columns. Pass existing ``profiles`` to skip the profiling pass."""
    profiles = profile_columns(df) if profiles is None else profiles
    return df.withColumns(
        {
            profile.name: _downcast_column(profile, plan_downcast(profile))
            for profile in profiles
        }
    )


def numeric_profile(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each numeric column's range, missing and infinite counts, and whether it is integral, per table."""
    schema = """table_name string, column_name string, n_rows bigint, n_missing bigint, n_infinite bigint,
        has_non_finite boolean, min_value double, max_value double, is_integral boolean"""
    rows = []
    for table_name, df in tables.items():
        for profile in profile_columns(df):
            counts = (
                profile.n_rows,
                profile.n_missing,
                profile.n_infinite,
                profile.n_missing + profile.n_infinite > 0,
            )
            rows.append(
                (
                    table_name,
                    profile.name,
                    *counts,
                    profile.minimum,
                    profile.maximum,
                    profile.is_integral,
                )
            )
    return create_small_df(spark, rows, schema)


def footprint_report(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the logical size in megabytes of each table's numeric columns, before and after downcasting."""
    schema = "table_name string, n_rows bigint, mb_before double, mb_after double, percent_of_initial double"
    rows = []
    for table_name, df in tables.items():
        profiles = profile_columns(df)
        n_rows = profiles[0].n_rows if profiles else df.count()
        mb_before = (
            n_rows
            * sum(TYPE_WIDTHS[profile.type_name] for profile in profiles)
            / BYTES_PER_MB
        )
        mb_after = (
            n_rows
            * sum(TYPE_WIDTHS[plan_downcast(profile).type_name] for profile in profiles)
            / BYTES_PER_MB
        )
        rows.append(
            (
                table_name,
                n_rows,
                mb_before,
                mb_after,
                100 * mb_after / mb_before if mb_before else None,
            )
        )
    return create_small_df(spark, rows, schema)


def distinct_value_profile(df: DataFrame) -> DataFrame:
    """Return each numeric column's exact non-missing count and a HyperLogLog estimate of its distinct count."""
    profiles = []
    for name, type_name in _numeric_columns(df):
        value = _nan_to_null(name, type_name)
        # Adding zero normalizes -0.0 to 0.0.
        value_hash = F.when(F.isnotnull(value), F.xxhash64(value + 0))
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value_hash, _SKETCH_BITS))
        n_values = F.count(value)
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                n_values.alias("n_values"),
                F.least(estimate, n_values).alias("n_distinct"),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def _numeric_columns(df: DataFrame) -> list[tuple[str, str]]:
    return [
        (name, type_name) for name, type_name in df.dtypes if type_name in TYPE_WIDTHS
    ]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _nan_to_null(name: str, type_name: str) -> Column:
    """Return the column with NaN replaced by null."""
    column = _quote_identifier(name)
    return F.expr(
        column
        if type_name in INTEGER_WIDTHS
        else f"if(isnan({column}), NULL, {column})"
    )


def _build_profile_aggregate(column: str, type_name: str) -> Column:
    """Build a struct of aggregates for the ``ColumnProfile`` fields from ``n_rows`` onward."""
    if type_name in INTEGER_WIDTHS:
        finite = F.expr(column)
        counts = [f"count_if({column} IS NULL)", "0L", "0L"]
    else:
        finite = F.when(is_finite(column), F.expr(column))
        counts = [
            f"count_if({column} IS NULL OR isnan({column}))",
            f"count_if(abs({column}) = double('infinity'))",
            f"count_if({column} != rint({column}))",
        ]
    return F.struct(
        F.count("*"), *map(F.expr, counts), F.min(finite), F.max(finite), F.avg(finite)
    )


def _fits_type(type_name: str, minimum: int | float, maximum: int | float) -> bool:
    if type_name == "float":
        return -FLOAT_MAX <= minimum and maximum <= FLOAT_MAX
    limit = 2 ** (8 * INTEGER_WIDTHS[type_name] - 1)
    return -limit <= minimum and math.floor(maximum) < limit


def _downcast_column(profile: ColumnProfile, plan: DowncastPlan) -> Column:
    if plan.sentinel is None:
        return F.expr(_quote_identifier(profile.name)).cast(plan.type_name)
    value = _nan_to_null(profile.name, profile.type_name).cast(plan.type_name)
    return F.coalesce(value, F.lit(plan.sentinel).cast(plan.type_name))
