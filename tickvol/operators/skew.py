"""Joins and row expansion that keep tasks balanced under key skew."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.operators.slicing import Slicing
from tickvol.workspace import create_small_df

# Different salts can hash to the same partition; using several per slice evens out the load.
_SALTS_PER_SLICE = 16
_MIN_CHUNK_SIZE = 1024


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
) -> DataFrame:
    """Equi-join two DataFrames, salting the hot keys of ``left`` to spread them across tasks.

    Only the ``right`` rows that match a hot key are replicated; without hot keys this is a plain join.
    ``left`` is sampled to detect skew, so it should be materialized.
    """
    left, right, salt_cols = _with_salt(
        left, right, Slicing.measure(left, keys), "_salt"
    )
    return left.join(right, [*keys, *salt_cols], how).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join two materialized DataFrames like ``salted_join``, handling hot keys on both sides.

    A key that is hot on both sides is joined in a grid of tasks, each with a subset of either side.
    """
    left_slicing = Slicing.measure(left, keys)
    right_slicing = Slicing.measure(right, keys)
    left, right, left_salt_cols = _with_salt(left, right, left_slicing, "_left_salt")
    right, left, right_salt_cols = _with_salt(right, left, right_slicing, "_right_salt")
    return left.join(right, [*keys, *left_salt_cols, *right_salt_cols]).drop(
        "_left_salt", "_right_salt"
    )


def repartition_for_fanout(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition to full parallelism before a step that multiplies rows.

    The partition count is explicit because AQE would otherwise coalesce partitions based on the small input.
    """
    spark = df.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(n_partitions, *keys)


def repeat_rows(df: DataFrame, count_col: str, keys: Sequence[str]) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 0 in ``copy_no``.

    Each row is first split into chunks of copies, so that very large counts are generated by many tasks. The
    copies themselves are never shuffled. ``keys`` must identify a row. Do not partition chunks by computed
    values: a retried task could round them differently and send a chunk to another partition.
    """
    chunks = (
        df.where(f"{count_col} > 0")
        .withColumn(
            "_length", F.expr(f"greatest({_MIN_CHUNK_SIZE}, ceil(sqrt({count_col})))")
        )
        .withColumn(
            "_start", F.expr(f"explode(sequence(0L, {count_col} - 1, _length))")
        )
    )
    copy_no = F.expr(
        f"explode(sequence(_start, least(_start + _length, {count_col}) - 1))"
    )
    return (
        repartition_for_fanout(chunks, [*keys, "_start"])
        .withColumn("copy_no", copy_no)
        .drop("_length", "_start")
    )


def _with_salt(
    skewed_df: DataFrame, other_df: DataFrame, slicing: Slicing, salt_col: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt ``skewed_df`` and replicate ``other_df`` for each salt. Return both and the extra join key, if any."""
    if not slicing.crowded:
        return skewed_df, other_df, []
    # There is at most one hot key per slice, which bounds the size of this broadcast table.
    salt_counts = [
        (key_hash, round(n_slices * _SALTS_PER_SLICE))
        for key_hash, n_slices in slicing.crowded.items()
    ]
    hot_keys = F.broadcast(
        create_small_df(
            skewed_df.sparkSession, salt_counts, "_hash bigint, _n_salts int"
        )
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(hot_keys, F.expr(f"{slicing.key_hash} = _hash"), "left").fillna(
            1, "_n_salts"
        )

    # The partition id spreads identical rows across salts and, unlike a random number, is stable across task retries.
    row_salt = F.pmod(F.hash(*skewed_df.columns, F.spark_partition_id()), "_n_salts")
    all_salts = F.expr("explode(sequence(0, _n_salts - 1))")
    salted = with_salt_count(skewed_df).select(
        *skewed_df.columns, row_salt.alias(salt_col)
    )
    return (
        salted,
        with_salt_count(other_df).select(*other_df.columns, all_salts.alias(salt_col)),
        [salt_col],
    )
