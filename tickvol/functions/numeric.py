"""Checks for NaN and infinity, and sums that are independent of row order."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_LIMB_BASE = 2.0**20


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_finite(col: ColumnOrName) -> Column:
    """Return whether a floating-point value is neither NaN nor infinite, or null for null input."""
    return F.abs(col) < math.inf


def is_positive(col: ColumnOrName) -> Column:
    """Return whether a value is finite and positive, or null for null input. Spark sorts NaN above infinity."""
    col = as_column(col)
    return (col > 0) & (col < math.inf)


def stable_sum(col: ColumnOrName) -> Column:
    """Aggregate function: return a sum of doubles that is independent of row order and partitioning.

    The low-order bits of a plain sum depend on the order of addition, which can change tie-breaks and tree
    splits between runs. This splits each term into an integer part, two 20-bit fractional limbs and a
    remainder. The limbs are summed as 64-bit integers, which supports up to 2**44 rows. The integer parts sum
    exactly up to 2**53, and the remainders' rounding error is far below the result's least significant bit.
    """
    col = as_column(col)
    integer_part = F.rint(col)
    fraction = F.nanvl(col - integer_part, F.lit(0.0))
    high_limb = F.rint(fraction * _LIMB_BASE)
    both_limbs = F.rint(fraction * _LIMB_BASE**2)
    limb_sum = (
        F.sum(high_limb.cast("bigint")) / _LIMB_BASE
        + F.sum((both_limbs - high_limb * _LIMB_BASE).cast("bigint")) / _LIMB_BASE**2
    )
    return F.sum(integer_part) + (
        limb_sum + F.sum(fraction - both_limbs / _LIMB_BASE**2)
    )


def stable_partial_sums(terms: np.ndarray) -> list[float]:
    """Return an array's four ``stable_sum`` partial sums. Merging them is order-independent up to 2**34 terms."""
    integer_part = np.rint(terms)
    if not np.isfinite(integer_sum := integer_part.sum()):
        return [integer_sum, 0.0, 0.0, 0.0]
    fraction = terms - integer_part
    high_limb = np.rint(fraction * _LIMB_BASE)
    both_limbs = np.rint(fraction * _LIMB_BASE**2)
    return [
        integer_sum,
        high_limb.sum(),
        (both_limbs - high_limb * _LIMB_BASE).sum(),
        (fraction - both_limbs / _LIMB_BASE**2).sum(),
    ]


def combine_partial_sums(partial_sums: Sequence[float]) -> float:
    """Combine the output of ``stable_partial_sums`` into a single total."""
    integer_sum, high_limb_sum, low_limb_sum, remainder_sum = partial_sums
    return integer_sum + (
        high_limb_sum / _LIMB_BASE + low_limb_sum / _LIMB_BASE**2 + remainder_sum
    )


def stable_mean(col: ColumnOrName) -> Column:
    """Aggregate function: return an order-independent mean. The result is exact when all values are equal."""
    min_value = F.min(col)
    return F.when(min_value == F.max(col), min_value).otherwise(
        F.try_divide(stable_sum(col), F.count(col))
    )
