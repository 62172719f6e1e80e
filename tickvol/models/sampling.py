"""Deterministic row sampling for bagging and GOSS.

Each row is sampled independently using a hash of its key, the boosting round and the seed. Sampling is therefore
stateless, independent of partitioning, and reproducible across task retries, clusters and later audits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickvol.models.params import BoostingParams

# GOSS: fractions of the total weight kept from the largest residuals and sampled from the remaining rows.
GOSS_TOP, GOSS_REST = 0.2, 0.1

# Residual magnitudes are binned by exponent and the top five mantissa bits, giving about 3% relative precision.
_SIZE_SHIFT, _N_SIZES = 47, 1024
# SplitMix64 mixing constants.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def sampling_key(key_cols: Sequence[str]) -> Column:
    """Hash the key columns for sampling. An ID hashes to the same value regardless of its integer type."""
    return F.xxhash64(*(F.col(f"`{name}`").cast("string") for name in key_cols))


class RoundSample(NamedTuple):
    """Row sampling for one boosting round. GOSS always keeps rows with absolute residual >= ``least_large``."""

    params: BoostingParams
    seed: int
    round_no: int
    least_large: float = math.inf

    @property
    def least_chance(self) -> float:
        return float(
            np.min(self._replace(least_large=math.inf).chance(np.array([-1.0, 1.0])))
        )

    def chance(self, residual: np.ndarray) -> np.ndarray:
        if self.params.boosting == "goss":
            return np.where(
                np.abs(residual) >= self.least_large, 1.0, GOSS_REST / (1 - GOSS_TOP)
            )
        fraction_by_sign = np.array(
            [self.params.neg_bagging_fraction, self.params.pos_bagging_fraction]
        )
        return (self.params.bagging_fraction * fraction_by_sign).take(residual > 0)

    def lots(self, keys: np.ndarray) -> np.ndarray:
        """Map each ``sampling_key`` to a uniform value in [0, 1). A row is sampled if this is below its probability."""
        hashes = keys.view(np.uint64) + np.random.SeedSequence(
            [self.seed, self.round_no]
        ).generate_state(1, np.uint64)
        for shift, multiplier in _MIX_STEPS:
            hashes = (hashes ^ hashes >> np.uint64(shift)) * np.uint64(multiplier)
        return (hashes >> np.uint64(11)).view(np.int64) * 2.0**-53

    def emphasis(self, keys: np.ndarray, residual: np.ndarray) -> np.ndarray | float:
        """Return weight multipliers that keep sums unbiased: the inverse probability for sampled rows, otherwise 0."""
        if not self.params.samples_rows:
            return 1.0
        probability = self.chance(residual)
        return (self.lots(keys) < probability) / probability


def residual_magnitude_histogram(
    residual: np.ndarray, weight: np.ndarray, reach: float
) -> np.ndarray:
    """Return the total weight in each residual magnitude bin. ``reach`` is an upper bound on the magnitudes."""
    histogram = np.zeros(_N_SIZES, weight.dtype)
    bin_indices = (np.abs(residual).view(np.int64) >> _SIZE_SHIFT) - _min_magnitude_bin(
        reach
    )
    np.add.at(histogram, bin_indices.clip(0, _N_SIZES - 1), weight)
    return histogram


def least_large(histogram: np.ndarray, reach: float) -> float:
    """Return the magnitude threshold for the top ``GOSS_TOP`` of the weight in a ``residual_magnitude_histogram``."""
    n_bins_above = np.searchsorted(histogram[::-1].cumsum(), GOSS_TOP * histogram.sum())
    return float(
        np.int64(
            max(_min_magnitude_bin(reach) + _N_SIZES - 1 - n_bins_above, 0)
            << _SIZE_SHIFT
        ).view(float)
    )


def _min_magnitude_bin(reach: float) -> int:
    return int(np.float64(reach).view(np.int64) >> _SIZE_SHIFT) - _N_SIZES + 1
