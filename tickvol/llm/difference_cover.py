"""Longest common extension (LCE) queries using a difference cover sample of the suffixes.

A difference cover is a set of residues whose pairwise differences include every residue. Any two positions can
therefore be shifted to sampled positions by a common offset below ``MODULUS`` (Burkhardt and Kärkkäinen, "Fast
lightweight suffix array construction and checking", 2003). Only the sampled suffixes, a fifth of the total, are
sorted. A query compares symbols directly up to that offset, then looks up the remaining length in a sparse table
over the samples' longest common prefix (LCP) array.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickvol.llm.suffix_arrays import build_lcp_array, build_suffix_array

# A perfect difference set: every nonzero difference occurs exactly once.
MODULUS, COVER = 31, (0, 1, 3, 8, 12, 18)

_IS_SAMPLE_AFTER = np.isin(
    np.add.outer(np.arange(MODULUS), np.arange(MODULUS)) % MODULUS, COVER
)
# For each pair of residues, the smallest offset that shifts both into the cover.
_STEPS_TO_SAMPLES = (_IS_SAMPLE_AFTER[:, None] & _IS_SAMPLE_AFTER).argmax(axis=2)


class ExtensionIndex:
    """Index for LCE queries over ``symbols``. Symbols must be non-negative, and the last one must be unique."""

    def __init__(self, symbols: np.ndarray):
        self._symbols = np.append(symbols, np.full(MODULUS, -1)).astype(np.int32)
        samples = np.concatenate(
            [np.arange(residue, len(symbols), MODULUS) for residue in COVER]
        )

        # The block ids of one residue class encode its sampled suffixes. The last id is unique and acts as a sentinel.
        blocks = sliding_window_view(self._symbols, MODULUS)[samples]
        block_ids = np.unique(
            blocks.view(f"V{blocks.strides[0]}").ravel(), return_inverse=True
        )[1].astype(np.int32)
        suffix_array = build_suffix_array(block_ids, len(block_ids))
        block_lcp = (
            MODULUS * build_lcp_array(block_ids, suffix_array, len(block_ids))[1:]
        )
        left = samples[suffix_array[:-1]] + block_lcp
        right = samples[suffix_array[1:]] + block_lcp

        self._rank = np.zeros(len(symbols), np.int32)
        self._rank[samples[suffix_array]] = np.arange(len(samples))
        self._minima = _build_sparse_table(
            block_lcp + self._compare(left, right, np.full(len(left), MODULUS))
        )

    def extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of positions. The positions in a pair must differ."""
        offsets = _STEPS_TO_SAMPLES[left % MODULUS, right % MODULUS]
        lengths = self._compare(left, right, offsets)
        at_sample = np.flatnonzero(lengths == offsets)
        left_rank, right_rank = (
            self._rank[positions[at_sample] + offsets[at_sample]]
            for positions in (left, right)
        )
        low = np.minimum(left_rank, right_rank)
        high = np.maximum(left_rank, right_rank)
        level = np.frexp(high - low)[1] - 1
        lengths[at_sample] += np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )
        return lengths

    def _compare(
        self, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(max_lengths)
        while len(active):
            active = active[
                self._symbols[left[active] + lengths[active]]
                == self._symbols[right[active] + lengths[active]]
            ]
            lengths[active] += 1
            active = active[lengths[active] < max_lengths[active]]
        return lengths


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a sparse table for range minimum queries: entry ``[k, i]`` is the minimum of ``values[i : i + 2**k]``."""
    table = np.tile(values.astype(np.int32), (max(len(values).bit_length(), 1), 1))
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table
