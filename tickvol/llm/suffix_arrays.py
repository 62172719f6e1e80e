"""Vectorized construction of suffix arrays and longest common prefix (LCP) arrays for a single shard."""

from __future__ import annotations

import numpy as np

from tickvol.llm.arrays import sliding_uint64, is_run_start


def group_equal_windows(
    symbols: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and group the windows of ``width`` symbols that do not cross a text boundary in ``offsets``.

    Returns the window start positions in sorted window order, and dense zero-based group ids shared by equal windows.
    """
    suffix_array = build_suffix_array(symbols, width)
    group_ids = np.cumsum(build_lcp_array(symbols, suffix_array, width) < width)
    in_bounds = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(symbols)) >= width
    )[suffix_array]
    return suffix_array[in_bounds], np.cumsum(is_run_start(group_ids[in_bounds])) - 1


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions sorted by at least the first ``depth`` symbols, with ties broken by position.

    Uses prefix doubling as in Larsson and Sadakane, "Faster suffix sorting" (2007). A suffix's rank is the position
    where its group of tied suffixes starts. Each pass doubles the sorted prefix length by ordering each group by the
    ranks one prefix length ahead. Singleton groups are skipped in later passes.
    """
    n = len(symbols)
    rank_bits = n.bit_length()
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    prefix_len = max(1, min(depth, (63 - rank_bits) // symbol_bits))
    padded = np.append(symbols.astype(np.int64) + 1, np.zeros(prefix_len, np.int64))
    keys = np.zeros(n, np.int64)
    for offset in range(prefix_len):
        keys <<= symbol_bits
        keys |= padded[offset : offset + n]

    suffix_array = np.arange(n)
    slots = np.arange(n)
    suffixes = np.arange(n)
    rank = np.zeros(n + 1, np.int32)
    while len(slots):
        keys, order = _stable_sort(keys)
        suffix_array[slots] = suffixes = suffixes[order]
        if prefix_len >= depth:
            break
        is_start = is_run_start(keys)
        rank[suffixes] = group_ranks = np.maximum.accumulate(slots * is_start) + 1
        unsorted = np.flatnonzero(~(is_start & np.roll(is_start, -1)))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = group_ranks[unsorted] << rank_bits | rank.take(
            suffixes + prefix_len, mode="clip"
        )
        prefix_len *= 2
    return suffix_array


def build_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffix_array``, capped at ``max_lcp``.

    As in Kasai et al. (2001), suffixes are processed in text order and reuse the previous length: while a suffix and
    its predecessor both advance by one symbol, their LCP drops by one. Each such run needs only one comparison.
    """
    n = len(symbols)
    if not n:
        return suffix_array
    prev_suffix = np.empty(n, np.int64)
    prev_suffix[suffix_array] = np.append(n, suffix_array[:-1])
    is_reducible = (prev_suffix[1:] == prev_suffix[:-1] + 1) & (
        symbols[:-1] == symbols.take(prev_suffix[:-1], mode="clip")
    )
    run_ends = np.flatnonzero(~np.append(is_reducible, False))
    match_ends = run_ends + _compare(symbols, run_ends, prev_suffix[run_ends], max_lcp)
    return np.minimum(
        np.repeat(match_ends, np.diff(run_ends, prepend=-1)) - np.arange(n), max_lcp
    )[suffix_array]


def _compare(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Return the LCP length of each suffix pair, capped at ``max_lcp``, comparing eight bytes at a time."""
    words = sliding_uint64(symbols)
    itemsize = symbols.itemsize
    max_bytes = np.minimum(len(symbols) - np.maximum(left, right), max_lcp) * itemsize
    matched_bytes = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    while len(active):
        offset = matched_bytes[active]
        diff_bits = (
            words[left[active] * itemsize + offset]
            ^ words[right[active] * itemsize + offset]
        )
        matched_bytes[active] = offset = offset + (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        )
        active = active[(diff_bits == 0) & (offset < max_bytes[active])]
    return np.minimum(matched_bytes, max_bytes) // itemsize


def _stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted keys and their original indices. Uses a much faster plain sort if key and index fit in 63 bits."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & (1 << index_bits) - 1
