"""Small NumPy and Arrow idioms for working on many rows at once inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The constants of the SplitMix64 generator. The first also serves as the base of rolling hashes.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scatter integers over all 64 bits. Different values stay different."""
    mixed = values.astype(np.uint64) + HASH_BASE
    for shift, factor in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= factor
    return mixed ^ (mixed >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes start, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of consecutive runs of these sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first does."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def first_indices_and_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, the index of the first that equals it, and how many do."""
    order = np.argsort(values)
    heads = np.flatnonzero(is_run_start(values[order]))
    sizes = np.diff(heads, append=len(values))
    first = np.empty_like(order)
    count = np.empty_like(order)
    first[order] = np.repeat(np.minimum.reduceat(order, heads), sizes)
    count[order] = np.repeat(sizes, sizes)
    return first, count


def is_first_in_row(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash is the first of its value in its row."""
    first, _ = first_indices_and_counts(hashes + mix64(rows))
    return first == np.arange(len(rows))


def find_sorted(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search: whether each value is in the sorted ``table``, and where it is or would go."""
    places = np.searchsorted(table, values)
    found = (
        table.take(places, mode="clip") == values
        if len(table)
        else np.zeros(len(values), bool)
    )
    return found, places


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The little-endian 64-bit number that starts at each byte and at the end. Zeros follow the end."""
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


def value_lengths(column: pa.Array) -> np.ndarray:
    """Bytes per string, or elements per list; 0 for null."""
    measure = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return measure(column).fill_null(0).to_numpy()


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings, end to end, and the offsets of the strings in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def make_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column that holds the raw bytes of ``values[offsets[i] : offsets[i + 1]]`` in row i."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """A list column that holds ``values[offsets[i] : offsets[i + 1]]`` in row i."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive slices whose sizes, without their last row, total less than ``limit``."""
    cuts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit)) + 1
    return (
        slice(start, stop) for start, stop in pairwise([0, *cuts.tolist(), len(sizes)])
    )
