"""Serialize many short strings or lists into one compressed blob, which is far smaller to shuffle than a row each."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

from tickvol.llm.arrays import (
    make_binary_array,
    flatten_strings,
    make_list_array,
    sizes_to_offsets,
    value_lengths,
)

_INT_DTYPE = np.dtype("<i4")


def pack_strings(strings: pa.Array) -> bytes:
    """Serialize non-null strings into a compressed blob."""
    return _pack(value_lengths(strings), flatten_strings(strings)[0].tobytes())


def unpack_strings(parcel: bytes) -> pa.Array:
    offsets, data = _unpack(parcel)
    return make_binary_array(data, offsets).view(pa.string())


def pack_lists(int_lists: pa.ListArray) -> bytes:
    """Serialize non-null lists of 32-bit integers into a compressed blob."""
    return _pack(
        value_lengths(int_lists), _to_byte_planes(int_lists.flatten().to_numpy())
    )


def unpack_lists(parcel: bytes) -> pa.ListArray:
    offsets, data = _unpack(parcel)
    return make_list_array(_from_byte_planes(data), offsets)


def _pack(sizes: np.ndarray, payload: bytes) -> bytes:
    return zstandard.compress(
        len(sizes).to_bytes(_INT_DTYPE.itemsize, "little")
        + _to_byte_planes(sizes)
        + payload,
        1,
    )


def _unpack(parcel: bytes) -> tuple[np.ndarray, np.ndarray]:
    count, body = np.split(
        np.frombuffer(zstandard.decompress(parcel), np.uint8), [_INT_DTYPE.itemsize]
    )
    sizes, payload = np.split(
        body, [_INT_DTYPE.itemsize * count.view(_INT_DTYPE).item()]
    )
    return sizes_to_offsets(_from_byte_planes(sizes)), payload


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Group bytes by their position in each integer, so the high bytes of small values form compressible runs."""
    return (
        values.astype(_INT_DTYPE)
        .view(np.uint8)
        .reshape(-1, _INT_DTYPE.itemsize)
        .T.tobytes()
    )


def _from_byte_planes(data: np.ndarray) -> np.ndarray:
    return np.column_stack(np.split(data, _INT_DTYPE.itemsize)).ravel().view(_INT_DTYPE)
