"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

A segment is laid out as follows. All numbers are little-endian.

    "PFR1" | u32 number of values | u32 byte offset of each block | blocks

A block holds 128 values; the last block is padded with its last value.

    u32 minimum | u8 width | u8 number of exceptions | u8 bytes per exception
    the low ``width`` bits of each residual (value minus minimum), least significant bit first
    the u8 position of each exception (a residual that needs more than ``width`` bits)
    the remaining high bits of each exception
"""

from __future__ import annotations

import math

import numpy as np

from tickvol.llm.arrays import sliding_uint64, sizes_to_offsets, positions_in_runs

MAGIC = b"PFR1"
BLOCK = 128

_HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("n_exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)


def encode(values: np.ndarray, percentile: float = 90.0) -> bytes:
    """Encode ``values`` as one segment. Each block's bit width fits the given percentile of its residuals."""
    if not 0 < percentile <= 100:
        raise ValueError("the percentile must be above 0 and at most 100")
    blocks = (
        np.append(values, np.repeat(values[-1:], -len(values) % BLOCK))
        .astype("<u4")
        .reshape(-1, BLOCK)
    )
    minimum = blocks.min(axis=1)
    residuals = blocks - minimum[:, None]
    sorted_residuals = np.sort(residuals, axis=1)
    width = _bit_length(sorted_residuals[:, math.ceil(BLOCK * percentile / 100) - 1])
    exception_bytes = (_bit_length(sorted_residuals[:, -1]) - width + 7) // 8
    block, position = np.divmod(
        np.flatnonzero(residuals > ((1 << width) - 1).astype(np.uint32)[:, None]), BLOCK
    )
    n_exceptions = np.bincount(block, minlength=len(blocks))

    sizes = (
        _HEADER_DTYPE.itemsize
        + width * BLOCK // 8
        + n_exceptions * (1 + exception_bytes)
    )
    bounds = 8 + 4 * len(blocks) + sizes_to_offsets(sizes)
    block_offsets = bounds[:-1]
    out = np.zeros(bounds[-1], np.uint8)
    out[: bounds[0]] = np.frombuffer(
        MAGIC + np.append(len(values), block_offsets).astype("<u4").tobytes(), np.uint8
    )
    headers = np.rec.fromarrays(
        [minimum, width, n_exceptions, exception_bytes], dtype=_HEADER_DTYPE
    )
    out[_span_indices(block_offsets, _HEADER_DTYPE.itemsize)] = np.frombuffer(
        headers.tobytes(), np.uint8
    )

    for n_bits in np.unique(width):
        all_bits = np.unpackbits(
            residuals[width == n_bits].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)
        packed = np.packbits(all_bits[:, :n_bits].ravel(), bitorder="little")
        out[
            _span_indices(
                block_offsets[width == n_bits] + _HEADER_DTYPE.itemsize,
                n_bits * BLOCK // 8,
            )
        ] = packed

    _, position_offsets, high_offsets = _exception_layout(block_offsets, headers)
    out[position_offsets] = position
    high_bits = residuals[block, position] >> width[block]
    for byte in range(exception_bytes.max(initial=0)):
        has_byte = exception_bytes[block] > byte
        out[high_offsets[has_byte] + byte] = high_bits[has_byte] >> 8 * byte & 0xFF
    return out.tobytes()


def decode(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in ``[start, stop)``, using the block offset index to read only the required blocks."""
    if segment[:4] != MAGIC:
        raise ValueError("this is not a segment of patched frame-of-reference blocks")
    start, stop, _ = slice(start, stop).indices(int.from_bytes(segment[4:8], "little"))
    block_offsets = np.frombuffer(segment, "<u4", -(-stop // BLOCK), offset=8)[
        start // BLOCK :
    ].astype(np.int64)
    data = np.frombuffer(segment, np.uint8)
    headers = data[_span_indices(block_offsets, _HEADER_DTYPE.itemsize)].view(
        _HEADER_DTYPE
    )
    words = sliding_uint64(data).view("<i8")
    width = headers["width"].astype(np.int64)

    bit_offsets = ((block_offsets + _HEADER_DTYPE.itemsize) * 8)[:, None] + width[
        :, None
    ] * np.arange(BLOCK)
    residuals = (
        words[bit_offsets >> 3] >> (bit_offsets & 7) & ((1 << width) - 1)[:, None]
    )
    block, position_offsets, high_offsets = _exception_layout(block_offsets, headers)
    high_bits = (
        words[high_offsets]
        & (1 << 8 * headers["exception_bytes"].astype(np.int64)[block]) - 1
    )
    residuals[block, data[position_offsets]] |= high_bits << width[block]
    values = (residuals.astype("<u4") + headers["minimum"][:, None]).ravel()
    return values[start % BLOCK :][: max(stop - start, 0)]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _span_indices(starts: np.ndarray, length: int) -> np.ndarray:
    return (starts[:, None] + np.arange(length)).ravel()


def _exception_layout(
    block_offsets: np.ndarray, headers: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each exception's block index and the byte offsets of its position and its high bits."""
    width, count, size = (
        headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
    )
    block = np.repeat(np.arange(len(block_offsets)), count)
    exception_idx = positions_in_runs(count)
    base_offset = (block_offsets + _HEADER_DTYPE.itemsize + width * BLOCK // 8)[block]
    return (
        block,
        base_offset + exception_idx,
        base_offset + count[block] + exception_idx * size[block],
    )
