"""Release a Python worker's freed memory to the operating system.

Spark reuses its workers. The Arrow and libc allocators each retain freed memory and cannot share it, so a worker
would otherwise hold the sum of their peak usage across all earlier tasks, even while idle.
"""

from __future__ import annotations

import ctypes
import mmap
import sys
import time
from pathlib import Path

import pyarrow as pa

# RSS growth below this does not trigger a release, which avoids overhead when processing many small groups.
_RSS_GROWTH_TOLERANCE_BYTES = 16 << 20
# Also release periodically: memory in use at the last release, such as a broadcast, may be freed without RSS growth.
_RELEASE_INTERVAL_SECONDS = 1.0

_settled_bytes, _settled_at = 0, 0.0


def release_freed_memory() -> None:
    """Release unused allocator memory, unless the last release was recent and RSS has barely grown since."""
    global _settled_bytes, _settled_at
    if (
        _resident_bytes() > _settled_bytes + _RSS_GROWTH_TOLERANCE_BYTES
        or time.monotonic() > _settled_at + _RELEASE_INTERVAL_SECONDS
    ):
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(ctypes.c_size_t(0))
        _settled_bytes, _settled_at = _resident_bytes(), time.monotonic()


def _resident_bytes() -> int:
    try:
        return int(Path("/proc/self/statm").read_bytes().split()[1]) * mmap.PAGESIZE
    except OSError:
        return 0
