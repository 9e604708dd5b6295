"""Reduce the memory footprint of Python workers between tasks."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa

# malloc_trim is only available in glibc.
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def release_freed_memory() -> None:
    """Return freed memory pages to the operating system.

    Spark keeps idle workers alive and allocators retain freed memory, so an executor would otherwise hold the peak
    memory of all its workers at once.
    """
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(0)
