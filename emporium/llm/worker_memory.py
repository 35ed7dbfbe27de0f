"""Giving memory back when a task ends.

Spark keeps Python workers for later tasks. Without this, each would go on
holding the most memory that any of its tasks needed.
"""

from __future__ import annotations

import ctypes
import gc

import pyarrow as pa


def release_memory() -> None:
    """Return memory that is free but still held by the allocators to the system, where these can."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
