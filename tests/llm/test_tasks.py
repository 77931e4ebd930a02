"""Tests for Python worker memory retention between batches."""

from __future__ import annotations

import mmap
from pathlib import Path

import numpy as np
import pyarrow as pa

from banklake.llm.tasks import release_memory


def get_rss_bytes() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_release_memory_returns_fragmented_free_memory_to_os():
    allocator = pa.default_memory_pool().backend_name
    arrays = [np.ones(2**16, np.uint8) for _ in range(2**10)]
    live_arrays = arrays[31::32]
    arrays.clear()
    rss_before = get_rss_bytes()
    release_memory()
    assert rss_before - get_rss_bytes() > 40 * 2**20
    assert (
        all(map(np.all, live_arrays))
        and pa.default_memory_pool().backend_name == allocator
    )
