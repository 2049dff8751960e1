"""Rows that carry many numbers each, so that a shuffle moves little more than these."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """``values[bounds[k]:bounds[k + 1]]`` as the bytes of entry k."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def joined(column: pa.ChunkedArray, of: type) -> np.ndarray:
    """The numbers of all entries, one after another."""
    return np.frombuffer(b"".join(column.to_pylist()), of)
