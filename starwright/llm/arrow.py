"""Arrow columns of byte strings as one piece of memory."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def joined(column: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """All bytes of a binary column without NULLs, one value after the other, and each value's length."""
    if not len(column):
        return pa.py_buffer(b""), np.zeros(0, np.int64)
    _, offsets, data = column.buffers()
    places = np.frombuffer(offsets, "<i4")[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return (data or pa.py_buffer(b""))[places[0] : places[-1]], np.diff(places)


def binaries(data: bytes | np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column whose values stand one after the other in ``data``."""
    offsets = np.append(0, ends).astype("<i4")
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
