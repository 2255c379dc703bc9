"""Text columns as flat byte arrays, so numpy can work on many documents at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled in one numpy step.  It bounds a task's temporary memory;
# a single longer text makes a step of its own.
STEP_BYTES = 2_000_000


def steps(texts: pa.Array, most_bytes: int = STEP_BYTES) -> Iterator[pa.Array]:
    """Cuts a column into runs of whole texts of at most ``most_bytes`` together."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    at, done = 0, 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, done + most_bytes, "right")))
        yield texts.slice(at, to - at)
        at, done = to, int(ends[to - 1])


def padded_bytes(texts: pa.Array, pad: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, each after ``pad`` zero bytes.

    Returns the bytes, where each text starts, and its length; NULL is empty.
    The zeros keep look-back windows from reaching into the text before.
    """
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lengths = np.diff(offsets)
    starts = np.cumsum(lengths + pad) - lengths
    out = np.zeros(int(lengths.sum()) + pad * (len(texts) + 1), np.uint8)
    for start, offset, length in zip(starts.tolist(), offsets.tolist(), lengths.tolist()):
        out[start:start + length] = data[offset:offset + length]
    return out, starts, lengths
