"""NumPy and Arrow helpers shared by the operators' executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SPANS = "array<struct<start: int, end: int>>"
ARROW_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

# Small enough that arrays with one element per byte of a batch fit in the CPU cache.
_SLICE_BYTES = 128 << 10


def iter_texts(texts: Iterable[pa.Scalar]) -> Iterator[bytes]:
    """Lazily iterate over the values of an Arrow binary column."""
    return (text.as_py() for text in texts)


def iter_text_batches(
    texts: Iterable[bytes], target_bytes: int = _SLICE_BYTES
) -> Iterator[list[bytes]]:
    """Yield consecutive texts in batches of about `target_bytes`, without splitting any text."""
    batch, batch_bytes = [], 0
    for text in texts:
        batch.append(text)
        batch_bytes += len(text) + 1
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return indices of rows that differ from the previous row in any column, including row 0."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def sliding_byte_view(data: bytes | np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of `data` as overlapping `dtype` values with a one-byte stride."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )
