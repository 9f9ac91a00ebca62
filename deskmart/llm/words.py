"""Dictionary-encode texts by word so that a tokenizer processes each distinct word only once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from deskmart.llm.arrays import (
    iter_text_batches,
    sliding_byte_view,
    lengths_to_offsets,
    find_run_starts,
)


class LongWordSplitter(NamedTuple):
    """Splits words longer than `size` bytes into chunks of roughly that size.

    `borders_in` returns the byte offsets at which a word may be split, in ascending order.
    """

    size: int
    borders_in: Callable[[bytes], np.ndarray]

    def cuts(self, word: bytes) -> np.ndarray:
        boundaries = self.borders_in(word)
        return boundaries[find_run_starts(boundaries // self.size)]


class Words:
    """One or more texts, split losslessly into dictionary-encoded words.

    `boundary_table` is indexed by a byte pair (little-endian uint16) and says whether to split
    between the two bytes. If given, `splitter` further splits words that are still too long.
    """

    def __init__(
        self,
        texts: Iterable[bytes],
        boundary_table: np.ndarray,
        splitter: LongWordSplitter | None = None,
    ):
        words, self._firsts = zip(
            *(
                _split_words(batch, boundary_table, splitter)
                for batch in iter_text_batches(texts)
            )
        )
        encoded = [
            chunk
            for chunk in pa.chunked_array(words).dictionary_encode().chunks
            if len(chunk)
        ]
        self.vocabulary = encoded[-1].dictionary if encoded else words[0]
        self._codes = [chunk.indices for chunk in encoded]

    def spelt(self, replacements: pa.Array) -> Iterator[pa.Array]:
        """Yield batches of texts, mapping each vocabulary word to its entry in `replacements`."""
        codes = iter(self._codes)
        for word_offsets in self._firsts:
            words = replacements.take(
                next(codes) if word_offsets[-1] else word_offsets[:0]
            )
            _, byte_offsets, data = words.buffers()
            yield binary_array(
                data, np.frombuffer(byte_offsets, np.int32)[word_offsets]
            )


def binary_array(data: bytes | np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array of the slices between `offsets`, without copying `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _split_words(
    texts: list[bytes], boundary_table: np.ndarray, splitter: LongWordSplitter | None
) -> tuple[pa.Array, np.ndarray]:
    """Return the words of `texts` and their offsets: each text's first word index, then the total.

    The words are copied into Arrow's memory pool so that derived arrays can reuse that memory.
    """
    data = b"".join(texts)
    offsets = lengths_to_offsets(list(map(len, texts)))
    is_boundary = boundary_table.take(sliding_byte_view(b" " + data + b" ", "<u2"))
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    if splitter and len(
        long_word_indices := np.flatnonzero(np.diff(starts) > splitter.size)
    ):
        for start, end in zip(starts[long_word_indices], starts[long_word_indices + 1]):
            is_boundary[start + splitter.cuts(data[start:end])] = True
        starts = np.flatnonzero(is_boundary)
    return pa.concat_arrays([binary_array(data, starts)]), starts.searchsorted(offsets)
