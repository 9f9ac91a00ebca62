"""Feature hashing for text, producing sparse rows for linear classifiers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from deskmart.llm.arrays import (
    iter_texts,
    iter_text_batches,
    mix64,
    sliding_byte_view,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from deskmart.llm.frames import utf8

_BLANK, _WORD, _SYMBOL = 0, 1, 2
_CHAR_CLASSES = bytes(
    _WORD if byte > 0x7F or chr(byte).isalnum() else _BLANK if byte <= 0x20 else _SYMBOL
    for byte in range(256)
)
_CHAR_CLASSES_WITHOUT_SYMBOLS = _CHAR_CLASSES.replace(bytes([_SYMBOL]), bytes([_BLANK]))
_PREFIX_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with `size` rows, stored as sorted COO entries (`row`, `index`, `value`)."""

    size: int
    row: np.ndarray
    index: np.ndarray
    value: np.ndarray

    @classmethod
    def counting(
        cls, num_rows: int, rows: np.ndarray, hashes: np.ndarray, bits: int
    ) -> SparseRows:
        """Count the hashes in each row, using the top `bits` bits as the feature index."""
        keys = np.sort(rows << bits | (hashes >> 64 - bits).view(np.int64))
        run_starts = find_run_starts(keys)
        distinct_keys = keys[run_starts]
        counts = np.diff(run_starts, append=len(keys))
        return cls(
            num_rows, distinct_keys >> bits, distinct_keys & (1 << bits) - 1, counts
        )

    @classmethod
    def stacked(cls, matrices: Sequence[SparseRows]) -> SparseRows:
        """Stack one or more matrices vertically."""
        row_offsets = lengths_to_offsets([matrix.size for matrix in matrices])
        return cls(
            int(row_offsets[-1]),
            np.concatenate(
                [matrix.row + offset for matrix, offset in zip(matrices, row_offsets)]
            ),
            np.concatenate([matrix.index for matrix in matrices]),
            np.concatenate([matrix.value for matrix in matrices]),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.index] * self.value, self.size)

    def weighted_sum(self, row_weights: np.ndarray, num_features: int) -> np.ndarray:
        """Return the sum of all rows, weighted by `row_weights`."""
        return np.bincount(self.index, row_weights[self.row] * self.value, num_features)

    def offsets(self) -> np.ndarray:
        """Return CSR row pointers: each row's start offset, followed by the total entry count."""
        return np.searchsorted(self.row, np.arange(self.size + 1))


class Tokens:
    """The tokens in a batch of texts: words and, if `symbols` is set, runs of symbols.

    A word consists of ASCII letters, digits and any non-ASCII characters.
    """

    def __init__(self, texts: Sequence[bytes], *, symbols: bool):
        data = b" ".join([b"", *texts, bytes(8)])
        char_classes = np.frombuffer(
            data.translate(_CHAR_CLASSES if symbols else _CHAR_CLASSES_WITHOUT_SYMBOLS),
            "u1",
        )
        boundaries = np.flatnonzero(char_classes[1:] != char_classes[:-1]) + 1
        self._eights = sliding_byte_view(data, "<u8")
        self._starts = boundaries[char_classes[boundaries] != _BLANK]
        self.lengths = boundaries[char_classes[boundaries - 1] != _BLANK] - self._starts
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        self.per_text = np.diff(np.searchsorted(self._starts, text_offsets))
        self.text = np.repeat(np.arange(len(texts)), self.per_text)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full token, computed in 8-byte blocks."""
        hashes = self._hashed(self._starts, self.lengths)
        long_idx = np.flatnonzero(self.lengths > 8)
        extra_blocks = (self.lengths[long_idx] - 1) // 8
        token_idx = np.repeat(long_idx, extra_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_idx), extra_blocks)
        block_hashes = self._hashed(
            self._starts[token_idx] + offsets, self.lengths[token_idx] - offsets
        )
        np.add.at(hashes, token_idx, mix64(block_hashes + offsets.view(np.uint64)))
        return hashes

    def stem_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and prefix hash of each token longer than `length` bytes.

        `length` is the prefix length and must be at most 8.
        """
        long_idx = np.flatnonzero(self.lengths > length)
        return (
            self.text[long_idx],
            self._hashed(self._starts[long_idx], length) * _GOLDEN_RATIO,
        )

    def _hashed(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(self._eights[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into one hash per pair."""
    return mix64(first * _GOLDEN_RATIO + second)


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def sum_weights_by_index(entries: DataFrame, num_features: int) -> np.ndarray:
    """Sum `weight` by `index` in Spark and return the result as a dense vector.

    At most `num_features` rows are collected to the driver.
    """
    sums = entries.groupBy("index").agg(F.sum("weight").alias("weight")).toArrow()
    vector = np.zeros(num_features)
    vector[sums["index"].to_numpy()] = sums["weight"].to_numpy()
    return vector


def predict_probability(
    text: Column | str, logits_fn: Callable[[list[bytes]], np.ndarray]
) -> Column:
    """Score `text` with `logits_fn` and return a probability column. Requires no shuffle."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch_logits = map(logits_fn, iter_text_batches(iter_texts(texts)))
        return pa.array(sigmoid(np.concatenate([np.empty(0), *batch_logits])))

    return score(utf8(text))
