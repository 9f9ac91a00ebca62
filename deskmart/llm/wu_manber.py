"""Multi-pattern matching based on Wu and Manber, "A Fast Algorithm for Multi-Pattern
Searching" (1994). Symbols are integers, so a pattern can be a sequence of word ids."""

from __future__ import annotations

import numpy as np

from deskmart.llm.arrays import concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BITS = 32

# Number of text positions scanned per cursor. All cursors advance in one vectorized step.
_CURSOR_POSITIONS = 64


class WuManber:
    """Wu-Manber shift and hash tables for equal-length patterns, given as the rows of a matrix."""

    def __init__(self, patterns: np.ndarray):
        num_patterns, self.length = patterns.shape
        self._patterns = patterns
        self._block = min(3, (self.length + 1) // 2)
        self._table_bits = (8 * patterns.size).bit_length()

        # Shift table: how far a window can safely advance, given its last block of symbols.
        symbols = patterns.ravel()
        ends = np.arange(1, num_patterns + 1) * self.length
        max_shift = min(self.length - self._block + 1, 255)
        self._shifts = np.full(1 << self._table_bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._block_hashes(symbols, ends - shift)] = shift

        keys = self._bucket_keys(symbols, ends)
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern row index of every match in `text`."""
        ends = self.possible_ends(text)
        keys = self._bucket_keys(text, ends)
        bucket_starts = self._keys.searchsorted(keys)
        sizes = self._keys.searchsorted(keys, "right") - bucket_starts
        starts = np.repeat(ends - self.length, sizes)
        pattern_ids = self._by_bucket[concat_ranges(bucket_starts, sizes)]
        for offset in range(self.length):
            is_match = text[starts + offset] == self._patterns[pattern_ids, offset]
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def possible_ends(self, text: np.ndarray) -> np.ndarray:
        """Return candidate match end offsets, using the shift table to skip most positions."""
        cursors = np.arange(self.length, len(text) + 1, _CURSOR_POSITIONS)
        limits = np.minimum(cursors + _CURSOR_POSITIONS, len(text) + 1)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._block_hashes(text, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < limits
            cursors = cursors[in_bounds]
            limits = limits[in_bounds]
        return np.concatenate(candidates)

    def _block_hashes(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash_windows(symbols, ends - self._block, self._block, self._table_bits)

    def _bucket_keys(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build keys from the last block's hash (the bucket) and the prefix hash (to narrow it)."""
        prefix_hashes = _hash_windows(
            symbols, ends - self.length, self.length - self._block, _PREFIX_BITS
        )
        return self._block_hashes(symbols, ends) << _PREFIX_BITS | prefix_hashes


def _hash_windows(
    symbols: np.ndarray, starts: np.ndarray, length: int, bits: int
) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = (
            hashes + symbols[starts + offset].astype(np.uint64)
        ) * _HASH_MULTIPLIER
    return (hashes >> 64 - bits).view(np.int64)
