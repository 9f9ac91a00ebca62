"""Content-defined chunking: chunk boundaries depend on local content rather than byte offsets.

An insertion therefore changes only the surrounding chunks and leaves later ones intact. The
rolling hash and its normalisation follow Xia et al., "FastCDC" (2016).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from deskmart.llm.arrays import iter_text_batches, mix64

_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_HASH_BITS = 16


def gear_hashes(data: bytes) -> np.ndarray:
    """Return the 16-bit rolling hash `hash = (hash << 1) + gear[byte]` after each byte.

    A byte is shifted out after 16 steps, so doubling the window four times computes every value.
    """
    hashes = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for window in (1, 2, 4, 8):
        hashes[window:] += hashes[:-window] << window
    return hashes


@dataclass(frozen=True)
class Chunker:
    """Splits text where the top `bits` bits of the gear hash are zero, within chunk size limits.

    To narrow the chunk size distribution, `normalisation` extra bits are tested until a chunk
    reaches `normal` bytes, and that many fewer afterwards.
    """

    shortest: int
    normal: int
    longest: int
    bits: int
    normalisation: int = 0

    def __post_init__(self) -> None:
        # The minimum size keeps a boundary independent of bytes before its chunk, so texts can be
        # concatenated and hashed together.
        if not _HASH_BITS <= self.shortest <= self.normal <= self.longest:
            raise ValueError(
                f"chunk lengths must ascend from at least {_HASH_BITS}: {self}"
            )

    def split(self, texts: Iterable[bytes]) -> Iterator[list[bytes]]:
        """Yield the list of chunks for each text.

        Only the last chunk of a text may be below the minimum size. An empty text has no chunks.
        """
        for batch in iter_text_batches(texts):
            data = b"".join(batch)
            hashes = gear_hashes(data)
            strict_cuts = (
                hashes < 1 << _HASH_BITS - self.bits - self.normalisation
            ).tobytes()
            loose_cuts = (
                hashes < 1 << _HASH_BITS - self.bits + self.normalisation
            ).tobytes()
            start = 0
            for text in batch:
                yield self._chunks(
                    data, start, start + len(text), strict_cuts, loose_cuts
                )
                start += len(text)

    def _chunks(
        self, data: bytes, start: int, end: int, strict_cuts: bytes, loose_cuts: bytes
    ) -> list[bytes]:
        """Split `data[start:end]` into chunks.

        `strict_cuts` and `loose_cuts` are 1 at each byte of `data` that may end a chunk.
        """
        chunks = []
        min_offset = self.shortest - 1
        normal_size = self.normal
        max_size = self.longest
        while start < end:
            cut = (
                strict_cuts.find(1, start + min_offset, start + normal_size) + 1
                or loose_cuts.find(1, start + normal_size, start + max_size) + 1
                or start + max_size
            )
            chunks.append(data[start : cut if cut < end else end])
            start = cut
        return chunks
