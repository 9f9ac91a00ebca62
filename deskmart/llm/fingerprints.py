"""Document fingerprints for measuring how much of one text is contained in another.

A fingerprint is the set of a text's content-defined chunks, each packed into one integer holding
56 bits of its digest and its length. Moved or shifted passages produce the same chunks, so they
still match. These are column functions and require no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    arrow_udf,
    ifnull,
    lit,
    lower,
    lpad,
    transform,
    try_divide,
)

from deskmart.llm.arrays import iter_texts, lengths_to_offsets, find_run_starts
from deskmart.llm.chunking import Chunker
from deskmart.llm.frames import utf8

NORMALISED_CHUNKS = Chunker(
    shortest=16, normal=32, longest=128, bits=4, normalisation=1
)

_LENGTH_BITS = 8
_LENGTH_MASK = (1 << _LENGTH_BITS) - 1


def fingerprint(
    text: Column | str = "text", chunker: Chunker = NORMALISED_CHUNKS
) -> Column:
    """Return a text's sorted, distinct chunk hashes, or an empty array for null or empty text."""
    if chunker.longest > _LENGTH_MASK:
        raise ValueError(f"a fingerprint holds chunks of at most {_LENGTH_MASK} bytes")

    @arrow_udf("array<bigint>")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = list(
            map(_distinct_chunk_hashes, chunker.split(iter_texts(texts)))
        )
        values = np.concatenate([np.empty(0, np.int64), *fingerprints])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, fingerprints))), values
        )

    return compute_fingerprints(utf8(text))


def containment(query: Column, reference: Column) -> Column:
    """Return the fraction (0 to 1) of the chunk bytes in `query` that also appear in `reference`.

    An empty fingerprint scores 1 against another empty fingerprint and 0 against any other.
    """
    shared_bytes = _sum_chunk_bytes(array_intersect(query, reference))
    return ifnull(
        try_divide(shared_bytes, _sum_chunk_bytes(query)),
        (query == reference).cast("double"),
    )


def fingerprint_to_hex(chunks: Column) -> Column:
    """Encode a fingerprint as a string with 16 lower-case hexadecimal digits per chunk."""
    return lower(array_join(transform(chunks, lambda x: lpad(F.hex(x), 16, "0")), ""))


def _distinct_chunk_hashes(chunks: list[bytes]) -> np.ndarray:
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, chunks)), "<i8")
    lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
    packed = np.sort(digests << _LENGTH_BITS | lengths)
    return packed[find_run_starts(packed)]


def _sum_chunk_bytes(chunks: Column) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(chunks, zero, lambda acc, x: acc + x.bitwiseAND(_LENGTH_MASK))
