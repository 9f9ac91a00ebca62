"""Passage deduplication using digests of content-defined chunks.

Map-side aggregation leaves one row per distinct digest in each task, and the digest is never a
join key. A chunk that appears in a third of all documents therefore causes no skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, collect_list, ifnull, when

from deskmart.llm import spans
from deskmart.llm.arrays import (
    ARROW_SPANS,
    SPANS,
    iter_texts,
    iter_text_batches,
    lengths_to_offsets,
)
from deskmart.llm.chunking import Chunker
from deskmart.llm.frames import doc_id, select_ids_and_bytes, utf8, left_join_lookup

# Chunks average about 32 bytes, so a 50-word passage spans several regardless of its offset.
PASSAGE_CHUNKS = Chunker(shortest=16, normal=16, longest=128, bits=4)

_BATCH_TEXT_BYTES = 1 << 20


def remove_repeated_chunks(
    docs: DataFrame, *, chunker: Chunker = PASSAGE_CHUNKS, min_bytes: int = 100
) -> DataFrame:
    """Remove runs of consecutive chunks that all occur in documents with lower IDs.

    Runs shorter than `min_bytes` are kept as common phrases, unless they cover the whole document.
    Duplicates within a single document are also kept.
    Adds `removed` (byte spans), `n_removed` (removed byte count) and `kept` (remaining bytes).
    """

    def emit_chunk_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for texts in iter_text_batches(
                iter_texts(batch["text"]), _BATCH_TEXT_BYTES
            ):
                digests = list(map(_hash_chunks, chunker.split(texts)))
                chunk_doc_ids = np.repeat(
                    doc_ids[: len(texts)], list(map(len, digests))
                )
                high, low = np.concatenate(digests).T
                yield pa.record_batch(
                    {"high": high, "low": low, "doc_id": chunk_doc_ids}
                )
                doc_ids = doc_ids[len(texts) :]

    @arrow_udf(SPANS)
    def find_spans_to_remove(
        texts: pa.Array, canonical_digest_lists: pa.Array
    ) -> pa.Array:
        duplicate_spans = [
            (
                _find_duplicate_spans(chunks, digests.values.to_numpy(), min_bytes)
                if digests.is_valid
                else []
            )
            for chunks, digests in zip(
                chunker.split(iter_texts(texts)), canonical_digest_lists
            )
        ]
        return pa.array(duplicate_spans, ARROW_SPANS)

    # Half of the digest is enough to identify a chunk within its canonical (lowest-ID) document.
    canonical_chunks_df = (
        select_ids_and_bytes(docs)
        .where("doc_id IS NOT NULL")
        .mapInArrow(emit_chunk_digests, "high bigint, low bigint, doc_id bigint")
        .groupBy("high", "low")
        .agg(F.min("doc_id").alias("doc_id"))
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list("low").alias("kept"))
    )
    canonical_digests = when(doc_id().isNotNull(), ifnull("kept", array()))
    return (
        left_join_lookup(docs, canonical_chunks_df, doc_id=doc_id())
        .withColumn("removed", find_spans_to_remove(utf8(), canonical_digests))
        .transform(spans.cut_out)
    )


def _hash_chunks(chunks: list[bytes]) -> np.ndarray:
    """Return each chunk's 128-bit digest as a pair of int64 values."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, chunks)), "<i8").reshape(
        -1, 2
    )


def _find_duplicate_spans(
    chunks: list[bytes], canonical_digests: np.ndarray, min_bytes: int
) -> list[tuple[int, int]]:
    canonical_set = set(canonical_digests.tolist())
    is_duplicate = [
        digest not in canonical_set for digest in _hash_chunks(chunks)[:, 1].tolist()
    ]
    if not any(is_duplicate):
        return []
    run_boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
    offsets = lengths_to_offsets(list(map(len, chunks)))
    runs = offsets[run_boundaries].reshape(-1, 2)
    min_run_bytes = min(min_bytes, int(offsets[-1]))
    return [
        (start, end) for start, end in runs.tolist() if end - start >= min_run_bytes
    ]
