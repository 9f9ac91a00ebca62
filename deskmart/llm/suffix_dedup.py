"""Exact substring deduplication using a suffix array built only over candidate passages.

Addresses the task in Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
Duplicate passages are added to the suffix array once, under the first document that contains them.
Suffixes are sorted in multiple passes so that disk usage does not depend on the number of suffixes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    flatten,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    transform,
)

from deskmart.llm import spans
from deskmart.llm.difference_cover import repeated_spans
from deskmart.llm.frames import (
    doc_id,
    select_ids_and_bytes,
    let,
    count_text_bytes,
    text_key,
    left_join_lookup,
)
from deskmart.llm.shared_passages import select_pass_segments, find_shared_passages
from deskmart.operators.joins import union_all
from deskmart.sources import scratch

# Split shared text at one in this many anchors, so that copies mostly yield identical passages.
_ANCHORS_PER_PASSAGE = 8

# Suffixes outnumber anchors by roughly this factor, so an anchor bucket can cover more text.
_BLOCKS_PER_ANCHOR_BUCKET = 6

# Longer passages are split into overlapping chunks so that none can overflow a block.
_PASSAGE_WINDOWS = 4096

# Sorting needs about 15 bytes of disk per input byte, so each pass handles only this fraction of
# the corpus, unless that is too few blocks to justify the shuffle overhead of a pass.
_PASS_FRACTION = 1 / 24
_MIN_BLOCKS_PER_PASS = 16


def remove_repeated_substrings(
    docs: DataFrame, *, length: int = 50, block_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every substring of `length` bytes that also occurs in a document with a smaller id.

    Matches are computed on the original input, may overlap, and never cross document boundaries.
    Repeats within a single document are preserved. Adds `removed` (byte spans), `n_removed` (byte
    count) and `kept` (remaining bytes). A task sorts the suffixes of about `block_bytes` at a time.
    """
    if length < 1:
        raise ValueError("the length of a repeat must be positive")
    texts = (
        select_ids_and_bytes(docs)
        .where("doc_id IS NOT NULL")
        .withColumn("text_key", text_key())
    )
    bucket_bytes = _BLOCKS_PER_ANCHOR_BUCKET * block_bytes
    pass_bytes = max(
        _PASS_FRACTION * count_text_bytes(texts), _MIN_BLOCKS_PER_PASS * block_bytes
    )
    with scratch.temporary(docs.sparkSession) as persist:
        occurrences, owners, candidates = _find_candidate_passages(
            texts, length, bucket_bytes
        )
        num_passes = max(math.ceil(count_text_bytes(candidates) / pass_bytes), 1)
        repeats = union_all(
            _find_repeated_spans(candidates, length, block_bytes, i, num_passes)
            for i in range(num_passes)
        )
        removed = persist(_map_spans_to_documents(occurrences, owners, repeats))
    return spans.cut_out(
        left_join_lookup(docs, removed, doc_id=doc_id(), text_key=text_key())
    )


def _find_candidate_passages(
    texts: DataFrame, length: int, bucket_bytes: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return passage occurrences, each passage's owner (smallest id), and the segments to sort.

    Only segments that may also occur in a different passage need sorting; exact duplicates do not.
    """
    with scratch.temporary(texts.sparkSession) as persist:
        with scratch.temporary(texts.sparkSession) as persist_intermediate:
            passages = _extract_shared_passages(
                texts, length, _ANCHORS_PER_PASSAGE, bucket_bytes
            )
            digest_expr = "unhex(left(sha2(text, 256), 32)) AS digest"
            passages = scratch.materialize(passages.selectExpr("*", digest_expr))
            deduped = persist_intermediate(
                passages.groupBy("digest", "text")
                .agg(F.min("doc_id").alias("owner"))
                .withColumn("doc_id", monotonically_increasing_id())
            )
            occurrences = persist(passages.drop("text"))
        candidates = _extract_shared_passages(deduped, length, None, bucket_bytes)
        candidates = persist(candidates.select("digest", "offset", "owner", "text"))
        return (
            occurrences,
            persist(deduped.selectExpr("digest", "owner AS doc_id")),
            candidates,
        )


def _find_repeated_spans(
    candidates: DataFrame, length: int, block_bytes: int, pass_index: int, turns: int
) -> DataFrame:
    """Find repeated passage spans in one of `turns` passes, leaving only the result on disk."""
    with scratch.temporary(candidates.sparkSession) as persist:
        if turns > 1:
            candidates = scratch.materialize(
                select_pass_segments(candidates, length, pass_index, turns)
            )
        passages = candidates.selectExpr(
            "struct(digest, offset) AS key", "owner", "text AS data"
        )
        return persist(
            repeated_spans(passages, length, block_bytes=block_bytes).selectExpr(
                "key.digest", "key.offset + start AS start", "key.offset + end AS end"
            )
        )


def _extract_shared_passages(
    texts: DataFrame, length: int, cut_every: int | None, bucket_bytes: int
) -> DataFrame:
    """Explode `texts` into one row per shared passage, with its `offset`, `size` and `text`."""

    def split_passage(text: Column, passage: Column) -> Column:
        def extract_chunk(offset: Column) -> Column:
            size = least(passage["end"] - offset, lit(_PASSAGE_WINDOWS + length - 1))
            data = substring(text, offset + 1, size)
            return struct(offset.alias("offset"), data.alias("text"))

        step = lit(_PASSAGE_WINDOWS)
        return transform(
            sequence(passage["start"], passage["end"] - length, step), extract_chunk
        )

    passage_spans = find_shared_passages(
        texts.select("doc_id", "text"),
        length,
        cut_every=cut_every,
        bucket_bytes=bucket_bytes,
    )
    chunks = let(
        col("text"),
        lambda text: transform("passages", lambda p: split_passage(text, p)),
    )
    return (
        texts.join(scratch.materialize(passage_spans).hint("shuffle_hash"), "doc_id")
        .select(*texts.drop("text").columns, inline(flatten(chunks)))
        .withColumn("size", F.length("text"))
        # Rows with the same id share spans, which may extend past the end of the shorter text.
        .where(f"size >= {length}")
    )


def _map_spans_to_documents(
    occurrences: DataFrame, owners: DataFrame, repeats: DataFrame
) -> DataFrame:
    """Compute the spans to remove: `repeats` for a passage's owner, the whole passage elsewhere.

    Including `doc_id` in the join key alongside `digest` avoids skew from frequent passages.
    """
    owned = owners.join(repeats.hint("shuffle_hash"), "digest", "left").selectExpr(
        "*", "1 AS owns"
    )
    span_expr = (
        "struct(offset + ifnull(start, 0) AS start, offset + ifnull(end, size) AS end)"
    )
    return (
        occurrences.join(owned.hint("shuffle_hash"), ["digest", "doc_id"], "left")
        .where("owns IS NULL OR start IS NOT NULL")
        .groupBy("doc_id", "text_key")
        .agg(spans.merged(collect_list(expr(span_expr))).alias("removed"))
    )
