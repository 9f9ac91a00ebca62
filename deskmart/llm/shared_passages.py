"""Find candidate passages that may share a substring of a given length with another document.

This prefilter avoids sorting the suffixes of unique text. Each window of that length has an
anchor: the minimum hash of its shorter k-grams (winnowing; Schleimer, Wilkerson and Aiken, 2003).
Identical windows have identical anchors, so a window cannot occur in another document unless its
anchor does. Adjacent windows usually share an anchor, which keeps the filter cheap.
Hash collisions can cause false positives, but never false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deskmart.llm.arrays import (
    SPANS,
    iter_texts,
    iter_text_batches,
    mix64,
    sliding_byte_view,
    lengths_to_offsets,
    find_run_starts,
)
from deskmart.llm.frames import num_partitions_for_texts
from deskmart.llm.parcels import (
    PARCEL_SCHEMA,
    Records,
    shuffle_and_apply,
    group_by_address,
    pack_records,
    take_records,
    unpack_records,
)

# A run is `windows` consecutive windows from `start` that share the anchor at `start + ahead`.
_RUN_LAYOUT = {"anchor": 4, "doc_id": 8, "start": 4, "windows": 4, "ahead": 1}
_SHARED_RUN_LAYOUT = {"doc_id": 8, "start": 4, "windows": 4, "ahead": 1, "cuts": 1}

# Fraction of a window that an anchor hashes. Higher values give more anchors but fewer chance matches.
_ANCHOR_RATIO = 0.64

# Minimum number of windows for a region's interior to be worth splitting into its own passage.
_WIDE = 12

# Anchors this short rarely change between windows, so passages are rarely split across passes.
_PASS_GRAM_BYTES = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHUFFLE_BATCH_BYTES = 8 << 20


def find_shared_passages(
    docs: DataFrame, window_bytes: int, *, cut_every: int | None, bucket_bytes: int
) -> DataFrame:
    """Return `doc_id` and the spans of candidate `passages` for each document that has any.

    Every substring of `window_bytes` bytes shared by documents with different ids lies within a
    passage. About one in `cut_every` anchors starts a new passage. These boundaries are
    content-defined, so copies are split consistently regardless of edits.
    """
    num_buckets = num_partitions_for_texts(docs, bucket_bytes)
    gram_bytes = math.ceil(_ANCHOR_RATIO * window_bytes)

    def emit_anchor_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for shuffle_batch in iter_text_batches(
                iter_texts(batch["text"]), _SHUFFLE_BATCH_BYTES
            ):
                run_chunks = []
                for text_batch in iter_text_batches(shuffle_batch):
                    run_chunks.append(
                        _find_anchor_runs(
                            text_batch,
                            doc_ids[: len(text_batch)],
                            window_bytes,
                            gram_bytes,
                        )
                    )
                    doc_ids = doc_ids[len(text_batch) :]
                runs = {
                    name: np.concatenate([chunk[name] for chunk in run_chunks])
                    for name in _RUN_LAYOUT
                }
                yield from _partition_runs(runs, num_buckets).to_batches()

    def filter_shared_runs(packed: pa.Table) -> pa.Table:
        runs = unpack_records(packed, _RUN_LAYOUT)
        shared_runs = take_records(runs, np.flatnonzero(_find_shared_anchors(runs)[0]))
        shared_runs["cuts"] = (
            shared_runs["anchor"] % cut_every == 0
            if cut_every
            else shared_runs["anchor"] < 0
        )
        return pack_records(
            mix64(shared_runs["doc_id"]) % num_buckets, shared_runs, _SHARED_RUN_LAYOUT
        )

    # A run's bucket depends on the other texts in its batch, so task retries need the same order.
    runs = docs.sortWithinPartitions("doc_id", "text").mapInArrow(
        emit_anchor_runs, PARCEL_SCHEMA
    )
    shared_runs = shuffle_and_apply(runs, num_buckets, filter_shared_runs)
    return group_by_address(shared_runs, num_buckets).applyInArrow(
        lambda packed: _merge_adjacent_runs(
            unpack_records(packed, _SHARED_RUN_LAYOUT),
            window_bytes,
            gram_bytes if cut_every else None,
        ),
        f"doc_id bigint, passages {SPANS}",
    )


def select_pass_segments(
    passages: DataFrame, window_bytes: int, pass_index: int, num_passes: int
) -> DataFrame:
    """Return the segments of `passages` assigned to the zero-based `pass_index` of `num_passes`.

    Each segment has its own `text` and `offset`. Every window belongs to exactly one segment in
    one pass. Assignment depends only on content, so identical windows are always in the same pass.
    """
    gram_bytes = min(_PASS_GRAM_BYTES, window_bytes)

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, row_indices, spans = (
                batch["text"].to_pylist(),
                np.arange(len(batch)),
                [],
            )
            for text_batch in iter_text_batches(texts):
                runs = _find_anchor_runs(
                    text_batch, row_indices, window_bytes, gram_bytes
                )
                row_indices = row_indices[len(text_batch) :]
                in_pass = runs["anchor"] % num_passes == pass_index
                first_runs = find_run_starts(runs["doc_id"], in_pass)
                starts = runs["start"][first_runs].astype(np.int64)
                ends = (
                    starts
                    + np.add.reduceat(runs["windows"], first_runs, dtype=np.int64)
                    + window_bytes
                    - 1
                )
                spans.append(
                    np.column_stack([runs["doc_id"][first_runs], starts, ends])[
                        in_pass[first_runs]
                    ]
                )
            if spans:
                spans = np.concatenate(spans)
                passthrough = batch.drop_columns("text").take(spans[:, 0])
                columns = dict(zip(passthrough.schema.names, passthrough.columns))
                columns["offset"] = passthrough["offset"].to_numpy() + spans[:, 1]
                columns["text"] = [
                    texts[row][start:end] for row, start, end in spans.tolist()
                ]
                yield pa.RecordBatch.from_pydict(columns, batch.schema)

    return passages.mapInArrow(extract_segments, passages.schema)


def window_anchors(data: bytes, window_bytes: int, gram_bytes: int) -> np.ndarray:
    """Return each window's minimum k-gram hash, computing both hashes and minima by doubling.

    The low byte is not part of the hash: it stores the low byte of the anchor's start position.
    """
    covered_bytes = 8 if gram_bytes >= 8 else 1
    hashes = sliding_byte_view(data, f"<u{covered_bytes}").astype(np.uint64)
    while covered_bytes < gram_bytes:
        step = min(covered_bytes, gram_bytes - covered_bytes)
        hashes = (hashes ^ hashes >> 29)[:-step] * _HASH_MULTIPLIER + hashes[step:]
        covered_bytes += step
    hashes *= _HASH_MULTIPLIER
    hashes.view(np.uint8)[::8] = np.arange(len(hashes), dtype=np.uint32)
    while covered_bytes < window_bytes:
        step = min(covered_bytes - gram_bytes + 1, window_bytes - covered_bytes)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered_bytes += step
    return hashes


def _find_anchor_runs(
    texts: list[bytes], doc_ids: np.ndarray, window_bytes: int, gram_bytes: int
) -> Records:
    """Return runs of consecutive windows that share an anchor, keeping its full 64-bit hash."""
    offsets = lengths_to_offsets(list(map(len, texts)))
    anchors = window_anchors(
        b"".join([*texts, bytes(window_bytes)]), window_bytes, gram_bytes
    )
    is_run_start = np.append(True, anchors[1:] ^ anchors[:-1] > 0xFF)
    is_run_start[offsets] = True
    starts = np.flatnonzero(is_run_start)
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(starts.searchsorted(offsets))
    )
    window_counts = (
        np.minimum(starts[1:], offsets[text_indices + 1] - window_bytes + 1)
        - starts[:-1]
    )
    starts, text_indices, window_counts = (
        column[window_counts > 0]
        for column in (starts[:-1], text_indices, window_counts)
    )
    return {
        "anchor": mix64(anchors[starts] >> 8),
        "ahead": anchors[starts].astype(np.uint8) - starts.astype(np.uint8),
        "doc_id": doc_ids[text_indices],
        "start": (starts - offsets[text_indices]).astype(np.uint32),
        "windows": window_counts.astype(np.uint32),
    }


def _partition_runs(runs: Records, num_buckets: int) -> pa.Table:
    """Partition runs by anchor, salting potential hot keys to avoid skew.

    Runs that already share an anchor across documents in this batch can go to any common bucket.
    One representative per anchor is also sent to the unsalted bucket.
    """
    is_shared, representatives = _find_shared_anchors(runs)
    partition_keys = (runs["anchor"] >> 32).astype(np.uint32)
    addresses = (
        np.append(
            partition_keys + is_shared * partition_keys[:1],
            partition_keys[representatives],
        )
        % num_buckets
    )
    return pack_records(
        addresses,
        {
            name: np.append(column, column[representatives])
            for name, column in runs.items()
        },
        _RUN_LAYOUT,
    )


def _find_shared_anchors(runs: Records) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of runs whose anchor is in multiple documents, and one run index per such anchor."""
    order = np.argsort(runs["anchor"])
    group_starts = find_run_starts(runs["anchor"].take(order))
    doc_ids = runs["doc_id"].take(order)
    group_ids = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(order))
    )
    has_multiple_docs = np.zeros(len(group_starts), bool)
    has_multiple_docs[
        group_ids[1:][(group_ids[1:] == group_ids[:-1]) & (doc_ids[1:] != doc_ids[:-1])]
    ] = True
    is_shared = np.zeros(len(order), bool)
    is_shared[order[has_multiple_docs[group_ids]]] = True
    return is_shared, order[group_starts[has_multiple_docs]]


def _merge_adjacent_runs(
    runs: Records, window_bytes: int, gram_bytes: int | None
) -> pa.Table:
    """Merge each document's adjacent runs, starting a new passage at each run with `cuts` set.

    The input may contain duplicate runs. Windows that extend past a region's outermost anchors
    usually differ between copies. If `gram_bytes` is given, those windows are split off so that
    the interiors of the copies are identical.
    """
    doc_ids, doc_indices = np.unique(runs["doc_id"].view(np.int64), return_inverse=True)
    order = np.argsort(doc_indices << 32 | runs["start"])
    runs = take_records(runs, order)
    starts = doc_indices[order] << 32 | runs["start"]
    running_max_end = np.maximum.accumulate(starts + runs["windows"])
    first_runs = np.flatnonzero(starts > np.append(-1, running_max_end[:-1]))
    last_runs = np.append(first_runs[1:], len(starts)) - 1

    split_points = [starts[first_runs], starts[runs["cuts"] == 1]]
    if gram_bytes:
        anchor_positions = starts + runs["ahead"]
        interior_starts = anchor_positions[first_runs]
        interior_ends = anchor_positions[last_runs] + gram_bytes - window_bytes + 1
        should_split = (interior_ends - interior_starts >= _WIDE) & (
            interior_ends < running_max_end[last_runs]
        )
        split_points += [interior_starts[should_split], interior_ends[should_split]]
    split_points = np.sort(np.concatenate(split_points))
    split_points = split_points[find_run_starts(split_points)]
    region_ends = running_max_end[last_runs][
        starts[first_runs].searchsorted(split_points, "right") - 1
    ]
    ends = (
        np.minimum(np.append(split_points[1:], running_max_end[-1]), region_ends)
        + window_bytes
        - 1
    )
    spans = pa.StructArray.from_arrays(
        [split_points.astype("i4"), ends.astype("i4")], ["start", "end"]
    )
    offsets = split_points.searchsorted(np.arange(len(doc_ids) + 1) << 32)
    return pa.table(
        {"doc_id": doc_ids, "passages": pa.ListArray.from_arrays(offsets, spans)}
    )
