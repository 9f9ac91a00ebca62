"""A forward as-of join that matches each query to the first later event with a greater value.

A range join would pair every query with every later event for its key. Instead, all queries in a
sorted batch run as one vectorized search that skips ranges whose maximum value is too small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ifnull, lit

from deskmart.operators.ordered import SLICE, OrderedGroups, SlicingStrategy
from deskmart.sources import scratch

# A query sorts after events with the same timestamp, so those events cannot match it.
_SORT_COLUMNS = ("time", "asks", "id")
_QUERY_COLUMNS = ("key", "id", "time", "value")
_RESULT_COLUMNS = (*_QUERY_COLUMNS, "next_id", "next_time", "next_slice")
_SLICE_KEY_DTYPE = np.dtype([("key", np.int64), ("slice", np.int64)])
_INT64_MIN = np.iinfo(np.int64).min


def find_next_greater(queries_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Add the `next_id` and `next_time` of each query's matching event, or null if there is none.

    Both inputs have the bigint columns key, id, time and value. The match is the earliest event
    (by time, then id) with the same key, a later time and a greater value.
    """
    events_df = events_df.selectExpr(*_QUERY_COLUMNS, "false AS asks")
    timeline = OrderedGroups.by(
        events_df.unionByName(queries_df.selectExpr(*_QUERY_COLUMNS, "true AS asks")),
        ["key"],
        _SORT_COLUMNS,
    )
    if timeline.slicing is SlicingStrategy.NONE:
        return _search_slices(timeline.sliced, []).drop("next_slice")

    # For a key split into slices, the first pass represents each later slice by its maximum value.
    # A query that matches one of these maxima is rerun from the start of that slice.
    hot_events_df = timeline.sliced.where(f"{SLICE} IS NOT NULL AND NOT asks")
    slice_stats = sorted(
        map(tuple, hot_events_df.groupBy("key", SLICE).max("value").collect())
    )
    first_pass_df = scratch.materialize(_search_slices(timeline.sliced, slice_stats))
    deferred_df = first_pass_df.where("next_slice IS NOT NULL").selectExpr(
        *_QUERY_COLUMNS, "true AS asks", f"next_slice AS {SLICE}"
    )
    second_pass_df = _search_slices(hot_events_df.unionByName(deferred_df), [])
    return (
        first_pass_df.where("next_slice IS NULL")
        .unionByName(second_pass_df)
        .drop("next_slice")
    )


def _search_slices(
    timeline_df: DataFrame, slice_stats: list[tuple[int, int, int]]
) -> DataFrame:
    """Match each query within its slice, or use `slice_stats` to find the next slice with a match."""
    slice_keys = np.array([stats[:2] for stats in slice_stats], _SLICE_KEY_DTYPE)
    slice_maxima = np.array([stats[2] for stats in slice_stats], np.int64)

    def search_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        row_keys = _get_slice_keys(batch)
        values = batch["value"].to_numpy()
        is_query = batch["asks"].to_numpy(zero_copy_only=False)
        query_indices = np.flatnonzero(is_query)
        thresholds = values[is_query]
        slice_ends = np.append(
            np.flatnonzero(row_keys[1:] != row_keys[:-1]) + 1, len(row_keys)
        )
        stops = slice_ends[slice_ends.searchsorted(query_indices, "right")]
        match_indices = _find_first_above(
            np.where(is_query, _INT64_MIN, values), thresholds, query_indices, stops
        )

        key_ends = slice_keys["key"].searchsorted(row_keys["key"][is_query], "right")
        stops = np.where(match_indices.is_null(), key_ends, 0)
        slice_indices = _find_first_above(
            slice_maxima,
            thresholds,
            slice_keys.searchsorted(row_keys[is_query], "right"),
            stops,
        )
        match_columns = batch.select(["id", "time"]).take(match_indices).columns
        query_columns = batch.select(_QUERY_COLUMNS).take(query_indices).columns
        next_slices = pa.array(slice_keys["slice"]).take(slice_indices)
        return pa.record_batch(
            [*query_columns, *match_columns, next_slices], names=_RESULT_COLUMNS
        )

    return (
        timeline_df.select(*_QUERY_COLUMNS, "asks", SLICE)
        .repartition("key", SLICE)
        .sortWithinPartitions("key", SLICE, *_SORT_COLUMNS)
        .withColumn(SLICE, ifnull(SLICE, lit(0)))
        .mapInArrow(
            lambda batches: map(search_batch, _align_batches_to_slices(batches)),
            ", ".join(f"{name} bigint" for name in _RESULT_COLUMNS),
        )
    )


def _find_first_above(
    values: np.ndarray, thresholds: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """For each threshold, return the first index in [start, stop) with a greater value, or null."""
    sparse_table = [np.append(values, _INT64_MIN)]
    width = 1
    while 2 * width <= (stops - starts).max(initial=0):
        next_level = sparse_table[-1].copy()
        next_level[:-width] = np.maximum(next_level[:-width], next_level[width:])
        sparse_table.append(next_level)
        width *= 2
    indices = starts
    for level in reversed(range(len(sparse_table))):
        indices = np.minimum(
            indices + (sparse_table[level][indices] <= thresholds) * 2**level,
            len(values),
        )
    return pa.array(indices, mask=indices >= stops)


def _get_slice_keys(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch["key"], batch[SLICE]]).view(_SLICE_KEY_DTYPE).ravel()


def _align_batches_to_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no slice spans multiple batches."""
    buffered_batches = []
    for batch in batches:
        slice_keys = _get_slice_keys(batch)
        if last_slice_start := int(np.argmax(slice_keys == slice_keys[-1])):
            yield pa.concat_batches([*buffered_batches, batch[:last_slice_start]])
            buffered_batches = []
        buffered_batches.append(batch[last_slice_start:])
    if buffered_batches:
        yield pa.concat_batches(buffered_batches)
