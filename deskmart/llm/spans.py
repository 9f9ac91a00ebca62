"""Helpers for byte span columns: arrays of zero-based, half-open [`start`, `end`) intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    col,
    get,
    ifnull,
    length,
    lit,
    sort_array,
    struct,
    substring,
    try_validate_utf8,
    udf,
    when,
    zip_with,
)

from deskmart.llm.arrays import SPANS
from deskmart.llm.frames import let, utf8


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent `spans` into sorted, disjoint spans."""

    def merge_intervals(bounds: Column) -> Column:
        # With starts and ends sorted independently, a start past the previous end marks a gap.
        starts, ends = bounds["starts"], bounds["ends"]
        new_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        new_ends = F.filter(
            ends, lambda end, i: ifnull(get(starts, i + 1) > end, lit(True))
        )
        return arrays_zip(new_starts, new_ends).cast(SPANS)

    bounds = struct(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    return let(bounds, merge_intervals)


def cut_out(docs: DataFrame) -> DataFrame:
    """Add `kept`, the bytes outside the `removed` spans, and `n_removed`, the removed byte count.

    The spans must be sorted and disjoint. A null `removed` is treated as an empty array.
    """
    removed = col("removed")
    zero = lit(0).cast("bigint")

    def extract_remaining_segments(text: Column) -> Column:
        starts = array_prepend(removed["end"], 0)
        ends = array_append(removed["start"], length(text))
        return zip_with(
            starts, ends, lambda a, b: substring(text, a + 1, b - a).cast("string")
        )

    return docs.withColumn("removed", ifnull(removed, array().cast(SPANS))).withColumns(
        {
            "kept": array_join(let(utf8(), extract_remaining_segments), "").cast(
                "binary"
            ),
            "n_removed": aggregate(
                removed, zero, lambda acc, x: acc + x["end"] - x["start"]
            ),
        }
    )


def decode_complete_characters(data: Column) -> Column:
    """Decode `data` as UTF-8, dropping invalid bytes left where a span split a character."""

    @udf("string", useArrow=True)
    def decode_lossy(raw_bytes: bytes | None) -> str | None:
        return None if raw_bytes is None else raw_bytes.decode(errors="ignore")

    valid_text = try_validate_utf8(data.cast("string"))
    return ifnull(valid_text, decode_lossy(when(valid_text.isNull(), data)))
