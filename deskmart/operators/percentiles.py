"""Exact percentiles without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from deskmart.operators.ordered import OrderedGroups, group_sum, sum_before
from deskmart.operators.sizing import materialize_if_large


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
    **totals: Column,
) -> DataFrame:
    """Return one row per group, with a column for each entry in `percentiles` and `totals`.

    Uses the nearest-rank method: percentile p of n non-null values has rank ceil(p * n / 100).
    `totals` are sums or counts over all of the group's rows, computed in the same pass. Rows are
    first aggregated into a histogram, and percentiles are derived from its cumulative counts.
    """
    histogram_df = df.groupBy(*keys, expr(f"{value} AS _value")).agg(
        expr(f"count({value}) AS _count"),
        *[total.alias(name) for name, total in totals.items()],
    )
    cumulative_counts = OrderedGroups.by(
        materialize_if_large(histogram_df), keys, ["_value"]
    ).add(_below=sum_before("_count"), _size=group_sum("_count"))
    return cumulative_counts.rows.groupBy(*keys).agg(
        *[expr(f"sum({name}) AS {name}") for name in totals],
        *[
            expr(
                f"min(if((_below + _count) * 100 >= _size * {percentile}, _value, NULL)) AS {name}"
            )
            for name, percentile in percentiles.items()
        ],
    )
