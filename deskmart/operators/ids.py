"""Surrogate key generation without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from deskmart.operators.figures import Metrics, materialize_with_metrics

# monotonically_increasing_id stores the row index in this many low bits and the partition id above.
_ROW_BITS = 33


def with_slots(df: DataFrame, **aggregates: str) -> tuple[DataFrame, Metrics]:
    """Materialize `df` with a unique zero-based `slot` per row and return it with its metrics.

    The metrics hold the requested `aggregates` and `slots`, the size of the allocated range.
    Slots are interleaved across partitions to limit gaps, so ids do not run out after many loads.
    They are derived from stored ids, so they are stable across task retries.
    """
    partition_id = f"shiftright(_id, {_ROW_BITS})"
    row_index = f"(_id % {2**_ROW_BITS})"
    staged_df, metrics = materialize_with_metrics(
        df.withColumn("_id", monotonically_increasing_id()),
        tasks=f"coalesce(max({partition_id}) + 1, 0)",
        turns=f"coalesce(max({row_index}) + 1, 0)",
        **aggregates,
    )
    num_partitions = metrics.pop("tasks")
    max_partition_rows = metrics.pop("turns")
    numbered_df = staged_df.selectExpr(
        "* EXCEPT (_id)", f"{row_index} * {num_partitions} + {partition_id} AS slot"
    )
    return numbered_df, metrics | {"slots": num_partitions * max_partition_rows}
