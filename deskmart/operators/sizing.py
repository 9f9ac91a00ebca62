"""Size checks for choosing between a standard plan and a skew-resistant one."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from deskmart.sources import scratch

SLICE_ROWS_SETTING = "spark.deskmart.sliceRows"
_DEFAULT_SLICE_ROWS = 100_000
_BYTES_PER_ROW = 80

# Spark's minimum file split size, and the minimum size worth a task in `ensure_parallelism`.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 128 << 10


def get_slice_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is worth splitting across tasks."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the task count as about one per slice, capped at the shuffle partition count."""
    return min(rows // get_slice_rows(spark) + 2, get_shuffle_partitions(spark))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's estimate from file and cache sizes. Runs no job; ignores filters."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_row_count(rows: DataFrame) -> int:
    """Estimate the row count from `estimate_size_bytes`. The result is at least 1."""
    return estimate_size_bytes(rows) // _BYTES_PER_ROW + 1


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether `rows` are within spark.sql.autoBroadcastJoinThreshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether `rows` fits in about one slice and therefore needs no skew handling."""
    return (
        estimate_size_bytes(rows) <= get_slice_rows(rows.sparkSession) * _BYTES_PER_ROW
    )


def ensure_parallelism(
    rows: DataFrame, partition_cols: Sequence[str], as_large_as: DataFrame | None = None
) -> DataFrame:
    """Repartition before expensive per-row work if the scan is too small to use all cores.

    Streams have no size estimate, so they are repartitioned only if `as_large_as` provides one.
    """
    reference_df = rows if as_large_as is None else as_large_as
    size_bytes = 0 if reference_df.isStreaming else estimate_size_bytes(reference_df)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if 2 * _MIN_BYTES_PER_TASK <= size_bytes < cores * _MIN_SPLIT_BYTES:
        return rows.repartition(
            min(cores, size_bytes // _MIN_BYTES_PER_TASK), *partition_cols
        )
    return rows


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to avoid expensive recomputation on repeated reads, unless it is small."""
    return rows if is_small(rows) else scratch.materialize(rows)


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within a `with` block.

    Only small inputs are cached, as the cache is uncompressed and tasks read every column of their
    partition. Large inputs use a scratch table, which allows column pruning and bounded splits.
    """
    if is_small(rows):
        with scratch.cached(rows):
            yield rows
    else:
        with scratch.temporary(rows.sparkSession):
            yield scratch.materialize(rows)
