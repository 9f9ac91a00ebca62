"""Test helpers for comparing results, querying tables with DuckDB and injecting job failures."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from deskmart import statements
from deskmart.schemas import INPUT_TABLES
from deskmart.sources.table import Manifest, StoredTable

Result = DataFrame | pa.Table | list[dict]

# Physical plan operators that join without a join key or run row-at-a-time Python UDFs.
UNSCALABLE_PLAN_PATTERN = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")


def connect_duckdb(location: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table at `location`."""
    connection = duckdb.connect()
    for spec in INPUT_TABLES:
        path = Path(location, f"{spec.name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {spec.name} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def fetch_sql_rows(location: str | Path, sql: str) -> list[dict]:
    """Run `sql` in DuckDB and return its rows. It may reference library statements by name."""
    with connect_duckdb(location) as connection:
        return collect_rows(
            connection.sql(statements.resolve_dependencies(sql)).to_arrow_table()
        )


def collect_rows(result: Result) -> list[dict]:
    """Collect rows as dicts, casting decimals to int as DuckDB returns integer sums as decimals."""
    if isinstance(result, list):
        return result
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {
            name: int(value) if isinstance(value, Decimal) else value
            for name, value in row.items()
        }
        for row in table.to_pylist()
    ]


def assert_same_rows(actual: Result, expected: Result, tolerance: float = 1e-9) -> None:
    """Assert that column names and rows match, counting duplicates and ignoring order."""
    actual_rows, expected_rows = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert left.keys() == right.keys()
        mismatched_columns = [
            name for name in left if not _is_close(left[name], right[name], tolerance)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n  got    {left}\n  wanted {right}"
    assert len(actual_rows) == len(expected_rows)


class Crash(Exception):
    """Simulated failure partway through a job."""


@contextmanager
def crash_before_commit(number: int) -> Iterator[None]:
    """Fail commit `number` (1-based) within the block, after its data files are written."""
    original_publish = StoredTable._publish
    commit_counter = count(1)

    def publish_or_crash(table: StoredTable, manifest: Manifest) -> None:
        if next(commit_counter) == number:
            raise Crash(table.spec.name)
        original_publish(table, manifest)

    with patch.object(StoredTable, "_publish", publish_or_crash):
        yield


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of each query run in the block. The list is populated on exit."""
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            store.executionsList().last().executionId()
            if store.executionsCount()
            else -1
        )

    first_execution_id = get_last_execution_id() + 1
    yield plans
    for execution_id in range(first_execution_id, get_last_execution_id() + 1):
        plans.append(store.execution(execution_id).get().physicalPlanDescription())


def get_total_shuffle_bytes(spark: SparkSession) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Capture the input row count of each stage run in the block. The list is populated on exit."""
    context, counts = spark.sparkContext._jsc.sc(), []
    first_job_id = get_total_job_count(spark)
    yield counts
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, get_total_job_count(spark)),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Spark evicts skipped stages from the status store first, and they have no input rows.
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            counts.append(
                context.statusStore().lastStageAttempt(stage_id).inputRecords()
            )


def get_total_job_count(spark: SparkSession) -> int:
    return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()


def list_files(folder: str | Path) -> set[Path]:
    return {path for path in Path(folder).rglob("*") if path.is_file()}


def _sort_key(row: dict) -> tuple[str, list[float]]:
    values = [row[name] for name in sorted(row)]
    non_floats = [value for value in values if not isinstance(value, float)]
    return repr(non_floats), [value for value in values if isinstance(value, float)]


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
    return left == right
