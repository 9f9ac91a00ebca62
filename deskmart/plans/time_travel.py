"""Point-in-time queries on the mart: snapshots, snapshot diffs and column-level change history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

from deskmart.operators.history import is_effective_at, with_previous_version
from deskmart.operators.ranking import get_latest_per_key
from deskmart.schemas import BUSINESS_COLUMNS, MART, TICKET_KEY, VERSION_ORDER
from deskmart.sources.warehouse import Warehouse


def mart_as_of(
    spark: SparkSession, location: str, *, moment: datetime = datetime(2024, 2, 1)
) -> DataFrame:
    """Return each ticket's version effective at `moment`, taking the latest if versions overlap."""
    versions = Warehouse(spark, location).versions().where(is_effective_at(moment))
    return get_latest_per_key(versions, TICKET_KEY, VERSION_ORDER).select(*MART.columns)


def mart_snapshot_diff(
    spark: SparkSession,
    location: str,
    *,
    old: datetime = datetime(2024, 1, 1),
    new: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Return tickets 'added', 'removed' or 'changed' between two snapshots, to sync replicas."""
    return (
        Warehouse(spark, location)
        .versions()
        .where(is_effective_at(old) | is_effective_at(new))
        .groupBy(*TICKET_KEY)
        .agg(_state_as_of(old).alias("old"), _state_as_of(new).alias("new"))
        .where("old.source_hash_key IS DISTINCT FROM new.source_hash_key")
        .selectExpr(
            *TICKET_KEY,
            """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                ELSE 'changed' END AS change""",
            "old.mart_id AS old_mart_id",
            "new.mart_id AS new_mart_id",
            "old.query_status AS old_query_status",
            "new.query_status AS new_query_status",
        )
    )


def _state_as_of(moment: datetime) -> Column:
    state = struct(*VERSION_ORDER, "source_hash_key", "query_status")
    return F.max(when(is_effective_at(moment), state))


def version_field_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return an audit trail with one row per column changed between consecutive versions."""
    versions = Warehouse(spark, location).versions()
    comparisons = ", ".join(map(_column_diff_sql, BUSINESS_COLUMNS))
    return (
        with_previous_version(versions, "mart_id", *BUSINESS_COLUMNS)
        .rows.where("before IS NOT NULL")
        .selectExpr(
            "mart_id",
            "before.mart_id AS previous_mart_id",
            "start_date AS changed_at",
            f"stack({len(BUSINESS_COLUMNS)}, {comparisons}) AS (column_name, same, old, new)",
        )
        .where("NOT same")
        .selectExpr(
            "mart_id",
            "column_name",
            "previous_mart_id",
            "changed_at",
            "old AS old_value",
            "new AS new_value",
        )
    )


def _column_diff_sql(name: str) -> str:
    """Build SQL for a column's name, a null-safe equality check, and its old and new values.

    Values are cast to strings, with timestamps truncated to whole seconds.
    """
    is_timestamp = MART.types[name] == "timestamp_ntz"
    cast_template = (
        "substring_index(string({}), '.', 1)" if is_timestamp else "string({})"
    )
    old_expr = cast_template.format(f"before.{name}")
    new_expr = cast_template.format(name)
    return f"'{name}', {name} <=> before.{name}, {old_expr}, {new_expr}"
