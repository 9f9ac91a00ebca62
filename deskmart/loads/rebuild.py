"""Backfill SCD Type 2 history from all ticket files and repair inconsistent histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskmart.defaults import CSV_FEED
from deskmart.feeds import CsvFeed
from deskmart.loads.batches import FILE_ORDER
from deskmart.operators.conform import conform
from deskmart.operators.history import order_ticket_versions
from deskmart.operators.ordered import (
    OrderedGroups,
    next_matching_row,
    max_before,
    previous_row,
    count_before,
)
from deskmart.operators.ranking import get_latest_per_key
from deskmart.operators.sizing import materialize_if_large
from deskmart.schemas import (
    CONFORMED_COLUMNS,
    MART,
    OPEN_END,
    TICKET_KEY,
    TICKET_LINES,
    TableSpec,
)
from deskmart.sources import scratch
from deskmart.sources.registry import get_active_source
from deskmart.sources.warehouse import Warehouse

_CONFORMED_DDL = ", ".join(f"{name} {MART.types[name]}" for name in CONFORMED_COLUMNS)
REBUILT_HISTORY = TableSpec(
    "rebuilt_history",
    f"""{_CONFORMED_DDL}, version_no bigint, file_name string, active_flag int,
    start_date timestamp_ntz, end_date timestamp_ntz""",
    key=("source_system_identifier", "version_no"),
)

_IS_DUPLICATE_VERSION = "source_hash_key <=> before.source_hash_key"


def csv_mart_rebuild(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    source_name: str = CSV_FEED.source_name,
) -> DataFrame:
    """Rebuild a CSV source's history as a new table, treating each file as a separate load.

    A version starts at its file's upload time, but never earlier than the version it replaces.
    """
    warehouse = Warehouse(spark, location).writing_to(output)
    feed = CsvFeed(source_name)
    records_df = feed.records(warehouse.read(TICKET_LINES))
    deduped_df = get_latest_per_key(
        records_df, ["ticket_number", *FILE_ORDER], ["line_no"]
    )
    conformed_df = conform(
        deduped_df, feed, get_active_source(warehouse, source_name), warehouse
    ).select(*CONFORMED_COLUMNS, "ticket_number", *FILE_ORDER, "uploaded_at")
    ordered_versions = (
        OrderedGroups.by(
            materialize_if_large(conformed_df), ["ticket_number"], FILE_ORDER
        )
        .add(before=previous_row("source_hash_key"))
        .where(f"NOT {_IS_DUPLICATE_VERSION}")
        .add(
            older=count_before(),
            not_before=max_before("uploaded_at"),
            after=next_matching_row("uploaded_at"),
        )
    )
    history_df = ordered_versions.rows.selectExpr(
        "*",
        "older + 1 AS version_no",
        "int(after IS NULL) AS active_flag",
        "greatest(uploaded_at, not_before) AS start_date",
        f"""if(after IS NULL, {OPEN_END}, greatest(after.uploaded_at, uploaded_at, not_before))
        AS end_date""",
    )
    return warehouse.publish(REBUILT_HISTORY, history_df)


def mart_history_repair(
    spark: SparkSession, location: str, *, output: str | None = None
) -> DataFrame:
    """Rewrite the mart so each ticket's history is contiguous, and return the affected rows."""
    mart = Warehouse(spark, location).writing_to(output).table(MART)
    repairs_df = scratch.materialize(find_history_repairs(mart.read()))
    updates_df = repairs_df.selectExpr(
        "mart_id", "repair", "active_flag AS new_flag", "end_date AS new_end"
    )
    mart.replace(
        mart.read()
        .join(updates_df, "mart_id", "left")
        .where("repair IS DISTINCT FROM 'removed'")
        .selectExpr(
            "* EXCEPT (active_flag, end_date)",
            "coalesce(new_flag, active_flag) AS active_flag",
            "coalesce(new_end, end_date) AS end_date",
        )
    )
    return repairs_df


def find_history_repairs(versions_df: DataFrame) -> DataFrame:
    """Return the versions to be 'removed' or 'corrected', with their new active_flag and end_date.

    A version that duplicates its predecessor is removed. Each remaining version ends when the
    next one starts, and the latest is active.
    """
    ordered_versions = (
        order_ticket_versions(versions_df, "source_hash_key", "active_flag", "end_date")
        .add(before=previous_row("source_hash_key"))
        .add(
            after=next_matching_row("start_date", where=f"NOT {_IS_DUPLICATE_VERSION}")
        )
    )
    return (
        ordered_versions.rows.selectExpr(
            "*",
            f"{_IS_DUPLICATE_VERSION} AS repeats",
            "int(after IS NULL) AS new_flag",
            f"coalesce(after.start_date, {OPEN_END}) AS new_end",
        )
        .where("repeats OR new_flag != active_flag OR new_end != end_date")
        .selectExpr(
            "mart_id",
            *TICKET_KEY,
            "if(repeats, 'removed', 'corrected') AS repair",
            "if(repeats, NULL, new_flag) AS active_flag",
            "if(repeats, NULL, new_end) AS end_date",
        )
    )
