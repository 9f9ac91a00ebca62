"""Entry points for mart loads: single runs, retries, scheduled runs and all-feed runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from deskmart.defaults import CSV_FEED, FEEDS, JSON_FEED, LOAD_TIME, XML_FEED
from deskmart.feeds import CsvFeed, Feed, JsonFeed, XmlFeed
from deskmart.functions import kpis, times
from deskmart.loads.audit import LoadCounts
from deskmart.loads.mart_load import MartLoad
from deskmart.operators.joins import join_lookup
from deskmart.operators.ranking import highest
from deskmart.schemas import DATA_LOADS, FEED_SOURCES, MART, TICKET_LINES
from deskmart.sources import scratch
from deskmart.sources.drop_folder import read_drop_folder
from deskmart.sources.local import local_rows
from deskmart.sources.registry import get_active_source
from deskmart.sources.warehouse import Warehouse

WEEKLY_LOAD_TIMES = (
    datetime(2024, 4, 8),
    datetime(2024, 4, 15),
    datetime(2024, 4, 22),
    LOAD_TIME,
)

_RUN_SUMMARY_SCHEMA = """load_time timestamp_ntz, files bigint, cursor_after bigint, insert_count bigint,
    update_count bigint, duplicate_count bigint, active_rows bigint"""

# Columns of the active versions used to compute per-source metrics.
_REPORT_COLUMNS = (
    "is_valid_data",
    "handle_time",
    "customer_rating",
    "first_contact_resolution",
)


def csv_ticket_load(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    run_id: str | None = None,
    source_name: str = CSV_FEED.source_name,
    drop_folder: str | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Load new ticket files, record the audit row and cursor, and return the mart.

    Reads from `drop_folder` if given, otherwise from the ticket_lines landing table.
    """
    warehouse = Warehouse(spark, location).writing_to(output)
    feed = CsvFeed(source_name)
    load = MartLoad(warehouse, feed, load_time, run_id)
    if drop_folder and load.source.active:
        load.run(read_drop_folder(spark, drop_folder, feed, above=load.source.cursor))
    else:
        load.run()
    return warehouse.versions()


def json_mart_load(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    run_id: str | None = None,
    source_name: str = JSON_FEED.source_name,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Load new JSON documents, record the audit row and cursor, and return the mart."""
    warehouse = Warehouse(spark, location).writing_to(output)
    MartLoad(warehouse, JsonFeed(source_name), load_time, run_id).run()
    return warehouse.versions()


def xml_archive_mart_load(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    run_id: str | None = None,
    source_name: str = XML_FEED.source_name,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Load newly archived XML messages, record the audit row and cursor, and return the mart."""
    warehouse = Warehouse(spark, location).writing_to(output)
    MartLoad(warehouse, XmlFeed(source_name), load_time, run_id).run()
    return warehouse.versions()


def csv_load_audit(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    run_id: str = "scheduled__2024-05-01",
    source_name: str = CSV_FEED.source_name,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Load new ticket files and return the stored audit row and cursor (empty if none are new)."""
    warehouse = Warehouse(spark, location).writing_to(output)
    result = MartLoad(warehouse, CsvFeed(source_name), load_time, run_id).run()
    return (
        warehouse.read(DATA_LOADS)
        .where(f"data_load_id = {result.entry.load_id}" if result else "false")
        .selectExpr(
            "* EXCEPT (load_start_date, load_end_date)",
            f"{get_active_source(warehouse, source_name).cursor}L AS last_loaded_record_id",
        )
    )


def csv_load_retry(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    run_id: str = "manual__2024-04-30",
    source_name: str = CSV_FEED.source_name,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Simulate a failure after the mart write, retry the load, and return the net changes.

    This exercises idempotent recovery: the INSERTED and CLOSED rows must match those of a single
    uninterrupted run.
    """
    warehouse = Warehouse(spark, location).writing_to(output)
    feed = CsvFeed(source_name)
    mart_before = warehouse.table(MART)
    MartLoad(warehouse, feed, load_time, run_id).write_mart()

    retry_warehouse = Warehouse(spark, warehouse.location)
    load = MartLoad(retry_warehouse, feed, load_time, run_id)
    load.run()

    after_df = load.source.own(retry_warehouse.versions())
    previously_active_df = load.source.own(mart_before.read()).where("active_flag = 1")
    inserted_df = after_df.where(f"mart_id > {highest(mart_before.read(), 'mart_id')}")
    expired_df = after_df.where("active_flag = 0").where(
        col("end_date") == times.timestamp_literal(load_time)
    )
    closed_df = expired_df.join(previously_active_df, "mart_id", "left_semi")
    return (
        inserted_df.selectExpr(
            "*", "'INSERTED' AS change", "bigint(NULL) AS old_mart_id"
        )
        .unionByName(
            closed_df.selectExpr("*", "'CLOSED' AS change", "mart_id AS old_mart_id")
        )
        .select(
            "source_system_identifier",
            "change",
            "old_mart_id",
            "source_hash_key",
            "data_load_id",
            "is_valid_data",
            "active_flag",
            "start_date",
            "end_date",
        )
    )


def csv_scheduled_loads(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    source_name: str = CSV_FEED.source_name,
    load_times: Sequence[datetime] = WEEKLY_LOAD_TIMES,
) -> DataFrame:
    """Run one catch-up load per scheduled time, covering the files fully uploaded by then.

    A late-arriving file whose number is at or below the cursor is never loaded.
    """
    warehouse = Warehouse(spark, location).writing_to(output)
    feed = CsvFeed(source_name)
    uploads_df = feed.in_ticket_files(
        warehouse.read(TICKET_LINES)
        .groupBy("file_name")
        .agg(expr("max(uploaded_at) AS complete_at"))
    )
    summaries = []
    with scratch.cached(uploads_df):
        for load_time in load_times:
            load = MartLoad(warehouse, feed, load_time)
            if load.source.active:
                summaries.append(_load_uploaded_files(load, uploads_df))
    return local_rows(spark, summaries, _RUN_SUMMARY_SCHEMA)


def _load_uploaded_files(load: MartLoad, uploads_df: DataFrame) -> dict[str, object]:
    files_df = (
        load.source.unloaded(uploads_df)
        .where(col("complete_at") <= times.timestamp_literal(load.load_time))
        .select("file_name")
    )
    lines_df = load.warehouse.read(TICKET_LINES)
    result = load.run(
        join_lookup(
            lines_df, files_df, ["file_name"], spread_by=["line_no"], how="left_semi"
        )
    )
    counts = result.counts if result else LoadCounts()
    return {
        "load_time": load.load_time,
        "files": files_df.count(),
        "cursor_after": result.cursor if result else load.source.cursor,
        "insert_count": counts.inserts,
        "update_count": counts.updates,
        "duplicate_count": counts.duplicates,
        "active_rows": load.source.own(load.warehouse.interactions()).count(),
    }


def all_feeds_load_report(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    load_time: datetime = LOAD_TIME,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Load every feed into one mart, then report each registered source's changes and KPIs."""
    warehouse = Warehouse(spark, location).writing_to(output)
    before_df = warehouse.versions()
    for feed in feeds:
        MartLoad(warehouse, feed, load_time).run()
    after_df = warehouse.versions()

    # A load only inserts active rows and closes old ones, so row count deltas capture its changes.
    baseline_df = before_df.selectExpr("source_id", "active_flag", "-1 AS sign")
    active_exprs = [
        f"if(active_flag = 1, {name}, NULL) AS {name}" for name in _REPORT_COLUMNS
    ]
    metrics_df = (
        after_df.selectExpr("source_id", "active_flag", "1 AS sign", *active_exprs)
        .unionByName(baseline_df, allowMissingColumns=True)
        .groupBy("source_id")
        .agg(
            expr("sum(sign) AS inserted_rows"),
            expr("sum(if(active_flag = 1, 0, sign)) AS closed_rows"),
            expr("count_if(active_flag = 1 AND sign = 1) AS active_rows"),
            expr("count_if(is_valid_data = 1) AS valid_rows"),
            *kpis.build_kpi_aggregates(*kpis.CORE),
        )
    )
    return (
        warehouse.read(FEED_SOURCES)
        .select("source_id", "source_name")
        .join(metrics_df, "source_id", "left")
        .fillna(0, ["inserted_rows", "closed_rows", "active_rows", "valid_rows"])
    )
