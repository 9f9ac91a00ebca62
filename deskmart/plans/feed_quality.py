"""Data quality checks on source feeds before they are loaded into the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from deskmart.defaults import CSV_FEED, JSON_FEED, XML_FEED
from deskmart.feeds import CsvFeed
from deskmart.loads.batches import new_tickets
from deskmart.operators.conform import business_values, conform
from deskmart.operators.joins import join_lookup
from deskmart.operators.ordered import OrderedGroups, max_before, min_before
from deskmart.operators.ranking import get_latest_per_key
from deskmart.operators.sizing import materialize_if_large
from deskmart.schemas import (
    INTERACTION_DOCS,
    STREAM_ARCHIVE,
    STREAM_MESSAGES,
    TICKET_LINES,
    TableSpec,
)
from deskmart.sources.registry import get_active_source
from deskmart.sources.warehouse import Warehouse

REJECTED_LINES = TableSpec(
    "rejected_lines",
    "file_name string, line_no bigint, reason string, line string",
    key=("file_name", "line_no"),
)
REJECTED_DOCUMENTS = TableSpec(
    "rejected_documents",
    "write_seq bigint, written_at timestamp_ntz, reason string, doc string",
    key=("write_seq",),
)

_DRIFT_COLUMNS = (
    "interaction_status",
    "interaction_type",
    "query_status",
    "first_contact_resolution",
    "customer_rating",
)


def csv_rejected_lines(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    source_name: str = CSV_FEED.source_name,
) -> DataFrame:
    """Quarantine ticket file lines that cannot be loaded, with their rejection reasons."""
    warehouse = Warehouse(spark, location).writing_to(output)
    lines_df = CsvFeed(source_name).lines(warehouse.read(TICKET_LINES))
    rejected_df = lines_df.where("fault != 'header'").withColumnRenamed(
        "fault", "reason"
    )
    return warehouse.publish(REJECTED_LINES, rejected_df)


def json_rejected_documents(
    spark: SparkSession, location: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate and quarantine JSON documents that cannot be loaded, with rejection reasons."""
    warehouse = Warehouse(spark, location).writing_to(output)
    documents_df = JSON_FEED.documents(warehouse.read(INTERACTION_DOCS))
    rejected_df = documents_df.where("fault IS NOT NULL").withColumnRenamed(
        "fault", "reason"
    )
    deduplicated_df = rejected_df.select(*REJECTED_DOCUMENTS.columns).distinct()
    return warehouse.publish(REJECTED_DOCUMENTS, deduplicated_df)


def csv_file_quality(
    spark: SparkSession, location: str, *, source_name: str = CSV_FEED.source_name
) -> DataFrame:
    """Report each file's header validity and line, record, ticket and valid record counts."""
    warehouse = Warehouse(spark, location)
    feed = CsvFeed(source_name)
    lines_df = feed.lines(warehouse.read(TICKET_LINES)).withColumn(
        "header_ok", expr("line_no = 1") & feed.is_header()
    )
    return (
        conform(lines_df, feed, get_active_source(warehouse, source_name), warehouse)
        .groupBy("file_name")
        .agg(
            expr("bool_or(header_ok) AS header_ok"),
            expr("count_if(line_no != 1) AS data_lines"),
            expr("count_if(fault IS NULL) AS records"),
            expr("count(DISTINCT if(fault IS NULL, ticket_number, NULL)) AS tickets"),
            expr("count_if(fault IS NULL AND is_valid_data = 1) AS valid_records"),
        )
        .selectExpr("*", "try_divide(valid_records, data_lines) AS valid_share")
    )


def csv_late_files(
    spark: SparkSession, location: str, *, source_name: str = CSV_FEED.source_name
) -> DataFrame:
    """Find ticket files that arrived after a file with an equal or higher serial number.

    A load between `overtaken_at` and `complete_at` advances the cursor to or past the late file's
    number, after which only a full rebuild picks up its lines.
    """
    lines_df = CsvFeed(source_name).in_ticket_files(
        Warehouse(spark, location).read(TICKET_LINES)
    )
    files_df = (
        lines_df.groupBy("serial", "file_name")
        .agg(
            expr("max(uploaded_at) AS complete_at"),
            expr("count_if(line_no != 1) AS data_lines"),
        )
        .selectExpr("*", "-serial AS countdown")
    )
    files_descending = OrderedGroups.by_counter(
        materialize_if_large(files_df), "countdown", "complete_at", "file_name"
    )
    windowed_files = files_descending.add(overtaken_at=min_before("complete_at"))
    return windowed_files.rows.where("overtaken_at < complete_at").selectExpr(
        "file_name",
        "serial AS file_number",
        "data_lines",
        "complete_at",
        "overtaken_at",
    )


def csv_feed_drift(
    spark: SparkSession, location: str, *, source_name: str = CSV_FEED.source_name
) -> DataFrame:
    """Compare label and rating distributions in the next CSV batch with the mart baseline."""
    warehouse = Warehouse(spark, location)
    feed = CsvFeed(source_name)
    source = get_active_source(warehouse, source_name)
    tickets_df = new_tickets(warehouse.read(TICKET_LINES), feed, source)
    batch_df = tickets_df.withColumns(business_values(feed))
    baseline_df = source.own(warehouse.interactions())

    string_casts = [f"string({name}) AS {name}" for name in _DRIFT_COLUMNS]
    counts_df = materialize_if_large(
        batch_df.selectExpr(*string_casts, "true AS in_batch")
        .unionByName(baseline_df.selectExpr(*string_casts, "false AS in_batch"))
        .unpivot("in_batch", _DRIFT_COLUMNS, "column_name", "column_value")
        .groupBy("column_name", "column_value")
        .agg(
            expr("count_if(in_batch) AS batch_rows"),
            expr("count_if(NOT in_batch) AS base_rows"),
        )
    )
    totals_df = counts_df.groupBy("column_name").agg(
        expr("sum(batch_rows) AS batch_total"), expr("sum(base_rows) AS base_total")
    )
    return join_lookup(
        counts_df, totals_df, ["column_name"], spread_by=["column_value"]
    ).selectExpr(
        *counts_df.columns,
        "try_divide(batch_rows, batch_total) AS batch_share",
        "try_divide(base_rows, base_total) AS base_share",
        "try_divide(batch_share, base_share) AS share_ratio",
    )


def archive_serial_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Find serial ranges missing from both the archive and the topic, to request redelivery."""
    warehouse = Warehouse(spark, location)
    archived_df = warehouse.read(STREAM_ARCHIVE).selectExpr("archive_id AS serial")
    delivered_df = XML_FEED.records(warehouse.read(STREAM_MESSAGES)).select("serial")
    serials_df = archived_df.unionByName(delivered_df).where("serial > 0").distinct()
    windowed_serials = OrderedGroups.by_counter(
        materialize_if_large(serials_df), "serial"
    ).add(before=max_before("serial"))
    return windowed_serials.rows.where("serial - before > 1").selectExpr(
        "before + 1 AS gap_start",
        "serial - 1 AS gap_end",
        "serial - before - 1 AS missing",
    )


def archive_topic_reconcile(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile the topic with the archive, flagging serials as 'waiting', 'skipped' or 'differs'.

    Payloads are compared by SHA-256 hash to avoid shuffling them.
    """
    warehouse = Warehouse(spark, location)
    archive_df = warehouse.read(STREAM_ARCHIVE)
    archive_hashes_df = archive_df.selectExpr(
        "archive_id",
        "(stream_record_id AS ticket, sha2(streaming_data, 256) AS digest) AS stored",
    )
    topic_hashes_df = XML_FEED.records(warehouse.read(STREAM_MESSAGES)).selectExpr(
        "serial AS archive_id",
        "msg_offset",
        "(ticket_number AS ticket, sha2(payload, 256) AS digest) AS sent",
    )
    return (
        get_latest_per_key(topic_hashes_df, ["archive_id"], ["msg_offset"])
        .join(archive_hashes_df, "archive_id", "left")
        .where("stored IS DISTINCT FROM sent")
        .withColumn("last_archived", archive_df.agg(F.max("archive_id")).scalar())
        .selectExpr(
            "archive_id",
            "msg_offset",
            """CASE WHEN stored IS NOT NULL THEN 'differs'
                WHEN archive_id < last_archived THEN 'skipped'
                ELSE 'waiting' END AS finding""",
        )
    )
