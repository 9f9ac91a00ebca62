"""Staging queries for the feeds: pending data, parsed and conformed records, and load dry runs."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, rlike

from deskmart.defaults import CSV_FEED, FEEDS, JSON_FEED, XML_FEED
from deskmart.feeds import FIELDS, CsvFeed, Feed, JsonFeed, XmlFeed
from deskmart.loads.batches import FILE_ORDER, new_tickets
from deskmart.loads.documents import get_latest_writes
from deskmart.operators.conform import get_active_name_lookup, conform, with_identity
from deskmart.operators.history import classify_changes
from deskmart.operators.joins import join_lookup, union_all
from deskmart.operators.ordered import OrderedGroups, count_before, sum_before
from deskmart.operators.sizing import materialize_if_large
from deskmart.schemas import (
    CONFORMED_COLUMNS,
    DIMENSIONS,
    FEED_SOURCES,
    INTERACTION_DOCS,
    STREAM_ARCHIVE,
    STREAM_MESSAGES,
    TICKET_LINES,
    TableSpec,
)
from deskmart.sources.registry import Source, get_active_source, get_active_sources
from deskmart.sources.warehouse import Warehouse


def csv_new_files(
    spark: SparkSession, location: str, *, source_name: str = CSV_FEED.source_name
) -> DataFrame:
    """List the ticket files pending for the next load, with their merge order."""
    warehouse = Warehouse(spark, location)
    lines = CsvFeed(source_name).in_ticket_files(warehouse.read(TICKET_LINES))
    pending_files = (
        get_active_source(warehouse, source_name)
        .unloaded(lines)
        .groupBy(*FILE_ORDER)
        .agg(expr("count_if(line_no != 1) AS data_lines"))
    )
    ordered_files = OrderedGroups.by_counter(
        materialize_if_large(pending_files), *FILE_ORDER
    ).add(files_before=count_before(), lines_before=sum_before("data_lines"))
    return ordered_files.rows.selectExpr(
        "file_name",
        "serial AS file_number",
        "files_before + 1 AS load_order",
        "data_lines",
        "lines_before",
    )


def csv_ticket_parse(
    spark: SparkSession, location: str, *, source_name: str = CSV_FEED.source_name
) -> DataFrame:
    """Parse all ticket file records into typed rows, with numbers and ratings cleaned."""
    feed = CsvFeed(source_name)
    fields = zip(feed.field_names, feed.cleaned_fields().values())
    return feed.records(Warehouse(spark, location).read(TICKET_LINES)).select(
        "file_name",
        "line_no",
        expr("serial AS file_number"),
        *[column.alias(name.lower()) for name, column in fields],
    )


def csv_ticket_conform(
    spark: SparkSession, location: str, *, source_name: str = CSV_FEED.source_name
) -> DataFrame:
    """Conform the next CSV batch to the mart schema, with one row per ticket."""
    warehouse = Warehouse(spark, location)
    feed = CsvFeed(source_name)
    source = get_active_source(warehouse, source_name)
    tickets = new_tickets(warehouse.read(TICKET_LINES), feed, source)
    return conform(tickets, feed, source, warehouse).select(*CONFORMED_COLUMNS)


def csv_change_routing(
    spark: SparkSession, location: str, *, source_name: str = CSV_FEED.source_name
) -> DataFrame:
    """Dry-run the next CSV load, classifying each ticket as INSERT, UPDATE or DUPLICATE."""
    warehouse = Warehouse(spark, location)
    feed = CsvFeed(source_name)
    source = get_active_source(warehouse, source_name)
    incoming = with_identity(
        new_tickets(warehouse.read(TICKET_LINES), feed, source), feed, source
    )
    return classify_changes(incoming, source.own(warehouse.interactions())).select(
        "source_system_identifier",
        "source_hash_key",
        "historic_mart_id",
        "historic_hash_key",
        "router_group",
    )


def json_interaction_conform(
    spark: SparkSession, location: str, *, source_name: str = JSON_FEED.source_name
) -> DataFrame:
    """Conform each JSON document's latest version to the mart's schema, units and rating scale."""
    warehouse = Warehouse(spark, location)
    documents = get_latest_writes(warehouse.read(INTERACTION_DOCS))
    source = get_active_source(warehouse, source_name)
    return conform(documents, JsonFeed(source_name), source, warehouse).selectExpr(
        "serial AS serial_number", *CONFORMED_COLUMNS
    )


def xml_message_parse(spark: SparkSession, location: str) -> DataFrame:
    """Flatten each parseable XML message into a row with one column per tag."""
    field_tags = zip(FIELDS[1:], XML_FEED.field_names[1:])
    return XML_FEED.records(
        Warehouse(spark, location).read(STREAM_MESSAGES)
    ).selectExpr(
        "msg_offset",
        "serial AS serial_number",
        "ticket_number AS support_identifier",
        *[f"{field} AS {tag.lower()}" for field, tag in field_tags],
        "time_stamp",
    )


def xml_interaction_conform(
    spark: SparkSession, location: str, *, source_name: str = XML_FEED.source_name
) -> DataFrame:
    """Conform parseable XML messages, including redeliveries, to the mart's schema and labels."""
    warehouse = Warehouse(spark, location)
    feed = XmlFeed(source_name)
    records = feed.records(warehouse.read(STREAM_MESSAGES))
    return conform(
        records, feed, get_active_source(warehouse, source_name), warehouse
    ).selectExpr("msg_offset", "serial AS serial_number", *CONFORMED_COLUMNS)


def allowed_dimension_values(
    spark: SparkSession,
    location: str,
    *,
    source_names: Sequence[str] = tuple(feed.source_name for feed in FEEDS),
) -> DataFrame:
    """List allowed dimension values and their ids for `source_names` (case-insensitive)."""
    warehouse = Warehouse(spark, location)
    pattern = lit(rf"(?iu)\A(?:{'|'.join(map(re.escape, source_names))})\z")
    sources = (
        warehouse.read(FEED_SOURCES)
        .where(rlike("source_name", pattern))
        .select("source_id")
    )
    allowed_values = union_all(
        get_active_name_lookup(warehouse, dimension).selectExpr(
            "source_id",
            f"'{dimension.name}' AS dimension",
            f"{dimension.name} AS allowed_value",
            f"{dimension.id_column} AS lookup_id",
        )
        for dimension in DIMENSIONS
    )
    return join_lookup(
        allowed_values, sources, ["source_id"], spread_by=["lookup_id"], how="left_semi"
    )


def feed_high_water_marks(
    spark: SparkSession, location: str, *, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return each feed's highest serial and ticket number, and its record count past the cursor."""
    warehouse = Warehouse(spark, location)
    high_water_marks = []
    for feed, source in zip(
        feeds, get_active_sources(warehouse, *[f.source_name for f in feeds])
    ):
        records = feed.records(warehouse.read(feed.table))
        if feed.repeats_rows:
            records = records.select(
                *feed.table.key, "serial", "ticket_number"
            ).distinct()
        high_water_marks.append(_compute_high_water_mark(records, feed.table, source))
        if isinstance(feed, XmlFeed):
            archived = warehouse.read(STREAM_ARCHIVE).selectExpr(
                "archive_id AS serial", "stream_record_id AS ticket_number"
            )
            high_water_marks.append(
                _compute_high_water_mark(archived, STREAM_ARCHIVE, source)
            )
    return union_all(high_water_marks)


def _compute_high_water_mark(
    records: DataFrame, table: TableSpec, source: Source
) -> DataFrame:
    return records.selectExpr(
        f"'{table.name}' AS feed",
        "count(*) AS records",
        "coalesce(max(serial), 0) AS max_serial",
        "coalesce(max(ticket_number), 0) AS max_ticket",
        f"{source.cursor}L AS source_cursor",
        f"count_if(serial > {source.cursor}) AS waiting_records",
    )
