"""Incremental batches for each feed: the latest record per ticket past the source's cursor."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from deskmart.feeds import CsvFeed, Feed, JsonFeed, XmlFeed
from deskmart.operators.figures import collect_metrics, materialize_with_metrics
from deskmart.operators.ranking import highest, get_latest_per_key
from deskmart.schemas import STREAM_ARCHIVE
from deskmart.sources.registry import Source
from deskmart.sources.warehouse import Warehouse

# Ticket files are merged by serial, then by name; within a file the last line wins.
FILE_ORDER = ("serial", "file_name")
LINE_ORDER = (*FILE_ORDER, "line_no")


@dataclass(frozen=True)
class Batch:
    """Records deduplicated by ticket, and the source cursor to store once they are loaded."""

    records: DataFrame
    cursor: int
    read_up_to: int | None = None
    is_written: bool = False


def next_batch(
    warehouse: Warehouse, feed: Feed, source: Source, raw: DataFrame | None = None
) -> Batch | None:
    """Build the next batch from `raw` (default: the feed's table), or None if nothing is new."""
    match feed:
        case CsvFeed():
            table, build_batch = feed.table, _build_file_batch
        case JsonFeed():
            table = feed.table
            build_batch = _build_document_batch
        case XmlFeed():
            table = STREAM_ARCHIVE
            build_batch = _build_archive_batch
        case _:
            raise TypeError(f"no load is defined for {feed!r}")
    return build_batch(warehouse.read(table) if raw is None else raw, feed, source)


def new_tickets(lines: DataFrame, feed: CsvFeed, source: Source) -> DataFrame:
    """Return the latest record for each ticket in the files past the cursor."""
    return get_latest_per_key(
        source.unloaded(feed.records(lines)), ["ticket_number"], LINE_ORDER
    )


def _build_file_batch(lines: DataFrame, feed: CsvFeed, source: Source) -> Batch | None:
    """Build a CSV batch. Files without records also advance the cursor, to avoid rereading them.

    Parquet predicate pushdown can skip old files by name and upload time, but not by serial.
    """
    file_metadata = feed.in_ticket_files(lines.select("file_name", "uploaded_at"))
    bounds = collect_metrics(
        source.unloaded(file_metadata),
        cursor="max(serial)",
        first="min(file_name)",
        last="max(file_name)",
        since="string(min(uploaded_at))",
    )
    if bounds["cursor"] is None:
        return None
    is_recent = col("uploaded_at") >= lit(bounds["since"]).cast("timestamp_ntz")
    lines = lines.where(
        col("file_name").between(bounds["first"], bounds["last"]) & is_recent
    )
    return Batch(new_tickets(lines, feed, source), bounds["cursor"])


def _build_document_batch(
    docs: DataFrame, feed: JsonFeed, source: Source
) -> Batch | None:
    """Build a JSON batch.

    Reading a serial requires parsing its document. Filtering on `write_seq` and materializing the
    result avoids parsing documents again, in this load or in later ones.
    """
    if source.read_up_to is not None:
        docs = docs.where(f"write_seq > {source.read_up_to}")
    records, watermarks = materialize_with_metrics(
        get_latest_per_key(
            source.unloaded(feed.records(docs)),
            ["ticket_number"],
            ["serial", "write_seq"],
        ),
        cursor="max(serial)",
        read_up_to="max(write_seq)",
    )
    return (
        None
        if watermarks["cursor"] is None
        else Batch(records, **watermarks, is_written=True)
    )


def _build_archive_batch(
    archive: DataFrame, feed: XmlFeed, source: Source
) -> Batch | None:
    """Build an XML batch from the stream archive, dropping ticket number 0 (an empty id)."""
    pending = source.unloaded(archive, "archive_id")
    cursor = highest(pending, "archive_id", default=None)
    if cursor is None:
        return None
    messages = pending.selectExpr(
        "archive_id AS msg_offset", "streaming_data AS payload"
    )
    records = feed.records(messages).where("ticket_number != 0").drop("payload")
    return Batch(get_latest_per_key(records, ["ticket_number"], ["msg_offset"]), cursor)
