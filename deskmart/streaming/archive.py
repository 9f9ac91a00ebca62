"""Streaming jobs that archive the XML topic, storing one raw payload per serial number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from deskmart.operators.ordered import OrderedGroups, max_before
from deskmart.operators.ranking import highest, get_latest_per_key
from deskmart.operators.sizing import held
from deskmart.schemas import STREAM_ARCHIVE, TableSpec, block_partitioning
from deskmart.sources import scratch
from deskmart.sources.table import StoredTable
from deskmart.sources.warehouse import Warehouse
from deskmart.streaming.jobs import MessageBatch, TopicJob

DELIVERIES = TableSpec(
    "archive_deliveries",
    "archive_id bigint, msg_offset bigint, run int",
    key=("msg_offset",),
    parted_by=block_partitioning("archive_id"),
)
RISING_OFFSETS = TableSpec(
    "archive_rising_offsets",
    "archive_id bigint, msg_offset bigint",
    key=("archive_id",),
    parted_by=block_partitioning("archive_id"),
)

ARCHIVE_PROJECTION = (
    "serial AS archive_id",
    "ticket_number AS stream_record_id",
    "payload AS streaming_data",
)
_MAX_ARCHIVE_ID_METADATA_KEY = "highest archive_id"
_MAX_OFFSET_METADATA_KEY = "highest msg_offset"
_LAST_RUN_METADATA_KEY = "last run"


class ArchiveStream(TopicJob):
    """Upserts messages by serial, keeping the highest offset, even for late-arriving serials.

    The DELIVERIES table logs each record once, with the job `run` that first received it.
    The run number auto-increments unless one is provided.
    """

    name = "archive"
    result_table = STREAM_ARCHIVE
    columns = ARCHIVE_PROJECTION
    survives_rereading = True

    def __init__(self, warehouse: Warehouse, run: int | None = None):
        super().__init__(warehouse)
        self.run = (
            run or warehouse.table(DELIVERIES).notes.get(_LAST_RUN_METADATA_KEY, 0) + 1
        )

    def apply(self, batch: MessageBatch) -> None:
        delivery_log = self.warehouse.table(DELIVERIES)
        if batch.highest_serial is None or self.holds(delivery_log, batch):
            return
        max_logged_offset = delivery_log.notes.get(
            _MAX_OFFSET_METADATA_KEY, batch.first_offset - 1
        )
        new_records = batch.records
        latest = get_latest_per_key(batch.records, ["archive_id"], ["msg_offset"])
        if batch.first_offset <= max_logged_offset:
            logged = scratch.materialize(
                delivery_log.matching(batch.records.select("archive_id"))
            )
            new_records = new_records.join(logged, "msg_offset", "left_anti")
            latest = _drop_superseded(latest, logged)
        upsert_messages(self.warehouse, latest, batch.highest_serial)
        delivery_log.commit(
            inserted=new_records.withColumn("run", lit(self.run)),
            notes={
                **self.receipt(batch),
                _MAX_OFFSET_METADATA_KEY: max(max_logged_offset, batch.last_offset),
                _LAST_RUN_METADATA_KEY: self.run,
            },
        )

    def delivered(self) -> DataFrame:
        """Return the rows this job archived, with their offset, delivery count and first run."""
        deliveries = (
            self.warehouse.table(DELIVERIES)
            .read()
            .groupBy("archive_id")
            .agg(
                expr("max(msg_offset) AS msg_offset"),
                expr("count(*) AS deliveries"),
                expr("min(run) AS first_run"),
            )
        )
        return self.result().join(deliveries, "archive_id")


class MonotonicArchiveStream(TopicJob):
    """Archives serials above the high-water mark, skipping replays, corrections and late serials."""

    name = "rising_archive"
    result_table = STREAM_ARCHIVE
    columns = ARCHIVE_PROJECTION
    needs_order = True
    survives_rereading = True

    def apply(self, batch: MessageBatch) -> None:
        archive = self.warehouse.table(STREAM_ARCHIVE)
        high_water_mark = _get_high_water_mark(archive)
        if batch.highest_serial is None or batch.highest_serial <= high_water_mark:
            return
        monotonic = (
            OrderedGroups.by_counter(
                batch.records.where(f"archive_id > {high_water_mark}"), "msg_offset"
            )
            .add(mark=max_before("archive_id"))
            .where("mark IS NULL OR archive_id > mark")
        )
        with held(monotonic.rows) as new_records:
            self.warehouse.table(RISING_OFFSETS).commit(upserted=new_records)
            archive.commit(
                inserted=new_records,
                notes={_MAX_ARCHIVE_ID_METADATA_KEY: batch.highest_serial},
            )

    def result(self) -> DataFrame:
        """Return the rows this job archived, with their offsets."""
        return (
            super()
            .result()
            .join(self.warehouse.table(RISING_OFFSETS).read(), "archive_id")
        )


def xml_stream_archive(
    spark: SparkSession, location: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the topic's messages into the archive by serial number, and return the archive."""
    return ArchiveStream(Warehouse(spark, location).writing_to(output)).catch_up()


def xml_ordered_archive(
    spark: SparkSession, location: str, *, output: str | None = None
) -> DataFrame:
    """Archive and return the messages whose serial exceeds all previous serials."""
    return MonotonicArchiveStream(
        Warehouse(spark, location).writing_to(output)
    ).catch_up()


def upsert_messages(
    warehouse: Warehouse, records: DataFrame, highest_serial: int
) -> None:
    """Upsert one row per serial. Most are above the high-water mark and are simply appended."""
    archive = warehouse.table(STREAM_ARCHIVE)
    high_water_mark = _get_high_water_mark(archive)
    with held(records.select(*STREAM_ARCHIVE.columns)) as records:
        late_ids = records.where(f"archive_id <= {high_water_mark}").select(
            "archive_id"
        )
        archive.rewrite(
            archive.parts_of(late_ids),
            lambda existing: existing.join(
                late_ids, "archive_id", "left_anti"
            ).unionByName(records),
            {_MAX_ARCHIVE_ID_METADATA_KEY: max(high_water_mark, highest_serial)},
            touching=late_ids,
        )


def _get_high_water_mark(archive: StoredTable) -> int:
    """Return the highest archived serial, scanning the table only if no stream has written to it."""
    if _MAX_ARCHIVE_ID_METADATA_KEY in archive.notes:
        return archive.notes[_MAX_ARCHIVE_ID_METADATA_KEY]
    return highest(archive.read(), "archive_id")


def _drop_superseded(latest: DataFrame, logged: DataFrame) -> DataFrame:
    """Drop rows whose serial is already in `logged` with the same or a higher offset."""
    max_offsets = logged.groupBy("archive_id").agg(
        expr("max(msg_offset) AS stored_offset")
    )
    return latest.join(max_offsets, "archive_id", "left").where(
        "stored_offset IS NULL OR msg_offset > stored_offset"
    )
