"""Archiving for multi-partition topics, where order is only guaranteed within a partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from deskmart.operators.ranking import get_latest_per_key
from deskmart.schemas import (
    STREAM_ARCHIVE,
    STREAM_MESSAGES,
    TableSpec,
    block_partitioning,
)
from deskmart.sources import scratch
from deskmart.streaming.archive import ARCHIVE_PROJECTION, upsert_messages
from deskmart.streaming.jobs import MessageBatch, TopicJob

PARTITIONED_MESSAGES = TableSpec(
    "partitioned_messages",
    f"topic_partition int NOT NULL, {STREAM_MESSAGES.ddl}",
    key=("topic_partition", "msg_offset"),
)
ARCHIVE_ORIGINS = TableSpec(
    "archive_origins",
    "archive_id bigint, received_at timestamp_ntz, msg_offset bigint, topic_partition int",
    key=("archive_id",),
    parted_by=block_partitioning("archive_id"),
)
PARTITION_COUNTS = TableSpec(
    "partition_counts",
    "topic_partition int, messages bigint, unreadable bigint, next_offset bigint",
    key=("topic_partition",),
    merge={
        "messages": "sum(messages)",
        "unreadable": "sum(unreadable)",
        "next_offset": "max(next_offset)",
    },
)

_PRECEDENCE = ("received_at", "msg_offset", "topic_partition")


class PartitionedArchiveStream(TopicJob):
    """Upserts messages from any number of partitions by serial, keeping the latest received.

    Ties are broken by highest offset, then by highest partition number.
    """

    name = "partitioned_archive"
    source_table = PARTITIONED_MESSAGES
    result_table = STREAM_ARCHIVE
    columns = (*ARCHIVE_PROJECTION, "received_at", "topic_partition")
    compares_offsets = False

    def apply(self, batch: MessageBatch) -> None:
        """Archive the batch, committing counts last. Both preceding writes are idempotent."""
        counts, origins = map(self.warehouse.table, (PARTITION_COUNTS, ARCHIVE_ORIGINS))
        if self.holds(counts, batch):
            return
        if batch.highest_serial is not None:
            precedence = struct(*_PRECEDENCE)
            existing = origins.matching(batch.records.select("archive_id"))
            upserts = scratch.materialize(
                get_latest_per_key(batch.records, ["archive_id"], _PRECEDENCE)
                .join(
                    existing.select("archive_id", precedence.alias("stored")),
                    "archive_id",
                    "left",
                )
                .where(col("stored").isNull() | (precedence > col("stored")))
            )
            upsert_messages(self.warehouse, upserts, batch.highest_serial)
            origins.commit(upserted=upserts)
        batch_counts = batch.messages.groupBy("topic_partition").agg(
            expr("count(*) AS messages"),
            expr("count(fault) AS unreadable"),
            expr("max(msg_offset) + 1 AS next_offset"),
        )
        self.commit_once(counts, batch, upserted=batch_counts)

    def progress(self, partitions: int = 0) -> DataFrame:
        """Return each partition's next offset and its message counts by outcome.

        Partitions numbered below `partitions` are included even if they had no messages.
        """
        counts, origins = map(self.warehouse.table, (PARTITION_COUNTS, ARCHIVE_ORIGINS))
        archived = (
            origins.read().groupBy("topic_partition").agg(expr("count(*) AS archived"))
        )
        return (
            self.warehouse.spark.range(partitions)
            .selectExpr("int(id) AS topic_partition")
            .join(counts.read(), "topic_partition", "full")
            .join(archived, "topic_partition", "left")
            .fillna(0)
            .selectExpr(
                "topic_partition",
                "messages",
                "unreadable",
                "archived",
                "messages - unreadable - archived AS superseded",
                "next_offset",
            )
        )
