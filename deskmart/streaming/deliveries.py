"""Streaming jobs for dead letters, message deduplication and topic health monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, greatest, lit

from deskmart.defaults import XML_FEED
from deskmart.functions import times
from deskmart.operators.ordered import OrderedGroups, max_before
from deskmart.operators.ranking import earliest
from deskmart.schemas import TableSpec, block_partitioning
from deskmart.sources.table import StoredTable
from deskmart.sources.warehouse import Warehouse
from deskmart.streaming.jobs import MessageBatch, TopicJob

DEAD_LETTERS = TableSpec(
    "dead_letters",
    "msg_offset bigint, received_at timestamp_ntz, reason string, payload string",
    key=("msg_offset",),
)
FIRST_DELIVERIES = TableSpec(
    "first_deliveries",
    """msg_offset bigint, received_at timestamp_ntz, serial bigint, ticket_number bigint,
    digest binary, payload string""",
    key=("serial", "digest"),
    parted_by=block_partitioning("serial"),
)
TOPIC_HEALTH = TableSpec(
    "topic_health",
    """hour_start timestamp_ntz, messages bigint, unreadable bigint, out_of_order bigint,
    delayed bigint, max_delay_seconds double""",
    key=("hour_start",),
    merge={
        **{
            name: f"sum({name})"
            for name in ("messages", "unreadable", "out_of_order", "delayed")
        },
        "max_delay_seconds": "max(max_delay_seconds)",
    },
)

# Duplicate payloads are identified by their SHA-256 hash.
DIGEST = "unhex(sha2(payload, 256)) AS digest"

DELAYED_AFTER_SECONDS = 600
_MAX_SERIAL_METADATA_KEY = "highest serial"


class DeadLetterStream(TopicJob):
    """Writes malformed messages to the dead-letter table, with the failure reason."""

    name = "dead_letters"
    result_table = DEAD_LETTERS
    columns = ("received_at", "if(fault IS NULL, NULL, payload) AS payload")
    compares_offsets = False

    def apply(self, batch: MessageBatch) -> None:
        dead_letters = batch.messages.where("fault IS NOT NULL").withColumnRenamed(
            "fault", "reason"
        )
        self.commit_once(
            self.warehouse.table(DEAD_LETTERS), batch, inserted=dead_letters
        )


class FirstDeliveryStream(TopicJob):
    """Keeps each payload's first delivery. Late serials and corrections are not duplicates."""

    name = "first_deliveries"
    result_table = FIRST_DELIVERIES
    columns = ("received_at", "ticket_number", DIGEST, "payload")
    needs_order = True
    survives_rereading = True

    def apply(self, batch: MessageBatch) -> None:
        table = self.warehouse.table(FIRST_DELIVERIES)
        self.commit_once(
            table, batch, inserted=deduplicate_payloads(batch.records, table)
        )

    def result(self) -> DataFrame:
        first_deliveries = super().result()
        return first_deliveries.selectExpr(
            "msg_offset",
            "received_at",
            "serial AS serial_number",
            "ticket_number AS support_identifier",
        )


class TopicHealthStream(TopicJob):
    """Counts total, malformed, out-of-order and delayed messages per hour."""

    name = "topic_health"
    result_table = TOPIC_HEALTH
    columns = ("received_at", "time_stamp")
    needs_order = True

    def apply(self, batch: MessageBatch) -> None:
        table = self.warehouse.table(TOPIC_HEALTH)
        if self.holds(table, batch):
            return
        prev_max_serial = table.notes.get(_MAX_SERIAL_METADATA_KEY)
        with_running_max = OrderedGroups.by_counter(batch.messages, "msg_offset").add(
            mark=max_before("if(fault IS NULL, serial, NULL)")
        )
        valid_filter = "FILTER (WHERE fault IS NULL)"
        hourly_metrics = (
            with_running_max.rows.withColumns(
                {
                    "mark": greatest("mark", lit(prev_max_serial)),
                    "sent_at": XML_FEED.sent_at(),
                }
            )
            .withColumn("delay", times.seconds_between("sent_at", "received_at"))
            .groupBy(times.hour_start("received_at").alias("hour_start"))
            .agg(
                expr("count(*) AS messages"),
                expr("count(fault) AS unreadable"),
                expr(f"count_if(serial <= mark) {valid_filter} AS out_of_order"),
                expr(
                    f"count_if(delay > {DELAYED_AFTER_SECONDS}) {valid_filter} AS delayed"
                ),
                expr(f"max(delay) {valid_filter} AS max_delay_seconds"),
            )
        )
        max_serial = max({prev_max_serial, batch.highest_serial} - {None}, default=None)
        table.commit(
            upserted=hourly_metrics,
            notes={**self.receipt(batch), _MAX_SERIAL_METADATA_KEY: max_serial},
        )


def deduplicate_payloads(records: DataFrame, seen: StoredTable) -> DataFrame:
    """Keep the first record per `serial` and `digest`, excluding those already in `seen`."""
    dedup_keys = ["serial", "digest"]
    deduplicated = earliest(records, dedup_keys, ["msg_offset"])
    return deduplicated.join(
        seen.matching(records.select(*dedup_keys)), dedup_keys, "left_anti"
    )


def stream_dead_letters(
    spark: SparkSession, location: str, *, output: str | None = None
) -> DataFrame:
    """Return the topic's malformed messages with their failure reasons."""
    return DeadLetterStream(Warehouse(spark, location).writing_to(output)).catch_up()


def stream_first_deliveries(
    spark: SparkSession, location: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate the topic's records, with no time limit on detecting redeliveries."""
    return FirstDeliveryStream(Warehouse(spark, location).writing_to(output)).catch_up()


def stream_delivery_monitor(
    spark: SparkSession, location: str, *, output: str | None = None
) -> DataFrame:
    """Return hourly topic metrics: volume, malformed and out-of-order messages, and latency."""
    return TopicHealthStream(Warehouse(spark, location).writing_to(output)).catch_up()
