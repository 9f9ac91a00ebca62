"""Streaming ticket-level tables: latest values, current state, and transfer follow-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deskmart.defaults import CSV_FEED, XML_FEED
from deskmart.feeds import CsvFeed
from deskmart.functions import times
from deskmart.loads.batches import LINE_ORDER
from deskmart.operators.conform import business_values
from deskmart.operators.figures import collect_metrics
from deskmart.operators.joins import join_lookup
from deskmart.operators.next_greater import find_next_greater
from deskmart.operators.ranking import get_latest_per_key
from deskmart.operators.sizing import held
from deskmart.schemas import TICKET_LINES, TableSpec, block_partitioning
from deskmart.sources.warehouse import Warehouse
from deskmart.streaming.jobs import AggregateJob, MessageBatch, TopicJob

CURRENT_TICKETS = TableSpec(
    "current_tickets",
    """ticket_identifier bigint, file_name string, line_no bigint, agent_name string,
    interaction_date timestamp_ntz, handle_time int, query_status string, customer_rating int,
    records bigint""",
    key=("ticket_identifier",),
    parted_by=block_partitioning("ticket_identifier"),
)
TICKET_STATES = TableSpec(
    "ticket_states",
    """support_identifier bigint, last_serial bigint, last_offset bigint, incident_status string,
    agent_code string, serials bigint, first_sent_at timestamp_ntz,
    first_resolved_at timestamp_ntz""",
    key=("support_identifier",),
    merge={
        **{
            name: f"max_by({name}, (last_serial, last_offset))"
            for name in ("last_serial", "last_offset", "incident_status", "agent_code")
        },
        "serials": "sum(serials)",
        "first_sent_at": "min(first_sent_at)",
        "first_resolved_at": "min(first_resolved_at)",
    },
    parted_by=block_partitioning("support_identifier"),
)
COUNTED_SERIALS = TableSpec(
    "ticket_state_serials",
    "serial bigint, ticket_number bigint",
    key=("serial", "ticket_number"),
    parted_by=block_partitioning("serial"),
)
FOLLOWUPS = TableSpec(
    "transfer_followups",
    """msg_offset bigint, support_identifier bigint, received_at timestamp_ntz,
    followup_offset bigint, wait_seconds double""",
    key=("msg_offset",),
    parted_by=block_partitioning("msg_offset"),
)
TICKET_EVENTS = TableSpec(
    "transfer_followup_events",
    "msg_offset bigint, ticket_number bigint, serial bigint, time bigint, is_transfer boolean",
    key=("msg_offset",),
    parted_by=block_partitioning("ticket_number"),
)

FOLLOWUP_DEADLINE = times.DAY


class CurrentTicketStream(AggregateJob):
    """Keeps the latest record per ticket by file order, so late files never overwrite newer data."""

    name = "current_tickets"
    source_table = TICKET_LINES
    result_table = CURRENT_TICKETS

    def __init__(self, warehouse: Warehouse, source_name: str = CSV_FEED.source_name):
        super().__init__(warehouse)
        self.feed = CsvFeed(source_name)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        records = self.feed.records(stream_df).withColumns(business_values(self.feed))
        tickets = records.selectExpr(
            "ticket_number AS ticket_identifier",
            *LINE_ORDER,
            "agent AS agent_name",
            "interaction_date",
            "handle_time",
            "query_status",
            "customer_rating",
        )
        return get_latest_per_key(
            tickets, CURRENT_TICKETS.key, LINE_ORDER, expr("count(*) AS records")
        )


class TicketStateStream(TopicJob):
    """Tracks each ticket's latest status and agent, and when it was first sent and resolved."""

    name = "ticket_states"
    result_table = TICKET_STATES
    columns = ("ticket_number", "ticket_status", "agent", "time_stamp")
    survives_rereading = True

    def apply(self, batch: MessageBatch) -> None:
        serials_table = self.warehouse.table(COUNTED_SERIALS)
        key_columns = list(COUNTED_SERIALS.key)
        records = batch.records.where("ticket_number != 0")
        seen_serials = serials_table.matching(records.select(*key_columns)).selectExpr(
            "*", "true AS known"
        )
        serials = get_latest_per_key(
            records.withColumn("sent_at", XML_FEED.sent_at()),
            key_columns,
            ["msg_offset"],
            expr("min(sent_at) AS first_sent_at"),
            expr(
                "min(sent_at) FILTER (WHERE ticket_status = 'RESOLVED') AS first_resolved_at"
            ),
        )
        with held(serials.join(seen_serials, key_columns, "left")) as serials:
            states_table = self.warehouse.table(TICKET_STATES)
            updates = serials.selectExpr(
                "*",
                "ticket_number AS support_identifier",
                "serial AS last_serial",
                "msg_offset AS last_offset",
                "ticket_status AS incident_status",
                "agent AS agent_code",
                "int(known IS NULL) AS serials",
            )
            self.commit_once(states_table, batch, upserted=states_table.merged(updates))
            self.commit_once(
                serials_table, batch, inserted=serials.where("known IS NULL")
            )

    def result(self) -> DataFrame:
        return super().result().drop("last_offset")


class TransferFollowupStream(TopicJob):
    """Matches each transfer to its ticket's first record with a greater serial within one day.

    Events can arrive out of order, so a batch may contain follow-ups to stored transfers, and
    stored events may follow up on transfers in the batch. Stored events within one day of the
    batch are therefore matched again.
    """

    name = "transfer_followups"
    result_table = FOLLOWUPS
    columns = (
        "ticket_number",
        "received_at",
        "contact_status <=> 'TRANSFERRED' AS is_transfer",
    )

    def apply(self, batch: MessageBatch) -> None:
        events_table = self.warehouse.table(TICKET_EVENTS)
        new_events = (
            batch.records.where("serial != 0 AND ticket_number != 0")
            .withColumn("time", times.to_micros("received_at"))
            .select(*TICKET_EVENTS.columns)
        )
        min_time, max_time = collect_metrics(
            new_events, first="min(time)", last="max(time)"
        ).values()
        if min_time is None or self.holds(events_table, batch):
            return
        stored_events = events_table.matching(new_events.select("ticket_number")).where(
            f"time BETWEEN {min_time - FOLLOWUP_DEADLINE} AND {max_time + FOLLOWUP_DEADLINE}"
        )
        events = new_events.unionByName(stored_events).selectExpr(
            "ticket_number AS key",
            "msg_offset AS id",
            "time",
            "serial AS value",
            "is_transfer",
        )
        with held(events) as events:
            transfers = events.where(f"is_transfer AND time <= {max_time}")
            matches = find_next_greater(
                transfers, _find_followup_candidates(events, transfers)
            )
            within_deadline = f"next_time - time <= {FOLLOWUP_DEADLINE}"
            followups = matches.withColumn(
                "received_at", times.from_micros("time")
            ).selectExpr(
                "id AS msg_offset",
                "key AS support_identifier",
                "received_at",
                f"if({within_deadline}, next_id, NULL) AS followup_offset",
                f"if({within_deadline}, (next_time - time) / {times.SECOND}, NULL) AS wait_seconds",
            )
            self.warehouse.table(FOLLOWUPS).commit(upserted=followups)
        self.commit_once(events_table, batch, inserted=new_events)


def _find_followup_candidates(events: DataFrame, transfers: DataFrame) -> DataFrame:
    """Prune events to those above their ticket's minimum transfer time and serial."""
    lower_bounds = transfers.groupBy("key").agg(
        expr("min(time) AS first_time"), expr("min(value) AS least_value")
    )
    joined = join_lookup(events, lower_bounds, ["key"], spread_by=["id"], how="inner")
    return joined.where("time > first_time AND value > least_value")


def csv_stream_current_tickets(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    source_name: str = CSV_FEED.source_name,
) -> DataFrame:
    """Return each ticket's latest values across all ticket files, regardless of arrival order."""
    warehouse = Warehouse(spark, location).writing_to(output)
    return CurrentTicketStream(warehouse, source_name).catch_up()


def stream_ticket_state(
    spark: SparkSession, location: str, *, output: str | None = None
) -> DataFrame:
    """Return the state of every ticket on the topic. Late, older serials never overwrite it."""
    return TicketStateStream(Warehouse(spark, location).writing_to(output)).catch_up()


def stream_transfer_followups(
    spark: SparkSession, location: str, *, output: str | None = None
) -> DataFrame:
    """Return each transferred contact with its follow-up within a day, or nulls if it has none."""
    return TransferFollowupStream(
        Warehouse(spark, location).writing_to(output)
    ).catch_up()
