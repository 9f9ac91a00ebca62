"""Streaming load of the SCD Type 2 mart directly from the XML topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deskmart.defaults import XML_FEED
from deskmart.feeds import FIELDS, XmlFeed
from deskmart.loads.audit import COUNT_EXPRESSIONS, AuditEntry, LoadCounts
from deskmart.loads.mart_load import (
    TICKET_PARTITIONS,
    UPDATED_PARTITIONS,
    commit_versions,
)
from deskmart.operators.conform import conform
from deskmart.operators.figures import materialize_with_metrics
from deskmart.operators.history import router_group
from deskmart.operators.joins import join_lookup
from deskmart.operators.ordered import (
    OrderedGroups,
    next_matching_row,
    max_before,
    previous_row,
    sum_before,
)
from deskmart.schemas import (
    TICKET_PARTITIONING,
    CONFORMED_COLUMNS,
    MART,
    OPEN_END,
    TICKET_KEY,
    TableSpec,
)
from deskmart.sources.registry import Source, get_active_source
from deskmart.sources.table import StoredTable
from deskmart.sources.warehouse import Warehouse
from deskmart.streaming.jobs import MessageBatch, TopicJob

TICKET_SERIALS = TableSpec(
    "mart_ticket_serials",
    "source_id bigint, source_system_identifier string, highest_serial bigint",
    key=TICKET_KEY,
    merge={"highest_serial": "max(highest_serial)"},
    parted_by=TICKET_PARTITIONING,
)

_COUNTS_METADATA_KEY = "counts of the last streamed batch"
_IS_CHANGE = "router_group != 'DUPLICATE'"


class MartStream(TopicJob):
    """Applies records in offset order, using `received_at` as each record's effective time.

    A record is skipped if its serial or ticket number is 0, or if its serial is lower than an
    earlier one for the same ticket. Each batch is logged as a separate load in the audit table.
    """

    name = "mart"
    result_table = MART
    columns = ("received_at", "ticket_number", *FIELDS)
    needs_order = True

    def __init__(self, warehouse: Warehouse, source_name: str = XML_FEED.source_name):
        super().__init__(warehouse)
        self.feed = XmlFeed(source_name)

    def apply(self, batch: MessageBatch) -> None:
        """Merge the batch, committing serials last so that a retry reads the same serial state."""
        source = self._source()
        serials = self.warehouse.table(TICKET_SERIALS)
        if (
            not source.active
            or batch.highest_serial is None
            or self.holds(serials, batch)
        ):
            return
        run_id = "stream__{}__{}_{}".format(batch.stream_id, *batch.place)
        audit_entry = AuditEntry.named(self.warehouse, run_id)[0].started(
            self.warehouse
        )
        mart = self.warehouse.table(MART)
        records_with_ids = batch.records.where("serial != 0 AND ticket_number != 0")
        conformed = conform(records_with_ids, self.feed, source, self.warehouse)
        records, partitions = materialize_with_metrics(
            conformed.select(*CONFORMED_COLUMNS, "serial", "msg_offset", "received_at"),
            mart=TICKET_PARTITIONS,
            serials=f"collect_set({TICKET_SERIALS.part})",
        )
        if not self.holds(mart, batch):
            active = mart.read(partitions["mart"]).where("active_flag = 1")
            ticket_state = _get_stored_ticket_state(
                records, active, serials.read(partitions["serials"])
            )
            self._merge(
                mart,
                classify_changes_in_order(records, ticket_state),
                audit_entry,
                batch,
            )
        audit_entry.finish(
            self.warehouse, LoadCounts(**mart.notes[_COUNTS_METADATA_KEY])
        )
        batch_serials = records.selectExpr(*TICKET_KEY, "serial AS highest_serial")
        serials.rewrite(
            partitions["serials"],
            lambda df: serials.merged(df.union(batch_serials)),
            self.receipt(batch),
        )

    def result(self) -> DataFrame:
        """Return the mart rows for this source."""
        return self._source().own(super().result())

    def _source(self) -> Source:
        return get_active_source(self.warehouse, self.feed.source_name)

    def _merge(
        self,
        mart: StoredTable,
        classified: DataFrame,
        audit_entry: AuditEntry,
        batch: MessageBatch,
    ) -> None:
        classified, counts = materialize_with_metrics(
            classified, parts=UPDATED_PARTITIONS, **COUNT_EXPRESSIONS
        )
        with_load_id = classified.selectExpr(
            "*",
            f"{audit_entry.load_id}L AS data_load_id",
            f"msg_offset - {batch.first_offset}L AS slot",
        )
        num_slots = batch.last_offset - batch.first_offset + 1
        partitions = counts.pop("parts")
        commit_versions(
            mart,
            with_load_id,
            num_slots,
            partitions,
            {**self.receipt(batch), _COUNTS_METADATA_KEY: counts},
        )


def _get_stored_ticket_state(
    records: DataFrame, active: DataFrame, serials: DataFrame
) -> DataFrame:
    """Return the stored `highest_serial` and `historic_hash_key` for the tickets in `records`."""
    hashes = active.select(*TICKET_KEY, "mart_id", "source_hash_key")
    existing = hashes.unionByName(serials, allowMissingColumns=True)
    return (
        join_lookup(
            existing,
            records.select(*TICKET_KEY),
            TICKET_KEY,
            spread_by=["mart_id"],
            how="left_semi",
        )
        .groupBy(*TICKET_KEY)
        .agg(
            expr("max(highest_serial) AS highest_serial"),
            expr("max_by(source_hash_key, mart_id) AS historic_hash_key"),
        )
    )


def classify_changes_in_order(records: DataFrame, ticket_state: DataFrame) -> DataFrame:
    """Classify each ticket's records in offset order and assign effective dates to the changes.

    A duplicate leaves the active hash unchanged, so each record can be compared with the previous
    record's hash regardless of how that record was classified. This avoids sequential processing.
    """
    tickets = OrderedGroups.by(records, TICKET_KEY, ["msg_offset"])
    tickets = tickets.with_rows(
        join_lookup(tickets.sliced, ticket_state, TICKET_KEY, spread_by=["msg_offset"])
    )
    in_order = (
        tickets.add(earlier_serial=max_before("serial"))
        .where("serial = greatest(serial, earlier_serial, highest_serial)")
        .add(before=previous_row("source_hash_key"))
    )
    change_type = router_group("coalesce(before.source_hash_key, historic_hash_key)")
    classified = in_order.with_rows(in_order.sliced.selectExpr("*", change_type)).add(
        changes=sum_before(f"int({_IS_CHANGE})"),
        after=next_matching_row("received_at", where=_IS_CHANGE),
    )
    return classified.rows.selectExpr(
        *CONFORMED_COLUMNS,
        "router_group",
        "msg_offset",
        "changes = 0 AS is_first",
        "int(after IS NULL) AS active_flag",
        "received_at AS start_date",
        f"coalesce(after.received_at, {OPEN_END}) AS end_date",
    )


def xml_stream_mart_load(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    source_name: str = XML_FEED.source_name,
) -> DataFrame:
    """Load the topic into the mart, one version per change, and return the source's rows."""
    return MartStream(
        Warehouse(spark, location).writing_to(output), source_name
    ).catch_up()
