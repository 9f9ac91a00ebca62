"""Incremental load of a single source into the SCD Type 2 mart."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from deskmart.feeds import Feed
from deskmart.functions import times
from deskmart.loads.audit import COUNT_EXPRESSIONS, AuditEntry, LoadCounts
from deskmart.loads.batches import Batch, next_batch
from deskmart.operators import history
from deskmart.operators.conform import conform
from deskmart.operators.figures import materialize_with_metrics
from deskmart.operators.ids import with_slots
from deskmart.operators.joins import BloomFilter
from deskmart.operators.ranking import highest
from deskmart.operators.sizing import is_small
from deskmart.schemas import (
    ACTIVE_PARTITION,
    CONFORMED_COLUMNS,
    MART,
    OPEN_END,
    TICKET_KEY,
)
from deskmart.sources import registry, scratch
from deskmart.sources.table import CommitMetadata, StoredTable
from deskmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# SQL aggregates for the partitions that hold incoming tickets, and those with versions to expire.
TICKET_PARTITIONS = f"collect_set({ACTIVE_PARTITION})"
UPDATED_PARTITIONS = (
    f"collect_set(if(router_group = 'UPDATE', {ACTIVE_PARTITION}, NULL))"
)

_LAST_ID_METADATA_KEY = "last mart_id"


@dataclass(frozen=True)
class LoadCommitInfo:
    """The result of a load's mart write. `commits` is the source's commit count after the load."""

    entry: AuditEntry
    counts: LoadCounts
    cursor: int
    read_up_to: int | None
    commits: int

    def as_note(self) -> dict[str, Any]:
        metadata = asdict(self)
        metadata["entry"]["started_at"] = self.entry.started_at.isoformat()
        return metadata

    @classmethod
    def from_note(cls, metadata: Mapping[str, Any]) -> LoadCommitInfo:
        load_id, run_id, started_at = metadata["entry"].values()
        entry = AuditEntry(load_id, run_id, datetime.fromisoformat(started_at))
        return cls(
            **{**metadata, "entry": entry, "counts": LoadCounts(**metadata["counts"])}
        )


class MartLoad:
    """A load in four durable steps: audit RUNNING, commit the mart, audit SUCCESS, save the cursor.

    The load is safe to retry after a failure at any point. Its `LoadCommitInfo` is stored in the
    mart's commit metadata, so the source's next load, regardless of run id, first completes any
    unfinished steps. The mart is opened before the cursor is read, so a load that loses a race
    with a concurrent one fails instead of overwriting newer versions with stale ones.

    Callers that already know the mart's `highest_id` can pass it to avoid a scan on the first load.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        feed: Feed,
        load_time: datetime,
        run_id: str | None = None,
        *,
        highest_id: int | None = None,
    ):
        self.warehouse = warehouse
        self.feed = feed
        self.load_time = load_time
        self.run_id = run_id
        self.highest_id = highest_id
        self.mart = warehouse.table(MART)
        self.source = registry.get_active_source(warehouse, feed.source_name)
        self._note = f"last load of source {self.source.id}"

    def run(self, raw: DataFrame | None = None) -> LoadCommitInfo | None:
        """Load new records from `raw` or the feed's table. No-op if nothing is new or pending."""
        commit_info = self.write_mart(raw)
        if commit_info:
            self.finish(commit_info)
        return commit_info

    def write_mart(self, raw: DataFrame | None = None) -> LoadCommitInfo | None:
        """Mark the audit row as RUNNING and commit the batch to the mart (steps 1 and 2)."""
        if not self.source.active:
            logger.info("%s is not an active source", self.feed.source_name)
            return None
        if pending := self._pending_receipt():
            logger.info(
                "%s has written the mart but did not finish", pending.entry.run_id
            )
            if pending.entry.run_id == self.run_id:
                return replace(pending, entry=pending.entry.started(self.warehouse))
            self.finish(pending)
            self.source = registry.get_active_source(
                self.warehouse, self.feed.source_name
            )

        with scratch.temporary(self.warehouse.spark):
            batch = next_batch(self.warehouse, self.feed, self.source, raw)
            entry, was_running = self._audit_entry()
            if batch:
                return self._merge(batch, entry.started(self.warehouse))
        logger.info("nothing to load from %s", self.feed.source_name)
        # If another run loaded an earlier attempt's data, its RUNNING audit row still needs closing.
        source_state = (self.source.cursor, self.source.read_up_to, self.source.commits)
        return (
            LoadCommitInfo(entry, LoadCounts(), *source_state) if was_running else None
        )

    def finish(self, commit_info: LoadCommitInfo) -> None:
        """Mark the audit row as SUCCESS and save the source's cursor (steps 3 and 4)."""
        commit_info.entry.finish(self.warehouse, commit_info.counts)
        registry.store_cursor(
            self.warehouse,
            self.source,
            commit_info.cursor,
            commit_info.read_up_to,
            commit_info.commits,
        )
        logger.info(
            "%s: %s, cursor at %d",
            commit_info.entry.run_id,
            commit_info.counts,
            commit_info.cursor,
        )

    def _pending_receipt(self) -> LoadCommitInfo | None:
        metadata = self.mart.notes.get(self._note)
        is_pending = metadata and metadata["commits"] > self.source.commits
        return LoadCommitInfo.from_note(metadata) if is_pending else None

    def _audit_entry(self) -> tuple[AuditEntry, bool]:
        if self.run_id:
            return AuditEntry.named(self.warehouse, self.run_id)
        run_id_prefix = f"load__{self.feed.source_name}__{self.load_time.isoformat()}"
        return AuditEntry.numbered(self.warehouse, run_id_prefix)

    def _merge(self, batch: Batch, entry: AuditEntry) -> LoadCommitInfo:
        """Merge the batch into the mart.

        Change detection reads only ids, ticket keys and hashes, and only in the batch's partitions.
        """
        conformed = conform(
            batch.records,
            self.feed,
            self.source,
            self.warehouse,
            costly=not batch.is_written,
        )
        incoming, batch_metrics = with_slots(
            conformed.select(*CONFORMED_COLUMNS), parts=TICKET_PARTITIONS
        )
        active = self.source.own(self.mart.read(batch_metrics["parts"])).where(
            "active_flag = 1"
        )
        if not is_small(active):
            active = BloomFilter(incoming.select(*TICKET_KEY), like=active).candidates(
                active
            )
        classified, change_metrics = materialize_with_metrics(
            history.classify_changes(incoming, active),
            parts=UPDATED_PARTITIONS,
            **COUNT_EXPRESSIONS,
        )
        partitions = change_metrics.pop("parts")
        counts = LoadCounts(**change_metrics)
        commit_count = self.source.commits + bool(counts.upserts)
        commit_info = LoadCommitInfo(
            entry, counts, batch.cursor, batch.read_up_to, commit_count
        )
        if counts.upserts:
            versions = classified.withColumn(
                "start_date", times.timestamp_literal(self.load_time)
            ).selectExpr(
                "*",
                f"{OPEN_END} AS end_date",
                "1 AS active_flag",
                f"{entry.load_id}L AS data_load_id",
                "true AS is_first",
            )
            metadata = {self._note: commit_info.as_note()}
            commit_versions(
                self.mart,
                versions,
                batch_metrics["slots"],
                partitions,
                metadata,
                self.highest_id,
            )
        return commit_info


def commit_versions(
    mart: StoredTable,
    classified: DataFrame,
    num_slots: int,
    partitions: Collection[str],
    metadata: CommitMetadata,
    highest_id: int | None = None,
) -> None:
    """Atomically insert new and changed rows and expire the active versions they replace.

    Each row's mart_id is derived from its unique `slot`, which is less than `num_slots`. A ticket's
    old versions expire at the start date of its `is_first` change, and only their `partitions` are
    rewritten. `highest_id` is used only if no commit has recorded the last allocated id yet.
    """
    last_id = (
        mart.notes.get(_LAST_ID_METADATA_KEY)
        or highest_id
        or highest(mart.read(), "mart_id")
    )
    changes = classified.where("router_group != 'DUPLICATE'")
    new_versions = changes.selectExpr("*", f"{last_id}L + 1 + slot AS mart_id").select(
        *MART.columns
    )
    expirations = classified.where("router_group = 'UPDATE' AND is_first").selectExpr(
        *TICKET_KEY, "start_date AS ends_at"
    )
    mart.rewrite(
        partitions,
        lambda existing: history.expire_versions(existing, expirations).unionByName(
            new_versions
        ),
        {**metadata, _LAST_ID_METADATA_KEY: last_id + num_slots},
        touching=expirations.selectExpr(*TICKET_KEY, "1 AS active_flag"),
    )
