"""The load audit table: one row per load, marked RUNNING on start and SUCCESS on completion."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, col, concat_ws, desc, expr, lit, when

from deskmart.schemas import DATA_LOADS, LOADS_PER_PARTITION, MAX_BLOCKS
from deskmart.sources.local import local_rows
from deskmart.sources.warehouse import Warehouse

# SQL aggregates for each LoadCounts field. Input rows need router_group and is_valid_data.
COUNT_EXPRESSIONS = {
    "inserts": "count_if(router_group = 'INSERT')",
    "updates": "count_if(router_group = 'UPDATE')",
    "duplicates": "count_if(router_group = 'DUPLICATE')",
    "valid": "count_if(router_group != 'DUPLICATE' AND is_valid_data = 1)",
}


@dataclass(frozen=True)
class LoadCounts:
    """A batch's record counts by outcome. `valid` covers only inserts and updates."""

    inserts: int = 0
    updates: int = 0
    duplicates: int = 0
    valid: int = 0

    @property
    def upserts(self) -> int:
        return self.inserts + self.updates

    @property
    def valid_percentage(self) -> int:
        """The percentage of upserts that are valid, rounded half up; 0 if there are no upserts."""
        return (
            (200 * self.valid + self.upserts) // (2 * self.upserts)
            if self.upserts
            else 0
        )


@dataclass(frozen=True)
class AuditEntry:
    """The audit row of a load that has started."""

    load_id: int
    run_id: str
    started_at: datetime

    @classmethod
    def named(cls, warehouse: Warehouse, run_id: str) -> tuple[AuditEntry, bool]:
        """Return a run's entry and whether it is already RUNNING. A known run id reuses its row."""
        load_id, is_running = _resolve_audit_id(warehouse, col("dag_id") == run_id)
        return cls(load_id, run_id, utc_now()), is_running

    @classmethod
    def numbered(cls, warehouse: Warehouse, prefix: str) -> tuple[AuditEntry, bool]:
        """Like `named`, but generate the run id. Resumes a RUNNING entry with the same `prefix`."""
        has_prefix = col("dag_id") == concat_ws("__", lit(prefix), "data_load_id")
        load_id, is_running = _resolve_audit_id(
            warehouse, has_prefix & expr("load_status = 'RUNNING'")
        )
        return cls(load_id, f"{prefix}__{load_id}", utc_now()), is_running

    def started(self, warehouse: Warehouse) -> AuditEntry:
        """Mark the run as RUNNING."""
        self._store(warehouse, load_status="RUNNING")
        return self

    def finish(self, warehouse: Warehouse, counts: LoadCounts) -> None:
        """Mark the run as SUCCESS and record its counts and duration."""
        ended_at = utc_now()
        self._store(
            warehouse,
            load_status="SUCCESS",
            load_end_date=ended_at,
            batch_count=counts.upserts + counts.duplicates,
            insert_count=counts.inserts,
            update_count=counts.updates,
            duplicate_count=counts.duplicates,
            upsert_count=counts.upserts,
            valid_count=counts.valid,
            invalid_count=counts.upserts - counts.valid,
            data_valid_percentage=counts.valid_percentage,
            load_duration=f"{(ended_at - self.started_at).total_seconds():.2f} seconds",
        )

    def _store(self, warehouse: Warehouse, **values: object) -> None:
        values.update(
            data_load_id=self.load_id,
            dag_id=self.run_id,
            load_start_date=self.started_at,
        )
        entry_df = local_rows(warehouse.spark, [values], DATA_LOADS.ddl)
        warehouse.table(DATA_LOADS).rewrite(
            [str(int(self.load_id / LOADS_PER_PARTITION) % MAX_BLOCKS)],
            lambda df: df.where(f"data_load_id != {self.load_id}")
            .union(entry_df)
            .coalesce(1),
        )


def _resolve_audit_id(warehouse: Warehouse, run_filter: Column) -> tuple[int, bool]:
    """Return the lowest matching load id, or else the next unused id, and whether it is RUNNING."""
    loads = warehouse.table(DATA_LOADS).read()
    matching_id = when(run_filter, col("data_load_id")).alias("own_id")
    row = (
        loads.select(matching_id, "data_load_id", "load_status")
        .orderBy(asc_nulls_last("own_id"), desc("data_load_id"))
        .first()
    )
    if row is None or row.own_id is None:
        return (row.data_load_id if row else 0) + 1, False
    return row.own_id, row.load_status == "RUNNING"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all warehouse timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
