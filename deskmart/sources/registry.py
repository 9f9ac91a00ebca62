"""The source registry and per-source cursors (the last serial number loaded into the mart)."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from deskmart.schemas import FEED_SOURCES
from deskmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Source:
    """A source registry entry. `id` is None for inactive or unregistered sources.

    `read_up_to` is the offset in the source's raw table before which all rows have been processed.
    `commits` is the number of the source's mart commits reflected in the cursor.
    """

    id: int | None = None
    cursor: int = 0
    read_up_to: int | None = None
    commits: int = field(default=0, compare=False)

    @property
    def active(self) -> bool:
        return self.id is not None

    @property
    def id_column(self) -> Column:
        return expr(f"bigint({self.id if self.active else 'NULL'})")

    def admitted(self, df: DataFrame) -> DataFrame:
        """Return `df` if the source is active, otherwise an empty DataFrame that needs no scan."""
        return df if self.active else df.where("false")

    def own(self, df: DataFrame) -> DataFrame:
        """Filter to rows with this source's `source_id`."""
        return df.where(f"source_id = {self.id}" if self.active else "false")

    def unloaded(self, df: DataFrame, serial_column: str = "serial") -> DataFrame:
        """Filter to rows whose serial number is greater than the cursor."""
        return self.admitted(df).where(f"{serial_column} > {self.cursor}")


def get_active_sources(warehouse: Warehouse, *names: str) -> list[Source]:
    """Look up active sources by exact name, using the oldest entry for duplicate names."""
    registry = warehouse.existing_table(FEED_SOURCES)
    active_df = (
        registry.read()
        .where("active_flag = 1")
        .where(col("source_name").isin(*names))
        .select("source_id", "source_name", "last_loaded_record_id")
    )
    sources_by_name = {}
    for source_id, name, cursor in sorted(active_df.collect(), reverse=True):
        # An offset is valid only for the cursor it was saved with; ignore it after a manual rewind.
        saved_cursor, offset, commit_count = registry.notes.get(
            str(source_id), (None, None, 0)
        )
        offset = offset if saved_cursor == cursor else None
        sources_by_name[name] = Source(source_id, cursor or 0, offset, commit_count)
    return [sources_by_name.get(name, Source()) for name in names]


def get_active_source(warehouse: Warehouse, name: str) -> Source:
    """Look up an active source by exact name."""
    return get_active_sources(warehouse, name)[0]


def store_cursor(
    warehouse: Warehouse,
    source: Source,
    cursor: int,
    read_offset: int | None = None,
    commit_count: int | None = None,
) -> None:
    """Save `cursor` as the source's high-water mark, unless a later load has already saved one."""
    registry = warehouse.table(FEED_SOURCES)
    *_, saved_commit_count = registry.notes.get(str(source.id), [0])
    if commit_count is not None and commit_count < saved_commit_count:
        return
    updated_cursor = expr(
        f"if(source_id = {source.id}, {cursor}L, last_loaded_record_id)"
    )
    registry.replace(
        registry.read().withColumn("last_loaded_record_id", updated_cursor),
        notes={
            str(source.id): (cursor, read_offset, commit_count or saved_commit_count)
        },
    )
