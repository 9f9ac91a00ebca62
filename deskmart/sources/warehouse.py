"""A warehouse of tables stored under one root directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from deskmart.schemas import INPUT_TABLES, MART, RAW_TABLES, TableSpec
from deskmart.sources import scratch
from deskmart.sources.files import Folder
from deskmart.sources.table import (
    ConcurrentWriteError,
    DataFolder,
    Manifest,
    StoredTable,
    vacuum_replaced_data,
)

_ORIGIN_FILE = "_origin.json"


class Warehouse:
    """Provides access to the tables under one location.

    Until a job first writes to a table, it is read from the plain Parquet file or directory
    `<name>.parquet`, so any directory of Parquet tables can be opened as a warehouse. Raw feeds are
    append-only: each batch lands in a numbered directory under `<name>/landed` for streams to read.
    """

    def __init__(self, spark: SparkSession, location: str):
        if not location:
            raise ValueError("a warehouse needs a location")
        self.spark = spark
        self.folder = Folder(spark, location)

    @property
    def location(self) -> str:
        return self.folder.location

    def table(self, spec: TableSpec) -> StoredTable:
        """Open the latest version of a table for reading or writing. It need not exist yet."""

        def build_initial_manifest() -> Manifest:
            seed = self.seed(spec)
            return Manifest(
                [*seed.folders, *map(DataFolder, self.landings(spec))], seed.notes
            )

        return StoredTable(self.spark, self.folder, spec, build_initial_manifest)

    def existing_table(self, spec: TableSpec) -> StoredTable:
        """Open a table, raising FileNotFoundError if it does not exist."""
        table = self.table(spec)
        if not table.exists:
            raise FileNotFoundError(f"there is no table {spec.name} in {self.location}")
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table, raising FileNotFoundError if it does not exist."""
        return self.existing_table(spec).read()

    def versions(self) -> DataFrame:
        """Return the full version history of all tickets."""
        return self.read(MART)

    def interactions(self) -> DataFrame:
        """Return the active versions, including invalid ones. Closed partitions are pruned."""
        mart = self.existing_table(MART)
        partitions = {folder.part for folder in mart.manifest.folders}
        active_partitions = [
            part for part in partitions if part is None or "closed" not in part
        ]
        return mart.read(active_partitions).where("active_flag = 1")

    def publish(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the written rows."""
        table = self.table(spec)
        table.replace(df)
        return table.read()

    def seed(self, spec: TableSpec) -> Manifest:
        """Return the manifest of a table's seed data: plain Parquet, or a branch's origin snapshot."""
        parquet_path = f"{spec.name}.parquet"
        if self.folder.exists(parquet_path):
            return Manifest([DataFolder(parquet_path)])
        inherited = self._origin.get(spec.name)
        return Manifest.from_json(inherited) if inherited else Manifest()

    def landings(self, spec: TableSpec) -> list[str]:
        """List a raw feed's landing directories, oldest first."""
        names = (
            self.folder.names_in(f"{spec.name}/landed") if spec in RAW_TABLES else []
        )
        return [f"{spec.name}/landed/{name}" for name in names]

    def land(self, spec: TableSpec, df: DataFrame, sequence_number: int) -> None:
        """Atomically append `df` to a raw feed under the given 1-based sequence number."""
        staging_dir = self.folder.new_name(f"{spec.name}/_draft-")
        try:
            df.selectExpr(*spec.casts).write.parquet(self.folder.path(staging_dir))
            self.folder.move(staging_dir, f"{spec.name}/landed/{sequence_number:010d}")
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{spec.name} has grown; run the job again"
            ) from error
        finally:
            self.folder.remove_own(staging_dir)

    def clean_up(self, retention_seconds: float = 0) -> None:
        """Vacuum table data that this run wrote and replaced at least `retention_seconds` ago.

        This breaks any readers and branches that still reference those versions.
        """
        vacuum_replaced_data(self.folder, retention_seconds)

    def writing_to(
        self, output: str | None, tables: Sequence[TableSpec] = INPUT_TABLES
    ) -> Warehouse:
        """Return the target warehouse for a job's writes.

        If `output` is this warehouse's location, the job writes in place. Any other location
        becomes a branch: a shallow clone of this warehouse's `tables` that then changes
        independently. Without `output`, the branch is a new scratch directory, for a dry run.
        """
        target = Warehouse(self.spark, output or scratch.new_scratch_path(self.spark))
        if target.location != self.location and not target.folder.exists(_ORIGIN_FILE):
            target.folder.create_json(
                _ORIGIN_FILE, {spec.name: self._lent(spec) for spec in tables}
            )
        return target

    def _lent(self, spec: TableSpec) -> dict | None:
        table = self.table(spec)
        full_path = self.folder.path
        folders = [
            folder._replace(path=full_path(folder.path))
            for folder in table.manifest.folders
        ]
        return Manifest(folders, table.notes)._asdict() if table.exists else None

    @cached_property
    def _origin(self) -> dict[str, dict | None]:
        return (
            self.folder.read_json(_ORIGIN_FILE)
            if self.folder.exists(_ORIGIN_FILE)
            else {}
        )
