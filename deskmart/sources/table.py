"""A copy-on-write Parquet table with atomic commits.

A table is partitioned according to its spec. A commit rewrites partitions with changed rows,
appends to those with only inserts, and then publishes a small versioned manifest listing all live
data folders. Reads are therefore plain scans, and a job that fails before publishing its manifest
leaves the table unchanged.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deskmart.operators.figures import collect_metrics
from deskmart.operators.joins import BloomFilter, join_lookup, union_all
from deskmart.operators.sizing import held, is_small
from deskmart.schemas import TableSpec
from deskmart.session import lent_settings
from deskmart.sources import scratch
from deskmart.sources.files import Folder

# At this many same-generation folders in a partition, the next commit compacts them a level up.
FOLDERS_PER_MERGE = 8

# Each shuffle-free copy adds a file to a partition. At this many files, shuffle to compact them.
FILES_PER_MERGE = 8

# Maximum fraction of a rewrite's rows to hold in a staging partition before transforming them.
# Above this, writing them twice costs more than the second scan it avoids.
COMPACTION_ASIDE_SHARE = 0.25
_ASIDE = "_aside"

# Copied rows are already grouped by partition, so tasks can skip the sort before writing.
_COPY_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

CommitMetadata = Mapping[str, Any]

# Folders and manifests this process created and later replaced, with timestamps, per warehouse.
_replaced: dict[str, dict[str, float]] = {}


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table after this job opened it."""


class DataFolder(NamedTuple):
    """Data files for partition `part` (any if None). Generation -1 is never auto-compacted.

    `path` is relative to the warehouse, unless the data is in another warehouse.
    """

    path: str
    part: str | None = None
    generation: int = -1


class Manifest(NamedTuple):
    """One version of a table. `notes` holds job metadata committed atomically with the data."""

    folders: Sequence[DataFolder] = ()
    notes: CommitMetadata = {}

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> Manifest:
        return cls([DataFolder(*entry) for entry in data["folders"]], data["notes"])


class StoredTable:
    """A snapshot of a table as of when it was opened, plus commits made through this instance."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        spec: TableSpec,
        initial: Callable[[], Manifest],
    ):
        self.spark = spark
        self.spec = spec
        self._folder = folder
        self.version = self._newest_version()
        self.manifest = (
            Manifest.from_json(folder.read_json(self._manifest_name(self.version)))
            if self.version
            else initial()
        )

    @property
    def exists(self) -> bool:
        return bool(self.version or self.manifest.folders)

    @property
    def notes(self) -> CommitMetadata:
        return self.manifest.notes

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, pruning to `partitions` where possible. An unwritten table is empty."""
        return self._scan(self._folders_of(partitions))

    def parts_of(self, df: DataFrame) -> list[str] | None:
        """Return the partitions `df` maps to, or None (all) if pruning is impossible or unneeded."""
        columns = self.spec.parted_by.keys()
        if not columns or columns - set(df.columns) or not self.manifest.folders:
            return None
        return collect_metrics(
            df.select(*columns), parts=f"collect_set({self.spec.part})"
        )["parts"]

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Semi-join the table on all columns of `keys_df`, scanning only relevant partitions."""
        folders = self._folders_of(self.parts_of(keys_df))
        df = self._scan(folders)
        if folders:
            df = join_lookup(
                df, keys_df, keys_df.columns, spread_by=self.spec.key, how="left_semi"
            )
        return df.select(*self.spec.columns)

    def commit(
        self,
        *,
        inserted: DataFrame | None = None,
        upserted: DataFrame | None = None,
        deleted: DataFrame | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Atomically apply changes given as full rows. Keys must be unique across all inputs.

        `inserted` avoids a rewrite, but must only contain keys that are not already in the table.
        """
        inserts, upserts, deletes = (
            self._typed(df) for df in (inserted, upserted, deleted)
        )
        if not self.manifest.folders or not (upserts or deletes):
            self.rewrite(
                [], lambda empty_df: union_all([empty_df, *inserts, *upserts]), notes
            )
            return

        def apply_changes(target_df: DataFrame) -> DataFrame:
            for df in deletes if self.spec.merge else upserts + deletes:
                condition = " AND ".join(
                    f"old.{name} <=> new.{name}" for name in self.spec.key
                )
                target_df = target_df.alias("old").join(
                    df.alias("new"), expr(condition), "left_anti"
                )
            target_df = union_all([target_df, *upserts])
            return union_all(
                [self.merged(target_df) if self.spec.merge else target_df, *inserts]
            )

        with ExitStack() as stack:
            upserts = [stack.enter_context(held(df)) for df in upserts]
            deletes = [stack.enter_context(held(df)) for df in deletes]
            changes_df = union_all(upserts + deletes)
            keys_df = None if self.spec.merge else changes_df.select(*self.spec.key)
            self.rewrite(
                self.parts_of(changes_df), apply_changes, notes, touching=keys_df
            )

    def rewrite(
        self,
        partitions: Collection[str] | None,
        transform: Callable[[DataFrame], DataFrame],
        notes: CommitMetadata | None = None,
        *,
        touching: DataFrame | None = None,
    ) -> None:
        """Replace `read(partitions)` with its `transform`. Output for other partitions is appended.

        Pass `touching` if `transform` only modifies rows that match it on all of its columns; most
        other rows then bypass `transform`. Readers of older versions are unaffected.
        """
        replaced = set(self._folders_of(partitions))
        retained = [entry for entry in self.manifest.folders if entry not in replaced]
        counts = Counter(
            (entry.part, entry.generation)
            for entry in retained
            if entry.generation >= 0
        )
        full_levels = {
            level for level, count in counts.items() if count >= FOLDERS_PER_MERGE
        }
        to_compact = [
            entry for entry in retained if (entry.part, entry.generation) in full_levels
        ]
        generations = {entry.part: entry.generation + 1 for entry in to_compact}
        generations |= {entry.part: -1 for entry in replaced}
        is_full_rewrite = partitions is None or any(
            entry.part is None for entry in replaced
        )

        commit_dir = self._folder.new_name(f"{self.spec.name}/data/{self.version + 1}-")
        target_df, copy_dfs = self._scan(replaced), []
        shuffle_dfs = [self._scan(to_compact)] if to_compact else []
        use_bloom_filter = touching is not None and not is_small(target_df)
        with ExitStack() as stack:
            if use_bloom_filter:
                stack.enter_context(scratch.temporary(self.spark))
                bloom = BloomFilter(touching, like=target_df)
                to_copy = _find_folders_with_few_files(replaced, target_df)
                if (
                    self.spec.parted_by
                    and bloom.share_of(target_df) <= COMPACTION_ASIDE_SHARE
                ):
                    target_df = stack.enter_context(
                        self._sifted(commit_dir, bloom, replaced, to_copy)
                    )
                else:
                    target_df = bloom.candidates(target_df)
                    copy_dfs = [bloom.others(self._scan(to_copy))] if to_copy else []
                    shuffle_dfs.append(bloom.others(self._scan(replaced - to_copy)))
            output_df = union_all(
                [transform(target_df).selectExpr(*self.spec.casts), *shuffle_dfs]
            )
            self._write(
                commit_dir, output_df, copy_dfs, self.spec.part, gather=use_bloom_filter
            )
        written_paths = (
            self._parts_in(commit_dir) if self.spec.parted_by else {None: commit_dir}
        )
        folders = [entry for entry in retained if entry not in to_compact] + [
            DataFolder(
                path,
                partition,
                generations.get(partition, -1 if is_full_rewrite else 0),
            )
            for partition, path in written_paths.items()
        ]
        self._publish(Manifest(folders, {**self.notes, **(notes or {})}))

    def replace(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Overwrite the entire table with `df`."""
        self.rewrite(None, lambda _: df, notes)

    def compact(self) -> None:
        """Rewrite the table with one folder per partition."""
        if self.exists:
            self.replace(self.read())

    def merged(self, df: DataFrame) -> DataFrame:
        """Aggregate `df` to one row per key using the spec's `merge` expressions."""
        return df.groupBy(*self.spec.key).agg(
            *[
                expr(f"{aggregate} AS {name}")
                for name, aggregate in self.spec.merge.items()
            ]
        )

    def unused(self) -> list[str]:
        """List older manifests and the data folders that this version no longer references."""
        data_dir, versions_dir = (
            f"{self.spec.name}/{name}" for name in ("data", "versions")
        )
        live_paths = {entry.path for entry in self.manifest.folders}
        live_parents = {path.rpartition("/")[0] for path in live_paths}
        unused = [
            f"{versions_dir}/{name}" for name in self._folder.names_in(versions_dir)
        ]
        unused = [name for name in unused if name < self._manifest_name(self.version)]
        for name in self._folder.names_in(data_dir):
            commit_dir = f"{data_dir}/{name}"
            if int(name.partition("-")[0]) <= self.version:
                paths = (
                    self._parts_in(commit_dir).values()
                    if commit_dir in live_parents
                    else [commit_dir]
                )
                unused += [path for path in paths if path not in live_paths]
        return unused

    def _typed(self, df: DataFrame | None) -> list[DataFrame]:
        return [] if df is None else [df.selectExpr(*self.spec.casts)]

    def _folders_of(self, partitions: Collection[str] | None) -> list[DataFolder]:
        selected = {None, *partitions} if partitions else ()
        return [
            entry
            for entry in self.manifest.folders
            if partitions is None or entry.part in selected
        ]

    def _scan(self, folders: Iterable[DataFolder]) -> DataFrame:
        if paths := sorted(self._folder.path(entry.path) for entry in folders):
            return self.spark.read.schema(self.spec.ddl).parquet(*paths)
        nulls = [
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in self.spec.types.items()
        ]
        return self.spark.sql(f"SELECT {', '.join(nulls)} WHERE false")

    @contextmanager
    def _sifted(
        self,
        commit_dir: str,
        bloom: BloomFilter,
        folders: set[DataFolder],
        to_copy: set[DataFolder],
    ) -> Iterator[DataFrame]:
        """Stage and yield Bloom filter matches in `folders`, copying the rest in the same scan."""
        shuffle_df = bloom.marked(self._scan(folders - to_copy))
        copy_dfs = [bloom.marked(self._scan(to_copy))] if to_copy else []
        self._write(
            commit_dir,
            shuffle_df,
            copy_dfs,
            f"if(_candidate, '{_ASIDE}', {self.spec.part})",
        )
        staging_dir = f"{commit_dir}/part={_ASIDE}"
        try:
            yield self._scan(
                [DataFolder(staging_dir)] if self._folder.exists(staging_dir) else []
            )
        finally:
            self._folder.remove_own(staging_dir)

    def _write(
        self,
        commit_dir: str,
        df: DataFrame,
        copy_dfs: Sequence[DataFrame],
        partition_expr: str,
        gather: bool = False,
    ) -> None:
        """Append `df` to `commit_dir`, partitioned by the SQL expression `partition_expr`.

        `copy_dfs` are also written. They are already grouped by partition, so they need no shuffle.
        With `gather`, even a small `df` is shuffled so that it adds only one file per partition.
        """
        if not self.spec.parted_by:
            union_all([df, *copy_dfs]).write.parquet(self._folder.path(commit_dir))
            return
        columns = [*self.spec.columns, f"{partition_expr} AS part"]
        output_df = df.selectExpr(*columns)
        if gather or not is_small(df):
            output_df = output_df.hint("rebalance", "part")
        output_df = union_all(
            [output_df, *(copy_df.selectExpr(*columns) for copy_df in copy_dfs)]
        )
        with lent_settings(output_df.sparkSession, _COPY_SETTINGS if copy_dfs else {}):
            output_df.write.mode("append").partitionBy("part").parquet(
                self._folder.path(commit_dir)
            )

    def _parts_in(self, commit_dir: str) -> dict[str | None, str]:
        names = (
            name
            for name in self._folder.names_in(commit_dir)
            if name.startswith("part=")
        )
        return {name.removeprefix("part="): f"{commit_dir}/{name}" for name in names}

    def _publish(self, manifest: Manifest) -> None:
        message = f"{self.spec.name} has changed since version {self.version}; run the job again"
        # A vacuum may have freed the next version number, so check for any newer version first.
        if self._newest_version() != self.version:
            raise ConcurrentWriteError(message)
        try:
            self._folder.create_json(
                self._manifest_name(self.version + 1), manifest._asdict()
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(message) from error

        dropped = _get_referenced_paths(self.manifest) - _get_referenced_paths(manifest)
        owned = filter(
            self._folder.is_own, [*dropped, self._manifest_name(self.version)]
        )
        _replaced.setdefault(self._folder.location, {}).update(
            dict.fromkeys(owned, time.monotonic())
        )
        self.version += 1
        self.manifest = manifest

    def _manifest_name(self, version: int) -> str:
        return f"{self.spec.name}/versions/{version:010d}.json"

    def _newest_version(self) -> int:
        names = self._folder.names_in(f"{self.spec.name}/versions")
        return max((int(name[:10]) for name in names if name[:10].isdigit()), default=0)


def vacuum_replaced_data(folder: Folder, retention_seconds: float) -> None:
    """Delete table files in `folder` that this process wrote and replaced, once past retention."""
    replaced = _replaced.get(folder.location, {})
    for name, replaced_at in list(replaced.items()):
        if replaced_at <= time.monotonic() - retention_seconds:
            folder.remove_own(name)
            replaced.pop(name, None)


def _find_folders_with_few_files(
    folders: Iterable[DataFolder], scan_df: DataFrame
) -> set[DataFolder]:
    """Return single-partition folders whose partition has too few files in `scan_df` to compact."""
    file_counts = Counter(file.split("/")[-2] for file in scan_df.inputFiles())
    return {
        entry
        for entry in folders
        if 0 < file_counts[f"part={entry.part}"] < FILES_PER_MERGE
    }


def _get_referenced_paths(manifest: Manifest) -> set[str]:
    """Return the table's own data folders referenced by `manifest`, plus their commit folders."""
    paths = {
        entry.path for entry in manifest.folders if re.match(r"\w+/data/", entry.path)
    }
    return paths | {path.partition("/part=")[0] for path in paths}
