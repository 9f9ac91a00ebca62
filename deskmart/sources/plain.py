"""Plain Parquet folders at fixed paths, for consumers that cannot read manifests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from deskmart.sources.files import Folder

REPLACED_MARKER = "_replaced"


def put_plain_table(
    folder: Folder, name: str, rows: DataFrame, keep_old_as: str | None = None
) -> DataFrame:
    """Overwrite the subfolder `name` with `rows` and return a DataFrame that reads it back.

    Data is written to a staging folder and then swapped in, so readers never see a mix of old and
    new rows and an interrupted write is safe to retry. Previous data not written by this process
    is backed up under REPLACED_MARKER. If `keep_old_as` is set, previous data is always backed up,
    under that name.
    """
    staging_name = folder.new_name("_draft-")
    backup_name = keep_old_as or new_backup_name(name)
    try:
        rows.write.parquet(folder.path(staging_name))
        if folder.exists(name):
            folder.move(name, backup_name)
        folder.move(staging_name, name)
        if not keep_old_as:
            folder.remove_own(backup_name)
    finally:
        folder.remove_own(staging_name)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path(name))


def new_backup_name(name: str) -> str:
    """Generate a unique backup name for the subfolder `name`."""
    return f"{REPLACED_MARKER}/{name}-{uuid.uuid4().hex}"
