"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from deskmart.session import is_local, lent_settings
from deskmart.sources.files import Folder

# Batches are cached only briefly, so skip compression. Let AQE coalesce to avoid small files.
_CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Shuffle files are not reused once a table is written, so clean them up immediately.
_WRITE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_PREFIX = "deskmart-"
_temporary_folder: ContextVar[Folder | None] = ContextVar(
    "temporary_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix=_PREFIX)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Generate a unique path under the shared folder."""
    return _new_path(_get_current_folder(spark))


def materialize(rows: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read it back, giving Spark accurate size statistics."""
    return _materialize_to(
        new_scratch_path(rows.sparkSession), rows, read_session or rows.sparkSession
    )


@contextmanager
def temporary(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope whose scratch tables and folders are deleted on exit.

    Yields a function like `materialize` for results that must outlive the scope.
    """
    parent_folder = _get_current_folder(spark)
    scope_path = _new_path(parent_folder)
    token = _temporary_folder.set(Folder(spark, scope_path))
    try:
        yield lambda rows: _materialize_to(_new_path(parent_folder), rows, spark)
    finally:
        _temporary_folder.reset(token)
        parent_folder.remove_own(scope_path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate lineage between iterations."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily cache `rows` for reuse within the block, and unpersist on exit."""
    try:
        with lent_settings(rows.sparkSession, _CACHE_SETTINGS):
            rows.persist()
        yield rows
    finally:
        rows.unpersist()


def _get_current_folder(spark: SparkSession) -> Folder:
    return _temporary_folder.get() or Folder(spark, get_shared_folder(spark))


def _new_path(folder: Folder) -> str:
    return folder.path(folder.new_name(_PREFIX))


def _materialize_to(
    path: str, rows: DataFrame, read_session: SparkSession
) -> DataFrame:
    with lent_settings(rows.sparkSession, _WRITE_SETTINGS):
        rows.write.parquet(path)
    return read_session.read.schema(rows.schema).parquet(path)
