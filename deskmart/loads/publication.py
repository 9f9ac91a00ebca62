"""Publish the warehouse as plain Parquet tables and clean up files left by its runs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, lit, sha2, to_json, unhex

from deskmart.defaults import CSV_FEED, LOAD_TIME
from deskmart.loads.mart_load import MartLoad
from deskmart.loads.setup import create_tables
from deskmart.operators.joins import union_all
from deskmart.schemas import RAW_TABLES, STORED_TABLES, TableSpec
from deskmart.session import run_concurrently
from deskmart.sources import scratch
from deskmart.sources.files import Folder
from deskmart.sources.local import local_rows
from deskmart.sources.plain import REPLACED_MARKER, put_plain_table, new_backup_name
from deskmart.sources.warehouse import Warehouse
from deskmart.streaming.archive import ArchiveStream


def warehouse_publish(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    target: str | None = None,
    run_id: str = "scheduled__2024-05-01",
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Publish a warehouse, load and archive new data, republish, and clean up.

    Tables missing from the warehouse at `output` are first seeded from `location`. Tables are
    published to `target`, which defaults to the warehouse's `published` folder. Returns a
    summary of the changes to each published table.
    """
    seed_warehouse = Warehouse(spark, location)
    warehouse = seed_warehouse.writing_to(output, RAW_TABLES)
    target = target or warehouse.folder.path("published")
    with scratch.temporary(spark) as retain:
        create_tables(
            warehouse,
            {spec.name: seed_warehouse.table(spec).read() for spec in STORED_TABLES},
        )
        publish_tables(warehouse, target)
        MartLoad(warehouse, CSV_FEED, load_time, run_id).run()
        ArchiveStream(warehouse).catch_up()
        with _republish_tables(warehouse, target) as (before, after):
            warehouse.clean_up()
            return retain(
                _diff_snapshots(
                    _compute_row_digests(before), _compute_row_digests(after)
                )
            )


def publish_tables(
    warehouse: Warehouse, target: str, keep_old_as: Mapping[str, str] | None = None
) -> list[DataFrame]:
    """Write the current snapshot of each stored table as plain Parquet to `<target>/<name>`.

    `keep_old_as` maps table names to backup paths under `target` for the previously published data.
    """
    folder = Folder(warehouse.spark, target)
    if folder.location == warehouse.location:
        raise ValueError(
            "the warehouse keeps its versions under these names; publish elsewhere"
        )
    tables = {spec.name: warehouse.read(spec) for spec in STORED_TABLES}
    write_tasks = [
        partial(put_plain_table, folder, name, df, (keep_old_as or {}).get(name))
        for name, df in tables.items()
    ]
    return run_concurrently(warehouse.spark, write_tasks)


def leftovers(
    warehouse: Warehouse, tables: Iterable[TableSpec] = STORED_TABLES
) -> list[str]:
    """Clean up after this run and return the unreferenced paths left by earlier runs.

    A run only deletes files it created. The returned paths are left to the storage retention policy.
    """
    warehouse.clean_up()
    names = [name for spec in tables for name in warehouse.table(spec).unused()]
    names += [
        f"{REPLACED_MARKER}/{name}"
        for name in warehouse.folder.names_in(REPLACED_MARKER)
    ]
    return list(map(warehouse.folder.path, names))


@contextmanager
def _republish_tables(
    warehouse: Warehouse, target: str
) -> Iterator[tuple[list[DataFrame], list[DataFrame]]]:
    """Republish and yield the previous and new tables. The previous ones are deleted on exit."""
    spark = warehouse.spark
    folder = Folder(warehouse.spark, target)
    backup_names = {spec.name: new_backup_name(spec.name) for spec in STORED_TABLES}
    try:
        after = publish_tables(warehouse, target, keep_old_as=backup_names)
        before = [
            spark.read.schema(spec.ddl).parquet(folder.path(backup_names[spec.name]))
            for spec in STORED_TABLES
        ]
        yield before, after
    finally:
        for name in backup_names.values():
            folder.remove_own(name)


def _compute_row_digests(tables: list[DataFrame]) -> DataFrame:
    """Return the table name, id, active_flag and SHA-256 digest of each row in STORED_TABLES."""

    def hash_rows(spec: TableSpec, df: DataFrame) -> DataFrame:
        string_values = array(*(col(name).cast("string") for name in spec.columns))
        return df.select(
            lit(spec.name).alias("table_name"),
            col(spec.columns[0]).alias("id"),
            expr("active_flag" if "active_flag" in spec.columns else "NULL").alias(
                "active_flag"
            ),
            unhex(sha2(to_json(string_values), 256)).alias("digest"),
        )

    return union_all(map(hash_rows, STORED_TABLES, tables))


def _diff_snapshots(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    previous_digests_df = before_df.selectExpr("table_name", "id", "digest AS earlier")
    counts_df = (
        after_df.join(previous_digests_df, ["table_name", "id"], "left")
        .groupBy("table_name")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(active_flag = 1) AS active_rows"),
            expr("count_if(earlier IS NULL) AS added_rows"),
            expr("count_if(earlier != digest) AS changed_rows"),
        )
    )
    tables = [
        {"table_name": t.name, "has_flag": "active_flag" in t.columns}
        for t in STORED_TABLES
    ]
    return (
        local_rows(after_df.sparkSession, tables, "table_name string, has_flag boolean")
        .join(counts_df, "table_name", "left")
        .fillna(0)
        .withColumn("active_rows", expr("if(has_flag, active_rows, NULL)"))
        .drop("has_flag")
    )
