from __future__ import annotations

import gzip
import random
import shutil
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from deskmart.schemas import AGENTS, TableSpec, block_partitioning
from deskmart.sources import scratch, table, topic
from deskmart.sources.jdbc import Database
from deskmart.sources.warehouse import Warehouse
from tests import made_up
from tests.support import list_files, collect_rows

STOCK = TableSpec(
    "stock",
    "item bigint, amount bigint",
    key=("item",),
    parted_by=block_partitioning("item", width=4),
)
SALES = TableSpec("sales", STOCK.ddl, key=("item",), merge={"amount": "sum(amount)"})


def test_scratch_tables_are_deleted_on_context_exit_unless_retained(spark):
    with scratch.temporary(spark) as retain:
        temp_df = scratch.materialize(spark.range(3))
        retained_df = retain(temp_df)
        temp_files = temp_df.inputFiles()
    assert retained_df.count() == 3
    assert not any(Path(urlparse(file).path).exists() for file in temp_files)


def test_branch_is_zero_copy_and_does_not_modify_origin(spark, tmp_path):
    origin = Warehouse(spark, made_up.warehouse(tmp_path / "origin"))
    files_before = list_files(tmp_path / "origin")
    branch = origin.writing_to(str(tmp_path / "branch"))
    assert not list((tmp_path / "branch").rglob("*.parquet"))

    branch.table(AGENTS).commit(deleted=branch.read(AGENTS).where("source_id != 1"))
    assert Warehouse(spark, branch.location).read(AGENTS).count() == 6
    assert (origin.read(AGENTS).count(), list_files(tmp_path / "origin")) == (
        18,
        files_before,
    )


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="agents"):
        Warehouse(spark, tmp_path).read(AGENTS)


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    path = urlparse(scratch.new_scratch_path(spark)).path
    assert path.startswith(spark.conf.get("spark.checkpoint.dir"))
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(conf={}, sparkContext=context))


def test_kafka_rows_convert_to_messages_with_utc_timestamps(large_scale_spark):
    def make_kafka_df(partition):
        return large_scale_spark.range(partition, partition + 1).selectExpr(
            "int(id) AS partition",
            "41L AS offset",
            "timestamp_seconds(60) AS timestamp",
            "encode('<É/>', 'UTF-8') AS value",
        )

    (message,) = collect_rows(topic.convert_kafka_rows(make_kafka_df(1)))
    assert list(message.values()) == [1, 41, datetime(1970, 1, 1, 0, 1), "<É/>"]
    assert (
        topic.require_single_partition(topic.convert_kafka_rows(make_kafka_df(0)))
        .first()
        .msg_offset
        == 41
    )
    with pytest.raises(PySparkException, match="single partition"):
        topic.require_single_partition(
            topic.convert_kafka_rows(make_kafka_df(1))
        ).collect()
    with pytest.raises(ValueError, match="servers"):
        topic.stream_kafka(large_scale_spark, "", "contacts")


def test_database_credentials_are_in_jdbc_options_but_not_in_repr():
    # Dummy URL and password; no connection is opened.
    database = Database(
        "jdbc:mysql://db.example/support", {"password": "not-real"}, connections=4
    )
    options = database.options("agents")
    assert (options["password"], options["numPartitions"]) == ("not-real", "4")
    assert "not-real" not in repr(database)
