from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from deskmart.operators.sizing import SLICE_ROWS_SETTING
from deskmart.session import build_session, clone_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.maxMetadataStringLength": "2000",
            # Tiny tasks are faster with small buffers and a single shuffle file each.
            "spark.buffer.pageSize": "1m",
            "spark.shuffle.sort.bypassMergeThreshold": "1",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_scale_spark(spark: SparkSession) -> SparkSession:
    """A non-UTC session that forces skewed-group splitting and key salting on small tables."""
    return clone_session(
        spark,
        {
            SLICE_ROWS_SETTING: "4",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def unruly_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.warehouse(
        tmp_path_factory.mktemp("unruly"), **made_up.unruly_tables(seed=1)
    )


@pytest.fixture(scope="session")
def retired_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A warehouse with populated feeds, where one source is unregistered and the rest inactive."""
    tables = made_up.unruly_tables(seed=2) | {
        "feed_sources": made_up.make_sources(active_flag=0)[1:]
    }
    return made_up.warehouse(tmp_path_factory.mktemp("retired"), **tables)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A warehouse with sources and dimensions but no contact records."""
    return made_up.warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture(
    params=[("spark", "sample_tables"), ("large_scale_spark", "unruly_tables")],
    ids=["sample", "unruly"],
)
def setting(request: pytest.FixtureRequest) -> tuple[SparkSession, str]:
    """A (session, data path) pair, covering the default plans and those for large, skewed data."""
    return tuple(map(request.getfixturevalue, request.param))
