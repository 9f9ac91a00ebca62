"""Test adding dimension members, backfilling their IDs into the mart, and publishing the result."""

from __future__ import annotations

import hashlib
import logging
import shutil
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from deskmart.loads import backfill, publication, runs, stewardship
from deskmart.operators.sizing import SLICE_ROWS_SETTING
from deskmart.schemas import AGENTS, MART, STORED_TABLES
from deskmart.session import clone_session
from deskmart.sources.files import Folder
from deskmart.sources.plain import REPLACED_MARKER, put_plain_table
from deskmart.sources.warehouse import Warehouse
from tests import made_up
from tests.made_up import make_csv_line, make_ticket_file
from tests.support import (
    Crash,
    assert_same_rows,
    get_total_shuffle_bytes,
    executed_plans,
    list_files,
    collect_rows,
    rows_read,
)

NEW_HIRE = dict(
    dimension="agent", source_id=3, name="EVA", first_name="E", last_name="V"
)


def test_new_dimension_member_is_backfilled_into_all_versions_once(spark, tmp_path):
    lines = [make_csv_line(1, agent="EVA"), make_csv_line(2, agent="EVA", rating=None)]
    location = made_up.warehouse(
        tmp_path,
        ticket_lines=make_ticket_file(1, *lines),
        dimension_requests=[
            {"request_id": request_id, **NEW_HIRE} for request_id in (2, 1)
        ],
    )
    warehouse = Warehouse(spark, location)
    versions = collect_rows(runs.csv_ticket_load(spark, location, output=location))
    for outcome, num_filled in (("added", 2), ("duplicate", 0)):
        outcomes = sorted(
            stewardship.steward_dimension_load(
                spark, location, output=location
            ).collect()
        )
        assert [row.outcome for row in outcomes] == [outcome, "duplicate"]
        assert backfill.mart_id_backfill(
            spark, location, output=location
        ).collect() == [(3, num_filled, 0)]

    assert (warehouse.table(MART).version, warehouse.table(AGENTS).version) == (2, 1)
    for row in versions:
        row.update(agent_id=36, is_valid_data=int(row["customer_rating"] is not None))
    assert_same_rows(warehouse.versions(), versions)
    stored_df = warehouse.read(stewardship.REQUEST_OUTCOMES).select(
        "request_id", "outcome", "new_id"
    )
    assert sorted(stored_df.collect()) == [(1, "added", 36), (2, "duplicate", None)]


def test_load_and_backfill_do_not_shuffle_unchanged_versions(spark, tmp_path):
    settings = {
        SLICE_ROWS_SETTING: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    session = clone_session(spark, settings)
    versions = [
        made_up.version(n, n, source_hash_key=hashlib.md5(b"%d" % n).hexdigest())
        | dict(agent_id=1, support_area_id=1, customer_type_id=1)
        for n in range(1, 20_001)
    ]
    location = made_up.warehouse(
        tmp_path,
        interaction_mart=versions,
        ticket_lines=make_ticket_file(1, make_csv_line(1, agent="EVA")),
        dimension_requests=[{"request_id": 1, **NEW_HIRE}],
    )
    warehouse = Warehouse(session, location)
    warehouse.table(MART).compact()
    unchanged_rows = collect_rows(warehouse.versions().where("mart_id > 1"))

    bytes_before = get_total_shuffle_bytes(spark)
    (backfilled,) = backfill.late_dimension_backfill(
        session, location, output=location
    ).collect()
    assert 0 < get_total_shuffle_bytes(spark) - bytes_before < 8 * len(versions)
    assert (backfilled.source_system_identifier, backfilled.agent_id) == (
        "ORV&TEL - 1",
        36,
    )
    assert warehouse.versions().count() == len(versions) + 1
    assert_same_rows(warehouse.interactions().where("agent_id = 1"), unchanged_rows)


def test_backfill_avoids_redundant_mart_scans(large_scale_spark, tmp_path):
    dimension_ids = dict(agent_id=1, support_area_id=1, customer_type_id=1)
    versions = [made_up.version(n, n, **dimension_ids) for n in range(1, 5_001)]
    # With no nulls in the file, data skipping on Parquet statistics would hide redundant scans.
    versions[-1]["agent_id"] = None
    location = made_up.warehouse(
        tmp_path,
        interaction_mart=versions,
        ticket_lines=make_ticket_file(1, make_csv_line(1, agent="EVA")),
        dimension_requests=[{"request_id": 1, **NEW_HIRE}],
    )
    with rows_read(large_scale_spark) as read_counts:
        (backfilled,) = backfill.late_dimension_backfill(
            large_scale_spark, location
        ).collect()
    assert (backfilled.old_mart_id, backfilled.agent_id) == (None, 36)
    # One scan each: max ID, record routing, load commit, missing ID lookup and backfill commit.
    assert sum(read_counts) // len(versions) == 5


def test_backfill_preserves_duplicate_versions_and_skips_null_names_and_keys(
    spark, tmp_path
):
    lines = make_ticket_file(
        1, make_csv_line(1, agent="EVA"), make_csv_line(2, agent=None)
    )
    mart_df = runs.csv_ticket_load(
        spark, made_up.warehouse(tmp_path / "first", ticket_lines=lines)
    )
    with_agent, null_agent = collect_rows(mart_df.orderBy("source_system_identifier"))
    null_key = with_agent | dict(mart_id=99, source_system_identifier=None)
    location = made_up.warehouse(
        tmp_path / "desk",
        interaction_mart=[with_agent, with_agent, null_agent, null_key],
        ticket_lines=lines * 2,
        dimension_requests=[{"request_id": 1, **NEW_HIRE}],
    )
    backfilled_df = backfill.late_dimension_backfill(spark, location, output=location)
    assert (
        backfilled_df.select("old_mart_id", "filled_ids").collect()
        == [(with_agent["mart_id"], 1)] * 2
    )
    updated = with_agent | dict(agent_id=36, is_valid_data=1)
    assert_same_rows(
        Warehouse(spark, location).versions(), [updated, updated, null_agent, null_key]
    )


def test_duplicate_names_are_reported_without_failing_load(spark, tmp_path, caplog):
    location = made_up.warehouse(
        tmp_path,
        feed_sources=made_up.make_sources(source_name="TWIN"),
        dimension_requests=[{"request_id": 1, **NEW_HIRE}],
    )
    with caplog.at_level(logging.WARNING):
        assert (
            stewardship.steward_dimension_load(spark, location).first().outcome
            == "added"
        )
    assert "TWIN" in caplog.text
    duplicates_df = stewardship.repeated_unique_names(spark, location)
    assert duplicates_df.collect() == [("feed_sources", "TWIN", 3, 1, 3)]


def test_publish_writes_portable_parquet_and_leaves_no_orphan_files(
    spark, unruly_tables, tmp_path
):
    warehouse = Warehouse(spark, tmp_path / "desk")
    publication.warehouse_publish(spark, unruly_tables, output=warehouse.location)
    assert not any(warehouse.table(spec).unused() for spec in STORED_TABLES)
    assert not list_files(tmp_path / "desk/published" / REPLACED_MARKER)

    shutil.copytree(tmp_path / "desk/published", tmp_path / "copy")
    for spec in STORED_TABLES:
        arrow_table = pq.read_table(tmp_path / "copy" / spec.name)
        assert arrow_table.column_names == spec.columns
        assert_same_rows(arrow_table, warehouse.read(spec))


def test_publish_diff_runs_in_one_query_and_handles_nulls_and_empty_tables(
    spark, tmp_path
):
    location = made_up.warehouse(
        tmp_path,
        interaction_mart=[
            made_up.version(1, 1),
            made_up.version(2, 2, query_status=""),
        ],
        ticket_lines=make_ticket_file(1, make_csv_line(1), make_csv_line(3, agent=None))
        * 2,
    )
    with executed_plans(spark) as plans:
        rows = publication.warehouse_publish(spark, location).collect()
    report = {name: counts for name, *counts in rows}
    assert report["interaction_mart"] == [4, 3, 2, 1]
    assert report["feed_sources"] == [3, 3, 0, 1]
    assert report["stream_archive"] == [0, None, 0, 0]
    assert sum("sha2(" in plan for plan in plans) == 1


def test_interrupted_publish_can_be_retried_and_preserves_unmanaged_files(
    spark, tmp_path
):
    folder = Folder(spark, tmp_path)
    original_move = Folder.move
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "foreign").write_text("not made by this run")

    def failing_move(self, name, new_name):
        if new_name == "table":
            raise Crash
        original_move(self, name, new_name)

    with patch.object(Folder, "move", failing_move), pytest.raises(Crash):
        put_plain_table(folder, "table", spark.range(5))
    for num_rows in (2, 3):
        put_plain_table(folder, "table", spark.range(num_rows))
        assert pq.read_table(tmp_path / "table").num_rows == num_rows
    assert [file.name for file in list_files(tmp_path / REPLACED_MARKER)] == ["foreign"]
