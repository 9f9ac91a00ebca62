from __future__ import annotations

import re
from datetime import datetime

import pytest

from deskmart.defaults import CSV_FEED, JSON_FEED, LOAD_TIME, XML_FEED
from deskmart.loads import documents, rebuild, runs, setup
from deskmart.loads.audit import LoadCounts
from deskmart.loads.mart_load import MartLoad
from deskmart.plans.load_health import load_audit_reconcile
from deskmart.plans.mart_quality import mart_history_check
from deskmart.schemas import (
    AGENTS,
    DATA_LOADS,
    INTERACTION_DOCS,
    STORED_TABLES,
    TICKET_LINES,
)
from deskmart.sources.registry import Source, get_active_source, store_cursor
from deskmart.sources.table import ConcurrentWriteError
from deskmart.sources.warehouse import Warehouse
from tests import made_up
from tests.made_up import make_csv_line, make_ticket_file, version
from tests.support import (
    Crash,
    assert_same_rows,
    crash_before_commit,
    executed_plans,
    list_files,
    collect_rows,
    rows_read,
    fetch_sql_rows,
)

# Source table -> (load function, feed, SQL for the expected cursor after the load).
LOADS = {
    "ticket_lines": (runs.csv_ticket_load, CSV_FEED, "max(serial) FROM csv_lines"),
    "interaction_docs": (
        runs.json_mart_load,
        JSON_FEED,
        "max(serial) FROM json_records",
    ),
    "stream_archive": (
        runs.xml_archive_mart_load,
        XML_FEED,
        "max(archive_id) FROM stream_archive",
    ),
}


@pytest.fixture
def desk(spark, tmp_path):
    """Ticket 1 has two active versions and a pending update; 2 is new, with an unknown agent."""
    location = made_up.warehouse(
        tmp_path / "desk",
        interaction_mart=[
            version(5, ticket=1),
            version(6, ticket=1),
            version(7, ticket=9),
        ],
        ticket_lines=make_ticket_file(
            1, make_csv_line(1), make_csv_line(2, agent="NOBODY")
        )
        + make_ticket_file(4),
    )
    return Warehouse(spark, location)


@pytest.mark.parametrize("table", LOADS)
def test_load_produces_expected_mart_and_is_idempotent(setting, table, tmp_path):
    (session, location), (load, feed, cursor_sql) = setting, LOADS[table]
    mart_rows = collect_rows(load(session, location, output=str(tmp_path)))

    (max_id,) = fetch_sql_rows(location, "SELECT max(mart_id) FROM interaction_mart")[
        0
    ].values()
    assert len({row["mart_id"] for row in mart_rows}) == len(mart_rows)
    assert_same_rows(
        [
            row | {"mart_id": None} if row["mart_id"] > max_id else row
            for row in mart_rows
        ],
        fetch_sql_rows(
            location,
            f"SELECT * EXCLUDE (feed) FROM marts_after_load WHERE feed = '{table}'",
        ),
    )
    (cursor,) = fetch_sql_rows(location, f"SELECT {cursor_sql}")[0].values()
    assert (
        get_active_source(Warehouse(session, tmp_path), feed.source_name).cursor
        == cursor
    )

    files_before = list_files(tmp_path)
    load(session, location, output=str(tmp_path), run_id="again")
    assert list_files(tmp_path) == files_before


def test_audit_row_records_load_counts(setting):
    (row,) = collect_rows(runs.csv_load_audit(*setting))
    assert re.fullmatch(r"\d+\.\d\d seconds", row.pop("load_duration"))
    assert [row] == fetch_sql_rows(setting[1], "FROM csv_load_counts")


@pytest.mark.parametrize(
    ("valid", "upserts", "percentage"), [(1, 8, 13), (1, 3, 33), (0, 0, 0)]
)
def test_valid_percentage_rounds_half_up(valid, upserts, percentage):
    assert LoadCounts(inserts=upserts, valid=valid).valid_percentage == percentage


@pytest.mark.parametrize(
    ("commit", "statuses", "versions"),
    [(1, [], 3), (2, ["RUNNING"], 3), (3, ["RUNNING"], 5), (4, ["SUCCESS"], 5)],
)
def test_retry_completes_load_after_crash_before_any_commit(
    desk, commit, statuses, versions
):
    with crash_before_commit(commit), pytest.raises(Crash):
        MartLoad(desk, CSV_FEED, LOAD_TIME, "nightly").run()
    assert [row.load_status for row in desk.read(DATA_LOADS).collect()] == statuses
    assert (desk.versions().count(), get_active_source(desk, "ORV&TEL").cursor) == (
        versions,
        0,
    )

    MartLoad(desk, CSV_FEED, LOAD_TIME, "nightly").run()
    (audit,) = desk.read(DATA_LOADS).collect()
    counts = (
        audit.insert_count,
        audit.update_count,
        audit.duplicate_count,
        audit.invalid_count,
    )
    assert (audit.load_status, counts) == ("SUCCESS", (1, 1, 0, 1))
    assert get_active_source(desk, "ORV&TEL").cursor == 4
    assert sorted(
        desk.versions().select("source_system_identifier", "end_date").collect()
    ) == [
        ("ORV&TEL - 1", LOAD_TIME),
        ("ORV&TEL - 1", LOAD_TIME),
        *[(f"ORV&TEL - {ticket}", made_up.OPEN_END) for ticket in (1, 2, 9)],
    ]


def collect_audit_rows(warehouse):
    assert load_audit_reconcile(warehouse.spark, warehouse.location).isEmpty()
    audit_df = warehouse.read(DATA_LOADS).select(
        "data_load_id", "load_status", "upsert_count"
    )
    return sorted(audit_df.collect())


def test_load_report_scans_mart_once_before_and_once_after_loads(spark, tmp_path):
    duplicate_row = version(
        2, 2, handle_time=10, customer_rating=2, first_contact_resolution=0
    )
    mart_rows = [
        version(1, 1, handle_time=900),
        duplicate_row,
        duplicate_row,
        version(3, 3, handle_time=900, active_flag=None),
        version(4, 4, handle_time=900, source_id=None),
        version(5, 5, handle_time=900, source_id=1, active_flag=0),
    ]
    lines = make_ticket_file(
        1, make_csv_line(1, duration=40, rating=None, first_contact=None)
    )
    location = made_up.warehouse(
        tmp_path, interaction_mart=mart_rows, ticket_lines=lines
    )
    report_df = runs.all_feeds_load_report(spark, location).drop("source_name")
    with rows_read(spark) as read_counts:
        assert sorted(report_df.collect()) == [
            (1, 0, 0, 0, 0, None, None, None),
            (2, 0, 0, 0, 0, None, None, None),
            (3, 1, 1, 3, 2, 20.0, 2.0, 0.0),
        ]
    assert sum(read_counts) <= len(made_up.make_sources()) + len(mart_rows) + (
        len(mart_rows) + 1
    )


def test_repeated_document_upsert_skips_json_parsing(spark, unruly_tables, tmp_path):
    documents.json_document_upsert(spark, unruly_tables, output=str(tmp_path))
    with executed_plans(spark) as plans:
        documents.json_document_upsert(spark, unruly_tables, output=str(tmp_path))
    (plan,) = plans
    assert "GreaterThan(write_seq," in plan and "json" not in plan


def test_concurrent_write_conflict_leaves_mart_and_cursor_unchanged(desk):
    stale_load = MartLoad(desk, CSV_FEED, LOAD_TIME, "slow")
    MartLoad(desk, CSV_FEED, LOAD_TIME, "fast").run()
    with pytest.raises(ConcurrentWriteError):
        stale_load.run(desk.read(TICKET_LINES).where("startswith(file_name, '1_')"))
    assert (desk.versions().count(), get_active_source(desk, "ORV&TEL").cursor) == (
        5,
        4,
    )


def test_load_skips_inactive_source(spark, tmp_path):
    location = made_up.warehouse(
        tmp_path,
        feed_sources=made_up.make_sources(active_flag=0),
        interaction_mart=[version(5, ticket=1)],
        ticket_lines=make_ticket_file(1, make_csv_line(1)),
    )
    files_before = list_files(location)
    assert runs.csv_ticket_load(spark, location, output=location).count() == 1
    for report in (runs.csv_load_audit, runs.csv_load_retry, runs.csv_scheduled_loads):
        assert report(spark, location, output=location).isEmpty()
    assert list_files(location) == files_before


def test_drop_folder_files_are_loaded_incrementally(spark, tmp_path):
    location = made_up.warehouse(tmp_path / "desk")
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    batches = {
        9: [make_csv_line(1), make_csv_line(2)],
        10: [make_csv_line(1), make_csv_line(2, rating="BAD")],
    }
    for day, (serial, lines) in enumerate(batches.items(), start=1):
        (drop_dir / f"{serial}_ORV&TEL_Data_x.csv").write_text(
            "\n".join(["header", *lines])
        )
        mart_df = runs.csv_ticket_load(
            spark,
            location,
            output=location,
            drop_folder=str(drop_dir),
            load_time=datetime(2024, 6, day),
        )
    actual_df = mart_df.selectExpr(
        "right(source_system_identifier, 1)", "customer_rating", "active_flag"
    )
    assert sorted(actual_df.collect()) == [("1", 4, 1), ("2", 2, 1), ("2", 4, 0)]
    assert mart_history_check(spark, location).isEmpty()
    assert load_audit_reconcile(spark, location).isEmpty()


def test_write_log_read_resumes_from_last_load_unless_cursor_is_reset(spark, tmp_path):
    def run_load(*serials):
        log_rows = [
            {
                "write_seq": seq,
                "written_at": LOAD_TIME,
                "doc": made_up.make_json_doc(serial, serial),
            }
            for seq, serial in enumerate(serials)
        ]
        warehouse = Warehouse(
            spark, made_up.warehouse(tmp_path, interaction_docs=log_rows)
        )
        counts = (
            MartLoad(warehouse, JSON_FEED, LOAD_TIME, f"run {len(log_rows)}")
            .run()
            .counts
        )
        return counts, get_active_source(warehouse, JSON_FEED.source_name)

    assert run_load(10, 20) == (
        LoadCounts(inserts=2, valid=2),
        Source(1, cursor=20, read_up_to=1),
    )
    counts, source = run_load(10, 20, 30, 15)
    assert (counts, source) == (
        LoadCounts(inserts=1, valid=1),
        Source(1, cursor=30, read_up_to=2),
    )
    store_cursor(Warehouse(spark, tmp_path), source, 0)
    assert run_load(10, 20, 30, 15, 30)[0] == LoadCounts(
        inserts=1, duplicates=3, valid=1
    )


def test_document_upsert_is_order_independent_and_idempotent(
    spark, unruly_tables, tmp_path
):
    log_df = Warehouse(spark, unruly_tables).read(INTERACTION_DOCS)
    warehouse = Warehouse(spark, tmp_path)
    for predicate in ("write_seq % 2 = 0", "write_seq % 2 = 1", "true"):
        documents.upsert_documents(warehouse, log_df.where(predicate))
    docs_table = warehouse.table(documents.DOCUMENTS)
    assert docs_table.version == 2
    assert_same_rows(
        docs_table.read(), fetch_sql_rows(unruly_tables, "FROM json_document_upsert")
    )


def test_history_repair_fixes_all_violations_and_is_idempotent(
    spark, unruly_tables, tmp_path
):
    output = str(tmp_path)
    repairs_df = rebuild.mart_history_repair(spark, unruly_tables, output=output)
    before, after = (
        Warehouse(spark, path).versions().count() for path in (unruly_tables, output)
    )
    assert after == before - repairs_df.where("repair = 'removed'").count()
    assert mart_history_check(spark, output).isEmpty()
    assert rebuild.mart_history_repair(spark, output).isEmpty()


def test_setup_copies_all_rows_and_skips_existing_tables(unruly_tables, desk, tmp_path):
    spark, output = desk.spark, str(tmp_path / "new")
    summary_rows = collect_rows(
        setup.warehouse_setup(spark, unruly_tables, output=output)
    )
    for spec in STORED_TABLES:
        assert_same_rows(
            *(Warehouse(spark, path).read(spec) for path in (output, unruly_tables))
        )

    files_before = list_files(output)
    assert_same_rows(
        setup.warehouse_setup(spark, desk.location, output=output), summary_rows
    )
    assert list_files(output) == files_before


@pytest.mark.parametrize(
    ("column", "value", "complaint"),
    [
        ("agent_id", "agent_id % 10", "agents.agent_id is not unique"),
        (
            "last_name",
            "if(agent_id = 10, NULL, last_name)",
            "agents.last_name has nulls",
        ),
        ("source_id", "string(source_id)", "agents.source_id is string, not bigint"),
    ],
)
def test_setup_writes_nothing_if_schema_validation_fails(
    desk, tmp_path, column, value, complaint
):
    agents_df = desk.read(AGENTS).selectExpr(
        f"* EXCEPT ({column})", f"{value} AS {column}"
    )
    with pytest.raises(setup.SchemaError, match=complaint):
        setup.create_tables(
            Warehouse(desk.spark, tmp_path / "new"), {"agents": agents_df}
        )
    assert not list_files(tmp_path / "new")
