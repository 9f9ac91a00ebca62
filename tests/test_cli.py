from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from deskmart import catalog
from deskmart.cli import build_parser, main
from deskmart.feeds import CsvFeed
from deskmart.loads.exports import DASHBOARD_EXTRACT
from deskmart.schemas import DATA_LOADS, MART, STREAM_MESSAGES
from deskmart.sources.warehouse import Warehouse
from tests import made_up


def test_end_to_end_from_warehouse_setup_to_scorecard(spark, tmp_path):
    seed_dir = made_up.warehouse(tmp_path / "seeds")
    warehouse_dir = str(tmp_path / "desk")
    landing_dir = tmp_path / "drop"
    topic_dir = tmp_path / "topic"
    report_dir = tmp_path / "report"
    landing_dir.mkdir()
    (landing_dir / "1_ORV&TEL_Data_a.csv").write_text(
        f"header\n{made_up.make_csv_line(1, rating='BEST')}\n"
    )
    made_up.add_stream_file(
        topic_dir,
        STREAM_MESSAGES,
        [made_up.make_message(0, made_up.make_xml_payload(1, 1))],
    )

    main(["run", "warehouse_setup", seed_dir, "--output", warehouse_dir])
    main(["land", warehouse_dir, str(landing_dir)])
    main(["run", "csv_ticket_load", warehouse_dir])
    main(["stream", "archive", warehouse_dir, "--files", str(topic_dir), "--once"])
    main(["run", "xml_archive_mart_load", warehouse_dir, "--run-id", "by hand"])
    main(["run", "dashboard_extract", warehouse_dir, "--trial"])
    main(["compact", warehouse_dir, "interaction_mart"])
    main(["publish", warehouse_dir, str(tmp_path / "plain")])
    main(["leftovers", warehouse_dir])
    main(["run", "agent_scorecard", warehouse_dir, "--save", str(report_dir)])

    scorecard = pq.read_table(report_dir).to_pylist()
    ratings = {
        row["pseudo_code"]: row["avg_rating"]
        for row in scorecard
        if row["interactions"]
    }
    assert ratings == {"ANNA3": 5, "ANNA2": 4}
    warehouse = Warehouse(spark, warehouse_dir)
    assert not warehouse.table(DASHBOARD_EXTRACT).exists
    assert [folder.part for folder in warehouse.table(MART).manifest.folders] == [
        "2_0_active",
        "3_0_active",
    ]
    assert pq.read_table(tmp_path / "plain" / MART.name).num_rows == 2
    assert warehouse.read(DATA_LOADS).where("dag_id = 'by hand'").count() == 1


def test_every_job_has_subcommand_with_typed_options():
    parser = build_parser()
    for command, jobs in (
        ("run", catalog.discover_queries()),
        ("stream", catalog.discover_stream_jobs()),
    ):
        for name, job in jobs.items():
            assert parser.parse_args([command, name, "desk"]).job is job
    options = parser.parse_args(
        "run all_feeds_load_report desk --feeds csv:ACME --load-time 2025-01-02T03:00".split()
    )
    assert (options.feeds, options.load_time.hour) == ([CsvFeed("ACME")], 3)


@pytest.mark.parametrize(
    "arguments",
    [
        "stream archive desk --kafka-topic contacts",
        "run mart_as_of desk --moment yesterday",
        "compact desk no_such_table",
    ],
)
def test_exits_on_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())
