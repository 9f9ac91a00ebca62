"""Check that exported data round-trips unchanged through the matching feed readers."""

from __future__ import annotations

import json
from collections import Counter

from deskmart.defaults import CSV_FEED, XML_FEED
from deskmart.feeds import csv_feed
from deskmart.loads import exports
from deskmart.operators.conform import business_values
from deskmart.schemas import MART, STREAM_MESSAGES
from deskmart.sources.warehouse import Warehouse
from tests.support import assert_same_rows

EXPORTABLE_FILTER = """handle_time >= 0 AND work_time < 1000000 AND customer_rating BETWEEN 1 AND 5
    AND first_contact_resolution IN (0, 1) AND interaction_status != ''
    AND source_system_identifier RLIKE '[0-9]$'"""


def assert_round_trip(interactions, records, feed):
    business_columns = business_values(feed)
    expected_df = interactions.where(EXPORTABLE_FILTER).select(
        "mart_id", *business_columns
    )
    actual_df = records.withColumns(business_columns).join(
        expected_df, "mart_id", "left_semi"
    )
    assert expected_df.count() > 50
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_csv_export_writes_headers_and_partitions_by_source(
    spark, unruly_tables, tmp_path
):
    exported_df = exports.export_csv_feed(
        spark, unruly_tables, folder=str(tmp_path / "out")
    )
    written_lines = Counter()
    for file in (tmp_path / "out").glob("source_id=*/*.csv"):
        header, *data_lines = file.read_text(encoding="utf-8").splitlines()
        assert header == "|".join(f'"{name}"' for name in csv_feed.HEADER)
        written_lines.update(
            (int(file.parent.name.split("=")[1]), line) for line in data_lines
        )
    assert written_lines == Counter(
        (row.source_id, row.line) for row in exported_df.collect()
    )

    lines_df = exported_df.selectExpr(
        "*", "'1_ORV&TEL_Data_.csv' AS file_name", "mart_id + 1 AS line_no"
    )
    interactions = Warehouse(spark, unruly_tables).interactions()
    assert_round_trip(interactions, CSV_FEED.records(lines_df), CSV_FEED)


def test_xml_export_round_trips_and_writes_watermark(spark, unruly_tables, tmp_path):
    exported_df = exports.export_xml_feed(spark, unruly_tables, folder=str(tmp_path))
    records = XML_FEED.records(Warehouse(spark, tmp_path).read(STREAM_MESSAGES))
    interactions = Warehouse(spark, unruly_tables).interactions()
    assert_round_trip(
        interactions, records.withColumnRenamed("serial", "mart_id"), XML_FEED
    )
    watermark = json.loads((tmp_path / exports.WATERMARK_FILE).read_text())
    assert watermark == {
        "max_serial_number": max(row.mart_id for row in exported_df.collect())
    }


def test_dashboard_extract_overwrites_previous_output(spark, unruly_tables, tmp_path):
    assert (
        exports.dashboard_extract(spark, unruly_tables, output=str(tmp_path)).count()
        > 100
    )
    warehouse = Warehouse(spark, tmp_path)
    warehouse.publish(MART, warehouse.versions().where("is_valid_data = 0"))
    assert exports.dashboard_extract(
        spark, warehouse.location, output=str(tmp_path)
    ).isEmpty()
    assert spark.read.parquet(f"{tmp_path}/dashboard_extract.parquet").isEmpty()
