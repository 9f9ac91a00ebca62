"""Test physical plan properties that only matter at scale."""

from __future__ import annotations

import inspect
import re

import pytest

from deskmart import catalog
from deskmart.loads import backfill, rebuild, runs
from deskmart.models import forecast, predictions
from deskmart.plans import kpi_reports, lifecycle, mart_quality, staging, time_travel
from deskmart.schemas import MART
from deskmart.session import clone_session
from deskmart.sources.warehouse import Warehouse
from tests.support import UNSCALABLE_PLAN_PATTERN, executed_plans

REPORTS = [
    query
    for query in catalog.discover_queries().values()
    if ".plans." in query.__module__
    and "output" not in inspect.signature(query).parameters
]


@pytest.fixture
def plan_of(spark, sample_tables, capsys):
    def explain(query, session=spark):
        query(session, sample_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("report", REPORTS)
def test_reports_avoid_cross_joins_and_row_wise_python_udfs(plan_of, report):
    assert not UNSCALABLE_PLAN_PATTERN.search(plan_of(report))


@pytest.mark.parametrize(
    "job",
    [
        backfill.late_dimension_backfill,
        rebuild.csv_mart_rebuild,
        forecast.contact_volume_forecast,
        predictions.predict_handle_time,
    ],
)
def test_loads_and_models_avoid_cross_joins_and_row_wise_python_udfs(
    spark, unruly_tables, job
):
    with executed_plans(spark) as plans:
        job(spark, unruly_tables).collect()
    assert len(plans) > 1 and not any(map(UNSCALABLE_PLAN_PATTERN.search, plans))


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    scorecard_plan = plan_of(kpi_reports.agent_scorecard)
    assert "EqualTo(active_flag,1)" in scorecard_plan
    assert "source_hash_key" not in scorecard_plan
    assert "LessThanOrEqual(start_date," in plan_of(time_travel.mart_as_of)
    assert "LessThanOrEqual(start_date," in plan_of(lifecycle.backlog_aging)


@pytest.mark.parametrize(
    ("query", "parser"),
    [
        (staging.csv_ticket_conform, "regexp_extract_all("),
        (staging.json_interaction_conform, "concat([, doc#"),
        (staging.json_interaction_conform, "concat([, regexp_replace(doc#"),
        (staging.xml_interaction_conform, "<RECORD><SERIAL_NUMBER"),
        (staging.xml_interaction_conform, "RLIKE(payload"),
        (staging.xml_interaction_conform, "<$1></$1>"),
        (staging.xml_interaction_conform, "parse_xml("),
    ],
)
def test_parse_expressions_are_not_duplicated_in_filters(plan_of, query, parser):
    assert plan_of(query).count(parser) == 1


def test_hot_key_detection_does_not_reparse_feeds(large_scale_spark, unruly_tables):
    with executed_plans(large_scale_spark) as plans:
        backfill.late_dimension_backfill(large_scale_spark, unruly_tables)
    # Each feed is parsed once for the load and once for the backfill.
    for parser in ("regexp_extract_all(", "concat([, doc#", "parse_xml("):
        assert sum(parser in plan for plan in plans) == 2


@pytest.mark.parametrize(
    "query",
    [
        kpi_reports.top_agents,
        kpi_reports.quality_review_sample,
        staging.csv_ticket_conform,
        time_travel.mart_as_of,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))


def test_dimensions_are_broadcast_only_below_threshold(plan_of, large_scale_spark):
    assert "BroadcastHashJoin" in plan_of(mart_quality.agent_tenure_check)
    salted_plan = plan_of(mart_quality.agent_tenure_check, large_scale_spark)
    assert "Broadcast" not in salted_plan
    assert re.search(r"hashpartitioning\(agent_id#\w+, _salt", salted_plan)


def test_report_uses_plain_scan_after_three_loads(
    spark, unruly_tables, tmp_path, plan_of
):
    runs.all_feeds_load_report(spark, unruly_tables, output=str(tmp_path))
    no_broadcast_spark = clone_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    plan = plan_of(
        lambda session, _: kpi_reports.agent_scorecard(session, tmp_path),
        no_broadcast_spark,
    )
    assert not re.search(r"LeftAnti|hashpartitioning\(mart_id", plan)
    assert "_active" in plan and "_closed" not in plan


def test_small_batch_lookup_does_not_shuffle_mart(plan_of):
    def look_up_tickets(spark, location):
        keys_df = spark.range(9).selectExpr(
            "'ORV&TEL - ' || id AS source_system_identifier"
        )
        return Warehouse(spark, location).table(MART).matching(keys_df)

    assert "hashpartitioning" not in plan_of(look_up_tickets)
