"""Ticket lifecycle reports from version history: transitions, resolution, reopenings, backlog."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr

from deskmart.functions import times
from deskmart.operators.history import (
    first_version,
    last_version,
    order_ticket_versions,
    with_previous_version,
)
from deskmart.operators.ordered import count_before
from deskmart.operators.percentiles import exact_percentiles
from deskmart.schemas import IS_RESOLVED, TICKET_KEY
from deskmart.sources import scratch
from deskmart.sources.warehouse import Warehouse


def status_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Return the count, share and average wait time of each status transition per source."""
    versions = Warehouse(spark, location).versions()
    wait_seconds = times.seconds_between("before.start_date", "start_date")
    return (
        with_previous_version(versions, "query_status", "start_date")
        .rows.where("before IS NOT NULL")
        .groupBy(
            "source_id",
            expr("before.query_status AS from_status"),
            expr("query_status AS to_status"),
        )
        .agg(
            expr("count(*) AS transitions"), avg(wait_seconds).alias("avg_wait_seconds")
        )
        .selectExpr(
            "* EXCEPT (avg_wait_seconds)",
            "transitions / sum(transitions) OVER (PARTITION BY source_id, from_status) AS share",
            "avg_wait_seconds",
        )
    )


def time_to_resolution(spark: SparkSession, location: str) -> DataFrame:
    """Return resolution counts and duration percentiles per source and initial support area."""
    versions = Warehouse(spark, location).versions()
    histories = order_ticket_versions(
        versions, "support_area_id", "query_status", "interaction_date"
    )
    tickets = (
        histories.add(older=count_before())
        .rows.groupBy(*TICKET_KEY)
        .agg(
            expr("min_by(support_area_id, older) AS support_area_id"),
            expr("min_by(interaction_date, older) AS opened_at"),
            expr(
                f"min_by(interaction_date, older) FILTER (WHERE {IS_RESOLVED}) AS resolved_at"
            ),
            expr(f"min(older + 1) FILTER (WHERE {IS_RESOLVED}) AS resolving_version"),
        )
        .withColumn("seconds", times.seconds_between("opened_at", "resolved_at"))
    )
    return exact_percentiles(
        tickets,
        ["source_id", "support_area_id"],
        "if(seconds >= 0, seconds, NULL)",
        {"median_seconds": 50, "p90_seconds": 90},
        tickets=expr("count(*)"),
        resolved_tickets=expr("count(resolving_version)"),
        versions=expr("sum(resolving_version)"),
    ).selectExpr(
        "* EXCEPT (versions, median_seconds, p90_seconds)",
        "try_divide(versions, resolved_tickets) AS avg_versions",
        "median_seconds",
        "p90_seconds",
    )


def reopened_tickets(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per ticket reopening, with the agent who had resolved the ticket."""
    versions = Warehouse(spark, location).versions()
    reopenings = (
        with_previous_version(versions, "query_status", "agent_id", "start_date")
        .where("before.query_status = 'RESOLVED' AND query_status != 'RESOLVED'")
        .add(earlier=count_before())
    )
    return reopenings.rows.select(
        "mart_id",
        *TICKET_KEY,
        expr("earlier + 1 AS reopening_no"),
        expr("query_status AS new_status"),
        expr("before.agent_id AS resolved_by"),
        times.seconds_between("before.start_date", "start_date").alias(
            "seconds_resolved"
        ),
    )


def daily_open_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Return end-of-day counts of known, open and new tickets per source and calendar day.

    The backlog is a running sum of per-version deltas, which avoids exploding tickets by day.
    """
    versions = Warehouse(spark, location).versions()
    was_open = "before IS NOT NULL AND before.query_status IS DISTINCT FROM 'RESOLVED'"
    daily_deltas = scratch.materialize(
        with_previous_version(versions, "query_status")
        .rows.groupBy("source_id", expr("date(start_date) AS report_day"))
        .agg(
            expr("count_if(before IS NULL) AS new_tickets"),
            expr(f"sum(int(NOT {IS_RESOLVED}) - int({was_open})) AS opened"),
        )
    )
    date_range = daily_deltas.selectExpr(
        "sequence(min(report_day), max(report_day))"
    ).scalar()
    calendar = (
        daily_deltas.select("source_id").distinct().withColumn("days", date_range)
    )
    cumulative_window = "OVER (PARTITION BY source_id ORDER BY report_day)"
    return (
        calendar.selectExpr("source_id", "explode(days) AS report_day")
        .join(daily_deltas, ["source_id", "report_day"], "left")
        .fillna(0, ["new_tickets", "opened"])
        .selectExpr(
            "source_id",
            "report_day",
            f"sum(new_tickets) {cumulative_window} AS known_tickets",
            f"sum(opened) {cumulative_window} AS open_tickets",
            "new_tickets",
        )
    )


def backlog_aging(
    spark: SparkSession, location: str, *, moment: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Summarize unresolved tickets as of `moment` by source, support area and age band in days."""
    return (
        Warehouse(spark, location)
        .versions()
        .withColumn("moment", times.timestamp_literal(moment))
        .where("start_date <= moment")
        .groupBy(*TICKET_KEY)
        .agg(
            last_version("query_status", "support_area_id"),
            expr("max(moment - start_date) div INTERVAL 1 DAY AS age"),
            expr("count(*) AS versions"),
        )
        .where("last.query_status IS DISTINCT FROM 'RESOLVED'")
        .groupBy(
            "source_id",
            "last.support_area_id",
            expr("""CASE WHEN age < 7 THEN '0-6' WHEN age < 30 THEN '7-29'
                    WHEN age < 90 THEN '30-89' ELSE '90+' END AS age_band"""),
        )
        .agg(
            expr("count(*) AS open_tickets"),
            expr("count_if(versions = 1) AS never_updated"),
            expr("max(age) AS oldest_days"),
        )
    )


def kpi_restatement(spark: SparkSession, location: str) -> DataFrame:
    """Compare monthly KPIs computed from each ticket's first and latest versions."""
    compared_columns = ("source_hash_key", "customer_rating", "query_status")
    return (
        Warehouse(spark, location)
        .versions()
        .groupBy(*TICKET_KEY)
        .agg(
            first_version("interaction_date", *compared_columns),
            last_version(*compared_columns),
        )
        .groupBy(
            "source_id", times.month_start("first.interaction_date").alias("month")
        )
        .agg(
            expr("count(*) AS tickets"),
            expr(
                "count_if(first.source_hash_key != last.source_hash_key) AS revised_tickets"
            ),
            expr("avg(first.customer_rating) AS first_avg_rating"),
            expr("avg(last.customer_rating) AS last_avg_rating"),
            expr("avg(int(first.query_status <=> 'RESOLVED')) AS first_resolved_rate"),
            expr("avg(int(last.query_status <=> 'RESOLVED')) AS last_resolved_rate"),
        )
    )
