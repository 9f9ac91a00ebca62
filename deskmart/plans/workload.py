"""Contact volume and handle time metrics for workforce planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from deskmart.functions import kpis, times
from deskmart.operators.joins import join_lookup
from deskmart.operators.ordered import OrderedGroups, sum_before
from deskmart.operators.percentiles import exact_percentiles
from deskmart.operators.sessions import with_sessions
from deskmart.operators.sizing import materialize_if_large
from deskmart.sources.warehouse import Warehouse

AREA_KEY = ("source_id", "support_area_id")


def get_contact_intervals(warehouse: Warehouse) -> DataFrame:
    """Return interactions with a plausible handle time as half-open intervals [starts, ends)."""
    return (
        warehouse.interactions()
        .where("interaction_date IS NOT NULL AND handle_time BETWEEN 1 AND 86400")
        .selectExpr(
            "mart_id",
            "source_id",
            "agent_id",
            "interaction_date AS starts",
            "interaction_date + handle_time * INTERVAL 1 SECOND AS ends",
        )
    )


def get_daily_area_volumes(warehouse: Warehouse) -> DataFrame:
    """Count `interactions` per source, support area and `contact_day`, omitting empty days."""
    return (
        warehouse.interactions()
        .where("interaction_date IS NOT NULL AND support_area_id IS NOT NULL")
        .groupBy(*AREA_KEY, expr("date(interaction_date) AS contact_day"))
        .agg(expr("count(*) AS interactions"))
    )


def hourly_contact_heatmap(spark: SparkSession, location: str) -> DataFrame:
    """Return volume, average handle time and drop rate per source for all 168 hours of the week."""
    kpi_names = ("avg_handle_time", "drop_rate")
    hourly_metrics = (
        Warehouse(spark, location)
        .interactions()
        .where("interaction_date IS NOT NULL")
        .groupBy(
            "source_id",
            expr(
                "weekday(date(interaction_date)) * 24 + hour(interaction_date) AS hour"
            ),
        )
        .agg(
            struct(
                expr("count(*) AS interactions"), *kpis.build_kpi_aggregates(*kpi_names)
            ).alias("figures")
        )
    )
    source_metrics = hourly_metrics.groupBy("source_id").agg(
        expr("map_from_entries(collect_list((hour, figures))) AS week"),
        expr("sum(figures.interactions) AS total"),
    )
    return source_metrics.selectExpr(
        "*", "explode(sequence(0, 7 * 24 - 1)) AS hour"
    ).selectExpr(
        "source_id",
        "int(hour div 24 + 1) AS iso_weekday",
        "hour % 24 AS hour_of_day",
        "coalesce(week[hour].interactions, 0) AS interactions",
        "coalesce(week[hour].interactions, 0) / total AS share",
        *[f"week[hour].{name} AS {name}" for name in kpi_names],
    )


def handle_time_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Return exact handle time percentiles per source, support area and channel."""
    return exact_percentiles(
        Warehouse(spark, location).interactions().where("handle_time > 0"),
        [*AREA_KEY, "interaction_type"],
        "handle_time",
        {"p50": 50, "p90": 90, "p99": 99, "max_handle_time": 100},
        interactions=expr("count(*)"),
    )


def handle_time_outliers(
    spark: SparkSession, location: str, *, min_rows: int = 20
) -> DataFrame:
    """Return interactions whose handle time exceeds their area's Tukey fence, Q3 + 3 * IQR."""
    interactions = (
        Warehouse(spark, location)
        .interactions()
        .where("handle_time > 0")
        .select("mart_id", *AREA_KEY, "agent_id", "handle_time")
    )
    # Use a struct as the join key so that rows with a null support_area_id still match.
    join_key = f"struct({', '.join(AREA_KEY)}) AS area"
    thresholds = (
        exact_percentiles(
            interactions,
            AREA_KEY,
            "handle_time",
            {"q1": 25, "q3": 75},
            size=expr("count(*)"),
        )
        .where(f"size >= {min_rows:d}")
        .selectExpr(join_key, "q3 + 3L * (q3 - q1) AS upper_fence")
    )
    with_thresholds = join_lookup(
        interactions.selectExpr("*", join_key),
        materialize_if_large(thresholds),
        ["area"],
        spread_by=["mart_id"],
        how="inner",
    )
    return with_thresholds.where("handle_time > upper_fence").drop("area")


def agent_work_sessions(
    spark: SparkSession, location: str, *, break_seconds: int = 1800
) -> DataFrame:
    """Sessionize each agent's contacts and compute occupancy.

    Occupancy is the share of a session spent handling at least one contact.
    """
    contacts = with_sessions(
        get_contact_intervals(Warehouse(spark, location)).where("agent_id IS NOT NULL"),
        ["agent_id"],
        start="starts",
        end="ends",
        tie="mart_id",
        gap_seconds=break_seconds,
    )
    non_overlap_seconds = times.seconds_between(
        "greatest(starts, reach)", "greatest(ends, reach)"
    )
    session_seconds = times.seconds_between("session_start", "session_end")
    return (
        contacts.groupBy("agent_id", "session_start")
        .agg(
            expr("max(ends) AS session_end"),
            expr("count(*) AS interactions"),
            F.sum(non_overlap_seconds).alias("busy_seconds"),
        )
        .withColumn("occupancy", col("busy_seconds") / session_seconds)
    )


def peak_concurrency(spark: SparkSession, location: str) -> DataFrame:
    """Return peak concurrent contacts per source and day, and when the peak was first reached.

    Concurrency is a running sum of +1 at every start and -1 at every end. A contact that spans
    midnight gets another +1 at midnight, so each day can be summed independently.
    """
    day_key = ["source_id", "contact_day"]
    midnight = "CAST(date(ends) AS timestamp_ntz)"
    events_expr = f"""stack(3, starts, 1, 1, ends, -1, 0, if({midnight} > starts, {midnight}, NULL), 1, 0)
        AS (instant, step, started)"""
    deltas = (
        get_contact_intervals(Warehouse(spark, location))
        .selectExpr("source_id", events_expr)
        .where("instant IS NOT NULL")
        .groupBy("source_id", expr("date(instant) AS contact_day"), "instant")
        .agg(expr("sum(step) AS step"), expr("sum(started) AS started"))
    )
    running_totals = OrderedGroups.by(
        materialize_if_large(deltas), day_key, ["instant"]
    ).add(before=sum_before("step"))
    return (
        running_totals.rows.where("started > 0")
        .groupBy(*day_key)
        .agg(
            expr("sum(started) AS interactions"),
            expr("max(before + step) AS peak"),
            expr("min_by(instant, (-(before + step), instant)) AS peak_at"),
        )
    )


def interval_workload(
    spark: SparkSession, location: str, *, slot_minutes: int = 30
) -> DataFrame:
    """Return workload per source and time slot, splitting handle time across the slots it spans."""
    slot_micros = slot_minutes * times.MINUTE
    slot_starts = (
        f"sequence(starts - pmod(starts, {slot_micros}), ends - 1, {slot_micros}L)"
    )
    overlap_micros = f"least(ends, slot + {slot_micros}) - greatest(starts, slot)"
    return (
        get_contact_intervals(Warehouse(spark, location))
        .withColumns(
            {"starts": times.to_micros("starts"), "ends": times.to_micros("ends")}
        )
        .selectExpr("*", f"explode({slot_starts}) AS slot")
        .groupBy("source_id", times.from_micros("slot").alias("slot_start"))
        .agg(
            expr("count(*) AS contacts"),
            expr("count_if(starts >= slot) AS started"),
            expr("count(DISTINCT agent_id) AS agents"),
            expr(f"sum(({overlap_micros}) / {times.SECOND}) AS handle_seconds"),
        )
    )


def volume_spikes(
    spark: SparkSession,
    location: str,
    *,
    factor: int = 3,
    lookback_days: int = 28,
    min_baseline_days: int = 7,
) -> DataFrame:
    """Return days when an area's contact volume is at least `factor` times its trailing average.

    The average covers only days with contacts within the previous `lookback_days`.
    """
    baseline_window = f"""OVER (PARTITION BY source_id, support_area_id ORDER BY unix_date(contact_day)
        RANGE BETWEEN {lookback_days:d} PRECEDING AND 1 PRECEDING)"""
    return (
        get_daily_area_volumes(Warehouse(spark, location))
        .selectExpr(
            "*",
            f"count(*) {baseline_window} AS baseline_days",
            f"sum(interactions) {baseline_window} AS total",
        )
        .where(f"baseline_days >= {min_baseline_days:d}")
        .where(f"interactions * baseline_days >= {factor:d} * total")
        .selectExpr(
            "* EXCEPT (total)",
            "total / baseline_days AS baseline_mean",
            "interactions * baseline_days / total AS spike_factor",
        )
    )
