"""Support KPI reports by agent, area, channel, customer and time.

Every active version counts as an interaction, valid or not. Each report aggregates first, so its
windows and dimension lookups process only one row per group.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from deskmart.functions import kpis, times
from deskmart.operators.conform import with_dimension_names
from deskmart.operators.ranking import get_top_n_per_key
from deskmart.schemas import AGENT, AGENTS, CUSTOMER_TYPE, SUPPORT_AREA
from deskmart.sources.warehouse import Warehouse

_RATING_FACTORS = ("handle_time", "work_time", "first_contact_resolution")


def agent_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Report volume, durations, rating, first-contact resolution, drops and transfers per agent."""
    warehouse = Warehouse(spark, location)
    metrics_df = (
        warehouse.interactions()
        .groupBy("agent_id")
        .agg(
            expr("count(*) AS interactions"), *kpis.build_kpi_aggregates(*kpis.MEASURES)
        )
    )
    agents_df = warehouse.read(AGENTS).select("agent_id", "pseudo_code", "source_id")
    return agents_df.join(metrics_df, "agent_id", "left").fillna(0, ["interactions"])


def kpi_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up KPIs by source, support area and month. `level` 0 is the grand total."""
    levels = ("source_id", "support_area_id", "month")
    return (
        Warehouse(spark, location)
        .interactions()
        .withColumn("month", times.month_start("interaction_date"))
        .groupBy(*levels, "agent_id")
        .agg(expr("count(*) AS interactions"), *kpis.parts(*kpis.CORE))
        .rollup(*levels)
        .agg(
            expr(f"{len(levels)} - bit_count(grouping_id()) AS level"),
            expr("sum(interactions) AS interactions"),
            expr("count(DISTINCT agent_id) AS agents"),
            *kpis.merge_partial_aggregates(*kpis.CORE),
        )
        .select("level", *levels, "interactions", "agents", *kpis.CORE)
    )


def channel_customer_cube(spark: SparkSession, location: str) -> DataFrame:
    """Report each source's KPIs by channel, customer type and solution type, with all subtotals.

    `rolled_up` is a bitmask of the dimensions a row aggregates over: 4, 2 and 1, respectively.
    """
    dimensions = ("interaction_type", "customer_type_id", "solution_type")
    kpi_names = (*kpis.CORE, "drop_rate")
    subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    return (
        Warehouse(spark, location)
        .interactions()
        .groupBy("source_id", *dimensions)
        .agg(expr("count(*) AS interactions"), *kpis.parts(*kpi_names))
        .groupingSets(
            [["source_id", *subset] for subset in subsets], "source_id", *dimensions
        )
        .agg(
            expr("int(grouping_id()) AS rolled_up"),
            expr("sum(interactions) AS interactions"),
            *kpis.merge_partial_aggregates(*kpi_names),
        )
        .select("source_id", "rolled_up", *dimensions, "interactions", *kpi_names)
    )


def daily_kpi_trend(spark: SparkSession, location: str) -> DataFrame:
    """Report daily volume per source, with month-to-date totals and rolling 7-day KPIs."""
    rolling_window = "OVER (PARTITION BY source_id ORDER BY unix_date(contact_day) RANGE 6 PRECEDING)"
    mtd_window = "OVER (PARTITION BY source_id, trunc(contact_day, 'month') ORDER BY contact_day)"
    return (
        Warehouse(spark, location)
        .interactions()
        .where("interaction_date IS NOT NULL")
        .groupBy("source_id", expr("date(interaction_date) AS contact_day"))
        .agg(expr("count(*) AS interactions"), *kpis.parts(*kpis.CORE))
        .select(
            "*",
            expr(f"sum(interactions) {rolling_window} AS interactions_7d"),
            *kpis.merge_partial_aggregates(
                *kpis.CORE, total=f"sum({{}}) {rolling_window}"
            ),
        )
        .selectExpr(
            "source_id",
            "contact_day",
            "interactions",
            f"sum(interactions) {mtd_window} AS month_to_date",
            "interactions_7d",
            *[f"{name} AS {name}_7d" for name in kpis.CORE],
        )
    )


def area_monthly_change(spark: SparkSession, location: str) -> DataFrame:
    """Report each support area's monthly volume, rank, share and month-over-month growth."""
    warehouse = Warehouse(spark, location)
    month_window = "PARTITION BY source_id, month"
    previous_month_window = """PARTITION BY source_id, support_area_id
        ORDER BY year(month) * 12 + month(month) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"""
    volumes_df = (
        warehouse.interactions()
        .where("interaction_date IS NOT NULL AND support_area_id IS NOT NULL")
        .withColumn("month", times.month_start("interaction_date"))
        .groupBy("source_id", "month", "support_area_id")
        .agg(expr("count(*) AS interactions"))
    )
    return (
        with_dimension_names(volumes_df, warehouse, SUPPORT_AREA, spread_by=["month"])
        .selectExpr(
            "source_id",
            "month",
            "support_area_id",
            "support_area_name",
            "interactions",
            f"interactions / sum(interactions) OVER ({month_window}) AS share",
            f"rank() OVER ({month_window} ORDER BY interactions DESC) AS volume_rank",
            f"coalesce(sum(interactions) OVER ({previous_month_window}), 0) AS previous_interactions",
        )
        .selectExpr(
            "*", "try_divide(interactions, previous_interactions) AS growth_factor"
        )
    )


def rating_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Report rating counts, response rate and satisfaction rate (4 or 5) per customer type."""
    warehouse = Warehouse(spark, location)
    rating_cols = [f"rating_{rating}" for rating in range(1, 6)]
    rated_count = f"({' + '.join(rating_cols)})"
    counts_df = (
        warehouse.interactions()
        .groupBy("source_id", "customer_type_id")
        .agg(
            expr("count(*) AS interactions"),
            *[
                expr(f"count_if(customer_rating = {rating}) AS {name}")
                for rating, name in enumerate(rating_cols, start=1)
            ],
        )
    )
    return with_dimension_names(
        counts_df, warehouse, CUSTOMER_TYPE, spread_by=["source_id"]
    ).selectExpr(
        "source_id",
        "customer_type_id",
        "customer_type_name",
        "interactions",
        *rating_cols,
        f"interactions - {rated_count} AS unrated",
        f"{rated_count} / interactions AS response_rate",
        f"try_divide(rating_4 + rating_5, {rated_count}) AS satisfied_rate",
    )


def top_agents(
    spark: SparkSession, location: str, *, places: int = 10, min_ratings: int = 5
) -> DataFrame:
    """Return the top-rated agents per source and month."""
    warehouse = Warehouse(spark, location)
    eligible_df = (
        warehouse.interactions()
        .where("agent_id IS NOT NULL AND interaction_date IS NOT NULL")
        .where("customer_rating IS NOT NULL")
        .groupBy(
            "source_id",
            times.month_start("interaction_date").alias("month"),
            "agent_id",
        )
        .agg(expr("count(*) AS ratings"), *kpis.build_kpi_aggregates("avg_rating"))
        .where(f"ratings >= {min_ratings:d}")
    )
    order = [desc("avg_rating"), desc("ratings"), "agent_id"]
    top_agents_df = get_top_n_per_key(
        eligible_df, ["source_id", "month"], order, places
    )
    return with_dimension_names(
        top_agents_df, warehouse, AGENT, spread_by=["month"]
    ).select(
        "source_id",
        "month",
        "place",
        "agent_id",
        "pseudo_code",
        "ratings",
        "avg_rating",
    )


def rating_drivers(
    spark: SparkSession, location: str, *, min_pairs: int = 30
) -> DataFrame:
    """Correlate durations and first-contact resolution with customer rating per support area."""
    group_cols = ["source_id", "support_area_id"]
    return (
        Warehouse(spark, location)
        .interactions()
        .where("support_area_id IS NOT NULL AND customer_rating IS NOT NULL")
        .unpivot([*group_cols, "customer_rating"], _RATING_FACTORS, "driver", "value")
        .where("value IS NOT NULL")
        .groupBy(*group_cols, "driver")
        .agg(
            expr("count(*) AS pairs"),
            expr("covar_pop(value, customer_rating) AS covariance"),
            expr("var_pop(value) AS value_variance"),
            expr("var_pop(customer_rating) AS rating_variance"),
        )
        .where(f"pairs >= {min_pairs:d}")
        .selectExpr(
            *group_cols,
            "driver",
            "pairs",
            "try_divide(covariance, sqrt(value_variance * rating_variance)) AS correlation",
            "try_divide(covariance, value_variance) AS slope",
        )
    )


def quality_review_sample(
    spark: SparkSession, location: str, *, per_month: int = 3
) -> DataFrame:
    """Sample valid interactions, stratified by agent and month, with inverse probability weights.

    Selecting the rows with the lowest hashes makes the sample reproducible.
    """
    stratum_cols = ["agent_id", "month"]
    valid_df = (
        Warehouse(spark, location)
        .interactions()
        .where(
            "is_valid_data = 1 AND agent_id IS NOT NULL AND interaction_date IS NOT NULL"
        )
        .withColumn("month", times.month_start("interaction_date"))
    )
    stratum_sizes_df = valid_df.groupBy(*stratum_cols).agg(
        expr("count(*) AS stratum_rows")
    )
    return (
        get_top_n_per_key(
            valid_df, stratum_cols, ["source_hash_key", "mart_id"], per_month
        )
        .join(stratum_sizes_df, stratum_cols)
        .selectExpr(
            "mart_id",
            "source_system_identifier",
            *stratum_cols,
            "stratum_rows",
            f"stratum_rows / least(stratum_rows, {per_month:d}) AS weight",
        )
    )
