"""Load monitoring reports: audit reconciliation, daily run metrics and data freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deskmart.functions import times
from deskmart.operators.percentiles import exact_percentiles
from deskmart.schemas import DATA_LOADS
from deskmart.sources.warehouse import Warehouse


def load_audit_reconcile(spark: SparkSession, location: str) -> DataFrame:
    """Return loads whose audit row is missing, unfinished or inconsistent with mart row counts."""
    warehouse = Warehouse(spark, location)
    mart_counts = (
        warehouse.versions()
        .groupBy("data_load_id")
        .agg(
            expr("count(*) AS mart_rows"),
            expr("count_if(is_valid_data = 1) AS mart_valid"),
        )
    )
    return (
        mart_counts.join(warehouse.read(DATA_LOADS), "data_load_id", "full")
        .fillna(0, ["mart_rows", "mart_valid"])
        .selectExpr(
            "data_load_id",
            """CASE WHEN load_status IS NULL THEN 'no_audit_row'
                WHEN load_status != 'SUCCESS' THEN 'unfinished'
                WHEN NOT (upsert_count <=> mart_rows AND valid_count <=> mart_valid
                    AND invalid_count <=> mart_rows - mart_valid) THEN 'count_mismatch'
            END AS finding""",
            "mart_rows",
            "mart_valid",
            "upsert_count",
            "valid_count",
            "invalid_count",
        )
        .where("finding IS NOT NULL")
    )


def load_health_daily(spark: SparkSession, location: str) -> DataFrame:
    """Return daily total and unfinished load counts, with row, validity and duration metrics.

    The metrics cover successful loads only.
    """
    success_filter = "FILTER (WHERE load_status = 'SUCCESS')"
    duration = r"try_cast(regexp_extract(load_duration, r'\A(\d+(?:\.\d+)?) seconds\z') AS double)"
    return (
        Warehouse(spark, location)
        .read(DATA_LOADS)
        .groupBy(expr("date(load_start_date) AS load_day"))
        .agg(
            expr("count(*) AS loads"),
            expr("count_if(load_status != 'SUCCESS') AS unfinished"),
            expr(f"coalesce(sum(upsert_count) {success_filter}, 0) AS upserts"),
            expr(f"coalesce(sum(duplicate_count) {success_filter}, 0) AS duplicates"),
            expr(f"coalesce(sum(valid_count) {success_filter}, 0) AS valid_rows"),
            expr(f"avg({duration}) {success_filter} AS avg_seconds"),
            expr(f"max({duration}) {success_filter} AS max_seconds"),
        )
        .selectExpr(
            "* EXCEPT (avg_seconds, max_seconds)",
            "try_divide(valid_rows, upserts) AS valid_share",
            "avg_seconds",
            "max_seconds",
        )
    )


def load_lag(
    spark: SparkSession, location: str, *, late_after_seconds: int = 86400
) -> DataFrame:
    """Summarize ingestion lag, in seconds from interaction to mart load, per source and week."""
    lags = (
        Warehouse(spark, location)
        .versions()
        .where("interaction_date IS NOT NULL")
        .select(
            "source_id",
            expr("date_sub(date(start_date), weekday(date(start_date))) AS week_start"),
            times.seconds_between("interaction_date", "start_date").alias("lag"),
        )
    )
    return exact_percentiles(
        lags,
        ["source_id", "week_start"],
        "if(lag >= 0, lag, NULL)",
        {"median_lag": 50, "p95_lag": 95},
        versions=expr("count(*)"),
        future_rows=expr("count_if(lag < 0)"),
        late_rows=expr(f"count_if(lag > {late_after_seconds:d})"),
    )
