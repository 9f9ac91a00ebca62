"""Forecast daily contact volume for staffing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deskmart.plans.workload import AREA_KEY, get_daily_area_volumes
from deskmart.sources import scratch
from deskmart.sources.warehouse import Warehouse

# Weekly exponential decay factors, applied over the full history. Day-of-week seasonality
# changes more slowly than weekly volume.
_DECAY = 0.8
_WEEKDAY_DECAY = 0.95

# Pseudocount added to each weekday, so a low-volume source gets a flat profile instead of noise.
_WEEKDAY_PRIOR = 20


def contact_volume_forecast(
    spark: SparkSession,
    location: str,
    *,
    first_day: date = date(2024, 3, 18),
    days: int = 14,
) -> DataFrame:
    """Return forecast and actual daily contacts per source and area, starting at `first_day`.

    The forecast is the area's exponentially weighted weekly volume times the weekday's share of
    the source's volume. Only days before `first_day` are used for training.
    """
    start_sql = f"DATE '{first_day:%Y-%m-%d}'"
    volumes_df = scratch.materialize(get_daily_area_volumes(Warehouse(spark, location)))
    history_df = volumes_df.where(f"contact_day < {start_sql}").selectExpr(
        "*",
        f"(datediff({start_sql}, contact_day) - 1) div 7 AS weeks_ago",
        f"interactions * pow({_WEEKDAY_DECAY}, weeks_ago) AS recent",
    )
    weight_sum = f"(1 - pow({_DECAY}, max(weeks_ago) + 1)) / (1 - {_DECAY})"
    weekly_volumes_df = history_df.groupBy(*AREA_KEY).agg(
        expr(f"sum(interactions * pow({_DECAY}, weeks_ago)) / ({weight_sum}) AS weekly")
    )
    weekday_totals_sql = ", ".join(
        f"sum(if(weekday(contact_day) = {weekday}, recent, 0)) + {_WEEKDAY_PRIOR}"
        for weekday in range(7)
    )
    seasonality_df = history_df.groupBy("source_id").agg(
        expr(f"array({weekday_totals_sql}) AS by_weekday"),
        expr(f"sum(recent) + 7 * {_WEEKDAY_PRIOR} AS whole_week"),
    )
    actuals_df = volumes_df.selectExpr(
        *AREA_KEY, "contact_day AS forecast_day", "interactions AS actual"
    )
    return (
        weekly_volumes_df.join(seasonality_df, "source_id")
        .selectExpr(
            "*",
            f"explode(sequence({start_sql}, {start_sql} + {days - 1:d})) AS forecast_day",
        )
        .join(actuals_df, [*AREA_KEY, "forecast_day"], "left")
        .selectExpr(
            *AREA_KEY,
            "forecast_day",
            "coalesce(actual, 0) AS actual",
            "weekly * by_weekday[weekday(forecast_day)] / whole_week AS forecast",
        )
    )
