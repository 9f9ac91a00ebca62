"""Agent segmentation by working style, for coaching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, avg, expr

from deskmart.functions import kpis
from deskmart.sources import scratch
from deskmart.sources.warehouse import Warehouse

_MEASURES = ("avg_handle_time", "fcr_rate", "avg_rating")
_SCORE_COLUMNS = [f"{name}_score" for name in _MEASURES]
_MIN_IMPROVEMENT = 0.005


def agent_segments(
    spark: SparkSession, location: str, *, min_interactions: int = 10
) -> DataFrame:
    """Cluster agents into four segments by handle time, first-contact resolution and rating.

    Runs k-means on the standardised measures. Centroids are initialised from the four quadrants of
    handle time and rating rather than at random, so the result is deterministic and never worse
    than the quadrant split.
    """
    agents_df = scratch.materialize(
        Warehouse(spark, location)
        .interactions()
        .where("handle_time BETWEEN 1 AND 3600 AND agent_id IS NOT NULL")
        .where("first_contact_resolution IS NOT NULL AND customer_rating IS NOT NULL")
        .groupBy("agent_id")
        .agg(expr("count(*) AS interactions"), *kpis.build_kpi_aggregates(*_MEASURES))
        .where(f"interactions >= {min_interactions:d}")
    )
    scaled_df = _standardise_measures(agents_df)
    segment = expr("2 * int(avg_handle_time_score > 0) + int(avg_rating_score > 0)")
    variance_sql = " + ".join(f"var_pop({score_col})" for score_col in _SCORE_COLUMNS)
    aggregates = [
        expr(f"count(*) * ({variance_sql}) AS cost"),
        array(*map(avg, _SCORE_COLUMNS)).alias("at"),
    ]

    previous_cost = float("inf")
    while (
        centroids := scaled_df.groupBy(segment.alias("segment"))
        .agg(*aggregates)
        .collect()
    ):
        segment = _nearest_centroid(centroids)
        cost = sum(centroid.cost for centroid in centroids)
        if cost >= previous_cost * (1 - _MIN_IMPROVEMENT):
            break
        previous_cost = cost
    return scaled_df.select(*agents_df.columns, segment.alias("segment"))


def _standardise_measures(agents_df: DataFrame) -> DataFrame:
    """Add a z-score column for each measure, set to 0 if the measure has no variance."""
    stat_exprs = [
        f"(coalesce(avg({name}), 0), stddev_pop({name}))" for name in _MEASURES
    ]
    (stats,) = agents_df.selectExpr(*stat_exprs).collect()
    return agents_df.selectExpr(
        "*",
        *[
            f"({name} - {mean!r}D) * {1 / stddev if stddev else 0!r}D AS {score_col}"
            for name, score_col, (mean, stddev) in zip(_MEASURES, _SCORE_COLUMNS, stats)
        ],
    )


def _nearest_centroid(centroids: list[Row]) -> Column:
    candidates = []
    for centroid in sorted(centroids):
        squared_diffs = [
            f"pow({score_col} - {value!r}D, 2)"
            for score_col, value in zip(_SCORE_COLUMNS, centroid.at)
        ]
        candidates.append(
            f"({' + '.join(squared_diffs)} AS distance, {centroid.segment} AS segment)"
        )
    return expr(f"array_min(array({', '.join(candidates)})).segment")
