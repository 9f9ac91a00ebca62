"""Support area recommendations for agent training."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, lit

from deskmart.functions import times
from deskmart.models.effects import AdditiveModel
from deskmart.operators.conform import get_active_name_lookup
from deskmart.operators.joins import join_lookup
from deskmart.schemas import AGENTS, SUPPORT_AREA, SURVEY_RATINGS
from deskmart.sources import scratch
from deskmart.sources.local import local_rows
from deskmart.sources.warehouse import Warehouse

_AREA = ("support_area_id",)
_AGENT = ("agent_id",)
_PAIRING = ("agent_id", "support_area_id")
_CANDIDATE_SCHEMA = """source_id bigint, support_area_id bigint, support_area string, deviation double,
    likeness array<double>"""
_UNLIMITED_TOP_K = 2**30


def agent_area_recommendations(
    spark: SparkSession, location: str, *, top_k: int = 3
) -> DataFrame:
    """Recommend to each active agent the `top_k` areas of their source they have not handled.

    The predicted rating combines the area effect, the agent effect and the agent's affinity for
    the area, which is the part of their ratings there that neither effect explains. For a new area,
    affinity is inferred from the agent's affinities for areas that correlate with it across agents
    (item-based collaborative filtering). There are few areas, so they are ranked in an array column.
    """
    warehouse = Warehouse(spark, location)
    handled_df = warehouse.versions().where(
        "agent_id IS NOT NULL AND support_area_id IS NOT NULL"
    )
    ratings_df = handled_df.where("active_flag = 1 AND customer_rating BETWEEN 1 AND 5")
    return _recommend_areas(warehouse, handled_df, ratings_df, top_k).drop(
        "usual_rating"
    )


def recommendation_backtest(
    spark: SparkSession, location: str, *, cutoff: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Backtest on survey ratings: train before `cutoff` and test on areas first handled since.

    For each source and rank among an agent's unhandled areas, return the test response count, the
    mean rating, and the mean squared prediction error with and without the inferred affinity.
    """
    warehouse = Warehouse(spark, location)
    ratings_df = (
        warehouse.read(SURVEY_RATINGS)
        .dropna()
        .where("rating BETWEEN 1 AND 5")
        .withColumnRenamed("rating", "customer_rating")
    )
    is_train = col("rated_at") < times.timestamp_literal(cutoff)
    ranked_df = _recommend_areas(
        warehouse,
        ratings_df.where(is_train),
        ratings_df.where(is_train),
        _UNLIMITED_TOP_K,
    )
    test_df = ratings_df.where(~is_train)
    return (
        join_lookup(
            test_df,
            scratch.materialize(ranked_df),
            _PAIRING,
            spread_by=["survey_id"],
            how="inner",
        )
        .groupBy("source_id", "place")
        .agg(
            expr("count(*) AS answers"),
            expr("avg(customer_rating) AS avg_rating"),
            expr("avg(pow(customer_rating - predicted_rating, 2)) AS squared_error"),
            expr(
                "avg(pow(customer_rating - usual_rating, 2)) AS squared_error_without_knack"
            ),
        )
    )


def _recommend_areas(
    warehouse: Warehouse, handled_df: DataFrame, ratings_df: DataFrame, top_k: int
) -> DataFrame:
    """Return each agent's `top_k` areas not in `handled_df`. `usual_rating` excludes affinity."""
    model = AdditiveModel.fit(ratings_df, "customer_rating", [_AREA, _AGENT, _PAIRING])

    active_areas_df = get_active_name_lookup(warehouse, SUPPORT_AREA)
    areas = sorted(model.only(_AREA).with_deviation(active_areas_df, _AREA).collect())
    affinities_df = scratch.materialize(
        _compute_agent_affinities(handled_df, model, areas)
    )
    agents_df = (
        warehouse.read(AGENTS)
        .where("active_flag = 1")
        .join(affinities_df, "agent_id", "left")
    )
    agents_df = model.only(_AGENT).with_deviation(agents_df, _AGENT)

    top_k_sql = f"slice({_rank_candidates_sql()}, 1, {top_k:d})"
    mean = 3.0 if model.mean is None else model.mean
    return (
        join_lookup(
            agents_df,
            _build_candidates(affinities_df, areas),
            ["source_id"],
            spread_by=_AGENT,
            how="inner",
        )
        .selectExpr("*", f"posexplode({top_k_sql}) AS (better, choice)")
        .selectExpr(
            "agent_id",
            "pseudo_code",
            "source_id",
            "better + 1 AS place",
            "choice.support_area_id",
            "choice.support_area_name",
            f"least(greatest({mean!r}D + deviation - choice.shortfall, 1), 5) AS predicted_rating",
            f"least(greatest({mean!r}D + deviation + choice.effect, 1), 5) AS usual_rating",
        )
    )


def _rank_candidates_sql() -> str:
    """Build SQL that ranks an agent's unhandled candidate areas, highest predicted rating first.

    The inferred affinity is the similarity-weighted mean of the known affinities, shrunk towards
    zero by adding 1 to the total weight.
    """
    sum_template = "aggregate(zip_with(area.likeness, knacks, (alike, knack) -> {}), 0D, (a, b) -> a + b)"
    weighted_sum = sum_template.format("alike * coalesce(knack, 0)")
    total_weight = sum_template.format("if(knack IS NULL, 0, abs(alike))")
    unhandled_areas = "filter(offers, area -> array_contains(handled, area.support_area_id) IS NOT TRUE)"
    return f"""array_sort(transform({unhandled_areas}, area -> (
        -area.deviation - coalesce({weighted_sum} / (1 + {total_weight}), 0) AS shortfall,
        area.support_area_id AS support_area_id,
        area.support_area AS support_area_name,
        area.deviation AS effect)))"""


def _compute_agent_affinities(
    handled_df: DataFrame, model: AdditiveModel, areas: list[Row]
) -> DataFrame:
    """Return each agent's handled area ids and affinity vector over `areas` (null if unhandled)."""
    agent_areas_df = model.only(_PAIRING).with_deviation(
        handled_df.select(*_PAIRING).distinct(), _AGENT
    )
    area_ids = [area.support_area_id for area in areas]
    return (
        agent_areas_df.where(col("support_area_id").isin(area_ids))
        .groupBy("agent_id")
        .agg(
            expr(
                "map_from_entries(collect_list((support_area_id, deviation))) AS by_area"
            )
        )
        .withColumn("ids", lit(area_ids).cast("array<bigint>"))
        .selectExpr(
            "agent_id",
            "map_keys(by_area) AS handled",
            "transform(ids, id -> by_area[id]) AS knacks",
        )
    )


def _build_candidates(affinities_df: DataFrame, areas: list[Row]) -> DataFrame:
    """Collect candidate areas per source, each with its affinity correlation to all `areas`."""
    similarity = np.zeros((len(areas), len(areas)))
    if affinities_df.limit(2).count() == 2:
        vectors = array_to_vector(
            expr("transform(knacks, knack -> coalesce(knack, 0))")
        )
        ((matrix,),) = Correlation.corr(
            affinities_df.select(vectors.alias("knacks")), "knacks"
        ).collect()
        similarity = np.nan_to_num(matrix.toArray())
    candidates = [
        {**area.asDict(), "likeness": row.tolist()}
        for area, row in zip(areas, similarity)
    ]
    return (
        local_rows(affinities_df.sparkSession, candidates, _CANDIDATE_SCHEMA)
        .groupBy("source_id")
        .agg(
            expr(
                "collect_list((support_area_id, support_area, deviation, likeness)) AS offers"
            )
        )
    )
