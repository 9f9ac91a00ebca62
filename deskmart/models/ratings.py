"""Agent ratings adjusted for support area difficulty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deskmart.operators.fixed_point import solve_fixed_point
from deskmart.operators.joins import join_lookup
from deskmart.sources import scratch
from deskmart.sources.warehouse import Warehouse


def adjusted_agent_ratings(
    spark: SparkSession, location: str, *, penalty: float = 10.0
) -> DataFrame:
    """Return each agent's rating, adjusted for support area difficulty and sample size.

    A rating is modeled as the global mean plus an agent effect and a support area effect, fitted
    by ridge regression. At the optimum, each effect is the sum of its rows' residuals (net of the
    mean and the other factor's effect) divided by the row count plus `penalty`.
    """
    agent_area_df = scratch.materialize(
        Warehouse(spark, location)
        .interactions()
        .where("agent_id IS NOT NULL AND support_area_id IS NOT NULL")
        .where("customer_rating IS NOT NULL")
        .groupBy("agent_id", "support_area_id")
        .agg(expr("count(*) AS shared"), expr("sum(customer_rating) AS points"))
    )
    (mean,) = agent_area_df.selectExpr("coalesce(sum(points) / sum(shared), 0)").first()
    agent_area_df = agent_area_df.selectExpr(
        "*", f"points - shared * {mean!r}D AS surplus"
    )
    area_effects_df = _solve_area_effects(agent_area_df, penalty)
    agent_effect = f"sum(surplus - shared * effect) / (sum(shared) + {penalty}D)"
    return (
        join_lookup(
            agent_area_df, area_effects_df, ["support_area_id"], spread_by=["agent_id"]
        )
        .groupBy("agent_id")
        .agg(
            expr("sum(shared) AS ratings"),
            expr("sum(points) / sum(shared) AS avg_rating"),
            expr(f"{mean!r}D + {agent_effect} AS adjusted_rating"),
        )
    )


def _solve_area_effects(agent_area_df: DataFrame, penalty: float) -> DataFrame:
    """Solve for each area's `effect` in a linear system with one node per agent and per area."""
    agent_node = "(true AS is_agent, agent_id AS id)"
    area_node = "(false AS is_agent, support_area_id AS id)"
    node_pairs_df = agent_area_df.selectExpr(
        f"stack(2, {agent_node}, {area_node}, {area_node}, {agent_node}) AS (node, source)",
        "shared",
        "surplus",
    )
    nodes_df = node_pairs_df.groupBy("node").agg(
        expr(f"sum(shared) + {penalty}D AS divisor"),
        expr(f"sum(surplus) / (sum(shared) + {penalty}D) AS constant"),
    )
    edges_df = join_lookup(
        node_pairs_df, nodes_df, ["node"], spread_by=["source"]
    ).selectExpr("source", "node AS target", "-shared / divisor AS weight")
    effects_df = solve_fixed_point(nodes_df, edges_df).where("NOT node.is_agent")
    return effects_df.selectExpr("node.id AS support_area_id", "value AS effect")
