"""Graph analysis of ticket handoffs between agents.

A handoff occurs when the agent changes between consecutive versions of a ticket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, expr

from deskmart.operators.components import connected_components
from deskmart.operators.fixed_point import solve_fixed_point
from deskmart.operators.history import order_ticket_versions
from deskmart.operators.joins import join_lookup
from deskmart.operators.ordered import previous_row
from deskmart.schemas import IS_RESOLVED, TICKET_KEY
from deskmart.sources import scratch
from deskmart.sources.warehouse import Warehouse

_AGENT_PAIR_KEY = ("from_agent_id", "to_agent_id")


def handoffs(versions_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per handoff with both agents, the ticket and the later version's `columns`."""
    return (
        order_ticket_versions(versions_df, "agent_id", *columns)
        .add(before=previous_row("agent_id"))
        .rows.where("before.agent_id != agent_id")
        .selectExpr("*", "before.agent_id AS from_agent_id", "agent_id AS to_agent_id")
    )


def agent_handoffs(spark: SparkSession, location: str) -> DataFrame:
    """Report handoff count, ticket count and resolution rate per sender and receiver."""
    return (
        handoffs(Warehouse(spark, location).versions(), "query_status")
        .groupBy(*_AGENT_PAIR_KEY)
        .agg(
            expr("count(*) AS handoffs"),
            count_distinct(*TICKET_KEY).alias("tickets"),
            expr(f"avg(int({IS_RESOLVED})) AS resolved_share"),
        )
    )


def handoff_groups(spark: SparkSession, location: str) -> DataFrame:
    """Find informal teams as connected components of partners (agents with mutual handoffs).

    Each group's ID is its lowest agent_id. An agent without partners forms a group of one.
    """
    versions_df = Warehouse(spark, location).versions()
    pair_cols = ", ".join(_AGENT_PAIR_KEY)
    mutual_edges_df = scratch.materialize(
        handoffs(versions_df)
        .groupBy(
            expr(f"least({pair_cols}) AS low"), expr(f"greatest({pair_cols}) AS high")
        )
        .agg(expr("min(from_agent_id) != max(from_agent_id) AS mutual"))
        .where("mutual")
    )
    partner_counts_df = (
        mutual_edges_df.selectExpr("explode(array(low, high)) AS agent_id")
        .groupBy("agent_id")
        .agg(expr("count(*) AS partners"))
    )
    non_root_members_df = connected_components(mutual_edges_df, "low", "high").toDF(
        "agent_id", "group_id"
    )
    group_sizes_df = non_root_members_df.groupBy("group_id").agg(
        expr("count(*) + 1 AS group_size")
    )
    agents_df = (
        versions_df.select("agent_id")
        .where("agent_id IS NOT NULL")
        .distinct()
        .join(partner_counts_df, "agent_id", "left")
        .join(non_root_members_df, "agent_id", "left")
        .withColumn("group_id", coalesce("group_id", "agent_id"))
    )
    return (
        join_lookup(agents_df, group_sizes_df, ["group_id"], spread_by=["agent_id"])
        .select("agent_id", "group_id", "group_size", "partners")
        .fillna({"group_size": 1, "partners": 0})
    )


def handoff_rank(
    spark: SparkSession, location: str, *, damping: float = 0.85
) -> DataFrame:
    """Score agents by weighted PageRank to show where handed-off tickets accumulate.

    Dangling nodes (agents with no outgoing handoffs) distribute their score uniformly, as damping
    does. That only scales the solution, so the term is omitted and scores are normalized to sum to 1.
    """
    pair_counts_df = scratch.materialize(
        handoffs(Warehouse(spark, location).versions())
        .groupBy(*_AGENT_PAIR_KEY)
        .count()
    )
    agents_df = (
        pair_counts_df.selectExpr(
            "stack(2, to_agent_id, count, 0L, from_agent_id, 0L, count) AS (node, taken, given)"
        )
        .groupBy("node")
        .agg(expr("sum(taken) AS handoffs_in"), expr("sum(given) AS handoffs_out"))
    )
    senders_df = agents_df.withColumnRenamed("node", "from_agent_id")
    edges_df = join_lookup(
        pair_counts_df, senders_df, ["from_agent_id"], spread_by=["to_agent_id"]
    ).selectExpr(
        "from_agent_id AS source",
        "to_agent_id AS target",
        f"{damping}D * count / handoffs_out AS weight",
    )
    scores_df = solve_fixed_point(
        agents_df.selectExpr("node", "1D AS constant"), edges_df
    )
    return agents_df.join(scores_df, "node").select(
        expr("node AS agent_id"),
        "handoffs_in",
        "handoffs_out",
        (col("value") / scores_df.agg(F.sum("value")).scalar()).alias("score"),
    )
