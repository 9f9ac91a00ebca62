"""Predict outcomes of unresolved tickets using a Markov chain over their statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deskmart.operators.fixed_point import solve_fixed_point
from deskmart.operators.history import order_ticket_versions
from deskmart.operators.joins import join_lookup
from deskmart.operators.ordered import next_matching_row, first_row
from deskmart.schemas import IS_RESOLVED
from deskmart.sources import scratch
from deskmart.sources.warehouse import Warehouse

_CHAIN_KEY = ("source_id", "support_area_id")
_STATE_KEY = (*_CHAIN_KEY, "query_status")


def resolution_outlook(spark: SparkSession, location: str) -> DataFrame:
    """Estimate resolution probability and remaining updates per source, area and unresolved status.

    Each unresolved version transitions to the next version's status, or to an absorbing state if
    there is none. All chains are solved together as one distributed linear system.
    """
    versions_df = Warehouse(spark, location).versions()
    ordered_versions = order_ticket_versions(
        versions_df, "support_area_id", "query_status"
    ).add(first=first_row("support_area_id"), after=next_matching_row("query_status"))
    transitions_df = scratch.materialize(
        ordered_versions.rows.where(f"NOT {IS_RESOLVED}")
        .groupBy(
            "source_id",
            "first.support_area_id",
            "query_status",
            expr("after.query_status AS next_status"),
            expr("after IS NOT NULL AS updates"),
        )
        .count()
        .selectExpr("*", "next_status <=> 'RESOLVED' AS resolves")
    )
    return _solve_markov_chain(transitions_df)


def _solve_markov_chain(transitions_df: DataFrame) -> DataFrame:
    """Solve for each state's resolution probability and expected number of updates.

    Both metrics use the same edge weights but different constants, so each state has two nodes.
    """
    chain_key_sql = ", ".join(_CHAIN_KEY)
    exploded_df = transitions_df.selectExpr(
        "*", "explode(array(true, false)) AS is_chance"
    ).selectExpr(
        f"({chain_key_sql}, query_status, is_chance) AS node",
        f"({chain_key_sql}, next_status AS query_status, is_chance) AS source",
        "updates AND NOT resolves AS goes_on",
        "if(is_chance, resolves, updates) AS scores",
        "count",
    )
    nodes_df = exploded_df.groupBy("node").agg(
        expr("sum(count) AS moves"),
        expr("sum(if(scores, count, 0)) / sum(count) AS constant"),
    )
    edges_df = join_lookup(
        exploded_df.where("goes_on"), nodes_df, ["node"], spread_by=["source"]
    ).selectExpr("source", "node AS target", "count / moves AS weight")
    return (
        nodes_df.join(solve_fixed_point(nodes_df, edges_df), "node")
        .groupBy(*[f"node.{name}" for name in _STATE_KEY], "moves")
        .agg(
            expr("max(value) FILTER (WHERE node.is_chance) AS resolve_probability"),
            expr("max(value) FILTER (WHERE NOT node.is_chance) AS expected_updates"),
        )
    )
