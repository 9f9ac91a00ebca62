"""SCD Type 2 history: each change to a ticket expires its active version and inserts a new one."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct

from deskmart.functions import times
from deskmart.operators.joins import join_lookup
from deskmart.operators.ordered import OrderedGroups, previous_row
from deskmart.operators.ranking import get_latest_per_key
from deskmart.schemas import TICKET_KEY, VERSION_ORDER


def classify_changes(incoming_df: DataFrame, active_df: DataFrame) -> DataFrame:
    """Compare one incoming row per ticket with that ticket's latest active version.

    Adds historic_mart_id, historic_hash_key and router_group.
    """
    return incoming_df.join(
        get_latest_hashes(active_df), list(TICKET_KEY), "left"
    ).selectExpr("*", router_group("historic_hash_key"))


def router_group(previous_hash: str) -> str:
    """Build SQL that classifies a row as INSERT, DUPLICATE or UPDATE against `previous_hash`."""
    return f"""CASE WHEN {previous_hash} IS NULL THEN 'INSERT'
        WHEN {previous_hash} = source_hash_key THEN 'DUPLICATE'
        ELSE 'UPDATE' END AS router_group"""


def get_latest_hashes(active_df: DataFrame) -> DataFrame:
    """Return the id and content hash of each ticket's most recently stored active version."""
    hashes_df = active_df.selectExpr(
        *TICKET_KEY,
        "mart_id AS historic_mart_id",
        "source_hash_key AS historic_hash_key",
    )
    return get_latest_per_key(hashes_df, TICKET_KEY, ["historic_mart_id"])


def expire_versions(versions_df: DataFrame, expirations_df: DataFrame) -> DataFrame:
    """Return all versions, expiring the active ones of tickets in `expirations_df` at `ends_at`."""
    should_expire = "active_flag = 1 AND ends_at IS NOT NULL"
    return join_lookup(
        versions_df, expirations_df, TICKET_KEY, spread_by=["mart_id"]
    ).selectExpr(
        "* EXCEPT (active_flag, end_date, ends_at)",
        f"if({should_expire}, 0, active_flag) AS active_flag",
        f"if({should_expire}, ends_at, end_date) AS end_date",
    )


def is_effective_at(as_of: datetime) -> Column:
    """Check whether `as_of` falls within a version's [start_date, end_date) interval."""
    timestamp = times.timestamp_literal(as_of)
    return (col("start_date") <= timestamp) & (timestamp < col("end_date"))


def order_ticket_versions(versions_df: DataFrame, *columns: str) -> OrderedGroups:
    """Group and order versions by ticket, selecting `columns` plus the key and sort columns."""
    required_columns = dict.fromkeys([*TICKET_KEY, *VERSION_ORDER, *columns])
    return OrderedGroups.by(
        versions_df.select(*required_columns), TICKET_KEY, VERSION_ORDER
    )


def with_previous_version(versions_df: DataFrame, *columns: str) -> OrderedGroups:
    """Add `before`, a struct of the previous version's `columns`, to `order_ticket_versions`."""
    return order_ticket_versions(versions_df, *columns).add(
        before=previous_row(*columns)
    )


def first_version(*columns: str) -> Column:
    """Build the aggregate `first`, a struct of `columns` from a ticket's earliest version."""
    return min_by(struct(*columns), struct(*VERSION_ORDER)).alias("first")


def last_version(*columns: str) -> Column:
    """Build the aggregate `last`, a struct of `columns` from a ticket's latest version."""
    return max_by(struct(*columns), struct(*VERSION_ORDER)).alias("last")
