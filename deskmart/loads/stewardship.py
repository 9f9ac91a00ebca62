"""Add dimension members requested by data stewards and check name uniqueness."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from deskmart.defaults import STEWARD_TIME
from deskmart.functions import text, times
from deskmart.operators.figures import materialize_with_metrics
from deskmart.operators.joins import join_lookup, union_all
from deskmart.operators.ordered import OrderedGroups, count_before
from deskmart.operators.ranking import highest
from deskmart.schemas import (
    AGENT,
    AGENTS,
    DIMENSION_REQUESTS,
    DIMENSIONS,
    FEED_SOURCES,
    TableSpec,
)
from deskmart.sources import scratch
from deskmart.sources.table import StoredTable
from deskmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

REQUEST_OUTCOMES = TableSpec(
    "dimension_request_outcomes",
    f"{DIMENSION_REQUESTS.ddl}, outcome string, new_id bigint",
    key=("request_id",),
)

MAX_NAME_LENGTH = 255
_UNIQUE_NAME_COLUMNS = ((FEED_SOURCES, "source_name"), (AGENTS, "pseudo_code"))
_MAX_LOGGED_NAMES = 20

# Agent codes are unique across all sources; other names are unique per source.
_NAME_KEY = ("dimension", "scope", "name")
_SCOPE = f"if(dimension = '{AGENT.name}', 0, source_id) AS scope"


def steward_dimension_load(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    load_time: datetime = STEWARD_TIME,
) -> DataFrame:
    """Add the requested agents, support areas and customer types; return each request's outcome."""
    return apply_dimension_requests(
        Warehouse(spark, location).writing_to(output), load_time
    )


def repeated_unique_names(spark: SparkSession, location: str) -> DataFrame:
    """Return the source names and agent codes that violate their uniqueness constraint."""
    warehouse = Warehouse(spark, location)
    names_df = union_all(
        warehouse.read(spec).selectExpr(
            f"'{spec.name}' AS table_name", f"{column} AS name", f"{spec.key[0]} AS id"
        )
        for spec, column in _UNIQUE_NAME_COLUMNS
    )
    return (
        names_df.groupBy("table_name", "name")
        .agg(
            *map(
                expr,
                ["count(*) AS row_count", "min(id) AS first_id", "max(id) AS last_id"],
            )
        )
        .where("row_count > 1")
    )


def warn_on_duplicate_names(warehouse: Warehouse) -> None:
    """Log a warning if `repeated_unique_names` finds any duplicates."""
    duplicates_df = repeated_unique_names(warehouse.spark, warehouse.location)
    if sample := [
        f"{row.table_name}: {row['name']}"
        for row in duplicates_df.take(_MAX_LOGGED_NAMES)
    ]:
        logger.warning(
            "names are stored twice; repeated_unique_names lists all of them: %s",
            sample,
        )


def apply_dimension_requests(
    warehouse: Warehouse, effective_from: datetime
) -> DataFrame:
    """Apply all requests in request_id order, with new rows active from `effective_from`.

    Every request and its outcome is upserted into REQUEST_OUTCOMES. An 'added' outcome is never
    overwritten there, even though later runs classify the same request as a duplicate.
    """
    warn_on_duplicate_names(warehouse)
    tables = {dim.name: warehouse.existing_table(dim.table) for dim in DIMENSIONS}
    outcomes_df, metrics = materialize_with_metrics(
        _resolve_request_outcomes(_validate_requests(warehouse), tables),
        grown="collect_set(if(outcome = 'added', dimension, NULL))",
    )
    for dimension in DIMENSIONS:
        if dimension.name in metrics["grown"]:
            added_df = outcomes_df.where(
                f"outcome = 'added' AND dimension = '{dimension.name}'"
            )
            column_exprs = {
                dimension.id_column: col("new_id"),
                dimension.name_column: col("name"),
                "active_flag": lit(1),
                "start_date": times.timestamp_literal(effective_from),
                "end_date": times.timestamp_literal(datetime(2999, 12, 31)),
            }
            tables[dimension.name].commit(inserted=added_df.withColumns(column_exprs))

    outcomes_table = warehouse.table(REQUEST_OUTCOMES)
    already_added_df = outcomes_table.read().where("outcome = 'added'")
    outcomes_table.commit(
        upserted=outcomes_df.join(already_added_df, "request_id", "left_anti")
    )
    return outcomes_df.select("request_id", "dimension", "outcome", "new_id")


def _validate_requests(warehouse: Warehouse) -> DataFrame:
    """Return the requests with any row-level validation error in `fault`."""
    sources_df = warehouse.read(FEED_SOURCES).selectExpr(
        "source_id", "true AS registered"
    )
    requests_df = warehouse.read(DIMENSION_REQUESTS)
    dimension_names = tuple(dim.name for dim in DIMENSIONS)
    is_agent = f"dimension = '{AGENT.name}'"
    required_fields = f"if({is_agent}, array(name, first_name, last_name), array(name))"
    length_checked_fields = (
        f"if({is_agent}, array(name, first_name, middle_name, last_name), array(name))"
    )
    return join_lookup(
        requests_df, sources_df, ["source_id"], spread_by=["request_id"]
    ).selectExpr(
        *requests_df.columns,
        _SCOPE,
        f"""CASE
        WHEN (dimension IN {dimension_names}) IS NOT TRUE THEN 'bad_dimension'
        WHEN exists({required_fields}, text -> coalesce(text, '') = '') THEN 'missing_value'
        WHEN exists({length_checked_fields}, text -> length(text) > {MAX_NAME_LENGTH}) THEN 'too_long'
        WHEN registered IS NULL THEN 'unknown_source' END AS fault""",
    )


def _resolve_request_outcomes(
    requests_df: DataFrame, tables: dict[str, StoredTable]
) -> DataFrame:
    """Add `outcome` and `new_id`, accepting the first valid request for each unused name."""
    existing_names_df = union_all(
        tables[dim.name]
        .read()
        .where("true" if dim is AGENT else "active_flag = 1")
        .selectExpr(f"'{dim.name}' AS dimension", _SCOPE, f"{dim.name_column} AS name")
        for dim in DIMENSIONS
    )
    accepted_df = scratch.materialize(
        requests_df.where("fault IS NULL")
        .groupBy(*_NAME_KEY)
        .agg(expr("min(request_id) AS request_id"))
        .join(existing_names_df, list(_NAME_KEY), "left_anti")
    )
    max_ids = {
        dim.name: highest(tables[dim.name].read(), dim.id_column) for dim in DIMENSIONS
    }
    new_id = text.map_value("dimension", max_ids) + col("earlier") + 1
    ranked_df = (
        OrderedGroups.by(accepted_df, ["dimension"], ["request_id"])
        .add(earlier=count_before())
        .rows
    )
    return requests_df.join(
        ranked_df.select("request_id", new_id.alias("new_id")), "request_id", "left"
    ).selectExpr(
        "*", "coalesce(fault, if(new_id IS NULL, 'duplicate', 'added')) AS outcome"
    )
