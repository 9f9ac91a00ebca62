"""Conform feed records to the mart's schema, units and dimension ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_join, concat_ws, expr, lit, md5

from deskmart.feeds import Feed
from deskmart.operators.joins import join_lookup, union_all
from deskmart.operators.projection import with_expensive_columns
from deskmart.operators.sizing import fits_broadcast, materialize_if_large
from deskmart.schemas import BUSINESS_COLUMNS, DIMENSIONS, Dimension
from deskmart.sources.registry import Source
from deskmart.sources.warehouse import Warehouse

IS_COMPLETE = " AND ".join(f"{column} IS NOT NULL" for column in BUSINESS_COLUMNS)


def conform(
    df: DataFrame,
    feed: Feed,
    source: Source,
    warehouse: Warehouse,
    *,
    costly: bool = False,
) -> DataFrame:
    """Add all conformed columns. Invalid records are flagged and kept."""
    conformed_df = with_dimension_ids(
        source.admitted(df), feed, source, warehouse, costly=costly
    )
    conformed_df = with_expensive_columns(conformed_df, **business_values(feed))
    return with_identity(conformed_df, feed, source).selectExpr(
        "*", f"int({IS_COMPLETE}) AS is_valid_data"
    )


def with_identity(df: DataFrame, feed: Feed, source: Source) -> DataFrame:
    """Add the ticket key columns and the record's content hash."""
    string_values = array(
        *[value.cast("string") for value in feed.cleaned_fields().values()]
    )
    identifier = concat_ws(" - ", lit(feed.source_name), "ticket_number")
    return df.withColumns(
        {
            "source_id": source.id_column,
            "source_system_identifier": identifier,
            "source_hash_key": md5(
                array_join(string_values, "||", null_replacement="NULL")
            ),
        }
    )


def business_values(feed: Feed) -> dict[str, Column]:
    """Return expressions for the business columns that need no dimension lookup."""
    return {
        "interaction_date": feed.read_date("contact_date"),
        "interaction_status": feed.interaction_status(),
        "interaction_type": expr("channel"),
        "query_status": expr("ticket_status"),
        "solution_type": expr("solution"),
        **feed.measures(),
    }


def with_dimension_ids(
    df: DataFrame,
    feed: Feed,
    source: Source,
    warehouse: Warehouse,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    *,
    costly: bool = False,
) -> DataFrame:
    """Look up each dimension's id by name, leaving it null if there is no match.

    The lookups share one broadcast if all of the source's names fit. A non-broadcast lookup rescans
    `df` for hot keys, so in that case a large input marked `costly` is materialized first.
    """

    def read_active_names(dimension: Dimension) -> DataFrame:
        active_df = source.own(warehouse.read(dimension.table)).where("active_flag = 1")
        join_key_sql = f"'{dimension.name} ' || {dimension.name_column} AS _name"
        return active_df.selectExpr(join_key_sql, f"{dimension.id_column} AS _id")

    def get_max_id_per_name(names_df: DataFrame) -> DataFrame:
        return names_df.groupBy("_name").agg(expr("max(_id) AS _id"))

    name_dfs = list(map(read_active_names, dimensions))
    all_names_df = union_all(name_dfs)
    shared_lookup_df = (
        get_max_id_per_name(all_names_df.coalesce(1))
        if fits_broadcast(all_names_df)
        else None
    )
    lookup_dfs = [
        shared_lookup_df or get_max_id_per_name(names_df) for names_df in name_dfs
    ]
    if costly and not all(map(fits_broadcast, lookup_dfs)):
        df = materialize_if_large(df)
    for dimension, lookup_df in zip(dimensions, lookup_dfs):
        keyed_df = df.selectExpr(
            "*", f"'{dimension.name} ' || {dimension.name} AS _name"
        )
        joined_df = join_lookup(
            keyed_df, lookup_df, ["_name"], spread_by=feed.table.key
        )
        df = joined_df.selectExpr(
            "* EXCEPT (_name, _id)", f"_id AS {dimension.id_column}"
        )
    return df


def get_active_name_lookup(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Return each source's active dimension names, deduplicated by keeping the highest id."""
    return (
        warehouse.read(dimension.table)
        .where("active_flag = 1")
        .groupBy("source_id", expr(f"{dimension.name_column} AS {dimension.name}"))
        .agg(expr(f"max({dimension.id_column}) AS {dimension.id_column}"))
    )


def with_dimension_names(
    df: DataFrame,
    warehouse: Warehouse,
    *dimensions: Dimension,
    spread_by: Sequence[str] = ("mart_id",),
) -> DataFrame:
    """Look up each dimension's name by id, including inactive rows. Unknown ids give null."""
    for dimension in dimensions:
        names_df = warehouse.read(dimension.table).select(
            dimension.id_column, dimension.name_column
        )
        df = join_lookup(df, names_df, [dimension.id_column], spread_by=spread_by)
    return df
