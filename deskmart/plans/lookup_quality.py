"""Reports for data stewards on feed values that fail dimension lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deskmart.defaults import FEEDS
from deskmart.feeds import Feed
from deskmart.operators.joins import join_lookup, union_all
from deskmart.operators.ranking import get_latest_per_key
from deskmart.operators.spelling import match_within_one_edit
from deskmart.schemas import DIMENSIONS
from deskmart.sources import scratch
from deskmart.sources.registry import get_active_sources
from deskmart.sources.warehouse import Warehouse

_SCOPE_KEY = ("source_id", "dimension")
_SENT_NAME_KEY = (*_SCOPE_KEY, "sent_value")


def unmatched_lookup_values(
    spark: SparkSession, location: str, *, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Return feed values that match no active dimension row, with their frequency and cause.

    The cause is 'inactive' if the value is deactivated for the source, 'other_source' if it exists
    only for another source, and 'unknown' otherwise.
    """
    warehouse = Warehouse(spark, location)
    entries = _read_dimension_entries(warehouse).withColumnRenamed("name", "sent_value")
    source_values = entries.selectExpr(*_SENT_NAME_KEY, "'inactive' AS here").distinct()
    all_values = entries.selectExpr(
        "dimension", "sent_value", "'other_source' AS there"
    ).distinct()
    return (
        _find_unmatched_references(warehouse, feeds)
        .distinct()
        .groupBy(*_SENT_NAME_KEY)
        .agg(
            expr("count(*) AS records"),
            expr("count(DISTINCT ticket_number) AS tickets"),
        )
        .join(source_values, list(_SENT_NAME_KEY), "left")
        .join(all_values, ["dimension", "sent_value"], "left")
        .selectExpr(
            *_SENT_NAME_KEY,
            "records",
            "tickets",
            "coalesce(here, there, 'unknown') AS cause",
        )
    )


def lookup_typo_suggestions(
    spark: SparkSession, location: str, *, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Suggest the closest active dimension row for each unmatched value.

    Values are trimmed and uppercased, then matched within an edit distance of one. `candidates`
    counts the rows at the minimum distance; ties are broken by highest id.
    """
    warehouse = Warehouse(spark, location)
    unmatched = (
        _find_unmatched_references(warehouse, feeds).select(*_SENT_NAME_KEY).distinct()
    )
    normalized = scratch.materialize(
        unmatched.selectExpr("*", "upper(trim(sent_value)) AS word")
    )
    active_entries = _read_dimension_entries(warehouse).where("active_flag = 1")
    lookup = get_latest_per_key(
        active_entries.selectExpr(
            *_SCOPE_KEY, "upper(trim(name)) AS known_word", "id", "name"
        ),
        [*_SCOPE_KEY, "known_word"],
        ["id"],
        expr("count(*) AS entries"),
    )
    suggestions = (
        match_within_one_edit(
            normalized.select(*_SCOPE_KEY, "word").distinct(), lookup, _SCOPE_KEY
        )
        .join(lookup, [*_SCOPE_KEY, "known_word"])
        .groupBy(*_SCOPE_KEY, "word")
        .agg(
            expr("max_by(struct(id, name, distance), struct(-distance, id)) AS best"),
            expr(
                "coalesce(sum(entries) FILTER (WHERE distance = 0), sum(entries)) AS nearest"
            ),
        )
    )
    return normalized.join(suggestions, [*_SCOPE_KEY, "word"], "left").selectExpr(
        *_SENT_NAME_KEY,
        "best.id AS suggested_id",
        "best.name AS suggested_value",
        "best.distance AS distance",
        "coalesce(nearest, 0) AS candidates",
    )


def _read_dimension_entries(warehouse: Warehouse) -> DataFrame:
    return union_all(
        warehouse.read(dimension.table).selectExpr(
            "source_id",
            f"'{dimension.name}' AS dimension",
            f"{dimension.name_column} AS name",
            f"{dimension.id_column} AS id",
            "active_flag",
        )
        for dimension in DIMENSIONS
    )


def _find_unmatched_references(
    warehouse: Warehouse, feeds: Sequence[Feed]
) -> DataFrame:
    """Return one row per record and dimension whose value has no active match for its source."""
    dimension_names = [dimension.name for dimension in DIMENSIONS]
    sources = get_active_sources(warehouse, *[feed.source_name for feed in feeds])
    records = union_all(
        source.admitted(feed.records(warehouse.read(feed.table))).select(
            source.id_column.alias("source_id"),
            feed.place().alias("place"),
            "ticket_number",
            *dimension_names,
        )
        for feed, source in zip(feeds, sources)
    )
    references = records.unpivot(
        ["source_id", "place", "ticket_number"],
        dimension_names,
        "dimension",
        "sent_value",
    ).where("sent_value IS NOT NULL")
    active_entries = _read_dimension_entries(warehouse).where("active_flag = 1")
    lookup = active_entries.selectExpr(*_SCOPE_KEY, "name AS sent_value")
    return join_lookup(
        references, lookup, _SENT_NAME_KEY, spread_by=["place"], how="left_anti"
    )
