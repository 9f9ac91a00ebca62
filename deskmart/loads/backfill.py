"""Backfill missing dimension ids in stored mart versions for late-arriving dimensions.

Regular loads skip these tickets: their records are unchanged, so they count as duplicates. The
mart does not store the original dimension names, so they are recovered from the feed by hash key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from deskmart.defaults import FEEDS, LOAD_TIME, STEWARD_TIME
from deskmart.feeds import Feed, XmlFeed
from deskmart.loads.mart_load import MartLoad
from deskmart.loads.stewardship import apply_dimension_requests
from deskmart.operators.conform import IS_COMPLETE, with_identity, with_dimension_ids
from deskmart.operators.joins import BloomFilter, join_lookup, union_all
from deskmart.operators.ranking import highest
from deskmart.schemas import DIMENSIONS, MART, STREAM_ARCHIVE, TICKET_KEY
from deskmart.sources import scratch
from deskmart.sources.registry import Source, get_active_sources
from deskmart.sources.warehouse import Warehouse

_DIMENSION_ID_COLUMNS = [dimension.id_column for dimension in DIMENSIONS]
_DIMENSION_NAMES = [dimension.name for dimension in DIMENSIONS]
_CONTENT_KEY = (*TICKET_KEY, "source_hash_key")


def late_dimension_backfill(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    load_time: datetime = LOAD_TIME,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Load all feeds, apply the data stewards' dimension requests, and backfill missing ids.

    Returns the backfilled versions; `old_mart_id` is null for those loaded by this run.
    """
    warehouse = Warehouse(spark, location).writing_to(output)
    previous_max_id = highest(warehouse.versions(), "mart_id")
    for feed in feeds:
        MartLoad(warehouse, feed, load_time, highest_id=previous_max_id).run()
    apply_dimension_requests(warehouse, max(load_time, STEWARD_TIME))
    return fill_missing_ids(warehouse, feeds).selectExpr(
        *TICKET_KEY,
        f"if(mart_id <= {previous_max_id}, mart_id, NULL) AS old_mart_id",
        "source_hash_key",
        *_DIMENSION_ID_COLUMNS,
        "filled_ids",
        "is_valid_data",
        "active_flag",
    )


def mart_id_backfill(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Backfill dimension ids without a load; return filled and still-missing counts per source."""
    warehouse = Warehouse(spark, location).writing_to(output)
    backfilled = fill_missing_ids(warehouse, feeds)
    null_count_sql = " + ".join(
        f"int({name} IS NULL)" for name in _DIMENSION_ID_COLUMNS
    )
    missing_counts = warehouse.versions().selectExpr(
        "source_id", "0 AS filled_ids", f"{null_count_sql} AS lacking"
    )
    return (
        backfilled.selectExpr("source_id", "filled_ids", "0 AS lacking")
        .union(missing_counts)
        .groupBy("source_id")
        .agg(expr("sum(filled_ids) AS filled_ids"), expr("sum(lacking) AS missing_ids"))
    )


def fill_missing_ids(warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Backfill ids and validity flags atomically; return the updated versions with `filled_ids`."""
    mart = warehouse.existing_table(MART)
    sources = get_active_sources(warehouse, *(feed.source_name for feed in feeds))
    incomplete = mart.read().where(
        " OR ".join(f"{name} IS NULL" for name in _DIMENSION_ID_COLUMNS)
    )
    filled_count_sql = " + ".join(
        f"int({name} IS NULL AND new_{name} IS NOT NULL)"
        for name in _DIMENSION_ID_COLUMNS
    )
    with scratch.temporary(warehouse.spark) as retain:
        # Materialize once: the Bloom filter, both joins and hot key detection all read these rows.
        incomplete = scratch.materialize(incomplete)
        bloom_filter = BloomFilter(incomplete.select(*_CONTENT_KEY), like=incomplete)
        resolved = scratch.materialize(
            union_all(
                _resolve_candidate_records(warehouse, *pair, bloom_filter)
                for pair in zip(feeds, sources)
            )
            .groupBy(*_CONTENT_KEY)
            .agg(*(F.max(name).alias(f"new_{name}") for name in _DIMENSION_ID_COLUMNS))
            .join(
                incomplete.select(*_CONTENT_KEY).distinct(),
                list(_CONTENT_KEY),
                "left_semi",
            )
        )
        backfilled = retain(
            join_lookup(
                incomplete, resolved, _CONTENT_KEY, spread_by=["mart_id"], how="inner"
            )
            .withColumn("filled_ids", expr(filled_count_sql))
            .where("filled_ids > 0")
            .withColumns(
                {name: coalesce(name, f"new_{name}") for name in _DIMENSION_ID_COLUMNS}
            )
            .withColumn("is_valid_data", expr(f"int({IS_COMPLETE})"))
            .select(*MART.columns, "filled_ids")
        )
    if not backfilled.isEmpty():
        mart.commit(upserted=backfilled)
    return backfilled


def _resolve_candidate_records(
    warehouse: Warehouse, feed: Feed, source: Source, bloom_filter: BloomFilter
) -> DataFrame:
    """Look up current dimension ids for Bloom filter matches in the source's full history."""
    if isinstance(feed, XmlFeed):
        archive = warehouse.read(STREAM_ARCHIVE)
        raw = archive.selectExpr(
            "archive_id AS msg_offset", "streaming_data AS payload"
        )
    else:
        raw = warehouse.read(feed.table)
    records = with_identity(source.admitted(feed.records(raw)), feed, source)
    candidates = bloom_filter.candidates(
        records.select(*_CONTENT_KEY, *_DIMENSION_NAMES, *feed.table.key)
    )
    return with_dimension_ids(candidates, feed, source, warehouse, costly=True).select(
        *_CONTENT_KEY, *_DIMENSION_ID_COLUMNS
    )
