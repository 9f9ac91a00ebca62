"""Approximate dashboard aggregates with known error bounds, avoiding the cost of a full shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    desc,
    expr,
    hll_sketch_agg,
    percentile_approx,
    xxhash64,
)

from deskmart.defaults import CSV_FEED
from deskmart.feeds import CsvFeed
from deskmart.functions import times
from deskmart.operators.ranking import get_top_n_per_key
from deskmart.schemas import TICKET_LINES
from deskmart.sources.warehouse import Warehouse

# The relative rank error of a percentile is at most about 1 / accuracy.
_PERCENTILE_ACCURACY = 5000

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14


def approx_handle_time_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate handle time percentiles per source and month using mergeable quantile sketches."""
    return (
        Warehouse(spark, location)
        .interactions()
        .where("interaction_date IS NOT NULL AND handle_time > 0")
        .groupBy("source_id", times.month_start("interaction_date").alias("month"))
        .agg(
            expr("count(*) AS interactions"),
            percentile_approx(
                "handle_time", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY
            ).alias("found"),
        )
        .selectExpr(
            "* EXCEPT (found)", "found[0] AS p50", "found[1] AS p90", "found[2] AS p99"
        )
    )


def approx_distinct_tickets(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the distinct tickets and agents loaded per source over a rolling 28-day window.

    Versions are pre-aggregated into daily HLL sketches, so only sketches are replicated per window.
    """
    daily_sketches = (
        Warehouse(spark, location)
        .versions()
        .withColumn("ticket", xxhash64("source_system_identifier"))
        .groupBy("source_id", expr("date(start_date) AS day"))
        .agg(
            expr("count(*) AS versions"),
            hll_sketch_agg("ticket", _HLL_PRECISION).alias("tickets"),
            hll_sketch_agg("agent_id", _HLL_PRECISION).alias("agents"),
        )
    )
    return (
        daily_sketches.selectExpr("*", "explode(sequence(0, 27)) AS days_ago")
        .groupBy("source_id", expr("date_add(day, days_ago) AS load_day"))
        .agg(
            expr("sum(versions) AS versions_28d"),
            expr("hll_sketch_estimate(hll_union_agg(tickets)) AS tickets_28d"),
            expr("hll_sketch_estimate(hll_union_agg(agents)) AS agents_28d"),
            expr("min(days_ago) = 0 AS has_versions"),
        )
        .where("has_versions")
        .drop("has_versions")
    )


def approx_frequent_keys(
    spark: SparkSession,
    location: str,
    *,
    share: float = 0.01,
    source_name: str = CSV_FEED.source_name,
) -> DataFrame:
    """Find heavy-hitter tickets and agent codes in the CSV feed, e.g. probes, retry loops and bots.

    Every value with at least `share` of the records is returned, and none below 4/5 of `share`.
    Each batch emits only values that make up at least `share / 5` of its rows, so counts are
    underestimated by at most `share / 5` of all records and the long tail is never shuffled.
    """
    error_bound = share / 5

    def count_frequent_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield frequent value counts per batch. Rows with a null key_value hold the batch size."""
        for batch in batches:
            for column in batch.schema.names:
                counts = pc.value_counts(batch[column].drop_null())
                frequent = counts.filter(
                    pc.greater_equal(counts.field("counts"), error_bound * len(batch))
                )
                values = [None, *frequent.field("values").to_pylist()]
                yield pa.record_batch(
                    {
                        "kind": [column] * len(values),
                        "key_value": pa.array(values, pa.string()),
                        "records": [len(batch), *frequent.field("counts").to_pylist()],
                    }
                )

    estimates = (
        CsvFeed(source_name)
        .records(Warehouse(spark, location).read(TICKET_LINES))
        .selectExpr("string(ticket_number) AS ticket", "agent")
        .mapInArrow(
            count_frequent_values, "kind string, key_value string, records bigint"
        )
        .groupBy("kind", "key_value")
        .agg(expr("sum(records) AS estimated_records"))
    )
    return _filter_heavy_hitters(estimates, share - error_bound)


def _filter_heavy_hitters(estimates: DataFrame, min_share: float) -> DataFrame:
    """Keep values whose estimated count is at least `min_share` of the total.

    Only the top rows are needed: at most 1 / min_share values qualify, and the total ranks first.
    """
    top_counts = get_top_n_per_key(
        estimates, ["kind"], [desc("estimated_records")], int(1 / min_share) + 2
    )
    return (
        top_counts.selectExpr(
            "*", "max(estimated_records) OVER (PARTITION BY kind) AS total"
        )
        .where(f"key_value IS NOT NULL AND estimated_records >= total * {min_share}D")
        .drop("place", "total")
    )
