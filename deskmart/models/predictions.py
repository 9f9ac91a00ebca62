"""Contact-level predictions. Each model trains on data before `cutoff` and scores the rest."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from deskmart.functions import times
from deskmart.models.effects import AdditiveModel
from deskmart.operators.joins import join_lookup
from deskmart.operators.ranking import earliest, highest
from deskmart.schemas import TICKET_KEY, VERSION_ORDER
from deskmart.sources import scratch
from deskmart.sources.warehouse import Warehouse

CUTOFF = datetime(2024, 3, 1)

# Features available at the start and at the end of a contact, most predictive first.
_START_FACTORS = (
    ("support_area_id",),
    ("interaction_type",),
    ("agent_id",),
    ("customer_type_id",),
)
_END_FACTORS = (
    ("query_status",),
    ("interaction_status", "first_contact_resolution"),
    ("customer_type_id",),
    ("agent_id",),
    ("support_area_id",),
)


def predict_first_contact_resolution(
    spark: SparkSession, location: str, *, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each new ticket's first-contact resolution probability and actual outcome."""
    feature_cols = [column for (column,) in _START_FACTORS]
    versions_df = (
        Warehouse(spark, location)
        .versions()
        .select(
            *TICKET_KEY,
            *VERSION_ORDER,
            *feature_cols,
            "interaction_date",
            "first_contact_resolution",
        )
    )
    contacts_df = scratch.materialize(
        earliest(versions_df, TICKET_KEY, VERSION_ORDER)
        .where("interaction_date IS NOT NULL AND first_contact_resolution IN (0, 1)")
        .selectExpr(
            "mart_id",
            *feature_cols,
            "interaction_date",
            "first_contact_resolution AS actual",
        )
    )
    is_training = col("interaction_date") < times.timestamp_literal(cutoff)
    model = AdditiveModel.fit(contacts_df.where(is_training), "actual", _START_FACTORS)
    return model.with_estimate(contacts_df.where(~is_training), 0, 1).selectExpr(
        "mart_id", "actual", "estimate AS probability"
    )


def predict_handle_time(
    spark: SparkSession, location: str, *, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return each contact's predicted and actual handle time in seconds.

    The baseline is the support area's median, which is robust to outliers. It is scaled by
    channel, agent and customer type effects fitted on the clipped log ratio to that median.
    """
    contacts_df = Warehouse(spark, location).interactions().where("handle_time > 0")
    is_training = col("interaction_date") < times.timestamp_literal(cutoff)
    medians_df = scratch.materialize(
        contacts_df.where(is_training)
        .rollup("support_area_id")
        .agg(
            expr("percentile_approx(handle_time, 0.5, 1000) AS median"),
            expr("grouping_id() = 1 AS overall"),
        )
    )
    global_median = highest(medians_df.where("overall"), "median", default=None)
    contacts_df = join_lookup(
        contacts_df, medians_df, ["support_area_id"], spread_by=["mart_id"]
    ).withColumn("median", coalesce("median", lit(global_median)))
    log_ratio = "least(greatest(ln(handle_time / median), -2), 2)"
    model = AdditiveModel.fit(
        contacts_df.where(is_training), log_ratio, _START_FACTORS[1:]
    )
    return model.with_deviation(contacts_df.where(~is_training)).selectExpr(
        "mart_id",
        "handle_time AS actual",
        "median * exp(deviation) AS predicted_seconds",
    )


def impute_missing_ratings(
    spark: SparkSession, location: str, *, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Estimate ratings for unrated contacts and, for validation, for held-out rated contacts."""
    contacts_df = (
        Warehouse(spark, location)
        .interactions()
        .selectExpr(
            "*", "if(customer_rating BETWEEN 1 AND 5, customer_rating, NULL) AS actual"
        )
        .withColumn(
            "is_past", col("interaction_date") < times.timestamp_literal(cutoff)
        )
    )
    is_training = "(actual IS NOT NULL AND is_past)"
    model = AdditiveModel.fit(contacts_df.where(is_training), "actual", _END_FACTORS)
    return model.with_estimate(
        contacts_df.where(f"{is_training} IS NOT TRUE"), 1, 5
    ).selectExpr("mart_id", "actual", "estimate AS estimated_rating")
