"""Streaming help desk metrics: hourly KPIs, drop-rate alerts and agent sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, floor, window

from deskmart.defaults import XML_FEED
from deskmart.feeds import XmlFeed, xml_feed
from deskmart.functions import kpis, text, times
from deskmart.operators.conform import with_dimension_ids
from deskmart.operators.joins import join_lookup
from deskmart.operators.sessions import with_sessions
from deskmart.operators.sizing import held
from deskmart.schemas import SUPPORT_AREA, TableSpec, block_partitioning
from deskmart.sources.registry import get_active_source
from deskmart.sources.warehouse import Warehouse
from deskmart.streaming.deliveries import DIGEST, deduplicate_payloads
from deskmart.streaming.jobs import AggregateJob, MessageBatch, TopicJob

_HOURLY_SUMS = ("interactions", *kpis.partial_aggregate_names(*kpis.CORE))
HOURLY_KPIS = TableSpec(
    "hourly_kpis",
    f"hour_start timestamp_ntz, support_area_id bigint, {' bigint, '.join(_HOURLY_SUMS)} bigint",
    key=("hour_start", "support_area_id"),
    merge={name: f"sum({name})" for name in _HOURLY_SUMS},
)
COUNTED_PAYLOADS = TableSpec(
    "hourly_kpi_payloads",
    "serial bigint, digest binary",
    key=("serial", "digest"),
    parted_by=block_partitioning("serial"),
)
DROP_WINDOWS = TableSpec(
    "drop_windows",
    "window_start timestamp_ntz, support_area string, messages bigint, dropped bigint",
    key=("window_start", "support_area"),
)
AGENT_SESSIONS = TableSpec(
    "agent_sessions",
    "agent_code string, first_contact timestamp_ntz, last_contact timestamp_ntz, messages bigint",
    key=("agent_code", "first_contact"),
    parted_by=block_partitioning(
        "first_contact", "unix_date(date(first_contact))", width=32
    ),
)

# Alert when a window reaches the minimum message count and at least 1 in N messages is a drop.
ALERT_MIN_MESSAGES = 5
ALERT_ONE_DROP_IN = 5

SESSION_GAP_SECONDS = 1800


class HourlyKpiStream(TopicJob):
    """Aggregates deduplicated payloads into KPIs by contact hour, with no limit on lateness."""

    name = "hourly_kpis"
    result_table = HOURLY_KPIS
    columns = (
        DIGEST,
        "support_area",
        "contact_date",
        "duration",
        "after_work",
        "first_contact",
        "rating",
    )
    survives_rereading = True
    compares_offsets = False

    def __init__(self, warehouse: Warehouse, source_name: str = XML_FEED.source_name):
        super().__init__(warehouse)
        self.feed = XmlFeed(source_name)

    def apply(self, batch: MessageBatch) -> None:
        source = get_active_source(self.warehouse, self.feed.source_name)
        if not source.active:
            return
        dedup_table = self.warehouse.table(COUNTED_PAYLOADS)
        with held(deduplicate_payloads(batch.records, dedup_table)) as new_records:
            hourly_totals = (
                with_dimension_ids(
                    new_records, self.feed, source, self.warehouse, [SUPPORT_AREA]
                )
                .withColumns(
                    {
                        "begun": self.feed.read_date("contact_date"),
                        **self.feed.measures(),
                    }
                )
                .where("begun IS NOT NULL")
                .groupBy(
                    times.hour_start("begun").alias("hour_start"), "support_area_id"
                )
                .agg(expr("count(*) AS interactions"), *kpis.parts(*kpis.CORE))
            )
            self.commit_once(
                self.warehouse.table(HOURLY_KPIS), batch, upserted=hourly_totals
            )
            self.commit_once(dedup_table, batch, inserted=new_records)

    def result(self) -> DataFrame:
        means = kpis.merge_partial_aggregates(*kpis.CORE, total="{}")
        return super().result().select(*HOURLY_KPIS.key, "interactions", *means)


class DropRateStream(AggregateJob):
    """Counts messages and drops per support area in 24-hour windows that slide every 6 hours."""

    name = "drop_windows"
    result_table = DROP_WINDOWS
    compares_offsets = False

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            XML_FEED.records(stream)
            .where("support_area IS NOT NULL AND contact_status IS NOT NULL")
            .groupBy(window("received_at", "24 hours", "6 hours"), "support_area")
            .agg(
                expr("count(*) AS messages"),
                expr("count_if(contact_status = 'CUSTOMER DROPPED') AS dropped"),
            )
            .selectExpr(
                "window.start AS window_start", "support_area", "messages", "dropped"
            )
        )

    def result(self) -> DataFrame:
        """Return the windows that meet the alert thresholds. Later messages can clear an alert."""
        is_alert = f"messages >= {ALERT_MIN_MESSAGES} AND dropped * {ALERT_ONE_DROP_IN} >= messages"
        return (
            super()
            .result()
            .where(is_alert)
            .selectExpr("*", "dropped / messages AS drop_rate")
        )


class AgentSessionStream(TopicJob):
    """Merges each batch's contacts into nearby stored sessions; a late contact may bridge two."""

    name = "agent_sessions"
    result_table = AGENT_SESSIONS
    columns = ("agent AS agent_code", "contact_date")
    compares_offsets = False

    def apply(self, batch: MessageBatch) -> None:
        sessions = self.warehouse.table(AGENT_SESSIONS)
        contacts = batch.records.select(
            "agent_code",
            text.timestamp("contact_date", xml_feed.DATE_PATTERN).alias("begun"),
        ).where("agent_code IS NOT NULL AND begun IS NOT NULL")
        intervals = _preaggregate_contacts(contacts).selectExpr("*", "false AS stored")
        if sessions.exists:
            nearby = _find_nearby_sessions(
                sessions.matching(contacts.select("agent_code")), contacts
            )
            intervals = intervals.unionByName(nearby.selectExpr("*", "true AS stored"))

        with held(intervals) as intervals:
            sessionized = with_sessions(
                intervals,
                ["agent_code"],
                start="first_contact",
                end="last_contact",
                tie="stored",
                gap_seconds=SESSION_GAP_SECONDS,
            )
            merged = sessionized.groupBy(
                "agent_code", expr("session_start AS first_contact")
            ).agg(
                expr("max(last_contact) AS last_contact"),
                expr("sum(messages) AS messages"),
            )
            superseded = sessionized.where("stored AND first_contact != session_start")
            self.commit_once(
                sessions,
                batch,
                upserted=merged,
                deleted=superseded if sessions.exists else None,
            )


def _preaggregate_contacts(contacts: DataFrame) -> DataFrame:
    """Aggregate by agent and gap-sized time bucket, as such contacts always share a session."""
    time_bucket = floor(times.to_micros("begun") / (SESSION_GAP_SECONDS * times.SECOND))
    return (
        contacts.groupBy("agent_code", time_bucket)
        .agg(
            expr("min(begun) AS first_contact"),
            expr("max(begun) AS last_contact"),
            expr("count(*) AS messages"),
        )
        .select(*AGENT_SESSIONS.columns)
    )


def _find_nearby_sessions(sessions: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return the sessions within the session gap of their agent's time range in `contacts`."""
    gap = f"INTERVAL {SESSION_GAP_SECONDS} SECONDS"
    time_ranges = contacts.groupBy("agent_code").agg(
        expr(f"min(begun) - {gap} AS opens"), expr(f"max(begun) + {gap} AS closes")
    )
    return (
        join_lookup(
            sessions,
            time_ranges,
            ["agent_code"],
            spread_by=["first_contact"],
            how="inner",
        )
        .where("last_contact >= opens AND first_contact <= closes")
        .select(*AGENT_SESSIONS.columns)
    )


def stream_hourly_kpis(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    source_name: str = XML_FEED.source_name,
) -> DataFrame:
    """Compute support KPIs by contact hour and support area, counting duplicate payloads once."""
    return HourlyKpiStream(
        Warehouse(spark, location).writing_to(output), source_name
    ).catch_up()


def stream_drop_rate_alerts(
    spark: SparkSession, location: str, *, output: str | None = None
) -> DataFrame:
    """Return the 24-hour sliding windows in which a support area's drop rate triggers an alert."""
    return DropRateStream(Warehouse(spark, location).writing_to(output)).catch_up()


def stream_agent_sessions(
    spark: SparkSession, location: str, *, output: str | None = None
) -> DataFrame:
    """Sessionize agent activity on the topic. A gap of more than 30 minutes ends a session."""
    return AgentSessionStream(Warehouse(spark, location).writing_to(output)).catch_up()
