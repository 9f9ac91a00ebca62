"""Warehouse exports: the dashboard extract, and the mart in the source feed formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, struct, to_csv

from deskmart.feeds import FIELDS, csv_feed, xml_feed
from deskmart.functions import text, times
from deskmart.operators.conform import with_dimension_names
from deskmart.operators.joins import join_lookup
from deskmart.operators.projection import with_expensive_columns
from deskmart.operators.ranking import highest
from deskmart.operators.sizing import materialize_if_large, ensure_parallelism
from deskmart.schemas import (
    AGENTS,
    CUSTOMER_TYPE,
    DIMENSIONS,
    FEED_SOURCES,
    STREAM_MESSAGES,
    SUPPORT_AREA,
    TableSpec,
)
from deskmart.sources import scratch
from deskmart.sources.plain import put_plain_table
from deskmart.sources.warehouse import Warehouse

DASHBOARD_EXTRACT = TableSpec(
    "dashboard_extract",
    """mart_id bigint, source_name string, source_system_identifier string, agent_code string,
    agent_name string, support_area_name string, customer_type_name string,
    interaction_date timestamp_ntz, month date, interaction_type string, interaction_status string,
    query_status string, solution_type string, total_time bigint, first_contact_resolution int,
    customer_rating int""",
    key=("mart_id",),
)

WATERMARK_FILE = "high_water_mark.json"

_CSV_DIALECT = {
    "sep": "|",
    "escape": '"',
    "quoteAll": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def dashboard_extract(
    spark: SparkSession, location: str, *, output: str | None = None
) -> DataFrame:
    """Publish the denormalized dashboard table: valid interactions with their dimension names.

    It is always written as plain Parquet to the warehouse's dashboard_extract.parquet folder.
    """
    warehouse = Warehouse(spark, location).writing_to(output)
    sources = warehouse.read(FEED_SOURCES).select("source_id", "source_name")
    agents = warehouse.read(AGENTS).selectExpr(
        "agent_id",
        "pseudo_code AS agent_code",
        "concat_ws(' ', first_name, middle_name, last_name) AS agent_name",
    )
    interactions = warehouse.interactions().where("is_valid_data = 1")
    interactions = join_lookup(
        interactions, sources, ["source_id"], spread_by=["mart_id"]
    )
    interactions = join_lookup(
        interactions, agents, ["agent_id"], spread_by=["mart_id"]
    )
    extract = with_dimension_names(
        interactions, warehouse, SUPPORT_AREA, CUSTOMER_TYPE
    ).withColumns(
        {
            "month": times.month_start("interaction_date"),
            "total_time": expr("bigint(handle_time) + work_time"),
        }
    )
    typed_extract = extract.selectExpr(*DASHBOARD_EXTRACT.casts)
    return put_plain_table(
        warehouse.folder, f"{DASHBOARD_EXTRACT.name}.parquet", typed_extract
    )


def export_csv_feed(
    spark: SparkSession, location: str, *, folder: str | None = None
) -> DataFrame:
    """Export the interactions as CSV ticket files to a new `folder` and return their lines.

    The output is partitioned by source, and every file has a header row.
    """
    warehouse = Warehouse(spark, location)
    fields = _build_export_fields(
        contact_date=text.format_timestamp("interaction_date", csv_feed.DATE_PATTERN),
        rating=text.map_value("customer_rating", _invert_mapping(csv_feed.RATINGS)),
    )
    csv_columns = [
        fields[field].alias(name) for field, name in zip(FIELDS, csv_feed.HEADER)
    ]
    interactions = with_dimension_names(
        warehouse.interactions(), warehouse, *DIMENSIONS
    )
    tickets = materialize_if_large(
        interactions.select("mart_id", "source_id", *csv_columns)
    )
    writer = (
        tickets.drop("mart_id").write.partitionBy("source_id").options(**_CSV_DIALECT)
    )
    writer.csv(folder or scratch.new_scratch_path(spark), header=True, encoding="UTF-8")
    line = to_csv(struct(*csv_feed.HEADER), _CSV_DIALECT)
    return tickets.select("mart_id", "source_id", line.alias("line"))


def export_xml_feed(
    spark: SparkSession, location: str, *, folder: str | None = None
) -> DataFrame:
    """Export the interactions as XML messages to a new `folder` and return the messages.

    The output uses the topic's layout, so any streaming job can replay it. The high-water mark
    file is written last, so it also serves as the export's completion marker.
    """
    warehouse = Warehouse(spark, location)
    target = Warehouse(spark, folder or scratch.new_scratch_path(spark))
    interactions = ensure_parallelism(warehouse.interactions(), ["mart_id"])
    messages = _to_xml_messages(
        with_dimension_names(interactions, warehouse, *DIMENSIONS)
    )
    messages.write.parquet(target.folder.path(f"{STREAM_MESSAGES.name}.parquet"))
    exported = target.read(STREAM_MESSAGES)
    target.folder.create_json(
        WATERMARK_FILE, {"max_serial_number": highest(exported, "msg_offset")}
    )
    return exported.selectExpr("msg_offset AS mart_id", "payload")


def _to_xml_messages(interactions: DataFrame) -> DataFrame:
    status_labels = _invert_mapping(xml_feed.STATUSES)
    first_contact_labels = _invert_mapping(xml_feed.FIRST_CONTACT)
    fields = _build_export_fields(
        contact_date=text.format_timestamp("interaction_date", xml_feed.DATE_PATTERN),
        contact_status=text.map_value(
            "interaction_status", status_labels, "interaction_status"
        ),
        duration=text.format_duration("handle_time"),
        after_work=text.format_duration("work_time"),
        first_contact=text.map_value("first_contact_resolution", first_contact_labels),
    )
    sent_at = text.format_timestamp("start_date", xml_feed.STAMP_PATTERN)
    tag_values = {
        tag: value.cast("string")
        for tag, value in zip(
            xml_feed.TAGS, [expr("mart_id"), *fields.values(), sent_at]
        )
    }
    payload = expr(
        f"concat('<RECORD>', {', '.join(map(_xml_element_sql, tag_values))}, '</RECORD>')"
    )
    messages = with_expensive_columns(
        with_expensive_columns(interactions, **tag_values), payload=payload
    )
    return messages.selectExpr(
        "mart_id AS msg_offset", "start_date AS received_at", "payload"
    )


def _xml_element_sql(tag: str) -> str:
    """Build SQL that renders the column named `tag` as an escaped XML element of the same name."""
    escaped = (
        f"replace(replace(replace({tag}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
    )
    return f"if({tag} != '', '<{tag}>' || {escaped} || '</{tag}>', '<{tag} />')"


def _build_export_fields(**overrides: Column) -> dict[str, Column]:
    """Map FIELDS, in order, to mart and dimension name columns, applying any `overrides`."""
    default_exprs = {
        "ticket": r"regexp_replace(source_system_identifier, r'(?s)\A.*? - ', '')",
        "support_area": "support_area_name",
        "agent": "pseudo_code",
        "contact_date": "interaction_date",
        "contact_status": "interaction_status",
        "channel": "interaction_type",
        "customer_type": "customer_type_name",
        "duration": "handle_time",
        "after_work": "work_time",
        "ticket_status": "query_status",
        "first_contact": "first_contact_resolution",
        "solution": "solution_type",
        "rating": "customer_rating",
    }
    return {field: expr(default_exprs[field]) for field in FIELDS} | overrides


def _invert_mapping(mapping: dict) -> dict:
    return {value: key for key, value in mapping.items()}
