"""Maintain a table with the current version of every JSON document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deskmart.defaults import JSON_FEED
from deskmart.feeds import FIELDS
from deskmart.functions import text
from deskmart.operators.ranking import highest, get_latest_per_key
from deskmart.schemas import INTERACTION_DOCS, TableSpec, block_partitioning
from deskmart.sources import scratch
from deskmart.sources.table import CommitMetadata
from deskmart.sources.warehouse import Warehouse

DOCUMENTS = TableSpec(
    "interaction_documents",
    """document_id string, serial_number bigint, interaction_id bigint, write_seq bigint,
    support_category string, agent_pseudo_name string, contact_date string,
    interaction_status string, interaction_type string, type_of_customer string,
    interaction_duration int, total_time int, status_of_customer_incident string,
    resolved_in_first_contact string, solution_type string, rating int""",
    key=("serial_number", "interaction_id"),
    parted_by=block_partitioning("serial_number"),
)

_WATERMARK_METADATA_KEY = "highest write_seq"


def json_document_upsert(
    spark: SparkSession, location: str, *, output: str | None = None
) -> DataFrame:
    """Upsert write log entries added since the last run and return the document table."""
    warehouse = Warehouse(spark, location).writing_to(output)
    write_log = warehouse.read(INTERACTION_DOCS)
    if (
        watermark := warehouse.table(DOCUMENTS).notes.get(_WATERMARK_METADATA_KEY)
    ) is not None:
        write_log = write_log.where(f"write_seq > {watermark}")
    if (new_watermark := highest(write_log, "write_seq", default=None)) is not None:
        upsert_documents(warehouse, write_log, {_WATERMARK_METADATA_KEY: new_watermark})
    return warehouse.table(DOCUMENTS).read()


def upsert_documents(
    warehouse: Warehouse, write_log: DataFrame, metadata: CommitMetadata | None = None
) -> None:
    """Upsert any subset of the write log. Documents are replaced in full, by newer writes only."""
    table = warehouse.table(DOCUMENTS)
    documents = _typed(get_latest_writes(write_log))
    key_columns = [*DOCUMENTS.key]
    if not table.exists:
        table.commit(inserted=documents, notes=metadata)
        return

    with scratch.temporary(warehouse.spark):
        documents = scratch.materialize(documents)
        existing = table.matching(documents.select(*key_columns)).selectExpr(
            *key_columns, "write_seq AS stored_seq"
        )
        joined = documents.join(existing, key_columns, "left")
        upserts = scratch.materialize(
            joined.where("stored_seq IS NULL OR write_seq > stored_seq")
        )
        if metadata or not upserts.isEmpty():
            table.commit(upserted=upserts, notes=metadata)


def get_latest_writes(write_log: DataFrame) -> DataFrame:
    """Return the latest write for each document, keyed by serial and ticket number."""
    return get_latest_per_key(
        JSON_FEED.records(write_log), ["serial", "ticket_number"], ["write_seq"]
    )


def _typed(records: DataFrame) -> DataFrame:
    field_to_column = {
        field: key.lower() for field, key in zip(FIELDS[1:], JSON_FEED.field_names[1:])
    }
    return records.select(
        expr("concat_ws('-', serial, ticket_number) AS document_id"),
        expr("serial AS serial_number"),
        expr("ticket_number AS interaction_id"),
        "write_seq",
        *[
            (
                text.parse_integer(field)
                if DOCUMENTS.types[name] == "int"
                else expr(field)
            ).alias(name)
            for field, name in field_to_column.items()
        ],
    )
