"""Warehouse table definitions: columns, types, NOT NULL constraints and keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

MAX_BLOCKS = 1024


@dataclass(frozen=True)
class TableSpec:
    """The schema, primary key and partitioning of a table.

    `ddl` lists `name type [NOT NULL]`. An upsert normally replaces the row with the same `key`.
    Tables of running aggregates set `merge` instead, which maps each non-key column to the SQL
    aggregate that combines the stored and incoming values.

    Large tables are partitioned to limit the rows a commit rewrites. `parted_by` maps each
    partitioning column to the SQL expression for its component of the partition name.
    """

    name: str
    ddl: str
    key: tuple[str, ...]
    merge: Mapping[str, str] = field(default_factory=dict)
    parted_by: Mapping[str, str] = field(default_factory=dict)

    @property
    def part(self) -> str:
        """SQL expression for a row's partition name."""
        return _partition_name_sql(self.parted_by)

    @property
    def types(self) -> dict[str, str]:
        return {name: dtype for name, dtype, *_ in map(str.split, self.ddl.split(","))}

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast each column to its declared type, in schema order."""
        return [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.types.items()
        ]

    @property
    def required(self) -> list[str]:
        return [
            entry.split()[0] for entry in self.ddl.split(",") if "NOT NULL" in entry
        ]


def block_partitioning(
    column: str, expr: str | None = None, width: int = 2**20
) -> dict[str, str]:
    """Partition by blocks of `width` consecutive values of `column`, or of a SQL `expr` over it.

    Inserts and most updates then hit only the latest few partitions. Blocks are assigned
    round-robin to MAX_BLOCKS partitions.
    """
    return {column: f"pmod(coalesce({expr or column}, 0) div {width}, {MAX_BLOCKS})"}


def _partition_name_sql(partition_exprs: Mapping[str, str]) -> str:
    return f"concat_ws('_', {', '.join(f'string({expr})' for expr in partition_exprs.values())})"


TICKET_PARTITIONING = {
    "source_id": "source_id",
    **block_partitioning(
        "source_system_identifier",
        "try_cast(substring_index(source_system_identifier, ' ', -1) AS bigint)",
    ),
}

_VALIDITY_DDL = "active_flag int NOT NULL, start_date timestamp_ntz NOT NULL, end_date timestamp_ntz NOT NULL"

TICKET_LINES = TableSpec(
    "ticket_lines",
    """file_name string NOT NULL, line_no bigint NOT NULL, uploaded_at timestamp_ntz NOT NULL,
    line string NOT NULL""",
    key=("file_name", "line_no"),
)
INTERACTION_DOCS = TableSpec(
    "interaction_docs",
    "write_seq bigint NOT NULL, written_at timestamp_ntz NOT NULL, doc string NOT NULL",
    key=("write_seq",),
)
STREAM_MESSAGES = TableSpec(
    "stream_messages",
    "msg_offset bigint NOT NULL, received_at timestamp_ntz NOT NULL, payload string",
    key=("msg_offset",),
)
DIMENSION_REQUESTS = TableSpec(
    "dimension_requests",
    """request_id bigint NOT NULL, dimension string, source_id bigint, name string,
    first_name string, middle_name string, last_name string, description string""",
    key=("request_id",),
)
SURVEY_RATINGS = TableSpec(
    "survey_ratings",
    """survey_id bigint NOT NULL, agent_id bigint, support_area_id bigint, rated_at timestamp_ntz,
    rating int""",
    key=("survey_id",),
)

FEED_SOURCES = TableSpec(
    "feed_sources",
    f"""source_id bigint NOT NULL, source_name string NOT NULL, source_file_type string NOT NULL,
    dataload_strategy string NOT NULL, last_loaded_record_id bigint, description string, {_VALIDITY_DDL}""",
    key=("source_id",),
)
AGENTS = TableSpec(
    "agents",
    f"""agent_id bigint NOT NULL, first_name string NOT NULL, middle_name string,
    last_name string NOT NULL, pseudo_code string NOT NULL, source_id bigint NOT NULL, {_VALIDITY_DDL}""",
    key=("agent_id",),
)
SUPPORT_AREAS = TableSpec(
    "support_areas",
    f"""support_area_id bigint NOT NULL, support_area_name string NOT NULL,
    source_id bigint NOT NULL, description string, {_VALIDITY_DDL}""",
    key=("support_area_id",),
)
CUSTOMER_TYPES = TableSpec(
    "customer_types",
    f"""customer_type_id bigint NOT NULL, customer_type_name string NOT NULL,
    source_id bigint NOT NULL, description string, {_VALIDITY_DDL}""",
    key=("customer_type_id",),
)
DATA_DICTIONARY = TableSpec(
    "data_dictionary",
    f"""data_dictionary_id bigint NOT NULL, source_id bigint NOT NULL, field_name string NOT NULL,
    data_type string NOT NULL, values_allowed string NOT NULL, description string, example string,
    {_VALIDITY_DDL}""",
    key=("data_dictionary_id",),
)
COLUMN_CATALOG = TableSpec(
    "column_catalog",
    f"""table_column_id bigint NOT NULL, table_name string NOT NULL, column_name string NOT NULL,
    data_type string NOT NULL, field_length int, description string, {_VALIDITY_DDL}""",
    key=("table_column_id",),
)
LOADS_PER_PARTITION = 2**14
DATA_LOADS = TableSpec(
    "data_loads",
    """data_load_id bigint NOT NULL, dag_id string, load_status string NOT NULL,
    load_start_date timestamp_ntz NOT NULL, load_end_date timestamp_ntz, batch_count bigint,
    insert_count bigint, update_count bigint, duplicate_count bigint, upsert_count bigint,
    valid_count bigint, invalid_count bigint, data_valid_percentage int, load_duration string""",
    key=("data_load_id",),
    parted_by=block_partitioning("data_load_id", width=LOADS_PER_PARTITION),
)
MART = TableSpec(
    "interaction_mart",
    f"""mart_id bigint NOT NULL, source_id bigint NOT NULL,
    source_system_identifier string NOT NULL, agent_id bigint, interaction_date timestamp_ntz,
    support_area_id bigint, interaction_status string, interaction_type string,
    customer_type_id bigint, handle_time int, work_time int, first_contact_resolution int,
    query_status string, solution_type string, customer_rating int,
    source_hash_key string NOT NULL, data_load_id bigint NOT NULL, is_valid_data int NOT NULL,
    {_VALIDITY_DDL}""",
    key=("mart_id",),
    parted_by={
        **TICKET_PARTITIONING,
        "active_flag": "if(active_flag = 1, 'active', 'closed')",
    },
)
# SQL expression for the mart partition that holds a ticket's active versions.
ACTIVE_PARTITION = _partition_name_sql(
    {**TICKET_PARTITIONING, "active_flag": "'active'"}
)

STREAM_ARCHIVE = TableSpec(
    "stream_archive",
    "archive_id bigint NOT NULL, stream_record_id bigint NOT NULL, streaming_data string NOT NULL",
    key=("archive_id",),
    parted_by=block_partitioning("archive_id"),
)

RAW_TABLES = (TICKET_LINES, INTERACTION_DOCS, STREAM_MESSAGES)
STORED_TABLES = (
    FEED_SOURCES,
    AGENTS,
    SUPPORT_AREAS,
    CUSTOMER_TYPES,
    DATA_DICTIONARY,
    COLUMN_CATALOG,
    DATA_LOADS,
    MART,
    STREAM_ARCHIVE,
)
INPUT_TABLES = (*RAW_TABLES, DIMENSION_REQUESTS, SURVEY_RATINGS, *STORED_TABLES)

# A ticket's business key in the mart, and the sort columns for its versions.
TICKET_KEY = ("source_id", "source_system_identifier")
VERSION_ORDER = ("start_date", "mart_id")

# Business attributes of an interaction. A version is valid if none of these is null.
BUSINESS_COLUMNS = (
    "agent_id",
    "interaction_date",
    "support_area_id",
    "interaction_status",
    "interaction_type",
    "customer_type_id",
    "handle_time",
    "work_time",
    "first_contact_resolution",
    "query_status",
    "solution_type",
    "customer_rating",
)
CONFORMED_COLUMNS = (*TICKET_KEY, *BUSINESS_COLUMNS, "source_hash_key", "is_valid_data")

# SQL for the sentinel end_date of a current version, and the predicate for a resolved version.
OPEN_END = "TIMESTAMP_NTZ '2099-12-31 00:00:00'"
IS_RESOLVED = "(query_status <=> 'RESOLVED')"


@dataclass(frozen=True)
class Dimension:
    """A dimension that feeds reference by name and the mart by id. `name` is its record field."""

    name: str
    table: TableSpec
    id_column: str
    name_column: str


AGENT = Dimension("agent", AGENTS, "agent_id", "pseudo_code")
SUPPORT_AREA = Dimension(
    "support_area", SUPPORT_AREAS, "support_area_id", "support_area_name"
)
CUSTOMER_TYPE = Dimension(
    "customer_type", CUSTOMER_TYPES, "customer_type_id", "customer_type_name"
)
DIMENSIONS = (AGENT, SUPPORT_AREA, CUSTOMER_TYPE)
