"""Data quality checks on the mart, covering constraints that Parquet cannot enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from deskmart.operators.conform import IS_COMPLETE
from deskmart.operators.history import order_ticket_versions
from deskmart.operators.joins import join_lookup
from deskmart.operators.ordered import (
    OrderedGroups,
    next_matching_row,
    max_before,
    previous_row,
)
from deskmart.schemas import (
    AGENTS,
    BUSINESS_COLUMNS,
    COLUMN_CATALOG,
    CUSTOMER_TYPES,
    DATA_LOADS,
    FEED_SOURCES,
    MART,
    OPEN_END,
    SUPPORT_AREAS,
    TICKET_KEY,
)
from deskmart.sources import scratch
from deskmart.sources.warehouse import Warehouse

# Tables referenced by the mart. Each foreign key has the same name as its parent's primary key.
_PARENT_TABLES = (FEED_SOURCES, AGENTS, SUPPORT_AREAS, CUSTOMER_TYPES, DATA_LOADS)

_HISTORY_VIOLATIONS = {
    "gap_rows": "start_date > before.end_date",
    "overlap_rows": "start_date < before.end_date",
    "repeat_rows": "source_hash_key = before.source_hash_key",
    "reversed_rows": "end_date < start_date",
    "flag_mismatch_rows": f"(active_flag = 1) != (end_date = {OPEN_END})",
}

_CONTACT_KEY = ("source_id", "agent_id", "handle_time", "support_area_id")


def mart_orphan_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return foreign keys whose parent row is 'missing' or belongs to an 'other_source'."""
    warehouse = Warehouse(spark, location)
    foreign_keys = [table.key[0] for table in _PARENT_TABLES]
    versions = warehouse.versions().select("mart_id", *foreign_keys)
    for column, table in zip(foreign_keys, _PARENT_TABLES):
        source_id_expr = "source_id" if "source_id" in table.columns else "bigint(NULL)"
        parent_keys = warehouse.read(table).selectExpr(
            column, f"true AS {column}_exists", f"{source_id_expr} AS {column}_owner"
        )
        versions = join_lookup(versions, parent_keys, [column], spread_by=["mart_id"])

    checks = ", ".join(
        f"""'{column}', {column}, CASE WHEN {column}_exists IS NULL THEN 'missing'
            WHEN {column}_owner != source_id THEN 'other_source' END"""
        for column in foreign_keys
    )
    return versions.selectExpr(
        "mart_id",
        f"stack({len(foreign_keys)}, {checks}) AS (column_name, referenced_id, problem)",
    ).where("referenced_id IS NOT NULL AND problem IS NOT NULL")


def mart_history_check(spark: SparkSession, location: str) -> DataFrame:
    """Return tickets with an invalid SCD Type 2 history.

    A valid history has exactly one active row and no gaps, overlaps, consecutive duplicates,
    reversed date ranges or inconsistent active flags.
    """
    versions = Warehouse(spark, location).versions()
    histories = order_ticket_versions(
        versions, "end_date", "source_hash_key", "active_flag"
    ).add(before=previous_row("end_date", "source_hash_key"))
    return (
        histories.rows.groupBy(*TICKET_KEY)
        .agg(
            expr("count(*) AS versions"),
            expr("count_if(active_flag = 1) AS active_rows"),
            *[
                expr(f"count_if({condition}) AS {name}")
                for name, condition in _HISTORY_VIOLATIONS.items()
            ],
        )
        .where(f"active_rows != 1 OR {' + '.join(_HISTORY_VIOLATIONS)} > 0")
    )


def mart_invalid_reasons(spark: SparkSession, location: str) -> DataFrame:
    """Count rows and incorrect is_valid_data flags per source and set of missing columns."""
    null_checks = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in BUSINESS_COLUMNS
    )
    return (
        Warehouse(spark, location)
        .interactions()
        .selectExpr(
            "*",
            f"if({IS_COMPLETE}, 'none', concat_ws(',', {null_checks})) AS missing_columns",
        )
        .groupBy("source_id", "missing_columns")
        .agg(
            expr("count(*) AS interactions"),
            expr(
                "count_if(is_valid_data != int(missing_columns = 'none')) AS wrong_flags"
            ),
        )
        .selectExpr(
            "* EXCEPT (wrong_flags)",
            "interactions / sum(interactions) OVER (PARTITION BY source_id) AS share",
            "wrong_flags",
        )
    )


def mart_catalog_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile every column of the mart in one scan, and compare it with the column catalog."""
    warehouse = Warehouse(spark, location)
    catalog = (
        warehouse.read(COLUMN_CATALOG)
        .where(f"active_flag = 1 AND lower(table_name) = '{MART.name}'")
        .groupBy(expr("lower(column_name) AS column_name"))
        .agg(expr("max_by(field_length, table_column_id) AS field_length"))
        .withColumn("in_catalog", lit(True))
    )
    schema_rows_sql = ", ".join(
        f"({position}, '{name}', {data_type == 'string'})"
        for position, (name, data_type) in enumerate(MART.types.items())
    )
    default_count = "if(is_text IS NULL, NULL, 0)"
    return (
        spark.sql(
            f"VALUES {schema_rows_sql} AS declared(position, column_name, is_text)"
        )
        .join(catalog, "column_name", "full")
        .join(_profile_value_lengths(warehouse.versions()), "position", "left")
        .groupBy("column_name", "is_text", "in_catalog", "field_length")
        .agg(
            expr(
                """CASE WHEN in_catalog IS NULL THEN 'table_only'
                    WHEN is_text IS NULL THEN 'catalog_only' ELSE 'both' END AS found_in"""
            ),
            expr(
                f"coalesce(sum(rows) FILTER (WHERE is_null), {default_count}) AS null_rows"
            ),
            expr(
                f"coalesce(sum(values) FILTER (WHERE NOT is_null), {default_count}) AS distinct_values"
            ),
            expr("max(length) AS max_length"),
            expr("""CASE WHEN is_text AND field_length IS NOT NULL
                THEN sum(if(length > field_length, rows, 0)) END AS too_long_rows"""),
        )
        .drop("is_text", "in_catalog", "field_length")
    )


def _profile_value_lengths(versions: DataFrame) -> DataFrame:
    """Count distinct `values` and `rows` by column `position`, string `length` and `is_null`."""
    templates_by_type = {
        "string": "{}, NULL, NULL",
        "timestamp_ntz": "NULL, {}, NULL",
        "int": "NULL, NULL, bigint({})",
        "bigint": "NULL, NULL, {}",
    }
    stack_args = ", ".join(
        f"{position}, {templates_by_type[data_type].format(name)}"
        for position, (name, data_type) in enumerate(MART.types.items())
    )
    return (
        versions.selectExpr(
            f"stack({len(MART.types)}, {stack_args}) AS (position, text, time, number)"
        )
        .groupBy("position", "text", "time", "number")
        .count()
        .groupBy(
            "position",
            expr("length(text) AS length"),
            expr("text IS NULL AND time IS NULL AND number IS NULL AS is_null"),
        )
        .agg(expr("count(*) AS values"), expr("sum(count) AS rows"))
    )


def double_logged_contacts(
    spark: SparkSession, location: str, *, within_seconds: int = 60
) -> DataFrame:
    """Find contacts logged under multiple ticket numbers, which are double-counted in the KPIs.

    Rows with the same source, agent, handle time and area are grouped while each starts within
    `within_seconds` of the previous row. Only consecutive rows are compared, never all pairs.
    """
    contacts = (
        Warehouse(spark, location)
        .interactions()
        .where(
            "agent_id IS NOT NULL AND interaction_date IS NOT NULL AND handle_time IS NOT NULL"
        )
        .select(
            *_CONTACT_KEY, "interaction_date", "mart_id", "source_system_identifier"
        )
    )
    max_gap = f"INTERVAL {within_seconds:d} SECONDS"
    continues_group = f"interaction_date <= before.interaction_date + {max_gap}"
    group_start = f"if({continues_group}, NULL, struct(interaction_date, mart_id))"
    candidates = (
        OrderedGroups.by(contacts, _CONTACT_KEY, ["interaction_date", "mart_id"])
        .add(
            before=previous_row("interaction_date"),
            after=next_matching_row("interaction_date"),
        )
        .where(
            f"{continues_group} OR after.interaction_date <= interaction_date + {max_gap}"
        )
        .add(opened=max_before(group_start))
    )
    group_members = scratch.materialize(
        candidates.rows.selectExpr(
            "mart_id", *TICKET_KEY, f"coalesce({group_start}, opened).mart_id AS opener"
        )
    )
    duplicate_groups = (
        group_members.groupBy("opener")
        .agg(
            expr("min(mart_id) AS group_id"),
            expr("count(DISTINCT source_system_identifier) AS tickets"),
        )
        .where("tickets > 1")
    )
    return join_lookup(
        group_members, duplicate_groups, ["opener"], spread_by=["mart_id"], how="inner"
    ).drop("opener")


def agent_tenure_check(spark: SparkSession, location: str) -> DataFrame:
    """Return agents with interactions dated outside their tenure."""
    warehouse = Warehouse(spark, location)
    contacts = warehouse.interactions().where("interaction_date IS NOT NULL")
    tenures = warehouse.read(AGENTS).selectExpr(
        "agent_id", "pseudo_code", "start_date AS joined_at", "end_date AS left_at"
    )
    outside_tenure = (
        "FILTER (WHERE interaction_date < joined_at OR interaction_date >= left_at)"
    )
    return (
        join_lookup(contacts, tenures, ["agent_id"], spread_by=["mart_id"], how="inner")
        .groupBy("agent_id", "pseudo_code")
        .agg(
            expr("count(*) AS interactions"),
            expr("count_if(interaction_date < joined_at) AS before_start"),
            expr(
                "count_if(interaction_date >= greatest(joined_at, left_at)) AS after_end"
            ),
            expr(f"min(interaction_date) {outside_tenure} AS first_outside"),
            expr(f"max(interaction_date) {outside_tenure} AS last_outside"),
        )
        .where("first_outside IS NOT NULL")
    )
