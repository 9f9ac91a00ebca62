"""Create and seed a warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deskmart.loads.stewardship import warn_on_duplicate_names
from deskmart.operators.joins import join_lookup, union_all
from deskmart.schemas import FEED_SOURCES, STORED_TABLES, TableSpec
from deskmart.session import run_concurrently
from deskmart.sources import scratch
from deskmart.sources.warehouse import Warehouse


class SchemaError(ValueError):
    """Raised when data violates its table's schema or constraints."""


def warehouse_setup(
    spark: SparkSession, location: str, *, output: str | None = None
) -> DataFrame:
    """Create a warehouse at `output` from the Parquet tables at `location` and return a summary."""
    seed_folder = Warehouse(spark, location).folder
    files = {spec.name: f"{spec.name}.parquet" for spec in STORED_TABLES}
    seed_data = {
        name: spark.read.parquet(seed_folder.path(file))
        for name, file in files.items()
        if seed_folder.exists(file)
    }
    warehouse = Warehouse(spark, output or scratch.new_scratch_path(spark))
    create_tables(warehouse, seed_data)
    warn_on_duplicate_names(warehouse)
    return describe_tables(warehouse)


def create_tables(warehouse: Warehouse, seed_data: Mapping[str, DataFrame]) -> None:
    """Create the missing stored tables concurrently. Tables not in `seed_data` are created empty.

    Nothing is written unless all of them pass validation.
    """
    missing_tables = [
        table for table in map(warehouse.table, STORED_TABLES) if not table.exists
    ]
    seed_specs = [
        table.spec for table in missing_tables if table.spec.name in seed_data
    ]
    errors = [
        error
        for spec in seed_specs
        for error in _find_type_mismatches(spec, seed_data[spec.name])
    ]
    if seed_specs and not errors:
        violations_df = union_all(
            _find_constraint_violations(spec, seed_data[spec.name])
            for spec in seed_specs
        )
        errors = sorted(error for (error,) in violations_df.distinct().collect())
    if errors:
        raise SchemaError("; ".join(errors))

    run_concurrently(
        warehouse.spark,
        [
            partial(table.replace, seed_data.get(table.spec.name, table.read()))
            for table in missing_tables
        ],
    )


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return each stored table's next id and its total, active and unknown-source row counts."""
    source_stats_df = (
        union_all(_select_metadata_columns(warehouse, spec) for spec in STORED_TABLES)
        .groupBy("table_name", "source_id")
        .agg(
            expr("count(*) AS rows"),
            expr("max(id) AS id"),
            expr("sum(active) AS active"),
        )
    )
    sources_df = warehouse.read(FEED_SOURCES).selectExpr(
        "source_id", "true AS registered"
    )
    stats_df = join_lookup(
        source_stats_df, sources_df, ["source_id"], spread_by=["table_name"]
    )
    values_sql = ", ".join(
        f"('{spec.name}', {'active_flag' in spec.columns}, {'source_id' in spec.columns})"
        for spec in STORED_TABLES
    )
    return (
        warehouse.spark.sql(
            f"VALUES {values_sql} AS declared(table_name, has_flag, has_source)"
        )
        .join(stats_df, "table_name", "left")
        .groupBy("table_name", "has_flag", "has_source")
        .agg(
            expr("coalesce(sum(rows), 0) AS row_count"),
            expr("coalesce(max(id), 0) + 1 AS next_id"),
            expr("if(has_flag, coalesce(sum(active), 0), NULL) AS active_rows"),
            expr(
                """if(has_source, coalesce(sum(rows) FILTER (WHERE registered IS NULL), 0), NULL)
                AS unknown_source_rows"""
            ),
        )
        .drop("has_flag", "has_source")
    )


def _select_metadata_columns(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    return warehouse.read(spec).selectExpr(
        f"'{spec.name}' AS table_name",
        f"{spec.columns[0]} AS id",
        f"int({'active_flag = 1' if 'active_flag' in spec.columns else 'NULL'}) AS active",
        f"bigint({'source_id' if 'source_id' in spec.columns else 'NULL'}) AS source_id",
    )


def _find_type_mismatches(spec: TableSpec, df: DataFrame) -> list[str]:
    expected, actual = spec.types, dict(df.dtypes)
    return [
        f"{spec.name}.{name} is {actual.get(name, 'absent')}, not {expected.get(name, 'absent')}"
        for name in {**expected, **actual}
        if expected.get(name) != actual.get(name)
    ]


def _find_constraint_violations(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Return error messages for nulls in required columns and for duplicate primary keys."""
    (key,) = spec.key
    checks = {
        f"{name} has nulls": f"count({name}) < count(*)" for name in spec.required
    }
    checks[f"{key} is not unique"] = "count(*) > 1"
    messages_sql = ", ".join(
        f"if({condition}, '{spec.name}.{message}', NULL)"
        for message, condition in checks.items()
    )
    return (
        df.groupBy(key)
        .agg(expr(f"array({messages_sql}) AS faults"))
        .selectExpr("explode(array_compact(faults)) AS fault")
    )
