"""Support KPI definitions shared by all reports and streaming jobs.

Each KPI is the mean of a measure's non-null values, or null if there are none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

MEASURES = {
    "avg_handle_time": "handle_time",
    "avg_work_time": "work_time",
    "avg_rating": "customer_rating",
    "fcr_rate": "int(first_contact_resolution = 1)",
    "drop_rate": "int(interaction_status = 'DROPPED')",
    "transfer_rate": "int(interaction_status = 'TRANSFERRED')",
}
CORE = ("avg_handle_time", "avg_rating", "fcr_rate")


def build_kpi_aggregates(*names: str) -> list[Column]:
    """Build aggregate expressions for the named KPIs."""
    return [expr(f"avg({MEASURES[name]}) AS {name}") for name in names]


def parts(*names: str) -> list[Column]:
    """Build each KPI's partial sum and count, which unlike means are additive across groups."""
    return [
        expr(f"{agg_func}({MEASURES[name]}) AS {name}_{agg_func}")
        for name in names
        for agg_func in ("sum", "count")
    ]


def partial_aggregate_names(*names: str) -> list[str]:
    """Return the names of the columns produced by `parts`."""
    return [f"{name}_{agg_func}" for name in names for agg_func in ("sum", "count")]


def merge_partial_aggregates(*names: str, total: str = "sum({})") -> list[Column]:
    """Compute KPIs from the output of `parts`. `total` is the SQL template that sums one column."""
    return [
        expr(
            f"try_divide({', '.join(map(total.format, partial_aggregate_names(name)))}) AS {name}"
        )
        for name in names
    ]
