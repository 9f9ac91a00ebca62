"""Global aggregate metrics, observed while a DataFrame is computed and without a shuffle."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from deskmart.sources import scratch

Metrics = dict[str, Any]


def collect_metrics(df: DataFrame, **aggregates: str) -> Metrics:
    """Evaluate SQL aggregates with bounded-size results. Timestamps are returned as strings."""
    observed_df, get_metrics = _observe_metrics(df, aggregates)
    observed_df.write.format("noop").mode("append").save()
    return get_metrics()


def materialize_with_metrics(
    df: DataFrame, where: str = "true", **aggregates: str
) -> tuple[DataFrame, Metrics]:
    """Return a scratch table of the rows matching `where`, and metrics over the unfiltered `df`."""
    observed_df, get_metrics = _observe_metrics(df, aggregates)
    return scratch.materialize(observed_df.where(where)), get_metrics()


def _observe_metrics(
    df: DataFrame, aggregates: dict[str, str]
) -> tuple[DataFrame, Callable[[], Metrics]]:
    """Return `df` with an observation attached, and a function that reads its metrics.

    Spark avoids double-counting retried tasks only in a job's final stage, where these metrics run.
    """
    observation = Observation()
    fields = ", ".join(f"{sql} AS {name}" for name, sql in aggregates.items())
    observed_df = df.observe(observation, expr(f"to_json(struct({fields})) AS figures"))
    return observed_df, lambda: dict.fromkeys(aggregates) | json.loads(
        observation.get["figures"]
    )
