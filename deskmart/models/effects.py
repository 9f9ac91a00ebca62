"""Additive model for categorical features: a global mean plus one effect per factor level.

The agent factor has one level per staff member, too high a cardinality for a coefficient vector.
Each factor's effects are therefore stored as a table, fitted by aggregation and applied by a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from deskmart.operators.joins import join_lookup
from deskmart.sources import scratch

Factor = tuple[str, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """A global `mean` (None without training data) and a (`level`, `effect`) table per factor."""

    mean: float | None
    effects: dict[Factor, DataFrame]

    @classmethod
    def fit(
        cls, df: DataFrame, target: str, factors: Sequence[Factor]
    ) -> AdditiveModel:
        """Fit the factors to `target` sequentially, each on the residuals of the previous ones.

        A factor is one or more columns, and null is treated as a regular level. Effects are shrunk
        towards zero to account for sampling noise, and a factor with no estimated between-level
        variance is dropped.
        """
        columns = list(dict.fromkeys(column for factor in factors for column in factor))
        group_stats_df = scratch.materialize(
            df.groupBy(*columns).agg(
                expr("count(*) AS size"),
                expr(f"avg({target}) AS mean"),
                expr(f"var_pop({target}) AS variance"),
            )
        )
        ((mean,),) = group_stats_df.selectExpr("sum(size * mean) / sum(size)").collect()
        model = cls(mean, {})
        for factor in factors if mean is not None else ():
            residual = f"(mean - {mean!r}D - deviation)"
            level_stats_df = scratch.materialize(
                model.with_deviation(group_stats_df, spread_by=columns)
                .groupBy(_level(factor))
                .agg(
                    expr("sum(size) AS size"),
                    expr(f"sum(size * {residual}) AS total"),
                    expr(f"sum(size * (variance + pow({residual}, 2))) AS squares"),
                )
            )
            if (shrinkage := _estimate_shrinkage(level_stats_df)) is not None:
                effects_df = level_stats_df.selectExpr(
                    "level", f"total / (size + {shrinkage!r}D) AS effect"
                )
                model = replace(model, effects={**model.effects, factor: effects_df})
        return model

    def only(self, factor: Factor) -> AdditiveModel:
        """Return a copy of the model restricted to `factor`."""
        return replace(
            self, effects={key: df for key, df in self.effects.items() if key == factor}
        )

    def with_deviation(
        self, df: DataFrame, spread_by: Sequence[str] = ("mart_id",)
    ) -> DataFrame:
        """Add `deviation`, the sum of each row's effects. Unseen levels contribute zero."""
        df = df.selectExpr("*", "0D AS deviation")
        for factor, effects_df in self.effects.items():
            df = (
                join_lookup(
                    df.select("*", _level(factor)),
                    effects_df,
                    ["level"],
                    spread_by=spread_by,
                )
                .withColumn("deviation", expr("deviation + coalesce(effect, 0)"))
                .drop("level", "effect")
            )
        return df

    def with_estimate(self, df: DataFrame, low: float, high: float) -> DataFrame:
        """Add `estimate`, clipped to [`low`, `high`]. Without training data, use the midpoint."""
        mean = (low + high) / 2 if self.mean is None else self.mean
        return self.with_deviation(df).selectExpr(
            "*", f"least(greatest({mean!r}D + deviation, {low}), {high}) AS estimate"
        )


def _level(factor: Factor) -> Column:
    return expr(f"struct({', '.join(factor)}) AS level")


def _estimate_shrinkage(level_stats_df: DataFrame) -> float | None:
    """Estimate the ratio of within-level to between-level variance using one-way ANOVA.

    The ratio is the optimal pseudocount of zero residuals to add when estimating an effect.
    Returns None if the between-level variance is not positive or cannot be estimated.
    """
    ((n_levels, n_rows, sum_squared_sizes, explained_ss, total, total_ss),) = (
        level_stats_df.selectExpr(
            "count(*)",
            "sum(size)",
            "sum(pow(size, 2))",
            "sum(total * total / size)",
            "sum(total)",
            "sum(squares)",
        ).collect()
    )
    if n_levels < 2 or n_rows == n_levels:
        return None
    within_var = max(total_ss - explained_ss, 0.0) / (n_rows - n_levels)
    between_var = (explained_ss - total**2 / n_rows - (n_levels - 1) * within_var) / (
        n_rows - sum_squared_sizes / n_rows
    )
    return within_var / between_var if between_var > 0 else None
