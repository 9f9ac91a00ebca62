"""Solver for sparse linear systems of the form x = constant + W x, such as PageRank.

Fixed-point iteration (x <- constant + W x) takes one shuffle per step and often hundreds of steps.
To converge faster, every few steps are combined linearly to minimize the residual (restarted GMRES;
Saad and Schultz, 1986). Vectors stay distributed; only their dot products are collected.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit, posexplode

from deskmart.operators import sizing
from deskmart.operators.joins import find_hot_keys, join_lookup, union_all
from deskmart.session import clone_session
from deskmart.sources import scratch

_STEPS_PER_PASS = 14
_MAX_PASSES = 500
_TERMS = [f"r{step}" for step in range(_STEPS_PER_PASS + 1)]

# Every step has the same plan, so AQE adds nothing and the generated code can be reused.
_STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}


def solve_fixed_point(
    nodes_df: DataFrame, edges_df: DataFrame, tolerance: float = 1e-10
) -> DataFrame:
    """Solve for each node's `value`: its `constant` plus the contributions of its incoming edges.

    An edge contributes `weight` times the value of its `source` to its `target`; both must be in
    `nodes_df`. Fixed-point iteration must converge for these weights. The L2 norm of the final
    residual is at most `tolerance` times that of the constants.
    """
    solver_spark = clone_session(nodes_df.sparkSession, _STEP_SETTINGS)
    with scratch.temporary(nodes_df.sparkSession) as keep:
        edges_df = scratch.materialize(
            edges_df.selectExpr("source AS node", "target", "weight"), solver_spark
        )
        initial_df = nodes_df.selectExpr(
            "node", "0D AS value", "double(constant) AS term"
        )
        state_df, hot_keys, threshold = (
            scratch.materialize(initial_df, solver_spark),
            find_hot_keys(edges_df, ["node"]),
            None,
        )
        solver_spark.conf.set(
            "spark.sql.shuffle.partitions",
            sizing.estimate_task_count(solver_spark, edges_df.count()),
        )
        for _ in range(_MAX_PASSES):
            krylov_df = _with_krylov_terms(state_df, edges_df, hot_keys)
            gram = _compute_gram_matrix(krylov_df)
            threshold = tolerance**2 * gram[0, 0] if threshold is None else threshold
            update_coeffs, residual_coeffs, squared_norm = _minimize_residual(gram)
            state_df = krylov_df.selectExpr(
                "node",
                f"value + {_linear_combination_sql(update_coeffs)} AS value",
                f"{_linear_combination_sql(residual_coeffs)} AS term",
            )
            if squared_norm <= threshold:
                return keep(state_df.drop("term"))
    raise ArithmeticError(f"no fixed point after {_MAX_PASSES * _STEPS_PER_PASS} steps")


def _with_krylov_terms(
    state_df: DataFrame, edges_df: DataFrame, hot_keys: dict[int, int]
) -> DataFrame:
    """Return each node's `value` and the Krylov terms of the residual r: r, W r, W^2 r, etc."""
    with scratch.temporary(state_df.sparkSession) as keep:
        term_dfs = [
            state_df.selectExpr("node", "value AS term"),
            state_df.select("node", "term"),
        ]
        for _ in range(_STEPS_PER_PASS):
            term_dfs.append(
                scratch.materialize(compute_next_term(edges_df, term_dfs[-1], hot_keys))
            )
        named_terms = zip(["value", *_TERMS], term_dfs)
        stacked_df = union_all(
            term_df.withColumn("name", lit(name)) for name, term_df in named_terms
        )
        pivot_exprs = [
            f"sum(if(name = '{name}', term, 0)) AS {name}"
            for name in ["value", *_TERMS]
        ]
        return keep(stacked_df.groupBy("node").agg(*map(expr, pivot_exprs)))


def compute_next_term(
    edges_df: DataFrame, term_df: DataFrame, hot_keys: dict[int, int]
) -> DataFrame:
    """Multiply W by the vector `term_df`, broadcasting the vector if it is small enough."""
    messages_df = join_lookup(
        edges_df, term_df, ["node"], spread_by=["target"], how="inner", hot=hot_keys
    )
    return messages_df.groupBy(expr("target AS node")).agg(
        expr("sum(weight * term) AS term")
    )


def _compute_gram_matrix(krylov_df: DataFrame) -> np.ndarray:
    dot_products_df = (
        krylov_df.select("*", posexplode(array(*_TERMS)))
        .groupBy("pos")
        .agg(expr(f"array({', '.join(f'sum(col * {term})' for term in _TERMS)})"))
    )
    gram = np.zeros((len(_TERMS), len(_TERMS)))
    for position, row in dot_products_df.collect():
        gram[position] = row
    return gram


def _minimize_residual(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the update coefficients, the residual coefficients and the squared residual norm.

    Adding term i to the solution subtracts it from the residual and adds term i + 1. All-ones
    coefficients give plain fixed-point iteration, used unless least squares makes clear progress.
    """
    hessenberg = np.eye(len(_TERMS), _STEPS_PER_PASS) - np.eye(
        len(_TERMS), _STEPS_PER_PASS, -1
    )
    normal_matrix = hessenberg.T @ gram @ hessenberg
    scale = np.sqrt(
        np.where(normal_matrix.diagonal() > 0, normal_matrix.diagonal(), 1.0)
    )
    scaled_fit = np.linalg.lstsq(
        normal_matrix / np.outer(scale, scale), hessenberg.T @ gram[0] / scale, 1e-14
    )

    def evaluate_update(
        update_coeffs: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, float]:
        residual_coeffs = np.eye(len(_TERMS))[0] - hessenberg @ update_coeffs
        rounding_error = (
            np.finfo(float).eps
            * (np.abs(residual_coeffs) @ np.sqrt(gram.diagonal())) ** 2
        )
        return (
            update_coeffs,
            residual_coeffs,
            abs(residual_coeffs @ gram @ residual_coeffs) + rounding_error,
        )

    fitted = evaluate_update(scaled_fit[0] / scale)
    baseline = evaluate_update(np.ones(_STEPS_PER_PASS))
    return fitted if fitted[2] < min(baseline[2], 0.98 * gram[0, 0]) else baseline


def _linear_combination_sql(coeffs: np.ndarray) -> str:
    return f"({' + '.join(f'{coeff:.17e}D * {term}' for coeff, term in zip(coeffs, _TERMS))})"
