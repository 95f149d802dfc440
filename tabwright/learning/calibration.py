"""Platt scaling: one logistic curve per group that maps scores to probabilities.

All groups are fitted together with Newton's method. Each iteration is one aggregation over the distinct
scores of the unconverged groups, so neither the size nor the number of groups is limited.
The solver is warm-started from a fit to a histogram of the scores, which leaves one or two such passes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.values import clamp
from tabwright.operators.lookup import LookupTable
from tabwright.operators.records import union_all
from tabwright.sources.storage import materialize

HISTOGRAM_BINS = 2**14
MAX_ITERATIONS = 200
# A group has converged when a Newton step's predicted decrease is at most this fraction of its objective.
RELATIVE_TOLERANCE = 1e-13


def calibrated_probability(score: Column, slope: Column, intercept: Column) -> Column:
    """Map a score to a probability using the logistic curve."""
    return 1 / (1 + F.exp(-(slope * score + intercept)))


def fit_logistic_curves(
    rows: DataFrame, group_cols: Sequence[str], label_col: str, score: str
) -> DataFrame:
    """Fit one logistic curve per group by minimising the total log loss plus ``(slope^2 + intercept^2) / 2``.

    The L2 penalty makes the minimum unique, even with constant scores or only one class. Labels must be
    0 or 1 and group keys must be non-null. Returns ``members``, ``slope``, ``intercept`` and the mean
    unpenalised ``log_loss`` for each group.
    """
    by_score = rows.groupBy(*group_cols, F.col(score).alias("_score"))
    counts_df = materialize(
        by_score.agg(F.count("*").alias("_rows"), F.sum(label_col).alias("_positives"))
    )
    active_df = LookupTable(
        _initial_solver_states(counts_df, group_cols), group_cols
    ).attach(counts_df)
    converged_dfs = []
    for _ in range(MAX_ITERATIONS):
        states = LookupTable(_newton_step(active_df, group_cols), group_cols)
        converged_dfs.append(states.table.where("_done"))
        if states.table.where(~F.col("_done")).isEmpty():
            return union_all(converged_dfs).select(
                *group_cols, "members", "_at.slope", "_at.intercept", "log_loss"
            )
        active_df = states.attach(counts_df, "inner").where(~F.col("_done"))
    raise RuntimeError(
        f"The calibration did not converge in {MAX_ITERATIONS} iterations."
    )


def _solver_state(
    slope: Column,
    intercept: Column,
    slope_step: Column,
    intercept_step: Column,
    prev_objective: Column,
) -> Column:
    """Build a struct of a group's current coefficients, its last step, and the objective before that step."""
    return F.struct(
        slope.alias("slope"),
        intercept.alias("intercept"),
        slope_step.alias("slope_step"),
        intercept_step.alias("intercept_step"),
        prev_objective.alias("before"),
    )


def _initial_solver_states(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Warm-start each group by fitting a histogram of its scores, which is small enough to solve in one task."""

    @F.pandas_udf("array<double>")
    def fit_histogram(score: pd.Series, rows: pd.Series, positives: pd.Series) -> list:
        design_matrix = np.column_stack([score, np.ones(len(score))])
        coefficients = np.zeros(2)
        for _ in range(MAX_ITERATIONS):
            probability = (1 + np.tanh(design_matrix @ coefficients / 2)) / 2
            gradient = (
                design_matrix.T @ (rows.values * probability - positives.values)
                + coefficients
            )
            hessian = (
                design_matrix.T * (rows.values * probability * (1 - probability))
            ) @ design_matrix + np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            coefficients -= step
            if np.abs(step).max() < 1e-9:
                return coefficients.tolist()
        return [0.0, 0.0]

    score, row_count = F.col("_score"), F.col("_rows")
    histogram_df = counts_df.groupBy(
        *group_cols, F.floor(clamp(score, 0, 1) * HISTOGRAM_BINS)
    ).agg(
        (F.sum(score * row_count) / F.sum(row_count)).alias("_score"),
        F.sum(row_count).alias("_rows"),
        F.sum("_positives").alias("_positives"),
    )
    curves_df = histogram_df.groupBy(*group_cols).agg(
        fit_histogram("_score", "_rows", "_positives").alias("_curve")
    )
    initial_state = _solver_state(
        F.col("_curve")[0], F.col("_curve")[1], F.lit(0.0), F.lit(0.0), F.lit(math.inf)
    )
    return curves_df.select(*group_cols, initial_state.alias("_at"))


def _loss_and_derivatives(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's loss, penalised gradient ``g`` and Hessian ``h`` at its current coefficients."""
    score = F.col("_score")
    row_count = F.col("_rows")
    positives = F.col("_positives")
    slope = F.col("_at.slope")
    intercept = F.col("_at.intercept")
    logit = slope * score + intercept
    probability = calibrated_probability(score, slope, intercept)
    residual = row_count * probability - positives
    curvature = row_count * probability * (1 - probability)
    softplus = F.greatest(logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit)))
    return counts_df.groupBy(*group_cols, "_at").agg(
        F.sum(row_count).alias("members"),
        F.sum(row_count * softplus - positives * logit).alias("_loss"),
        (F.sum(residual * score) + slope).alias("_g_s"),
        (F.sum(residual) + intercept).alias("_g_i"),
        (F.sum(curvature * score * score) + 1).alias("_h_ss"),
        F.sum(curvature * score).alias("_h_si"),
        (F.sum(curvature) + 1).alias("_h_ii"),
    )


def _newton_step(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Take a Newton step for each group, or backtrack by half of the last step if it increased the objective."""
    state = F.col("_at")
    g_s, g_i, h_ss, h_si, h_ii = map(F.col, ("_g_s", "_g_i", "_h_ss", "_h_si", "_h_ii"))
    determinant = h_ss * h_ii - h_si * h_si
    steps_df = _loss_and_derivatives(counts_df, group_cols).withColumns(
        {
            "_objective": F.col("_loss")
            + (state["slope"] ** 2 + state["intercept"] ** 2) / 2,
            "_step_s": (h_si * g_i - h_ii * g_s) / determinant,
            "_step_i": (h_si * g_s - h_ss * g_i) / determinant,
        }
    )
    objective, step_s, step_i = map(F.col, ("_objective", "_step_s", "_step_i"))
    half_s = state["slope_step"] / 2
    half_i = state["intercept_step"] / 2
    converged = -(g_s * step_s + g_i * step_i) <= RELATIVE_TOLERANCE * objective
    next_state = _solver_state(
        state["slope"] + step_s, state["intercept"] + step_i, step_s, step_i, objective
    )
    backtrack_state = _solver_state(
        state["slope"] - half_s,
        state["intercept"] - half_i,
        half_s,
        half_i,
        state["before"],
    )
    # The final step is small enough for a first-order approximation of the loss, which saves another pass.
    next_loss = (
        F.col("_loss")
        + (g_s - state["slope"]) * step_s
        + (g_i - state["intercept"]) * step_i
    )
    return steps_df.select(
        *group_cols,
        "members",
        F.when(
            converged | (objective <= state["before"] * (1 + RELATIVE_TOLERANCE)),
            next_state,
        )
        .otherwise(backtrack_state)
        .alias("_at"),
        (next_loss / F.col("members")).alias("log_loss"),
        converged.alias("_done"),
    )
