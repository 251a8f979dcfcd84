"""Logistic regression for the covariate-adjusted treatment effect on the odds of a response."""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from recoup.experiments.arms import filter_test_arms
from recoup.functions.numeric import double_sql, finite_or_null
from recoup.policy import CURRENT, TREATMENT
from recoup.schemas import Schema
from recoup.sources.frames import create_small_df

EFFECTS_SCHEMA: Schema = {
    "term": "string",
    "rows_used": "bigint",
    "coefficient": "double",
    "std_error": "double",
    "odds_ratio": "double",
}
MAX_PASSES = 200
TOLERANCE = 1e-9
MAX_CONDITION_NUMBER = 1e12
# Used to detect separation, where Newton steps stay large while the likelihood barely improves.
LARGE_STEP_THRESHOLD = 1e-3
MIN_LIKELIHOOD_GAIN = 1e-12


class _LikelihoodDerivatives(NamedTuple):
    """The log-likelihood and its derivatives evaluated at a coefficient vector."""

    rows: int
    log_likelihood: float
    gradient: np.ndarray
    information: np.ndarray


def estimate_adjusted_effect(history: DataFrame) -> DataFrame:
    """Fit an unpenalised logistic regression of ``responded`` on arm, score, age and overdue status.

    Returns one row per term. Newton's method takes a few iterations, each a single aggregation. Estimates are
    null under collinearity or perfect separation, because no unique maximum likelihood estimate exists.
    """
    terms = {
        "intercept": lit(1),
        "treatment": col("arm") == TREATMENT,
        "ext_score_avg": finite_or_null("ext_score_avg"),
        "age_years": finite_or_null("age_years"),
        "overdue": col("dpd_bucket") != CURRENT,
    }
    observations = (
        filter_test_arms(history)
        .filter("responded IN (0, 1)")
        .select(
            "responded",
            *(term.cast("double").alias(name) for name, term in terms.items()),
        )
        .dropna()
    )
    row_count, estimates = _maximize_likelihood(observations, list(terms))
    if estimates is None:
        return create_small_df(
            history.sparkSession,
            [(name, row_count, None, None, None) for name in terms],
            EFFECTS_SCHEMA,
        )
    effects = [
        (name, row_count, coefficient, std_error, np.exp(coefficient))
        for name, coefficient, std_error in zip(terms, *estimates, strict=True)
    ]
    return create_small_df(history.sparkSession, effects, EFFECTS_SCHEMA)


def _maximize_likelihood(
    observations: DataFrame, terms: Sequence[str]
) -> tuple[int, tuple[np.ndarray, np.ndarray] | None]:
    """Return the row count and the coefficients with their standard errors (``None`` if there is no unique maximum)."""
    coefficients = np.zeros(len(terms))
    current = _compute_derivatives(observations, terms, coefficients)
    step_size = 1.0
    for _ in range(MAX_PASSES):
        covariance = _invert_information_matrix(current.information)
        if covariance is None:
            return current.rows, None
        step = covariance @ current.gradient
        if np.abs(step).max() < TOLERANCE:
            return current.rows, (coefficients + step, np.sqrt(np.diag(covariance)))
        if (
            current.gradient @ step < MIN_LIKELIHOOD_GAIN
            and np.abs(step).max() > LARGE_STEP_THRESHOLD
        ):
            return current.rows, None
        candidate = _compute_derivatives(
            observations, terms, coefficients + step_size * step
        )
        # Tolerate floating-point error caused by non-deterministic summation order.
        if candidate.log_likelihood >= current.log_likelihood * (1 + 1e-10):
            coefficients = coefficients + step_size * step
            current = candidate
            step_size = 1.0
        else:
            step_size /= 2
    raise ArithmeticError(f"the regression did not converge in {MAX_PASSES} passes")


def _compute_derivatives(
    observations: DataFrame, terms: Sequence[str], coefficients: np.ndarray
) -> _LikelihoodDerivatives:
    log_odds_sql = " + ".join(
        f"{double_sql(value)} * {name}"
        for name, value in zip(terms, coefficients, strict=True)
    )
    gradient_sql = ", ".join(f"sum(sign * miss * {name})" for name in terms)
    information_sql = ", ".join(
        f"sum(miss * (1 - miss) * {a} * {b})"
        for a, b in combinations_with_replacement(terms, 2)
    )
    log_likelihood_sql = "sum(least(margin, 0) - log1p(exp(-abs(margin))))"
    sums = (
        observations.selectExpr(
            "*", "2 * responded - 1 AS sign", f"sign * ({log_odds_sql}) AS margin"
        )
        .selectExpr("*", "1 / (1 + exp(margin)) AS miss")
        .selectExpr(
            "count(*)",
            log_likelihood_sql,
            f"array({gradient_sql})",
            f"array({information_sql})",
        )
        .first()
    )
    upper = np.zeros((len(terms), len(terms)))
    upper[np.triu_indices(len(terms))] = np.array(sums[3], dtype=float)
    return _LikelihoodDerivatives(
        sums[0], sums[1], np.array(sums[2], dtype=float), upper + np.triu(upper, 1).T
    )


def _invert_information_matrix(information: np.ndarray) -> np.ndarray | None:
    """Return the inverse, or ``None`` if the matrix is numerically singular after scaling to a unit diagonal."""
    diagonal = np.diag(information)
    if not np.isfinite(information).all() or (diagonal <= 0).any():
        return None
    scales = np.outer(np.sqrt(diagonal), np.sqrt(diagonal))
    normalized = information / scales
    return (
        np.linalg.inv(normalized) / scales
        if np.linalg.cond(normalized) < MAX_CONDITION_NUMBER
        else None
    )
