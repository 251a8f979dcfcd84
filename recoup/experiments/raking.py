"""Raking: calibrate a small set of cell weights to target marginals (Deming and Stephan, 1940)."""

from fractions import Fraction

import numpy as np

MAX_STEPS = 500
TOLERANCE = 1e-13


def rake(
    weights: np.ndarray, indicators: np.ndarray, target_counts: np.ndarray, total: int
) -> np.ndarray | None:
    """Scale the cell ``weights`` by one factor per category until the marginals equal ``target_counts / total``.

    ``indicators`` is the category-by-cell indicator matrix. Returns ``None`` if and only if no positive weights
    match the targets. Feasibility is checked up front, so the solver only runs when a solution exists.
    """
    if not has_positive_solution(indicators, target_counts):
        return None
    for _ in range(MAX_STEPS):
        residual = target_counts / total - indicators @ weights
        # Newton step on the log factors, damped so that no weight changes by more than a factor of e.
        step = np.linalg.lstsq(indicators * np.sqrt(weights), residual, rcond=1e-12)[
            0
        ] / np.sqrt(weights)
        weights = weights * np.exp(step / max(1, np.abs(step).max()))
        if np.abs(residual).max() < TOLERANCE:
            return weights
    raise ArithmeticError(f"raking did not converge in {MAX_STEPS} steps")


def has_positive_solution(indicators: np.ndarray, target_counts: np.ndarray) -> bool:
    """Check, in exact arithmetic, whether cell weights of at least 1 can sum to a multiple of the target counts.

    Runs phase one of the simplex method with Bland's rule. The variables are the multiplier and each weight minus 1.
    """
    constraints = np.column_stack(
        [target_counts, -indicators, indicators.sum(axis=1)]
    ).tolist()
    tableau = np.array([[Fraction(entry) for entry in row] for row in constraints])
    basis = np.arange(len(constraints)) - len(constraints)
    while len(
        entering_candidates := np.flatnonzero(tableau[basis < 0, :-1].sum(axis=0) > 0)
    ):
        pivot_column = tableau[:, entering_candidates[0]].copy()
        leaving = min(
            np.flatnonzero(pivot_column > 0),
            key=lambda row: (tableau[row, -1] / pivot_column[row], basis[row]),
        )
        pivot_row = tableau[leaving] / pivot_column[leaving]
        tableau -= np.outer(pivot_column, pivot_row)
        tableau[leaving], basis[leaving] = pivot_row, entering_candidates[0]
    return not tableau[basis < 0, -1].any()
