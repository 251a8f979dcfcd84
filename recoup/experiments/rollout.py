"""Extrapolate the results of completed experiments to the current portfolio."""

from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, when

from recoup.experiments.arms import (
    arm_difference,
    filter_test_arms,
    is_responder,
    aggregate_per_arm,
    recovered_or_zero,
)
from recoup.experiments.design import assign_arms
from recoup.experiments.raking import rake
from recoup.functions.numeric import sum_or_zero, replace_nan_with_null
from recoup.policy import ARMS, SEED, SEGMENT
from recoup.schemas import LOAN_ID, Schema
from recoup.sources.frames import create_small_df

MIN_EVIDENCE_ROWS = 30
HOLDOUT_STRATA = ("branch_id", *SEGMENT)

RAKING_MARGINS = (*SEGMENT, "region_rating_client")
RAKED_OUTCOMES_SCHEMA: Schema = {
    "arm": "string",
    "rows_used": "bigint",
    "response_rate": "double",
    "recovery_per_borrower": "double",
    "effective_rows": "double",
    "max_weight": "double",
}


def forecast_rollout(
    profiles: DataFrame, history: DataFrame, min_evidence_rows: int = MIN_EVIDENCE_ROWS
) -> DataFrame:
    """Forecast the gain per bucket and tier from historical yield lift and current exposure, and recommend an action."""
    credit = col("amt_credit")
    portfolio = profiles.groupBy(*SEGMENT).agg(
        count("*").alias("borrowers"),
        sum_or_zero(when(credit > 0, credit)).alias("exposure"),
    )
    historical_totals = (
        replace_nan_with_null(filter_test_arms(history))
        .filter("amt_credit > 0 AND amount_recovered IS NOT NULL")
        .groupBy(*SEGMENT)
        .agg(
            *aggregate_per_arm("rows", count),
            *aggregate_per_arm("money", F.sum, "amount_recovered"),
            *aggregate_per_arm("credit", F.sum, credit),
        )
    )
    yields = {
        f"{arm}_yield": col(f"{arm}_money") / col(f"{arm}_credit")
        for arm in map(str.lower, ARMS)
    }
    has_min_sample_size = least("control_rows", "treatment_rows") >= min_evidence_rows
    decision = when(
        has_min_sample_size,
        when(col("forecast_gain") > 0, "rollout").otherwise("holdout"),
    )
    return (
        portfolio.join(historical_totals, list(SEGMENT), "left")
        .withColumns(yields)
        .withColumn("forecast_gain", col("exposure") * arm_difference("yield"))
        .select(
            *portfolio.columns,
            *yields,
            "forecast_gain",
            decision.otherwise("next test").alias("decision"),
        )
    )


def assign_holdout(
    profiles: DataFrame,
    strata: Sequence[str] = HOLDOUT_STRATA,
    fraction: float = 0.9,
    seed: int = SEED,
) -> DataFrame:
    """Assign ``fraction`` of each stratum to Treatment and keep the rest as a long-term holdout.

    Randomization is independent of the experiments' assignments, so past arms don't affect who is held out.
    """
    return assign_arms(
        profiles.select(LOAN_ID, *strata), fraction, seed, strata, purpose="rollout"
    )


def compute_raked_outcomes(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Reweight each arm's historical response and recovery to the current bucket, tier and region marginals.

    Rows with the same bucket, tier and region share a weight, so both tables are aggregated to cells (at most
    36 per arm) before the weights are fitted. Estimates are null if no positive weights match the marginals.
    """
    current_cells = (
        profiles.filter("region_rating_client IN (1, 2, 3)")
        .groupBy(*RAKING_MARGINS)
        .count()
        .collect()
    )
    targets = {
        margin: _count_by_margin(current_cells, margin) for margin in RAKING_MARGINS
    }
    eligible_history = filter_test_arms(history)
    for margin, counts in targets.items():
        eligible_history = eligible_history.filter(col(margin).isin(list(counts)))
    historical_totals = eligible_history.groupBy("arm", *RAKING_MARGINS).agg(
        count("*").alias("rows"),
        count_if(is_responder()).alias("responders"),
        F.sum(recovered_or_zero()).alias("money"),
    )
    historical_cells = sorted(historical_totals.collect())
    cells_by_arm = {
        arm: [cell for cell in historical_cells if cell.arm == arm] for arm in ARMS
    }
    outcomes = [
        (arm, *_compute_weighted_metrics(cells, targets))
        for arm, cells in cells_by_arm.items()
        if cells
    ]
    return create_small_df(history.sparkSession, outcomes, RAKED_OUTCOMES_SCHEMA)


def _count_by_margin(cells: Sequence[Row], margin: str) -> dict[object, int]:
    counts = Counter()
    for cell in cells:
        counts[cell[margin]] += cell["count"]
    return dict(sorted(counts.items()))


def _compute_weighted_metrics(
    cells: Sequence[Row], targets: Mapping[str, Mapping[object, int]]
) -> tuple:
    row_counts, responders, recovered = (
        np.array([cell[name] for cell in cells])
        for name in ("rows", "responders", "money")
    )
    total_rows = int(row_counts.sum())
    categories = [
        (margin, value) for margin, counts in targets.items() for value in counts
    ]
    indicators = np.array(
        [[cell[margin] == value for cell in cells] for margin, value in categories], int
    )
    target_counts = np.array([targets[margin][value] for margin, value in categories])
    cell_weights = rake(
        row_counts / total_rows,
        indicators,
        target_counts,
        target_counts.sum() // len(targets),
    )
    if cell_weights is None:
        return total_rows, None, None, None, None
    row_weights = cell_weights / row_counts
    return (
        total_rows,
        row_weights @ responders,
        row_weights @ recovered,
        1 / (row_weights @ cell_weights),
        total_rows * row_weights.max(),
    )
