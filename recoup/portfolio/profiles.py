"""Build borrower profiles from loan applications: delinquency bucket, risk tier, channel and contact window.

Apart from computing medians for imputation, every rule is row-level. Given precomputed medians, profiling
is a projection that needs no shuffle and also works on streaming DataFrames.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, try_divide, when

from recoup import policy
from recoup.functions.labels import argmax_label
from recoup.functions.numeric import (
    clamp,
    nan_as_null,
    round_half_even,
    replace_nan_with_null,
    zero_if_null,
)
from recoup.operators.order_statistics import exact_medians
from recoup.schemas import APPLICATIONS, BUREAU_SCORES, PROFILES, require_columns
from recoup.thresholds import DEFAULT_THRESHOLDS, RiskThresholds

FillValues = Mapping[str, float | None]

# Instalment and income are never imputed, because an estimate would determine the borrower's delinquency bucket.
PROFILE_IMPUTED_COLUMNS = (*BUREAU_SCORES, "cnt_fam_members")
IMPUTABLE_COLUMNS = (*PROFILE_IMPUTED_COLUMNS, "amt_goods_price")

AFFINITY_COLUMNS = {
    policy.CALL: "call_affinity_score",
    policy.SMS: "sms_affinity_score",
    policy.EMAIL: "email_affinity_score",
}

# Thresholds for delinquency buckets and contact windows, and scaling factors for affinity scores.
CURRENT_MIN_SCORE = 0.60
LATE_MAX_SCORE = 0.50
AFFORDABLE_MAX_DTI = 0.35
SHORT_TENURE_YEARS = 3
RURAL_RATING = 3
DAYS_PER_YEAR = 365
AGE_SCALE = 70
INCOME_SCALE = 200_000
TENURE_SCALE = 20


def build_profiles(
    applications: DataFrame,
    thresholds: RiskThresholds = DEFAULT_THRESHOLDS,
    fills: FillValues | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one profile per application, passing through the input columns listed in ``keep``.

    Missing values are imputed with the exact medians of ``applications`` unless ``fills`` is provided.
    """
    features = with_normalized_affinities(
        with_affinities(with_attributes(applications, fills))
    )
    labels = {
        "dpd_bucket": dpd_bucket(),
        "risk_tier": risk_tier(thresholds),
        "preferred_channel": argmax_label(AFFINITY_COLUMNS),
        "optimal_contact_window": contact_window(),
    }
    return features.withColumns(labels).select(*PROFILES, *keep)


def with_attributes(
    applications: DataFrame, fills: FillValues | None = None
) -> DataFrame:
    """Impute missing values and add the age, tenure, composite score and debt-to-income ratio used by the rules."""
    require_columns(applications.columns, APPLICATIONS, "the applications table")
    if fills is None:
        fills = exact_medians(applications, PROFILE_IMPUTED_COLUMNS)
    return impute_missing(applications, fills).withColumns(
        {
            "age_years": age_years(),
            "employment_years": employment_years(),
            "ext_score_avg": composite_score(),
            "dti": debt_to_income(),
        }
    )


def impute_missing(applications: DataFrame, fills: FillValues) -> DataFrame:
    """Replace null and NaN with the column's fill value, if it has one. Any other NaN becomes null."""
    valid_fills = {
        name: value
        for name, value in fills.items()
        if value is not None and not math.isnan(value)
    }
    cleaned = replace_nan_with_null(applications)
    return cleaned.fillna(valid_fills) if valid_fills else cleaned


def age_years() -> Column:
    return _days_to_years("days_birth")


def employment_years() -> Column:
    """Return years in the current job. A positive ``days_employed`` is a sentinel for not employed and maps to 0."""
    return when(col("days_employed") > 0, 0.0).otherwise(
        _days_to_years("days_employed")
    )


def composite_score() -> Column:
    """Return the mean of the non-null bureau scores."""
    non_null_count = reduce(
        operator.add, (isnotnull(name).cast("int") for name in BUREAU_SCORES)
    )
    return nan_as_null(try_divide(_sum_ignoring_nulls(BUREAU_SCORES), non_null_count))


def debt_to_income() -> Column:
    """Divide instalment by income. Zero income gives infinity, or null if the instalment is also zero."""
    instalment = col("amt_annuity")
    income = col("amt_income_total")
    ratio = when(income == 0, instalment * math.inf).otherwise(
        try_divide(instalment, income)
    )
    return nan_as_null(round_half_even(ratio, 4))


def dpd_bucket() -> Column:
    """Assign the days-past-due bucket, defaulting to 1-30 days when neither the current nor the late rules match."""
    target = col("target")
    score = col("ext_score_avg")
    dti = col("dti")
    is_late = (target == 1) & (score < LATE_MAX_SCORE)
    return (
        when((target == 0) & (score >= CURRENT_MIN_SCORE), policy.CURRENT)
        .when(is_late & (dti <= AFFORDABLE_MAX_DTI), policy.DPD_31_60)
        .when(is_late & (dti > AFFORDABLE_MAX_DTI), policy.DPD_61_90)
        .otherwise(policy.DPD_1_30)
    )


def risk_tier(thresholds: RiskThresholds = DEFAULT_THRESHOLDS) -> Column:
    """Assign Low, Medium or High risk from the composite score. A null score maps to Medium."""
    score = col("ext_score_avg")
    return (
        when(score >= thresholds.low_min_ext_score, policy.LOW)
        .when(score < thresholds.high_max_ext_score, policy.HIGH)
        .otherwise(policy.MEDIUM)
    )


def contact_window() -> Column:
    """Assign evening to long-tenure urban borrowers, morning to short-tenure or rural ones, and afternoon if unknown."""
    tenure = col("employment_years")
    rating = col("region_rating_client")
    return (
        when((tenure > SHORT_TENURE_YEARS) & (rating < RURAL_RATING), policy.EVENING)
        .when((tenure <= SHORT_TENURE_YEARS) | (rating == RURAL_RATING), policy.MORNING)
        .otherwise(policy.AFTERNOON)
    )


def with_affinities(borrowers: DataFrame) -> DataFrame:
    """Add channel affinity scores. Calls favour older, high-DTI borrowers, SMS younger ones, and email high income and tenure."""
    score = col("ext_score_avg")
    scaled_age = col("age_years") / AGE_SCALE
    clamped_dti = clamp("dti")
    scaled_income = clamp(col("amt_income_total") / INCOME_SCALE)
    scaled_tenure = clamp(col("employment_years") / TENURE_SCALE)
    # (weight, feature) pairs for each channel's weighted sum.
    channel_terms = {
        policy.CALL: [(0.40, scaled_age), (0.30, 1 - score), (0.30, clamped_dti)],
        policy.SMS: [(0.50, 1 - scaled_age), (0.30, score), (0.20, 1 - clamped_dti)],
        policy.EMAIL: [(0.40, scaled_income), (0.40, score), (0.20, scaled_tenure)],
    }
    return borrowers.withColumns(
        {
            AFFINITY_COLUMNS[channel]: round_half_even(
                reduce(operator.add, (w * feature for w, feature in terms)), 4
            )
            for channel, terms in channel_terms.items()
        }
    )


def with_normalized_affinities(borrowers: DataFrame) -> DataFrame:
    """Normalize each channel score by the sum of the borrower's non-null channel scores."""
    score_cols = tuple(AFFINITY_COLUMNS.values())
    total = _sum_ignoring_nulls(score_cols)
    return borrowers.withColumns(
        {
            name: nan_as_null(round_half_even(try_divide(name, total), 4))
            for name in score_cols
        }
    )


def _days_to_years(days_col: str) -> Column:
    return round_half_even(-col(days_col).cast("bigint") / DAYS_PER_YEAR, 1)


def _sum_ignoring_nulls(columns: Sequence[str]) -> Column:
    return reduce(operator.add, map(zero_if_null, columns))
