"""Human-readable explanations of each borrower's offer, for agents and auditors."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from recoup import policy
from recoup.functions.numeric import nan_as_null, replace_nan_with_null
from recoup.operators.order_statistics import exact_medians
from recoup.portfolio import profiles
from recoup.portfolio.offers import lookup_offer
from recoup.schemas import BUREAU_SCORES, LOAN_ID
from recoup.thresholds import DEFAULT_THRESHOLDS, RiskThresholds


def explain_offers(
    applications: DataFrame, thresholds: RiskThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each borrower's offer with the reasons for their DPD bucket and risk tier.

    ``filled_scores`` counts the bureau scores imputed with the median. ``rests_on_fill`` flags offers for
    review: those that would differ if only the borrower's reported scores were used, without imputation.
    """
    offer = lookup_offer(profiles.dpd_bucket(), profiles.risk_tier(thresholds))
    missing_count = reduce(
        operator.add, (nan_as_null(name).isNull().cast("int") for name in BUREAU_SCORES)
    )
    reported = replace_nan_with_null(applications).withColumns(
        {"own_score": profiles.composite_score(), "filled_scores": missing_count}
    )
    classified = profiles.with_attributes(
        reported, exact_medians(applications, BUREAU_SCORES)
    ).withColumns(
        {
            "dpd_bucket": profiles.dpd_bucket(),
            "risk_tier": profiles.risk_tier(thresholds),
            "offer": offer,
        }
    )

    bucket, tier, target, score = (
        col(name) for name in (*policy.SEGMENT, "target", "ext_score_avg")
    )
    late_prefix = (
        f"payment difficulties, score below {profiles.LATE_MAX_SCORE:g}, instalment"
    )
    bucket_reason = (
        when(
            bucket == policy.CURRENT,
            f"no payment difficulties, score at least {profiles.CURRENT_MIN_SCORE:g}",
        )
        .when(
            bucket == policy.DPD_31_60,
            f"{late_prefix} at most {profiles.AFFORDABLE_MAX_DTI:.0%} of income",
        )
        .when(
            bucket == policy.DPD_61_90,
            f"{late_prefix} above {profiles.AFFORDABLE_MAX_DTI:.0%} of income",
        )
        .when(
            (target == 0) & score.isNotNull(),
            f"no payment difficulties, score below {profiles.CURRENT_MIN_SCORE:g}",
        )
        .when(
            (target == 1) & (score >= profiles.LATE_MAX_SCORE),
            f"payment difficulties, score at least {profiles.LATE_MAX_SCORE:g}",
        )
        .otherwise("too little is known")
    )
    tier_reason = (
        when(tier == policy.LOW, f"score at least {thresholds.low_min_ext_score:g}")
        .when(tier == policy.HIGH, f"score below {thresholds.high_max_ext_score:g}")
        .when(score.isNull(), "no score")
        .otherwise(
            f"score from {thresholds.high_max_ext_score:g} to below {thresholds.low_min_ext_score:g}"
        )
    )
    return (
        classified.withColumns(
            {"bucket_reason": bucket_reason, "tier_reason": tier_reason}
        )
        .withColumn("ext_score_avg", col("own_score"))
        .withColumn("rests_on_fill", offer != col("offer"))
        .select(
            LOAN_ID,
            "offer.*",
            bucket,
            "bucket_reason",
            tier,
            "tier_reason",
            "filled_scores",
            "rests_on_fill",
        )
    )
