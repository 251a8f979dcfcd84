"""Learn an offer matrix from the recovery results of completed experiments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    when,
)

from recoup.experiments.arms import filter_test_arms
from recoup.functions.numeric import clamp, replace_nan_with_null, zero_if_null
from recoup.operators.latest import latest_per_key
from recoup.policy import (
    BUCKETS,
    CONTROL,
    SEGMENT,
    STANDARD_OFFERS,
    TIERS,
    TREATMENT,
    OfferPolicy,
)
from recoup.portfolio.offers import lookup_offer
from recoup.sources.frames import create_small_df

POLICY_NAME = "learned"
MIN_EVIDENCE_ROWS = 30
# The z-score of a one-sided 95% bound, and the Control sample size at which an experiment's baseline effect is shrunk by half.
LOWER_BOUND_Z = 1.645
LEVEL_PRIOR_ROWS = 200

_OPTION_COLUMNS = ("offer_type", "discount_pct")


def learn_offer_matrix(
    history: DataFrame,
    current_policy: OfferPolicy = STANDARD_OFFERS,
    min_rows: int = MIN_EVIDENCE_ROWS,
) -> DataFrame:
    """Return one row per bucket and tier, with the draft offer matrix columns followed by supporting statistics.

    Each segment gets the offer and discount whose recovery rate (share of credit recovered) has the highest lower
    confidence bound, which penalizes small samples. It falls back to the ``current_policy`` offer if no option has
    ``min_rows`` observations, and always keeps the current urgency. ``current_share`` is the current offer's recovery rate.
    """
    segments = create_small_df(
        history.sparkSession,
        [(bucket, tier) for bucket in BUCKETS for tier in TIERS],
        dict.fromkeys(SEGMENT, "string"),
    ).withColumn("current", lookup_offer(*SEGMENT, current_policy))
    is_current = expr(
        "offer_type = current.offer_type AND discount_pct = current.discount_pct"
    )
    current_share = F.max(when(is_current, col("recovered_share"))).over(
        Window.partitionBy(*SEGMENT)
    )
    options = _mean_recovery_by_option(history, current_policy).filter(
        col("evidence_rows") >= min_rows
    )
    candidates = segments.join(options, list(SEGMENT), "left").withColumn(
        "current_share", current_share
    )
    return latest_per_key(
        candidates, SEGMENT, ["share_lower_bound", *_OPTION_COLUMNS]
    ).select(
        lit(POLICY_NAME).alias("policy_name"),
        *SEGMENT,
        *(coalesce(name, f"current.{name}").alias(name) for name in _OPTION_COLUMNS),
        "current.urgency_flag",
        isnotnull("evidence_rows").alias("is_learned"),
        zero_if_null("evidence_rows").alias("evidence_rows"),
        "recovered_share",
        "share_lower_bound",
        "current_share",
    )


def _mean_recovery_by_option(
    history: DataFrame, current_policy: OfferPolicy
) -> DataFrame:
    """Return the mean share of credit recovered per segment, known offer and discount, counting non-response as 0.

    Only Treatment rows are compared, because they all received the tailored contact strategy. Control is the same
    in every experiment, so it is used to estimate each experiment's baseline effect, which is then subtracted.
    """
    share = clamp(try_divide("amount_recovered", "amt_credit"))
    trial_stats = (
        replace_nan_with_null(filter_test_arms(history))
        .filter("amt_credit > 0 AND amount_recovered IS NOT NULL")
        .groupBy(
            "experiment_id",
            "arm",
            *SEGMENT,
            col("strategy_offer").alias("offer_type"),
            "discount_pct",
        )
        .agg(
            count("*").alias("rows"),
            F.sum(share).alias("total"),
            F.sum(share * share).alias("squares"),
        )
    )
    control_rows, control_total = (
        when(col("arm") == CONTROL, col(name)) for name in ("rows", "total")
    )
    by_segment = Window.partitionBy(*SEGMENT)
    by_experiment = Window.partitionBy("experiment_id")
    residual = control_total - control_rows * F.sum(control_total).over(
        by_segment
    ) / F.sum(control_rows).over(by_segment)
    baseline_effect = F.sum("surplus").over(by_experiment) / (
        F.sum(control_rows).over(by_experiment) + LEVEL_PRIOR_ROWS
    )

    row_count = F.sum("rows")
    mean = F.sum(col("total") - col("rows") * col("level")) / row_count
    variance = F.abs(F.sum("squares") / row_count - (F.sum("total") / row_count) ** 2)
    return (
        trial_stats.withColumn("surplus", residual)
        .withColumn("level", zero_if_null(baseline_effect))
        .filter(
            (col("arm") == TREATMENT)
            & col("offer_type").isin(*current_policy.rates)
            & isnotnull("discount_pct")
        )
        .groupBy(*SEGMENT, *_OPTION_COLUMNS)
        .agg(
            row_count.alias("evidence_rows"),
            mean.alias("recovered_share"),
            (mean - LOWER_BOUND_Z * sqrt(variance / row_count)).alias(
                "share_lower_bound"
            ),
        )
    )
