"""Validity checks for completed experiments. Review these before interpreting the results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    grouping,
    isnotnull,
    isnull,
    lit,
    sqrt,
    try_divide,
    when,
)

from recoup.experiments.arms import arm_difference, filter_test_arms, aggregate_per_arm
from recoup.functions.numeric import finite_or_null, nan_as_null, sample_variance
from recoup.policy import ARMS, TREATMENT
from recoup.schemas import LOAN_ID

COVARIATES = (
    "amt_credit",
    "amt_income_total",
    "age_years",
    "employment_years",
    "dti",
    "ext_score_avg",
    "cnt_fam_members",
    "region_rating_client",
)
# The two-sided critical z-score for p = 0.001, and the conventional limit for a standardized mean difference.
SRM_Z_THRESHOLD = 3.29
SMD_THRESHOLD = 0.1


def audit_integrity(history: DataFrame) -> DataFrame:
    """Count data quality issues per experiment.

    Covers invalid and inconsistent rows, and borrowers that are duplicated, in both arms or in several experiments.
    """
    amount = nan_as_null("amount_recovered")
    row_conditions = {
        "total_rows": lit(True),
        "null_id_rows": isnull(LOAN_ID),
        "unknown_arm_rows": isnull("arm") | ~col("arm").isin(*ARMS),
        "missing_outcome_rows": isnull("responded") | amount.isNull(),
        "paid_silent_rows": (col("responded") == 0) & (amount > 0),
    }
    borrower_conditions = {
        "borrowers": lit(True),
        "repeated_borrowers": col("total_rows") > 1,
        "crossed_borrowers": (col("control_rows") > 0) & (col("treatment_rows") > 0),
        "shared_borrowers": col("experiments") > 1,
    }
    # After this aggregation, each loan ID (including null) has at most one row per experiment.
    memberships = (
        history.groupBy("experiment_id", LOAN_ID)
        .agg(
            *aggregate_per_arm("rows", count),
            *(
                count_if(condition).alias(name)
                for name, condition in row_conditions.items()
            ),
        )
        .withColumn("experiments", count("*").over(Window.partitionBy(LOAN_ID)))
    )
    return memberships.groupBy("experiment_id").agg(
        *(F.sum(name).alias(name) for name in row_conditions),
        *(
            count_if(isnotnull(LOAN_ID) & condition).alias(name)
            for name, condition in borrower_conditions.items()
        ),
    )


def check_sample_ratios(history: DataFrame, experiments: DataFrame) -> DataFrame:
    """Test each experiment for sample ratio mismatch against its planned Treatment share, overall and per bucket."""
    keys = ["experiment_id", "dpd_bucket"]
    counts = (
        filter_test_arms(history)
        .groupingSets([keys, ["experiment_id"]], *keys)
        .agg(
            (grouping("dpd_bucket") == 1).alias("is_total"),
            count("*").alias("total_rows"),
            count_if(col("arm") == TREATMENT).alias("treatment_rows"),
        )
    )
    planned_shares = experiments.select(
        "experiment_id", nan_as_null("treatment_share").alias("planned_share")
    )
    share = col("planned_share")
    expected = when((share > 0) & (share < 1), col("total_rows") * share)
    z = try_divide(col("treatment_rows") - expected, sqrt(expected * (1 - share)))
    return (
        counts.join(planned_shares, "experiment_id", "left")
        .select(
            "experiment_id",
            "is_total",
            "dpd_bucket",
            "total_rows",
            "treatment_rows",
            share,
            z.alias("z_score"),
        )
        .withColumn("mismatch", F.abs("z_score") > SRM_Z_THRESHOLD)
    )


def check_covariate_balance(
    history: DataFrame, covariates: Sequence[str] = COVARIATES
) -> DataFrame:
    """Compute the standardized mean difference between arms per experiment and covariate, and flag imbalances."""
    agg_funcs = {"n": count, "mean": avg, "variance": sample_variance}
    pooled_stddev = sqrt((col("control_variance") + col("treatment_variance")) / 2)
    return (
        filter_test_arms(history)
        .unpivot(["experiment_id", "arm"], list(covariates), "covariate", "value")
        .withColumn("value", finite_or_null("value"))
        .groupBy("experiment_id", "covariate")
        .agg(
            *(
                column
                for name, agg_func in agg_funcs.items()
                for column in aggregate_per_arm(name, agg_func, "value")
            )
        )
        .withColumn("std_difference", try_divide(arm_difference("mean"), pooled_stddev))
        .withColumn("imbalanced", F.abs("std_difference") > SMD_THRESHOLD)
        .drop("control_variance", "treatment_variance")
    )
