"""Hypothesis tests and confidence intervals for completed experiments.

Only rows whose arm is exactly Control or Treatment are used. A missing outcome is treated as no response
and zero recovery, and undefined statistics are null.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    sqrt,
    try_divide,
    when,
)

from recoup.experiments.arms import (
    arm_difference,
    filter_test_arms,
    is_responder,
    aggregate_per_arm,
    recovered_or_zero,
    count_responses,
)
from recoup.functions.numeric import round_half_even, sample_variance, sum_or_zero
from recoup.functions.statistics import (
    CHI_SQUARE_95,
    Z_95,
    Z_POWER_80,
    ResponseTable,
    chi_square_p_value,
)
from recoup.operators.ordered import cumulative_sums
from recoup.policy import CONTROL, SEGMENT, TREATMENT

_ROW_COUNT_COLUMNS = ("control_rows", "treatment_rows")
_RESPONDER_COUNT_COLUMNS = ("control_responders", "treatment_responders")


def build_scorecard(history: DataFrame, experiments: DataFrame) -> DataFrame:
    """Compute each experiment's response lift and chi-square test, with a Benjamini-Hochberg correction."""
    # These unpartitioned windows process only one row per experiment. Ties share the highest rank and the same q-value.
    num_tests = count("p").over(Window.partitionBy())
    rank = count("p").over(Window.orderBy("p"))
    q_value = when(isnotnull("p"), F.min("scaled_p").over(Window.orderBy(desc("p"))))
    table = ResponseTable.from_counts()
    return (
        count_responses(history, "experiment_id")
        .join(experiments.select("experiment_id", "title"), "experiment_id", "left")
        .withColumns({"lift_pp": 100 * table.lift, "chi2_statistic": table.chi_square})
        .withColumn("p", chi_square_p_value("chi2_statistic"))
        .withColumn("scaled_p", try_divide(col("p") * num_tests, rank))
        .withColumns(
            {"p_value": round_half_even("p", 6), "q_value": round_half_even(q_value, 6)}
        )
        .select(
            "experiment_id",
            "title",
            *_ROW_COUNT_COLUMNS,
            "lift_pp",
            "chi2_statistic",
            "p_value",
            "q_value",
        )
    )


def compute_lift_by_segment(history: DataFrame) -> DataFrame:
    """Compute the response lift per bucket and tier, its 95% CI, and the sample size per arm needed to detect it."""
    table = ResponseTable.from_counts()
    control_rate = col("control_rate")
    treatment_rate = col("treatment_rate")
    lift = col("lift")
    margin_of_error = Z_95 * sqrt(table.lift_variance)
    variance_sum = control_rate * (1 - control_rate) + treatment_rate * (
        1 - treatment_rate
    )
    required_sample_size = try_divide(
        (Z_95 + Z_POWER_80) ** 2 * variance_sum, lift * lift
    )
    return (
        count_responses(history.dropna(subset=SEGMENT), *SEGMENT)
        .withColumns(
            {
                "control_rate": table.control_rate,
                "treatment_rate": table.treatment_rate,
                "lift": table.lift,
            }
        )
        .withColumns(
            {
                "ci_low": lift - margin_of_error,
                "ci_high": lift + margin_of_error,
                "needed_per_arm": required_sample_size,
            }
        )
        .drop(*_RESPONDER_COUNT_COLUMNS)
    )


def run_cmh_test(history: DataFrame) -> DataFrame:
    """Run the Cochran-Mantel-Haenszel test per experiment, stratified by bucket, with crude and adjusted odds ratios.

    Odds ratios on opposite sides of 1 indicate Simpson's paradox.
    """
    stratum = ResponseTable.from_counts()
    pooled = ResponseTable.from_counts(
        *(F.sum(name) for name in (*_ROW_COUNT_COLUMNS, *_RESPONDER_COUNT_COLUMNS))
    )
    # A stratum with only one arm gets a null size, which excludes it from every sum below.
    size = when((col("control_rows") > 0) & (col("treatment_rows") > 0), stratum.total)
    deviation = F.sum((stratum.favours_treatment - stratum.favours_control) / size)
    variance = F.sum(stratum.margin_product / (size * size * (size - 1)))
    adjusted_odds_ratio = try_divide(
        F.sum(stratum.favours_treatment / size), F.sum(stratum.favours_control / size)
    )
    return (
        count_responses(history, "experiment_id", "dpd_bucket")
        .groupBy("experiment_id")
        .agg(
            count(size).alias("strata"),
            try_divide(pooled.favours_treatment, pooled.favours_control).alias(
                "crude_odds_ratio"
            ),
            adjusted_odds_ratio.alias("adjusted_odds_ratio"),
            try_divide(deviation * deviation, variance).alias("cmh_statistic"),
        )
        .withColumn("significant_at_95", col("cmh_statistic") > CHI_SQUARE_95)
    )


def run_welch_test(history: DataFrame) -> DataFrame:
    """Run Welch's t-test on the mean amount recovered per experiment. The arms may have unequal sizes."""
    amount = recovered_or_zero()
    difference = col("mean_difference")
    std_error = col("std_error")
    control_mean_variance = try_divide("control_variance", "control_rows")
    treatment_mean_variance = try_divide("treatment_variance", "treatment_rows")
    result_columns = {
        "welch_t": try_divide(difference, std_error),
        "ci_low": difference - Z_95 * std_error,
        "ci_high": difference + Z_95 * std_error,
        "incremental_recovery": difference * col("treatment_rows"),
    }
    return (
        filter_test_arms(history)
        .groupBy("experiment_id")
        .agg(
            *aggregate_per_arm("rows", count),
            *aggregate_per_arm("mean", avg, amount),
            *aggregate_per_arm("variance", sample_variance, amount),
        )
        .withColumns(
            {
                "mean_difference": arm_difference("mean"),
                "std_error": sqrt(control_mean_variance + treatment_mean_variance),
            }
        )
        .withColumns(result_columns)
        .drop("control_variance", "treatment_variance")
    )


def run_mann_whitney_test(history: DataFrame) -> DataFrame:
    """Return one row with the exact Mann-Whitney U statistic of the amounts recovered and its tie-corrected z-score."""
    observations = filter_test_arms(history).select(
        recovered_or_zero().alias("amount"),
        (col("arm") == CONTROL).cast("int").alias("control"),
        (col("arm") == TREATMENT).cast("int").alias("treatment"),
    )
    tie_count = (col("control") + col("treatment")).cast("double")
    sums = cumulative_sums(observations, [], ["amount"], ["control", "treatment"]).agg(
        sum_or_zero("control").alias("control_rows"),
        sum_or_zero("treatment").alias("treatment_rows"),
        F.sum(col("treatment") * (col("control_so_far") - col("control") / 2)).alias(
            "wins"
        ),
        F.sum(tie_count * tie_count * tie_count - tie_count).alias("tie_term"),
        count("*").alias("amounts"),
    )
    control_rows, treatment_rows = (
        col(name).cast("double") for name in _ROW_COUNT_COLUMNS
    )
    num_pairs = control_rows * treatment_rows
    num_rows = control_rows + treatment_rows
    u_statistic = when(num_pairs > 0, col("wins"))
    variance = when(
        col("amounts") > 1,
        num_pairs
        / 12
        * (num_rows + 1 - try_divide("tie_term", num_rows * (num_rows - 1))),
    )
    return sums.select(
        *_ROW_COUNT_COLUMNS,
        u_statistic.alias("u_statistic"),
        try_divide(u_statistic, num_pairs).alias("win_probability"),
        try_divide(u_statistic - num_pairs / 2, sqrt(variance)).alias("z_score"),
    )


def decompose_lift(history: DataFrame) -> DataFrame:
    """Decompose each bucket's lift per borrower into a response rate effect and an amount-per-responder effect."""
    totals = (
        filter_test_arms(history.dropna(subset="dpd_bucket"))
        .groupBy("dpd_bucket")
        .agg(
            *aggregate_per_arm("rows", count),
            *aggregate_per_arm("responders", count_if, is_responder()),
            *aggregate_per_arm("amount", F.sum, recovered_or_zero()),
        )
        .filter("control_responders > 0 AND treatment_responders > 0")
    )
    return totals.selectExpr(
        "dpd_bucket",
        "control_responders / control_rows AS control_rate",
        "treatment_responders / treatment_rows AS treatment_rate",
        "control_amount / control_responders AS control_efficiency",
        "treatment_amount / treatment_responders AS treatment_efficiency",
        "(treatment_rate - control_rate) * control_efficiency AS response_effect",
        "treatment_rate * (treatment_efficiency - control_efficiency) AS efficiency_effect",
        "treatment_amount / treatment_rows - control_amount / control_rows AS lift_per_borrower",
    )
