"""Incremental effect of contact, compared with a no-contact holdout and with the strategy's planned effect."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from recoup.experiments.arms import filter_test_arms, is_responder, aggregate_per_arm
from recoup.experiments.cash import OUTCOME_PERIOD
from recoup.functions.numeric import money_sum, sample_variance
from recoup.functions.statistics import Z_95, ResponseTable
from recoup.functions.times import interval
from recoup.operators.skew import apply_per_key
from recoup.policy import ARMS, HOLDOUT
from recoup.schemas import LOAN_ID


def compute_gain_over_holdout(
    profiles: DataFrame,
    enrolments: DataFrame,
    attempts: DataFrame,
    repayments: DataFrame,
    period: timedelta = OUTCOME_PERIOD,
) -> DataFrame:
    """Compute the net gain per borrower over the holdout, with a 95% confidence interval, per bucket and contacted arm.

    Many borrowers pay without being contacted, so only this difference shows whether contacting a bucket is profitable.
    The gain is cash collected minus contact cost, both measured for ``period`` from each borrower's enrolment.
    """
    events = attempts.selectExpr(
        LOAN_ID, "attempted_at AS at", "attempt_id", "cost_amt"
    ).unionByName(
        repayments.selectExpr(LOAN_ID, "paid_at AS at", "payment_id", "amount"),
        allowMissingColumns=True,
    )

    def sum_cash_and_cost(loan_events: DataFrame) -> DataFrame:
        event_time = col("at")
        enrolled_at = col("enrolled_at")
        period_events = (
            loan_events.filter(
                (event_time >= enrolled_at)
                & (event_time < enrolled_at + interval(period))
            )
            .drop("at", "enrolled_at")
            .distinct()
        )
        return period_events.groupBy(LOAN_ID).agg(
            money_sum("amount").cast("double").alias("cash"),
            money_sum("cost_amt").cast("double").alias("cost"),
        )

    margin = col("cash") - col("cost")
    arm_stats = (
        enrolments.join(profiles.select(LOAN_ID, "dpd_bucket"), LOAN_ID)
        .join(
            apply_per_key(
                events,
                [LOAN_ID],
                sum_cash_and_cost,
                enrolments.select(LOAN_ID, "enrolled_at"),
            ),
            LOAN_ID,
            "left",
        )
        .fillna(0.0, ["cash", "cost"])
        .groupBy("dpd_bucket", "arm")
        .agg(
            count("*").alias("borrowers"),
            avg("cash").alias("cash_per_borrower"),
            avg("cost").alias("cost_per_borrower"),
            avg(margin).alias("margin"),
            (sample_variance(margin) / count("*")).alias("noise"),
        )
    )
    holdout_stats = F.max(
        when(col("arm") == HOLDOUT, struct("borrowers", "margin", "noise"))
    )
    gain = col("margin") - col("holdout.margin")
    margin_of_error = Z_95 * sqrt(col("noise") + col("holdout.noise"))
    return filter_test_arms(
        arm_stats.withColumn(
            "holdout", holdout_stats.over(Window.partitionBy("dpd_bucket"))
        )
    ).select(
        "dpd_bucket",
        "arm",
        "borrowers",
        coalesce("holdout.borrowers", lit(0)).alias("holdout_borrowers"),
        "cash_per_borrower",
        "cost_per_borrower",
        gain.alias("gain_per_borrower"),
        (gain - margin_of_error).alias("ci_low"),
        (gain + margin_of_error).alias("ci_high"),
    )


def backtest_factors(results: DataFrame) -> DataFrame:
    """Compare the planned and observed Treatment-to-Control response rate ratios per preferred channel and urgency.

    Treatment is compared with the Control borrowers who would have had the same channel and urgency.
    The 95% confidence interval for the ratio uses the Katz log method.
    """
    table = ResponseTable.from_counts()
    observed = col("observed_factor")
    planned = col("planned_factor")
    control_log_variance, treatment_log_variance = (
        try_divide(lit(1), f"{arm}_responders") - try_divide(lit(1), f"{arm}_rows")
        for arm in map(str.lower, ARMS)
    )
    error_factor = exp(Z_95 * sqrt(control_log_variance + treatment_log_variance))
    return (
        filter_test_arms(results)
        .groupBy("preferred_channel", "urgency_flag")
        .agg(
            *aggregate_per_arm("rows", count),
            *aggregate_per_arm("responders", count_if, is_responder()),
            *aggregate_per_arm("plan", F.max, "strategy_response_rate"),
        )
        .withColumn("planned_factor", try_divide("treatment_plan", "control_plan"))
        .withColumn(
            "observed_factor", try_divide(table.treatment_rate, table.control_rate)
        )
        .withColumns(
            {"ci_low": observed / error_factor, "ci_high": observed * error_factor}
        )
        .withColumn("plan_holds", planned.between(col("ci_low"), col("ci_high")))
        .drop("control_plan", "treatment_plan")
    )
