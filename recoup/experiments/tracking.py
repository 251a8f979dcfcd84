"""Response metrics over time for the running experiment."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    desc,
    exp,
    explode,
    isnull,
    lead,
    least,
    lit,
    ln,
    nullifzero,
    product,
    sequence,
    sqrt,
)

from recoup.experiments.arms import filter_test_arms, aggregate_per_arm, count_responses
from recoup.experiments.roster import with_first_response
from recoup.functions.statistics import ResponseTable
from recoup.functions.times import truncate_to_day, interval, full_periods_between


def compute_cumulative_lift(enrolments: DataFrame, responses: DataFrame) -> DataFrame:
    """Return cumulative enrolments and responders per arm for each day, with the lift and chi-square statistic."""
    events = (
        with_first_response(filter_test_arms(enrolments), responses)
        .selectExpr(
            "arm",
            "stack(2, false, date(enrolled_at), true, date(first_response_at)) AS (is_response, day)",
        )
        .dropna()
    )
    is_response = col("is_response")
    daily_counts = events.groupBy("day").agg(
        *aggregate_per_arm("enrolled", count_if, ~is_response),
        *aggregate_per_arm("responders", count_if, is_response)
    )
    # The unpartitioned window only sees one row per day. Rows are forward-filled over days with no events.
    day_window = Window.orderBy("day")
    count_cols = daily_counts.columns[1:]
    table = ResponseTable.from_counts(*count_cols)
    return (
        daily_counts.withColumns(
            {name: F.sum(name).over(day_window) for name in count_cols}
        )
        .withColumn(
            "last_day", coalesce(date_sub(lead("day").over(day_window), 1), "day")
        )
        .select(explode(sequence("day", "last_day")).alias("as_of"), *count_cols)
        .withColumns({"lift_pp": 100 * table.lift, "chi2_statistic": table.chi_square})
    )


def run_sequential_test(
    enrolments: DataFrame,
    responses: DataFrame,
    period: timedelta = timedelta(days=14),
    plausible_lift: float = 0.05,
    alpha: float = 0.05,
) -> DataFrame:
    """Compute an always-valid p-value and confidence interval for the response lift.

    Stopping as soon as a chi-square test is significant inflates the false positive rate. This uses the mixture
    sequential probability ratio test (Johari, Koomen, Pekelis and Walsh, 2017), most sensitive to lifts near
    ``plausible_lift``. Returns one row for each day on which at least one borrower's response ``period`` ended.
    """
    period_end = col("enrolled_at") + interval(period)
    matured = filter_test_arms(enrolments).filter(
        period_end <= responses.agg(F.max("responded_at")).scalar()
    )
    outcomes = with_first_response(matured, responses).select(
        "arm",
        truncate_to_day(period_end).alias("as_of"),
        (col("first_response_at") <= period_end).cast("int").alias("responded"),
    )
    daily_counts = count_responses(outcomes, "as_of")

    table = ResponseTable.from_counts()
    lift, variance = col("lift"), col("noise")
    variance_ratio = 1 + plausible_lift**2 / variance
    null_likelihood_ratio = sqrt(variance_ratio) * exp(
        lift * lift / (2 * variance) * (1 / variance_ratio - 1)
    )
    margin = sqrt(variance / (1 - 1 / variance_ratio) * ln(variance_ratio / alpha**2))
    # The unpartitioned window only sees one row per day.
    day_window = Window.orderBy("as_of")
    return (
        daily_counts.withColumns(
            {name: F.sum(name).over(day_window) for name in daily_counts.columns[1:]}
        )
        .withColumns({"lift": table.lift, "noise": nullifzero(table.lift_variance)})
        .select(
            "as_of",
            "control_rows",
            "treatment_rows",
            (100 * lift).alias("lift_pp"),
            (100 * (lift - margin)).alias("ci_low_pp"),
            (100 * (lift + margin)).alias("ci_high_pp"),
            F.min(least(null_likelihood_ratio, lit(1.0)))
            .over(day_window)
            .alias("p_value"),
        )
        .withColumn("can_stop", col("p_value") < alpha)
    )


def compute_response_curve(enrolments: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier cumulative response probability per arm, by whole days since enrolment.

    Non-responders are censored at the latest timestamp in either table, so recent enrolments don't count as refusals.
    """
    event_times = (
        enrolments.select("enrolled_at")
        .union(responses.select("responded_at"))
        .toDF("seen_at")
    )
    observed_until = coalesce(
        "first_response_at", event_times.agg(F.max("seen_at")).scalar()
    )
    is_censored = isnull("first_response_at")
    daily_counts = (
        with_first_response(enrolments, responses)
        .withColumn(
            "day_no",
            full_periods_between("enrolled_at", observed_until, timedelta(days=1)).cast(
                "int"
            ),
        )
        .groupBy("arm", "day_no")
        .agg(
            count_if(~is_censored).alias("responders"),
            count_if(is_censored).alias("censored"),
        )
    )
    arm_window = Window.partitionBy("arm")
    at_risk = F.sum(col("responders") + col("censored")).over(
        arm_window.orderBy(desc("day_no"))
    )
    survival_probability = product(1 - col("responders") / col("at_risk")).over(
        arm_window.orderBy("day_no")
    )
    risk_sets = daily_counts.select(
        "arm", "day_no", at_risk.alias("at_risk"), "responders", "censored"
    )
    return risk_sets.withColumn("response_probability", 1 - survival_probability)
