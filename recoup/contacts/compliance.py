"""Compliance checks for strategy adherence, contact frequency caps and contact after settlement."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, explode, lit, when

from recoup.experiments.arms import filter_test_arms
from recoup.experiments.cash import settlement_amount
from recoup.experiments.design import with_strategy
from recoup.experiments.roster import deduplicate_since_enrolment
from recoup.functions.labels import normalize_label, contact_window
from recoup.functions.numeric import money_sum, sum_or_zero
from recoup.functions.times import interval
from recoup.operators.joins import materialize_unless_small
from recoup.operators.ordered import OrderedGroups, RunningSum
from recoup.operators.skew import apply_per_key
from recoup.policy import CAP_PERIOD, CONTACT_CAP, STANDARD_STRATEGY, ContactStrategy
from recoup.schemas import LOAN_ID
from recoup.sources.workspace import materialize


def compute_adherence(
    offers: DataFrame,
    enrolments: DataFrame,
    attempts: DataFrame,
    strategy: ContactStrategy = STANDARD_STRATEGY,
) -> DataFrame:
    """Count the attempts since enrolment that match the strategy, by arm and prescribed channel and window."""
    group_keys = ["arm", "strategy_channel", "strategy_window"]
    borrowers = materialize_unless_small(
        with_strategy(
            offers.join(filter_test_arms(enrolments), LOAN_ID), strategy
        ).select(LOAN_ID, "enrolled_at", *group_keys)
    )
    on_channel = col("on_channel")
    in_window = col("in_window")
    counts = {
        "attempts": F.count("*"),
        "on_channel": count_if(on_channel),
        "in_window": count_if(in_window),
        "on_plan": count_if(on_channel & in_window),
    }

    def count_per_loan(made: DataFrame) -> DataFrame:
        flagged = made.filter("attempted_at >= enrolled_at").select(
            LOAN_ID,
            *group_keys,
            "attempt_id",
            (normalize_label("channel") == col("strategy_channel")).alias("on_channel"),
            (contact_window("attempted_at") == col("strategy_window")).alias(
                "in_window"
            ),
        )
        return (
            flagged.distinct()
            .groupBy(LOAN_ID, *group_keys)
            .agg(*(count.alias(name) for name, count in counts.items()))
        )

    return (
        apply_per_key(attempts, [LOAN_ID], count_per_loan, borrowers)
        .unionByName(borrowers, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.count("enrolled_at").alias("borrowers"),
            *(sum_or_zero(name).alias(name) for name in counts),
            count_if(col("on_plan") < col("attempts")).alias("off_plan_borrowers"),
        )
    )


def find_cap_breaches(
    attempts: DataFrame, cap: int = CONTACT_CAP, period: timedelta = CAP_PERIOD
) -> DataFrame:
    """Return loans with more than ``cap`` attempts in any rolling ``period``, with breach counts and timestamps.

    Each attempt adds 1 at its timestamp and subtracts 1 one period later. The rolling count is then a
    running sum, whose cost does not depend on the number of attempts in the window.
    """
    events = attempts.dropna(subset=LOAN_ID).selectExpr(
        LOAN_ID, "attempt_id", "attempted_at AS at", "true AS is_attempt"
    )
    # On equal timestamps, expiry events sort before new attempts.
    timelines = OrderedGroups.sampled_from(events, [LOAN_ID], ["at", "is_attempt"])
    return timelines.per_group(
        events, partial(_summarize_rolling_attempts, cap=cap, period=period)
    ).filter(col("peak_load") > cap)


def _summarize_rolling_attempts(
    made: DataFrame, timelines: OrderedGroups, cap: int, period: timedelta
) -> DataFrame:
    is_attempt = col("is_attempt")
    event_time = col("at")
    count = col("count")
    timeline = (
        made.groupBy(LOAN_ID, "at")
        .agg(count_distinct("attempt_id").alias("count"))
        .withColumn("is_attempt", explode(lit([False, True])))
        .withColumn(
            "at", when(is_attempt, event_time).otherwise(event_time + interval(period))
        )
    )
    over_cap = col("load") > cap
    return (
        timelines.scan(
            timeline, {"load": RunningSum(when(is_attempt, count).otherwise(-count))}
        )
        .filter(is_attempt)
        .groupBy(LOAN_ID)
        .agg(
            F.sum(count).alias("attempts"),
            F.sum(when(over_cap, count)).alias("breaches"),
            F.max("load").alias("peak_load"),
            F.min(when(over_cap, event_time)).alias("first_breach_at"),
            F.max(when(over_cap, event_time)).alias("last_breach_at"),
        )
    )


def find_attempts_while_settled(
    enrolments: DataFrame,
    applications: DataFrame,
    attempts: DataFrame,
    repayments: DataFrame,
) -> DataFrame:
    """Return loans that were contacted while their net payments since enrolment covered the settlement amount.

    A payment reversal can reopen the debt, after which contact is allowed again.
    """
    # Few loans are paid in full, so prefilter before building timelines. Duplicates can only inflate this upper bound.
    gross_payments = (
        repayments.filter("amount > 0")
        .groupBy(LOAN_ID)
        .agg(F.sum("amount").alias("at_most"))
    )
    debts = enrolments.join(
        applications.select(LOAN_ID, settlement_amount().alias("debt")), LOAN_ID
    )
    candidates = materialize_unless_small(
        debts.join(gross_payments, LOAN_ID).filter("at_most >= debt").drop("at_most")
    )
    events = attempts.selectExpr(
        LOAN_ID,
        "attempted_at AS at",
        "false AS is_payment",
        "attempt_id AS id",
        "cost_amt",
    )
    events = events.unionByName(
        repayments.selectExpr(
            LOAN_ID, "paid_at AS at", "true AS is_payment", "payment_id AS id", "amount"
        ),
        allowMissingColumns=True,
    )
    candidate_events = materialize(
        deduplicate_since_enrolment(events, candidates, "at")
    )
    return (
        OrderedGroups.sampled_from(
            candidate_events, [LOAN_ID], ["at", "is_payment", "id"]
        )
        .scan(candidate_events, {"balance": RunningSum("amount")})
        .filter("NOT is_payment AND balance >= debt")
        .groupBy(LOAN_ID, "arm")
        .agg(
            F.count("*").alias("attempts"),
            money_sum("cost_amt").alias("contact_cost"),
            F.min("at").alias("first_attempt_at"),
            F.max("at").alias("last_attempt_at"),
        )
    )
