"""Inputs for the dialling system: borrowers to contact next and contact points to retire."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, count_if, when

from recoup.experiments.arms import filter_test_arms
from recoup.experiments.cash import settlement_amount, compute_net_paid
from recoup.experiments.design import with_strategy
from recoup.functions.numeric import money_sum, zero_if_null
from recoup.functions.times import interval, timestamp_ntz_literal
from recoup.operators.joins import lookup_join, materialize_unless_small
from recoup.policy import (
    CAP_PERIOD,
    CONTACT_CAP,
    FAILED,
    REACHED,
    RESPONSE_PERIOD,
    WRONG_PERSON,
)
from recoup.schemas import LOAN_ID, MONEY_TYPE

RESPONSE_COOLDOWN = timedelta(days=7)
RETIREMENT_FAILURE_THRESHOLD = 3

_CONTACT_KEYS = [LOAN_ID, "contact_point_id"]


def build_contact_plan(
    offers: DataFrame,
    enrolments: DataFrame,
    attempts: DataFrame,
    responses: DataFrame,
    repayments: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return the channel, window, offer and contact status at ``as_of`` for each Control and Treatment borrower.

    ``status`` is ``due`` or the first matching suppression reason: the debt is settled, the borrower responded
    recently, another attempt would exceed the cap, or they were reached and the response period is still open.
    Only recent attempts and responses are read, and records after ``as_of`` are ignored.
    """
    as_of_ts = timestamp_ntz_literal(as_of)

    def filter_recent(df: DataFrame, time_column: str, period: timedelta) -> DataFrame:
        return df.filter(
            (col(time_column) > as_of_ts - interval(period))
            & (col(time_column) <= as_of_ts)
        )

    is_awaiting_reply = (col("outcome") == REACHED) & (
        col("attempted_at") > as_of_ts - interval(RESPONSE_PERIOD)
    )
    attempt_stats = (
        filter_recent(attempts, "attempted_at", CAP_PERIOD)
        .groupBy(LOAN_ID)
        .agg(
            count_distinct("attempt_id").alias("recent_attempts"),
            bool_or(is_awaiting_reply).alias("awaited"),
        )
    )
    recent_responders = (
        filter_recent(responses, "responded_at", RESPONSE_COOLDOWN)
        .selectExpr(LOAN_ID, "true AS in_touch")
        .distinct()
    )
    roster = filter_test_arms(enrolments).filter(col("enrolled_at") <= as_of_ts)
    status = (
        when(col("net_paid") >= settlement_amount(), "settled")
        .when(col("in_touch"), "in touch")
        .when(col("recent_attempts") >= CONTACT_CAP, "at the cap")
        .when(col("awaited"), "awaiting reply")
        .otherwise("due")
    )
    return (
        with_strategy(offers.join(roster, LOAN_ID))
        .join(
            compute_net_paid(roster, repayments.filter(col("paid_at") <= as_of_ts)),
            LOAN_ID,
            "left",
        )
        .join(attempt_stats, LOAN_ID, "left")
        .join(recent_responders, LOAN_ID, "left")
        .select(
            LOAN_ID,
            "arm",
            "strategy_channel",
            "strategy_window",
            "strategy_offer",
            zero_if_null("net_paid").cast(MONEY_TYPE).alias("net_paid"),
            zero_if_null("recent_attempts").alias("recent_attempts"),
            status.alias("status"),
        )
    )


def find_contacts_to_retire(
    attempts: DataFrame, min_failures: int = RETIREMENT_FAILURE_THRESHOLD
) -> DataFrame:
    """Return each loan's contact points that reached the wrong person or failed at least ``min_failures`` times.

    Only attempts made since the contact point last reached the borrower are counted.
    """
    valid_attempts = attempts.dropna(subset=_CONTACT_KEYS)
    outcome = col("outcome")
    last_reached_at = col("last_reached_at")
    last_reached = (
        valid_attempts.filter(outcome == REACHED)
        .groupBy(*_CONTACT_KEYS)
        .agg(F.max("attempted_at").alias("last_reached_at"))
    )

    def count_failures(failed_attempts: DataFrame) -> DataFrame:
        return (
            failed_attempts.filter(
                last_reached_at.isNull() | (col("attempted_at") > last_reached_at)
            )
            .select(*_CONTACT_KEYS, last_reached_at, "attempt_id", outcome, "cost_amt")
            .distinct()
            .groupBy(*_CONTACT_KEYS, last_reached_at)
            .agg(
                count_if(outcome == FAILED).alias("failed"),
                count_if(outcome == WRONG_PERSON).alias("wrong_person"),
                money_sum("cost_amt").alias("wasted_cost"),
            )
        )

    failure_counts = lookup_join(
        valid_attempts.filter(outcome.isin(FAILED, WRONG_PERSON)),
        materialize_unless_small(last_reached),
        _CONTACT_KEYS,
        "left",
        then=count_failures,
    )
    return failure_counts.filter(
        (col("failed") >= min_failures) | (col("wrong_person") > 0)
    )
