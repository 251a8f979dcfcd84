"""Build the results table from borrower offers: arm, contact strategy, response and amount recovered."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from recoup.functions.labels import typed_literal
from recoup.functions.numeric import clamp
from recoup.operators.sampling import with_stratified_sample_flag
from recoup.policy import (
    ARMS,
    CONTROL,
    SEED,
    STANDARD_STRATEGY,
    TREATMENT,
    ContactStrategy,
)
from recoup.schemas import LOAN_ID, RESULTS


def assign_arms(
    borrowers: DataFrame,
    fraction: float = 0.5,
    seed: int = SEED,
    strata: Sequence[str] = ("dpd_bucket",),
    purpose: str = "arm",
) -> DataFrame:
    """Assign exactly ``floor(n * fraction)`` of each stratum to Treatment and the rest to Control.

    Assignment depends only on the loan IDs, ``purpose`` and ``seed``. Adding borrowers can reassign
    existing ones, so a live experiment persists its assignments in a roster.
    """
    flagged = with_stratified_sample_flag(
        borrowers, LOAN_ID, strata, fraction, purpose, seed
    )
    return flagged.withColumn(
        "arm", when(col("picked"), TREATMENT).otherwise(CONTROL)
    ).drop("picked")


def with_strategy(
    assigned: DataFrame, strategy: ContactStrategy = STANDARD_STRATEGY
) -> DataFrame:
    """Add each borrower's channel, window, offer and planned response rate: fixed in Control, otherwise tailored."""
    channel_gain = coalesce(
        typed_literal(dict(strategy.channel_gain), "map<string, double>")[
            col("preferred_channel")
        ],
        lit(strategy.unknown_channel_gain),
    )
    urgency_bonus = when(col("urgency_flag"), strategy.urgency_bonus).otherwise(0.0)
    tailored_rate = (
        strategy.control_response_rate * channel_gain * strategy.timing_gain
        + urgency_bonus
    )
    strategy_columns = {
        "strategy_channel": (strategy.control_channel, col("preferred_channel")),
        "strategy_window": (strategy.control_window, col("optimal_contact_window")),
        "strategy_offer": (strategy.control_offer, col("offer_type")),
        "strategy_response_rate": (
            strategy.control_response_rate,
            clamp(tailored_rate, high=strategy.max_response_rate),
        ),
    }
    is_control = col("arm") == CONTROL
    return assigned.withColumns(
        {
            name: when(is_control, fixed).otherwise(tailored)
            for name, (fixed, tailored) in strategy_columns.items()
        }
    )


def with_logged_responses(planned: DataFrame, responses: DataFrame) -> DataFrame:
    """Set ``responded`` to 1 for loans that appear anywhere in the response log."""
    responders = responses.select(LOAN_ID).distinct().withColumn("responded", lit(1))
    return planned.join(responders, LOAN_ID, "left").fillna({"responded": 0})


def with_responses_since_enrolment(
    planned: DataFrame, responses: DataFrame
) -> DataFrame:
    """Set ``responded`` to 1 for loans with a response at or after their ``enrolled_at``."""
    latest_responses = responses.groupBy(LOAN_ID).agg(
        F.max("responded_at").alias("_last_response_at")
    )
    responded = when(col("_last_response_at") >= col("enrolled_at"), 1).otherwise(0)
    return (
        planned.join(latest_responses, LOAN_ID, "left")
        .withColumn("responded", responded)
        .drop("_last_response_at")
    )


def with_recovery(
    outcomes: DataFrame, strategy: ContactStrategy = STANDARD_STRATEGY
) -> DataFrame:
    """Add ``amount_recovered`` per response: a fixed share of credit in Control, the offer's amount in Treatment."""
    amount = (
        when(col("responded") == 0, 0.0)
        .when(col("arm") == CONTROL, col("amt_credit") * strategy.control_recovery_rate)
        .otherwise(col("expected_recovery_amt"))
    )
    return outcomes.withColumn("amount_recovered", amount)


def build_split_results(
    offers: DataFrame,
    responses: DataFrame,
    fraction: float = 0.5,
    seed: int = SEED,
    strategy: ContactStrategy = STANDARD_STRATEGY,
) -> DataFrame:
    """Assign arms and build the results table, taking outcomes from the response log."""
    planned = with_strategy(assign_arms(offers, fraction, seed), strategy)
    return with_recovery(with_logged_responses(planned, responses), strategy).select(
        *RESULTS
    )


def build_expected_results(
    offers: DataFrame,
    fraction: float = 0.5,
    seed: int = SEED,
    strategy: ContactStrategy = STANDARD_STRATEGY,
) -> DataFrame:
    """Assign arms and compute each borrower's expected ``responded`` and ``amount_recovered`` at the planned rates.

    These values only reflect the plan's assumptions. They are not evidence of a lift, and the output
    is not a valid results table.
    """
    planned = with_strategy(assign_arms(offers, fraction, seed), strategy)
    outcomes = with_recovery(
        planned.withColumn("responded", col("strategy_response_rate")), strategy
    )
    return outcomes.withColumn(
        "amount_recovered", col("responded") * col("amount_recovered")
    )


def enrolled_results(
    offers: DataFrame,
    enrolments: DataFrame,
    responses: DataFrame,
    strategy: ContactStrategy = STANDARD_STRATEGY,
) -> DataFrame:
    """Build the results table for a running experiment. Arms are read from its roster and never reassigned."""
    roster = enrolments.filter(col("arm").isin(*ARMS)).select(
        LOAN_ID, "arm", "enrolled_at"
    )
    planned = with_strategy(
        offers.join(with_responses_since_enrolment(roster, responses), LOAN_ID),
        strategy,
    )
    return with_recovery(planned, strategy).select(*RESULTS)
