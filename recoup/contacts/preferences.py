"""Best contact channels and times, inferred from the contact log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    hour,
    try_divide,
    when,
)

from recoup.functions.labels import argmax_label, normalize_label, contact_window
from recoup.operators.skew import apply_per_key
from recoup.policy import CHANNELS, REACHED, WINDOWS
from recoup.schemas import LOAN_ID


def infer_contact_preferences(attempts: DataFrame) -> DataFrame:
    """Return the attempted channel and window with the highest reach rate for each loan.

    Rates use Laplace smoothing, ``(reached + 1) / (attempts + 2)``, so small samples are not overrated.
    """
    return apply_per_key(
        attempts.dropna(subset=LOAN_ID), [LOAN_ID], _aggregate_attempts
    )


def compute_hourly_reach(attempts: DataFrame) -> DataFrame:
    """Compute the reach rate by channel and hour of day, and its ratio to the channel average.

    Useful for validating the contact windows. Loans are weighted equally within each hour,
    so a loan stuck in a retry loop cannot dominate the result.
    """
    group_keys = ["channel", "hour", "contact_window"]
    valid_attempts = attempts.dropna(subset=[LOAN_ID, "outcome"]).withColumn(
        "channel", normalize_label("channel")
    )

    def compute_rate_per_loan(loan_attempts: DataFrame) -> DataFrame:
        time_columns = {
            "hour": hour("attempted_at"),
            "contact_window": contact_window("attempted_at"),
        }
        return (
            loan_attempts.select(
                LOAN_ID,
                "attempt_id",
                "attempted_at",
                "channel",
                (col("outcome") == REACHED).alias("reached"),
            )
            .distinct()
            .withColumns(time_columns)
            .groupBy(LOAN_ID, *group_keys)
            .agg(
                count("*").alias("attempts"),
                avg(col("reached").cast("int")).alias("rate"),
            )
        )

    by_channel = Window.partitionBy("channel")
    channel_average = F.sum(col("reach_rate") * col("borrowers")).over(
        by_channel
    ) / F.sum("borrowers").over(by_channel)
    return (
        apply_per_key(
            valid_attempts.filter(col("channel").isin(*CHANNELS)),
            [LOAN_ID],
            compute_rate_per_loan,
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("borrowers"),
            F.sum("attempts").alias("attempts"),
            avg("rate").alias("reach_rate"),
        )
        .withColumn("timing_factor", try_divide("reach_rate", channel_average))
    )


def _aggregate_attempts(attempts: DataFrame) -> DataFrame:
    normalized_attempts = attempts.select(
        LOAN_ID,
        "attempt_id",
        normalize_label("channel").alias("channel"),
        contact_window("attempted_at").alias("window"),
        (col("outcome") == REACHED).alias("got_through"),
    )
    return (
        normalized_attempts.distinct()
        .groupBy(LOAN_ID)
        .agg(
            count("*").alias("attempts"),
            count_if("got_through").alias("reached"),
            *_best_label_columns("channel", CHANNELS),
            *_best_label_columns("window", WINDOWS),
        )
    )


def _best_label_columns(column: str, labels: Sequence[str]) -> list[Column]:
    scores = {}
    for label in labels:
        has_label = col(column) == label
        attempt_count = count_if(has_label)
        reached_count = count_if(has_label & col("got_through"))
        scores[label] = when(
            attempt_count > 0, (reached_count + 1) / (attempt_count + 2)
        )
    return [
        argmax_label(scores).alias(f"best_{column}"),
        greatest(*scores.values()).alias(f"{column}_score"),
    ]
