"""Trained models that replace the fixed scores, multipliers and rates.

Each job holds out 20% of the loans, trains on the rest, saves the model as ``model`` in its output directory,
scores every row with the reloaded model, writes the predictions to ``scores.parquet``, and logs holdout metrics.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from recoup.experiments.arms import arm_difference, filter_test_arms, aggregate_per_arm
from recoup.functions.labels import argmax_label, normalize_label
from recoup.functions.numeric import clamp, replace_nan_with_null
from recoup.models.features import (
    APPLICATION_FEATURES,
    BORROWER_FEATURES,
    CONTACT_FEATURES,
    OFFER_FEATURES,
    Features,
)
from recoup.models.training import RateModel, evaluate_classifier, held_out
from recoup.operators.skew import apply_per_key
from recoup.policy import ARMS, CHANNELS, REACHED, SEED
from recoup.reporting import log_report
from recoup.schemas import LOAN_ID
from recoup.sources import filesystem
from recoup.sources.files import store_parquet
from recoup.sources.workspace import materialize

_OUTCOME_COLUMNS = ("experiment_id", LOAN_ID, "arm", "responded", "held_out")
_REACH_COLUMNS = {channel: f"{channel.lower()}_reach" for channel in CHANNELS}


def predict_default_risk(
    applications: DataFrame, out_dir: str, seed: int = SEED
) -> DataFrame:
    """Predict the probability of payment difficulties for every application, including those without a ``target``."""
    is_labelled = coalesce(col("target").isin(0, 1), lit(False))
    dataset = applications.withColumn("held_out", is_labelled & held_out(seed))
    outcomes = {"default_probability": col("target")}
    scored = _train_and_score(
        dataset,
        is_labelled,
        APPLICATION_FEATURES,
        outcomes,
        [LOAN_ID, "target", "held_out", *outcomes],
        out_dir,
    )
    log_report(
        "Default risk model",
        evaluate_classifier(scored, "target", "default_probability"),
    )
    return scored


def predict_response_propensity(
    history: DataFrame, out_dir: str, seed: int = SEED
) -> DataFrame:
    """Predict the response probability of each historical record from borrower, offer and contact features."""
    features = BORROWER_FEATURES + OFFER_FEATURES + CONTACT_FEATURES
    outcomes = {"response_probability": col("responded")}
    output_columns = [*_OUTCOME_COLUMNS, *outcomes]
    scored = _train_and_score(
        _prepare_labelled_outcomes(history, seed),
        lit(True),
        features,
        outcomes,
        output_columns,
        out_dir,
    )
    log_report(
        "Response model",
        evaluate_classifier(scored, "responded", "response_probability"),
    )
    return scored


def uplift(history: DataFrame, out_dir: str, seed: int = SEED) -> DataFrame:
    """Predict each past borrower's response probability per arm and their difference, with one regression per arm."""
    outcomes = {
        f"{arm.lower()}_probability": when(col("arm") == arm, col("responded"))
        for arm in ARMS
    }
    output_columns = [
        *_OUTCOME_COLUMNS,
        *outcomes,
        arm_difference("probability").alias("uplift"),
    ]
    scored = _train_and_score(
        _prepare_labelled_outcomes(history, seed),
        lit(True),
        BORROWER_FEATURES,
        outcomes,
        output_columns,
        out_dir,
    )
    log_report("Observed lift by tenth of predicted uplift", lift_by_decile(scored))
    return scored


def lift_by_decile(scored: DataFrame) -> DataFrame:
    """Return the predicted and observed lift of the holdout rows per approximate ``uplift`` decile."""
    holdout = scored.filter("held_out")
    boundaries = holdout.approxQuantile("uplift", [k / 10 for k in range(1, 10)], 0.001)
    decile = sum(
        ((col("uplift") > boundary).cast("int") for boundary in boundaries), lit(1)
    )
    return (
        holdout.groupBy(decile.alias("tenth"))
        .agg(
            count("*").alias("rows"),
            avg("uplift").alias("predicted_lift"),
            *aggregate_per_arm("rate", avg, "responded"),
        )
        .withColumn("observed_lift", arm_difference("rate"))
        .orderBy("tenth")
    )


def predict_recovery_share(
    history: DataFrame, out_dir: str, seed: int = SEED
) -> DataFrame:
    """Return the share of credit each past responder repaid, and the share predicted from their offer and profile."""
    actual_share = col("actual_share")
    dataset = (
        replace_nan_with_null(history)
        .filter(
            f"{LOAN_ID} IS NOT NULL AND responded = 1 AND amt_credit > 0 AND amount_recovered IS NOT NULL"
        )
        .withColumn("actual_share", clamp(try_divide("amount_recovered", "amt_credit")))
        .withColumn("held_out", held_out(seed))
    )
    output_columns = [
        "experiment_id",
        LOAN_ID,
        "actual_share",
        "held_out",
        "predicted_share",
    ]
    scored = _train_and_score(
        dataset,
        lit(True),
        BORROWER_FEATURES + OFFER_FEATURES,
        {"predicted_share": actual_share},
        output_columns,
        out_dir,
    )
    metrics = scored.filter("held_out").agg(
        count("*").alias("held_out_rows"),
        sqrt(avg((col("predicted_share") - actual_share) ** 2)).alias("rmse"),
        stddev_pop(actual_share).alias("rmse_of_a_constant"),
    )
    log_report("Recovery share model", metrics)
    return scored


def predict_best_channel(
    applications: DataFrame, attempts: DataFrame, out_dir: str, seed: int = SEED
) -> DataFrame:
    """Predict each channel's reach rate and the best channel for every application, contacted or not.

    The model trains on per-loan reach rates for each channel, so a loan with many attempts gets no extra weight.
    """
    reach_rates = apply_per_key(
        attempts.dropna(subset=[LOAN_ID, "outcome"]), [LOAN_ID], _reach_rate_by_channel
    )
    borrowers = applications.drop("officer_note").withColumn("held_out", held_out(seed))
    dataset = materialize(borrowers.join(reach_rates, LOAN_ID, "left"))
    outcomes = {name: col(channel) for channel, name in _REACH_COLUMNS.items()}
    output_columns = [
        LOAN_ID,
        "held_out",
        *outcomes,
        argmax_label(_REACH_COLUMNS).alias("best_channel"),
        *CHANNELS,
    ]
    scored = _train_and_score(
        dataset,
        coalesce(*CHANNELS).isNotNull(),
        APPLICATION_FEATURES,
        outcomes,
        output_columns,
        out_dir,
    )
    metrics = (
        scored.filter("held_out")
        .unpivot("best_channel", list(CHANNELS), "channel", "rate")
        .groupBy((col("channel") == col("best_channel")).alias("on_best_channel"))
        .agg(count("rate").alias("held_out_pairs"), avg("rate").alias("reach"))
    )
    log_report("Channel model", metrics)
    return scored.drop(*CHANNELS)


def _reach_rate_by_channel(attempts: DataFrame) -> DataFrame:
    """Return the share of each loan's attempts that reached the borrower, with one column per channel."""
    reached = (col("outcome") == REACHED).cast("int").alias("got_through")
    distinct_attempts = attempts.select(
        LOAN_ID, "attempt_id", normalize_label("channel").alias("used"), reached
    ).distinct()
    return distinct_attempts.groupBy(LOAN_ID).agg(
        *(
            avg(when(col("used") == channel, col("got_through"))).alias(channel)
            for channel in CHANNELS
        )
    )


def _prepare_labelled_outcomes(history: DataFrame, seed: int) -> DataFrame:
    labelled = filter_test_arms(history).filter(
        f"{LOAN_ID} IS NOT NULL AND responded IN (0, 1)"
    )
    return labelled.withColumn("held_out", held_out(seed))


def _train_and_score(
    dataset: DataFrame,
    is_labelled: Column,
    features: Features,
    outcomes: Mapping[str, Column],
    output_columns: Sequence[Column | str],
    out_dir: str,
) -> DataFrame:
    """Train on the labelled rows outside the holdout set, score all rows, and write ``output_columns`` to Parquet."""
    model = RateModel.fit(
        dataset.filter(is_labelled & ~col("held_out")), features, outcomes
    )
    scored = model.store(filesystem.join(out_dir, "model")).score(dataset)
    return store_parquet(
        scored.select(*output_columns), filesystem.join(out_dir, "scores.parquet")
    )
