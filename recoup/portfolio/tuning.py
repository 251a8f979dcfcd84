"""What-if analysis of the portfolio under alternative risk thresholds and offer matrices."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    rint,
    sequence,
    struct,
    when,
)

from recoup import thresholds
from recoup.functions.labels import typed_literal
from recoup.functions.numeric import clamp, double_sql, sum_or_zero
from recoup.operators.joins import lookup_join, materialize_unless_small, null_safe_join
from recoup.operators.ordered import cumulative_sums
from recoup.policy import (
    BUCKETS,
    HIGH,
    LOW,
    MEDIUM,
    SEGMENT,
    STANDARD_OFFERS,
    TIERS,
    Offer,
    OfferPolicy,
)
from recoup.portfolio.offers import expected_recovery, lookup_offer, lookup_offer_rates

LOW_MIN = "low_min_ext_score"
HIGH_MAX = "high_max_ext_score"
MAX_INLINED_CUTOFFS = 100


def validate_configs(configs: DataFrame) -> DataFrame:
    """Return each config's two thresholds if it is valid, otherwise its ``rejection`` reason."""

    def parse_config(config_json: str | None) -> dict[str, object]:
        try:
            return vars(thresholds.RiskThresholds.from_json(config_json))
        except thresholds.ConfigError as error:
            return {"rejection": error.reason}

    result_type = pa.struct(
        {LOW_MIN: pa.float64(), HIGH_MAX: pa.float64(), "rejection": pa.string()}
    )

    @arrow_udf(f"{LOW_MIN} double, {HIGH_MAX} double, rejection string")
    def parse_config_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [parse_config(config_json) for config_json in batch.to_pylist()],
            result_type,
        )

    return configs.select(
        "config_name", parse_config_udf("config_json").alias("verdict")
    ).select("config_name", "verdict.*")


def count_tier_transitions(
    profiles: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """For each valid config, count borrowers by their current tier and their tier under that config.

    To avoid cross joining borrowers with configs, cumulative counts by score are computed once. Each config
    then looks up the number of borrowers below each of its two thresholds.
    """
    cutoffs = validation_results.filter("rejection IS NULL").withColumn(
        "score", explode(array(HIGH_MAX, LOW_MIN))
    )
    has_score = isnotnull("ext_score_avg")
    conditions = {tier: has_score & (col("risk_tier") == tier) for tier in TIERS} | {
        "unscored": ~has_score
    }
    # With few thresholds, bin the scores by threshold before the shuffle. This doesn't affect the result.
    cutoff_values = [
        row.score
        for row in cutoffs.select("score").distinct().take(MAX_INLINED_CUTOFFS + 1)
    ]
    can_inline = len(cutoff_values) <= MAX_INLINED_CUTOFFS
    score_counts = (
        profiles.groupBy(
            (
                _highest_threshold_reached(cutoff_values)
                if can_inline
                else col("ext_score_avg")
            ).alias("score")
        )
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .unionByName(cutoffs.select("score"), allowMissingColumns=True)
        .fillna(0, list(conditions))
    )
    cumulative_counts = materialize_unless_small(
        cumulative_sums(
            score_counts, [], ["score"], list(conditions), few_values=can_inline
        )
    )

    transitions = []
    for tier in TIERS:
        count_below = col(f"{tier}_so_far") - col(tier)
        high_count = F.min(count_below)
        non_low_count = F.max(count_below)
        unscored_count = F.max("unscored_total") if tier == MEDIUM else lit(0)
        new_tier_counts = {
            HIGH: high_count,
            MEDIUM: non_low_count - high_count + unscored_count,
            LOW: F.max(f"{tier}_total") - non_low_count,
        }
        transitions += [
            struct(
                lit(tier).alias("default_tier"),
                lit(new_tier).alias("risk_tier"),
                count.alias("borrowers"),
            )
            for new_tier, count in new_tier_counts.items()
        ]
    config_cols = ["config_name", LOW_MIN, HIGH_MAX]
    per_config = (
        lookup_join(cutoffs, cumulative_counts, ["score"])
        .groupBy(*config_cols)
        .agg(array(*transitions).alias("moves"))
    )
    return per_config.select(*config_cols, inline("moves")).filter("borrowers > 0")


def _highest_threshold_reached(cutoffs: Sequence[float]) -> Column:
    descending_cutoffs = map(
        double_sql, sorted({*cutoffs, float("-inf")}, reverse=True)
    )
    when_clauses = " ".join(
        f"WHEN ext_score_avg >= {cutoff} THEN {cutoff}" for cutoff in descending_cutoffs
    )
    return expr(f"CASE {when_clauses} END")


def sweep_thresholds(
    profiles: DataFrame,
    lowest_pct: int = 30,
    highest_pct: int = 80,
    policy: OfferPolicy = STANDARD_OFFERS,
) -> DataFrame:
    """Compute tier sizes, High-tier defaults and expected recovery for every pair of whole-percent thresholds.

    A single pass computes each borrower's recovery under all three tiers and aggregates into 1% score bins.
    The threshold grid is then evaluated against those few dozen bins.
    """
    score = col("ext_score_avg")
    rounded_pct = rint(score * 100)
    floor_pct = when(score >= rounded_pct / 100, rounded_pct).otherwise(rounded_pct - 1)
    score_bins = profiles.groupBy(
        clamp(floor_pct, lowest_pct - 1, highest_pct).alias("pct")
    ).agg(
        F.count("*").alias("borrowers"),
        count_if(col("target") == 1).alias("defaults"),
        *(F.sum(_recovery_in_tier(tier, policy)).alias(tier) for tier in TIERS),
    )

    is_low = col("pct") >= col("low_min_pct")
    is_high = col("pct") < col("high_max_pct")
    new_tier = when(is_low, LOW).when(is_high, HIGH).otherwise(MEDIUM)
    metrics = {
        f"{tier.lower()}_borrowers": when(new_tier == tier, col("borrowers"))
        for tier in TIERS
    }
    metrics["high_defaults"] = when(is_high, col("defaults"))
    metrics["expected_recovery_total"] = (
        when(is_low, col(LOW)).when(is_high, col(HIGH)).otherwise(col(MEDIUM))
    )
    # Add an all-null placeholder row so that an empty portfolio still produces the full grid.
    return (
        score_bins.unionByName(
            profiles.sparkSession.range(1).select(), allowMissingColumns=True
        )
        .withColumn(
            "high_max_pct", explode(sequence(lit(lowest_pct), lit(highest_pct - 1)))
        )
        .withColumn(
            "low_min_pct", explode(sequence(col("high_max_pct") + 1, lit(highest_pct)))
        )
        .groupBy("high_max_pct", "low_min_pct")
        .agg(*(sum_or_zero(value).alias(name) for name, value in metrics.items()))
    )


def _recovery_in_tier(tier: str, policy: OfferPolicy) -> Column:
    offer = lookup_offer("dpd_bucket", lit(tier), policy)
    return expected_recovery(
        lookup_offer_rates(offer["offer_type"], policy)["recovery_rate_if_responded"],
        offer["discount_pct"],
    )


def compare_policies(
    profiles: DataFrame, offer_rules: DataFrame, policy: OfferPolicy = STANDARD_OFFERS
) -> DataFrame:
    """Compute the offer mix and expected recovery per draft matrix, using the rates and fallback of ``policy``.

    Each borrower's recovery is computed once per distinct (recovery rate, discount) pair in their segment,
    regardless of how many matrices share that pair.
    """
    pricing_cols = ["recovery_rate_if_responded", "discount_pct"]
    join_keys = [*SEGMENT, *pricing_cols]
    complete_rules = materialize_unless_small(
        _fill_matrices_with_fallback(offer_rules, policy)
    )
    segment_pricings = complete_rules.groupBy(*SEGMENT).agg(
        collect_set(struct(*pricing_cols)).alias("pricings")
    )
    recovery_totals = (
        lookup_join(profiles, segment_pricings, SEGMENT)
        .select(*SEGMENT, "amt_credit", inline("pricings"))
        .withColumn("amount", expected_recovery())
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("size"),
            F.count("amount").alias("valued"),
            F.sum("amount").alias("amount"),
        )
    )
    borrower_count = col("size")
    return (
        null_safe_join(complete_rules, recovery_totals, join_keys)
        .groupBy("policy_name", "offer_type")
        .agg(
            F.sum(borrower_count).alias("borrowers"),
            sum_or_zero(when(col("is_fallback"), borrower_count)).alias(
                "fallback_borrowers"
            ),
            sum_or_zero(when(col("urgency_flag"), borrower_count)).alias(
                "urgent_borrowers"
            ),
            F.sum(borrower_count - col("valued")).alias("unvalued_borrowers"),
            F.sum("amount").alias("expected_recovery_total"),
        )
    )


def _fill_matrices_with_fallback(
    offer_rules: DataFrame, policy: OfferPolicy
) -> DataFrame:
    """Expand each draft matrix to all 12 segments, using the fallback offer for missing ones."""
    grid = (
        offer_rules.select("policy_name")
        .distinct()
        .withColumn("dpd_bucket", explode(typed_literal(BUCKETS, "array<string>")))
        .withColumn("risk_tier", explode(typed_literal(TIERS, "array<string>")))
    )
    draft_rules = offer_rules.distinct().withColumn("is_fallback", lit(False))
    complete_rules = grid.join(draft_rules, ["policy_name", *SEGMENT], "left").fillna(
        {"is_fallback": True}
    )
    offer_cols = {
        name: when(col("is_fallback"), default).otherwise(col(name))
        for name, default in zip(Offer._fields, policy.fallback, strict=True)
    }
    recovery_rate = lookup_offer_rates("offer_type", policy)[
        "recovery_rate_if_responded"
    ]
    return complete_rules.withColumns(offer_cols).withColumn(
        "recovery_rate_if_responded", recovery_rate
    )
