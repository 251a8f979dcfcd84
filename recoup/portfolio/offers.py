"""Assign a recovery offer to each profile and compute the amount recovered if the borrower responds."""

from collections import defaultdict
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from recoup.functions.labels import typed_literal
from recoup.functions.numeric import (
    ColumnOrName,
    as_column,
    nan_as_null,
    round_half_even,
)
from recoup.policy import BUCKETS, SEGMENT, STANDARD_OFFERS, TIERS, Offer, OfferPolicy

_OFFER_TYPE = "struct<offer_type: string, discount_pct: int, urgency_flag: boolean>"
_RATES_TYPE = "struct<base_response_rate: double, recovery_rate_if_responded: double>"


def with_offers(
    profiles: DataFrame, policy: OfferPolicy = STANDARD_OFFERS
) -> DataFrame:
    """Add the offer, its rates and ``expected_recovery_amt``. The rules are inlined as literals to avoid a join."""
    return (
        profiles.withColumn("_offer", lookup_offer("dpd_bucket", "risk_tier", policy))
        .withColumn("_rates", lookup_offer_rates("_offer.offer_type", policy))
        .select(*profiles.columns, "_offer.*", "_rates.*")
        .withColumn("expected_recovery_amt", expected_recovery())
    )


def load_draft_policy(
    offer_rules: DataFrame, policy_name: str, base_policy: OfferPolicy = STANDARD_OFFERS
) -> OfferPolicy:
    """Load the named draft offer matrix (at most 12 cells), using the rates and fallback of ``base_policy``."""
    is_valid_segment = col("dpd_bucket").isin(*BUCKETS) & col("risk_tier").isin(*TIERS)
    policy_rules = offer_rules.filter(
        (col("policy_name") == policy_name) & is_valid_segment
    ).dropDuplicates(list(SEGMENT))
    matrix = defaultdict(dict)
    for bucket, tier, *offer in policy_rules.select(*SEGMENT, *Offer._fields).collect():
        matrix[bucket][tier] = Offer(*offer)
    if not matrix:
        raise ValueError(f"there is no offer matrix named {policy_name!r}")
    return replace(base_policy, matrix=dict(matrix))


def lookup_offer(
    bucket: ColumnOrName, tier: ColumnOrName, policy: OfferPolicy = STANDARD_OFFERS
) -> Column:
    """Return a struct of ``offer_type``, ``discount_pct`` and ``urgency_flag``. Unmatched segments use the fallback."""
    matrix = {
        bucket_label: {
            tier_label: offer._asdict() for tier_label, offer in tier_offers.items()
        }
        for bucket_label, tier_offers in policy.matrix.items()
    }
    matched_offer = typed_literal(matrix, f"map<string, map<string, {_OFFER_TYPE}>>")[
        as_column(bucket)
    ][as_column(tier)]
    return coalesce(
        matched_offer, typed_literal(policy.fallback._asdict(), _OFFER_TYPE)
    )


def lookup_offer_rates(
    offer_type: ColumnOrName, policy: OfferPolicy = STANDARD_OFFERS
) -> Column:
    """Return a struct of ``base_response_rate`` and ``recovery_rate_if_responded``, or null for an unknown offer."""
    rates = {name: values._asdict() for name, values in policy.rates.items()}
    return typed_literal(rates, f"map<string, {_RATES_TYPE}>")[as_column(offer_type)]


def expected_recovery(
    recovery_rate: ColumnOrName = "recovery_rate_if_responded",
    discount_pct: ColumnOrName = "discount_pct",
) -> Column:
    """Compute a responder's payment: the recoverable share of ``amt_credit`` after discount, rounded to 2 decimals."""
    after_discount = (
        col("amt_credit")
        * as_column(recovery_rate)
        * (1 - as_column(discount_pct) / 100)
    )
    return nan_as_null(round_half_even(after_discount, 2))
