"""Tests for the profile, threshold and offer rules, using hand-computed expected values."""

import math

import pytest

from recoup import policy, thresholds
from recoup.portfolio.offers import load_draft_policy, with_offers
from recoup.portfolio.profiles import AFFINITY_COLUMNS, build_profiles, risk_tier
from recoup.schemas import APPLICATIONS, OFFER_RULES, MissingColumnsError
from recoup.thresholds import ConfigError, RiskThresholds
from tests.support import application, create_df_from_records, rows

MORNING, AFTERNOON, EVENING = policy.WINDOWS
POLICY_CELL_SCHEMA = {
    "dpd_bucket": "string",
    "risk_tier": "string",
    "amt_credit": "double",
}


@pytest.fixture(scope="module")
def boundary_profiles(spark):
    """Return profiles for boundary cases. Loan 6's missing score is imputed with the median of the others."""
    applications = [
        application(1, amt_income_total=200_000.0),
        application(
            2,
            score=0.5,
            amt_annuity=10_000,
            amt_income_total=50_000,
            days_birth=-7_300,
            days_employed=-1_095,
        ),
        application(
            3,
            score=0.25,
            target=1,
            amt_annuity=35_000.0,
            days_birth=-21_900,
            days_employed=365_243,
        ),
        application(
            4,
            score=0.25,
            target=1,
            amt_annuity=36_000.0,
            days_birth=-21_900,
            region_rating_client=3,
        ),
        application(5, score=0.25, target=1, amt_annuity=math.nan),
        application(6, score=None, days_employed=None),
        application(7, score=0.25, target=1, amt_income_total=0.0),
        application(8, score=0.5, target=1, amt_income_total=None),
        application(9, score=0.625, days_birth=-29_200),
    ]
    return build_profiles(
        create_df_from_records(spark, APPLICATIONS, applications)
    ).toArrow()


def test_derived_attributes_dpd_buckets_and_risk_tiers(boundary_profiles):
    columns = [
        "sk_id_curr",
        "age_years",
        "employment_years",
        "ext_score_avg",
        "dti",
        "dpd_bucket",
        "risk_tier",
    ]
    assert rows(boundary_profiles.select(columns)) == [
        (1, 40, 10, 0.75, 0.1, "Current", "Low"),
        (2, 20, 3, 0.5, 0.2, "DPD_1_30", "Medium"),
        (3, 60, 0, 0.25, 0.35, "DPD_31_60", "High"),
        (4, 60, 10, 0.25, 0.36, "DPD_61_90", "High"),
        (5, 40, 10, 0.25, None, "DPD_1_30", "High"),
        (6, 40, None, 0.375, 0.2, "DPD_1_30", "High"),
        (7, 40, 10, 0.25, math.inf, "DPD_61_90", "High"),
        (8, 40, 10, 0.5, None, "DPD_1_30", "Medium"),
        (9, 80, 10, 0.625, 0.2, "Current", "Medium"),
    ]


def test_channel_affinities_and_contact_windows(boundary_profiles):
    columns = [
        "sk_id_curr",
        *AFFINITY_COLUMNS.values(),
        "preferred_channel",
        "optimal_contact_window",
    ]
    assert rows(boundary_profiles.select(columns)) == [
        (1, 0.1903, 0.3533, 0.4564, "EMAIL", EVENING),
        (2, 0.2454, 0.5048, 0.2497, "SMS", MORNING),
        (3, 0.5386, 0.2212, 0.2401, "CALL", MORNING),
        (4, 0.5006, 0.2032, 0.2962, "CALL", MORNING),
        (5, None, None, 1.0, "EMAIL", EVENING),
        (6, 0.4944, 0.5056, None, "SMS", AFTERNOON),
        (7, 0.6063, 0.2328, 0.1609, "CALL", EVENING),
        (8, None, None, None, None, EVENING),
        (9, 0.4325, 0.1897, 0.3778, "CALL", EVENING),
    ]


def test_bureau_with_no_scores_is_excluded_from_mean(spark):
    applications = [
        application(1, ext_source_1=None, ext_source_2=0.25),
        application(2, ext_source_1=math.nan),
    ]
    profiles_df = build_profiles(
        create_df_from_records(spark, APPLICATIONS, applications)
    )
    assert rows(profiles_df.select("ext_score_avg")) == [(0.5,), (0.75,)]


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(MissingColumnsError, match="amt_goods_price"):
        build_profiles(
            create_df_from_records(spark, APPLICATIONS, [application(1)]).drop(
                "amt_goods_price"
            )
        )


@pytest.mark.parametrize(
    ("cutoffs", "tiers"),
    [
        (RiskThresholds(0.60, 0.45), {0.62: "Low", 0.50: "Medium", 0.43: "High"}),
        (
            RiskThresholds(),
            {
                0.65: "Low",
                0.62: "Medium",
                0.45: "Medium",
                None: "Medium",
                0.4499: "High",
            },
        ),
    ],
)
def test_risk_tiers_follow_thresholds(spark, cutoffs, tiers):
    scores_df = create_df_from_records(
        spark,
        {"ext_score_avg": "double"},
        [{"ext_score_avg": score} for score in tiers],
    )
    assert dict(rows(scores_df.select("ext_score_avg", risk_tier(cutoffs)))) == tiers


@pytest.mark.parametrize(
    ("config", "wanted"),
    [
        (
            '{"low_min_ext_score": 0.62, "high_max_ext_score": 0.42}',
            RiskThresholds(0.62, 0.42),
        ),
        ('{"high_max_ext_score": 0}', RiskThresholds(0.65, 0.0)),
        (
            '{"low_min_ext_score": "x", "low_min_ext_score": 7}',
            RiskThresholds(7.0, 0.45),
        ),
        ("{}", RiskThresholds()),
    ],
)
def test_config_overrides_only_specified_keys(config, wanted):
    assert RiskThresholds.from_json(config) == wanted


@pytest.mark.parametrize(
    ("config", "reason"),
    [
        (None, thresholds.NOT_AN_OBJECT),
        ("[0.6, 0.4]", thresholds.NOT_AN_OBJECT),
        ('{"low_min_ext_score": NaN}', thresholds.NOT_AN_OBJECT),
        ('{"LOW_MIN_EXT_SCORE": 0.7}', thresholds.UNKNOWN_KEY),
        ('{"low_min_ext_score": "0.7"}', thresholds.NOT_NUMERIC),
        ('{"low_min_ext_score": true}', thresholds.NOT_NUMERIC),
        ('{"low_min_ext_score": null}', thresholds.NOT_NUMERIC),
        ('{"high_max_ext_score": 0.65}', thresholds.WRONG_ORDER),
    ],
)
def test_invalid_config_is_rejected_with_reason(config, reason):
    with pytest.raises(ConfigError) as exc_info:
        RiskThresholds.from_json(config)
    assert exc_info.value.reason == reason


def test_expected_recovery_for_all_offer_matrix_segments_and_fallback(spark):
    amounts_by_bucket = {
        "Current": (100_000, 100_000, 90_000),
        "DPD_1_30": (100_000, 80_750, 78_200),
        "DPD_31_60": (80_750, 76_500, 60_000),
        "DPD_61_90": (74_800, 60_000, 42_500),
        "DPD_91_PLUS": (100_000,) * 3,
        None: (100_000,) * 3,
    }
    expected = {
        (bucket, tier): amounts[index]
        for bucket, amounts in amounts_by_bucket.items()
        for index, tier in enumerate(policy.TIERS)
    }
    segments_df = create_df_from_records(
        spark,
        POLICY_CELL_SCHEMA,
        [
            dict(zip(POLICY_CELL_SCHEMA, (*segment, 100_000.0), strict=True))
            for segment in expected
        ],
    )
    actual = rows(
        with_offers(segments_df).select(*policy.SEGMENT, "expected_recovery_amt")
    )
    assert {(bucket, tier): amount for bucket, tier, amount in actual} == expected


def test_draft_policy_replaces_default_offer_matrix(spark):
    rule = dict(
        zip(
            OFFER_RULES,
            ("gentle", "Current", "Low", "Settlement Offer", 20, False),
            strict=True,
        )
    )
    drafts_df = create_df_from_records(
        spark, OFFER_RULES, [rule, rule | {"policy_name": "other", "risk_tier": "High"}]
    )
    segments = [
        {"dpd_bucket": "Current", "risk_tier": tier, "amt_credit": 100.0}
        for tier in ("Low", "High")
    ]
    offers_df = with_offers(
        create_df_from_records(spark, POLICY_CELL_SCHEMA, segments),
        load_draft_policy(drafts_df, "gentle"),
    )
    actual = rows(offers_df.select("risk_tier", "offer_type", "expected_recovery_amt"))
    assert actual == [
        ("High", "Payment Reminder", 100.0),
        ("Low", "Settlement Offer", 68.0),
    ]
    with pytest.raises(ValueError, match="no offer matrix named 'harsh'"):
        load_draft_policy(drafts_df, "harsh")
