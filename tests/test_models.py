"""Tests that trained models perform well on holdout data and score every row, including dirty ones."""

import numpy as np
import pytest

from recoup.definitions import load_definition
from recoup.models import clusters, offer_matrix, predictions
from recoup.models import queries as models
from recoup.models.training import RateModel
from recoup.portfolio.queries import build_current_profiles
from recoup.schemas import EXPERIMENT_HISTORY
from recoup.sources.tables import read_table
from tests.support import (
    application,
    assert_tables_equal,
    create_df_from_records,
    run_duckdb_query,
    rows,
    write_tables,
)

PROFILES_SQL = load_definition("borrower_profiles")


def auc(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def log_loss(labels, probabilities):
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


def split(scored):
    """Return the training and holdout sets, asserting that the holdout is about 20% and no loan is in both."""
    training = scored[~scored.held_out]
    holdout = scored[scored.held_out]
    assert len(holdout) / len(scored) == pytest.approx(0.2, abs=0.02)
    assert set(training.sk_id_curr).isdisjoint(holdout.sk_id_curr)
    return training, holdout


def test_default_risk_model_outperforms_mean_bureau_score(spark, large_dir):
    scored = models.default_risk_model(spark, large_dir).toArrow().to_pandas()
    assert not scored.held_out[~scored.target.isin([0, 1])].any()
    bureau_scores = run_duckdb_query(
        large_dir, f"SELECT sk_id_curr, ext_score_avg FROM ({PROFILES_SQL})"
    ).to_pandas()
    training, holdout = split(scored[scored.target.isin([0, 1])].merge(bureau_scores))
    assert auc(holdout.target, holdout.default_probability) >= max(
        0.62, auc(holdout.target, -holdout.ext_score_avg)
    )
    assert log_loss(holdout.target, holdout.default_probability) <= 0.96 * log_loss(
        holdout.target, training.target.mean()
    )


def test_holdout_does_not_leak_and_saved_model_reproduces_scores(
    spark, awkward_dir, tmp_path
):
    applications_df = read_table(spark, awkward_dir, "applications")
    scored_df = predictions.predict_default_risk(applications_df, str(tmp_path / "all"))
    assert (
        scored_df.where("default_probability > 0 AND default_probability < 1").count()
        == applications_df.count()
    )

    training_df = applications_df.join(
        scored_df.where("held_out"), "sk_id_curr", "left_anti"
    )
    predictions.predict_default_risk(training_df, str(tmp_path / "training"))
    rescored_df = RateModel.load(str(tmp_path / "training" / "model")).score(
        applications_df
    )
    assert_tables_equal(
        *(
            df.select("sk_id_curr", "default_probability")
            for df in (rescored_df, scored_df)
        )
    )


def test_response_probabilities_rank_well_and_are_calibrated_per_arm(spark, large_dir):
    _, holdout = split(
        models.response_propensity_model(spark, large_dir).toArrow().to_pandas()
    )
    assert auc(holdout.responded, holdout.response_probability) >= 0.62
    assert (holdout.response_probability - holdout.responded).groupby(
        holdout.arm
    ).mean().abs().max() <= 0.03


def test_higher_predicted_uplift_has_higher_observed_lift(spark, large_dir, job_log):
    def compute_lift(borrowers):
        return borrowers.groupby("arm").responded.mean().diff().iloc[-1]

    _, holdout = split(models.uplift_model(spark, large_dir).toArrow().to_pandas())
    is_high_uplift = holdout.uplift > holdout.uplift.median()
    assert (
        compute_lift(holdout[is_high_uplift]) - compute_lift(holdout[~is_high_uplift])
        >= 0.03
    )
    assert holdout.uplift.mean() == pytest.approx(compute_lift(holdout), abs=0.05)
    assert "observed_lift" in job_log.text


def test_recovery_share_model_outperforms_constant_baseline(spark, medium_dir):
    training, holdout = split(
        models.recovery_share_model(spark, medium_dir).toArrow().to_pandas()
    )
    model_error, baseline_error = (
        np.linalg.norm(holdout.actual_share - prediction)
        for prediction in (holdout.predicted_share, training.actual_share.mean())
    )
    assert model_error <= 0.8 * baseline_error


def test_recommended_channel_has_higher_reach_rate(spark, medium_dir):
    scored = models.best_channel_model(spark, medium_dir).toArrow()
    query = f"""SELECT channel = best_channel, avg(rate)
                FROM (SELECT sk_id_curr, channel, avg((outcome = 'reached')::INT) AS rate
                      FROM ({load_definition("unique_attempts")}) WHERE channel IN ('CALL', 'SMS', 'EMAIL') GROUP BY ALL)
                JOIN scored USING (sk_id_curr) WHERE held_out GROUP BY ALL"""
    (_, other_rate), (_, recommended_rate) = rows(
        run_duckdb_query(medium_dir, query, scored=scored)
    )
    assert recommended_rate - other_rate >= 0.07


@pytest.mark.parametrize(
    "job", [models.uplift_model, models.recovery_share_model, models.best_channel_model]
)
def test_predictions_on_dirty_data_are_between_0_and_1(spark, awkward_dir, job):
    predicted = (
        job(spark, awkward_dir)
        .drop("uplift")
        .toArrow()
        .to_pandas()
        .select_dtypes("float")
    )
    assert predicted.size > 0
    assert ((predicted >= 0) & (predicted <= 1)).all(axis=None)


@pytest.mark.parametrize(
    "job",
    [models.uplift_model, models.borrower_clusters, models.explainable_risk_rules],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert rows(job(spark, empty_dir)) == []


def test_identical_borrowers_form_one_cluster(spark, tmp_path):
    data_dir = write_tables(tmp_path, applications=[application(1), application(2)])
    assert rows(models.borrower_clusters(spark, data_dir)) == [
        (1, True, 0, 0.0),
        (2, True, 0, 0.0),
    ]


def test_clusters_are_independent_of_partitioning(spark, small_dir):
    profiles_df = build_current_profiles(spark, small_dir)
    assert_tables_equal(
        *(
            clusters.cluster_borrowers(df).members
            for df in (profiles_df, profiles_df.repartition(3))
        )
    )


def test_clusters_are_compact_and_centroid_distances_are_exact(
    spark, medium_dir, tmp_path
):
    members = (
        models.borrower_clusters(spark, medium_dir, str(tmp_path))
        .toArrow()
        .sort_by("sk_id_curr")
        .to_pandas()
    )
    profiles = run_duckdb_query(
        medium_dir, f"FROM ({PROFILES_SQL}) ORDER BY sk_id_curr"
    ).to_pandas()
    features = profiles[["age_years", "employment_years", "ext_score_avg"]].assign(
        dti=profiles.dti.clip(0, 1),
        income=(profiles.amt_income_total / 200_000).clip(0, 1),
    )
    assert members.has_features.equals(features.notna().all(axis=1))
    assert (
        members[~members.has_features][["cluster_id", "distance"]].isna().all(axis=None)
    )

    members = members[members.has_features]
    features = features.dropna()
    scaled = (features - features.mean()) / features.std(ddof=0)
    cluster_ids = members.cluster_id.astype(int)
    distances = np.linalg.norm(
        scaled.to_numpy()[:, None] - scaled.groupby(cluster_ids).mean().to_numpy(),
        axis=2,
    )
    assert set(cluster_ids) == set(range(6))
    assert np.allclose(
        members.distance, distances[np.arange(len(cluster_ids)), cluster_ids]
    )
    assert (members.distance**2).sum() <= 0.6 * scaled.size
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.9
    saved_sizes = run_duckdb_query(
        medium_dir,
        f"SELECT borrowers FROM '{tmp_path}/cluster_centres.csv' ORDER BY cluster_id",
    )
    assert saved_sizes["borrowers"].to_pylist() == list(np.bincount(cluster_ids))


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_risk_rules_match_rule_text_and_outperform_tiers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rules = models.explainable_risk_rules(spark, data_dir).orderBy("rule_no").collect()
    labelled = run_duckdb_query(
        data_dir, f"FROM ({PROFILES_SQL}) WHERE target IN (0, 1)"
    ).to_pandas()
    features = labelled.select_dtypes("number").fillna(-np.inf)
    rule_masks = [
        features.eval(rule.rule_text.replace(" AND ", " and ")) for rule in rules
    ]

    assert 2 <= len(rules) <= 8
    assert (sum(rule_masks) == 1).all()
    assert [(rule.borrowers, rule.defaults) for rule in rules] == [
        (mask.sum(), labelled.target[mask].sum()) for mask in rule_masks
    ]
    assert min(rule.borrowers for rule in rules) >= 0.02 * len(labelled)
    assert rules == sorted(rules, key=lambda rule: -rule.default_rate)
    rule_scores = sum(
        mask * rule.default_rate for mask, rule in zip(rule_masks, rules, strict=True)
    )
    tier_scores = labelled.risk_tier.map({"Low": 0, "Medium": 1, "High": 2})
    assert auc(labelled.target, rule_scores) > auc(labelled.target, tier_scores)


def test_learned_matrix_prefers_well_supported_offers_and_keeps_untested_segments(
    spark,
):
    def build_trials(offer, discount, amounts):
        base_record = {
            "arm": "Treatment",
            "dpd_bucket": "DPD_1_30",
            "risk_tier": "High",
            "amt_credit": 100,
        }
        return [
            base_record
            | {
                "strategy_offer": offer,
                "discount_pct": discount,
                "amount_recovered": amount,
            }
            for amount in amounts
        ]

    history = [
        *build_trials("Settlement Offer", 8, [0, 60] * 200),
        *build_trials("Restructuring Proposal", 0, [0, 80] * 200),
        *build_trials("Early Intervention", 0, [0, 90] * 15),
        *build_trials("Payment Reminder", 0, [100] * 5),
        *build_trials("Unknown Offer", 0, [100] * 100),
    ]
    matrix_df = offer_matrix.learn_offer_matrix(
        create_df_from_records(spark, EXPERIMENT_HISTORY, history)
    )
    learned_df = matrix_df.where("is_learned").select(
        "offer_type", "recovered_share", "current_share"
    )
    assert rows(learned_df) == [
        ("Restructuring Proposal", pytest.approx(0.4), pytest.approx(0.3))
    ]
    assert (
        matrix_df.dropna(subset=["offer_type", "discount_pct", "urgency_flag"]).count()
        == 12
    )
