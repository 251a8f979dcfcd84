"""Compare approximate and iterative results with exact or brute-force references."""

import math

import numpy as np
import pytest

from recoup.contacts.queries import approx_weekly_reach
from recoup.definitions import load_definition
from recoup.experiments import bootstrap, regression, rollout
from recoup.experiments import queries as experiments
from recoup.portfolio.profiles import IMPUTABLE_COLUMNS
from recoup.portfolio.queries import approx_median_fill
from recoup.schemas import EXPERIMENT_HISTORY
from recoup.sources.tables import read_table
from tests.support import (
    assert_tables_equal,
    create_df_from_records,
    run_duckdb_query,
    rows,
)

TRIALS_SQL = (
    f"({load_definition('clean_history')}) WHERE arm IN ('Control', 'Treatment')"
)


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_median_imputes_only_missing_values(spark, data_dir):
    imputed = approx_median_fill(spark, data_dir).toArrow().sort_by("sk_id_curr")
    original = run_duckdb_query(data_dir, "FROM applications ORDER BY sk_id_curr")
    for column in IMPUTABLE_COLUMNS:
        before = original[column].to_numpy()
        after = imputed[column].to_numpy()
        observed = before[~np.isnan(before)]
        (fill_value,) = set(after[np.isnan(before)])
        assert np.array_equal(after[~np.isnan(before)], observed)
        assert (
            max((observed < fill_value).sum(), (observed > fill_value).sum())
            <= 0.501 * len(observed) + 1
        )


def test_recovery_percentiles_are_within_rank_error_bound(spark, data_dir):
    estimates = experiments.approx_recovery_quantiles(spark, data_dir).toArrow()
    rank_check_query = f"""SELECT count(*) = payers
                        AND count_if(amount_recovered < approx_amount) <= (pct_level / 100 + 0.002) * payers + 1
                        AND count_if(amount_recovered > approx_amount) <= (1.002 - pct_level / 100) * payers + 1
                 FROM (FROM {TRIALS_SQL} AND amount_recovered > 0) AS t
                 LEFT JOIN estimates AS e ON t.arm = e.arm AND t.dpd_bucket IS NOT DISTINCT FROM e.dpd_bucket
                 GROUP BY t.arm, t.dpd_bucket, pct_level, payers"""
    assert (
        rows(run_duckdb_query(data_dir, rank_check_query, estimates=estimates))
        == [(True,)] * estimates.num_rows
    )


def test_weekly_reach_is_within_five_percent(spark, data_dir):
    exact_query = f"""
        WITH reached AS (
            SELECT DISTINCT sk_id_curr, date_trunc('week', attempted_at)::DATE AS week,
                   unnest(['ALL', if(channel IN ('CALL', 'SMS', 'EMAIL'), channel, 'OTHER')]) AS channel
            FROM ({load_definition("unique_attempts")}) WHERE outcome = 'reached' AND sk_id_curr IS NOT NULL
        )
        SELECT channel, week_start, count(*) FILTER (week = week_start), count(DISTINCT sk_id_curr)
        FROM reached JOIN (SELECT DISTINCT channel, week AS week_start FROM reached) USING (channel)
        WHERE week <= week_start GROUP BY ALL"""
    for actual, expected in zip(
        rows(approx_weekly_reach(spark, data_dir)),
        rows(run_duckdb_query(data_dir, exact_query)),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


def test_bootstrap_interval_is_deterministic_and_matches_normal_approximation(
    spark, large_dir
):
    history_df = read_table(spark, large_dir, "ab_history")
    actual = bootstrap.compute_lift_interval(history_df).toArrow()
    assert_tables_equal(
        bootstrap.compute_lift_interval(history_df.repartition(3)), actual
    )

    amount_expr = "coalesce(amount_recovered, 0)"
    moments_query = f"SELECT arm, count(*), avg({amount_expr}), var_samp({amount_expr}) FROM {TRIALS_SQL} GROUP BY arm"
    (_, n_control, control_mean, control_var), (
        _,
        n_treatment,
        treatment_mean,
        treatment_var,
    ) = rows(run_duckdb_query(large_dir, moments_query))
    lift = 100 * (treatment_mean / control_mean - 1)
    std_error = (
        100
        * math.sqrt(
            treatment_var / n_treatment
            + (treatment_mean / control_mean) ** 2 * control_var / n_control
        )
        / control_mean
    )
    (row,) = rows(actual)
    assert row[:3] == (n_control, n_treatment, pytest.approx(lift))
    assert row[3:5] == pytest.approx(
        (lift - 1.96 * std_error, lift + 1.96 * std_error), abs=0.35 * std_error
    )


@pytest.mark.parametrize(
    "control", [[], [{"arm": "Control", "amount_recovered": math.nan}]]
)
def test_lift_is_null_when_control_arm_has_no_recoveries(spark, control):
    history_df = create_df_from_records(
        spark,
        EXPERIMENT_HISTORY,
        [{"arm": "Treatment", "amount_recovered": 5.0}, *control],
    )
    assert rows(bootstrap.compute_lift_interval(history_df))[0][:5] == (
        len(control),
        1,
        None,
        None,
        None,
    )


def test_adjusted_effect_maximizes_likelihood(spark, data_dir):
    fit = experiments.adjusted_treatment_effect(spark, data_dir).toArrow().to_pandas()
    observations_query = f"""SELECT responded, 1 AS intercept, arm = 'Treatment' AS treatment, ext_score_avg, age_years,
                       dpd_bucket <> 'Current' AS overdue
                FROM {TRIALS_SQL} AND responded IN (0, 1) AND overdue IS NOT NULL AND isfinite(ext_score_avg + age_years)"""
    observations = (
        run_duckdb_query(data_dir, observations_query).to_pandas().astype(float)
    )
    design_matrix = observations[fit.term].to_numpy()
    probabilities = 1 / (1 + np.exp(-design_matrix @ fit.coefficient.to_numpy()))
    covariance = np.linalg.inv(
        design_matrix.T * (probabilities * (1 - probabilities)) @ design_matrix
    )
    assert set(fit.rows_used) == {len(design_matrix)}
    assert (
        np.abs(
            covariance @ design_matrix.T @ (observations.responded - probabilities)
        ).max()
        < 1e-9
    )
    assert list(fit.std_error) == pytest.approx(np.sqrt(np.diag(covariance)))


@pytest.mark.parametrize("flaw", ["no rows", "one arm", "perfect prediction"])
def test_adjusted_effect_is_null_without_unique_mle(spark, awkward_dir, flaw):
    history_df = read_table(spark, awkward_dir, "ab_history")
    degenerate_df = {
        "no rows": history_df.limit(0),
        "one arm": history_df.where("arm = 'Treatment'"),
        "perfect prediction": history_df.where("arm = 'Control' OR responded = 1"),
    }[flaw]
    assert (
        rows(
            regression.estimate_adjusted_effect(degenerate_df).drop("term", "rows_used")
        )
        == [(None, None, None)] * 5
    )


def test_cell_level_raking_matches_row_level_raking(spark, data_dir):
    population = run_duckdb_query(
        data_dir,
        f"FROM ({load_definition('borrower_profiles')}) WHERE region_rating_client IN (1, 2, 3)",
    )
    target_margins = {
        column: population[column].to_pandas().value_counts(normalize=True)
        for column in rollout.RAKING_MARGINS
    }
    history = run_duckdb_query(data_dir, f"FROM {TRIALS_SQL}").to_pandas()
    for column, shares in target_margins.items():
        history = history[history[column].isin(shares.index)]

    actual = rows(experiments.raked_lift(spark, data_dir))
    for row, (arm, arm_rows) in zip(actual, history.groupby("arm"), strict=True):
        weights = arm_rows.arm.map({arm: 1.0})
        for column, shares in list(target_margins.items()) * 100:
            weights *= (
                arm_rows[column].map(shares)
                * len(arm_rows)
                / weights.groupby(arm_rows[column]).transform("sum")
            )
        weighted_means = [
            (weights * outcome).sum() / len(arm_rows)
            for outcome in (arm_rows.responded == 1, arm_rows.amount_recovered)
        ]
        assert row[:2] == (arm, len(arm_rows))
        assert row[2:] == pytest.approx(
            (*weighted_means, len(arm_rows) ** 2 / (weights**2).sum(), weights.max())
        )


def test_raking_returns_nulls_for_arm_missing_a_target_category(spark):
    borrower = {
        "dpd_bucket": "Current",
        "risk_tier": "Low",
        "region_rating_client": 1,
        "responded": 1,
    }
    both_tiers = [borrower, borrower | {"risk_tier": "High", "responded": 0}]
    history = [
        borrower | {"arm": "Control"},
        *(row | {"arm": "Treatment"} for row in [*both_tiers, borrower, borrower]),
    ]
    actual_df = rollout.compute_raked_outcomes(
        *(
            create_df_from_records(spark, EXPERIMENT_HISTORY, records)
            for records in (history, both_tiers)
        )
    )
    assert rows(actual_df) == [
        ("Control", 1, None, None, None, None),
        ("Treatment", 4, 0.5, 0.0, pytest.approx(3), 2.0),
    ]


@pytest.mark.parametrize(
    ("counts", "is_solvable"), [((2_500, 1, 2_500), True), ((5, 0, 5), False)]
)
def test_raking_converges_near_feasibility_boundary_and_returns_nulls_on_it(
    spark, counts, is_solvable
):
    segments = [("Current", "Low"), ("Current", "High"), ("DPD_1_30", "High")]
    history = [
        {
            "arm": "Control",
            "dpd_bucket": bucket,
            "risk_tier": tier,
            "region_rating_client": 1,
            "responded": i % 2,
        }
        for i, (bucket, tier) in enumerate(segments)
    ]
    population = [
        row for row, count in zip(history, counts, strict=True) for _ in range(count)
    ]
    actual = rollout.compute_raked_outcomes(
        *(
            create_df_from_records(spark, EXPERIMENT_HISTORY, records)
            for records in (history, population)
        )
    ).first()
    expected = (
        pytest.approx((1 / 5_001, 3 * 2_500 / 5_001), rel=1e-9)
        if is_solvable
        else (None, None)
    )
    assert (actual.response_rate, actual.max_weight) == expected


def test_solvers_raise_when_iteration_limit_is_reached(spark, medium_dir, monkeypatch):
    monkeypatch.setattr("recoup.experiments.raking.MAX_STEPS", 1)
    monkeypatch.setattr("recoup.experiments.regression.MAX_PASSES", 1)
    for job in (experiments.raked_lift, experiments.adjusted_treatment_effect):
        with pytest.raises(ArithmeticError, match="did not converge"):
            job(spark, medium_dir)
