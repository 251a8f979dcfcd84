"""Random assignments have no SQL definition, so these tests check their invariants and downstream results."""

from functools import partial

import pytest

from recoup.definitions import load_definition
from recoup.experiments import queries as experiments
from recoup.plans import queries as plans
from tests.support import (
    assert_tables_equal,
    get_file_mtimes,
    run_duckdb_query,
    rows,
    compute_expected_results,
)


@pytest.fixture(scope="module")
def results(spark, awkward_dir):
    return plans.experiment_results(spark, awkward_dir).toArrow()


def find_imbalanced_strata(
    data_dir, assignments, strata_columns, numerator=1, denominator=2
):
    query = f"""SELECT {strata_columns} FROM assigned GROUP BY ALL
                    HAVING count(*) FILTER (arm = 'Treatment') <> count(*) * {numerator} // {denominator}
                        OR count(*) FILTER (arm IN ('Treatment', 'Control')) <> count(*)"""
    return rows(run_duckdb_query(data_dir, query, assigned=assignments))


def test_results_are_balanced_per_bucket_and_match_response_log(awkward_dir, results):
    assert find_imbalanced_strata(awkward_dir, results, "dpd_bucket") == []
    assert_tables_equal(results, compute_expected_results(awkward_dir, results))


def test_csv_round_trip_between_stages_preserves_results(spark, awkward_dir, results):
    assert_tables_equal(plans.stage_table_roundtrip(spark, awkward_dir), results)


@pytest.mark.parametrize(
    ("job", "condition"),
    [
        (experiments.stratified_split, "true"),
        (experiments.recovered_amount, "true"),
        (experiments.control_policy, "arm = 'Control'"),
        (experiments.treatment_policy, "arm = 'Treatment'"),
        (experiments.response_propensity, "arm = 'Treatment'"),
    ],
)
def test_each_step_matches_stored_results(spark, awkward_dir, results, job, condition):
    actual_df = job(spark, awkward_dir)
    query = f"SELECT {', '.join(actual_df.columns)} FROM results WHERE {condition}"
    assert_tables_equal(
        actual_df, run_duckdb_query(awkward_dir, query, results=results)
    )


def test_simulated_experiment_matches_planned_rates(spark, small_dir):
    control, treatment = experiments.rehearsal_summary(spark, small_dir).collect()
    assert control.actual_response_rate_pct == 38
    assert 0.5016 < treatment.avg_response_rate < 0.5744
    for arm in (control, treatment):
        assert arm.total_responded == pytest.approx(
            arm.total_borrowers * arm.avg_response_rate
        )
    credit_query = "SELECT sum(amt_credit) FROM applications JOIN control USING (sk_id_curr) WHERE NOT isnan(amt_credit)"
    [(control_credit,)] = rows(
        run_duckdb_query(
            small_dir,
            credit_query,
            control=experiments.control_policy(spark, small_dir).toArrow(),
        )
    )
    assert control.total_recovered_inr == pytest.approx(0.38 * 0.9 * control_credit)


def test_rollout_holds_out_ten_percent_of_each_stratum(spark, medium_dir, tmp_path):
    assignments = experiments.rollout_holdout_split(
        spark, medium_dir, str(tmp_path)
    ).toArrow()
    assert (
        find_imbalanced_strata(
            medium_dir, assignments, "branch_id, dpd_bucket, risk_tier", 9, 10
        )
        == []
    )
    strata_query = f"""SELECT sk_id_curr, branch_id, dpd_bucket, risk_tier
                 FROM applications JOIN ({load_definition("borrower_profiles")}) USING (sk_id_curr)"""
    assert_tables_equal(
        assignments.drop_columns("arm"), run_duckdb_query(medium_dir, strata_query)
    )


def test_incremental_enrolment_preserves_existing_arms_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    run_enrolment = partial(
        experiments.enrolment_top_up, spark, awkward_dir, str(tmp_path)
    )
    assignments = run_enrolment().toArrow()
    all_borrowers_query = f"""SELECT sk_id_curr, dpd_bucket, arm IS NULL AS is_new, arm
                    FROM enrolments FULL JOIN ({load_definition("borrower_profiles")}) USING (sk_id_curr)"""
    existing_arms = run_duckdb_query(
        awkward_dir,
        "SELECT * REPLACE (if(is_new, NULL, arm) AS arm) FROM roster",
        roster=assignments,
    )
    assert_tables_equal(
        existing_arms, run_duckdb_query(awkward_dir, all_borrowers_query)
    )
    assert (
        find_imbalanced_strata(
            awkward_dir, assignments.filter(assignments["is_new"]), "dpd_bucket"
        )
        == []
    )
    mtimes_before = get_file_mtimes(tmp_path)
    assert_tables_equal(run_enrolment(), assignments)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_weighted_sampling_uses_per_row_probability(spark, large_dir):
    flagged = experiments.weighted_sample_flag(spark, large_dir).toArrow()
    outliers_query = """SELECT experiment_id, arm, tenth
                  FROM (SELECT *, least(greatest(strategy_response_rate, 0), 1) AS p, floor(p * 10) AS tenth
                        FROM flagged)
                  GROUP BY GROUPING SETS ((), (experiment_id), (arm), (tenth))
                  HAVING abs(sum(sampled - p)) > 4 * sqrt(sum(p * (1 - p))) + 2"""
    assert rows(run_duckdb_query(large_dir, outliers_query, flagged=flagged)) == []


def test_weighted_sampling_handles_null_boundary_and_out_of_range_probabilities(
    spark, awkward_dir
):
    flagged_df = experiments.weighted_sample_flag(spark, awkward_dir).select(
        "strategy_response_rate", "sampled"
    )
    deterministic_df = flagged_df.distinct().filter(
        "strategy_response_rate IS NULL OR strategy_response_rate NOT IN (0.38, 0.5)"
    )
    assert dict(rows(deterministic_df)) == {None: 0, -0.2: 0, 0.0: 0, 1.0: 1, 1.4: 1}
    assert deterministic_df.count() == 5
