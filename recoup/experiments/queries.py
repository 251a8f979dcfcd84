"""Experiment jobs that run on the tables in a data directory.

Jobs that write output accept ``out_dir``, which defaults to a new directory in the shared workspace.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recoup.experiments import (
    audits,
    bootstrap,
    cash,
    dashboards,
    design,
    incrementality,
    inference,
    promises,
    regression,
    reports,
    rollout,
    sql_reports,
    tracking,
)
from recoup.experiments.roster import RosterStore
from recoup.functions.numeric import replace_nan_with_null
from recoup.operators.sampling import bernoulli_flag
from recoup.policy import CONTROL, SEED, TREATMENT
from recoup.portfolio.distributions import count_borrowers_by
from recoup.portfolio.queries import current_offers, build_current_profiles
from recoup.reporting import log
from recoup.schemas import LOAN_ID
from recoup.sources import files
from recoup.sources.tables import read_table, read_tables
from recoup.sources.workspace import resolve_output_path

# End of the half-year reporting period.
REPORTING_TIME = datetime(2025, 7, 1)

_STRATEGY_LABELS = ("strategy_channel", "strategy_window", "strategy_offer")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign borrowers to arms using an exact 50/50 split stratified by delinquency bucket."""
    return design.assign_arms(
        build_current_profiles(spark, data_dir).select(LOAN_ID, "dpd_bucket")
    )


def arm_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count borrowers per arm to verify that the split is balanced."""
    return count_borrowers_by(stratified_split(spark, data_dir), "arm")


def control_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uniform contact strategy and planned response rate for each Control borrower."""
    return _get_planned_arm(spark, data_dir, CONTROL).select(
        LOAN_ID, *_STRATEGY_LABELS, "strategy_response_rate"
    )


def treatment_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the personalised contact strategy for each Treatment borrower."""
    return _get_planned_arm(spark, data_dir, TREATMENT).select(
        LOAN_ID, *_STRATEGY_LABELS
    )


def response_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned response rate for each Treatment borrower."""
    return _get_planned_arm(spark, data_dir, TREATMENT).select(
        LOAN_ID, "strategy_response_rate"
    )


def recovered_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag borrowers found in the response log and compute the amount recovered under their arm."""
    results = design.build_split_results(
        current_offers(spark, data_dir), read_table(spark, data_dir, "responses")
    )
    return results.select(LOAN_ID, "arm", "responded", "amount_recovered")


def rehearsal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected arm summary at the planned response rates, without sampling responses."""
    return reports.summarize_arms(
        design.build_expected_results(current_offers(spark, data_dir))
    )


def promise_outcomes(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Reconcile accepted offers with later payments and classify each as kept, replaced, open or broken."""
    return promises.reconcile_promises(
        *read_tables(spark, data_dir, "accepted_offers", "repayments"), now
    )


def weighted_sample_flag(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Flag a deterministic Bernoulli sample of the history, using each row's planned response rate as its probability."""
    history = replace_nan_with_null(_read_history(spark, data_dir))
    is_sampled = bernoulli_flag(
        "strategy_response_rate", history.columns, "sample", seed
    )
    return history.select(
        "experiment_id",
        LOAN_ID,
        "arm",
        "strategy_response_rate",
        is_sampled.alias("sampled"),
    )


def enrolment_top_up(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrol all borrowers missing from the stored roster and return it. Existing arm assignments are preserved."""
    profiles = build_current_profiles(spark, data_dir)
    roster = RosterStore(spark, resolve_output_path(spark, out_dir, "roster"))
    roster.start_from(read_table(spark, data_dir, "enrolments"), profiles)
    while enrolled_count := roster.top_up(profiles):
        log.info("Enrolled %d borrowers", enrolled_count)
    return roster.read()


def rollout_holdout_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strata: Sequence[str] = rollout.HOLDOUT_STRATA,
    fraction: float = 0.9,
    seed: int = SEED,
) -> DataFrame:
    """Write the rollout assignment to Parquet, holding out 10% of each stratum as control by default."""
    assignment = rollout.assign_holdout(
        build_current_profiles(spark, data_dir), strata, fraction, seed
    )
    return files.store_parquet(
        assignment, resolve_output_path(spark, out_dir, "assignment.parquet")
    )


def arm_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a CSV report of borrowers, responses and recovery per arm for completed experiments."""
    summary = reports.summarize_arms(_read_history(spark, data_dir))
    return files.store_report(
        summary, resolve_output_path(spark, out_dir, "arm_summary.csv")
    )


def arm_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Treatment's lift over Control in response rate, total recovery and recovery per responder."""
    return reports.compute_lift_over_control(
        reports.summarize_arms(_read_history(spark, data_dir))
    )


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether response rates differ between Control and Treatment."""
    return reports.compute_significance(_aggregate_history(spark, data_dir))


def recovery_by_dpd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate responses and recovery by arm and delinquency bucket."""
    return reports.BY_BUCKET.report(_aggregate_history(spark, data_dir))


def offer_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate responses and recovery by arm and offer."""
    return reports.BY_OFFER.report(_aggregate_history(spark, data_dir))


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Treatment responses and recovery by channel."""
    return reports.BY_CHANNEL.report(_aggregate_history(spark, data_dir))


def timing_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Treatment responses and recovery by contact window."""
    return reports.BY_WINDOW.report(_aggregate_history(spark, data_dir))


def report_csv_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the report by arm and bucket to a standalone CSV file and return it as read back from that file."""
    return files.store_report(
        recovery_by_dpd(spark, data_dir),
        resolve_output_path(spark, out_dir, "recovery_by_dpd.csv"),
    )


def pareto_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a CSV report of Treatment segments ranked by amount recovered."""
    ranking = reports.build_pareto_report(_aggregate_history(spark, data_dir))
    return files.store_report(
        ranking, resolve_output_path(spark, out_dir, "pareto_segments.csv")
    )


def bi_master_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the records of completed experiments as a flat CSV dataset for BI tools."""
    return files.store_csv(
        reports.build_bi_master(_read_history(spark, data_dir)),
        resolve_output_path(spark, out_dir, "bi_master.csv"),
    )


def sql_arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL report of borrowers, responses and recovery per arm."""
    return sql_reports.run_report(
        _read_history(spark, data_dir), sql_reports.ARM_SUMMARY
    )


def sql_recovery_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL report of lift in response rate and total recovery. The result is empty unless both arms exist."""
    return sql_reports.run_report(
        _read_history(spark, data_dir), sql_reports.RECOVERY_LIFT
    )


def sql_recovery_by_dpd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL report of responses and recovery by arm and delinquency bucket."""
    return sql_reports.run_report(
        _read_history(spark, data_dir), sql_reports.RECOVERY_BY_BUCKET
    )


def sql_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL report of Treatment channels, sorted by descending response rate."""
    return sql_reports.run_report(
        _read_history(spark, data_dir), sql_reports.CHANNEL_PERFORMANCE
    )


def sql_offer_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL report of offers per arm, sorted by descending recovery per borrower."""
    return sql_reports.run_report(
        _read_history(spark, data_dir), sql_reports.OFFER_EFFECTIVENESS
    )


def sql_pareto_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL report of the top 10 Treatment segments by recovery, with their shares of the all-segment total."""
    return sql_reports.run_report(
        _read_history(spark, data_dir), sql_reports.TOP_SEGMENTS
    )


def sql_timing_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL report of Treatment contact windows, sorted by descending response rate."""
    return sql_reports.run_report(
        _read_history(spark, data_dir), sql_reports.TIMING_EFFECTIVENESS
    )


def sql_risk_tier_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL report of response rate and total recovery by risk tier and arm."""
    return sql_reports.run_report(
        _read_history(spark, data_dir), sql_reports.RISK_TIER_BREAKDOWN
    )


def results_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit completed experiments for duplicate borrowers, cross-arm contamination, overlaps and inconsistent outcomes."""
    return audits.audit_integrity(_read_history(spark, data_dir))


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find experiments and buckets with a sample ratio mismatch against the planned split."""
    return audits.check_sample_ratios(
        *read_tables(spark, data_dir, "ab_history", "experiments")
    )


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check baseline covariate balance between the arms of each experiment."""
    return audits.check_covariate_balance(_read_history(spark, data_dir))


def experiment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift and significance for all completed experiments, corrected for multiple testing."""
    return inference.build_scorecard(
        *read_tables(spark, data_dir, "ab_history", "experiments")
    )


def segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response lift per bucket and tier, with a confidence interval and a follow-up test sample size."""
    return inference.compute_lift_by_segment(_read_history(spark, data_dir))


def stratified_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Cochran-Mantel-Haenszel test per experiment, stratified by bucket, and report the pooled odds ratio."""
    return inference.run_cmh_test(_read_history(spark, data_dir))


def recovery_per_borrower_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each experiment's difference in recovery per borrower, with a confidence interval."""
    return inference.run_welch_test(_read_history(spark, data_dir))


def recovery_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recovery between arms with a Mann-Whitney U test, which is robust to a few large loans."""
    return inference.run_mann_whitney_test(_read_history(spark, data_dir))


def lift_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each bucket's recovery lift into response rate and recovery-per-responder effects."""
    return inference.decompose_lift(_read_history(spark, data_dir))


def bootstrap_lift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bootstrap confidence interval for the relative lift in recovery per borrower."""
    return bootstrap.compute_lift_interval(_read_history(spark, data_dir))


def adjusted_treatment_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the treatment effect on the odds of a response, adjusted for score, age and delinquency."""
    return regression.estimate_adjusted_effect(_read_history(spark, data_dir))


def rollout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend rollout, holdout or further testing for each segment based on historical yields."""
    return rollout.forecast_rollout(
        build_current_profiles(spark, data_dir), _read_history(spark, data_dir)
    )


def raked_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight each arm's historical outcomes to match the current borrower distribution."""
    return rollout.compute_raked_outcomes(
        _read_history(spark, data_dir), build_current_profiles(spark, data_dir)
    )


def dashboard_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a Parquet cube of results for every combination of dashboard filters."""
    cube = dashboards.build_filter_cube(_read_history(spark, data_dir))
    return files.store_parquet(
        cube, resolve_output_path(spark, out_dir, "cube.parquet")
    )


def recovery_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arm's share of recovery by borrower percentile."""
    return dashboards.compute_concentration_curve(_read_history(spark, data_dir))


def approx_recovery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the recovered amounts by arm and bucket."""
    return dashboards.compute_recovery_percentiles(_read_history(spark, data_dir))


def daily_cumulative_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active experiment's cumulative response lift and test statistic by day."""
    return tracking.compute_cumulative_lift(
        *read_tables(spark, data_dir, "enrolments", "responses")
    )


def sequential_lift_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the active experiment can stop early, using a sequential test that accounts for daily peeking."""
    return tracking.run_sequential_test(
        *read_tables(spark, data_dir, "enrolments", "responses")
    )


def time_to_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arm's time-to-response curve, accounting for right-censoring of recently enrolled borrowers."""
    return tracking.compute_response_curve(
        *read_tables(spark, data_dir, "enrolments", "responses")
    )


def variance_reduced_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the active experiment's lift in cash collected, using CUPED on pre-enrolment payments."""
    return cash.compute_cuped_lift(
        *read_tables(spark, data_dir, "enrolments", "repayments")
    )


def recovery_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of credit collected per weekly cohort and week since enrolment."""
    return cash.compute_vintages(
        *read_tables(spark, data_dir, "enrolments", "applications", "repayments")
    )


def offer_rate_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each offer's assumptions against observed responses and cash collected."""
    event_tables = read_tables(spark, data_dir, "enrolments", "responses", "repayments")
    return cash.backtest_offers(current_offers(spark, data_dir), *event_tables)


def strategy_factor_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the planned channel, timing and urgency uplifts against those observed in the active experiment."""
    event_tables = read_tables(spark, data_dir, "enrolments", "responses")
    return incrementality.backtest_factors(
        design.enrolled_results(current_offers(spark, data_dir), *event_tables)
    )


def holdout_incrementality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bucket's incremental recovery over the uncontacted holdout, net of contact costs."""
    event_tables = read_tables(
        spark, data_dir, "enrolments", "contact_attempts", "repayments"
    )
    return incrementality.compute_gain_over_holdout(
        build_current_profiles(spark, data_dir), *event_tables
    )


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ab_history")


def _aggregate_history(spark: SparkSession, data_dir: str) -> reports.Tally:
    return reports.Tally.of(_read_history(spark, data_dir))


def _get_planned_arm(spark: SparkSession, data_dir: str, arm: str) -> DataFrame:
    return design.with_strategy(
        design.assign_arms(current_offers(spark, data_dir))
    ).filter(col("arm") == arm)
