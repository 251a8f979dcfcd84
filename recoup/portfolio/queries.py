"""Portfolio jobs that read their input tables from a data directory.

Jobs that write output accept ``out_dir``, which defaults to a new subdirectory of the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from recoup.operators.order_statistics import approximate_medians, exact_medians
from recoup.portfolio import (
    allocation,
    explanations,
    history,
    monitoring,
    profiles,
    quality,
    refresh,
    tuning,
)
from recoup.portfolio.distributions import count_borrowers_by, count_borrowers_by_offer
from recoup.portfolio.offers import with_offers
from recoup.reporting import log_report
from recoup.schemas import LOAN_ID
from recoup.sources import filesystem
from recoup.sources.files import store_parquet
from recoup.sources.tables import read_table, read_tables
from recoup.sources.workspace import materialize, resolve_output_path


def build_current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build profiles for all applications using the default thresholds, keeping ``branch_id``."""
    return profiles.build_profiles(
        read_table(spark, data_dir, "applications"), keep=["branch_id"]
    )


def current_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current profiles with their standard offers."""
    return with_offers(build_current_profiles(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute scores, family size and goods price with exact medians. Instalment and income are returned unimputed."""
    applications = read_table(spark, data_dir, "applications")
    imputed = profiles.impute_missing(
        applications, exact_medians(applications, profiles.IMPUTABLE_COLUMNS)
    )
    return imputed.select(
        LOAN_ID, *profiles.IMPUTABLE_COLUMNS, "amt_annuity", "amt_income_total"
    )


def approx_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute scores, family size and goods price with approximate medians, computed in a single pass."""
    applications = read_table(spark, data_dir, "applications")
    imputed = profiles.impute_missing(
        applications, approximate_medians(applications, profiles.IMPUTABLE_COLUMNS)
    )
    return imputed.select(LOAN_ID, *profiles.IMPUTABLE_COLUMNS)


def age_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borrower's age in years, rounded to 1 decimal."""
    return _attributes_without_imputation(spark, data_dir).select(LOAN_ID, "age_years")


def employment_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borrower's years in the current job, or 0 if not employed."""
    return _attributes_without_imputation(spark, data_dir).select(
        LOAN_ID, "employment_years"
    )


def debt_to_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borrower's instalment as a share of income."""
    return _attributes_without_imputation(spark, data_dir).select(LOAN_ID, "dti")


def composite_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each borrower's bureau scores after imputation."""
    return build_current_profiles(spark, data_dir).select(LOAN_ID, "ext_score_avg")


def dpd_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borrower's delinquency bucket."""
    return build_current_profiles(spark, data_dir).select(LOAN_ID, "dpd_bucket")


def risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borrower's risk tier under the default thresholds."""
    return build_current_profiles(spark, data_dir).select(LOAN_ID, "risk_tier")


def channel_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borrower's three channel affinity scores before normalization."""
    scored = profiles.with_affinities(
        profiles.with_attributes(read_table(spark, data_dir, "applications"))
    )
    return scored.select(LOAN_ID, *profiles.AFFINITY_COLUMNS.values())


def normalize_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borrower's three channel affinity scores, normalized by their sum."""
    return build_current_profiles(spark, data_dir).select(
        LOAN_ID, *profiles.AFFINITY_COLUMNS.values()
    )


def preferred_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borrower's highest-scoring channel."""
    return build_current_profiles(spark, data_dir).select(LOAN_ID, "preferred_channel")


def contact_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best time of day to contact each borrower."""
    return _attributes_without_imputation(spark, data_dir).select(
        LOAN_ID, profiles.contact_window().alias("optimal_contact_window")
    )


def assign_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borrower's offer, discount and urgency flag from the standard offer matrix."""
    return current_offers(spark, data_dir).select(
        LOAN_ID, "offer_type", "discount_pct", "urgency_flag"
    )


def offer_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assumed response and recovery rates for each borrower's offer."""
    return current_offers(spark, data_dir).select(
        LOAN_ID, "base_response_rate", "recovery_rate_if_responded"
    )


def expected_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount each borrower is expected to pay if they respond to the offer."""
    return current_offers(spark, data_dir).select(LOAN_ID, "expected_recovery_amt")


def offer_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reasons for each borrower's offer and whether it depends on an imputed bureau score."""
    return explanations.explain_offers(read_table(spark, data_dir, "applications"))


def dpd_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count borrowers per delinquency bucket, in descending order of count."""
    return count_borrowers_by(build_current_profiles(spark, data_dir), "dpd_bucket")


def offer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count borrowers per delinquency bucket and offer."""
    return count_borrowers_by_offer(current_offers(spark, data_dir))


def application_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, ranges and rule violations for each loan field."""
    return quality.compute_field_quality(read_table(spark, data_dir, "applications"))


def risk_tier_configured(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count tier transitions under each valid user config. Write all validation results and log rejected configs."""
    validation_results = tuning.validate_configs(
        read_table(spark, data_dir, "risk_configs")
    )
    validation_results = store_parquet(
        validation_results,
        resolve_output_path(spark, out_dir, "config_verdicts.parquet"),
    )
    log_report(
        "Rejected configs",
        validation_results.select("config_name", "rejection").dropna(),
    )
    return tuning.count_tier_transitions(
        build_current_profiles(spark, data_dir), validation_results
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tier sizes, High-tier defaults and expected recovery for all threshold pairs from 0.30 to 0.80."""
    return tuning.sweep_thresholds(build_current_profiles(spark, data_dir))


def offer_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offer mix and expected recovery under each draft offer matrix."""
    return tuning.compare_policies(
        build_current_profiles(spark, data_dir),
        read_table(spark, data_dir, "offer_rules"),
    )


def branch_worklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 highest-value overdue borrowers per branch, channel and contact window."""
    return allocation.build_worklists(current_offers(spark, data_dir))


def discount_budget_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate a budget of 40% of the total discount cost to borrowers in descending order of risk."""
    return allocation.allocate_discount_budget(current_offers(spark, data_dir))


def offer_fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the offer rates of gender, age and region groups with those of the whole portfolio."""
    return monitoring.offer_fairness(current_offers(spark, data_dir))


def score_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each bureau score and the composite score identify borrowers with payment difficulties."""
    return monitoring.evaluate_score_discrimination(
        read_table(spark, data_dir, "applications")
    )


def population_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the current portfolio's drift, using borrowers from completed experiments as the baseline."""
    return monitoring.population_stability(
        read_table(spark, data_dir, "ab_history"),
        build_current_profiles(spark, data_dir),
    )


def offer_changes_after_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the contact plan changes caused by the application updates, and merge them into the stored plans."""
    applications, updates = read_tables(
        spark, data_dir, "applications", "application_updates"
    )
    output_path = resolve_output_path(spark, out_dir)
    plan_table = refresh.ContactPlanTable(spark, filesystem.join(output_path, "plans"))
    plan_table.start_from(refresh.build_contact_plans(applications))
    new_plans = refresh.build_contact_plans(
        materialize(refresh.apply_updates(applications, updates))
    )
    return plan_table.change_to(new_plans, filesystem.join(output_path, "changes"))


def application_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return every version of each loan with its validity interval (SCD Type 2)."""
    versions = history.build_loan_versions(
        *read_tables(spark, data_dir, "applications", "application_updates")
    )
    return store_parquet(
        versions, resolve_output_path(spark, out_dir, "loan_versions.parquet")
    )


def bucket_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month roll rates between delinquency buckets."""
    return history.roll_rates(
        *read_tables(spark, data_dir, "applications", "application_updates")
    )


def exposure_at_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrolled loan's balance and risk as of its enrolment time."""
    tables = read_tables(
        spark, data_dir, "enrolments", "applications", "application_updates"
    )
    return history.snapshot_at_enrolment(*tables)


def _attributes_without_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive attributes without computing medians, for callers that don't use imputed columns."""
    return profiles.with_attributes(
        read_table(spark, data_dir, "applications"), fills={}
    )
