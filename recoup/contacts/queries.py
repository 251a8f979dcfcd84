"""Batch jobs that analyze the contact log in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from recoup.contacts import (
    attribution,
    compliance,
    consent,
    dialling,
    effort,
    links,
    preferences,
    reach,
)
from recoup.portfolio.queries import current_offers
from recoup.sources.files import store_parquet
from recoup.sources.tables import read_table, read_tables
from recoup.sources.workspace import resolve_output_path


def contact_cost_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare net collections with contact volume and cost for each arm."""
    return effort.compute_cost_efficiency(
        *read_tables(spark, data_dir, "enrolments", "contact_attempts", "repayments")
    )


def contact_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first-response rate by arm and attempt number."""
    return effort.compute_fatigue(
        *read_tables(spark, data_dir, "enrolments", "contact_attempts", "responses")
    )


def collection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enrolment-to-payment funnel for each weekly cohort and arm."""
    return effort.build_funnel(
        *read_tables(
            spark, data_dir, "enrolments", "contact_attempts", "responses", "repayments"
        )
    )


def strategy_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the attempts that used the channel and window prescribed for the borrower's arm."""
    tables = read_tables(spark, data_dir, "enrolments", "contact_attempts")
    return compliance.compute_adherence(current_offers(spark, data_dir), *tables)


def contact_cap_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find borrowers who were contacted more than seven times within seven days."""
    return compliance.find_cap_breaches(read_table(spark, data_dir, "contact_attempts"))


def contacts_after_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find borrowers who were contacted after they had paid in full."""
    tables = read_tables(
        spark, data_dir, "enrolments", "applications", "contact_attempts", "repayments"
    )
    return compliance.find_attempts_while_settled(*tables)


def opt_out_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attempts to opted-out contact points and flag whether the opt-out was already known."""
    return consent.find_attempts_while_opted_out(
        *read_tables(spark, data_dir, "contact_attempts", "consent_changes")
    )


def next_contact_plan(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Build the contact plan with each borrower's status, by default as of the latest attempt or enrolment."""
    enrolments, attempts, *other_tables = read_tables(
        spark, data_dir, "enrolments", "contact_attempts", "responses", "repayments"
    )
    timestamps = enrolments.select("enrolled_at").union(attempts.select("attempted_at"))
    as_of = (
        as_of
        or timestamps.toDF("at").selectExpr("max(at)").first()[0]
        or datetime.now()
    )
    return dialling.build_contact_plan(
        current_offers(spark, data_dir), enrolments, attempts, *other_tables, as_of
    )


def dead_contact_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers and mailboxes that no longer reach the borrower, with the cost of the wasted attempts."""
    return dialling.find_contacts_to_retire(
        read_table(spark, data_dir, "contact_attempts")
    )


def reach_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reach rate by channel and hour of day, inside and outside the contact windows."""
    return preferences.compute_hourly_reach(
        read_table(spark, data_dir, "contact_attempts")
    )


def response_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each response to the last non-failed attempt in the preceding 72 hours."""
    return attribution.attribute_last_touch(
        *read_tables(spark, data_dir, "responses", "contact_attempts")
    )


def observed_contact_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the channel and window with the highest reach rate for each borrower."""
    return preferences.infer_contact_preferences(
        read_table(spark, data_dir, "contact_attempts")
    )


def approx_weekly_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate weekly and cumulative distinct borrowers reached per channel from stored weekly sketches."""
    sketches = reach.build_weekly_sketches(
        read_table(spark, data_dir, "contact_attempts")
    )
    return reach.estimate_reach(
        store_parquet(
            sketches, resolve_output_path(spark, out_dir, "reach_sketches.parquet")
        )
    )


def linked_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group borrowers who share phones or mailboxes, and count the arms in each group."""
    return links.find_linked_groups(
        *read_tables(spark, data_dir, "contact_attempts", "enrolments")
    )
