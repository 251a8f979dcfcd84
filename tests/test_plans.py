"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from recoup.catalog import BATCH_JOBS
from recoup.experiments import reports
from recoup.experiments.roster import deduplicate_since_enrolment
from recoup.operators.joins import prefilter_by_batch_keys
from recoup.operators.skew import apply_per_key
from recoup.sources.tables import read_tables
from tests.support import settings


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(job_or_df):
        df = (
            BATCH_JOBS[job_or_df](spark, small_dir)
            if isinstance(job_or_df, str)
            else job_or_df
        )
        df.explain()
        return capsys.readouterr().out

    return explain


def find_shuffles(plan):
    return re.findall(r"\bExchange (\w+(?:\(.*\))?),", plan)


def test_profiles_and_offers_only_project_loan_columns(no_broadcasts, plan_of):
    plan = plan_of("current_offers")
    assert find_shuffles(plan) == []
    assert not re.search("Join|Python|officer_note", plan)


def test_stratified_split_does_not_shuffle_borrowers(plan_of):
    probe_side_plan = plan_of("stratified_split").partition("BroadcastExchange")[0]
    assert "FileScan" in probe_side_plan
    assert find_shuffles(probe_side_plan) == []


@pytest.mark.parametrize("job", ["channel_performance", "sql_channel_performance"])
def test_report_pushes_down_arm_filter_and_prunes_columns(plan_of, job):
    scan = plan_of(job).partition("FileScan")[2]
    assert "EqualTo(arm,Treatment)" in scan
    assert "amt_credit" not in scan


def test_reports_from_preaggregated_tally_shuffle_only_to_sort(
    spark, small_dir, plan_of
):
    tally = reports.Tally.of(*read_tables(spark, small_dir, "ab_history")).condensed()
    for report_df in (
        reports.BY_BUCKET.report(tally),
        reports.build_pareto_report(tally),
    ):
        assert find_shuffles(plan_of(report_df)) == ["SinglePartition"]


def test_worklist_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 50, Partial", plan_of("branch_worklists"))


def test_unskewed_keys_are_shuffled_once_for_join_and_two_aggregations(
    spark, small_dir, no_broadcasts, plan_of
):
    def transform(joined_df):
        return (
            joined_df.select("sk_id_curr", "arm", "target")
            .distinct()
            .groupBy("sk_id_curr")
            .count()
        )

    applications_df, enrolments_df = read_tables(
        spark, small_dir, "applications", "enrolments"
    )
    assert (
        len(
            find_shuffles(
                plan_of(
                    apply_per_key(
                        applications_df, ["sk_id_curr"], transform, enrolments_df
                    )
                )
            )
        )
        == 2
    )


def build_deduplicated_log(spark, num_events, looping):
    """Build and deduplicate an event log for 20,000 loans in which 10% of events appear twice.

    The first ``looping`` events belong to a single loan, making it a hot key.
    """
    start_ts = "TIMESTAMP_NTZ '2025-03-03 00:00:00'"
    enrolments_df = spark.range(20_000).selectExpr(
        "id AS sk_id_curr", f"{start_ts} AS enrolled_at"
    )
    event_ids_df = spark.range(num_events).union(spark.range(0, num_events, 10))
    log_df = event_ids_df.selectExpr(
        "id", f"IF(id < {looping}, 0, id % 20000) AS sk_id_curr", f"{start_ts} AS at"
    )
    return deduplicate_since_enrolment(log_df, enrolments_df, "at")


@pytest.mark.parametrize("looping", [0, 300_000])
def test_deduplication_partition_size_stays_bounded_as_log_grows(
    spark, no_broadcasts, looping
):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        for num_events in (1_000_000, 3_000_000):
            partition_counts_df = (
                build_deduplicated_log(spark, num_events, looping)
                .groupBy(spark_partition_id())
                .count()
            )
            partition_sizes = [row["count"] for row in partition_counts_df.collect()]
            assert sum(partition_sizes) == num_events
            assert max(partition_sizes) < 600_000


def test_large_log_is_shuffled_once_for_join_and_deduplication(
    spark, no_broadcasts, plan_of
):
    assert (
        len(find_shuffles(plan_of(build_deduplicated_log(spark, 1_000_000, looping=0))))
        == 2
    )


def test_prefilter_applies_only_to_small_batches(spark, plan_of):
    large_df = spark.range(10**7)
    assert prefilter_by_batch_keys(large_df, spark.range(10**7), "id") is large_df
    filtered_df = prefilter_by_batch_keys(large_df, spark.range(3), "id")
    assert find_shuffles(plan_of(filtered_df)) == []
    assert filtered_df.count() == 3


@pytest.mark.parametrize(
    "job",
    [
        "response_attribution",
        "contact_cap_breaches",
        "threshold_sweep",
        "sql_pareto_top10",
    ],
)
def test_plan_avoids_expensive_joins_and_python_udfs(no_broadcasts, plan_of, job):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SortMergeJoin|Python", plan_of(job)
    )
