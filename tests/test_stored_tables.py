"""Tests that incrementally loaded tables stay consistent under duplicates, late data and partial failures."""

import shutil
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from recoup.definitions import load_definition
from recoup.experiments.cash import DailyRecoveryStore
from recoup.portfolio import refresh
from recoup.portfolio.queries import offer_changes_after_refresh
from recoup.schemas import ENROLMENTS, REPAYMENTS
from recoup.sources.event_log import EventLog, Span
from recoup.sources.keyed_table import KeyedTable
from recoup.sources.tables import read_tables
from recoup.sources.workspace import materialized, get_shared_dir
from tests.support import (
    assert_tables_equal,
    get_file_mtimes,
    create_df_from_tuples,
    create_df_from_records,
    run_duckdb_query,
    rows,
    settings,
)

ENTRIES_SCHEMA = {"key": "int", "at": "int", "is_deleted": "boolean"}
EVENTS_SCHEMA = {"id": "bigint", "at": "timestamp_ntz"}


@pytest.mark.parametrize("max_change_sets", [0, 1, 16])
def test_merge_keeps_latest_row_per_key_regardless_of_arrival_order(
    spark, tmp_path, max_change_sets
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        ENTRIES_SCHEMA,
        ("key",),
        order=("at",),
        max_change_sets=max_change_sets,
    )
    assert rows(table.read()) == []
    batches = [
        [(1, 5, False), (2, 5, False), (3, 5, False), (None, 5, False)],
        [(1, 4, False), (2, 7, True), (3, 7, True), (None, 6, False)],
        [(4, 1, False), (9, 1, True)],
        [(2, 6, False), (3, 8, False)],
    ]
    for batch in batches:
        table.merge(create_df_from_tuples(spark, ENTRIES_SCHEMA, batch))
    assert rows(table.read()) == [(None, 6), (1, 5), (3, 8), (4, 1)]
    assert len(table.superseded_folders()) == {0: 6, 1: 3, 16: 0}[max_change_sets]


def test_merge_is_atomic_and_skips_committed_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ENTRIES_SCHEMA, ("key",))
    table.merge(
        create_df_from_tuples(spark, ENTRIES_SCHEMA, [(1, 1, False)]), version=0
    )
    failing_df = spark.range(4).selectExpr(
        "id AS key", "IF(id < 3, 2, raise_error('lost')) AS at", "false AS is_deleted"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.merge(failing_df, version=1)
    assert (table.version(), rows(table.read())) == (0, [(1, 1)])
    table.merge(
        create_df_from_tuples(spark, ENTRIES_SCHEMA, [(1, 2, False)]), version=1
    )
    table.merge(
        create_df_from_tuples(spark, ENTRIES_SCHEMA, [(1, 3, False)]), version=1
    )
    assert rows(table.read()) == [(1, 2)]


def test_event_log_deduplicates_events_and_keeps_first_batch_id(spark, tmp_path):
    log = EventLog(spark, str(tmp_path), EVENTS_SCHEMA, "id", "at")
    sunday = datetime(2025, 3, 9, 23, 59)
    monday = datetime(2025, 3, 10)
    june = datetime(2025, 6, 1)
    assert log.add(create_df_from_tuples(spark, EVENTS_SCHEMA, []), 0).days == []
    log.add(
        create_df_from_tuples(
            spark, EVENTS_SCHEMA, [(1, sunday), (1, sunday), (2, june)]
        ),
        1,
    )
    for _ in range(2):
        span = log.add(
            create_df_from_tuples(spark, EVENTS_SCHEMA, [(1, sunday), (3, monday)]), 2
        )
    assert span.days == [sunday.date(), monday.date()]
    assert rows(log.read().drop("at")) == [(1, 1), (2, 1), (3, 2)]
    assert rows(log.added_by(2, span).select("id")) == [(3,)]
    assert rows(log.read_since(monday.date()).select("id")) == [(2,), (3,)]
    assert all(
        "week=2025-05-26" in path for path in log.read_days([june.date()]).inputFiles()
    )


@pytest.mark.parametrize("condition", ["id <> 9", "id > 9"])
def test_observed_span_matches_span_from_separate_scan(spark, condition):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    june = datetime(2025, 6, 1, 23, 59, 59, 999_999)
    records = [
        (2, june),
        (2, june),
        (5, dst_gap_time),
        (9, datetime(2030, 1, 1)),
        (None, None),
    ]
    events = create_df_from_tuples(spark, EVENTS_SCHEMA, records)
    is_event = expr(condition)
    observed_df, get_span = Span.observe(events, is_event, "at", "id")
    with materialized(observed_df.filter(~is_event)):
        assert get_span() == Span.of(events.filter(is_event), "at", "id")


def test_next_write_does_not_commit_orphaned_task_output(spark, tmp_path):
    events = create_df_from_tuples(spark, EVENTS_SCHEMA, [(1, datetime(2025, 3, 10))])
    orphaned_task_dir = (
        tmp_path / "_temporary" / "0" / "task_202503100000_0001_m_000000"
    )
    EventLog(spark, str(tmp_path / "other"), EVENTS_SCHEMA, "id", "at").add(events, 0)
    shutil.copytree(tmp_path / "other", orphaned_task_dir)
    log = EventLog(spark, str(tmp_path), EVENTS_SCHEMA, "id", "at")
    log.add(events, 0)
    assert rows(log.read().select("id")) == [(1,)]


def test_small_batch_is_deduplicated_against_large_log(spark, tmp_path):
    log = EventLog(spark, str(tmp_path), EVENTS_SCHEMA, "id", "at")
    noon = expr("TIMESTAMP_NTZ '2025-03-10 12:00:00'")
    log.add(spark.range(50_000).withColumn("at", noon), 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        span = log.add(spark.range(49_998, 50_002).withColumn("at", noon), 1)
    assert rows(log.added_by(1, span).select("id")) == [(50_000,), (50_001,)]


def test_batch_is_deduplicated_within_its_span_and_avoids_small_files(spark, tmp_path):
    def make_events(start, end):
        return spark.range(start, end).withColumn(
            "at", expr("TIMESTAMP_NTZ '2025-03-10' + id * INTERVAL 1 SECOND")
        )

    log = EventLog(spark, str(tmp_path), EVENTS_SCHEMA, "id", "at")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        log.add(make_events(0, 5_000), 0)
        span = log.add(make_events(4_998, 5_001), 1)
    assert rows(log.read_span(span).select("id", "batch_id")) == [
        (4_998, 0),
        (4_999, 0),
        (5_000, 1),
    ]
    assert len(list(tmp_path.rglob("*.parquet"))) == 2


def test_materialized_table_uses_shared_dir_and_is_deleted_on_exit(spark):
    with materialized(spark.range(3, numPartitions=1)) as df:
        table_dir = Path(df.inputFiles()[0].removeprefix("file://")).parent
        assert rows(df) == [(0,), (1,), (2,)]
    assert (
        str(table_dir.parent)
        == get_shared_dir(spark)
        == spark.conf.get("spark.checkpoint.dir")
    )
    assert not table_dir.exists()


def test_portfolio_is_independent_of_update_batching(spark, awkward_dir, tmp_path):
    applications, updates = read_tables(
        spark, awkward_dir, "applications", "application_updates"
    )
    portfolio = refresh.PortfolioTable(spark, str(tmp_path))
    for remainder in (2, 0, 1, 2):
        portfolio.start_from(applications)
        portfolio.apply(updates.filter(col("update_id") % 3 == remainder))
    expected = run_duckdb_query(awkward_dir, load_definition("refreshed_portfolio"))
    assert_tables_equal(portfolio.read(), expected)
    assert_tables_equal(refresh.apply_updates(applications, updates), expected)


def test_incremental_offer_changes_match_full_plan_rebuild(
    spark, awkward_dir, tmp_path
):
    changes = offer_changes_after_refresh(spark, awkward_dir, str(tmp_path)).toArrow()
    assert changes.num_rows > 0
    assert_tables_equal(
        offer_changes_after_refresh(spark, awkward_dir, str(tmp_path)), changes
    )
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "changes" / "1.parquet")), changes
    )
    loans = refresh.apply_updates(
        *read_tables(spark, awkward_dir, "applications", "application_updates")
    )
    assert_tables_equal(
        refresh.ContactPlanTable(spark, str(tmp_path / "plans")).read(),
        refresh.build_contact_plans(loans),
    )


def test_late_booking_restates_only_its_payment_date(spark, tmp_path):
    def load_payments(*payments):
        records = [
            (
                payment_id,
                1,
                datetime(2025, 3, paid_day),
                datetime(2025, 3, booked_day),
                Decimal(amount),
                "card",
            )
            for payment_id, paid_day, booked_day, amount in payments
        ]
        store.load(create_df_from_tuples(spark, REPAYMENTS, records), enrolments)

    enrolments = create_df_from_records(
        spark,
        ENROLMENTS,
        [{"sk_id_curr": 1, "arm": "Control", "enrolled_at": datetime(2025, 3, 2)}],
    )
    store = DailyRecoveryStore(spark, str(tmp_path))
    load_payments((1, 1, 1, "5"), (2, 2, 2, "100"))
    initial_mtimes = get_file_mtimes(tmp_path / "totals")
    for _ in range(2):
        load_payments((2, 2, 2, "100"), (3, 2, 20, "-40"))
    assert rows(store.read()) == [
        (date(2025, 3, 1), None, 1, 0, 5, 0),
        (date(2025, 3, 2), "Control", 1, 1, 60, -40),
    ]
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path / "totals").items()
