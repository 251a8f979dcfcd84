"""Tests for streaming jobs with late and duplicate rows. The job is restarted for each set of input files."""

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from recoup.schemas import APPLICATIONS, ENROLMENTS
from recoup.sources.freshness import FEED_COLUMNS
from recoup.sources.keyed_table import KeyedTable
from recoup.sources.tables import TABLE_SCHEMAS, read_tables
from recoup.streaming.allocation import AdaptiveAllocation
from recoup.streaming.arm_monitor import ArmMonitor
from recoup.streaming.contact_feed import ChannelWindows, ContactIngest, FloodAlerts
from recoup.streaming.follow_ups import UnansweredContacts
from recoup.streaming.offer_upsert import OfferUpsert
from recoup.streaming.settlements import SettlementTracker
from tests.awkward import generate_edge_case_tables
from tests.support import (
    application,
    create_arrow_table,
    assert_tables_equal,
    with_read_counter,
    create_df_from_tuples,
    create_df_from_records,
    rows,
)

FILE_COUNTER = count()


def timestamp_at(hours):
    return datetime(2025, 3, 8) + timedelta(hours=hours)


def make_attempt(attempt_id, loan_id, hours, **overrides):
    timestamps = dict.fromkeys(["attempted_at", "logged_at"], timestamp_at(hours))
    defaults = {"channel": "CALL", "outcome": "reached", "cost_amt": Decimal(2)}
    return {
        "attempt_id": attempt_id,
        "sk_id_curr": loan_id,
        **timestamps,
        **defaults,
        **overrides,
    }


def make_response(response_id, loan_id, hours):
    return {
        "response_id": response_id,
        "sk_id_curr": loan_id,
        "responded_at": timestamp_at(hours),
        "logged_at": timestamp_at(hours),
    }


def write_feeds_and_run(job, **feeds):
    """Write a new file to each of the job's feeds, process all available data, and return the job's result."""
    landing_dir = Path(job.folder, "landing")
    for name in job.feeds:
        (landing_dir / name).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(TABLE_SCHEMAS[name], feeds.get(name, [])),
            landing_dir / name / f"{next(FILE_COUNTER)}.parquet",
        )
    return job.catch_up(*job.open_feeds(str(landing_dir)))


def count_batch_scans(job, batch_id, **feeds):
    """Process one micro-batch and return the number of times the job scanned it."""
    prepared_df = job.prepare(
        *(
            create_df_from_records(job.spark, TABLE_SCHEMAS[name], feeds.get(name, []))
            for name in job.feeds
        )
    )
    batch_df, rows_read = with_read_counter(prepared_df)
    job.process(batch_df, batch_id)
    return rows_read.value / prepared_df.count()


def test_ingest_deduplicates_attempts_and_quarantines_invalid_rows(spark, tmp_path):
    job = ContactIngest(spark, str(tmp_path))
    first_batch = [
        make_attempt(1, 1, 0, channel=" sms", logged_at=timestamp_at(1)),
        make_attempt(2, None, 0),
        make_attempt(3, 1, 0, channel="FAX"),
    ]
    write_feeds_and_run(
        job, contact_attempts=[*first_batch, *first_batch, make_attempt(4, 1, 2_000)]
    )
    ingested_df = write_feeds_and_run(
        job,
        contact_attempts=[
            *first_batch,
            make_attempt(5, 9, 0, logged_at=timestamp_at(2_001)),
        ],
    )
    actual = rows(ingested_df.select("attempt_id", "channel", "is_late"))
    assert actual == [(1, "SMS", False), (4, "CALL", False), (5, "CALL", True)]
    assert rows(job.quarantine.read().select("attempt_id", "reason")) == [
        (2, "no loan"),
        (3, "unknown channel"),
    ]


def test_ingest_scans_batch_twice_and_is_idempotent(spark, tmp_path):
    job = ContactIngest(spark, str(tmp_path))
    attempts = [
        make_attempt(1, 1, 0),
        make_attempt(2, None, 0),
        make_attempt(3, 1, 400),
    ]
    for _ in range(2):
        assert count_batch_scans(job, 0, contact_attempts=attempts * 2) == 2
    assert rows(job.read().select("attempt_id")) == [(1,), (3,)]
    assert rows(job.quarantine.read().select("attempt_id")) == [(2,)]


def test_ingest_handles_empty_all_invalid_and_all_valid_batches_but_fails_on_null_logged_at(
    spark, tmp_path
):
    def ingest(*attempts):
        return rows(
            write_feeds_and_run(job, contact_attempts=attempts).select(
                "attempt_id", "outcome", "is_late"
            )
        )

    job = ContactIngest(spark, str(tmp_path))
    assert ingest() == []
    assert ingest(*[make_attempt(1, 1, 0, channel=None)] * 2) == []
    expected = [(None, "reached", False), (2, None, None)]
    assert (
        ingest(
            *[
                make_attempt(2, 1, 0, outcome=None, attempted_at=None),
                make_attempt(None, 1, 0),
            ]
            * 2
        )
        == expected
    )
    with pytest.raises(StreamingQueryException):
        ingest(make_attempt(3, 1, 0), make_attempt(4, 1, 0, logged_at=None))
    assert job.read().count() == len(expected)
    assert rows(job.quarantine.read().select("attempt_id", "reason")) == [
        (1, "no channel")
    ]


@pytest.mark.parametrize("table_was_written", [False, True])
def test_partially_failed_batch_is_counted_exactly_once(
    spark, tmp_path, monkeypatch, table_was_written
):
    def failing_merge(*args, **kwargs):
        if table_was_written:
            original_merge(*args, **kwargs)
        raise OSError("power cut")

    job = ChannelWindows(spark, str(tmp_path))
    original_merge = KeyedTable.merge
    write_feeds_and_run(
        job,
        contact_attempts=[
            make_attempt(1, 1, 26.5),
            make_attempt(2, 1, 27, channel=None, cost_amt=None),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(KeyedTable, "merge", failing_merge)
        write_feeds_and_run(
            job,
            contact_attempts=[
                make_attempt(1, 1, 26.5),
                make_attempt(3, None, 26, outcome="failed"),
            ],
        )
    assert rows(write_feeds_and_run(job)) == [
        (timestamp_at(26), "CALL", 2, 1, 1, 4),
        (timestamp_at(27), "OTHER", 1, 1, 0, 0),
    ]


def test_flood_detector_counts_by_calendar_day_across_restarts(spark, tmp_path):
    def run_detector(hours):
        return rows(
            write_feeds_and_run(
                FloodAlerts(spark, str(tmp_path)),
                contact_attempts=[make_attempt(h, 1, h) for h in hours],
            )
        )

    assert run_detector(range(17, 31)) == []
    assert run_detector([47, 47, 48]) == [
        (1, timestamp_at(24).date(), 9, timestamp_at(24), timestamp_at(47))
    ]


def test_far_future_timestamp_does_not_suppress_flood_alert(spark, tmp_path):
    job = FloodAlerts(spark, str(tmp_path))
    write_feeds_and_run(job, contact_attempts=[make_attempt(0, 2, 24 * 365)])
    assert rows(
        write_feeds_and_run(job, contact_attempts=[make_attempt(1, 1, 3)] * 50)
    ) == [(1, timestamp_at(0).date(), 50, timestamp_at(3), timestamp_at(3))]


def test_hourly_aggregator_writes_only_affected_hours(spark, tmp_path):
    job = ChannelWindows(spark, str(tmp_path))
    write_feeds_and_run(
        job, contact_attempts=[make_attempt(hour, 1, hour) for hour in range(50)]
    )
    assert (
        write_feeds_and_run(
            job, contact_attempts=[make_attempt(99, 1, 7, logged_at=timestamp_at(487))]
        ).count()
        == 50
    )
    (change_set,) = tmp_path.glob("hours/*-changes")
    assert rows(spark.read.parquet(str(change_set))) == [
        (timestamp_at(7), "CALL", 2, 2, 0, 4)
    ]


@pytest.mark.parametrize(
    "job_type",
    [
        ContactIngest,
        ChannelWindows,
        FloodAlerts,
        ArmMonitor,
        OfferUpsert,
        UnansweredContacts,
        SettlementTracker,
    ],
)
def test_batches_in_reverse_order_match_single_batch_result(
    spark, awkward_dir, tmp_path, monkeypatch, job_type
):
    tables = generate_edge_case_tables(seed=1)
    static_dfs = read_tables(spark, awkward_dir, *job_type.fixed_tables)
    feeds = {
        name: sorted(tables[name], key=itemgetter(FEED_COLUMNS[name][-1]))
        for name in job_type.feeds
    }
    single_batch_result = write_feeds_and_run(
        job_type(spark, str(tmp_path / "at once"), *static_dfs), **feeds
    ).toArrow()
    monkeypatch.setattr("recoup.operators.joins.MAX_LISTED_KEYS", 5)
    for batch_index in (2, 1, 0):
        batch = {
            name: feed[
                len(feed) * batch_index // 3 : len(feed) * (batch_index + 1) // 3
            ]
            for name, feed in feeds.items()
        }
        reversed_result = write_feeds_and_run(
            job_type(spark, str(tmp_path / "reversed"), *static_dfs), **batch
        )
    assert single_batch_result.num_rows > 0
    assert_tables_equal(reversed_result, single_batch_result)


def test_arm_metrics_are_published_after_each_batch(spark, tmp_path):
    arm_by_loan = {1: "Control", 2: "Control", 3: "Treatment", 4: "Holdout"}
    enrolments = create_df_from_tuples(
        spark,
        ENROLMENTS,
        [(loan_id, arm, timestamp_at(10)) for loan_id, arm in arm_by_loan.items()],
    )
    first_batch = [
        make_response(1, 1, 500),
        make_response(2, 3, 9),
        make_response(3, None, 20),
        make_response(4, 99, 20),
    ]
    metrics_df = write_feeds_and_run(
        ArmMonitor(spark, str(tmp_path), enrolments), responses=first_batch
    )
    assert rows(metrics_df.select("arm", "lift_pp")) == [
        ("Control", 0),
        ("Holdout", -50),
        ("Treatment", -50),
    ]
    second_batch = [*first_batch, make_response(5, 1, 11), make_response(6, 3, 10)]
    assert rows(
        write_feeds_and_run(
            ArmMonitor(spark, str(tmp_path), enrolments), responses=second_batch
        )
    ) == [
        ("Control", 2, 2, 1, timestamp_at(500), 50, 0),
        ("Holdout", 1, 0, 0, None, 0, -50),
        ("Treatment", 1, 1, 1, timestamp_at(10), 100, 50),
    ]


def test_offer_upsert_applies_latest_update_and_keeps_initial_medians(spark, tmp_path):
    def make_update(update_id, loan_id, hours, deleted=False, **fields):
        return application(loan_id, **fields) | {
            "update_id": update_id,
            "changed_at": timestamp_at(hours),
            "is_deleted": deleted,
        }

    def create_job(median_score):
        return OfferUpsert(
            spark,
            str(tmp_path),
            create_df_from_records(
                spark, APPLICATIONS, [application(0, score=median_score)]
            ),
        )

    write_feeds_and_run(
        create_job(0.25),
        application_updates=[
            make_update(1, 1, 5),
            make_update(2, 2, 5, deleted=True),
            make_update(3, 3, 5),
        ],
    )
    late_updates = [
        make_update(4, 1, 4, score=0.5),
        make_update(5, 2, 4),
        make_update(6, 3, 5, deleted=True),
        make_update(7, 4, 0, score=None),
    ]
    offers_df = write_feeds_and_run(create_job(0.875), application_updates=late_updates)
    actual = rows(
        offers_df.select("sk_id_curr", "update_id", "ext_score_avg", "offer_type")
    )
    assert actual == [
        (1, 1, 0.75, "Payment Reminder"),
        (4, 7, 0.25, "Settlement Offer"),
    ]


def test_follow_ups_are_added_when_due_and_removed_when_answered(spark, tmp_path):
    def run_tracker(**feeds):
        return [
            row[0]
            for row in rows(
                write_feeds_and_run(UnansweredContacts(spark, str(tmp_path)), **feeds)
            )
        ]

    attempts = [
        make_attempt(1, 1, 0),
        make_attempt(2, 1, 1),
        make_attempt(3, 2, 400),
        make_attempt(4, 2, 0, outcome="failed"),
    ]
    assert run_tracker(contact_attempts=attempts) == []
    assert run_tracker(responses=[make_response(1, None, 472)]) == [1, 2]
    assert run_tracker(
        responses=[make_response(2, 1, 73), make_response(3, 9, 900)],
        contact_attempts=attempts,
    ) == [1, 3]
    assert run_tracker(
        contact_attempts=[make_attempt(5, 1, 73), make_attempt(6, 1, 74)]
    ) == [1, 3, 6]


def test_follow_ups_scan_batch_three_times_and_write_only_changed_rows(
    spark, tmp_path, monkeypatch
):
    job = UnansweredContacts(spark, str(tmp_path))
    attempts = [make_attempt(1, 1, 0), make_attempt(2, 2, 0)]
    assert (
        count_batch_scans(
            job, 0, contact_attempts=attempts, responses=[make_response(1, 9, 500)]
        )
        == 3
    )
    monkeypatch.setattr("recoup.operators.joins.MAX_LISTED_KEYS", 1)
    attempts += [make_attempt(3, 2, 1)] * 2
    for _ in range(2):
        assert (
            count_batch_scans(
                job, 1, contact_attempts=attempts, responses=[make_response(2, 1, 72)]
            )
            == 3
        )
    assert rows(job.read()) == [
        (2, 2, timestamp_at(0), timestamp_at(72)),
        (3, 2, timestamp_at(1), timestamp_at(73)),
    ]
    (change_set,) = tmp_path.glob("list/*-changes")
    assert rows(spark.read.parquet(str(change_set))) == [
        (1, 1, timestamp_at(0), timestamp_at(72), True),
        (3, 2, timestamp_at(1), timestamp_at(73), False),
    ]


def test_follow_ups_handle_empty_batches_null_keys_and_duplicate_attempts(
    spark, tmp_path, no_broadcasts, monkeypatch
):
    def run_tracker(**feeds):
        return [
            row[0]
            for row in rows(
                write_feeds_and_run(UnansweredContacts(spark, str(tmp_path)), **feeds)
            )
        ]

    monkeypatch.setattr("recoup.operators.joins.MAX_LISTED_KEYS", 1)
    assert run_tracker() == []
    attempts_with_nulls = [
        make_attempt(None, 1, 0),
        make_attempt(3, None, 0),
        make_attempt(4, 1, 0, outcome=None),
    ]
    attempts = [
        *[make_attempt(1, 1, 0)] * 200,
        make_attempt(2, 2, 0),
        *attempts_with_nulls,
        make_attempt(5, 1, 0, attempted_at=None),
    ]
    # A response with a null ID advances the job's current time but does not mark any attempt as answered.
    assert run_tracker(
        contact_attempts=attempts,
        responses=[make_response(None, 2, 1), make_response(None, None, 99)],
    ) == [1, 2]
    assert run_tracker(
        contact_attempts=attempts, responses=[make_response(1, 1, 0)] * 2
    ) == [2]


def test_late_payments_update_settlement_time(spark, tmp_path):
    enrolments = create_df_from_tuples(
        spark,
        ENROLMENTS,
        [(1, "Holdout", timestamp_at(0)), (2, "Control", timestamp_at(0))],
    )
    job = SettlementTracker(
        spark,
        str(tmp_path),
        enrolments,
        create_df_from_records(spark, APPLICATIONS, [application(1)]),
    )

    def process_payments(*payments):
        columns = ("payment_id", "sk_id_curr", "paid_at", "amount")
        values = [
            (payment_id, loan_id, timestamp_at(hours), Decimal(amount))
            for payment_id, loan_id, hours, amount in payments
        ]
        return rows(
            write_feeds_and_run(
                job, repayments=[dict(zip(columns, row, strict=True)) for row in values]
            )
        )

    first_batch = [
        (1, 1, 10, 60_000),
        (2, 1, 400, 40_000),
        (3, 1, -1, 100_000),
        (4, 2, 0, 5),
    ]
    assert process_payments(*first_batch) == [
        (1, 2, 100_000, timestamp_at(400), True, timestamp_at(400)),
        (2, 1, 5, timestamp_at(0), None, None),
    ]
    assert process_payments(*first_batch, (5, 1, 500, -1))[0] == (
        1,
        3,
        99_999,
        timestamp_at(500),
        False,
        timestamp_at(400),
    )
    assert process_payments((6, 1, 400, -1))[0] == (
        1,
        4,
        99_998,
        timestamp_at(500),
        False,
        None,
    )
    assert process_payments((7, 1, 5, 40_000))[0] == (
        1,
        5,
        139_998,
        timestamp_at(500),
        True,
        timestamp_at(10),
    )


def test_allocation_favours_better_arm_for_new_borrowers_and_keeps_existing_assignments(
    spark, tmp_path
):
    def make_cohort(loan_ids, hours):
        arms = ["Control", "Treatment", "Control", "Treatment", "Holdout"]
        return [
            {
                "sk_id_curr": loan_id,
                "arm": arms[loan_id % 5],
                "enrolled_at": timestamp_at(hours),
            }
            for loan_id in loan_ids
        ]

    job = AdaptiveAllocation(spark, str(tmp_path))
    initial_allocations = rows(
        write_feeds_and_run(job, enrolments=make_cohort(range(500), 0))
    )
    treatment_responses = [
        make_response(loan_id, loan_id, 30) for loan_id in range(1, 500, 5)
    ]
    second_batch = [
        *make_cohort(range(500), 0),
        *make_cohort(range(500, 510), 48),
        *make_cohort(range(1_000, 2_000), 24 * 10),
    ]
    allocations_df = write_feeds_and_run(
        job, enrolments=second_batch, responses=treatment_responses
    )

    assert rows(allocations_df)[:500] == initial_allocations
    reassigned_df = (
        allocations_df.filter("allocated_arm <> arm")
        .select("enrolled_at", "allocated_arm")
        .distinct()
    )
    assert rows(reassigned_df) == [(timestamp_at(240), "Treatment")]
    shares_df = allocations_df.select(
        "enrolled_at", "evidence_borrowers", "treatment_share"
    ).distinct()
    # By day 10, the 400 and 8 non-holdout borrowers in the two earlier cohorts have completed their 7-day response window.
    assert rows(shares_df) == [
        (timestamp_at(0), 0, 0.5),
        (timestamp_at(48), 0, 0.5),
        (timestamp_at(240), 408, 0.9),
    ]
    last_cohort_counts = dict(
        rows(
            allocations_df.filter("sk_id_curr >= 1000").groupBy("allocated_arm").count()
        )
    )
    assert last_cohort_counts == {
        "Holdout": 200,
        "Control": pytest.approx(80, abs=30),
        "Treatment": pytest.approx(720, abs=30),
    }

    latest_allocation = (
        write_feeds_and_run(job, enrolments=make_cohort([5_000], 24 * 20))
        .filter("sk_id_curr = 5000")
        .first()
    )
    assert (
        latest_allocation.evidence_borrowers
        == 408 + 400 + last_cohort_counts["Control"]
    )


def test_allocations_are_independent_of_batch_boundaries(spark, tmp_path):
    arms = ["Control", "Treatment"]
    enrolments = [
        {"sk_id_curr": n, "arm": arms[n % 2], "enrolled_at": timestamp_at(n // 60 * 72)}
        for n in range(600)
    ]
    responses = [
        make_response(n, n, n // 60 * 72 + n % 200)
        for n in range(600)
        if n % (3 if n % 2 else 5) == 0
    ]

    def allocate(num_batches):
        job = AdaptiveAllocation(spark, str(tmp_path / str(num_batches)))
        hours_per_batch = 900 // num_batches
        for start, end in (
            (timestamp_at(hours_per_batch * i), timestamp_at(hours_per_batch * (i + 1)))
            for i in range(num_batches)
        ):
            result = write_feeds_and_run(
                job,
                enrolments=[
                    row for row in enrolments if start <= row["enrolled_at"] < end
                ],
                responses=[row for row in responses if start <= row["logged_at"] < end],
            )
        return result.toArrow()

    single_batch_result, *multi_batch_results = map(allocate, (1, 3, 10))
    for result in multi_batch_results:
        assert_tables_equal(result, single_batch_result)
    allocations = single_batch_result.to_pylist()
    unchanged_arm_enrolment_times = [
        row["enrolled_at"] for row in allocations if row["allocated_arm"] == row["arm"]
    ]
    assert len(unchanged_arm_enrolment_times) < len(allocations) == 600
    for row in allocations:
        assert row["evidence_borrowers"] == sum(
            enrolled_at + timedelta(days=7) < row["enrolled_at"]
            for enrolled_at in unchanged_arm_enrolment_times
        )
