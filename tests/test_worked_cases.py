"""Tests for each job's boundary conditions, using small inputs with hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

import pytest

from recoup.catalog import BATCH_JOBS
from recoup.experiments.incrementality import backtest_factors
from recoup.schemas import RESULTS
from tests.support import application, create_df_from_records, rows, write_tables

MONDAY = datetime(2025, 3, 3)
ID_COUNTER = count()


def timestamp_at(hours):
    return MONDAY + timedelta(hours=hours)


def enrolment(loan, arm="Control", hours=0):
    return {"sk_id_curr": loan, "arm": arm, "enrolled_at": timestamp_at(hours)}


def make_attempt(loan, hours, outcome="no_answer", **overrides):
    defaults = {
        "attempted_at": timestamp_at(hours),
        "logged_at": timestamp_at(hours),
        "channel": "CALL",
        "cost_amt": Decimal(2),
    }
    return {
        "attempt_id": next(ID_COUNTER),
        "sk_id_curr": loan,
        "contact_point_id": 1,
        "outcome": outcome,
        **defaults,
        **overrides,
    }


def make_response(loan, hours):
    return {
        "response_id": next(ID_COUNTER),
        "sk_id_curr": loan,
        "responded_at": timestamp_at(hours),
        "logged_at": timestamp_at(hours),
    }


def make_payment(loan, hours, amount):
    timestamps = {"paid_at": timestamp_at(hours), "booked_at": timestamp_at(hours)}
    return {
        "payment_id": next(ID_COUNTER),
        "sk_id_curr": loan,
        "amount": Decimal(amount),
        **timestamps,
    }


@pytest.fixture
def job(spark, tmp_path):
    """Return a function that runs a batch job on a data directory containing only the given rows."""
    return lambda name, *args, **tables: BATCH_JOBS[name](
        spark, write_tables(tmp_path, **tables), *args
    )


def test_sequential_lift_for_25_vs_75_percent_response_rates(job):
    enrolments = [
        enrolment(loan, "Control" if loan < 4 else "Treatment") for loan in range(8)
    ]
    on_time_responses = [make_response(loan, 14 * 24) for loan in (0, 4, 5, 6)]
    late_response = make_response(1, 14 * 24 + 1)
    immature_enrolment = enrolment(9, hours=2)
    result_df = job(
        "sequential_lift_test",
        enrolments=[*enrolments, immature_enrolment],
        responses=[*on_time_responses, late_response],
    )
    variance = 2 * (0.25 * 0.75 / 4)
    prior_variance = 0.05**2
    likelihood_ratio = math.sqrt(variance / (variance + prior_variance)) * math.exp(
        0.5**2 * prior_variance / (2 * variance * (variance + prior_variance))
    )
    margin = 100 * math.sqrt(
        variance
        * (variance + prior_variance)
        / prior_variance
        * math.log((variance + prior_variance) / variance / 0.05**2)
    )
    [(day, *metrics, can_stop)] = rows(result_df)
    assert (day, can_stop) == (date(2025, 3, 17), False)
    assert metrics == pytest.approx(
        [4, 4, 50, 50 - margin, 50 + margin, 1 / likelihood_ratio]
    )


def test_holdout_incrementality_uses_four_weeks_of_payments_net_of_cost(job):
    duplicate_payment = make_payment(1, 0, 102)
    out_of_window_payments = [make_payment(1, -1, 999), make_payment(2, 28 * 24, 999)]
    result_df = job(
        "holdout_incrementality",
        applications=[application(loan) for loan in range(1, 5)],
        enrolments=[
            enrolment(1),
            enrolment(2),
            enrolment(3, "Holdout"),
            enrolment(4, "Holdout"),
        ],
        contact_attempts=[make_attempt(1, 5)],
        repayments=[
            duplicate_payment,
            duplicate_payment,
            make_payment(2, 9, 20),
            make_payment(3, 9, 60),
            *out_of_window_payments,
        ],
    )
    # Control margins are 100 and 20 and Holdout margins are 60 and 0, so the gain is 30 with standard errors of 40 and 30.
    [(*labels, cash, cost, gain, ci_low, ci_high)] = rows(result_df)
    assert (labels, cash, cost, gain) == (["Current", "Control", 2, 2], 61, 1, 30)
    assert (ci_low, ci_high) == pytest.approx(
        (30 - 1.96 * 50, 30 + 1.96 * 50), abs=0.01
    )


def test_backtest_compares_planned_and_observed_factors(spark):
    def make_arm_records(arm, planned_rate, num_responders):
        common_fields = {
            "arm": arm,
            "preferred_channel": "SMS",
            "urgency_flag": False,
            "strategy_response_rate": planned_rate,
        }
        return [
            common_fields | {"responded": int(i < num_responders)} for i in range(100)
        ]

    result = backtest_factors(
        create_df_from_records(
            spark,
            RESULTS,
            make_arm_records("Control", 0.4, 25)
            + make_arm_records("Treatment", 0.5, 50),
        )
    ).first()
    ci_multiplier = math.exp(1.96 * math.sqrt(0.03 + 0.01))
    assert (result.planned_factor, result.observed_factor, result.plan_holds) == (
        1.25,
        2,
        False,
    )
    assert (result.ci_low, result.ci_high) == pytest.approx(
        (2 / ci_multiplier, 2 * ci_multiplier), rel=1e-4
    )


def test_contact_plan_reports_first_matching_suppression_reason(job):
    now, week = 1_000, 7 * 24
    attempts_at_cap = [
        make_attempt(loan, now - hours) for loan in (1, 2, 3) for hours in range(7)
    ]
    attempts_below_cap = [
        make_attempt(5, now - hours) for hours in (*range(6), week, -1)
    ]
    result_df = job(
        "next_contact_plan",
        timestamp_at(now),
        applications=[application(loan) for loan in range(1, 9)],
        enrolments=[
            *map(enrolment, range(1, 7)),
            enrolment(7, "Holdout"),
            enrolment(8, hours=now + 1),
        ],
        contact_attempts=[
            *attempts_at_cap,
            *attempts_below_cap,
            make_attempt(4, now - 71, "reached"),
            make_attempt(6, now - 72, "reached"),
        ],
        responses=[
            make_response(1, now),
            make_response(2, now - week + 1),
            make_response(6, now - week),
        ],
        repayments=[
            make_payment(1, now, 100_000),
            make_payment(6, 1, 99_999),
            make_payment(6, now + 1, 1),
        ],
    )
    expected_statuses = [
        "settled",
        "in touch",
        "at the cap",
        "awaiting reply",
        "due",
        "due",
    ]
    assert rows(result_df.select("sk_id_curr", "status")) == list(
        enumerate(expected_statuses, 1)
    )


def test_contact_point_is_dead_after_three_failures_or_one_wrong_person_outcome(job):
    recovered_attempts = [
        *(make_attempt(1, hours, "failed") for hours in (1, 2, 3, 4)),
        make_attempt(1, 2, "reached"),
    ]
    failing_attempts = [
        *(make_attempt(2, hours, "failed") for hours in (1, 2, 3)),
        make_attempt(2, 0, "reached"),
        make_attempt(2, 4),
    ]
    duplicate_attempts = [make_attempt(3, 1, "failed")] * 3
    wrong_person_attempt = make_attempt(4, 1, "wrong_person")
    result_df = job(
        "dead_contact_points",
        contact_attempts=[
            *recovered_attempts,
            *failing_attempts,
            *duplicate_attempts,
            wrong_person_attempt,
        ],
    )
    assert rows(result_df) == [(2, 1, timestamp_at(0), 3, 0, 6), (4, 1, None, 0, 1, 2)]


def test_contacts_are_flagged_strictly_after_settlement_until_reversal(job):
    result_df = job(
        "contacts_after_settlement",
        applications=[application(1), application(2)],
        enrolments=[enrolment(1), enrolment(2)],
        contact_attempts=[
            make_attempt(loan, hours)
            for loan in (1, 2)
            for hours in (9, 10, 11, 20, 21)
        ],
        repayments=[
            make_payment(1, 5, 1),
            make_payment(1, 10, 99_999),
            make_payment(1, 20, -1),
            *[make_payment(2, 5, 50_000)] * 2,
        ],
    )
    assert rows(result_df) == [(1, "Control", 2, 4, timestamp_at(11), timestamp_at(20))]


def test_hourly_reach_rate_weights_loans_equally(job):
    retry_attempts = [make_attempt(1, 9.5) for _ in range(9)]
    reached_attempts = [
        make_attempt(2, 9, "reached", channel=" call"),
        make_attempt(2, 3, "reached"),
    ]
    result_df = job(
        "reach_by_hour",
        contact_attempts=[
            *retry_attempts,
            *reached_attempts,
            make_attempt(None, 3),
            make_attempt(2, 3, None),
        ],
    )
    assert rows(result_df) == [
        ("CALL", 3, None, 1, 1, 1, pytest.approx(1.5)),
        ("CALL", 9, "Morning (9-11 AM)", 2, 10, 0.5, pytest.approx(0.75)),
    ]


def test_feed_lateness_counts_rows_over_each_threshold_by_event_week(job):
    delayed_attempts = [
        make_attempt(1, 0, logged_at=timestamp_at(delay))
        for delay in (-5, 1, 1.5, 24, 25, 168, 169.9)
    ]
    result_df = job(
        "feed_lateness",
        contact_attempts=[*delayed_attempts, delayed_attempts[-1], make_attempt(1, -1)],
    )
    assert rows(result_df) == [
        ("contact_attempts", date(2025, 2, 24), 1, 0, 0, 0, 0, 0),
        ("contact_attempts", date(2025, 3, 3), 7, 1, 5, 3, 1, 169),
    ]


def test_offer_explanations_give_reasons_and_flag_reliance_on_imputed_scores(job):
    thin_file_application = application(3, score=None, ext_source_1=0.25)
    high_risk_application = application(4, score=0.25, target=1, amt_annuity=35_000.0)
    result_df = job(
        "offer_explanations",
        applications=[
            *map(application, range(3)),
            thin_file_application,
            high_risk_application,
        ],
    )
    assert rows(
        result_df.select(
            "sk_id_curr",
            "bucket_reason",
            "tier_reason",
            "filled_scores",
            "rests_on_fill",
        )
    )[2:] == [
        (
            2,
            "no payment difficulties, score at least 0.6",
            "score at least 0.65",
            0,
            False,
        ),
        (
            3,
            "no payment difficulties, score below 0.6",
            "score from 0.45 to below 0.65",
            2,
            True,
        ),
        (
            4,
            "payment difficulties, score below 0.5, instalment at most 35% of income",
            "score below 0.45",
            0,
            False,
        ),
    ]


def test_opt_out_applies_from_changed_at_and_is_known_from_logged_at(job):
    consent_changes = [
        {
            "consent_id": next(ID_COUNTER),
            "contact_point_id": 1,
            "changed_at": timestamp_at(changed_hour),
            "logged_at": timestamp_at(logged_hour),
            "is_allowed": is_allowed,
        }
        for changed_hour, logged_hour, is_allowed in [
            (10, 10, True),
            (10, 15, False),
            (20, 40, True),
            (30, 50, False),
            (31, 31, None),
        ]
    ]
    attempts = [make_attempt(None, hours) for hours in (9, 10, 15, 20, 35, 45, 50)]
    result_df = job(
        "opt_out_breaches",
        contact_attempts=attempts * 2,
        consent_changes=consent_changes * 2,
    )
    expected = [
        (10, 10, False),
        (15, 10, True),
        (35, 30, True),
        (45, 30, False),
        (50, 30, True),
    ]
    assert rows(result_df.select("attempted_at", "opted_out_at", "was_known")) == [
        (timestamp_at(attempt_hour), timestamp_at(opt_out_hour), was_known)
        for attempt_hour, opt_out_hour, was_known in expected
    ]


def test_payment_is_attributed_to_active_promise(job):
    def make_promise(loan, hours, due_in_days, amount=100):
        terms = {
            "agreed_amt": Decimal(amount),
            "due_on": timestamp_at(24 * due_in_days).date(),
        }
        return {
            "acceptance_id": next(ID_COUNTER),
            "sk_id_curr": loan,
            "accepted_at": timestamp_at(hours),
            **terms,
        }

    promises = [
        make_promise(1, 0, 5),
        make_promise(1, 10, 0),
        make_promise(2, 0, 9),
        make_promise(3, 0, 10),
    ]
    excluded_promises = [
        make_promise(2, 5, 9, amount=0),
        make_promise(2, 30, 0),
        make_promise(3, 240, 20),
        make_promise(None, 0, 5),
    ]
    payments = [
        make_payment(1, 0, 30),
        make_payment(1, 10, 150),
        make_payment(1, 23, -50),
        make_payment(1, 24, -1),
        make_payment(3, 240, 100),
    ]
    result_df = job(
        "promise_outcomes",
        timestamp_at(240),
        accepted_offers=promises * 2 + excluded_promises,
        repayments=payments * 2,
    )
    assert [row[-2:] for row in rows(result_df)] == [
        (30, "replaced"),
        (100, "kept"),
        (0, "broken"),
        (0, "open"),
    ]
