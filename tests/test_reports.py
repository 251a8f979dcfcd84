"""Tests for the standard readout and the SQL reports, using small tables with hand-computed results."""

import csv
import math

import pytest
from recoup.experiments import queries as experiments
from recoup.experiments import reports, sql_reports
from recoup.schemas import EXPERIMENT_HISTORY
from tests.support import (
    create_df_from_tuples,
    create_df_from_records,
    run_duckdb_query,
    rows,
)


def create_results_df(spark, *records):
    defaults = {
        "sk_id_curr": 1,
        "arm": "Treatment",
        "dpd_bucket": "Current",
        "responded": 0,
        "amount_recovered": 0.0,
    }
    return create_df_from_records(
        spark, EXPERIMENT_HISTORY, [defaults | record for record in records]
    )


@pytest.mark.parametrize(
    ("control", "treatment", "wanted"),
    [
        ((38, 62), (52, 48), (3.4141, 0.06464, 1, False, False, 38.0, 52.0)),
        ((30, 70), (46, 54), (4.775, 0.028875, 1, True, False, 30.0, 46.0)),
        ((380, 620), (523, 477), (40.7111, 0.0, 1, True, True, 38.0, 52.3)),
        ((10, 10), (10, 11), (0.0, 1.0, 1, False, False, 50.0, 47.62)),
        ((0, 10), (0, 10), (None, None, 1, None, None, 0.0, 0.0)),
        (
            (10**12, 10**12),
            (10**12 + 10**6, 10**12 - 10**6),
            (1.0, 0.317311, 1, False, False, 50.0, 50.0),
        ),
    ],
)
def test_chi_square_with_continuity_correction(spark, control, treatment, wanted):
    arm_counts = [
        ("Control", sum(control), control[0]),
        ("Treatment", sum(treatment), treatment[0]),
        ("control", 5, 5),
    ]
    tally = reports.Tally(
        create_df_from_tuples(
            spark,
            {"arm": "string", "records": "bigint", "responded": "bigint"},
            arm_counts,
        )
    )
    assert rows(reports.compute_significance(tally)) == [wanted]


def test_cumulative_pct_sums_rounded_shares_in_readout_and_exact_shares_in_sql(spark):
    results_df = create_results_df(
        spark,
        *(
            {"risk_tier": tier, "amount_recovered": 100.0}
            for tier in ("Low", "Medium", "High")
        ),
    )
    columns = ["risk_tier", "cumulative_pct"]
    readout_df = reports.build_pareto_report(reports.Tally.of(results_df)).select(
        *columns
    )
    sql_df = sql_reports.run_report(results_df, sql_reports.TOP_SEGMENTS).select(
        *columns
    )
    assert rows(readout_df, ordered=True) == [
        ("High", 33.33),
        ("Low", 66.66),
        ("Medium", 99.99),
    ]
    assert rows(sql_df, ordered=True) == [
        ("High", 33.33),
        ("Low", 66.67),
        ("Medium", 100.0),
    ]


def test_arm_means_ignore_missing_values_and_include_duplicates(spark):
    credit_records = [{"amt_credit": credit} for credit in (10.0, 10.0, None, math.nan)]
    other_records = [
        {"sk_id_curr": None, "dpd_bucket": None, "amt_credit": 40.0},
        {"arm": "Control"},
        {"arm": None},
    ]
    results_df = create_results_df(spark, *credit_records, *other_records)
    for source in (results_df, reports.Tally.with_means(results_df).condensed()):
        summary_df = reports.summarize_arms(source).select(
            "arm", "total_borrowers", "avg_credit_amt"
        )
        assert rows(summary_df, ordered=True) == [
            ("Control", 1, None),
            ("Treatment", 4, 20.0),
        ]


def test_arm_summary_without_responders(spark):
    results_df = create_results_df(spark, {"amount_recovered": 7.0})
    assert reports.summarize_arms(results_df).first().contact_efficiency == 7.0
    assert (
        sql_reports.run_report(results_df, sql_reports.ARM_SUMMARY)
        .first()
        .recovery_per_response
        is None
    )


def test_null_group_key_is_kept_only_in_sql_report(spark):
    results_df = create_results_df(spark, {"strategy_channel": None})
    assert rows(reports.BY_CHANNEL.report(reports.Tally.of(results_df))) == []
    assert rows(
        sql_reports.run_report(results_df, sql_reports.CHANNEL_PERFORMANCE)
    ) == [(None, 1, 0, 0.0, 0.0, 0.0)]


def test_lift_without_control_arm(spark):
    results_df = create_results_df(spark, {"responded": 1})
    assert rows(
        reports.compute_lift_over_control(reports.summarize_arms(results_df))
    ) == [(None,) * 4]
    assert rows(sql_reports.run_report(results_df, sql_reports.RECOVERY_LIFT)) == []


def test_registered_results_view_is_queryable(spark):
    sql_reports.register_results_view(
        create_results_df(
            spark, {"amount_recovered": float("nan")}, {"amount_recovered": 2.5}
        )
    )
    assert rows(spark.sql("SELECT count(*), sum(amount_recovered) FROM ab")) == [
        (2, 2.5)
    ]


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (experiments.sql_arm_summary, "arm NULLS FIRST"),
        (experiments.sql_recovery_by_dpd, "dpd_bucket NULLS FIRST, arm NULLS FIRST"),
        (experiments.sql_risk_tier_breakdown, "risk_tier NULLS FIRST, arm NULLS FIRST"),
        (
            experiments.sql_channel_performance,
            "response_rate_pct DESC, strategy_channel NULLS FIRST",
        ),
        (
            experiments.sql_timing_effectiveness,
            "response_rate_pct DESC, strategy_window NULLS FIRST",
        ),
        (
            experiments.sql_offer_effectiveness,
            "arm NULLS FIRST, avg_recovery_per_borrower DESC, strategy_offer",
        ),
        (
            experiments.sql_pareto_top10,
            "total_recovered DESC, dpd_bucket NULLS FIRST, risk_tier NULLS FIRST",
        ),
    ],
)
def test_sql_reports_are_sorted(spark, awkward_dir, job, order):
    actual = job(spark, awkward_dir).toArrow()
    assert rows(actual, ordered=True) == rows(
        run_duckdb_query(awkward_dir, f"FROM found ORDER BY {order}", found=actual),
        True,
    )
