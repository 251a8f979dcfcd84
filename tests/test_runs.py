"""Tests for end-to-end runs and individual stages: outputs, failure handling and resuming."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from recoup import schemas
from recoup.definitions import load_definition
from recoup.experiments import design, reports
from recoup.plans import runs, stages
from recoup.plans.run_folder import RunFolder, StageNotRunError, StageTable
from recoup.policy import STANDARD_OFFERS
from recoup.portfolio.distributions import count_borrowers_by, count_borrowers_by_offer
from recoup.portfolio.queries import risk_tier_configured
from recoup.sources import files
from recoup.sources.tables import read_table, get_table_path
from recoup.thresholds import ConfigError
from tests.awkward import NUM_LOANS
from tests.support import (
    assert_tables_equal,
    with_read_counter,
    get_file_mtimes,
    create_df_from_records,
    run_duckdb_query,
    rows,
)


def test_run_builds_reports_from_csv_and_resume_reruns_stale_stages(
    spark, small_dir, tmp_path, job_log
):
    applications = read_table(spark, small_dir, "applications")
    responses_path = get_table_path(small_dir, "responses")
    files.write_csv(applications, str(tmp_path / "applications"))
    (tmp_path / "risk.json").write_text(
        '{"low_min_ext_score": 0.55, "high_max_ext_score": 0.35}'
    )
    portfolio = runs.Portfolio(
        str(tmp_path / "applications"), str(tmp_path / "risk.json")
    )
    run = RunFolder(str(tmp_path / "run"))

    assert runs.run_experiment(spark, portfolio, run, responses_path) == [
        "profile",
        "offer",
        "experiment",
        "readout",
    ]
    expected_sql = f"""SELECT * REPLACE (CASE WHEN ext_score_avg >= 55e-2 THEN 'Low'
                                          WHEN ext_score_avg < 35e-2 THEN 'High' ELSE 'Medium' END AS risk_tier)
                   FROM ({load_definition("borrower_profiles")})"""
    assert_tables_equal(
        run.profiles.read(spark), run_duckdb_query(small_dir, expected_sql)
    )
    assert len(list(Path(run.root, "reports").glob("[!.]*"))) == 7
    for title in (
        "per bucket",
        "per bucket and offer",
        "Arms",
        "Lift over Control",
        "Significance",
    ):
        assert f"{title}\n" in job_log.text
    exported = files.read_columns_by_name(
        spark, run.report(stages.BI_MASTER), schemas.RESULTS, required=()
    ).toArrow()
    assert_tables_equal(
        exported, run.results.read(spark).select(*exported.column_names)
    )

    assert runs.run_experiment(spark, portfolio, run, responses_path, resume=True) == []
    with pytest.raises(ValueError, match="other settings"):
        runs.run_experiment(spark, portfolio, run, responses_path, seed=1, resume=True)
    with pytest.raises(ValueError, match="other settings"):
        runs.run_experiment(
            spark, portfolio, run, get_table_path(small_dir, "repayments"), resume=True
        )
    stages.offer_stage(spark, run)
    assert runs.run_experiment(spark, portfolio, run, responses_path, resume=True) == [
        "experiment",
        "readout",
    ]
    assert_tables_equal(
        files.read_columns_by_name(
            spark, run.report(stages.BI_MASTER), schemas.RESULTS, required=()
        ),
        exported,
    )


@pytest.fixture
def logged(monkeypatch):
    """Capture the reports logged by the stages, keyed by title."""
    reports_by_title = {}
    monkeypatch.setattr(
        stages,
        "log_report",
        lambda title, report: reports_by_title.update({title: report.toArrow()}),
    )
    return reports_by_title


def test_stages_share_table_scans_across_reports(
    spark, awkward_dir, tmp_path, monkeypatch, logged
):
    def read_with_counter(table, session):
        df, rows_read = with_read_counter(original_read(table, session))
        counters.append((Path(table.path).stem, rows_read))
        return df

    portfolio = runs.Portfolio(get_table_path(awkward_dir, "applications"))
    run = RunFolder(str(tmp_path))
    original_read = StageTable.read
    counters = []
    scan_counts = Counter()
    with monkeypatch.context() as patch:
        patch.setattr(StageTable, "read", read_with_counter)
        runs.run_experiment(
            spark, portfolio, run, get_table_path(awkward_dir, "responses")
        )
    for name, rows_read in counters:
        scan_counts[name] += rows_read.value / NUM_LOANS
    # Each table is read by the next stage. Two are also aggregated for reports, and the split scans the offers twice.
    assert scan_counts == {"profiles": 2, "offers": 3, "results": 2}
    assert_tables_equal(
        logged["Borrowers per bucket"],
        count_borrowers_by(run.profiles.read(spark), "dpd_bucket"),
        ordered=True,
    )
    assert_tables_equal(
        logged["Borrowers per bucket and offer"],
        count_borrowers_by_offer(run.offers.read(spark)),
        ordered=True,
    )
    assert_tables_equal(
        logged["Arms"], reports.summarize_arms(run.results.read(spark)), ordered=True
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(None, None)], [("Current", "Low"), ("Current", None), ("?", "High")] * 2],
)
def test_logged_offer_counts_match_stored_offers_for_any_labels(
    spark, tmp_path, logged, labels
):
    run = RunFolder(str(tmp_path))
    profiles = [{"dpd_bucket": bucket, "risk_tier": tier} for bucket, tier in labels]
    run.profiles.write(create_df_from_records(spark, schemas.PROFILES, profiles))
    policy = replace(
        STANDARD_OFFERS, matrix={"Current": STANDARD_OFFERS.matrix["DPD_61_90"]}
    )
    offers = stages.offer_stage(spark, run, policy)
    assert_tables_equal(
        logged["Borrowers per bucket and offer"],
        count_borrowers_by_offer(offers),
        ordered=True,
    )


def test_failed_run_resumes_from_incomplete_stage(
    spark, awkward_dir, tmp_path, monkeypatch
):
    enrolments_path = get_table_path(awkward_dir, "enrolments")
    responses_path = get_table_path(awkward_dir, "responses")
    portfolio = runs.Portfolio(get_table_path(awkward_dir, "applications"))
    run = RunFolder(str(tmp_path))
    original_enrolled_results = design.enrolled_results
    failing_filter = expr("IF(sk_id_curr < 100, true, raise_error('disk lost'))")
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="disk lost"
    ) as exc_info:
        patch.setattr(
            design,
            "enrolled_results",
            lambda *tables: original_enrolled_results(*tables).filter(failing_filter),
        )
        runs.run_observation(spark, portfolio, run, enrolments_path, responses_path)
    assert "observation stage" in exc_info.value.__notes__[0]

    # Simulate a partially written file.
    Path(run.results.path).mkdir(exist_ok=True)
    Path(run.results.path, "part-00000.parquet").write_bytes(b"PAR1")
    with pytest.raises(StageNotRunError):
        stages.summary_stage(spark, run)

    completed_stage_mtimes = get_file_mtimes(run.profiles.path) | get_file_mtimes(
        run.offers.path
    )
    assert runs.run_observation(
        spark, portfolio, run, enrolments_path, responses_path, resume=True
    ) == ["observation", "summary"]
    assert completed_stage_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert_tables_equal(
        run.results.read(spark),
        run_duckdb_query(awkward_dir, load_definition("observed_results")),
    )

    completed_run_mtimes = get_file_mtimes(tmp_path)
    assert (
        runs.run_observation(
            spark, portfolio, run, enrolments_path, responses_path, resume=True
        )
        == []
    )
    assert get_file_mtimes(tmp_path) == completed_run_mtimes
    with pytest.raises(ValueError, match="other settings"):
        runs.run_observation(
            spark, portfolio, run, "another roster", responses_path, resume=True
        )

    # Outputs from the previous run must not make a new run that fails immediately look complete.
    missing_inputs = runs.Portfolio(str(tmp_path / "absent.csv"))
    for resume in (False, True):
        with pytest.raises(FileNotFoundError, match="absent.csv"):
            runs.run_observation(
                spark, missing_inputs, run, enrolments_path, responses_path, resume
            )


def test_missing_input_error_names_upstream_stage(spark, tmp_path):
    run = RunFolder(str(tmp_path))
    with pytest.raises(StageNotRunError, match="run the profile stage first"):
        stages.offer_stage(spark, run)
    with pytest.raises(StageNotRunError, match="run the offer stage first"):
        stages.experiment_stage(spark, run, spark.range(0))
    for results_path in (None, str(tmp_path / "elsewhere.csv")):
        with pytest.raises(StageNotRunError, match="run the experiment stage first"):
            stages.readout_stage(spark, run, results_path)


def test_invalid_config_fails_run_before_writing_output(spark, small_dir, tmp_path):
    (tmp_path / "risk.json").write_text('{"high_max_ext_score": 0.9}')
    portfolio = runs.Portfolio(
        get_table_path(small_dir, "applications"), str(tmp_path / "risk.json")
    )
    with pytest.raises(ConfigError, match="wrong order"):
        runs.run_experiment(
            spark,
            portfolio,
            RunFolder(str(tmp_path / "run")),
            get_table_path(small_dir, "responses"),
        )
    assert not (tmp_path / "run").exists()


def test_invalid_configs_are_logged_and_skipped(spark, awkward_dir, tmp_path, job_log):
    tier_transitions = risk_tier_configured(spark, awkward_dir, str(tmp_path))
    assert rows(tier_transitions.groupBy("config_name").sum("borrowers")) == [
        (f"config {n}", NUM_LOANS) for n in range(4)
    ]
    for reason in ("no object", "unknown key", "not numeric", "wrong order"):
        assert reason in job_log.text


def test_tier_transitions_match_reference_when_configs_exceed_inline_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr("recoup.portfolio.tuning.MAX_INLINED_CUTOFFS", 2)
    assert_tables_equal(
        risk_tier_configured(spark, awkward_dir),
        run_duckdb_query(awkward_dir, load_definition("risk_tier_configured")),
    )
