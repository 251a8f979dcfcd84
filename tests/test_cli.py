"""End-to-end tests that run every command through the CLI entry point."""

import shutil
from pathlib import Path

import pytest

from recoup.catalog import BATCH_JOBS, STREAMING_JOBS
from recoup.cli import main
from recoup.definitions import load_definition
from recoup.plans.run_folder import RunFolder
from recoup.schemas import APPLICATIONS
from recoup.sources import files
from recoup.sources.tables import TABLE_SCHEMAS, read_table, get_table_path
from tests.support import application, assert_tables_equal, run_duckdb_query, rows

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "examples" / "risk_thresholds.json"


@pytest.fixture
def recoup(spark, small_dir, tmp_path):
    """Return a CLI runner that replaces the ``{out}``, ``{data}`` and ``{table}`` placeholders with their paths."""
    paths = {name: get_table_path(small_dir, name) for name in TABLE_SCHEMAS} | {
        "data": small_dir,
        "out": tmp_path,
    }
    return lambda command: main([arg.format(**paths) for arg in command.split()])


def test_stages_run_individually(spark, recoup, tmp_path, job_log):
    assert (
        recoup(
            f"profile --applications {{applications}} --risk-config {EXAMPLE_CONFIG_PATH} --out {{out}}"
        )
        == 0
    )
    assert recoup("job learned_offer_matrix --data {data} --out {out}/matrix") == 0
    assert (
        recoup("offer --offer-matrix {out}/matrix/result.parquet learned --out {out}")
        == 0
    )
    assert recoup("experiment --responses {responses} --fraction 1 --out {out}") == 0
    assert rows(
        RunFolder(str(tmp_path)).results.read(spark).select("arm").distinct()
    ) == [("Treatment",)]
    assert recoup("readout --out {out}") == 0
    assert (
        recoup("sql pareto_top10 --results {out}/reports/bi_master.csv --out {out}")
        == 0
    )
    assert "cumulative_pct" in job_log.text


def test_pipelines_run_end_to_end(recoup, tmp_path):
    assert (
        recoup(
            "run --applications {applications} --responses {responses} --format csv --out {out}/planned"
        )
        == 0
    )
    assert (tmp_path / "planned" / "results.csv").is_dir()
    input_args = "--applications {applications} --enrolments {enrolments} --responses {responses}"
    assert recoup(f"observe {input_args} --out {{out}}/live") == 0
    assert (tmp_path / "live" / "reports" / "arm_summary.csv").is_file()
    for _ in range(2):
        assert (
            recoup(
                "publish --results {out}/live/results.parquet --input-spelling --out {out}/dashboard"
            )
            == 0
        )
    published_paths = [
        path
        for path in (tmp_path / "dashboard").iterdir()
        if not path.name.startswith(".")
    ]
    assert sorted(path.is_file() for path in published_paths) == [False, *[True] * 6]
    assert all(
        part_file.read_text().startswith("SK_ID_CURR,arm,")
        for part_file in tmp_path.glob("dashboard/*/*.csv")
    )


def test_large_sql_result_is_marked_truncated_and_requires_output_dir(
    recoup, small_dir, tmp_path, job_log
):
    argv = [
        "sql",
        "SELECT * FROM range(101)",
        "--results",
        get_table_path(small_dir, "ab_history"),
    ]
    assert main(argv) == 1
    assert "(100 of 101 rows)" in job_log.text
    assert main([*argv, "--out", str(tmp_path)]) == 0


def test_profile_ingests_raw_csv_deliveries(spark, recoup, tmp_path):
    (tmp_path / "inbox").mkdir()
    csv_row = ",".join(map(str, application(7).values()))
    (tmp_path / "inbox" / "monday.csv").write_text(
        f"{','.join(APPLICATIONS)}\n{csv_row}\n"
    )
    assert recoup("profile --deliveries {out}/inbox --out {out}") == 0
    assert rows(
        RunFolder(str(tmp_path)).profiles.read(spark).select("sk_id_curr", "risk_tier")
    ) == [(7, "Low")]


def test_incremental_loads_accept_csv(spark, recoup, small_dir, tmp_path, job_log):
    for name in ("application_updates", "repayments"):
        files.write_csv(read_table(spark, small_dir, name), str(tmp_path / name))
    assert (
        recoup(
            "refresh --applications {applications} --updates {out}/application_updates --out {out} --export"
        )
        == 0
    )
    exported_df = spark.read.parquet(str(tmp_path / "current.parquet"))
    assert_tables_equal(
        exported_df, run_duckdb_query(small_dir, load_definition("refreshed_portfolio"))
    )
    assert (
        recoup(
            "restate --repayments {out}/repayments --enrolments {enrolments} --out {out}/daily"
        )
        == 0
    )
    assert "late_amount" in job_log.text


def test_stream_processes_available_data_and_stops(
    recoup, small_dir, tmp_path, job_log
):
    (tmp_path / "responses").mkdir()
    shutil.copyfile(
        get_table_path(small_dir, "responses"), tmp_path / "responses" / "first.parquet"
    )
    assert recoup("stream arm_monitor --feeds {out} --out {out}/monitor") == 1
    assert (
        recoup("stream arm_monitor --feeds {out} --data {data} --out {out}/monitor")
        == 0
    )
    assert "lift_pp" in job_log.text


def test_invalid_input_logs_error_and_returns_exit_code_1(recoup, job_log):
    assert (
        recoup(
            "run --applications {out}/absent.csv --responses {responses} --out {out}"
        )
        == 1
    )
    assert "absent.csv" in job_log.text
    assert "stopped in the profile stage" in job_log.text


def test_experiment_requires_response_log(recoup):
    with pytest.raises(SystemExit):
        recoup("experiment --out {out}")


def test_all_jobs_are_listed(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(BATCH_JOBS) + len(
        STREAMING_JOBS
    )
