"""Publish dashboard files under names that stay stable across refreshes."""

from functools import partial

from pyspark.sql import DataFrame

from recoup.concurrency import run_concurrently
from recoup.experiments import reports
from recoup.schemas import APPLICATIONS
from recoup.sources import files, filesystem

SUMMARY_FILE = "ab_test_summary.csv"
PARETO_FILE = "pareto_segments.csv"
MASTER_FOLDER = "tableau_master"


def publish(
    results: DataFrame, out_dir: str, input_spelling: bool = False
) -> dict[str, DataFrame]:
    """Write six reports as single CSV files and the BI master as a CSV directory. Return the stored outputs by name.

    With ``input_spelling``, BI master columns taken directly from the applications are uppercased to match
    the source files. Republishing overwrites all seven outputs.
    """
    aggregates = reports.Tally.of(results).condensed()
    small_reports = {
        SUMMARY_FILE: reports.summarize_arms(results),
        PARETO_FILE: reports.build_pareto_report(aggregates),
    }
    small_reports |= {
        f"{breakdown.name}.csv": breakdown.report(aggregates)
        for breakdown in reports.BREAKDOWNS
    }
    bi_master = reports.build_bi_master(results)
    if input_spelling:
        bi_master = bi_master.withColumnsRenamed(
            {name: name.upper() for name in APPLICATIONS}
        )
    writers = {
        name: partial(files.store_report, report)
        for name, report in small_reports.items()
    }
    writers[MASTER_FOLDER] = partial(files.store_csv, bi_master)
    jobs = (
        partial(write, filesystem.join(out_dir, name))
        for name, write in writers.items()
    )
    return dict(
        zip(writers, run_concurrently(results.sparkSession, *jobs), strict=True)
    )
