"""Pipeline stages. Each can run independently, overwrites its own outputs and logs its key metrics.

Stages given the same ``tallies`` reuse its cached aggregates for metrics and reports, avoiding repeated table scans.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from recoup import schemas
from recoup.concurrency import run_concurrently
from recoup.experiments import design, reports
from recoup.plans.run_folder import RunFolder, StageNotRunError
from recoup.plans.tallies import RunAggregates
from recoup.policy import (
    SEED,
    STANDARD_OFFERS,
    STANDARD_STRATEGY,
    ContactStrategy,
    OfferPolicy,
)
from recoup.portfolio.distributions import count_borrowers_by, count_borrowers_by_offer
from recoup.portfolio.offers import lookup_offer, with_offers
from recoup.portfolio.profiles import build_profiles
from recoup.reporting import log_report
from recoup.sources import deliveries, files, filesystem
from recoup.sources.workspace import materialize
from recoup.thresholds import DEFAULT_THRESHOLDS, RiskThresholds

ARM_SUMMARY = "arm_summary"
PARETO = "pareto_segments"
BI_MASTER = "bi_master"
READOUT_OUTPUTS = (
    *(breakdown.name for breakdown in reports.BREAKDOWNS),
    PARETO,
    BI_MASTER,
)


def read_thresholds(spark: SparkSession, risk_config: str | None) -> RiskThresholds:
    """Read risk thresholds from a JSON config file, or return the defaults if no file is given."""
    return (
        RiskThresholds.from_json(filesystem.read_text(spark, risk_config))
        if risk_config
        else DEFAULT_THRESHOLDS
    )


def profile_stage(
    spark: SparkSession,
    applications_path: str,
    run: RunFolder,
    risk_config: str | None = None,
    tallies: RunAggregates | None = None,
) -> DataFrame:
    """Build borrower profiles from a CSV or Parquet table of applications."""
    thresholds = read_thresholds(spark, risk_config)
    applications = files.read_columns_by_name(
        spark, applications_path, schemas.APPLICATIONS
    )
    if not files.is_parquet(spark, applications_path):
        # Computing the medians takes several passes, so materialize to parse the CSV only once.
        applications = materialize(applications)
    return _write_profiles(applications, thresholds, run, tallies)


def delivery_profile_stage(
    lines: DataFrame, run: RunFolder, risk_config: str | None = None
) -> DataFrame:
    """Build profiles from the latest delivered record of each loan in the raw files, quarantining invalid lines."""
    thresholds = read_thresholds(lines.sparkSession, risk_config)
    ingested = deliveries.ingest_lines(lines, filesystem.join(run.root, "intake"))
    return _write_profiles(
        materialize(deliveries.get_latest_applications(ingested.accepted)),
        thresholds,
        run,
    )


def offer_stage(
    spark: SparkSession,
    run: RunFolder,
    policy: OfferPolicy = STANDARD_OFFERS,
    tallies: RunAggregates | None = None,
) -> DataFrame:
    """Assign an offer to each stored profile."""
    offers = run.offers.write(with_offers(run.profiles.read(spark), policy))
    segment_counts = (tallies or RunAggregates(spark, run)).profiles
    offer_counts = segment_counts.withColumn(
        "offer_type", lookup_offer("dpd_bucket", "risk_tier", policy)["offer_type"]
    )
    log_report(
        "Borrowers per bucket and offer",
        count_borrowers_by_offer(offer_counts, weight="count"),
    )
    return offers


def experiment_stage(
    spark: SparkSession,
    run: RunFolder,
    responses: DataFrame,
    fraction: float = 0.5,
    seed: int = SEED,
    strategy: ContactStrategy = STANDARD_STRATEGY,
    tallies: RunAggregates | None = None,
) -> DataFrame:
    """Split the stored offers into arms, compute recoveries from the responses and write the results and summary."""
    results = run.results.write(
        design.build_split_results(
            run.offers.read(spark), responses, fraction, seed, strategy
        )
    )
    summary_stage(spark, run, tallies)
    return results


def observation_stage(
    spark: SparkSession,
    run: RunFolder,
    enrolments: DataFrame,
    responses: DataFrame,
    strategy: ContactStrategy = STANDARD_STRATEGY,
) -> DataFrame:
    """Write the results of a running experiment from the stored offers, its enrolments and its response log."""
    return run.results.write(
        design.enrolled_results(run.offers.read(spark), enrolments, responses, strategy)
    )


def summary_stage(
    spark: SparkSession, run: RunFolder, tallies: RunAggregates | None = None
) -> DataFrame:
    """Write the per-arm summary of the stored results, and log it along with the lift over Control."""
    results = tallies.results if tallies else run.results.read(spark)
    summary = files.store_report(
        reports.summarize_arms(results), run.report(ARM_SUMMARY)
    )
    log_report("Arms", summary)
    log_report("Lift over Control", reports.compute_lift_over_control(summary))
    return summary


def readout_stage(
    spark: SparkSession,
    run: RunFolder,
    results_path: str | None = None,
    tallies: RunAggregates | None = None,
) -> None:
    """Test significance and write five reports and the BI master, using ``results_path`` or the run's own results.

    The results are scanned at most twice: once for the BI master and once for the aggregates used by everything else.
    """
    results = (
        read_results(spark, results_path) if results_path else run.results.read(spark)
    )
    aggregates = (
        tallies.results
        if tallies and not results_path
        else reports.Tally.of(results).condensed()
    )
    small_reports = {
        breakdown.name: breakdown.report(aggregates) for breakdown in reports.BREAKDOWNS
    }
    small_reports[PARETO] = reports.build_pareto_report(aggregates)
    run_concurrently(
        spark,
        partial(
            files.write_csv, reports.build_bi_master(results), run.report(BI_MASTER)
        ),
        partial(log_report, "Significance", reports.compute_significance(aggregates)),
        *(
            partial(files.store_report, report, run.report(name))
            for name, report in small_reports.items()
        ),
    )


def read_results(
    spark: SparkSession, path: str, required: Sequence[str] = reports.READOUT_COLUMNS
) -> DataFrame:
    """Read a results table from any source. Result columns not listed in ``required`` are optional."""
    if not filesystem.exists(spark, path):
        raise StageNotRunError(path, "experiment")
    return files.read_columns_by_name(spark, path, schemas.RESULTS, required)


def _write_profiles(
    applications: DataFrame,
    thresholds: RiskThresholds,
    run: RunFolder,
    tallies: RunAggregates | None = None,
) -> DataFrame:
    profiles = run.profiles.write(build_profiles(applications, thresholds))
    segment_counts = (tallies or RunAggregates(profiles.sparkSession, run)).profiles
    log_report(
        "Borrowers per bucket",
        count_borrowers_by(segment_counts, "dpd_bucket", weight="count"),
    )
    return profiles
