"""Entry points that run a pipeline stage and its upstream stages on the tables in a data directory.

Outputs are written to ``out_dir``, which defaults to a new directory in the shared folder.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from recoup.experiments.reports import BREAKDOWNS, Breakdown
from recoup.functions.numeric import sum_or_zero
from recoup.plans import publishing, stages
from recoup.plans.run_folder import RunFolder
from recoup.policy import SEED, TREATMENT
from recoup.sources import files
from recoup.sources.tables import read_table, read_tables, get_table_path
from recoup.sources.workspace import resolve_output_path


def borrower_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    risk_config: str | None = None,
) -> DataFrame:
    """Run stage 1 and return the stored profiles: each borrower's bucket, tier, channel scores and contact window."""
    run = RunFolder(resolve_output_path(spark, out_dir))
    return stages.profile_stage(
        spark, get_table_path(data_dir, "applications"), run, risk_config
    )


def profile_delivered_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    risk_config: str | None = None,
) -> DataFrame:
    """Run stage 1 on raw input files with differing layouts, producing a single CSV table of profiles."""
    run = RunFolder(resolve_output_path(spark, out_dir), "csv")
    return stages.delivery_profile_stage(
        read_table(spark, data_dir, "intake_lines"), run, risk_config
    )


def borrower_offers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run stages 1-2 and return the stored offers, with their rates and the expected recovery on a response."""
    return _run_through_offer_stage(spark, data_dir, out_dir).offers.read(spark)


def stage_table_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run stages 1-3 with CSV instead of Parquet stage tables, for tools that only read CSV."""
    run = _run_through_offer_stage(spark, data_dir, out_dir, "csv")
    return stages.experiment_stage(spark, run, read_table(spark, data_dir, "responses"))


def experiment_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fraction: float = 0.5,
    seed: int = SEED,
) -> DataFrame:
    """Run stages 1-3 and return the stored results of an exact stratified split, with outcomes from the response log."""
    run = _run_through_offer_stage(spark, data_dir, out_dir)
    return stages.experiment_stage(
        spark, run, read_table(spark, data_dir, "responses"), fraction, seed
    )


def observed_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the running experiment's results, built from its enrolments and post-enrolment responses."""
    run = _run_through_offer_stage(spark, data_dir, out_dir)
    return stages.observation_stage(
        spark, run, *read_tables(spark, data_dir, "enrolments", "responses")
    )


def experiment_readout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run stage 4 on the completed experiments and return the union of the four breakdown reports it writes."""
    run = RunFolder(resolve_output_path(spark, out_dir))
    stages.readout_stage(spark, run, get_table_path(data_dir, "ab_history"))
    return reduce(
        DataFrame.unionByName,
        (_read_breakdown(spark, run, breakdown) for breakdown in BREAKDOWNS),
    )


def publish_dashboard_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the running experiment's dashboard files. Return each stored output's header, row count and total recovered."""
    run_dir = resolve_output_path(spark, out_dir)
    results = observed_results(spark, data_dir, run_dir)
    outputs = publishing.publish(
        results, resolve_output_path(spark, run_dir, "dashboard"), input_spelling=True
    )
    return reduce(
        DataFrame.unionByName,
        (_summarize_output(name, output_df) for name, output_df in outputs.items()),
    )


def _summarize_output(name: str, output_df: DataFrame) -> DataFrame:
    amount_col = (
        "total_recovered_inr" if name == publishing.SUMMARY_FILE else "amount_recovered"
    )
    return output_df.select(
        lit(name).alias("output_name"),
        lit(",".join(output_df.columns)).alias("header"),
        count("*").alias("data_rows"),
        sum_or_zero(amount_col).alias("recovered_total"),
    )


def _run_through_offer_stage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    table_format: str = "parquet",
) -> RunFolder:
    run = RunFolder(resolve_output_path(spark, out_dir), table_format)
    stages.profile_stage(spark, get_table_path(data_dir, "applications"), run)
    stages.offer_stage(spark, run)
    return run


def _read_breakdown(
    spark: SparkSession, run: RunFolder, breakdown: Breakdown
) -> DataFrame:
    return files.read_csv(spark, run.report(breakdown.name), breakdown.schema).select(
        lit(breakdown.name).alias("report"),
        lit(TREATMENT).alias("arm") if breakdown.treatment_only else "arm",
        col(breakdown.label).alias("segment"),
        "borrowers",
        "responded",
        "amount_recovered",
        "response_rate_pct",
        col(breakdown.per_head).alias("recovery_per_head"),
    )
