"""Ingestion jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from recoup.sources import deliveries, freshness
from recoup.sources.tables import read_table
from recoup.sources.workspace import resolve_output_path


def scan_applications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the delivered files into typed application records and quarantine invalid lines."""
    lines_df = read_table(spark, data_dir, "intake_lines")
    return deliveries.ingest_lines(
        lines_df, resolve_output_path(spark, out_dir)
    ).accepted


def intake_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize line ingestion outcomes per delivered file, so that faulty deliveries can be returned."""
    return deliveries.audit_files(read_table(spark, data_dir, "intake_lines"))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late and duplicate rows per feed and week."""
    return freshness.compute_feed_lateness(
        {name: read_table(spark, data_dir, name) for name in freshness.FEED_COLUMNS}
    )
