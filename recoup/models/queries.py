"""Model jobs that read their input tables from a data directory.

Jobs that write output take ``out_dir``, which defaults to a new directory under the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from recoup.models import calibration, clusters, offer_matrix, predictions, risk_rules
from recoup.portfolio.queries import build_current_profiles
from recoup.sources.files import store_report
from recoup.sources.tables import read_table, read_tables
from recoup.sources.workspace import resolve_output_path


def default_risk_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each borrower's probability of payment difficulties, as a challenger to the mean bureau score."""
    return predictions.predict_default_risk(
        read_table(spark, data_dir, "applications"), resolve_output_path(spark, out_dir)
    )


def response_propensity_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict response probability, to replace the fixed channel, timing and urgency factors."""
    return predictions.predict_response_propensity(
        read_table(spark, data_dir, "ab_history"), resolve_output_path(spark, out_dir)
    )


def uplift_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate how much the tailored strategy increases each borrower's response probability."""
    return predictions.uplift(
        read_table(spark, data_dir, "ab_history"), resolve_output_path(spark, out_dir)
    )


def recovery_share_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the share of credit that a responder repays, to replace each offer's fixed rate."""
    return predictions.predict_recovery_share(
        read_table(spark, data_dir, "ab_history"), resolve_output_path(spark, out_dir)
    )


def best_channel_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recommend a contact channel for every borrower, based on historical reach rates."""
    tables = read_tables(spark, data_dir, "applications", "contact_attempts")
    return predictions.predict_best_channel(
        *tables, resolve_output_path(spark, out_dir)
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate at each composite score, as a basis for setting risk thresholds."""
    return calibration.calibrate(build_current_profiles(spark, data_dir))


def borrower_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each borrower to one of six clusters, and write the cluster sizes and feature means to CSV."""
    segmentation = clusters.cluster_borrowers(build_current_profiles(spark, data_dir))
    store_report(
        segmentation.centres, resolve_output_path(spark, out_dir, "cluster_centres.csv")
    )
    return segmentation.members


def explainable_risk_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn up to eight interpretable risk rules, as a data-driven alternative to the manually defined tiers."""
    return risk_rules.learn_rules(build_current_profiles(spark, data_dir))


def learned_offer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offer and discount with the highest recovery per bucket and tier in completed experiments."""
    return offer_matrix.learn_offer_matrix(read_table(spark, data_dir, "ab_history"))
