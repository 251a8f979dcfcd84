"""The lender's input tables, each stored as a ``<name>.parquet`` file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from recoup import schemas
from recoup.sources import filesystem

TABLE_SCHEMAS: dict[str, schemas.Schema] = {
    "applications": {
        **schemas.APPLICATIONS,
        "branch_id": "bigint",
        "occupation": "string",
        "officer_note": "string",
    },
    "application_updates": schemas.APPLICATION_UPDATES,
    "intake_lines": schemas.INTAKE_LINES,
    "enrolments": schemas.ENROLMENTS,
    "contact_attempts": schemas.CONTACT_ATTEMPTS,
    "responses": schemas.RESPONSES,
    "repayments": schemas.REPAYMENTS,
    "accepted_offers": schemas.ACCEPTED_OFFERS,
    "consent_changes": schemas.CONSENT_CHANGES,
    "ab_history": schemas.EXPERIMENT_HISTORY,
    "experiments": schemas.EXPERIMENTS,
    "offer_rules": schemas.OFFER_RULES,
    "risk_configs": schemas.RISK_CONFIGS,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    return filesystem.join(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(schemas.to_ddl(TABLE_SCHEMAS[table_name])).parquet(
        get_table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, table_name) for table_name in table_names]
