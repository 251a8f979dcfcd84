"""Apply loan inserts, updates and deletes to the stored portfolio and its contact plans.

Each update contains the loan's full new row. The latest ``changed_at`` wins, with ties broken by the highest
``update_id``, so duplicate and out-of-order updates don't affect the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from recoup.functions.numeric import replace_nan_with_null
from recoup.operators.latest import latest_per_key
from recoup.portfolio.offers import with_offers
from recoup.portfolio.profiles import build_profiles
from recoup.schemas import APPLICATIONS, LOAN_ID, OFFERS, Schema, conform_to_schema
from recoup.sources import filesystem
from recoup.sources.files import store_parquet
from recoup.sources.keyed_table import DELETED_COLUMN, KeyedTable
from recoup.sources.workspace import materialized

UPDATE_ORDER = ("changed_at", "update_id")
LOAN_STATE_SCHEMA: Schema = {
    **APPLICATIONS,
    "update_id": "bigint",
    "changed_at": "timestamp_ntz",
    DELETED_COLUMN: "boolean",
}

# Contact plan columns, keyed by the short field names used in the change log.
PLAN_COLUMNS = {
    "offer": "offer_type",
    "discount": "discount_pct",
    "channel": "preferred_channel",
    "window": "optimal_contact_window",
}


def applications_to_states(applications: DataFrame) -> DataFrame:
    """Convert applications to initial loan states, with null ordering columns so that any update supersedes them."""
    initial_metadata = {
        "update_id": lit(None),
        "changed_at": lit(None),
        DELETED_COLUMN: lit(False),
    }
    return replace_nan_with_null(
        conform_to_schema(applications.withColumns(initial_metadata), LOAN_STATE_SCHEMA)
    )


def updates_to_states(updates: DataFrame) -> DataFrame:
    return replace_nan_with_null(conform_to_schema(updates, LOAN_STATE_SCHEMA))


def get_latest_updates(updates: DataFrame) -> DataFrame:
    return latest_per_key(updates_to_states(updates), [LOAN_ID], UPDATE_ORDER)


def apply_updates(applications: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the non-deleted loans after applying all updates, without writing anything."""
    unchanged = applications_to_states(applications).join(
        updates.select(LOAN_ID).distinct(), LOAN_ID, "left_anti"
    )
    return (
        unchanged.unionByName(get_latest_updates(updates))
        .filter(~col(DELETED_COLUMN))
        .drop(DELETED_COLUMN)
    )


class PortfolioTable:
    """Portfolio table that merges batches of updates. Tombstones stop late-arriving rows from undoing deletes."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, LOAN_STATE_SCHEMA, keys=(LOAN_ID,), order=UPDATE_ORDER
        )

    def start_from(self, applications: DataFrame) -> None:
        """Write the initial snapshot if the table doesn't exist yet."""
        self.table.replace(applications_to_states(applications), version=0)

    def apply(self, updates: DataFrame) -> None:
        self.table.merge(get_latest_updates(updates))

    def read(self) -> DataFrame:
        return self.table.read()


def build_contact_plans(applications: DataFrame) -> DataFrame:
    """Return each loan's offer, discount, channel and contact window."""
    return with_offers(build_profiles(applications)).select(
        LOAN_ID, *PLAN_COLUMNS.values()
    )


def diff_plans(old_plans: DataFrame, new_plans: DataFrame) -> DataFrame:
    """Return the loans whose plan was added, removed or changed, with the old and new value of each field."""
    plan = struct(*(col(column).alias(field) for field, column in PLAN_COLUMNS.items()))
    change_kind = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    diff_cols = (
        col(f"{side}.{field}").alias(f"{side}_{field}")
        for field in PLAN_COLUMNS
        for side in ("old", "new")
    )
    return (
        old_plans.select(LOAN_ID, plan.alias("old"))
        .join(new_plans.select(LOAN_ID, plan.alias("new")), LOAN_ID, "full")
        .filter("old IS DISTINCT FROM new")
        .select(LOAN_ID, change_kind.alias("change_kind"), *diff_cols)
    )


class ContactPlanTable:
    """Contact plan table consumed by the dialling system, with one row per loan."""

    def __init__(self, spark: SparkSession, path: str):
        schema = {name: OFFERS[name] for name in (LOAN_ID, *PLAN_COLUMNS.values())} | {
            DELETED_COLUMN: "boolean"
        }
        self.table = KeyedTable(spark, path, schema, keys=(LOAN_ID,))

    def start_from(self, plans: DataFrame) -> None:
        """Write the initial snapshot if the table doesn't exist yet."""
        self.table.replace(plans.withColumn(DELETED_COLUMN, lit(False)), version=0)

    def change_to(self, plans: DataFrame, changelog_dir: str) -> DataFrame:
        """Update the table to match ``plans`` and return the applied changes, as computed by ``diff_plans``.

        Each change log is written before the merge and named after its version. If the plans were already
        applied, as on a retry, nothing is written and the latest version's change log is returned.
        """
        spark = self.table.spark
        version = self.table.version()
        with materialized(diff_plans(self.read(), plans)) as diff:
            if version > 0 and diff.isEmpty():
                return spark.read.parquet(
                    filesystem.join(changelog_dir, f"{version}.parquet")
                )
            changes = store_parquet(
                diff, filesystem.join(changelog_dir, f"{version + 1}.parquet")
            )
        new_values = {
            column: col(f"new_{field}") for field, column in PLAN_COLUMNS.items()
        }
        self.table.merge(
            changes.withColumns(
                {**new_values, DELETED_COLUMN: col("change_kind") == "removed"}
            ),
            version + 1,
        )
        return changes

    def read(self) -> DataFrame:
        return self.table.read()
