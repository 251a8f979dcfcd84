"""Streaming upsert of offers for new and updated loans."""

from pyspark.sql import DataFrame, SparkSession

from recoup.operators.order_statistics import exact_medians
from recoup.portfolio.offers import with_offers
from recoup.portfolio.profiles import FillValues, build_profiles
from recoup.portfolio.refresh import LOAN_STATE_SCHEMA, UPDATE_ORDER, get_latest_updates
from recoup.schemas import BUREAU_SCORES, LOAN_ID, Schema, to_ddl
from recoup.sources import filesystem
from recoup.sources.files import write_parquet
from recoup.sources.frames import create_small_df
from recoup.sources.keyed_table import DELETED_COLUMN, KeyedTable
from recoup.streaming.feeds import FeedJob

CURRENT_OFFERS_SCHEMA: Schema = {
    LOAN_ID: "bigint",
    "update_id": "bigint",
    "ext_score_avg": "double",
    "dpd_bucket": "string",
    "risk_tier": "string",
    "preferred_channel": "string",
    "optimal_contact_window": "string",
    "offer_type": "string",
    "discount_pct": "int",
    "urgency_flag": "boolean",
    "expected_recovery_amt": "double",
}

_MEDIANS_SCHEMA: Schema = dict.fromkeys(BUREAU_SCORES, "double")


class OfferUpsert(FeedJob):
    """Maintains the current offer and contact plan for every loan in the update feed.

    Missing scores are imputed with medians computed from ``applications`` and persisted on the first run, so a
    loan's offer is independent of the other loans in its batch and stable across restarts.
    """

    feeds = ("application_updates",)
    fixed_tables = ("applications",)

    def __init__(self, spark: SparkSession, job_dir: str, applications: DataFrame):
        super().__init__(spark, job_dir)
        table_schema = {
            **CURRENT_OFFERS_SCHEMA,
            "changed_at": "timestamp_ntz",
            DELETED_COLUMN: "boolean",
        }
        self.offers = KeyedTable(
            spark,
            self.path("offers"),
            table_schema,
            keys=(LOAN_ID,),
            order=UPDATE_ORDER,
        )
        self.fills = self._fixed_medians(applications)

    def prepare(self, updates_df: DataFrame) -> DataFrame:
        return updates_df.select(*LOAN_STATE_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        profiles_df = build_profiles(
            get_latest_updates(batch_df),
            fills=self.fills,
            keep=[*UPDATE_ORDER, DELETED_COLUMN],
        )
        self.offers.merge(with_offers(profiles_df), version=batch_id)

    def read(self) -> DataFrame:
        return self.offers.read().select(*CURRENT_OFFERS_SCHEMA)

    def _fixed_medians(self, applications: DataFrame) -> FillValues:
        path = self.path("medians")
        if filesystem.get_commit_time(self.spark, path) is None:
            medians = exact_medians(applications, BUREAU_SCORES)
            write_parquet(
                create_small_df(self.spark, [list(medians.values())], _MEDIANS_SCHEMA),
                path,
            )
        return (
            self.spark.read.schema(to_ddl(_MEDIANS_SCHEMA))
            .parquet(path)
            .first()
            .asDict()
        )
