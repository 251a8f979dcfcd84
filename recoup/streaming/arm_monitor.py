"""Live response rates per experiment arm."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from recoup.experiments.roster import filter_since_enrolment
from recoup.functions.numeric import percent, sum_or_zero
from recoup.operators.joins import only_keys_of
from recoup.policy import CONTROL
from recoup.schemas import ENROLMENTS, LOAN_ID, RESPONSES, Schema
from recoup.sources.event_log import EventLog
from recoup.sources.keyed_table import KeyedTable
from recoup.sources.workspace import materialized
from recoup.streaming.feeds import FeedJob

ARM_METRICS_SCHEMA: Schema = {
    "arm": "string",
    "enrolled": "bigint",
    "response_count": "bigint",
    "responders": "bigint",
    "last_response_at": "timestamp_ntz",
    "response_rate_pct": "double",
    "lift_pp": "double",
}

_RESPONSES_SCHEMA: Schema = {
    name: RESPONSES[name]
    for name in ("response_id", LOAN_ID, "responded_at", "logged_at")
}


class ArmMonitor(FeedJob):
    """Publishes each arm's exact response rate and lift over Control after every micro-batch.

    Metrics are updated incrementally, with responses and responders deduplicated against earlier batches.
    """

    feeds = ("responses",)
    fixed_tables = ("enrolments",)

    def __init__(self, spark: SparkSession, job_dir: str, enrolments: DataFrame):
        super().__init__(spark, job_dir)
        self.enrolments = enrolments
        self.responses = EventLog(
            spark, self.path("responses"), _RESPONSES_SCHEMA, "response_id", "logged_at"
        )
        self.responders = EventLog(
            spark,
            self.path("responders"),
            ENROLMENTS,
            LOAN_ID,
            "enrolled_at",
            sort_column=LOAN_ID,
        )
        self.figures = KeyedTable(
            spark, self.path("figures"), ARM_METRICS_SCHEMA, keys=("arm",)
        )
        if self.figures.version() < 0:
            self._publish(
                enrolments.groupBy("arm").agg(count("*").alias("enrolled")), version=0
            )

    def prepare(self, responses_df: DataFrame) -> DataFrame:
        return responses_df.select(*_RESPONSES_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_responses_df = self.responses.added_by(
            batch_id, self.responses.add(batch_df, batch_id)
        )
        with only_keys_of(batch_df, LOAN_ID) as filter_batch_loans, materialized(
            filter_batch_loans(self.enrolments)
        ) as enrolments_df:
            per_loan_df = (
                filter_since_enrolment(new_responses_df, enrolments_df, "responded_at")
                .groupBy(*ENROLMENTS)
                .agg(
                    count("*").alias("response_count"),
                    F.max("responded_at").alias("last_response_at"),
                )
            )
            with materialized(per_loan_df) as counts_df:
                new_responders_df = self.responders.added_by(
                    batch_id, self.responders.add(counts_df, batch_id)
                )
                responder_increments_df = new_responders_df.withColumn(
                    "responders", lit(1)
                )
                self._publish(
                    counts_df.unionByName(
                        responder_increments_df, allowMissingColumns=True
                    ),
                    version=batch_id + 1,
                )

    def read(self) -> DataFrame:
        return self.figures.read()

    def _publish(self, increments_df: DataFrame, version: int) -> None:
        response_rate = col("response_rate_pct")
        # An unpartitioned window is safe here: there is only one row per arm.
        control_rate = F.max(when(col("arm") == CONTROL, response_rate)).over(
            Window.partitionBy()
        )
        metrics_df = (
            self.figures.read()
            .unionByName(increments_df, allowMissingColumns=True)
            .groupBy("arm")
            .agg(
                *(
                    sum_or_zero(name).alias(name)
                    for name in ("enrolled", "response_count", "responders")
                ),
                F.max("last_response_at").alias("last_response_at"),
            )
            .withColumn("response_rate_pct", percent("responders", "enrolled"))
            .withColumn("lift_pp", response_rate - control_rate)
        )
        self.figures.replace(metrics_df, version)
