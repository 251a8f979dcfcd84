"""Follow-up list of borrowers who were reached but did not respond within the response period."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from recoup.functions.times import interval, timestamp_ntz_literal, full_periods_between
from recoup.operators.joins import lookup_join, only_keys_of
from recoup.policy import REACHED, RESPONSE_PERIOD
from recoup.schemas import LOAN_ID, Schema
from recoup.sources.event_log import EventLog
from recoup.sources.keyed_table import DELETED_COLUMN, KeyedTable
from recoup.sources.workspace import materialized
from recoup.streaming.feeds import FeedJob

_ATTEMPTS_SCHEMA: Schema = {
    "attempt_id": "bigint",
    LOAN_ID: "bigint",
    "attempted_at": "timestamp_ntz",
}
_RESPONSES_SCHEMA: Schema = {
    "response_id": "bigint",
    LOAN_ID: "bigint",
    "responded_at": "timestamp_ntz",
}

FOLLOW_UPS_SCHEMA: Schema = {**_ATTEMPTS_SCHEMA, "due_at": "timestamp_ntz"}


class UnansweredContacts(FeedJob):
    """Tracks attempts that reached the borrower but received no response by their due time.

    The latest response timestamp serves as a high-water mark, so a stalled response feed causes no false
    positives. A late-arriving response removes the attempts that it answers from the list.

    Unanswered attempts are stored immediately and filtered against the stored high-water mark at read time.
    Becoming overdue therefore requires no update, and each batch only processes the loans that it contains.
    """

    feeds = ("contact_attempts", "responses")

    def __init__(
        self, spark: SparkSession, job_dir: str, period: timedelta = RESPONSE_PERIOD
    ):
        super().__init__(spark, job_dir)
        self.period = period
        self.responses = EventLog(
            spark,
            self.path("responses"),
            _RESPONSES_SCHEMA,
            "response_id",
            "responded_at",
            LOAN_ID,
        )
        self.silent = KeyedTable(
            spark,
            self.path("list"),
            {**FOLLOW_UPS_SCHEMA, DELETED_COLUMN: "boolean"},
            (LOAN_ID, "attempt_id"),
        )
        self.clock = KeyedTable(
            spark,
            self.path("clock"),
            {"responded_at": "timestamp_ntz"},
            ("responded_at",),
        )

    def prepare(self, attempts_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        reached_df = attempts_df.filter(
            isnotnull(LOAN_ID) & (col("outcome") == REACHED)
        ).select(*_ATTEMPTS_SCHEMA)
        return reached_df.unionByName(
            responses_df.select(*_RESPONSES_SCHEMA), allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_since, latest_response_at = self._log_responses(batch_df, batch_id)
        if affected_since is None:
            return
        with only_keys_of(batch_df, LOAN_ID) as filter_batch_loans:
            stored_df = self.silent.read(
                lambda df: filter_batch_loans(
                    df.filter(
                        col("attempted_at") >= timestamp_ntz_literal(affected_since)
                    )
                )
            )
            incoming_df = batch_df.filter("attempt_id IS NOT NULL").select(
                *_ATTEMPTS_SCHEMA
            )
            with (
                materialized(stored_df.select(*_ATTEMPTS_SCHEMA)) as current_df,
                materialized(current_df.union(incoming_df).distinct()) as candidates_df,
            ):
                unanswered_df = find_unanswered_attempts(
                    candidates_df,
                    filter_batch_loans(
                        self.responses.read_since(affected_since.date())
                    ),
                    self.period,
                )
                changes_df = _compute_changeset(
                    current_df, unanswered_df.select(*_ATTEMPTS_SCHEMA)
                )
                self.silent.merge(
                    _with_due_time(changes_df, self.period), version=batch_id
                )
        if latest_response_at is not None:
            high_water_mark = greatest(
                F.max("responded_at"), timestamp_ntz_literal(latest_response_at)
            )
            self.clock.replace(
                self.clock.read().agg(high_water_mark.alias("responded_at")),
                version=batch_id,
            )

    def read(self) -> DataFrame:
        return (
            self.silent.read()
            .filter(col("due_at") < self.clock.read().scalar())
            .select(*FOLLOW_UPS_SCHEMA)
        )

    def _log_responses(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[datetime | None, datetime | None]:
        """Append the batch's responses to the log. Return the earliest affected attempt time and latest response time.

        Every action on a micro-batch rescans both feeds in full, so all three tasks share a single pass.
        """
        # Attempts before this timestamp are not new and cannot be answered by a new response.
        affected_since = F.min(
            coalesce("attempted_at", col("responded_at") - interval(self.period))
        )
        observation = Observation()
        observed_df = batch_df.observe(
            observation,
            affected_since.alias("since"),
            F.max("responded_at").alias("latest"),
        )
        with materialized(
            observed_df.filter("response_id IS NOT NULL").select(*_RESPONSES_SCHEMA)
        ) as responses_df:
            self.responses.add(responses_df, batch_id)
        return observation.get["since"], observation.get["latest"]


def find_unanswered_attempts(
    attempts_df: DataFrame, responses_df: DataFrame, period: timedelta = RESPONSE_PERIOD
) -> DataFrame:
    """Return attempts whose loan has no response between ``attempted_at`` and ``due_at``, one ``period`` later.

    Timestamps are bucketed by ``period``. Only the last response in an attempt's bucket and the first in the next
    need checking, so each attempt joins to at most one row regardless of how many responses the loan has.
    """

    def get_time_bucket(time_column: str) -> Column:
        return full_periods_between(
            timestamp_ntz_literal(date.min), time_column, period
        )

    responded_at = col("responded_at")
    is_next_bucket = col("spans_ahead") == 1
    boundary_responses_df = (
        responses_df.withColumn("spans_ahead", explode(lit([0, 1])))
        .groupBy(
            LOAN_ID,
            (get_time_bucket("responded_at") - col("spans_ahead")).alias("span"),
        )
        .agg(
            F.max(when(~is_next_bucket, responded_at)).alias("last"),
            F.min(when(is_next_bucket, responded_at)).alias("next"),
        )
    )
    joined_df = lookup_join(
        attempts_df.withColumn("span", get_time_bucket("attempted_at")),
        boundary_responses_df,
        [LOAN_ID, "span"],
        "left",
    )
    with_due_time_df = _with_due_time(joined_df, period)
    return with_due_time_df.filter(
        "(last >= attempted_at OR next <= due_at) IS NOT TRUE"
    ).select(*FOLLOW_UPS_SCHEMA)


def _with_due_time(attempts_df: DataFrame, period: timedelta) -> DataFrame:
    return attempts_df.withColumn("due_at", col("attempted_at") + interval(period))


def _compute_changeset(current_df: DataFrame, desired_df: DataFrame) -> DataFrame:
    current_df = current_df.withColumn("present", lit(True))
    desired_df = desired_df.withColumn("wanted", lit(True))
    joined_df = desired_df.join(current_df, list(_ATTEMPTS_SCHEMA), "full")
    return joined_df.filter("wanted IS NULL OR present IS NULL").withColumn(
        DELETED_COLUMN, isnull("wanted")
    )
