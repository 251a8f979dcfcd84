"""Streaming jobs for the contact feed: ingestion, hourly channel metrics and retry loop detection."""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, lit, when

from recoup.concurrency import run_concurrently
from recoup.functions.labels import normalize_channel, normalize_label
from recoup.functions.numeric import sum_or_zero
from recoup.functions.times import truncate_to_day, truncate_to_hour, interval
from recoup.operators.joins import fits_broadcast
from recoup.policy import CHANNELS, CONTACT_CAP, FAILED, REACHED
from recoup.schemas import CONTACT_ATTEMPTS, LOAN_ID, MONEY_TYPE, Schema
from recoup.sources.event_log import EventLog, Span
from recoup.sources.keyed_table import KeyedTable
from recoup.sources.workspace import materialized
from recoup.streaming.feeds import FeedJob

LATE_ARRIVAL_THRESHOLD = timedelta(hours=1)

INGESTED_ATTEMPTS_SCHEMA: Schema = {
    "attempt_id": "bigint",
    LOAN_ID: "bigint",
    "attempted_at": "timestamp_ntz",
    "attempt_date": "date",
    "channel": "string",
    "contact_point_id": "bigint",
    "outcome": "string",
    "cost_amt": MONEY_TYPE,
    "is_late": "boolean",
}

CHANNEL_HOURLY_SCHEMA: Schema = {
    "hour_start": "timestamp_ntz",
    "channel": "string",
    "attempts": "bigint",
    "reached": "bigint",
    "failed": "bigint",
    "contact_cost": MONEY_TYPE,
}

FLOOD_ALERTS_SCHEMA: Schema = {
    LOAN_ID: "bigint",
    "logged_on": "date",
    "log_rows": "bigint",
    "first_logged_at": "timestamp_ntz",
    "last_logged_at": "timestamp_ntz",
}

_CHANNEL_HOUR_KEYS = ("hour_start", "channel")


class ContactIngest(FeedJob):
    """Deduplicates and cleans contact attempts. Rows without a loan ID or a known channel are quarantined as is."""

    feeds = ("contact_attempts",)

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        quarantine_schema = {**CONTACT_ATTEMPTS, "reason": "string"}
        ingested_schema = {
            **INGESTED_ATTEMPTS_SCHEMA,
            "logged_at": CONTACT_ATTEMPTS["logged_at"],
        }
        self.landed = EventLog(
            spark, self.path("attempts"), ingested_schema, "attempt_id", "logged_at"
        )
        self.quarantine = EventLog(
            spark, self.path("quarantine"), quarantine_schema, "attempt_id", "logged_at"
        )

    def prepare(self, attempts_df: DataFrame) -> DataFrame:
        rejection_reason = (
            when(isnull(LOAN_ID), "no loan")
            .when(isnull("channel"), "no channel")
            .when(~normalize_label("channel").isin(*CHANNELS), "unknown channel")
        )
        return attempts_df.withColumn("reason", rejection_reason)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        cleaned_columns = {
            "attempt_date": truncate_to_day("attempted_at"),
            "channel": normalize_label("channel"),
            "is_late": col("logged_at")
            > col("attempted_at") + interval(LATE_ARRIVAL_THRESHOLD),
        }
        is_valid = isnull("reason")
        # Every action rescans the micro-batch, so observe the valid rows' span in the pass that extracts the rejects.
        observed_df, get_valid_span = Span.observe(
            batch_df, is_valid, self.landed.time_column, self.landed.id_column
        )
        with materialized(observed_df.filter(~is_valid)) as rejected_df:
            run_concurrently(
                self.spark,
                lambda: self.landed.add(
                    batch_df.filter(is_valid).withColumns(cleaned_columns),
                    batch_id,
                    span=get_valid_span(),
                ),
                lambda: self.quarantine.add(rejected_df, batch_id),
            )

    def read(self) -> DataFrame:
        return self.landed.read().select(*INGESTED_ATTEMPTS_SCHEMA)


class ChannelWindows(FeedJob):
    """Aggregates attempts, outcomes and cost by hour and channel. Late attempts update their event-time hour."""

    feeds = ("contact_attempts",)

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        required_columns = (
            "attempt_id",
            "attempted_at",
            "logged_at",
            "channel",
            "outcome",
            "cost_amt",
        )
        schema = {name: CONTACT_ATTEMPTS[name] for name in required_columns}
        self.seen = EventLog(
            spark, self.path("attempts"), schema, "attempt_id", "logged_at"
        )
        self.hours = KeyedTable(
            spark, self.path("hours"), CHANNEL_HOURLY_SCHEMA, keys=_CHANNEL_HOUR_KEYS
        )

    def prepare(self, attempts_df: DataFrame) -> DataFrame:
        return attempts_df.select(*self.seen.schema).withColumn(
            "channel", normalize_channel("channel")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        increments_df = self.seen.added_by(
            batch_id, self.seen.add(batch_df, batch_id)
        ).select(
            truncate_to_hour("attempted_at").alias("hour_start"),
            "channel",
            lit(1).alias("attempts"),
            when(col("outcome") == REACHED, 1).alias("reached"),
            when(col("outcome") == FAILED, 1).alias("failed"),
            col("cost_amt").alias("contact_cost"),
        )
        _upsert_aggregates(
            self.hours,
            increments_df,
            {
                name: sum_or_zero
                for name in CHANNEL_HOURLY_SCHEMA
                if name not in _CHANNEL_HOUR_KEYS
            },
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.hours.read()


class FloodAlerts(FeedJob):
    """Flags a loan as soon as its log row count for a single day exceeds the weekly contact cap.

    This indicates a retry loop, which may either redial or just resend events, so duplicates are counted. Rows
    are grouped by the date of ``logged_at``. All counts are retained, so rows may arrive out of order.
    """

    feeds = ("contact_attempts",)

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.counts = KeyedTable(
            spark, self.path("counts"), FLOOD_ALERTS_SCHEMA, keys=("logged_on", LOAN_ID)
        )

    def prepare(self, attempts_df: DataFrame) -> DataFrame:
        timestamp_columns = (
            col("logged_at").alias(name)
            for name in ("first_logged_at", "last_logged_at")
        )
        log_date = truncate_to_day("logged_at").alias("logged_on")
        row_count = lit(1).alias("log_rows")
        return attempts_df.dropna(subset=LOAN_ID).select(
            LOAN_ID, log_date, row_count, *timestamp_columns
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        aggregations = {
            "log_rows": F.sum,
            "first_logged_at": F.min,
            "last_logged_at": F.max,
        }
        _upsert_aggregates(self.counts, batch_df, aggregations, batch_id)

    def read(self) -> DataFrame:
        # Safe to push the filter down: counts only grow, so if any version of a key exceeds the cap, the latest does.
        return self.counts.read(
            only=lambda df: df.filter(col("log_rows") > CONTACT_CAP)
        )


def _upsert_aggregates(
    table: KeyedTable,
    increments_df: DataFrame,
    aggregations: Mapping[str, Callable],
    version: int,
) -> None:
    """Merge rows into an aggregate table whose first key is a time column. Only affected keys are read and written."""

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*table.keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
        )

    with materialized(aggregate_by_key(increments_df)) as batch_agg_df:
        time_key = col(table.keys[0])
        min_time, max_time = batch_agg_df.agg(
            F.min(time_key).cast("string"), F.max(time_key).cast("string")
        ).first()
        keys_df = batch_agg_df.select(*table.keys)
        keys_df = broadcast(keys_df) if fits_broadcast(keys_df) else keys_df
        existing_df = table.read(
            only=lambda df: df.filter(time_key.between(min_time, max_time)).join(
                keys_df, keys_df.columns, "semi"
            )
        )
        table.merge(aggregate_by_key(existing_df.unionByName(batch_agg_df)), version)
