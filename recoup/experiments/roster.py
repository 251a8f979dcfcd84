"""Join event logs to the active experiment's roster and enrol new borrowers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from recoup.experiments.design import assign_arms
from recoup.operators.joins import lookup_join
from recoup.policy import SEED
from recoup.schemas import LOAN_ID, Schema
from recoup.sources.keyed_table import KeyedTable
from recoup.sources.workspace import materialize

ROSTER_SCHEMA: Schema = {
    LOAN_ID: "bigint",
    "dpd_bucket": "string",
    "is_new": "boolean",
    "arm": "string",
}


def filter_since_enrolment(
    events: DataFrame, enrolments: DataFrame, time_column: str
) -> DataFrame:
    """Join events to enrolments and keep those at or after the loan's enrolment time."""
    return lookup_join(events, enrolments, [LOAN_ID]).filter(
        col(time_column) >= col("enrolled_at")
    )


def deduplicate_since_enrolment(
    events: DataFrame, enrolments: DataFrame, time_column: str
) -> DataFrame:
    """Return distinct events since enrolment. Whole rows are compared, so pass only the ID and required columns."""
    is_since_enrolment = col(time_column) >= col("enrolled_at")
    return lookup_join(
        events,
        enrolments,
        [LOAN_ID],
        then=lambda joined: joined.filter(is_since_enrolment).distinct(),
    )


def with_first_response(enrolments: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``first_response_at``: the loan's earliest response at or after enrolment, null if there is none."""
    valid_responses = filter_since_enrolment(
        responses, enrolments.select(LOAN_ID, "enrolled_at"), "responded_at"
    )
    return enrolments.join(
        valid_responses.groupBy(LOAN_ID).agg(
            F.min("responded_at").alias("first_response_at")
        ),
        LOAN_ID,
        "left",
    )


class RosterStore:
    """An append-only roster: new borrowers are inserted and existing arm assignments never change."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ROSTER_SCHEMA, keys=(LOAN_ID,))

    def start_from(self, enrolments: DataFrame, profiles: DataFrame) -> None:
        """Initialize the roster from existing enrolments and their buckets. No-op if the roster already exists."""
        enrolled = enrolments.join(
            profiles.select(LOAN_ID, "dpd_bucket"), LOAN_ID, "left"
        )
        self.table.replace(enrolled.withColumn("is_new", lit(False)), version=0)

    def top_up(
        self, profiles: DataFrame, fraction: float = 0.5, seed: int = SEED
    ) -> int:
        """Enrol borrowers missing from the roster using an exact split stratified by bucket. Return the number added."""
        new_borrowers = materialize(
            profiles.select(LOAN_ID, "dpd_bucket").join(
                self.read(), LOAN_ID, "left_anti"
            )
        )
        new_count = new_borrowers.count()
        if new_count:
            self.table.merge(
                assign_arms(new_borrowers, fraction, seed).withColumn(
                    "is_new", lit(True)
                )
            )
        return new_count

    def read(self) -> DataFrame:
        return self.table.read()
