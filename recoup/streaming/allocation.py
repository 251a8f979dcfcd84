"""Adaptive allocation of new borrowers towards the arm with the higher response rate during an experiment."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, sqrt, when

from recoup.experiments.arms import count_responses
from recoup.experiments.roster import filter_since_enrolment
from recoup.functions.draws import uniform
from recoup.functions.numeric import clamp
from recoup.functions.statistics import normal_cdf
from recoup.functions.times import truncate_to_day, interval
from recoup.policy import ARMS, CONTROL, SEED, TREATMENT
from recoup.schemas import ENROLMENTS, LOAN_ID, RESPONSES, Schema
from recoup.sources.event_log import EventLog
from recoup.sources.frames import create_small_df
from recoup.sources.keyed_table import KeyedTable
from recoup.streaming.feeds import FeedJob

_COUNT_COLUMNS = (
    "control_rows",
    "treatment_rows",
    "control_responders",
    "treatment_responders",
)
_RESPONSES_SCHEMA: Schema = {
    name: RESPONSES[name]
    for name in ("response_id", LOAN_ID, "responded_at", "logged_at")
}
_COHORT_COUNTS_SCHEMA: Schema = {
    "cohort": "date",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
}

ALLOCATIONS_SCHEMA: Schema = {
    **ENROLMENTS,
    "evidence_borrowers": "bigint",
    "treatment_share": "double",
    "allocated_arm": "string",
}


class AdaptiveAllocation(FeedJob):
    """Assigns each enrolment a permanent ``allocated_arm`` using Thompson sampling.

    The daily Treatment share is the posterior probability that Treatment has the higher response rate, clamped to
    ``[exploration, 1 - exploration]`` so that both arms keep collecting data. Borrowers arrive evenly split, and
    just enough are randomly reassigned to reach that share. Other groups, such as a holdout, are never reassigned.

    The posterior uses only borrowers who were not reassigned and whose first ``maturity_days`` ended before that
    day. They count as responders if a response was logged within that window. Equal observation windows avoid bias
    against a growing arm, and no decision uses data that was unavailable on its day. Allocations are therefore
    independent of micro-batch boundaries, provided that the feeds are consumed in arrival order.
    """

    feeds = ("enrolments", "responses")

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        maturity_days: int = 7,
        exploration: float = 0.1,
        seed: int = SEED,
    ):
        super().__init__(spark, job_dir)
        self.maturity = timedelta(days=maturity_days)
        self.exploration = exploration
        self.seed = seed
        self.responses = EventLog(
            spark,
            self.path("responses"),
            _RESPONSES_SCHEMA,
            "response_id",
            "responded_at",
        )
        self.evidence = KeyedTable(
            spark, self.path("evidence"), _COHORT_COUNTS_SCHEMA, keys=("cohort",)
        )
        self.allocations = EventLog(
            spark, self.path("allocations"), ALLOCATIONS_SCHEMA, LOAN_ID, "enrolled_at"
        )

    def prepare(self, enrolments_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        return enrolments_df.select(*ENROLMENTS).unionByName(
            responses_df.select(*_RESPONSES_SCHEMA), allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Allocate enrolments in chunks of days short enough that no cohort matures within its own chunk."""
        enrolments_df = batch_df.filter("enrolled_at IS NOT NULL").select(
            *ENROLMENTS, truncate_to_day("enrolled_at").alias("day")
        )
        pending_days = sorted(
            row.day for row in enrolments_df.select("day").distinct().collect()
        )
        response_days = self.responses.add(
            batch_df.filter("response_id IS NOT NULL"), batch_id
        ).days
        if not pending_days and not response_days:
            return
        # One entry per enrolment day. Entries from ``stale_from`` onwards may need recomputing.
        cohort_counts = {row.cohort: row[1:] for row in self.evidence.read().collect()}
        stale_from = min(
            [*pending_days, *(day - self.maturity for day in response_days)]
        )
        while pending_days:
            chunk_days = [
                day for day in pending_days if day <= pending_days[0] + self.maturity
            ]
            cohort_counts |= self._count_cohorts(stale_from, before=chunk_days[0])
            self._allocate(
                enrolments_df, self._shares(chunk_days, cohort_counts), batch_id
            )
            pending_days, stale_from = pending_days[len(chunk_days) :], chunk_days[0]
        cohort_counts |= self._count_cohorts(stale_from, before=date.max)
        counts_df = create_small_df(
            self.spark,
            [(cohort, *counts) for cohort, counts in cohort_counts.items()],
            _COHORT_COUNTS_SCHEMA,
        )
        self.evidence.replace(counts_df.coalesce(1), version=batch_id)

    def read(self) -> DataFrame:
        return self.allocations.read().select(*ALLOCATIONS_SCHEMA)

    def _allocate(
        self, enrolments_df: DataFrame, shares_df: DataFrame, batch_id: int
    ) -> None:
        arm = col("arm")
        treatment_bias = 2 * col("treatment_share") - 1
        is_overridden = arm.isin(*ARMS) & (
            uniform("allocation", self.seed, LOAN_ID) < F.abs(treatment_bias)
        )
        allocated_arm = (
            when(is_overridden & (treatment_bias > 0), TREATMENT)
            .when(is_overridden, CONTROL)
            .otherwise(arm)
        )
        # Safe to broadcast: one row per day in the chunk.
        joined_df = enrolments_df.join(broadcast(shares_df), "day")
        self.allocations.add(
            joined_df.withColumn("allocated_arm", allocated_arm), batch_id
        )

    def _count_cohorts(
        self, start_day: date, before: date
    ) -> dict[date, Sequence[int]]:
        """Compute ``_COUNT_COLUMNS`` per enrolment day in ``[start_day, before)``, excluding reassigned borrowers."""
        if start_day >= before:
            return {}
        original_arm_df = self.allocations.read_since(start_day).filter(
            "allocated_arm = arm"
        )
        cohorts_df = original_arm_df.select(
            *ENROLMENTS, truncate_to_day("enrolled_at").alias("cohort")
        ).filter(col("cohort") < before)
        responders_df = (
            filter_since_enrolment(
                self.responses.read_since(start_day), cohorts_df, "responded_at"
            )
            .filter(
                greatest("responded_at", "logged_at")
                <= col("enrolled_at") + interval(self.maturity)
            )
            .select(LOAN_ID, lit(1).alias("responded"))
            .distinct()
        )
        counts_df = count_responses(
            cohorts_df.join(responders_df, LOAN_ID, "left"), "cohort"
        ).select(*_COHORT_COUNTS_SCHEMA)
        return {row.cohort: row[1:] for row in counts_df.collect()}

    def _shares(
        self, days: Sequence[date], cohort_counts: Mapping[date, Sequence[int]]
    ) -> DataFrame:
        """Compute the Treatment share for each of the given days."""

        def sum_matured_counts(day: date) -> Iterator[int]:
            matured_counts = (
                counts
                for cohort, counts in cohort_counts.items()
                if cohort + self.maturity < day
            )
            return map(
                sum, zip([0] * len(_COUNT_COLUMNS), *matured_counts, strict=True)
            )

        totals_df = create_small_df(
            self.spark,
            [(day, *sum_matured_counts(day)) for day in days],
            _COHORT_COUNTS_SCHEMA,
        )
        (control_mean, control_variance), (treatment_mean, treatment_variance) = map(
            _compute_posterior_moments, ARMS
        )
        z_score = (treatment_mean - control_mean) / sqrt(
            control_variance + treatment_variance
        )
        return totals_df.withColumn("lead", z_score).select(
            col("cohort").alias("day"),
            (col("control_rows") + col("treatment_rows")).alias("evidence_borrowers"),
            clamp(normal_cdf("lead"), self.exploration, 1 - self.exploration).alias(
                "treatment_share"
            ),
        )


def _compute_posterior_moments(arm: str) -> tuple[Column, Column]:
    """Return the posterior mean and variance of an arm's response rate under a uniform prior."""
    sample_size = col(f"{arm.lower()}_rows")
    mean = (col(f"{arm.lower()}_responders") + 1) / (sample_size + 2)
    return mean, mean * (1 - mean) / (sample_size + 3)
