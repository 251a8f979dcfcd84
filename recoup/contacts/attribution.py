"""Last-touch attribution of responses to contact attempts."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, max_by, struct, when

from recoup.functions.labels import normalize_label
from recoup.functions.times import interval, full_periods_between
from recoup.operators.ordered import ForwardFill, OrderedGroups, RunningSum
from recoup.policy import FAILED, RESPONSE_PERIOD
from recoup.schemas import LOAN_ID

# Tie-break order for events with the same timestamp. It makes the lookback window inclusive at both ends.
_PERIOD_START, _ATTEMPT, _RESPONSE = range(3)


def attribute_last_touch(
    responses: DataFrame, attempts: DataFrame, period: timedelta = RESPONSE_PERIOD
) -> DataFrame:
    """For each response, count the non-failed attempts in the preceding ``period`` and return the latest one.

    To avoid a range join, responses and attempts are unioned into one timeline per loan. The count is the
    difference between the running attempt count at the response and at the start of its lookback window.
    """
    attempt_events = attempts.filter(
        isnotnull(LOAN_ID) & ~col("outcome").eqNullSafe(FAILED)
    ).select(
        LOAN_ID,
        col("attempted_at").alias("at"),
        lit(_ATTEMPT).alias("kind"),
        col("attempt_id").alias("id"),
        "channel",
    )
    response_events = responses.selectExpr(
        LOAN_ID, "responded_at AS at", f"{_RESPONSE} AS kind", "response_id AS id"
    )
    events = attempt_events.unionByName(response_events, allowMissingColumns=True)
    return (
        OrderedGroups.sampled_from(events, [LOAN_ID], ["at", "kind", "id"])
        .per_group(events, partial(_scan_response_attribution, period=period))
        .withColumn("credited", when(col("candidate_attempts") > 0, col("latest")))
        .select(
            col("id").alias("response_id"),
            LOAN_ID,
            "candidate_attempts",
            col("credited.id").alias("attempt_id"),
            normalize_label("credited.channel").alias("attempt_channel"),
            full_periods_between("credited.at", "at", timedelta(seconds=1)).alias(
                "delay_seconds"
            ),
        )
    )


def _scan_response_attribution(
    events: DataFrame, timelines: OrderedGroups, period: timedelta
) -> DataFrame:
    """Return one row per response with the attempt count in its lookback window and the ``latest`` prior attempt."""
    kind, event_time = col("kind"), col("at")
    event_kinds = when(kind == _RESPONSE, lit([_PERIOD_START, _RESPONSE])).otherwise(
        lit([_ATTEMPT])
    )
    timeline = (
        events.distinct()
        .withColumn("kind", explode(event_kinds))
        .withColumn(
            "at",
            when(kind == _PERIOD_START, event_time - interval(period)).otherwise(
                event_time
            ),
        )
    )
    scans = {
        "made": RunningSum(when(kind == _ATTEMPT, 1)),
        "latest": ForwardFill(when(kind == _ATTEMPT, struct("id", "channel", "at"))),
    }
    return (
        timelines.scan(timeline, scans)
        .filter(kind != _ATTEMPT)
        .groupBy(LOAN_ID, "id")
        .agg(
            (F.max("made") - F.min("made")).alias("candidate_attempts"),
            max_by("latest", kind).alias("latest"),
            F.max(event_time).alias("at"),
        )
    )
