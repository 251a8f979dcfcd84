"""Detection of contact attempts to opted-out phone numbers and mailboxes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from recoup.operators.joins import materialize_unless_small
from recoup.operators.ordered import OrderedGroups, RunningMax
from recoup.schemas import LOAN_ID

_CONTACT_POINT_ID = "contact_point_id"
# Tie-break order for events with the same timestamp: change effective, change logged, contact attempted.
_MADE, _TOLD, _TRIED = range(3)


def find_attempts_while_opted_out(
    attempts: DataFrame, consent_changes: DataFrame
) -> DataFrame:
    """Return attempts to opted-out contact points, with the opt-out time and whether the lender could have known.

    The latest effective change determines consent, and an opt-out takes precedence on equal timestamps.
    ``was_known`` is true if the changes logged by the time of the attempt also resolve to an opt-out.
    """
    changes = consent_changes.dropna(subset=[_CONTACT_POINT_ID, "is_allowed"])
    change_columns = (
        _CONTACT_POINT_ID,
        "consent_id AS id",
        "struct(changed_at, NOT is_allowed AS is_opt_out) AS change",
    )
    # Each change emits two events: one when it takes effect, and one when it is both effective and logged.
    effective_events = changes.selectExpr(
        *change_columns, "changed_at AS at", f"{_MADE} AS kind"
    )
    logged_events = changes.selectExpr(
        *change_columns, "greatest(changed_at, logged_at) AS at", f"{_TOLD} AS kind"
    )
    attempt_events = attempts.selectExpr(
        _CONTACT_POINT_ID,
        "attempt_id AS id",
        LOAN_ID,
        "attempted_at AS at",
        f"{_TRIED} AS kind",
    )
    events = attempt_events.dropna(subset=_CONTACT_POINT_ID).unionByName(
        effective_events.union(logged_events), allowMissingColumns=True
    )

    def find_breaches(group_events: DataFrame, timelines: OrderedGroups) -> DataFrame:
        logged_change = when(col("kind") == _TOLD, col("change"))
        scans = {"in_force": RunningMax("change"), "known": RunningMax(logged_change)}
        return (
            timelines.scan(group_events.distinct(), scans, summarize=group_events)
            .filter(f"kind = {_TRIED} AND in_force.is_opt_out")
            .selectExpr(
                "id AS attempt_id",
                LOAN_ID,
                _CONTACT_POINT_ID,
                "at AS attempted_at",
                "in_force.changed_at AS opted_out_at",
                "known.is_opt_out IS TRUE AS was_known",
            )
        )

    ever_opted_out = materialize_unless_small(
        changes.filter(~col("is_allowed")).select(_CONTACT_POINT_ID).distinct()
    )
    timelines = OrderedGroups.sampled_from(
        events, [_CONTACT_POINT_ID], ["at", "kind", "id"]
    )
    return timelines.per_group(events, find_breaches, ever_opted_out)
