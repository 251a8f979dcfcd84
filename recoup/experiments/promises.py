"""Reconcile promises to pay (accepted offers) against actual repayments."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, isnotnull, when

from recoup.functions.numeric import zero_if_null
from recoup.functions.times import truncate_to_day, timestamp_ntz_literal
from recoup.operators.ordered import Lead, ForwardFill, OrderedGroups
from recoup.schemas import LOAN_ID, MONEY_TYPE
from recoup.sources.workspace import materialize

_PROMISE_COLUMNS = (
    "acceptance_id",
    LOAN_ID,
    "accepted_at",
    "offer_type",
    "agreed_amt",
    "due_on",
)


def reconcile_promises(
    acceptances: DataFrame, repayments: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each promise to pay with its amount paid and ``status`` at ``as_of``: kept, replaced, open or broken.

    A valid promise has a loan ID, a positive amount and a due date on or after its acceptance date. The loan's
    payments and reversals are allocated to it until the end of its due date or the next promise, whichever
    comes first, so none is double-counted.
    """
    accepted_at = col("accepted_at")
    deadline = col("deadline")
    is_valid_promise = (
        isnotnull(LOAN_ID)
        & (col("agreed_amt") > 0)
        & (col("due_on") >= truncate_to_day(accepted_at))
    )
    promises = (
        acceptances.filter(
            is_valid_promise & (accepted_at < timestamp_ntz_literal(as_of))
        )
        .select(*_PROMISE_COLUMNS)
        .distinct()
    )
    promises = materialize(
        promises.withColumn("deadline", date_add("due_on", 1).cast("timestamp_ntz"))
    )
    ordered_groups = OrderedGroups.sampled_from(
        promises, [LOAN_ID], ["accepted_at", "acceptance_id"]
    )
    paid_amounts = _allocate_payments_to_promises(
        promises, repayments.filter(col("paid_at") < timestamp_ntz_literal(as_of))
    )
    status = (
        when(col("paid_amt") >= col("agreed_amt"), "kept")
        .when(col("replaced_at") < deadline, "replaced")
        .when(deadline > timestamp_ntz_literal(as_of), "open")
        .otherwise("broken")
    )
    return (
        ordered_groups.scan(promises, {"replaced_at": Lead("accepted_at")})
        .join(paid_amounts, "acceptance_id", "left")
        .withColumns(
            {
                name: zero_if_null(name).cast(MONEY_TYPE)
                for name in ("agreed_amt", "paid_amt")
            }
        )
        .select(*_PROMISE_COLUMNS, "paid_amt", status.alias("status"))
    )


def _allocate_payments_to_promises(
    promises: DataFrame, repayments: DataFrame
) -> DataFrame:
    """As-of join each payment to its loan's latest promise and sum per promise, ignoring payments past the deadline."""
    promise_struct = "struct(acceptance_id, deadline) AS made"
    promise_events = promises.selectExpr(
        LOAN_ID,
        "accepted_at AS at",
        "false AS is_payment",
        "acceptance_id AS id",
        promise_struct,
    )
    payment_events = repayments.dropna(subset=[LOAN_ID, "amount"]).selectExpr(
        LOAN_ID, "paid_at AS at", "true AS is_payment", "payment_id AS id", "amount"
    )

    def sum_payments(events: DataFrame, ordered_groups: OrderedGroups) -> DataFrame:
        matched = ordered_groups.scan(
            events.distinct(), {"promise": ForwardFill("made")}, summarize=events
        )
        on_time_payments = matched.filter("is_payment AND at < promise.deadline")
        return (
            on_time_payments.groupBy(LOAN_ID, "promise.acceptance_id")
            .agg(F.sum("amount").alias("paid_amt"))
            .drop(LOAN_ID)
        )

    events = promise_events.unionByName(payment_events, allowMissingColumns=True)
    return OrderedGroups.sampled_from(
        events, [LOAN_ID], ["at", "is_payment", "id"]
    ).per_group(events, sum_payments)
