"""Cost efficiency, contact fatigue and collection funnel metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lead,
    least,
    lit,
    when,
)

from recoup.experiments.roster import (
    deduplicate_since_enrolment,
    filter_since_enrolment,
    with_first_response,
)
from recoup.functions.numeric import money_sum
from recoup.functions.times import truncate_to_week
from recoup.operators.joins import lookup_join, materialize_unless_small
from recoup.operators.ordered import OrderedGroups, RunningSum
from recoup.policy import REACHED
from recoup.schemas import LOAN_ID

MAX_ATTEMPT_NUMBER = 10


def compute_cost_efficiency(
    enrolments: DataFrame, attempts: DataFrame, repayments: DataFrame
) -> DataFrame:
    """Compare net collections since enrolment with the number and cost of contact attempts, per arm."""
    attempt_events = attempts.selectExpr(
        LOAN_ID, "attempted_at AS at", "attempt_id", "cost_amt"
    )
    payment_events = repayments.selectExpr(
        LOAN_ID, "paid_at AS at", "payment_id", "amount"
    )
    totals = (
        deduplicate_since_enrolment(
            attempt_events.unionByName(payment_events, allowMissingColumns=True),
            enrolments,
            "at",
        )
        .drop(LOAN_ID)
        .unionByName(enrolments, allowMissingColumns=True)
        .groupBy("arm")
        .agg(
            count(LOAN_ID).alias("borrowers"),
            count("attempt_id").alias("attempts"),
            money_sum("cost_amt").alias("contact_cost"),
            money_sum("amount").alias("net_collected"),
        )
    )
    return totals.selectExpr(
        "*",
        "try_divide(double(net_collected), attempts) AS collected_per_attempt",
        "double(net_collected - contact_cost) / borrowers AS margin_per_borrower",
    )


def compute_fatigue(
    enrolments: DataFrame, attempts: DataFrame, responses: DataFrame
) -> DataFrame:
    """Compute the success rate by arm and attempt number.

    An attempt is a success if it is the last one before the borrower's first response. Attempts after that
    response are excluded, and the ``MAX_ATTEMPT_NUMBER`` bucket includes all higher attempt numbers.
    """
    sort_keys = ["attempted_at", "attempt_id"]

    def number_attempts(
        loan_attempts: DataFrame, timelines: OrderedGroups
    ) -> DataFrame:
        eligible_attempts = loan_attempts.filter(
            "attempted_at BETWEEN enrolled_at AND coalesce(first_response_at, attempted_at)"
        ).select(
            LOAN_ID,
            *sort_keys,
            "arm",
            "cost_amt",
            isnotnull("first_response_at").alias("answered")
        )
        return timelines.scan(
            eligible_attempts.distinct(), {"position": RunningSum(lit(1))}
        )

    borrowers = materialize_unless_small(with_first_response(enrolments, responses))
    numbered = OrderedGroups.sampled_from(attempts, [LOAN_ID], sort_keys).per_group(
        attempts, number_attempts, borrowers
    )
    is_first_in_bucket = col("position") <= MAX_ATTEMPT_NUMBER
    attempt_no = least("position", lit(MAX_ATTEMPT_NUMBER)).cast("int")
    bucket_stats = numbered.groupBy("arm", attempt_no.alias("attempt_no")).agg(
        count("*").alias("attempts"),
        count_if(is_first_in_bucket).alias("borrowers"),
        count_if(is_first_in_bucket & col("answered")).alias("responders"),
        money_sum("cost_amt").alias("contact_cost"),
    )
    # Responders who received this attempt but not the next are attributed to this attempt.
    next_responders = lead("responders", default=0).over(
        Window.partitionBy("arm").orderBy("attempt_no")
    )
    return (
        bucket_stats.withColumn("successes", col("responders") - next_responders)
        .withColumn("success_rate", col("successes") / col("attempts"))
        .select(
            "arm",
            "attempt_no",
            "attempts",
            "borrowers",
            "successes",
            "success_rate",
            "contact_cost",
        )
    )


def build_funnel(
    enrolments: DataFrame,
    attempts: DataFrame,
    responses: DataFrame,
    repayments: DataFrame,
) -> DataFrame:
    """Count borrowers at each funnel step (enrolled, attempted, reached, responded, paid) by arm and weekly cohort."""
    first_contacts = materialize_unless_small(
        filter_since_enrolment(
            attempts, enrolments.select(LOAN_ID, "enrolled_at"), "attempted_at"
        )
        .groupBy(LOAN_ID)
        .agg(
            F.min("attempted_at").alias("attempted_at"),
            F.min(when(col("outcome") == REACHED, col("attempted_at"))).alias(
                "reached_at"
            ),
        )
    )
    first_responses = (
        lookup_join(responses, first_contacts.select(LOAN_ID, "reached_at"), [LOAN_ID])
        .filter("responded_at >= reached_at")
        .groupBy(LOAN_ID)
        .agg(F.min("responded_at").alias("responded_at"))
    )
    last_payments = (
        repayments.filter("amount > 0")
        .groupBy(LOAN_ID)
        .agg(F.max("paid_at").alias("last_paid_at"))
    )
    return (
        enrolments.join(first_contacts, LOAN_ID, "left")
        .join(first_responses, LOAN_ID, "left")
        .join(last_payments, LOAN_ID, "left")
        .groupBy("arm", truncate_to_week("enrolled_at").alias("cohort_week"))
        .agg(
            count("*").alias("enrolled"),
            count("attempted_at").alias("attempted"),
            count("reached_at").alias("reached"),
            count("responded_at").alias("responded"),
            count_if(col("last_paid_at") >= col("responded_at")).alias("paid"),
        )
    )
