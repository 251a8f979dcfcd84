"""Cash collection metrics for the running experiment. Payments are deduplicated and net of reversals."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_samp,
    explode,
    lead,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from recoup.experiments.arms import arm_difference, filter_test_arms, aggregate_per_arm
from recoup.experiments.roster import deduplicate_since_enrolment, with_first_response
from recoup.functions.numeric import (
    money_sum,
    nan_as_null,
    sample_variance,
    sum_or_zero,
    zero_if_null,
)
from recoup.functions.times import (
    truncate_to_day,
    interval,
    truncate_to_week,
    full_periods_between,
)
from recoup.operators.filters import filter_without_pushdown
from recoup.operators.joins import lookup_join, materialize_unless_small
from recoup.policy import ARMS, TREATMENT
from recoup.schemas import LOAN_ID, MONEY_TYPE, REPAYMENTS, Schema
from recoup.sources import filesystem
from recoup.sources.event_log import EventLog
from recoup.sources.keyed_table import KeyedTable

BASELINE_PERIOD = timedelta(days=56)
OUTCOME_PERIOD = timedelta(days=28)
REALISATION_PERIOD = timedelta(days=30)

DAILY_RECOVERY_SCHEMA: Schema = {
    "paid_on": "date",
    "arm": "string",
    "payments": "bigint",
    "reversals": "bigint",
    "net_amount": MONEY_TYPE,
    "late_amount": MONEY_TYPE,
}

_LEDGER_COLUMNS = ("payment_id", LOAN_ID, "paid_at", "amount")
# Exceeds any possible balance, so a capped outlier avoids decimal overflow and still never counts as settled.
_DEBT_UPPER_BOUND = 1e18


def settlement_amount() -> Column:
    """Return the amount needed to settle a loan: its credit to two decimal places, or null if not positive."""
    credit = nan_as_null("amt_credit")
    return when(credit > 0, least(credit, lit(_DEBT_UPPER_BOUND)).cast("decimal(22,2)"))


def compute_net_paid(enrolments: DataFrame, repayments: DataFrame) -> DataFrame:
    """Compute ``net_paid`` since enrolment for each loan that has ledger entries."""

    def sum_payments(entries: DataFrame) -> DataFrame:
        deduplicated = (
            entries.filter("paid_at >= enrolled_at")
            .select(LOAN_ID, "payment_id", "amount")
            .distinct()
        )
        return deduplicated.groupBy(LOAN_ID).agg(F.sum("amount").alias("net_paid"))

    return lookup_join(
        repayments,
        enrolments.select(LOAN_ID, "enrolled_at"),
        [LOAN_ID],
        then=sum_payments,
    )


def compute_cuped_lift(
    enrolments: DataFrame,
    repayments: DataFrame,
    baseline_period: timedelta = BASELINE_PERIOD,
    outcome_period: timedelta = OUTCOME_PERIOD,
) -> DataFrame:
    """Return one row with the lift in cash per borrower, both raw and adjusted for pre-enrolment payments.

    Variance is reduced with CUPED (Deng, Xu, Kohavi and Walker, 2013): the adjusted outcome is the outcome
    minus ``theta`` times the baseline. Its mean and variance can be derived from the moments of those two
    sums, so a single aggregation is enough.
    """
    borrowers = filter_test_arms(enrolments)
    paid_at = col("paid_at")
    enrolled_at = col("enrolled_at")
    amount = col("amount")

    def sum_by_period(payments: DataFrame) -> DataFrame:
        return (
            payments.filter(
                (paid_at >= enrolled_at - interval(baseline_period))
                & (paid_at < enrolled_at + interval(outcome_period))
            )
            .select(
                "payment_id",
                LOAN_ID,
                amount,
                (paid_at < enrolled_at).alias("is_baseline"),
            )
            .distinct()
            .groupBy(LOAN_ID)
            .agg(
                F.sum(when(col("is_baseline"), amount))
                .cast("double")
                .alias("baseline"),
                F.sum(when(~col("is_baseline"), amount))
                .cast("double")
                .alias("outcome"),
            )
        )

    period_totals = lookup_join(
        repayments,
        borrowers.select(LOAN_ID, "enrolled_at"),
        [LOAN_ID],
        then=sum_by_period,
    )
    moments = (
        borrowers.join(period_totals, LOAN_ID, "left")
        .fillna(0.0, ["baseline", "outcome"])
        .agg(
            *aggregate_per_arm("borrowers", count),
            zero_if_null(
                try_divide(
                    covar_samp("baseline", "outcome"), sample_variance("baseline")
                )
            ).alias("theta"),
            *aggregate_per_arm("baseline", avg, "baseline"),
            *aggregate_per_arm("outcome", avg, "outcome"),
            *aggregate_per_arm("baseline_variance", sample_variance, "baseline"),
            *aggregate_per_arm("outcome_variance", sample_variance, "outcome"),
            *aggregate_per_arm(
                "covariance",
                lambda baseline: covar_samp(baseline, "outcome"),
                "baseline",
            ),
        )
    )
    theta = col("theta")
    return moments.select(
        "control_borrowers",
        "treatment_borrowers",
        theta,
        arm_difference("outcome").alias("raw_lift"),
        _standard_error(lit(0.0)).alias("raw_std_error"),
        (arm_difference("outcome") - theta * arm_difference("baseline")).alias(
            "adjusted_lift"
        ),
        _standard_error(theta).alias("adjusted_std_error"),
    )


def _standard_error(theta: Column) -> Column:
    def variance_of_mean(arm: str) -> Column:
        outcome_variance = col(f"{arm}_outcome_variance")
        baseline_variance = col(f"{arm}_baseline_variance")
        variance = (
            outcome_variance
            - 2 * theta * col(f"{arm}_covariance")
            + theta * theta * baseline_variance
        )
        # Floating-point error can make the variance slightly negative when the baseline is a perfect predictor.
        return try_divide(F.abs(variance), f"{arm}_borrowers")

    control, treatment = (variance_of_mean(arm.lower()) for arm in ARMS)
    return sqrt(control + treatment)


def compute_vintages(
    enrolments: DataFrame, applications: DataFrame, repayments: DataFrame
) -> DataFrame:
    """Compute cash collected by week since enrolment and its cumulative share of credit, per arm and weekly cohort."""
    cohort_keys = ["arm", "cohort_week"]
    credits = applications.select(LOAN_ID, "amt_credit").filter(
        nan_as_null("amt_credit") > 0
    )
    loans = materialize_unless_small(
        enrolments.join(credits, LOAN_ID).withColumn(
            "cohort_week", truncate_to_week("enrolled_at")
        )
    )
    week_no = full_periods_between("enrolled_at", "paid_at", timedelta(weeks=1)).cast(
        "int"
    )
    entries = repayments.select(*_LEDGER_COLUMNS).filter("amount IS NOT NULL")
    payments = deduplicate_since_enrolment(
        entries, loans.drop("amt_credit"), "paid_at"
    ).withColumn("active_week", week_no)
    weekly_totals = (
        loans.select(*cohort_keys, lit(0).alias("active_week"), "amt_credit")
        .unionByName(payments, allowMissingColumns=True)
        .groupBy(*cohort_keys, "active_week")
        .agg(F.sum("amt_credit").alias("credit"), money_sum("amount").alias("cash"))
    )
    # Fill gaps by forward-filling each active week's running totals until the next week with payments.
    cohort_window = Window.partitionBy(*cohort_keys).orderBy("active_week")
    window_columns = {
        "exposure": F.sum("credit").over(cohort_window),
        "cumulative_collected": F.sum("cash").over(cohort_window).cast(MONEY_TYPE),
        "last_week": coalesce(
            lead("active_week").over(cohort_window) - 1, "active_week"
        ),
    }
    return (
        weekly_totals.withColumns(window_columns)
        .withColumn("week_no", explode(sequence("active_week", "last_week")))
        .selectExpr(
            *cohort_keys,
            "week_no",
            "exposure",
            f"CAST(IF(week_no = active_week, cash, 0) AS {MONEY_TYPE}) AS net_collected",
            "cumulative_collected",
            "double(cumulative_collected) / exposure AS recovered_share",
        )
    )


def backtest_offers(
    offers: DataFrame,
    enrolments: DataFrame,
    responses: DataFrame,
    repayments: DataFrame,
    period: timedelta = REALISATION_PERIOD,
) -> DataFrame:
    """Compare assumed and observed response rates, and expected and collected cash, per Treatment offer and discount.

    Only payments made within ``period`` of a responder's first response count as collected.
    """
    offer_keys = ["offer_type", "discount_pct"]
    paid_at = col("paid_at")
    responded_at = col("first_response_at")
    expected_recovery = col("expected_recovery_amt")
    positive_offers = filter_without_pushdown(
        offers.select(LOAN_ID, *offer_keys, "base_response_rate", expected_recovery),
        expected_recovery > 0,
    )
    treated = materialize_unless_small(
        positive_offers.join(
            with_first_response(enrolments.filter(col("arm") == TREATMENT), responses),
            LOAN_ID,
        )
    )
    responders = treated.filter(responded_at.isNotNull()).select(
        LOAN_ID, *offer_keys, responded_at
    )
    in_period = (paid_at >= responded_at) & (paid_at < responded_at + interval(period))
    payments = lookup_join(
        repayments.select(*_LEDGER_COLUMNS),
        responders,
        [LOAN_ID],
        then=lambda entries: entries.filter(in_period).distinct(),
    ).select(*offer_keys, "amount")
    return (
        treated.unionByName(payments, allowMissingColumns=True)
        .groupBy(*offer_keys)
        .agg(
            count(LOAN_ID).alias("borrowers"),
            count(responded_at).alias("responders"),
            F.max("base_response_rate").alias("assumed_response_rate"),
            (count(responded_at) / count(LOAN_ID)).alias("observed_response_rate"),
            sum_or_zero(when(responded_at.isNotNull(), expected_recovery)).alias(
                "expected_total"
            ),
            money_sum("amount").alias("collected_total"),
        )
        .withColumn(
            "realisation",
            try_divide(col("collected_total").cast("double"), "expected_total"),
        )
    )


class DailyRecoveryStore:
    """Persisted totals per payment date and arm, restated when late-arriving payments are booked.

    Each batch is added to a deduplicated payment ledger, and only the affected dates are recomputed and
    upserted. Loads are idempotent, so a batch can be replayed or retried after a failure.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        ledger_schema = {
            name: REPAYMENTS[name] for name in (*_LEDGER_COLUMNS, "booked_at")
        }
        self.ledger = EventLog(
            spark,
            filesystem.join(base_path, "ledger"),
            ledger_schema,
            "payment_id",
            "paid_at",
        )
        self.totals = KeyedTable(
            spark,
            filesystem.join(base_path, "totals"),
            DAILY_RECOVERY_SCHEMA,
            keys=("paid_on", "arm"),
        )

    def load(self, repayments: DataFrame, enrolments: DataFrame) -> None:
        affected_days = self.ledger.add(
            repayments.filter("amount IS NOT NULL"), self.totals.version() + 1
        ).days
        if affected_days:
            self.totals.merge(
                compute_daily_totals(self.ledger.read_days(affected_days), enrolments)
            )

    def read(self) -> DataFrame:
        return self.totals.read()


def compute_daily_totals(ledger: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Aggregate a deduplicated ledger by day and arm. Payments made outside the experiment get a null arm."""
    amount = col("amount")
    paid_on = truncate_to_day("paid_at")
    arm = when(col("paid_at") >= col("enrolled_at"), col("arm"))
    return (
        lookup_join(ledger, enrolments, [LOAN_ID], "left")
        .groupBy(paid_on.alias("paid_on"), arm.alias("arm"))
        .agg(
            count_if(amount > 0).alias("payments"),
            count_if(amount < 0).alias("reversals"),
            money_sum(amount).alias("net_amount"),
            money_sum(when(truncate_to_day("booked_at") > paid_on, amount)).alias(
                "late_amount"
            ),
        )
    )
