"""Incremental balance tracking for enrolled loans from a stream of payments and reversals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from recoup.experiments.cash import settlement_amount
from recoup.experiments.roster import filter_since_enrolment
from recoup.operators.joins import only_keys_of
from recoup.operators.ordered import GroupSum, OrderedGroups, RunningSum
from recoup.operators.skew import Transform
from recoup.schemas import LOAN_ID, MONEY_TYPE, REPAYMENTS, Schema
from recoup.sources.event_log import EventLog
from recoup.sources.keyed_table import KeyedTable
from recoup.sources.workspace import materialized
from recoup.streaming.feeds import FeedJob

BALANCES_SCHEMA: Schema = {
    LOAN_ID: "bigint",
    "ledger_entries": "bigint",
    "net_paid": MONEY_TYPE,
    "last_paid_at": "timestamp_ntz",
    "is_settled": "boolean",
    "first_settled_at": "timestamp_ntz",
}


class SettlementTracker(FeedJob):
    """Maintains the balance, settlement status and first settlement time of each loan with payments.

    A late payment or reversal can move the settlement time earlier or later, so each affected loan's ledger is
    replayed from its earliest new entry. Older entries and unaffected loans are not reprocessed.
    """

    feeds = ("repayments",)
    fixed_tables = ("enrolments", "applications")

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        enrolments: DataFrame,
        applications: DataFrame,
    ):
        super().__init__(spark, job_dir)
        ledger_schema = {
            name: REPAYMENTS[name]
            for name in ("payment_id", LOAN_ID, "paid_at", "amount")
        }
        self.enrolments = enrolments.select(LOAN_ID, "enrolled_at")
        self.debts = applications.select(LOAN_ID, settlement_amount().alias("debt"))
        self.ledger = EventLog(
            spark,
            self.path("ledger"),
            ledger_schema,
            "payment_id",
            "paid_at",
            sort_column=LOAN_ID,
        )
        self.balances = KeyedTable(
            spark, self.path("balances"), BALANCES_SCHEMA, keys=(LOAN_ID,)
        )

    def prepare(self, repayments_df: DataFrame) -> DataFrame:
        return repayments_df.select(*self.ledger.schema).filter("amount IS NOT NULL")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        status_columns = {
            "is_settled": col("surplus") >= 0,
            "first_settled_at": coalesce("settled_before", "covered_at"),
        }
        with only_keys_of(batch_df, LOAN_ID) as filter_batch_loans, materialized(
            filter_batch_loans(self.enrolments)
        ) as enrolments_df:
            span = self.ledger.add(
                filter_since_enrolment(batch_df, enrolments_df, "paid_at"),
                batch_id,
                drawn_from=batch_df,
            )
            if not span.days:
                return
            with materialized(
                self._updated_accounts(
                    self.ledger.added_by(batch_id, span), filter_batch_loans
                )
            ) as accounts_df:
                settlement_times_df = _find_first_settlement_time(
                    filter_batch_loans(self.ledger.read_since(span.days[0])),
                    accounts_df,
                )
                self.balances.merge(
                    accounts_df.join(settlement_times_df, LOAN_ID, "left").withColumns(
                        status_columns
                    ),
                    version=batch_id,
                )

    def read(self) -> DataFrame:
        return self.balances.read()

    def _updated_accounts(
        self, entries: DataFrame, filter_batch_loans: Transform
    ) -> DataFrame:
        """Compute updated totals for loans with new entries, keeping any settlement time that predates those entries."""
        increments_df = entries.groupBy(LOAN_ID).agg(
            count("*").alias("added"),
            F.sum("amount").alias("paid"),
            F.min("paid_at").alias("changed_from"),
            F.max("paid_at").alias("changed_until"),
        )
        return (
            increments_df.join(self.balances.read(filter_batch_loans), LOAN_ID, "left")
            .join(filter_batch_loans(self.debts), LOAN_ID, "left")
            .selectExpr(
                LOAN_ID,
                "coalesce(ledger_entries, 0) + added AS ledger_entries",
                "coalesce(net_paid, 0) + paid AS net_paid",
                "coalesce(net_paid, 0) + paid - debt AS surplus",
                "greatest(last_paid_at, changed_until) AS last_paid_at",
                "IF(first_settled_at < changed_from, first_settled_at, NULL) AS settled_before",
                "changed_from",
            )
        )


def _find_first_settlement_time(
    ledger_df: DataFrame, accounts_df: DataFrame
) -> DataFrame:
    """Find ``covered_at``, the first time at or after ``changed_from`` that each unsettled account covered its debt."""
    unsettled_df = accounts_df.filter(
        "settled_before IS NULL AND surplus IS NOT NULL"
    ).select(LOAN_ID, "surplus", "changed_from")
    return OrderedGroups.sampled_from(ledger_df, [LOAN_ID], ["paid_at"]).per_group(
        ledger_df, _replay_ledger, unsettled_df
    )


def _replay_ledger(entries: DataFrame, timelines: OrderedGroups) -> DataFrame:
    affected_entries_df = entries.filter("paid_at >= changed_from")
    paid_per_timestamp_df = affected_entries_df.groupBy(
        LOAN_ID, "surplus", "paid_at"
    ).agg(F.sum("amount").alias("paid"))
    # The surplus at a given timestamp is the final surplus minus all later payments.
    return (
        timelines.scan(
            paid_per_timestamp_df,
            {"so_far": RunningSum("paid"), "total": GroupSum("paid")},
        )
        .filter("surplus >= total - so_far")
        .groupBy(LOAN_ID)
        .agg(F.min("paid_at").alias("covered_at"))
    )
