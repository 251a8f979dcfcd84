"""Allocation of limited resources: branch capacity and the discount budget."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, isnotnull, isnull, lit, rint, row_number

from recoup.operators.filters import filter_without_pushdown
from recoup.operators.ordered import GroupSum, OrderedGroups, RunningSum
from recoup.policy import CURRENT
from recoup.schemas import LOAN_ID
from recoup.sources.workspace import materialize

WORKLIST_KEYS = ("branch_id", "preferred_channel", "optimal_contact_window")
BUDGET_SHARE = Fraction(2, 5)


def build_worklists(offers: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the top overdue borrowers by expected value per branch, channel and contact window.

    ``offers`` must include ``branch_id``. For ``top_n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``,
    Spark applies the limit within each input partition before the shuffle, so large branches don't cause skew.
    """
    priority_window = Window.partitionBy(*WORKLIST_KEYS).orderBy(
        desc("priority_value"), LOAN_ID
    )
    amount = col("expected_recovery_amt")
    candidates = offers.select(
        LOAN_ID,
        *WORKLIST_KEYS,
        "dpd_bucket",
        "offer_type",
        amount,
        "base_response_rate"
    )
    return (
        filter_without_pushdown(
            candidates,
            (col("dpd_bucket") != CURRENT)
            & isnotnull("preferred_channel")
            & (amount > 0),
        )
        .withColumn("priority_value", amount * col("base_response_rate"))
        .select(
            LOAN_ID,
            *WORKLIST_KEYS,
            row_number().over(priority_window).alias("list_rank"),
            "offer_type",
            "priority_value"
        )
        .filter(col("list_rank") <= top_n)
    )


def allocate_discount_budget(
    offers: DataFrame, budget_share: Fraction = BUDGET_SHARE
) -> DataFrame:
    """Rank discounted offers by ascending score and fund them while the running cost is within ``budget_share`` of the total."""
    discount_cents = rint(
        col("amt_credit") * col("recovery_rate_if_responded") * col("discount_pct")
    )
    candidates = materialize(
        offers.filter("discount_pct > 0 AND amt_credit > 0").select(
            LOAN_ID,
            isnull("ext_score_avg").alias("unscored"),
            "ext_score_avg",
            discount_cents.cast("bigint").alias("discount_cents"),
        )
    )
    window_funcs = {
        "queue_position": RunningSum(lit(1)),
        "running_cents": RunningSum("discount_cents"),
        "total_cents": GroupSum("discount_cents"),
    }
    ranked = OrderedGroups.sampled_from(
        candidates, [], ["unscored", "ext_score_avg", LOAN_ID]
    ).scan(candidates, window_funcs)
    running_cost, total_cost = (
        col(name).cast("decimal(20,0)") for name in ("running_cents", "total_cents")
    )
    is_funded = (
        running_cost * budget_share.denominator <= total_cost * budget_share.numerator
    )
    return ranked.select(
        LOAN_ID,
        "queue_position",
        "discount_cents",
        "running_cents",
        is_funded.alias("funded"),
    )
