"""Pre-aggregated tables, so that dashboards don't need borrower-level rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    sequence,
    sort_array,
    struct,
    try_divide,
)

from recoup.experiments.arms import filter_test_arms, is_responder, recovered_or_zero
from recoup.functions.numeric import nan_as_null, sum_or_zero
from recoup.operators.ordered import cumulative_sums
from recoup.schemas import LOAN_ID

DIMENSIONS = ("arm", "dpd_bucket", "risk_tier", "strategy_channel", "strategy_offer")
PERCENTILES = (10, 50, 80, 95, 99)


def build_filter_cube(
    results: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Aggregate rows, distinct borrowers, responders and amount recovered for every combination of dashboard filters.

    ``rolled_up`` is a grouping ID with a bit set for each omitted dimension, the first being the most significant.
    A plain cube with a distinct count would shuffle every row once per grouping set. Instead, borrowers are first
    counted by the set of cube cells they appear in, and only those sets are rolled up. A set holds each
    combination of dimension values once, regardless of how many rows the borrower has.
    """
    cell = struct(*dimensions)
    additive_measures = results.groupBy(*dimensions).agg(
        count("*").alias("record_count"),
        count_if(is_responder()).alias("responders"),
        F.sum(recovered_or_zero()).alias("amount_recovered"),
    )
    borrowers_by_cell_set = (
        results.dropna(subset=LOAN_ID)
        .groupBy(LOAN_ID)
        .agg(sort_array(collect_set(cell)).alias("cells"))
        .groupBy("cells")
        .agg(count("*").alias("borrowers"))
    )
    masked_dimensions = ", ".join(
        f"IF(getbit(rolled_up, {len(dimensions) - position}) = 0, cell.`{name}`, NULL) AS `{name}`"
        for position, name in enumerate(dimensions, 1)
    )
    measures = ("record_count", "borrowers", "responders", "amount_recovered")
    return (
        additive_measures.withColumn("cells", array(cell))
        .drop(*dimensions)
        .unionByName(borrowers_by_cell_set, allowMissingColumns=True)
        .withColumn(
            "rolled_up", explode(sequence(lit(0), lit(2 ** len(dimensions) - 1)))
        )
        .selectExpr(
            "rolled_up",
            f"inline(array_distinct(transform(cells, cell -> struct({masked_dimensions}))))",
            *measures,
        )
        .groupBy("rolled_up", *dimensions)
        .agg(*(sum_or_zero(name).alias(name) for name in measures))
    )


def compute_concentration_curve(results: DataFrame, num_slices: int = 100) -> DataFrame:
    """Split each arm into equal-sized slices by descending amount recovered, with the cumulative share of the total.

    Tied amounts are ranked as one group, whose rows are then distributed across the slices it spans.
    """
    amounts = filter_test_arms(results).select(
        "arm", (-recovered_or_zero()).alias("negated"), lit(1).alias("rows")
    )
    tie_groups = cumulative_sums(amounts, ["arm"], ["negated"], ["rows"]).selectExpr(
        "arm",
        "0 - negated AS amount",
        "rows_so_far - rows AS before",
        "rows_so_far AS through",
        "rows_total AS n",
    )
    spanned_slices = f"sequence(int(before * {num_slices} DIV n) + 1, int((through - 1) * {num_slices} DIV n) + 1)"
    slice_start = f"((slice_no - 1) * n + {num_slices - 1}) DIV {num_slices}"
    slice_end = f"(slice_no * n + {num_slices - 1}) DIV {num_slices}"
    totals = (
        tie_groups.withColumn("slice_no", explode(expr(spanned_slices)))
        .withColumn(
            "rows",
            expr(f"least(through, {slice_end}) - greatest(before, {slice_start})"),
        )
        .filter("rows > 0")
        .groupBy("arm", "slice_no")
        .agg(
            F.sum("rows").alias("borrowers"),
            F.min("amount").alias("min_amount"),
            F.sum(col("amount") * col("rows")).alias("amount_recovered"),
        )
    )
    arm_window = Window.partitionBy("arm")
    recovered_sum = F.sum("amount_recovered")
    return totals.withColumn(
        "cumulative_share",
        try_divide(
            recovered_sum.over(arm_window.orderBy("slice_no")),
            recovered_sum.over(arm_window),
        ),
    )


def compute_recovery_percentiles(
    results: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 4_000
) -> DataFrame:
    """Approximate percentiles of payers' amounts per arm and bucket, with a rank error of at most ``1 / accuracy``."""
    approx_amounts = percentile_approx(
        "amount_recovered", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        filter_test_arms(results)
        .filter(nan_as_null("amount_recovered") > 0)
        .groupBy("arm", "dpd_bucket")
        .agg(
            lit(list(percentiles)).alias("pct_level"),
            count("*").alias("payers"),
            approx_amounts.alias("approx_amount"),
        )
        .select(
            "arm",
            "dpd_bucket",
            "payers",
            inline(arrays_zip("pct_level", "approx_amount")),
        )
        .select("arm", "dpd_bucket", "pct_level", "payers", "approx_amount")
    )
