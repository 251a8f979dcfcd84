"""Standard reports on an experiment results table.

Grouping keys are matched exactly, duplicate rows are counted, and rows with a null key are excluded
from reports that group by it. Every report uses partial aggregation down to one row per key
combination, so skewed keys add no cost and window functions only process the aggregated rows.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnotnull, lit, try_divide

from recoup.experiments.arms import arm_difference, filter_test_arms, aggregate_per_arm
from recoup.functions.numeric import nan_as_null, percent, round_half_even, sum_or_zero
from recoup.functions.statistics import ResponseTable, chi_square_p_value
from recoup.operators.joins import fits_broadcast
from recoup.policy import SEGMENT, TREATMENT
from recoup.reporting import sort_report
from recoup.schemas import BI_MASTER_COLUMNS, LOAN_ID, Schema
from recoup.sources.workspace import materialize

LABEL_COLUMNS = (
    "arm",
    *SEGMENT,
    "strategy_channel",
    "strategy_window",
    "strategy_offer",
)
READOUT_COLUMNS = (LOAN_ID, *LABEL_COLUMNS, "responded", "amount_recovered")

_MEASURES = ("records", "borrowers", "responded", "amount_recovered")
_MEAN_ALIASES = {
    "amt_credit": "avg_credit_amt",
    "strategy_response_rate": "avg_response_rate",
}


@dataclass(frozen=True)
class Tally:
    """Experiment results as additive measures, either at borrower grain or pre-aggregated."""

    cells: DataFrame
    measures: tuple[str, ...] = _MEASURES

    @classmethod
    def of(cls, results: DataFrame) -> "Tally":
        measures = {
            "records": lit(1),
            "borrowers": isnotnull(LOAN_ID).cast("int"),
            "amount_recovered": nan_as_null("amount_recovered"),
        }
        return cls(results.withColumns(measures))

    @classmethod
    def with_means(cls, results: DataFrame) -> "Tally":
        """Build a tally that also supports the arm summary, storing each mean as a sum and a non-null count."""
        mean_components = {}
        for name in _MEAN_ALIASES:
            value = nan_as_null(name)
            mean_components |= {
                f"{name}_sum": value,
                f"{name}_count": isnotnull(value).cast("int"),
            }
        return cls(
            cls.of(results).cells.withColumns(mean_components),
            (*_MEASURES, *mean_components),
        )

    def by(self, *group_cols: str) -> DataFrame:
        return self.cells.groupBy(*group_cols).agg(
            *(sum_or_zero(name).alias(name) for name in self.measures)
        )

    def treatment(self) -> "Tally":
        return replace(self, cells=self.cells.filter(col("arm") == TREATMENT))

    def condensed(self) -> "Tally":
        """Pre-aggregate and materialize the results so that multiple reports share a single scan.

        An aggregate small enough to broadcast is coalesced to one partition, so later aggregations avoid a shuffle.
        """
        aggregated = materialize(self.by(*LABEL_COLUMNS))
        return replace(
            self,
            cells=aggregated.coalesce(1) if fits_broadcast(aggregated) else aggregated,
        )


@dataclass(frozen=True)
class Breakdown:
    """A report of borrowers, responses and recovery by one dimension, for all arms or Treatment only."""

    name: str
    label: str
    per_head: str = "recovery_per_contact"
    treatment_only: bool = False

    @property
    def keys(self) -> list[str]:
        return [self.label] if self.treatment_only else ["arm", self.label]

    @property
    def schema(self) -> Schema:
        return {
            **dict.fromkeys(self.keys, "string"),
            "borrowers": "bigint",
            "responded": "bigint",
            "amount_recovered": "double",
            "response_rate_pct": "double",
            self.per_head: "double",
        }

    def report(self, tally: Tally) -> DataFrame:
        totals = (
            (tally.treatment() if self.treatment_only else tally)
            .by(*self.keys)
            .dropna(subset=self.keys)
        )
        rates = {
            "response_rate_pct": round_half_even(percent("responded", "borrowers"), 2),
            self.per_head: round_half_even(
                try_divide("amount_recovered", "borrowers"), 2
            ),
        }
        return sort_report(totals.withColumns(rates).select(*self.schema), *self.keys)


BREAKDOWNS = BY_BUCKET, BY_OFFER, BY_CHANNEL, BY_WINDOW = (
    Breakdown("recovery_by_dpd", "dpd_bucket", per_head="avg_recovered"),
    Breakdown("offer_effectiveness", "strategy_offer"),
    Breakdown("channel_performance", "strategy_channel", treatment_only=True),
    Breakdown("timing_analysis", "strategy_window", treatment_only=True),
)


def summarize_arms(results: DataFrame | Tally) -> DataFrame:
    """Summarize borrowers, responses and recovery per arm. ``contact_efficiency`` is the recovery per responder.

    Accepts either a results DataFrame or a tally built with ``Tally.with_means``.
    """
    tally = results if isinstance(results, Tally) else Tally.with_means(results)
    totals = (
        tally.by("arm")
        .dropna(subset="arm")
        .select(
            "arm",
            col("borrowers").alias("total_borrowers"),
            col("responded").alias("total_responded"),
            col("amount_recovered").alias("total_recovered_inr"),
            *(
                try_divide(f"{name}_sum", f"{name}_count").alias(alias)
                for name, alias in _MEAN_ALIASES.items()
            ),
        )
    )
    ratios = {
        "actual_response_rate_pct": percent("total_responded", "total_borrowers"),
        "avg_recovery_per_borrower": try_divide(
            "total_recovered_inr", "total_borrowers"
        ),
        "contact_efficiency": coalesce(
            try_divide("total_recovered_inr", "total_responded"), "total_recovered_inr"
        ),
    }
    return sort_report(
        totals.withColumns(
            {name: round_half_even(ratio, 2) for name, ratio in ratios.items()}
        ),
        "arm",
    )


def compute_lift_over_control(summary: DataFrame) -> DataFrame:
    """Return one row of Treatment's lift over Control, with nulls where a comparison is undefined.

    The recovery metrics compare totals, which is only valid for arms of equal size. For unequal arms, see
    ``inference.run_welch_test``.
    """
    pivoted = summary.agg(
        *aggregate_per_arm("rate", F.max, "actual_response_rate_pct"),
        *aggregate_per_arm("total", F.max, "total_recovered_inr"),
        *aggregate_per_arm("efficiency", F.max, "contact_efficiency"),
    )
    lifts = {
        "response_rate_lift_pct": arm_difference("rate"),
        "recovery_lift_pct": percent(arm_difference("total"), "control_total"),
        "efficiency_lift_pct": percent(
            arm_difference("efficiency"), "control_efficiency"
        ),
        "incremental_recovery_inr": arm_difference("total"),
    }
    return pivoted.select(
        *(round_half_even(lift, 2).alias(name) for name, lift in lifts.items())
    )


def compute_significance(tally: Tally) -> DataFrame:
    """Run a chi-square test with Yates' correction on the arms' response rates and return one row."""
    contingency_table = ResponseTable.from_counts()
    test_result = (
        filter_test_arms(tally.cells)
        .agg(
            *aggregate_per_arm("rows", sum_or_zero, "records"),
            *aggregate_per_arm("responders", sum_or_zero, "responded"),
        )
        .withColumn("statistic", contingency_table.chi_square)
        .withColumn("p", chi_square_p_value("statistic"))
    )
    return test_result.select(
        round_half_even("statistic", 4).alias("chi2_statistic"),
        round_half_even("p", 6).alias("p_value"),
        lit(1).alias("degrees_of_freedom"),
        (col("p") < 0.05).alias("significant_at_95"),
        (col("p") < 0.01).alias("significant_at_99"),
        round_half_even(contingency_table.control_rate * 100, 2).alias(
            "control_response_rate_pct"
        ),
        round_half_even(contingency_table.treatment_rate * 100, 2).alias(
            "treatment_response_rate_pct"
        ),
    )


def build_pareto_report(tally: Tally) -> DataFrame:
    """Rank Treatment segments by descending recovery, with a cumulative sum of the rounded shares."""
    sort_order = [desc("amount_recovered"), *SEGMENT]
    running_window = Window.partitionBy("arm").orderBy(*sort_order)
    arm_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = percent("amount_recovered", F.sum("amount_recovered").over(arm_window))
    cumulative_share = F.sum("recovery_share_pct").over(running_window)
    return (
        tally.treatment()
        .by("arm", *SEGMENT)
        .dropna(subset=SEGMENT)
        .repartition(1)
        .withColumn("recovery_share_pct", round_half_even(share, 2))
        .withColumn("cumulative_pct", round_half_even(cumulative_share, 2))
        .select(
            *SEGMENT,
            "borrowers",
            "amount_recovered",
            "recovery_share_pct",
            "cumulative_pct",
        )
        .orderBy(*sort_order)
    )


def build_bi_master(results: DataFrame) -> DataFrame:
    """Select the BI export columns, converting empty strings to null. Columns missing from the input are skipped."""
    dtypes = {name.lower(): dtype for name, dtype in results.dtypes}
    export_cols = [name for name in BI_MASTER_COLUMNS if name in dtypes]
    return results.selectExpr(
        *(
            f"nullif({c}, '') AS {c}" if dtypes[c] == "string" else c
            for c in export_cols
        )
    )
