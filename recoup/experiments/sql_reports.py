"""Eight predefined Spark SQL reports on the results table, which is exposed as the temporary view ``ab``.

Unlike the standard reports, these follow SQL semantics: every row counts as a borrower,
null keys form their own group, and a sum with no non-null values is null.
"""

from pyspark.sql import DataFrame

from recoup.functions.numeric import replace_nan_with_null

VIEW_NAME = "ab"


def register_results_view(results: DataFrame) -> None:
    """Register the results as a temporary view, replacing NaN with null so that aggregates skip it."""
    replace_nan_with_null(results).createOrReplaceTempView(VIEW_NAME)


def run_report(results: DataFrame, query: str) -> DataFrame:
    """Register the results view and run one of the reports below, or any other query on ``ab``."""
    register_results_view(results)
    return results.sparkSession.sql(query)


def _round_to_hundredths(expression: str) -> str:
    return f"rint(({expression}) * 100D) / 100D"


_ROW_COUNT = "count(*)"
_RESPONDER_COUNT = "sum(responded)"
_RESPONSE_RATE_PCT = _round_to_hundredths("sum(responded) * 100D / count(*)")
_TOTAL_RECOVERED = "rint(sum(amount_recovered))"
_RECOVERY_PER_ROW = _round_to_hundredths("sum(amount_recovered) / count(*)")
_RECOVERY_PER_RESPONDER = _round_to_hundredths(
    "try_divide(sum(amount_recovered), sum(responded))"
)

_TREATMENT_FILTER = "arm = 'Treatment'"


def _build_group_by_query(
    group_by: str, where: str = "TRUE", order: str | None = None, **measures: str
) -> str:
    """Build a query that groups by the ``group_by`` columns and selects one column per measure."""
    columns = ", ".join(
        f"{expression} AS {name}" for name, expression in measures.items()
    )
    query = f"SELECT {group_by}, {columns} FROM {VIEW_NAME} WHERE {where} GROUP BY {group_by}"
    return f"{query} ORDER BY {order}" if order else query


ARM_SUMMARY = _build_group_by_query(
    "arm",
    order="arm",
    total_borrowers=_ROW_COUNT,
    total_responded=_RESPONDER_COUNT,
    response_rate_pct=_RESPONSE_RATE_PCT,
    total_recovered=_TOTAL_RECOVERED,
    avg_recovery_per_borrower=_RECOVERY_PER_ROW,
    recovery_per_response=_RECOVERY_PER_RESPONDER,
)

RECOVERY_BY_BUCKET = _build_group_by_query(
    "arm, dpd_bucket",
    order="dpd_bucket, arm",
    borrowers=_ROW_COUNT,
    responded=_RESPONDER_COUNT,
    response_rate_pct=_RESPONSE_RATE_PCT,
    total_recovered=_TOTAL_RECOVERED,
    avg_recovered_per_borrower=_RECOVERY_PER_ROW,
)

CHANNEL_PERFORMANCE = _build_group_by_query(
    "strategy_channel",
    where=_TREATMENT_FILTER,
    order="response_rate_pct DESC, strategy_channel",
    borrowers=_ROW_COUNT,
    responded=_RESPONDER_COUNT,
    response_rate_pct=_RESPONSE_RATE_PCT,
    total_recovered=_TOTAL_RECOVERED,
    recovery_per_contact=_RECOVERY_PER_ROW,
)

OFFER_EFFECTIVENESS = _build_group_by_query(
    "arm, strategy_offer",
    order="arm, avg_recovery_per_borrower DESC, strategy_offer",
    borrowers=_ROW_COUNT,
    response_rate_pct=_RESPONSE_RATE_PCT,
    avg_recovery_per_borrower=_RECOVERY_PER_ROW,
)

TIMING_EFFECTIVENESS = _build_group_by_query(
    "strategy_window",
    where=_TREATMENT_FILTER,
    order="response_rate_pct DESC, strategy_window",
    borrowers=_ROW_COUNT,
    response_rate_pct=_RESPONSE_RATE_PCT,
    recovery_per_contact=_RECOVERY_PER_ROW,
)

RISK_TIER_BREAKDOWN = _build_group_by_query(
    "arm, risk_tier",
    order="risk_tier, arm",
    borrowers=_ROW_COUNT,
    response_rate_pct=_RESPONSE_RATE_PCT,
    total_recovered=_TOTAL_RECOVERED,
)

RECOVERY_LIFT = f"""
    WITH per_arm AS ({_build_group_by_query("arm", where="arm IN ('Control', 'Treatment')", rate=_RESPONSE_RATE_PCT, money=_TOTAL_RECOVERED)}),
    gaps AS (
        SELECT max(rate) FILTER (WHERE {_TREATMENT_FILTER}) - max(rate) FILTER (WHERE NOT {_TREATMENT_FILTER}) AS rate_gap,
               max(money) FILTER (WHERE {_TREATMENT_FILTER}) - max(money) FILTER (WHERE NOT {_TREATMENT_FILTER}) AS money_gap,
               max(money) FILTER (WHERE NOT {_TREATMENT_FILTER}) AS control_money
        FROM per_arm
        HAVING count(*) = 2
    )
    SELECT rate_gap AS response_rate_lift_pp,
           {_round_to_hundredths("try_divide(money_gap, control_money) * 100D")} AS recovery_lift_pct,
           money_gap AS incremental_recovery
    FROM gaps
"""

_ORDER_BY_RECOVERY_DESC = "ORDER BY total_recovered DESC, dpd_bucket, risk_tier"

TOP_SEGMENTS = f"""
    WITH shares AS (
        SELECT *, try_divide(total_recovered * 100D, sum(total_recovered) OVER ()) AS exact_share
        FROM ({_build_group_by_query("dpd_bucket, risk_tier", where=_TREATMENT_FILTER, borrowers=_ROW_COUNT, total_recovered=_TOTAL_RECOVERED)})
    )
    SELECT * EXCEPT (exact_share),
           {_round_to_hundredths("exact_share")} AS share_pct,
           {_round_to_hundredths(f"sum(exact_share) OVER ({_ORDER_BY_RECOVERY_DESC})")} AS cumulative_pct
    FROM shares
    {_ORDER_BY_RECOVERY_DESC}
    LIMIT 10
"""

REPORTS = {
    "arm_summary": ARM_SUMMARY,
    "recovery_lift": RECOVERY_LIFT,
    "recovery_by_dpd": RECOVERY_BY_BUCKET,
    "channel_performance": CHANNEL_PERFORMANCE,
    "offer_effectiveness": OFFER_EFFECTIVENESS,
    "pareto_top10": TOP_SEGMENTS,
    "timing_effectiveness": TIMING_EFFECTIVENESS,
    "risk_tier_breakdown": RISK_TIER_BREAKDOWN,
}
