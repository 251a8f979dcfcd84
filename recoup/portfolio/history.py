"""Portfolio history: SCD Type 2 loan versions, monthly roll rates and point-in-time snapshots at enrolment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnotnull,
    lag,
    struct,
    when,
)

from recoup.functions.labels import typed_literal
from recoup.functions.numeric import sum_or_zero, replace_nan_with_null
from recoup.functions.times import truncate_to_month
from recoup.operators.joins import lookup_join
from recoup.operators.latest import latest_per_key
from recoup.operators.order_statistics import exact_medians
from recoup.operators.ordered import Lead, OrderedGroups, Lag, RunningSum
from recoup.policy import BUCKETS
from recoup.portfolio.profiles import dpd_bucket, with_attributes
from recoup.portfolio.refresh import (
    UPDATE_ORDER,
    applications_to_states,
    updates_to_states,
)
from recoup.schemas import BUREAU_SCORES, LOAN_ID, LOAN_FIELDS
from recoup.sources.keyed_table import DELETED_COLUMN
from recoup.sources.workspace import materialize

ABSENT = "Absent"
ENROLMENT_SNAPSHOT_COLUMNS = (
    "target",
    "amt_credit",
    "amt_annuity",
    "amt_income_total",
    "ext_source_2",
)


def build_loan_versions(applications: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table with one row per loan version, valid over ``[valid_from, valid_to)``.

    No-op updates don't create a version, and a delete only closes the current one. The original row has
    a null ``valid_from``, and the current version has a null ``valid_to``.
    """
    fields = when(~col(DELETED_COLUMN), struct(*LOAN_FIELDS)).alias("fields")
    deduped_updates = latest_per_key(
        updates_to_states(updates), [LOAN_ID, "changed_at"], ["update_id"]
    )
    states = (
        applications_to_states(applications)
        .unionByName(deduped_updates)
        .select(LOAN_ID, "changed_at", fields)
    )
    return (
        OrderedGroups.sampled_from(updates, [LOAN_ID], ["changed_at"])
        .per_group(states, _assign_version_numbers)
        .selectExpr(
            LOAN_ID,
            "int(version_no) AS version_no",
            "changed_at AS valid_from",
            "valid_to",
            "fields.*",
        )
    )


def _assign_version_numbers(states: DataFrame, timelines: OrderedGroups) -> DataFrame:
    """Drop consecutive duplicate states and add ``version_no`` and ``valid_to``. ``fields`` is null for a delete."""
    with_previous = timelines.scan(states, {"before": Lag(struct("fields"))})
    changes = with_previous.filter("fields IS DISTINCT FROM before.fields").drop(
        "before"
    )
    window_funcs = {
        "version_no": RunningSum(isnotnull("fields").cast("int")),
        "valid_to": Lead("changed_at"),
    }
    return timelines.scan(changes, window_funcs).filter("fields IS NOT NULL")


def roll_rates(applications: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute borrower counts and roll rates between DPD buckets for every month from the first update to the last.

    Only transitions are computed per loan. Counts of borrowers who stay in a bucket are derived from its
    cumulative inflows and outflows, which avoids cross-joining the portfolio with every month.
    """
    transitions = materialize(_monthly_transitions(applications, updates))
    bucket_changes = transitions.filter("from_bucket <> to_bucket")
    month_bucket_grid = (
        transitions.agg(
            expr(
                "sequence(min(month_start), max(month_start), INTERVAL 1 MONTH)"
            ).alias("months")
        )
        .select(explode("months").alias("month_start"))
        .withColumn("bucket", explode(typed_literal(BUCKETS, "array<string>")))
    )
    flows = bucket_changes.selectExpr(
        "month_start",
        "stack(2, to_bucket, borrowers, 0L, from_bucket, 0L, borrowers) AS (bucket, came, went)",
    )
    month_end_count = F.sum(col("came") - col("went")).over(
        Window.partitionBy("bucket").orderBy("month_start")
    )
    unchanged = (
        flows.filter(col("bucket") != ABSENT)
        .unionByName(month_bucket_grid, allowMissingColumns=True)
        .groupBy("month_start", "bucket")
        .agg(sum_or_zero("came").alias("came"), sum_or_zero("went").alias("went"))
        .withColumn("borrowers", month_end_count - col("came"))
        .selectExpr(
            "month_start", "bucket AS from_bucket", "bucket AS to_bucket", "borrowers"
        )
    )
    month_start_count = F.sum("borrowers").over(
        Window.partitionBy("month_start", "from_bucket")
    )
    transition_counts = bucket_changes.unionByName(unchanged).filter(
        "month_start IS NOT NULL AND borrowers > 0"
    )
    return transition_counts.withColumn(
        "roll_rate", col("borrowers") / month_start_count
    )


def _monthly_transitions(applications: DataFrame, updates: DataFrame) -> DataFrame:
    """Count loans by update month, previous bucket and new bucket. The original applications have a null month."""
    states = applications_to_states(applications).unionByName(
        updates_to_states(updates)
    )
    bucketed = with_attributes(
        states, exact_medians(applications, BUREAU_SCORES)
    ).select(
        LOAN_ID,
        *UPDATE_ORDER,
        truncate_to_month("changed_at").alias("month_start"),
        when(col(DELETED_COLUMN), ABSENT).otherwise(dpd_bucket()).alias("to_bucket"),
    )
    # This window runs after deduplication, so even a frequently updated loan has at most one row per month.
    previous_bucket = lag("to_bucket", default=ABSENT).over(
        Window.partitionBy(LOAN_ID).orderBy("month_start")
    )
    return (
        latest_per_key(bucketed, [LOAN_ID, "month_start"], UPDATE_ORDER)
        .withColumn("from_bucket", previous_bucket)
        .groupBy("month_start", "from_bucket", "to_bucket")
        .agg(count("*").alias("borrowers"))
    )


def snapshot_at_enrolment(
    enrolments: DataFrame, applications: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return each enrolled loan's balance and risk as of enrolment, using only updates both effective and received by then."""
    snapshot_struct = struct(*ENROLMENT_SNAPSHOT_COLUMNS)
    candidates = replace_nan_with_null(updates).select(
        LOAN_ID,
        *UPDATE_ORDER,
        "received_at",
        DELETED_COLUMN,
        snapshot_struct.alias("updated"),
    )
    known_updates = lookup_join(
        candidates, enrolments.select(LOAN_ID, "enrolled_at"), [LOAN_ID]
    ).filter("changed_at <= enrolled_at AND received_at <= enrolled_at")
    is_deleted = col(DELETED_COLUMN)
    loan_state = (
        when(is_deleted, "deleted")
        .when(~is_deleted, "updated")
        .when(isnotnull("original"), "original")
    )
    return (
        enrolments.join(
            latest_per_key(
                known_updates.drop("enrolled_at", "received_at"),
                [LOAN_ID],
                UPDATE_ORDER,
            ),
            LOAN_ID,
            "left",
        )
        .join(
            replace_nan_with_null(applications).select(
                LOAN_ID, snapshot_struct.alias("original")
            ),
            LOAN_ID,
            "left",
        )
        .withColumn(
            "frozen",
            when(~is_deleted, col("updated")).when(
                is_deleted.isNull(), col("original")
            ),
        )
        .select(
            LOAN_ID,
            "arm",
            loan_state.otherwise("unknown").alias("loan_state"),
            "update_id",
            "frozen.*",
        )
    )
