"""Portfolio and score monitoring: offer fairness, score discrimination and population stability."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    first,
    greatest,
    inline,
    lit,
    ln,
    map_from_entries,
    posexplode,
    struct,
    try_divide,
    when,
)

from recoup.functions.labels import normalize_label
from recoup.functions.numeric import double_sql, finite_or_null, nan_as_null
from recoup.operators.order_statistics import exact_medians, values_at_ranks
from recoup.operators.ordered import cumulative_sums
from recoup.portfolio.profiles import with_attributes
from recoup.schemas import BUREAU_SCORES
from recoup.sources.frames import create_small_df

DRIFT_FEATURES = ("amt_credit", "amt_income_total", "age_years", "dti", "ext_score_avg")
DRIFT_BINS = 10
MIN_BIN_SHARE = 0.0001


def offer_fairness(offers: DataFrame) -> DataFrame:
    """Compute the rate of each offer per gender, age and region group, and its ratio to the overall rate."""
    age = col("age_years")
    groups = {
        "gender": normalize_label("code_gender"),
        "age": when(age < 30, "under 30")
        .when(age < 45, "30-44")
        .when(age < 60, "45-59")
        .when(age >= 60, "60+"),
        "region": col("region_rating_client").cast("string"),
    }
    offer_counts = (
        offers.groupBy(
            "offer_type", *(label.alias(name) for name, label in groups.items())
        )
        .count()
        .unpivot(["offer_type", "count"], list(groups), "attribute", "group_label")
        .fillna({"group_label": "unknown"})
        .groupBy("attribute", "group_label", "offer_type")
        .agg(F.sum("count").alias("count"))
    )
    attribute_window = Window.partitionBy("attribute")
    overall_rate = F.sum("count").over(
        Window.partitionBy("attribute", "offer_type")
    ) / F.sum("count").over(attribute_window)
    return (
        offer_counts.withColumn("overall_rate", overall_rate)
        .withColumn(
            "overall",
            collect_set(struct("offer_type", "overall_rate")).over(attribute_window),
        )
        .groupBy("attribute", "group_label")
        .agg(
            first("overall").alias("overall"),
            F.sum("count").alias("group_borrowers"),
            map_from_entries(collect_list(struct("offer_type", "count"))).alias("own"),
        )
        .select("attribute", "group_label", inline("overall"), "group_borrowers", "own")
        .withColumn("offered", expr("coalesce(own[offer_type], 0)"))
        .withColumn("offer_rate", col("offered") / col("group_borrowers"))
        .withColumn("rate_ratio", col("offer_rate") / col("overall_rate"))
        .drop("own", "overall_rate")
    )


def evaluate_score_discrimination(applications: DataFrame) -> DataFrame:
    """Compute the exact AUC and Kolmogorov-Smirnov statistic of each unimputed bureau score and the composite score."""
    score_names = [*BUREAU_SCORES, "ext_score_avg"]
    raw_scores = {f"unfilled_{name}": nan_as_null(name) for name in BUREAU_SCORES}
    observations = (
        with_attributes(
            applications.withColumns(raw_scores),
            exact_medians(applications, BUREAU_SCORES),
        )
        .filter("target IN (0, 1)")
        .select(
            posexplode(array(*raw_scores, "ext_score_avg")).alias("score_no", "score"),
            (1 - col("target")).alias("good"),
            col("target").alias("bad"),
        )
        .filter("score IS NOT NULL")
    )
    concordant_pairs = F.sum(col("good") * (col("bad_so_far") - col("bad") / 2))
    cdf_diff = try_divide("bad_so_far", "bad_total") - try_divide(
        "good_so_far", "good_total"
    )
    metrics = (
        cumulative_sums(observations, ["score_no"], ["score"], ["good", "bad"])
        .groupBy("score_no")
        .agg(
            F.sum("good").alias("good_borrowers"),
            F.sum("bad").alias("bad_borrowers"),
            try_divide(
                concordant_pairs, F.sum("good").cast("double") * F.sum("bad")
            ).alias("auc"),
            F.max(F.abs(cdf_diff)).alias("ks_statistic"),
        )
    )
    scores = create_small_df(
        applications.sparkSession,
        list(enumerate(score_names)),
        {"score_no": "int", "score_name": "string"},
    )
    return (
        scores.join(metrics, "score_no", "left")
        .fillna(0, ["good_borrowers", "bad_borrowers"])
        .drop("score_no")
    )


def population_stability(
    baseline: DataFrame, current: DataFrame, features: Sequence[str] = DRIFT_FEATURES
) -> DataFrame:
    """Compute row counts and population stability index (PSI) terms per feature and exact baseline decile."""
    finite_features = [finite_or_null(name).alias(name) for name in features]
    baseline = baseline.select(*finite_features)
    current = current.select(*finite_features)
    edges = values_at_ranks(
        baseline,
        features,
        lambda n: [-(-k * n // DRIFT_BINS) for k in range(1, DRIFT_BINS)],
    )
    counts = (
        baseline.withColumn("is_past", lit(True))
        .unionByName(current.withColumn("is_past", lit(False)))
        .withColumns({name: _bin_number(name, edges[name]) for name in features})
        .unpivot("is_past", list(features), "feature", "bin_no")
        .groupBy("feature", "bin_no")
        .agg(
            count_if("is_past").alias("past_rows"),
            count_if(~col("is_past")).alias("present_rows"),
        )
    )
    feature_window = Window.partitionBy("feature")
    baseline_share, current_share = (
        greatest(
            try_divide(count_col, F.sum(count_col).over(feature_window)),
            lit(MIN_BIN_SHARE),
        )
        for count_col in ("past_rows", "present_rows")
    )
    psi_terms = counts.withColumn(
        "psi_term",
        (current_share - baseline_share) * ln(current_share / baseline_share),
    )
    return psi_terms.withColumn("feature_psi", F.sum("psi_term").over(feature_window))


def _bin_number(col_name: str, edges: Sequence[float]) -> Column:
    """Return 0 for null, otherwise 1 plus the number of ``edges`` (sorted ascending) strictly below the value."""
    when_clauses = "".join(
        f" WHEN `{col_name}` <= {double_sql(edge)} THEN {bin_no}"
        for bin_no, edge in enumerate(edges, 1)
    )
    return expr(
        f"CASE WHEN `{col_name}` IS NULL THEN 0{when_clauses} ELSE {len(edges) + 1} END"
    )
