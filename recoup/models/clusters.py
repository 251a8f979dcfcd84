"""Segment borrowers by k-means clustering on the features that drive the contact strategy."""

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    isnotnull,
    lit,
    sqrt,
    stddev_pop,
    when,
)

from recoup.functions.numeric import clamp
from recoup.policy import SEED
from recoup.portfolio.profiles import INCOME_SCALE
from recoup.schemas import LOAN_ID, Schema
from recoup.sources.frames import create_small_df
from recoup.sources.workspace import materialize

CLUSTER_FEATURES = (
    "age_years",
    "employment_years",
    "ext_score_avg",
    "dti",
    "income_level",
)
CENTROIDS_SCHEMA: Schema = {
    "cluster_id": "int",
    "borrowers": "bigint",
    **{f"mean_{name}": "double" for name in CLUSTER_FEATURES},
}
MIN_PARTITIONS = 8
ROWS_PER_PARTITION = 1_000_000


@dataclass(frozen=True)
class ClusteringResult:
    """Each borrower's cluster and distance to its centroid, and each cluster's size and unscaled feature means."""

    members: DataFrame
    centres: DataFrame


def cluster_borrowers(
    profiles: DataFrame, num_clusters: int = 6, seed: int = SEED
) -> ClusteringResult:
    """Run k-means on the standardized features of borrowers with no missing values. Clusters are numbered by mean age."""
    borrowers = materialize(
        profiles.withColumns(
            {
                "dti": clamp("dti"),
                "income_level": clamp(col("amt_income_total") / INCOME_SCALE),
            }
        )
        .select(LOAN_ID, *CLUSTER_FEATURES)
        .withColumn(
            "has_features", reduce(operator.and_, map(isnotnull, CLUSTER_FEATURES))
        )
    )
    complete = borrowers.filter("has_features")
    scale_exprs = (
        when(F.min(name) < F.max(name), 1 / stddev_pop(name)).otherwise(0.0)
        for name in CLUSTER_FEATURES
    )
    row_count, *scales = complete.agg(count("*"), *scale_exprs).first()

    # Distances are translation-invariant, so the features need scaling but not centring.
    features = array_to_vector(
        array(*_scale_features(map(col, CLUSTER_FEATURES), scales))
    ).alias("features")
    if any(scales):
        labelled = _fit_kmeans(
            complete, features, row_count, num_clusters, seed
        ).transform(complete.select("*", features))
    else:
        # k-means requires at least two distinct points.
        labelled = complete.withColumn("label", lit(0))

    cluster_stats = (
        labelled.groupBy("label").agg(count("*"), *map(avg, CLUSTER_FEATURES)).collect()
    )
    centroid_rows = [
        (row[0], cluster_id, *row[1:])
        for cluster_id, row in enumerate(sorted(cluster_stats, key=lambda row: row[2:]))
    ]
    centroids = create_small_df(
        profiles.sparkSession, centroid_rows, {"label": "int", **CENTROIDS_SCHEMA}
    )
    deltas = _scale_features(
        (col(name) - col(f"mean_{name}") for name in CLUSTER_FEATURES), scales
    )
    distance = sqrt(reduce(operator.add, (delta * delta for delta in deltas))).alias(
        "distance"
    )
    # Safe to broadcast: there is only one row per cluster.
    assignments = labelled.join(broadcast(centroids), "label").select(
        LOAN_ID, "has_features", "cluster_id", distance
    )
    incomplete = borrowers.filter("NOT has_features").select(LOAN_ID, "has_features")
    return ClusteringResult(
        assignments.unionByName(incomplete, allowMissingColumns=True),
        centroids.drop("label"),
    )


def _fit_kmeans(
    borrowers: DataFrame, features: Column, row_count: int, num_clusters: int, seed: int
) -> KMeansModel:
    # Centroid initialization depends on partitioning and row order, so repartition and sort to make it deterministic.
    partitioned = borrowers.repartition(
        MIN_PARTITIONS + row_count // ROWS_PER_PARTITION, LOAN_ID
    ).sortWithinPartitions(LOAN_ID)
    kmeans = KMeans(
        k=num_clusters, seed=seed, tol=0.01, maxIter=30, predictionCol="label"
    )
    try:
        return kmeans.fit(partitioned.persist().select(features))
    finally:
        partitioned.unpersist()


def _scale_features(values: Iterable[Column], scales: Sequence[float]) -> list[Column]:
    return [value * scale for value, scale in zip(values, scales, strict=True)]
