"""Isotonic calibration of the default rate as a non-increasing function of the composite score."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from recoup.functions.numeric import finite_or_null
from recoup.sources.workspace import materialize

BINS_PER_UNIT = 1_000


def calibrate(profiles: DataFrame) -> DataFrame:
    """Return the labelled borrower count, default count and isotonic default rate for each score bin of width 0.001."""
    score = finite_or_null("ext_score_avg")
    bins = materialize(
        profiles.filter(col("target").isin(0, 1) & score.isNotNull())
        .groupBy(floor(score * BINS_PER_UNIT + 0.5).alias("score_band"))
        .agg(count("*").alias("borrowers"), F.sum("target").alias("defaults"))
    )
    points = bins.selectExpr(
        "*", "double(score_band) AS position", "defaults / borrowers AS rate"
    )
    regression = IsotonicRegression(
        featuresCol="position",
        labelCol="rate",
        weightCol="borrowers",
        predictionCol="calibrated_rate",
        isotonic=False,
    )
    return regression.fit(points).transform(points).drop("position", "rate")
