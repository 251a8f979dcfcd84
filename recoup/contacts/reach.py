"""Approximate counts of distinct borrowers reached per channel, using HyperLogLog sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
)

from recoup.functions.labels import normalize_channel
from recoup.functions.times import truncate_to_week
from recoup.policy import REACHED
from recoup.schemas import LOAN_ID

ALL_CHANNELS = "ALL"
# 2^14 registers make a sketch of 16 KB at most, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def build_weekly_sketches(attempts: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the borrowers reached per week and channel, plus an all-channel rollup."""
    per_channel = (
        attempts.filter(isnotnull(LOAN_ID) & (col("outcome") == REACHED))
        .groupBy(
            normalize_channel("channel").alias("channel"),
            truncate_to_week("attempted_at").alias("week_start"),
        )
        .agg(hll_sketch_agg(LOAN_ID, HLL_LG_CONFIG_K).alias("sketch"))
    )
    return (
        per_channel.withColumn("channel", explode(array("channel", lit(ALL_CHANNELS))))
        .groupBy("channel", "week_start")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate weekly reach, and cumulative reach from the union of each week's sketch with all earlier ones."""
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("channel").orderBy("week_start")
    )
    return sketches.select(
        "channel",
        "week_start",
        hll_sketch_estimate("sketch").alias("weekly_reach"),
        hll_sketch_estimate(cumulative_sketch).alias("reach_to_date"),
    )
