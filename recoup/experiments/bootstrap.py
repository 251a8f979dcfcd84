"""Bootstrap confidence interval for the relative lift in recovery per borrower."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    percentile,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from recoup.experiments.arms import (
    filter_test_arms,
    aggregate_per_arm,
    recovered_or_zero,
)
from recoup.policy import ARMS, SEED

ROWS_PER_BLOCK = 20_000


def compute_lift_interval(
    history: DataFrame, num_resamples: int = 1_000, seed: int = SEED
) -> DataFrame:
    """Return one row with the percentage lift and its 95% percentile interval from a Poisson bootstrap of each arm.

    In a Poisson bootstrap every row gets an independent weight per resample, so the resamples can be
    drawn block by block in one pass, and ``k`` equal amounts need one draw with mean ``k``. Block
    assignment and per-block seeds are derived from the amounts, so the interval is deterministic.
    """
    amounts = filter_test_arms(history).select(
        "arm", recovered_or_zero().alias("amount")
    )
    observed = (
        amounts.agg(
            *aggregate_per_arm("rows", count),
            *aggregate_per_arm("amount", F.sum, "amount"),
        )
        .withColumn("lift", _lift_pct())
        .first()
    )
    num_blocks = (
        1 + max(observed.control_rows, observed.treatment_rows) // ROWS_PER_BLOCK
    )
    resampled = (
        amounts.groupBy("arm", "amount")
        .count()
        .withColumn("block", pmod(xxhash64("amount"), lit(num_blocks)))
        .groupBy("arm", "block")
        .applyInArrow(
            _make_block_resampler(num_resamples, seed),
            "arm string, resample bigint, rows double, amount double",
        )
        .groupBy("resample")
        .agg(
            *aggregate_per_arm("rows", F.sum, "rows"),
            *aggregate_per_arm("amount", F.sum, "amount"),
        )
        .select(when(lit(observed.lift is not None), _lift_pct()).alias("lift"))
    )
    return resampled.agg(
        lit(observed.control_rows).cast("bigint").alias("control_rows"),
        lit(observed.treatment_rows).cast("bigint").alias("treatment_rows"),
        lit(observed.lift).cast("double").alias("lift_pct"),
        percentile("lift", 0.025).alias("ci_low"),
        percentile("lift", 0.975).alias("ci_high"),
        lit(num_resamples).alias("resamples"),
    )


def _lift_pct() -> Column:
    control_mean, treatment_mean = (
        try_divide(f"{arm.lower()}_amount", f"{arm.lower()}_rows") for arm in ARMS
    )
    return 100 * (try_divide(treatment_mean, control_mean) - 1)


def _make_block_resampler(
    num_resamples: int, seed: int
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that maps a block's amounts and counts to a weighted row count and sum per resample."""
    poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    # Most amounts occur once, and this inverse-CDF lookup table draws their Poisson(1) weights ten times faster.
    weight_lookup = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)

    def resample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("amount")
        arm = block["arm"][0].as_py()
        rng = np.random.default_rng([seed, ARMS.index(arm), block["block"][0].as_py()])
        counts = block["count"].to_numpy()
        amounts = block["amount"].to_numpy()
        unique_amounts = amounts[counts == 1]
        tied_amounts = amounts[counts > 1]
        tie_counts = counts[counts > 1]
        row_counts = np.empty(num_resamples)
        sums = np.empty(num_resamples)
        for resample in range(num_resamples):
            unique_weights = weight_lookup.take(
                rng.integers(2**16, size=len(unique_amounts), dtype=np.uint16)
            )
            tied_weights = rng.poisson(tie_counts)
            row_counts[resample] = unique_weights.sum() + tied_weights.sum()
            sums[resample] = (unique_weights * unique_amounts).sum() + (
                tied_weights * tied_amounts
            ).sum()
        return pa.table(
            {
                "arm": [arm] * num_resamples,
                "resample": np.arange(num_resamples),
                "rows": row_counts,
                "amount": sums,
            }
        )

    return resample_block
