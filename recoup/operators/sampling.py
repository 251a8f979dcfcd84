"""Deterministic sampling: exact stratified sampling and per-row Bernoulli sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log2,
    row_number,
    signum,
    struct,
    when,
)

from recoup.functions.draws import uniform
from recoup.functions.numeric import ColumnOrName, nan_as_null
from recoup.operators.joins import lookup_join, materialize_unless_small

_EXPONENT_OFFSET = 1100


def bernoulli_flag(
    probability: ColumnOrName, key_cols: Sequence[str], salt: str, seed: int
) -> Column:
    """Return 1 with the given probability (0 if missing), else 0. Rows with equal ``key_cols`` share a random draw."""
    return when(uniform(salt, seed, *key_cols) < nan_as_null(probability), 1).otherwise(
        0
    )


def with_stratified_sample_flag(
    df: DataFrame,
    key: str,
    strata: Sequence[str],
    fraction: float,
    salt: str,
    seed: int,
) -> DataFrame:
    """Add a ``picked`` column that is true for exactly ``floor(n * fraction)`` of the ``n`` rows in each stratum.

    Each row gets a uniform draw derived from its unique ``key``, and the lowest draws are selected. This
    avoids sorting a whole stratum: its cutoff lies within about ``1 / sqrt(n)`` of ``fraction``, so draws are
    counted in buckets that double in width away from that point, and only the bucket containing the cutoff,
    about ``sqrt(n)`` rows, is ranked. Each row is then compared with its stratum's cutoff.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must be from 0 to 1, not {fraction}")
    if not strata:
        raise ValueError("name at least one stratum column")
    sort_key = struct(uniform(salt, seed, key).alias("draw"), col(key).alias("holder"))
    draws = df.select(*strata, sort_key.alias("_ticket")).withColumn(
        "_ring", _log_distance_bucket(col("_ticket.draw"), fraction)
    )

    stratum_window = Window.partitionBy(*strata)
    sample_size = floor(F.sum("count").over(stratum_window) * float(fraction))
    rows_in_lower_buckets = F.sum("count").over(stratum_window.orderBy("_ring")) - col(
        "count"
    )
    cutoff_buckets = (
        draws.groupBy(*strata, "_ring")
        .count()
        .withColumn("_places", sample_size - rows_in_lower_buckets)
        .filter("_places BETWEEN 1 AND count")
        .select(*strata, col("_ring").alias("_last_ring"), "_places")
    )
    cutoffs = (
        lookup_join(
            draws, materialize_unless_small(cutoff_buckets), strata, null_safe=True
        )
        .filter("_ring = _last_ring")
        .withColumn("_place", row_number().over(stratum_window.orderBy("_ticket")))
        .filter("_place = _places")
        .select(*strata, col("_ticket").alias("_last_winner"))
    )
    return lookup_join(
        df, materialize_unless_small(cutoffs), strata, "left", null_safe=True
    ).select(
        *df.columns,
        coalesce(sort_key <= col("_last_winner"), lit(False)).alias("picked"),
    )


def _log_distance_bucket(draw: Column, centre: float) -> Column:
    """Return a bucket index that is non-decreasing in ``draw`` and changes whenever the distance to ``centre`` doubles."""
    delta = draw - centre
    biased_exponent = coalesce(floor(log2(F.abs(delta))) + _EXPONENT_OFFSET, lit(0))
    return signum(delta).cast("bigint") * biased_exponent
