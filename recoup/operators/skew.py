"""Data skew handling: detect hot keys and process them separately from the other keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

Transform = Callable[[DataFrame], DataFrame]

# A split is a fraction of a table small enough that one task can safely process several.
SPLITS_PER_PARTITION = 4
MIN_SPLITS = 100
MAX_SPLITS = 20_000
SAMPLES_PER_SPLIT = 25


def apply_per_key(
    facts: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    dimension: DataFrame | None = None,
) -> DataFrame:
    """Apply a ``transform`` that handles each key independently, such as deduplicating and then summing per loan.

    A naive plan shuffles the facts once per join and aggregation, while repartitioning by key up front would
    send a hot key to a single task. Non-hot keys are therefore repartitioned once, and hot keys use the naive plan.
    If given, ``dimension`` must have at most one row per key and is inner-joined to the facts before the transform.
    """
    return HotKeys.sampled_from(facts, keys).apart(
        facts, transform, transform, dimension
    )


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys that fill at least one split of a table. Their count is bounded by the number of splits."""

    keys: Sequence[str]
    hashes: Sequence[int] = ()
    hash_sql: str = ""
    table_rows: int = 0

    @classmethod
    def sampled_from(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        hash_sql = key_hash_sql(df, keys)
        row_count = df.count()
        sample = sample_for_skew_detection(
            df.selectExpr(f"{hash_sql} AS hash"), row_count
        )
        hot_hashes = (
            sample.groupBy("hash").count().filter(col("count") >= SAMPLES_PER_SPLIT)
        )
        return cls(
            keys, sorted(row.hash for row in hot_hashes.collect()), hash_sql, row_count
        )

    @property
    def is_hot(self) -> Column:
        if not self.hashes:
            return lit(False)
        return expr(f"{self.hash_sql} IN ({', '.join(map(str, self.hashes))})")

    def apart(
        self,
        facts: DataFrame,
        non_hot_transform: Transform,
        hot_transform: Transform,
        dimension: DataFrame | None,
    ) -> DataFrame:
        """Transform non-hot and hot keys separately and union the results. Only non-hot rows are repartitioned by key."""
        is_hot = self.is_hot
        non_hot_df = facts.filter(~is_hot).repartition(*self.keys)
        hot_df = facts.filter(is_hot)
        if dimension is not None:
            non_hot_df = non_hot_df.join(dimension, list(self.keys))
            # Safe to broadcast: the filtered dimension has one row per hot key.
            hot_df = hot_df.join(broadcast(dimension.filter(is_hot)), list(self.keys))
        result = non_hot_transform(non_hot_df)
        return result.unionByName(hot_transform(hot_df)) if self.hashes else result


def sample_for_skew_detection(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Sample about ``SAMPLES_PER_SPLIT`` rows per split, up to roughly 500,000 rows in total.

    The sample only affects how rows are partitioned, never the results.
    Triggers a count of ``df`` unless ``row_count`` is given.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = (
        min(max(SPLITS_PER_PARTITION * num_partitions, MIN_SPLITS), MAX_SPLITS)
        * SAMPLES_PER_SPLIT
    )
    return df.sample(
        fraction=sample_size
        / max(df.count() if row_count is None else row_count, sample_size),
        seed=0,
    )


def key_hash_sql(df: DataFrame, keys: Sequence[str]) -> str:
    """Return a SQL expression that hashes the key columns, including nulls. Collisions only affect routing.

    The hash is type-sensitive, so keys are cast to their types in ``df`` to hash consistently across tables.
    """
    cast_exprs = [
        f"try_cast(`{name}` AS {dtype})" for name, dtype in df.select(*keys).dtypes
    ]
    return f"xxhash64({', '.join(cast_exprs) or 0})"
