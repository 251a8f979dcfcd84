"""Many-to-one joins that handle heavily skewed join keys."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from recoup.operators.skew import HotKeys, Transform
from recoup.sources.workspace import materialize, materialized

MAX_LISTED_KEYS = 1_000
# Sorting a log row for a join and then hashing it for deduplication takes about 400 bytes.
ROWS_PER_TASK = 500_000


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to get an accurate size estimate, unless it already fits the broadcast threshold.

    Spark estimates an aggregate to be about as large as its input, however few rows it has.
    """
    return df if fits_broadcast(df) else materialize(df)


def prefilter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prefilter a table before joining it to a batch, so that a small batch does not shuffle the whole table.

    The semi-join is applied only if the batch's keys fit the broadcast threshold and the table does not.
    """
    batch_keys = batch.select(key)
    if fits_broadcast(table) or not fits_broadcast(batch_keys):
        return table
    return table.join(broadcast(batch_keys), key, "left_semi")


@contextmanager
def only_keys_of(batch: DataFrame, key: str) -> Iterator[Transform]:
    """Yield a transform that filters any table to the integer keys in ``batch`` before it is shuffled.

    Up to ``MAX_LISTED_KEYS`` keys become an ``IN`` filter that is pushed down to the file scan and skips most
    of a file sorted by key. Larger key sets use a semi-join.
    """
    with materialized(batch.select(key).dropna().distinct()) as batch_keys:
        key_literals = [str(row[0]) for row in batch_keys.take(MAX_LISTED_KEYS + 1)]
        if len(key_literals) <= MAX_LISTED_KEYS:
            yield lambda table: table.filter(
                f"`{key}` IN ({', '.join(key_literals) or 'NULL'})"
            )
        else:
            yield lambda table: lookup_join(
                table, batch_keys, [key], "left_semi"
            ).select(*table.columns)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left-sided equi-join in which null keys match. Key columns appear once in the result."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    then: Transform | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` with at most one row per key, using an inner or left-sided join.

    A dimension that fits the broadcast threshold is broadcast. Otherwise, facts with hot keys avoid the
    shuffle by joining to a broadcast of only their dimension rows, one per hot key, while the remaining
    facts go through a regular shuffle join that is free of skew.

    ``then`` is an optional per-key transform, such as deduplication. It runs before the two branches are
    unioned, so it can reuse the join's shuffle. Such a transform holds all of its task's rows in memory, so
    that shuffle gets at least one partition per ``ROWS_PER_TASK`` facts. By default, Spark would coalesce
    partitions by compressed size, which for log data is about a twentieth of the memory they need.
    """

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        joined = (
            null_safe_join(left, right, keys, how)
            if null_safe
            else left.join(right, list(keys), how)
        )
        return then(joined) if then else joined

    if fits_broadcast(dimension):
        return join(facts, broadcast(dimension))
    hot_keys = HotKeys.sampled_from(facts, keys)
    is_hot = hot_keys.is_hot
    cold_sides = [side.filter(~is_hot) for side in (facts, dimension)]
    if then and hot_keys.table_rows > ROWS_PER_TASK:
        shuffle_partitions = int(
            facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_partitions = max(
            shuffle_partitions, math.ceil(hot_keys.table_rows / ROWS_PER_TASK)
        )
        cold_sides = [side.repartition(num_partitions, *keys) for side in cold_sides]
    if not hot_keys.hashes:
        return join(*cold_sides)
    hot_joined = join(facts.filter(is_hot), broadcast(dimension.filter(is_hot)))
    return join(*cold_sides).unionByName(hot_joined)
