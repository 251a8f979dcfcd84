"""Skew-tolerant window functions over ordered groups of any size, up to a whole table.

A plain window sorts each group in one task. ``OrderedGroups`` detects large groups by sampling, splits
them into slices of consecutive rows, runs the window within each slice, and merges the result with a
carry value from the group's other slices. The carry values take one row per slice, so they are
broadcast, and the table itself is shuffled once. Small groups are not split.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from recoup.functions.numeric import ColumnOrName, zero_if_null
from recoup.operators.joins import null_safe_join
from recoup.operators.skew import (
    SAMPLES_PER_SPLIT,
    HotKeys,
    key_hash_sql,
    sample_for_skew_detection,
)

_SLICE = "_slice"


@dataclass(frozen=True)
class Scan(ABC):
    """A window function that can be computed slice by slice."""

    value: ColumnOrName

    @abstractmethod
    def within(self, row_window: WindowSpec) -> Column:
        """Return the local result, treating the slice as the whole group."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate that a slice contributes to the other slices."""

    @abstractmethod
    def across(self, summary_col: str, slice_window: WindowSpec) -> Column:
        """Return a slice's carry value, computed from its group's slice summaries."""

    def merge(self, local: Column, carry: Column) -> Column:
        """Return the result over the whole group. ``carry`` is null for a group that was not split."""
        return coalesce(local, carry)


class RunningSum(Scan):
    """The sum up to and including each row, treating null as 0."""

    def within(self, row_window: WindowSpec) -> Column:
        return zero_if_null(
            F.sum(self.value).over(row_window.rowsBetween(Window.unboundedPreceding, 0))
        )

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def across(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return F.sum(summary_col).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def merge(self, local: Column, carry: Column) -> Column:
        return local + zero_if_null(carry)


class RunningMax(Scan):
    """The maximum up to and including each row; null until the first non-null value."""

    def within(self, row_window: WindowSpec) -> Column:
        return F.max(self.value).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, sort_key: Column) -> Column:
        return F.max(self.value)

    def across(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return F.max(summary_col).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def merge(self, local: Column, carry: Column) -> Column:
        return greatest(local, carry)


class GroupSum(Scan):
    """The sum over the row's whole group."""

    def within(self, row_window: WindowSpec) -> Column:
        return F.sum(self.value).over(
            row_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def across(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return F.sum(summary_col).over(
            slice_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )

    def merge(self, local: Column, carry: Column) -> Column:
        return coalesce(carry, local)


class ForwardFill(Scan):
    """The last non-null value up to and including each row. Used to implement as-of joins."""

    def within(self, row_window: WindowSpec) -> Column:
        return last(self.value, ignorenulls=True).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.value, when(isnotnull(self.value), sort_key))

    def across(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return last(summary_col, ignorenulls=True).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )


class Lag(Scan):
    """The value in the previous row. The input must never be null; wrap a nullable value in a struct."""

    def within(self, row_window: WindowSpec) -> Column:
        return lag(self.value).over(row_window)

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.value, sort_key)

    def across(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return lag(summary_col).over(slice_window)


class Lead(Scan):
    """The value in the next row. The input must never be null; wrap a nullable value in a struct."""

    def within(self, row_window: WindowSpec) -> Column:
        return lead(self.value).over(row_window)

    def summary(self, sort_key: Column) -> Column:
        return min_by(self.value, sort_key)

    def across(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return lead(summary_col).over(slice_window)


@dataclass(frozen=True)
class OrderedGroups:
    """A window partitioned by ``keys`` and sorted ascending by ``order``, with split points for its large groups."""

    keys: Sequence[str]
    order: Sequence[str]
    cut_groups: HotKeys
    cuts: DataFrame | None = None
    cut_count: int = 0

    @classmethod
    def whole(cls, keys: Sequence[str], order_by: Sequence[str]) -> "OrderedGroups":
        """Create an instance without split points, for groups that are known to be small."""
        return cls(keys, order_by, HotKeys(keys))

    @classmethod
    def sampled_from(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Choose split points from a bounded sample of ``df``. With no ``keys``, the table is one group.

        Split points affect only partitioning, so ``df`` may be any cheap table whose key and sort
        columns have the same types and roughly the same distribution as the rows to be scanned.
        """
        hash_sql = key_hash_sql(df, keys)
        sample = sample_for_skew_detection(
            df.select(
                expr(hash_sql).alias("hash"), struct(*keys, *order_by).alias("position")
            )
        )
        split_points_sql = f"filter(array_sort(collect_list(position)), (position, i) -> (i + 1) % {SAMPLES_PER_SPLIT} = 0)"
        splits_df = (
            sample.groupBy("hash")
            .agg(expr(split_points_sql).alias("cuts"))
            .select("hash", explode("cuts").alias("cut"))
            .agg(
                sort_array(collect_set("cut")).alias("cuts"),
                collect_set("hash").alias("hashes"),
            )
        )
        # Collect the split points so every later read sees the same ones. Without the schema, timestamps would gain a time zone.
        collected = splits_df.toArrow()
        split_points = df.sparkSession.createDataFrame(
            collected.select(["cuts"]), splits_df.select("cuts").schema
        )
        hot_keys = HotKeys(keys, sorted(collected["hashes"][0].as_py()), hash_sql)
        return cls(keys, order_by, hot_keys, split_points, len(collected["cuts"][0]))

    def per_group(
        self,
        facts: DataFrame,
        transform: Callable[[DataFrame, "OrderedGroups"], DataFrame],
        dimension: DataFrame | None = None,
    ) -> DataFrame:
        """Apply a per-key transform that also runs scans, like ``skew.apply_per_key``.

        ``transform`` receives the rows and the ``OrderedGroups`` to scan them with. Unsplit groups are
        shuffled once for the entire transform and use plain windows.
        """
        unsplit = self.whole(self.keys, self.order)
        return self.cut_groups.apart(
            facts,
            lambda df: transform(df, unsplit),
            lambda df: transform(df, self),
            dimension,
        )

    def scan(
        self,
        df: DataFrame,
        scans: Mapping[str, Scan],
        summarize: DataFrame | None = None,
    ) -> DataFrame:
        """Add one column per scan. The ``order`` values must be unique within each group.

        Split groups are read a second time to compute the slice summaries, from ``df`` by default.
        Pass ``summarize`` to use a cheaper source that yields the same summaries.
        """
        if not self.cut_count:
            group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            return df.withColumns(
                {name: scan.within(group_window) for name, scan in scans.items()}
            )

        carry_scans = {f"_across_{name}": scan for name, scan in scans.items()}
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        sort_key = struct(*self.order)
        hot_df = (df if summarize is None else summarize).filter(self.cut_groups.is_hot)
        # A split group has one more slice than split points, which bounds the size of this broadcast.
        carry_df = (
            self._with_slice(hot_df)
            .groupBy(*self.keys, _SLICE)
            .agg(
                *(
                    scan.summary(sort_key).alias(name)
                    for name, scan in carry_scans.items()
                )
            )
            .withColumns(
                {
                    name: scan.across(name, slice_window)
                    for name, scan in carry_scans.items()
                }
            )
        )
        row_window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        local_df = self._with_slice(df).withColumns(
            {name: scan.within(row_window) for name, scan in scans.items()}
        )
        return (
            null_safe_join(local_df, broadcast(carry_df), [*self.keys, _SLICE], "left")
            .withColumns(
                {
                    name: scan.merge(col(name), col(f"_across_{name}"))
                    for name, scan in scans.items()
                }
            )
            .drop(_SLICE, *carry_scans)
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index, the number of split points at or before it.

        Uses a binary search with one projection per step.
        """
        search_df = df.withColumns(
            {
                "_cuts": self.cuts.scalar(),
                "_position": struct(*self.keys, *self.order),
                _SLICE: lit(0),
            }
        )
        for bit in reversed(range(self.cut_count.bit_length())):
            step = 1 << bit
            reached_split_sql = f"get(_cuts, {_SLICE} + {step - 1}) <= _position"
            search_df = search_df.withColumn(
                _SLICE, expr(f"{_SLICE} + IF({reached_split_sql}, {step}, 0)")
            )
        return search_df.drop("_cuts", "_position")


def cumulative_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Sequence[str],
    few_values: bool = False,
) -> DataFrame:
    """Return one row per group and distinct ``order_by`` value, with each measure's sum at that value.

    ``<measure>_so_far`` is the group's running total, and ``<measure>_total`` its overall total. Ties are
    aggregated before the shuffle, so skew towards one value is harmless. Set ``few_values`` to skip
    sampling when ``order_by`` is known to have low cardinality.
    """
    aggregated = df.groupBy(*keys, *order_by).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    scans = {f"{name}_so_far": RunningSum(name) for name in measures}
    scans |= {f"{name}_total": GroupSum(name) for name in measures}
    groups = (
        OrderedGroups.whole(keys, order_by)
        if few_values
        else OrderedGroups.sampled_from(df, keys, order_by)
    )
    return groups.scan(aggregated, scans, summarize=df)
