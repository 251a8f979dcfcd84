"""Exact medians and quantiles of whole columns, computed without sorting.

Spark's built-in ``median`` collects every distinct value in one task. Here each pass builds a histogram
by partial aggregation and keeps only the bin containing a target rank; the next pass subdivides
that bin. Only histograms leave the executors, and their size does not depend on the row count.
A million rows take two passes, and a trillion take three or four.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, percentile_approx

from recoup.functions.labels import typed_literal
from recoup.functions.numeric import double_sql, nan_as_null

# The first pass uses log-scale bins, each wider than the last by this fraction, to cover any magnitude.
BIN_GROWTH = 0.01
BINS_PER_PASS = 16_384


class _Bin(NamedTuple):
    low: float
    high: float
    rows: int


class _RankSearch(NamedTuple):
    """State of a search for the ``rank``-th smallest value of ``column`` within ``bin``."""

    column: str
    bin: _Bin
    rank: int

    @property
    def answer(self) -> float | None:
        if self.rank == 1 or self.bin.low == self.bin.high:
            return self.bin.low
        return self.bin.high if self.rank == self.bin.rows else None


def values_at_ranks(
    df: DataFrame,
    columns: Sequence[str],
    ranks_fn: Callable[[int], Sequence[int]],
    bins_per_pass: int = BINS_PER_PASS,
) -> dict[str, list[float]]:
    """Return each column's values at the 1-based ascending ranks ``ranks_fn(n)``, where ``n`` is its value count.

    Null and NaN are ignored, and a column with no other values gets an empty list.
    """
    log_bin_sql = f"rint(ln(abs(value)) * {1 / BIN_GROWTH}D)"
    histograms = _compute_histograms(
        _unpivot_values(df, columns), "position", "value < 0", log_bin_sql
    )
    searches = [
        _locate_rank(columns[position], bins, rank)
        for position, bins in histograms.items()
        for rank in ranks_fn(sum(bin_.rows for bin_ in bins))
    ]
    while unresolved_bins := sorted(
        {(search.column, search.bin) for search in searches if search.answer is None}
    ):
        sub_bins = _subdivide_bins(df, unresolved_bins, bins_per_pass)
        searches = [
            (
                _locate_rank(
                    search.column, sub_bins[search.column, search.bin], search.rank
                )
                if search.answer is None
                else search
            )
            for search in searches
        ]
    return {
        name: [search.answer for search in searches if search.column == name]
        for name in columns
    }


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's exact median, averaging the middle pair for even counts, or ``None`` if it has no values."""
    middle_values = values_at_ranks(
        df, columns, lambda count: ((count + 1) // 2, count // 2 + 1)
    )
    return {
        name: pair[0] / 2 + pair[1] / 2 if pair else None
        for name, pair in middle_values.items()
    }


def approximate_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = 4_000
) -> dict[str, float | None]:
    """Estimate medians in one pass using quantile sketches, with a relative rank error of at most ``1 / accuracy``."""
    median_exprs = [
        percentile_approx(nan_as_null(name), 0.5, accuracy).alias(name)
        for name in columns
    ]
    return df.agg(*median_exprs).first().asDict()


def _unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values_sql = ", ".join(f"CAST(`{name}` AS double)" for name in columns)
    unpivoted = df.selectExpr(f"posexplode(array({values_sql})) AS (position, value)")
    return unpivoted.filter("value IS NOT NULL AND NOT isnan(value)")


def _compute_histograms(
    values: DataFrame, group_col: str, *bin_exprs: str
) -> dict[int, list[_Bin]]:
    """Return each group's bins in ascending order. The SQL in ``bin_exprs`` must define contiguous value ranges."""
    agg_exprs = ("min(value) AS low", "max(value) AS high", "count(*) AS rows")
    bins = values.groupBy(group_col, *map(expr, bin_exprs)).agg(*map(expr, agg_exprs))
    histograms = defaultdict(list)
    for row in bins.select(group_col, *_Bin._fields).toArrow().to_pylist():
        histograms[row.pop(group_col)].append(_Bin(**row))
    return {key: sorted(group_bins) for key, group_bins in histograms.items()}


def _locate_rank(column: str, bins: Sequence[_Bin], rank: int) -> _RankSearch:
    rows_before = [0, *accumulate(bin_.rows for bin_ in bins)]
    index = bisect_left(rows_before, rank) - 1
    return _RankSearch(column, bins[index], rank - rows_before[index])


def _subdivide_bins(
    df: DataFrame, unresolved_bins: Sequence[tuple[str, _Bin]], num_sub_bins: int
) -> dict[tuple[str, _Bin], list[_Bin]]:
    """Split each of the sorted ``unresolved_bins`` into equal-width bins, or one per value if it has few enough rows."""
    ranges_by_column = defaultdict(list)
    for index, (column, (low, high, rows)) in enumerate(unresolved_bins):
        ranges_by_column[column].append(
            {"parent": index, "start": low, "stop": high, "size": rows}
        )
    prefilter_sql = " OR ".join(
        f"`{column}` BETWEEN {double_sql(bins[0]['start'])} AND {double_sql(bins[-1]['stop'])}"
        for column, bins in ranges_by_column.items()
    )
    ranges = typed_literal(
        [*ranges_by_column.values()],
        "array<array<struct<parent: int, start: double, stop: double, size: long>>>",
    )
    values_in_range = (
        _unpivot_values(df.filter(prefilter_sql), list(ranges_by_column))
        .select("value", inline(ranges[col("position")]))
        .filter("value BETWEEN start AND stop")
    )
    sub_bin_sql = f"IF(size <= {num_sub_bins}, value, rint((value - start) / (stop - start) * {num_sub_bins}))"
    return {
        unresolved_bins[index]: bins
        for index, bins in _compute_histograms(
            values_in_range, "parent", sub_bin_sql
        ).items()
    }
