"""Arithmetic and aggregates that follow the library's conventions: treat NaN as missing and round half to even."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    nanvl,
    rint,
    try_divide,
    var_samp,
    when,
)

from recoup.schemas import MONEY_TYPE

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def double_sql(value: float) -> str:
    """Format a float as a SQL expression without losing precision. Supports infinities."""
    return f"double('{value}')"


def round_half_even(value: ColumnOrName, places: int) -> Column:
    """Round half to even at ``places`` decimal places, using double-precision arithmetic.

    This matches NumPy bit for bit. Spark's ``round`` and ``bround`` use the decimal
    representation instead, and a different last digit can move a borrower across a threshold.
    """
    scale = 10.0**places
    return rint(as_column(value) * scale) / scale


def clamp(value: ColumnOrName, low: float = 0.0, high: float = 1.0) -> Column:
    """Clamp a value to ``[low, high]``. Unlike plain ``least`` and ``greatest``, this preserves nulls."""
    return when(isnotnull(value), least(greatest(value, lit(low)), lit(high)))


def nan_as_null(value: ColumnOrName) -> Column:
    return nanvl(value, lit(None))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, since Spark orders NaN above all numbers."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: expr(f"nanvl(`{name}`, NULL)") for name in float_cols})


def finite_or_null(value: ColumnOrName) -> Column:
    return when(F.abs(value) < math.inf, as_column(value))


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator * 100``, or null if ``denominator`` is 0."""
    return try_divide(numerator, denominator) * 100


def sum_or_zero(value: ColumnOrName) -> Column:
    return zero_if_null(F.sum(value))


def money_sum(value: ColumnOrName) -> Column:
    """Return the exact sum of decimal amounts, or 0 if there are none."""
    return sum_or_zero(value).cast(MONEY_TYPE)


def sample_variance(value: ColumnOrName) -> Column:
    """Return ``var_samp``, forced to 0 for constant input, where merging partial aggregates can leave rounding error."""
    return var_samp(value) * (F.min(value) != F.max(value)).cast("double")
