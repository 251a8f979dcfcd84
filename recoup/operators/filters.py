"""Filtering on columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, when


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns, such as a profile's, without predicate pushdown.

    Select only the required columns first. Spark pushes a plain filter down by inlining each column's
    expression wherever the condition references it, generating more code than the JVM will compile.
    Emitting matching rows from a generator ensures the expressions are evaluated only once.
    """
    return df.select(inline(when(condition, array(struct("*")))))
