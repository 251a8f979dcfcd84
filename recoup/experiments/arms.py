"""Helpers for aggregating Control and Treatment into separate columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from recoup.functions.numeric import ColumnOrName, as_column, nan_as_null, zero_if_null
from recoup.policy import ARMS


def filter_test_arms(df: DataFrame) -> DataFrame:
    """Keep the rows whose arm exactly matches Control or Treatment."""
    return df.filter(col("arm").isin(*ARMS))


def aggregate_per_arm(
    name: str, agg_func: Callable[[Column], Column], value: ColumnOrName = "arm"
) -> list[Column]:
    """Return the conditional aggregates ``control_<name>`` and ``treatment_<name>``, one for each arm."""
    return [
        agg_func(when(col("arm") == arm, as_column(value))).alias(
            f"{arm.lower()}_{name}"
        )
        for arm in ARMS
    ]


def arm_difference(name: str) -> Column:
    """Return ``treatment_<name>`` minus ``control_<name>``."""
    return col(f"treatment_{name}") - col(f"control_{name}")


def is_responder() -> Column:
    return col("responded") == 1


def recovered_or_zero() -> Column:
    return zero_if_null(nan_as_null("amount_recovered"))


def count_responses(results: DataFrame, *keys: str) -> DataFrame:
    """Count each arm's rows and responders, grouped by ``keys``."""
    counts = [
        *aggregate_per_arm("rows", count),
        *aggregate_per_arm("responders", count_if, is_responder()),
    ]
    return filter_test_arms(results).groupBy(*keys).agg(*counts)
