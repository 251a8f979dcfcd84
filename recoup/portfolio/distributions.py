"""Borrower counts by category. Each row counts as one borrower unless a ``weight`` column is given."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from recoup.reporting import sort_report


def count_borrowers_by(
    borrowers: DataFrame, group_col: str, weight: str | None = None
) -> DataFrame:
    """Count borrowers per value of ``group_col``, sorted by descending ``count``."""
    return sort_report(
        borrowers.groupBy(group_col).agg(_borrower_count(weight)),
        desc("count"),
        group_col,
    )


def count_borrowers_by_offer(offers: DataFrame, weight: str | None = None) -> DataFrame:
    """Count borrowers per DPD bucket and offer type, regardless of discount."""
    return sort_report(
        offers.groupBy("dpd_bucket", "offer_type").agg(_borrower_count(weight)),
        "dpd_bucket",
        "offer_type",
    )


def _borrower_count(weight: str | None) -> Column:
    return (F.sum(weight) if weight else count("*")).alias("count")
