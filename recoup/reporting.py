"""Helpers for sorting and logging a job's summary reports."""

import logging

from pyspark.sql import Column, DataFrame

MAX_LOGGED_ROWS = 100

log = logging.getLogger("recoup")


def sort_report(report: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort a small aggregated report in one partition. ``orderBy`` would compute it twice to sample range boundaries."""
    return report.repartition(1).sortWithinPartitions(*sort_cols)


def log_report(title: str, report: DataFrame) -> bool:
    """Log a report as a table and return whether all rows were logged. Truncation is noted in the heading."""
    rows = report.limit(MAX_LOGGED_ROWS + 1).toArrow().to_pandas()
    is_complete = len(rows) <= MAX_LOGGED_ROWS
    heading = (
        title
        if is_complete
        else f"{title} ({MAX_LOGGED_ROWS} of {report.count()} rows)"
    )
    log.info(
        "%s\n%s",
        heading,
        rows.head(MAX_LOGGED_ROWS).to_string(index=False) if len(rows) else "(none)",
    )
    return is_complete
