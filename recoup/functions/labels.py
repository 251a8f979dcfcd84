"""Lookup and normalization of text labels for channels, contact windows and rule tables."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, from_json, greatest, lit, trim, upper, when

from recoup.functions.numeric import ColumnOrName, as_column
from recoup.policy import CHANNELS, WINDOW_HOURS

OTHER_CHANNEL = "OTHER"


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested dicts and lists to a typed column, which Spark constant-folds during planning."""
    return from_json(lit(json.dumps(value)), data_type)


def normalize_label(label: ColumnOrName) -> Column:
    """Trim a label and convert it to upper case."""
    return upper(trim(label))


def normalize_channel(channel: ColumnOrName) -> Column:
    """Normalize a channel to CALL, SMS or EMAIL. Any other value, including null, maps to OTHER."""
    normalized = normalize_label(channel)
    return when(normalized.isin(*CHANNELS), normalized).otherwise(OTHER_CHANNEL)


def contact_window(timestamp: ColumnOrName) -> Column:
    """Return the contact window containing a timestamp, or null if it is outside all three."""
    window_by_hour = [
        next((name for name, hours in WINDOW_HOURS.items() if hour in hours), None)
        for hour in range(24)
    ]
    return typed_literal(window_by_hour, "array<string>")[F.hour(timestamp)]


def argmax_label(scores: Mapping[str, ColumnOrName]) -> Column:
    """Return the label with the highest score, or null if all scores are null. Ties go to the first label."""
    max_score = greatest(*scores.values())
    return coalesce(
        *(when(as_column(score) == max_score, label) for label, score in scores.items())
    )
