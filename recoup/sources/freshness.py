"""Late-arrival and duplicate metrics per feed, which show how long a week's figures remain provisional."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from recoup.functions.times import interval, truncate_to_week, full_periods_between

# The ID, event time and arrival time columns of each feed.
FEED_COLUMNS = {
    "application_updates": ("update_id", "changed_at", "received_at"),
    "contact_attempts": ("attempt_id", "attempted_at", "logged_at"),
    "responses": ("response_id", "responded_at", "logged_at"),
    "repayments": ("payment_id", "paid_at", "booked_at"),
}
LATENESS_THRESHOLDS = {
    "late_by_hour": timedelta(hours=1),
    "late_by_day": timedelta(days=1),
    "late_by_week": timedelta(weeks=1),
}


def compute_feed_lateness(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count events, duplicates and late arrivals by threshold per feed and event week, along with the maximum delay."""
    all_events = reduce(
        DataFrame.union,
        (df.select(lit(name), *FEED_COLUMNS[name]) for name, df in feeds.items()),
    ).toDF("feed", "id", "happened_at", "arrived_at")
    event_time = col("happened_at")
    arrival_time = col("arrived_at")
    delay_hours = full_periods_between(
        event_time, greatest(event_time, arrival_time), timedelta(hours=1)
    )
    return (
        all_events.groupBy(*all_events.columns)
        .count()
        .groupBy("feed", truncate_to_week(event_time).alias("week_start"))
        .agg(
            count("*").alias("events"),
            F.sum(col("count") - 1).alias("repeats"),
            *(
                count_if(arrival_time > event_time + interval(threshold)).alias(name)
                for name, threshold in LATENESS_THRESHOLDS.items()
            ),
            F.max(delay_hours).alias("longest_delay_hours"),
        )
    )
