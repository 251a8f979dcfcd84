"""An append-only Parquet table that stores each event exactly once, despite late or duplicate delivery."""

import secrets
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lit, struct, when

from recoup.functions.times import truncate_to_day, truncate_to_week
from recoup.operators.joins import prefilter_by_batch_keys
from recoup.schemas import Schema, conform_to_schema, to_ddl
from recoup.sources import filesystem
from recoup.sources.files import SMALL_PAGE_OPTIONS
from recoup.sources.frames import create_empty_df

BATCH_ID = "batch_id"
ROWS_PER_TASK = 500_000

_WEEK_COLUMN = "week"
# A write commits all finished task output under its attempt ID, so it must not reuse the ID of a killed write.
_ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"


@dataclass(frozen=True)
class Span:
    """The extent of an event batch: sorted ``days``, a time and ID range predicate (``bounds``) and a row count."""

    days: Sequence[date]
    bounds: str
    rows: int

    @classmethod
    def of(cls, events: DataFrame, time_column: str, id_column: str) -> "Span":
        min_max_aggs = (
            agg_fn(column)
            for column in (time_column, id_column)
            for agg_fn in (F.min, F.max)
        )
        daily_stats = sorted(
            events.groupBy(truncate_to_day(time_column))
            .agg(count("*"), *min_max_aggs)
            .collect()
        )
        if not daily_stats:
            return cls([], "false", 0)
        days, row_counts, min_times, max_times, min_ids, max_ids = zip(
            *daily_stats, strict=True
        )
        bounds = _range_predicate(
            time_column,
            min_times[0],
            max_times[-1],
            id_column,
            min(min_ids),
            max(max_ids),
        )
        return cls(list(days), bounds, sum(row_counts))

    @classmethod
    def observe(
        cls, df: DataFrame, is_event: Column, time_column: str, id_column: str
    ) -> tuple[DataFrame, Callable[[], "Span"]]:
        """Collect the span of the events in ``df`` as observed metrics, avoiding an extra scan.

        Returns the DataFrame to run an action on, and a function that returns the span once that action completes.
        """
        event_time, event_id = (
            when(is_event, col(column)) for column in (time_column, id_column)
        )
        min_max_aggs = (
            agg_fn(value)
            for value in (event_time, event_id)
            for agg_fn in (F.min, F.max)
        )
        metrics = struct(
            collect_set(truncate_to_day(event_time)),
            count_if(is_event),
            count(event_time),
            *min_max_aggs,
        )
        observation = Observation()

        def get_span() -> "Span":
            days, row_count, non_null_time_count, min_time, max_time, min_id, max_id = (
                observation.get["span"]
            )
            if non_null_time_count < row_count:
                raise ValueError(f"an event without {time_column} can't be filed")
            bounds = (
                _range_predicate(
                    time_column, min_time, max_time, id_column, min_id, max_id
                )
                if row_count
                else "false"
            )
            return cls(sorted(days), bounds, row_count)

        return df.observe(observation, metrics.alias("span")), get_span


@dataclass(frozen=True)
class EventLog:
    """Events partitioned by the week of ``time_column``, each tagged with the ``batch_id`` that first delivered it.

    Rows with the same ID are duplicates and share a timestamp. A batch is therefore deduplicated against its
    own time range only, which catches every duplicate without a watermark and without keeping all IDs in
    streaming state. If ``time_column`` is the arrival time, that range is short however late the events are.
    Appends are idempotent: retrying a batch, even after a partial write, adds only the missing rows.

    Each file is sorted by ``sort_column`` (default: ``time_column``) so that filters on it skip most pages.
    """

    spark: SparkSession
    path: str
    schema: Schema
    id_column: str
    time_column: str
    sort_column: str | None = None

    def add(
        self,
        events: DataFrame,
        batch_id: int,
        drawn_from: DataFrame | None = None,
        span: Span | None = None,
    ) -> Span:
        """Append the events not yet in the log and return the span of all input events, including duplicates.

        If ``events`` is expensive to compute, pass its source rows as ``drawn_from`` to read times and IDs from them.
        Passing a precomputed ``span`` saves a scan.
        """
        events = conform_to_schema(events, self.schema)
        source = events if drawn_from is None else drawn_from
        span = span or Span.of(source, self.time_column, self.id_column)
        if span.days:
            existing_ids = prefilter_by_batch_keys(
                self.read_span(span).select(self.id_column), source, self.id_column
            )
            new_events = events.dropDuplicates([self.id_column]).join(
                existing_ids, self.id_column, "left_anti"
            )
            tagged_events = new_events.withColumns(
                {
                    BATCH_ID: lit(batch_id).cast("bigint"),
                    _WEEK_COLUMN: truncate_to_week(self.time_column),
                }
            )
            num_partitions = span.rows // ROWS_PER_TASK + 1
            sorted_events = tagged_events.coalesce(num_partitions).sortWithinPartitions(
                _WEEK_COLUMN, self.sort_column or self.time_column
            )
            writer = sorted_events.write.mode("append").option(
                _ATTEMPT_OPTION, secrets.randbits(31)
            )
            writer.options(**SMALL_PAGE_OPTIONS).partitionBy(_WEEK_COLUMN).parquet(
                self.path
            )
        return span

    def added_by(self, batch_id: int, span: Span) -> DataFrame:
        """Read the events first delivered by a batch, given the span that ``add`` returned for it."""
        return self.read_span(span).filter(col(BATCH_ID) == batch_id)

    def read_span(self, span: Span) -> DataFrame:
        return self.read_days(span.days).filter(span.bounds)

    def read(self) -> DataFrame:
        return self._read_weeks(self.weeks())

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the events on the given days, without listing files in other weekly partitions."""
        if not days:
            return self._read_weeks([])
        week_starts = {_week_start(day) for day in days}
        date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
        events = self._read_weeks(
            [week for week in self.weeks() if week in week_starts]
        )
        return events.filter(
            f"{self._from_day(min(days))} AND CAST({self.time_column} AS date) IN ({date_literals})"
        )

    def read_since(self, start_date: date) -> DataFrame:
        """Read the events on or after ``start_date``."""
        weeks = [week for week in self.weeks() if week >= _week_start(start_date)]
        return self._read_weeks(weeks).filter(self._from_day(start_date))

    def weeks(self) -> list[date]:
        """Return the start date (Monday) of each weekly partition, in ascending order."""
        partition_specs = (
            name.partition("=") for name in filesystem.list_dir(self.spark, self.path)
        )
        return [
            date.fromisoformat(value)
            for column, _, value in partition_specs
            if column == _WEEK_COLUMN
        ]

    def _from_day(self, day: date) -> str:
        return f"{self.time_column} >= TIMESTAMP_NTZ '{day}'"

    def _read_weeks(self, weeks: Collection[date]) -> DataFrame:
        table_schema = {**self.schema, BATCH_ID: "bigint"}
        if not weeks:
            return create_empty_df(self.spark, table_schema)
        partition_paths = [
            filesystem.join(self.path, f"{_WEEK_COLUMN}={week}") for week in weeks
        ]
        return self.spark.read.schema(to_ddl(table_schema)).parquet(*partition_paths)


def _range_predicate(
    time_column: str,
    min_time: datetime,
    max_time: datetime,
    id_column: str,
    min_id: int,
    max_id: int,
) -> str:
    time_predicate = f"{time_column} BETWEEN TIMESTAMP_NTZ '{min_time}' AND TIMESTAMP_NTZ '{max_time}'"
    return f"{time_predicate} AND {id_column} BETWEEN {min_id} AND {max_id}"


def _week_start(day: date) -> date:
    return day - timedelta(days=day.weekday())
