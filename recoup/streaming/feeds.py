"""Streaming feed reader and the base class for jobs that consume feeds."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recoup.schemas import Schema, to_ddl
from recoup.sources import filesystem
from recoup.sources.tables import TABLE_SCHEMAS

MAX_FILES_PER_BATCH = 1_000


def read_feed_stream(
    spark: SparkSession,
    feed_dir: str,
    schema: Schema,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that land in ``feed_dir``. Jobs also accept any other stream with the same schema."""
    return (
        spark.readStream.schema(to_ddl(schema))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(feed_dir)
    )


class FeedJob(ABC):
    """Base class for streaming jobs. Tables and checkpoint share one directory, and restarting there resumes the job.

    ``feeds`` names the streaming input tables, and ``fixed_tables`` the static tables passed to the constructor.
    """

    feeds: ClassVar[tuple[str, ...]]
    fixed_tables: ClassVar[tuple[str, ...]] = ()

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir

    @abstractmethod
    def prepare(self, *feeds: DataFrame) -> DataFrame:
        """Apply stateless transformations and return a single stream with only the required rows and columns."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed micro-batch."""

    def open_feeds(
        self, landing_dir: str, files_per_batch: int = MAX_FILES_PER_BATCH
    ) -> list[DataFrame]:
        """Open a stream for each feed from the subdirectory of ``landing_dir`` named after its table."""
        feed_dirs = {name: filesystem.join(landing_dir, name) for name in self.feeds}
        return [
            read_feed_stream(self.spark, feed_dir, TABLE_SCHEMAS[name], files_per_batch)
            for name, feed_dir in feed_dirs.items()
        ]

    def start(self, *feeds: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"5 minutes"``), or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.prepare(*feeds).writeStream.foreachBatch(self.process)
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", self.path("checkpoint"))
            .start()
        )

    def catch_up(self, *feeds: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(*feeds).awaitTermination()
        return self.read()

    def path(self, name: str) -> str:
        return filesystem.join(self.folder, name)
