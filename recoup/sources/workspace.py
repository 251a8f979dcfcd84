"""Temporary storage in the cluster's shared directory, where results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from recoup.sources import filesystem

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_RESOURCE_SAVING_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="recoup-"))
    return sc.getCheckpointDir()


def resolve_output_path(
    spark: SparkSession, out_dir: str | None, *path_parts: str
) -> str:
    """Build a path under ``out_dir``, defaulting to a unique subdirectory of the shared directory."""
    return filesystem.join(
        out_dir or filesystem.join(get_shared_dir(spark), f"output-{uuid.uuid4().hex}"),
        *path_parts,
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a temporary table that lasts for the application's lifetime, and read it back.

    This truncates the lineage, gives Spark accurate size statistics and enables column pruning downstream.
    """
    return _write_temp_table(frame)[1]


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the temporary table on exit so that long-running jobs don't leak storage."""
    temp_dir, materialized_df = _write_temp_table(frame)
    try:
        yield materialized_df
    finally:
        temp_dir.discard()


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce disk and memory usage for a sequence of large steps that are each written to a table.

    Spark deletes each step's shuffle files as soon as it finishes instead of waiting for garbage collection,
    and sends smaller Arrow batches to Python workers.
    """
    original_config = {key: spark.conf.get(key) for key in _RESOURCE_SAVING_CONFIG}
    try:
        for key, value in _RESOURCE_SAVING_CONFIG.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_config.items():
            spark.conf.set(key, value)


def _write_temp_table(frame: DataFrame) -> tuple[filesystem.TempDirectory, DataFrame]:
    spark = frame.sparkSession
    temp_dir = filesystem.TempDirectory(spark, get_shared_dir(spark))
    frame.write.mode("append").parquet(temp_dir.path)
    return temp_dir, spark.read.schema(frame.schema).parquet(temp_dir.path)
