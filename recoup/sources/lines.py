"""Read text files as a DataFrame of numbered lines, so that large files can be split across tasks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
)

from recoup.operators.joins import lookup_join, materialize_unless_small
from recoup.sources import filesystem
from recoup.sources.workspace import materialize

LINE_KEY_COLUMNS = ("file_name", "line_no")
BLOCK_KEY_COLUMNS = ("file_path", "file_block_start")


def read_lines_with_blocks(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read each line's ``value`` and ``BLOCK_KEY_COLUMNS``. Each block is read sequentially by a single task."""
    lines_df = spark.read.text(path, lineSep=line_sep, recursiveFileLookup=True)
    return lines_df.select(
        *(f"_metadata.{name}" for name in BLOCK_KEY_COLUMNS), "value"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory as ``file_name``, 1-based ``line_no`` and ``line_text``. Accepts any line ending.

    ``file_name`` is relative to the directory, so files with the same name in different subdirectories don't collide.
    """
    lines_df = materialize(
        read_lines_with_blocks(spark, path).withColumn(
            "read_order", monotonically_increasing_id()
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    # Spark reports paths as URIs, where "+" is a literal, so escape it before URL decoding.
    decoded_path = url_decode(
        replace(
            regexp_replace("file_path", "^[^/]*(//[^/]*)?/", ""), lit("+"), lit("%2B")
        )
    )
    relative_path = regexp_replace(
        decoded_path, f"^([^/]*/){{0,{filesystem.depth(spark, path)}}}", ""
    )
    block_offsets_df = (
        lines_df.groupBy(*BLOCK_KEY_COLUMNS)
        .agg(count("*").alias("lines"), F.max("read_order").alias("last_read"))
        .select(
            *BLOCK_KEY_COLUMNS,
            relative_path.alias("file_name"),
            (cumulative_lines - col("last_read")).alias("shift"),
        )
    )
    joined_df = lookup_join(
        lines_df, materialize_unless_small(block_offsets_df), BLOCK_KEY_COLUMNS
    )
    return joined_df.selectExpr(
        "file_name", "read_order + shift AS line_no", "value AS line_text"
    )
