"""CSV and Parquet readers and writers that preserve values on a round trip."""

import posixpath
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    raise_error,
    transform,
    when,
)

from recoup.functions.numeric import replace_nan_with_null
from recoup.functions.parsing import (
    INTEGER_BITS,
    narrowed,
    null_if_missing,
    parse_bigint,
)
from recoup.schemas import (
    MissingColumnsError,
    Schema,
    conform_to_schema,
    to_ddl,
    require_columns,
)
from recoup.sources import filesystem
from recoup.sources.csv_table import CsvTable

# Small pages speed up selective key lookups on sorted tables, since readers can only skip whole pages.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}

# RFC 4180: a header row, quotes doubled inside quoted fields, and whitespace preserved.
_CSV_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_CSV_OPTIONS = {
    "header": True,
    **_CSV_QUOTE_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_parquet(frame: DataFrame, path: str, **options: str) -> None:
    frame.write.mode("overwrite").options(
        **filesystem.SUCCESS_MARKER_OPTIONS, **options
    ).parquet(path)


def store_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    write_parquet(frame, path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_csv(frame: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one CSV file per partition. Null and NaN become empty fields, empty strings ``""``."""
    replace_nan_with_null(frame).write.mode("overwrite").options(
        **_CSV_OPTIONS, **filesystem.SUCCESS_MARKER_OPTIONS
    ).csv(path)


def store_csv(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV table at ``path`` and read it back."""
    write_csv(frame, path)
    return read_csv(frame.sparkSession, path, dict(frame.dtypes))


def store_report(report: DataFrame, path: str) -> DataFrame:
    """Write an aggregated report (one row per group) to a single CSV file, preserving row order, and read it back.

    Any existing file is replaced atomically, so a dashboard that links to it never sees a partial write.
    """
    spark = report.sparkSession
    temp_dir = filesystem.TempDirectory(spark, posixpath.dirname(path) or ".")
    try:
        write_csv(report.coalesce(1), temp_dir.path)
        (part_file,) = (
            name
            for name in filesystem.list_dir(spark, temp_dir.path)
            if name.startswith("part-")
        )
        filesystem.replace_file(spark, filesystem.join(temp_dir.path, part_file), path)
    finally:
        temp_dir.discard()
    return read_csv(spark, path, dict(report.dtypes))


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read CSV files that have exactly the schema's columns. Fails on a header mismatch or a malformed value."""
    # Spark only distinguishes a quoted empty string from an empty field if nullValue is set to something else.
    reader = spark.read.schema(to_ddl(schema)).option("nullValue", "\0null")
    return reader.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).csv(path)


def read_columns_by_name(
    spark: SparkSession,
    path: str,
    schema: Schema,
    required: Iterable[str] | None = None,
) -> DataFrame:
    """Read the schema's columns from a Parquet or CSV table written by any tool.

    Columns are matched by name regardless of case and order, and extra columns are ignored. All schema columns
    must be present unless ``required`` specifies a subset. The files of a CSV table must share one header.
    """
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"input not found: {path}")
    table = (
        spark.read.parquet(path) if is_parquet(spark, path) else CsvTable(spark, path)
    )
    require_columns(table.columns, schema if required is None else required, path)
    present = {name.lower() for name in table.columns}
    read_schema = {
        name: data_type for name, data_type in schema.items() if name in present
    }
    if not read_schema:
        raise MissingColumnsError(f"{path} has none of the columns {', '.join(schema)}")
    return (
        _cast_to_schema(table.read_texts(list(read_schema)), read_schema)
        if isinstance(table, CsvTable)
        else conform_to_schema(table, read_schema)
    )


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the path or a direct child has a ``.parquet`` extension. Other tables are treated as CSV."""
    return path.rstrip("/").endswith(".parquet") or filesystem.glob_exists(
        spark, filesystem.join(path, "*.parquet")
    )


def _cast_to_schema(raw_df: DataFrame, schema: Schema) -> DataFrame:
    non_string_types = {
        name: data_type for name, data_type in schema.items() if data_type != "string"
    }
    integer_columns = [
        name for name, data_type in schema.items() if data_type in INTEGER_BITS
    ]
    cast_values = {
        name: col(name).try_cast(data_type)
        for name, data_type in non_string_types.items()
    }
    cast_values |= {
        name: narrowed(col("_integers")[index], schema[name])
        for index, name in enumerate(integer_columns)
    }
    typed_df = (
        raw_df.select(*schema)
        .withColumns({name: null_if_missing(col(name)) for name in non_string_types})
        .withColumn(
            "_integers",
            transform(array(*integer_columns).cast("array<string>"), parse_bigint),
        )
        .withColumns(
            {
                name: _fail_on_invalid_cast(value, name, schema[name])
                for name, value in cast_values.items()
            }
        )
    )
    return replace_nan_with_null(typed_df.drop("_integers"))


def _fail_on_invalid_cast(
    cast_value: Column, column_name: str, data_type: str
) -> Column:
    """Return ``cast_value``, failing the job if a non-null string in ``column_name`` was cast to null."""
    error_message = concat(
        lit(f"column {column_name} holds a value that is no {data_type}: "), column_name
    )
    return coalesce(
        cast_value, when(isnotnull(column_name), raise_error(error_message))
    )
