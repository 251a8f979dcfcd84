"""Ingest delivered application files, which vary in column layout and may contain malformed lines.

Processing runs on a DataFrame of lines (``file_name``, ``line_no``, ``line_text``), so a file of any size is
distributed across many tasks. Each header is parsed into the positions of the required columns and joined to
its file's lines.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_sort,
    coalesce,
    col,
    concat_ws,
    count_if,
    expr,
    format_string,
    get,
    lit,
    lower,
    size,
    transform,
    trim,
    when,
)

from recoup.functions.csv_text import split_fields, unquote
from recoup.functions.labels import typed_literal
from recoup.functions.parsing import (
    INTEGER_BITS,
    narrowed,
    null_if_missing,
    parse_bigint,
    parse_double,
)
from recoup.operators.joins import lookup_join, materialize_unless_small
from recoup.operators.latest import latest_per_key
from recoup.schemas import APPLICATIONS, LOAN_ID
from recoup.sources import filesystem
from recoup.sources.files import store_parquet
from recoup.sources.lines import LINE_KEY_COLUMNS
from recoup.sources.workspace import materialize

# Parse statuses of a data line, in order of precedence.
PARSE_STATUSES = BLANK, REFUSED, BAD_SHAPE, BAD_NUMBER, NO_KEY, ACCEPTED = (
    "blank",
    "refused",
    "bad_shape",
    "bad_number",
    "no_key",
    "accepted",
)

_INTEGER_COLUMNS = [
    name for name, data_type in APPLICATIONS.items() if data_type in INTEGER_BITS
]
_DOUBLE_COLUMNS = [
    name for name, data_type in APPLICATIONS.items() if data_type == "double"
]
_STRING_COLUMNS = [
    name for name, data_type in APPLICATIONS.items() if data_type == "string"
]
_REQUIRED_COLUMNS = [*_INTEGER_COLUMNS, *_DOUBLE_COLUMNS, *_STRING_COLUMNS]


@dataclass(frozen=True)
class IngestionResult:
    """The persisted output tables of an ingestion. Every data line is in exactly one of them."""

    accepted: DataFrame
    quarantine: DataFrame


def parse_file_layouts(lines: DataFrame) -> DataFrame:
    """Return one row per file with its header ``width``, required column ``positions`` and ``missing_columns``."""
    required = typed_literal(_REQUIRED_COLUMNS, "array<string>")
    header = F.max(when(col("line_no") == 1, col("line_text")))
    column_names = transform(
        split_fields(coalesce("header", lit(""))), lambda field: lower(unquote(field))
    )
    return (
        lines.select("file_name", "line_no", "line_text")
        .groupBy("file_name")
        .agg(header.alias("header"))
        .select("file_name", column_names.alias("names"))
        .select(
            "file_name",
            size("names").alias("width"),
            transform(
                required, lambda name: (array_position("names", name) - 1).cast("int")
            ).alias("positions"),
            array_join(array_sort(array_except(required, "names")), ",").alias(
                "missing_columns"
            ),
        )
    )


def parse_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse each data line into typed loan columns, a parse status (``verdict``) and, if rejected, a ``reason``."""
    # Convert fields as arrays: per-column expressions generate code that exceeds the JVM's compilation limit.
    required_fields = transform("positions", lambda position: get("fields", position))
    converted = (
        lookup_join(
            _ensure_min_parallelism(lines).filter("line_no > 1"), layouts, ["file_name"]
        )
        .withColumn("fields", split_fields(col("line_text")))
        .withColumns(
            {
                "found": size("fields"),
                "texts": transform(
                    transform(required_fields, unquote), null_if_missing
                ),
            }
        )
        .withColumn(
            "integers",
            transform(F.slice("texts", 1, len(_INTEGER_COLUMNS)), parse_bigint),
        )
        .withColumn(
            "doubles",
            transform(
                F.slice("texts", len(_INTEGER_COLUMNS) + 1, len(_DOUBLE_COLUMNS)),
                parse_double,
            ),
        )
    )
    raw_values = {
        name: expr(f"texts[{index}]") for index, name in enumerate(_REQUIRED_COLUMNS)
    }
    numeric_values = {
        name: narrowed(expr(f"integers[{index}]"), APPLICATIONS[name])
        for index, name in enumerate(_INTEGER_COLUMNS)
    }
    numeric_values |= {
        name: expr(f"doubles[{index}]") for index, name in enumerate(_DOUBLE_COLUMNS)
    }
    invalid_columns = (
        when(raw_values[name].isNotNull() & value.isNull(), name)
        for name, value in numeric_values.items()
    )
    rejection_rules = {
        BLANK: (trim("line_text") == "", lit("the line is blank")),
        REFUSED: (
            col("missing_columns") != "",
            format_string("the file lacks %s", "missing_columns"),
        ),
        BAD_SHAPE: (
            col("found") != col("width"),
            format_string("%d fields, not %d", "found", "width"),
        ),
        BAD_NUMBER: (
            col("unfit") != "",
            format_string("no fitting number in %s", "unfit"),
        ),
        NO_KEY: (raw_values[LOAN_ID].isNull(), lit(f"{LOAN_ID} is missing")),
    }
    return converted.withColumn("unfit", concat_ws(",", *invalid_columns)).select(
        *LINE_KEY_COLUMNS,
        "line_text",
        coalesce(
            *(
                when(condition, status)
                for status, (condition, _) in rejection_rules.items()
            ),
            lit(ACCEPTED),
        ).alias("verdict"),
        coalesce(
            *(when(condition, reason) for condition, reason in rejection_rules.values())
        ).alias("reason"),
        *((raw_values | numeric_values)[name].alias(name) for name in APPLICATIONS),
    )


def ingest_lines(lines: DataFrame, output_dir: str) -> IngestionResult:
    """Write accepted lines to a typed table and quarantine all other data lines with their rejection reason."""
    is_accepted = col("verdict") == ACCEPTED
    parsed = parse_lines(lines, materialize_unless_small(parse_file_layouts(lines)))
    parsed = materialize(
        parsed.withColumn("line_text", when(~is_accepted, col("line_text")))
    )
    accepted = parsed.filter(is_accepted).select(*LINE_KEY_COLUMNS, *APPLICATIONS)
    rejected = parsed.filter(~is_accepted).select(
        *LINE_KEY_COLUMNS, "verdict", "reason", "line_text"
    )
    return IngestionResult(
        accepted=store_parquet(
            accepted, filesystem.join(output_dir, "accepted.parquet")
        ),
        quarantine=store_parquet(
            rejected, filesystem.join(output_dir, "quarantine.parquet")
        ),
    )


def get_latest_applications(accepted: DataFrame) -> DataFrame:
    """Deduplicate applications by loan, keeping each loan's last line in its latest file."""
    return latest_per_key(accepted, [LOAN_ID], LINE_KEY_COLUMNS).select(*APPLICATIONS)


def audit_files(lines: DataFrame) -> DataFrame:
    """Return each file's missing required columns and its data line counts by parse status."""
    layouts = materialize_unless_small(parse_file_layouts(lines))
    status_counts = {
        f"{status}_lines": count_if(col("verdict") == status)
        for status in PARSE_STATUSES
    }
    counts_by_file = (
        parse_lines(lines, layouts)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("data_lines"),
            *(count.alias(name) for name, count in status_counts.items()),
        )
    )
    return (
        layouts.select("file_name", "missing_columns")
        .join(counts_by_file, "file_name", "left")
        .fillna(0)
    )


def _ensure_min_parallelism(lines: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores, since parsing costs far more than reading."""
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    return (
        lines.repartition(parallelism, *LINE_KEY_COLUMNS)
        if lines.rdd.getNumPartitions() < parallelism
        else lines
    )
