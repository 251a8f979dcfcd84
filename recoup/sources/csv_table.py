"""Read columns by name from a CSV table written by any tool. The result is independent of how files are split."""

import csv
import io
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    element_at,
    format_string,
    get,
    inline,
    lit,
    lower,
    nullif,
    posexplode,
    rtrim,
    size,
    struct,
    transform,
    trim,
    when,
)

from recoup.functions.csv_text import (
    has_unclosed_quote,
    split_fields,
    split_records,
    unquote,
)
from recoup.functions.labels import typed_literal
from recoup.sources import filesystem
from recoup.sources.csv_records import merge_record_fragments, read_record_fragments
from recoup.sources.workspace import materialize

MAX_HEADER_BYTES = 1 << 20


class MalformedCsvError(ValueError):
    """Raised when a CSV record can't be parsed into a row."""


class CsvTable:
    """CSV files that share a header. Accepts any line ending and skips blank lines and repeated headers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        head = filesystem.read_first_bytes(spark, path, MAX_HEADER_BYTES).decode(
            "utf-8-sig", errors="replace"
        )
        records = csv.reader(io.StringIO(head, newline=""))
        self.columns = next(
            (
                [name.lower() for name in names]
                for names in records
                if ",".join(names).strip()
            ),
            [],
        )
        # The line separator only affects how the work is distributed, not the parsed rows.
        self._line_end = "\r" if re.match(r"\s*+[^\r\n]*\r(?!\n)", head) else "\n"

    def read_texts(self, column_names: Sequence[str]) -> DataFrame:
        """Read the columns as strings, with empty fields as null. Records are parsed once and materialized.

        Raises ``MalformedCsvError`` with the file and line number on a wrong field count, an unclosed
        quote, or a header that differs between files.
        """
        is_complete = col("starts") & col("ends")
        fragments = read_record_fragments(
            self.spark, self.path, self._line_end
        ).withColumn("text", col("text").cast("string"))
        parsed_columns = {
            "records": when(is_complete, self._parsed(column_names)),
            "text": when(~is_complete, col("text")),
        }
        parsed = materialize(fragments.withColumns(parsed_columns))
        merged = merge_record_fragments(
            parsed.filter("text IS NOT NULL"), self._line_end
        )
        merged = materialize(
            merged.select(
                "file_path", "line_no", self._parsed(column_names).alias("records")
            )
        )
        records = (
            parsed.select(*merged.columns)
            .union(merged)
            .select("*", posexplode("records"))
        )
        self._require_well_formed(records)
        values = (
            nullif(col("col.values")[index], lit("")).alias(name)
            for index, name in enumerate(column_names)
        )
        return records.filter("NOT col.is_header").select(*values)

    def _parsed(self, column_names: Sequence[str]) -> Column:
        """Parse ``text`` into an array of records, which has one element unless it is blank or mixes line endings."""
        positions = typed_literal(
            [self.columns.index(name) for name in column_names], "array<int>"
        )
        header = typed_literal(self.columns, "array<string>")

        def parse_record(fields: Column) -> Column:
            could_be_header = lower(unquote(fields[0])) == self.columns[0]
            is_header = could_be_header & (
                transform(fields, lambda field: lower(unquote(field))) == header
            )
            field_count_error = format_string(
                f"%d fields, not {len(self.columns)}", size(fields)
            )
            error = when(
                has_unclosed_quote(element_at(fields, -1)), "a quote is never closed"
            )
            error = error.when(size(fields) != len(self.columns), field_count_error)
            values = transform(
                transform(positions, lambda position: get(fields, position)), unquote
            )
            return struct(
                is_header.alias("is_header"),
                error.alias("fault"),
                values.alias("values"),
            )

        records = F.filter(
            split_records(rtrim("text", lit("\r"))), lambda record: trim(record) != ""
        )
        return transform(transform(records, split_fields), parse_record)

    def _require_well_formed(self, records: DataFrame) -> None:
        def first_error(error: Column, condition: Column) -> Column:
            return F.min(
                when(condition, struct("line_no", "pos", error.alias("fault")))
            )

        error = col("col.fault")
        errors = array(
            first_error(
                when(~col("col.is_header"), "the header differs from the other files'"),
                lit(True),
            ),
            first_error(error, error.isNotNull()),
        )
        file_errors = (
            records.groupBy("file_path")
            .agg(errors.alias("faults"))
            .select("file_path", inline("faults"))
        )
        for row in (
            file_errors.filter("fault IS NOT NULL")
            .orderBy("file_path", "line_no", desc("fault"))
            .take(1)
        ):
            raise MalformedCsvError(f"{row.file_path}, line {row.line_no}: {row.fault}")
