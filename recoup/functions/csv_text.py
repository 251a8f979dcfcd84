"""CSV tokenization. A quote starts a quoted section only at the start of a field; elsewhere it is a literal."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Matches the contents of a quoted field, where quotes are escaped by doubling.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'


def split_records(text: Column) -> Column:
    """Split text into records on unquoted line breaks. The regex only runs on text containing a line break."""
    field_pattern = f'(?:"{_QUOTED_TEXT_PATTERN}"?)?[^,\\r\\n]*+'
    records = regexp_extract_all(
        concat(lit("\n"), text), lit(f"[\\r\\n]({field_pattern}(?:,{field_pattern})*+)")
    )
    return when(text.contains("\r") | text.contains("\n"), records).otherwise(
        array(text)
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. The regex only runs on records containing a quote."""
    field_pattern = f',((?:"{_QUOTED_TEXT_PATTERN}"?)?[^,]*+)'
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), record), lit(field_pattern)
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled ones. Text after the closing quote is kept."""
    quoted_text, suffix = (
        regexp_extract(field, f'(?s)\\A"({_QUOTED_TEXT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    ).otherwise(field)


def has_unclosed_quote(field: Column) -> Column:
    return field.rlike(f'\\A"{_QUOTED_TEXT_PATTERN}\\z')
