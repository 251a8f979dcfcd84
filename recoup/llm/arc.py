"""Conversion of legacy ARC web archives (Burner and Kahle, 1996) to WARC records."""

import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    regexp_replace,
    replace,
    rpad,
    sha1,
    translate,
    when,
)

from recoup.llm.archives import Record, parse_archives, split_http_block

FILEDESC_PREFIX = "filedesc:"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Header line patterns by ARC version. Old crawlers left spaces in URLs and content types.
_HEADER_PREFIX_PATTERN = (
    rb"(?P<url>.*?) (?P<ip_address>[^ ]*) (?P<date>\d{12,18}) (?P<content_type>.*)"
)
_HEADER_SUFFIX_PATTERN = rb" (?P<length>\d{1,9})\r?\n"
_HEADER_PATTERNS = {
    b"1": re.compile(_HEADER_PREFIX_PATTERN + _HEADER_SUFFIX_PATTERN),
    b"2": re.compile(
        _HEADER_PREFIX_PATTERN
        + rb" (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+"
        + _HEADER_SUFFIX_PATTERN
    ),
}
_FIELDS = dict.fromkeys(
    ("url", "ip_address", "date", "content_type", "status", "checksum", "location"),
    pa.string(),
)


def read_arc(archives: DataFrame) -> DataFrame:
    """Parse plain or gzipped ARC v1 and v2 files, given as ``path`` and ``content`` columns, into records.

    Header fields are returned as strings. A malformed header or an incorrect declared length produces
    one row with ``problem`` set, and parsing resumes at the next valid header.
    """
    return parse_archives(archives, _parse_records, _FIELDS)


def convert_to_warc(arc_records: DataFrame) -> DataFrame:
    """Convert ARC records to WARC records with the schema that ``write_warc`` expects.

    A filedesc record maps to ``warcinfo``, an HTTP response to ``response`` and anything else to ``resource``. The
    record ID is a name-based UUID of the file and offset, so it is stable across retries. Invalid dates default
    to the Unix epoch. Rows with a ``problem`` are dropped.
    """
    is_filedesc = col("url").startswith(FILEDESC_PREFIX)
    is_http = length("http_head") > 0
    iso_timestamp = regexp_replace(
        rpad("date", 14, "0"), r"(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    return arc_records.filter("problem IS NULL").select(
        when(is_filedesc, "warcinfo")
        .when(is_http, "response")
        .otherwise("resource")
        .alias("record_type"),
        _uuid5(concat_ws("#", "archive", "offset")).alias("record_id"),
        when(iso_timestamp.try_cast("timestamp").isNotNull(), iso_timestamp)
        .otherwise(UNKNOWN_DATE)
        .alias("date"),
        when(~is_filedesc, replace("url", lit(" "), lit("%20"))).alias("url"),
        when(~col("ip_address").isin("", "-", "0", "0.0.0.0"), col("ip_address")).alias(
            "ip_address"
        ),
        when(is_http, "application/http; msgtype=response")
        .otherwise(col("content_type"))
        .alias("content_type"),
        when(~is_filedesc, sha1("payload")).alias("payload_digest"),
        "http_head",
        "payload",
    )


def _uuid5(name: Column) -> Column:
    """Build a version 5 UUID in the URL namespace (RFC 4122), formatted as a WARC record ID."""
    hex_substr = sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name.cast("binary"))).substr
    variant = translate(hex_substr(17, 1), "0123456789abcdef", "89ab" * 4)
    parts = (
        hex_substr(1, 8),
        hex_substr(9, 4),
        hex_substr(14, 3),
        variant,
        hex_substr(18, 3),
        hex_substr(21, 12),
    )
    return format_string("<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts)


def _parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield ARC records. Each filedesc record sets the version for later records, so files may be concatenated."""
    header_pattern = _HEADER_PATTERNS[b"1"]
    position = 0
    is_resyncing = False
    while line := stream.readline():
        offset, position = position, position + len(line)
        if not line.strip():
            continue
        is_filedesc = line.startswith(FILEDESC_PREFIX.encode())
        # The v1 pattern also captures the length of a v2 filedesc record.
        header = (_HEADER_PATTERNS[b"1"] if is_filedesc else header_pattern).fullmatch(
            line
        )
        block = stream.read(int(header["length"])) if header else b""
        if (
            header
            and len(block) == int(header["length"])
            and (is_filedesc or stream.read(1) in (b"\n", b""))
        ):
            if is_filedesc:
                header_pattern = _HEADER_PATTERNS.get(block[:1], header_pattern)
                header = header_pattern.fullmatch(line) or header
            fields = {
                name: value.decode(errors="replace")
                for name, value in header.groupdict().items()
            }
            yield fields | split_http_block(block, not is_filedesc) | {"offset": offset}
            position, is_resyncing = stream.tell(), False
            continue
        if not is_resyncing:
            yield {
                "offset": offset,
                "problem": (
                    "wrong declared length" if header else "unreadable header line"
                ),
            }
        stream.seek(position)
        is_resyncing = True
