"""Read and write WARC 1.1 files (ISO 28500), replacing duplicate payloads with revisit records."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from recoup.llm.archives import Record, parse_archives, split_http_block
from recoup.llm.batches import sliced_udf
from recoup.llm.documents import temp_column_name
from recoup.operators.joins import lookup_join
from recoup.sources import filesystem
from recoup.sources.workspace import materialize

MIN_REVISIT_BYTES = 1_000

# Maps each record column to its WARC header field.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
# The standard profile URI for a revisit record with an identical payload.
SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_RECORD_END = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_HEADER_FIELD = re.compile(r"^([^:\s]+):[ \t]*(.*(?:\n[ \t].*)*)", re.MULTILINE)
_BASE32_SHA1 = re.compile(r"sha1:([A-Z2-7]{32})")
_GZIP_FORMAT = 31


def deduplicate_payloads(
    records: DataFrame,
    precedence: Column | None = None,
    min_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Replace responses that have a duplicate payload of at least ``min_bytes`` with revisits of a single original.

    The original is the response with the lowest ``precedence``, by default the earliest; nulls sort last and ties are
    broken by ``record_id``. Rows with the same id are treated as the same record. Only digests are compared, so
    duplicate payloads are never shuffled together.
    """
    precedence = col("date") if precedence is None else precedence
    eligible = records.filter(
        (col("record_type") == "response") & (F.length("payload") >= min_bytes)
    )
    sort_key = struct(
        precedence.isNull().alias("is_last"),
        precedence.alias("rank"),
        "record_id",
        "url",
        "date",
    )
    index = materialize(
        eligible.select("payload_digest", sort_key.alias("own"))
    ).filter("own.record_id IS NOT NULL")
    groups = index.groupBy("payload_digest").agg(
        F.min("own").alias("original"), count("*").alias("copies")
    )
    duplicates = lookup_join(
        index, materialize(groups.filter("copies > 1")), ["payload_digest"]
    )
    original_col = temp_column_name()
    revisits = (
        duplicates.filter("own.record_id <> original.record_id")
        .groupBy(col("own.record_id").alias("record_id"))
        .agg(F.min("original").alias(original_col))
    )
    original = col(original_col)
    revisit_values = {
        "record_type": lit("revisit"),
        "payload": lit(b""),
        "profile": lit(SAME_PAYLOAD_PROFILE),
        "refers_to": original.record_id,
        "refers_to_url": original.url,
        "refers_to_date": original.date,
    }
    columns = {
        name: when(original.isNotNull(), value).otherwise(
            col(name) if name in records.columns else None
        )
        for name, value in revisit_values.items()
    }
    return (
        records.join(materialize(revisits), "record_id", "left")
        .withColumns(columns)
        .drop(original_col)
    )


def write_warc(
    records: DataFrame,
    folder: str,
    records_per_file: int = 20_000,
    compression: int = 1,
) -> None:
    """Write records to ``*.warc.gz`` files in a new folder, using one gzip member per record as indexers expect.

    Records must have ``http_head`` and ``payload``, and may have any of the columns in ``HEADERS``. Null fields are
    omitted, a null head or payload is written as empty, and line breaks in a field are percent-encoded.
    """

    def compress_records(rows: pa.StructArray) -> pa.Array:
        return pa.array(
            [
                _gzip_without_last_byte(_serialize(row), compression)
                for row in rows.to_pylist()
            ],
            pa.binary(),
        )

    fields = [
        col(name).cast("string").alias(name)
        for name in HEADERS
        if name in records.columns
    ]
    gzip_member = sliced_udf(compress_records, "binary")(
        struct(*fields, "http_head", "payload")
    )
    # Spark's text writer passes bytes through unchanged, and commits only the files of tasks that succeed.
    writer = records.select(gzip_member.cast("string").alias("value")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(folder, compression="none", lineSep="\0")
    for name in filesystem.list_dir(records.sparkSession, folder):
        if name.endswith(".txt"):
            path = filesystem.join(folder, name)
            filesystem.rename(
                records.sparkSession, path, path.removesuffix(".txt") + ".warc.gz"
            )


def read_warc(archives: DataFrame) -> DataFrame:
    """Parse plain or gzipped WARC files, given as ``path`` and ``content``, into records with the ``HEADERS`` columns.

    SHA-1 payload digests are returned as unprefixed hex. A record with an incorrect length or block digest, or a
    run of unparseable bytes, produces one row with ``problem`` set, and parsing resumes at the next record.
    """
    return parse_archives(archives, _iter_records, dict.fromkeys(HEADERS, pa.string()))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add ``original``: the full row that a revisit refers to, or null for other records and unmatched revisits."""
    referenced_ids = records.select(col("refers_to").alias("record_id")).distinct()
    originals = records.join(referenced_ids, "record_id", "left_semi").dropDuplicates(
        ["record_id"]
    )
    originals = originals.select(
        col("record_id").alias("refers_to"), struct("*").alias("original")
    )
    return lookup_join(
        records.drop("original"), materialize(originals), ["refers_to"], "left"
    )


def _serialize(record: Record) -> bytes:
    block = (record.pop("http_head") or b"") + (record.pop("payload") or b"")
    if record.get("payload_digest") and ":" not in record["payload_digest"]:
        record["payload_digest"] = _format_sha1_digest(
            bytes.fromhex(record["payload_digest"])
        )
    fields = {
        HEADERS[name]: value.replace("\r", "%0D").replace("\n", "%0A")
        for name, value in record.items()
        if value
    }
    fields |= {
        "WARC-Block-Digest": _format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "".join([f"{name}: {value}\r\n" for name, value in fields.items()])
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + _RECORD_END


def _format_sha1_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def _gzip_without_last_byte(content: bytes, level: int) -> bytes:
    """Gzip ``content`` and drop the final zero byte, which the text writer adds back as its line separator.

    A gzip member ends with the most significant byte of its uncompressed size. At 16 MiB and above that byte
    is nonzero, so an empty member is appended.
    """
    member = zlib.compress(content, level, _GZIP_FORMAT)
    return (member + zlib.compress(b"", level, _GZIP_FORMAT) if member[-1] else member)[
        :-1
    ]


def _iter_records(stream: BinaryIO) -> Iterator[Record]:
    is_resyncing = False
    while line := stream.readline():
        if not line.strip():
            continue
        offset = stream.tell() - len(line)
        if _VERSION_LINE.fullmatch(line):
            record = _read_record(stream)
            is_resyncing = "problem" in record
            yield record | {"offset": offset}
        elif not is_resyncing:
            is_resyncing = True
            yield {"offset": offset, "problem": "no record starts here"}


def _read_record(stream: BinaryIO) -> Record:
    header = b"\n".join(iter(lambda: stream.readline().rstrip(), b"")).decode(
        errors="replace"
    )
    fields = {
        name.lower(): value.replace("\n", "")
        for name, value in _HEADER_FIELD.findall(header)
    }
    start = stream.tell()
    length = fields.get("content-length", "")
    block = (
        stream.read(int(length)) if length.isdecimal() and len(length) < 10 else None
    )
    if block is None or stream.read(len(_RECORD_END)) != _RECORD_END:
        stream.seek(start)
        return {"problem": "wrong declared length"}
    declared_digest = fields.get("warc-block-digest", "")
    if _BASE32_SHA1.fullmatch(
        declared_digest
    ) and declared_digest != _format_sha1_digest(hashlib.sha1(block).digest()):
        return {"problem": "wrong block digest"}
    record = {column: fields.get(name.lower()) for column, name in HEADERS.items()}
    if digest_match := _BASE32_SHA1.fullmatch(record["payload_digest"] or ""):
        record["payload_digest"] = base64.b32decode(digest_match[1]).hex()
    return record | split_http_block(
        block, (record["content_type"] or "").startswith("application/http")
    )
