"""Shared ARC and WARC utilities for reading gzip members and splitting HTTP response blocks."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from recoup.llm.batches import SLICE_BYTES

Record = dict[str, object]

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\n\r?\n")
_BYTES_PER_RECORD = 512


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files recursively as ``path`` and ``content``. Each file is loaded by one task and must fit in memory."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )


def parse_archives(
    archives: DataFrame,
    parser: Callable[[BinaryIO], Iterator[Record]],
    fields: dict[str, pa.DataType],
) -> DataFrame:
    """Parse each archive's ``content`` into records with ``parser``, decompressing it if gzipped.

    In addition to ``fields``, each record has its ``archive``, its ``offset`` in the decompressed file, and its
    block split into ``http_head`` and ``payload``. Unreadable data produces a row with ``problem`` set. Null or
    empty content produces no records.
    """
    block_fields = {"http_head": pa.binary(), "payload": pa.binary()}
    schema = pa.schema(
        {
            "archive": pa.string(),
            "offset": pa.int64(),
            **fields,
            **block_fields,
            "problem": pa.string(),
        }
    )

    def iter_records(content: bytes) -> Iterator[Record]:
        stream = io.BytesIO(content)
        try:
            yield from parser(
                gzip.GzipFile(fileobj=stream)
                if content.startswith(_GZIP_MAGIC)
                else stream
            )
        except (EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"problem": f"damaged compression: {error}"}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                for record in iter_records(content.as_py() or b""):
                    buffer.append(record | {"archive": path})
                    buffered_bytes += _BYTES_PER_RECORD + len(
                        record.get("payload", b"")
                    )
                    if buffered_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return archives.select("path", "content").mapInArrow(
        parse_batches, from_arrow_schema(schema)
    )


def split_http_block(block: bytes, may_be_http: bool) -> Record:
    """Split an HTTP response into its head (including the blank line) and payload. Other blocks are all payload."""
    blank_line = (
        may_be_http and block.startswith(b"HTTP/") and _BLANK_LINE.search(block)
    )
    head_length = blank_line.end() if blank_line else 0
    return {"http_head": block[:head_length], "payload": block[head_length:]}
