"""Tests that ARC files convert to standard WARC files that round-trip losslessly. All captures are synthetic."""

import base64
import gzip
import uuid
import zlib
from hashlib import sha1

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from recoup.llm.__main__ import main
from recoup.llm.arc import convert_to_warc, read_arc
from recoup.llm.archives import read_archive_files
from recoup.llm.warc import (
    read_warc,
    resolve_revisits,
    deduplicate_payloads,
    write_warc,
)
from tests.support import assert_tables_equal, rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# Contains every byte value, plus lines that look like record headers.
EDGE_CASE_PAYLOAD = (
    bytes(range(256))
    + b"\n\nhttp://x/ 1.1.1.1 19990101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n"
)


def build_arc_record(
    version, url, block, date="19961104142103", kind="text/html", length=None
):
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 127.10.100.2 {date} {kind}{v2_fields} {length or len(block)}\n".encode()
        + block
        + b"\n"
    )


def build_arc_file_header(version):
    block = f"{version} 0 Test\nURL IP-address ...\n".encode()
    return build_arc_record(version, "filedesc://old.arc", block, kind="text/plain")


def create_archives_df(spark, *contents):
    files = [(f"{n}.arc", content) for n, content in enumerate(contents)]
    df = spark.createDataFrame(files, "path string, content binary")
    return df.coalesce(2).withColumns(
        dict.fromkeys(["offset", "payload", "problem"], lit("extra"))
    )


def iter_gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(content)
        assert decompressor.eof
        content = decompressor.unused_data


@pytest.mark.parametrize(("version", "wrap"), [(1, bytes), (2, gzip.compress)])
def test_arc_v1_and_v2_convert_to_equivalent_warc_records(spark, version, wrap):
    records = [
        build_arc_file_header(version),
        build_arc_record(
            version,
            "http://a.example/my page",
            HTTP_HEADER + EDGE_CASE_PAYLOAD,
            kind="text/html; charset=latin1",
        ),
        build_arc_record(
            version,
            "dns:a.example",
            b"a.example. A 10.0.0.1",
            date="199611041421",
            kind="text/dns",
        ),
        build_arc_record(
            version, "http://a.example/", HTTP_HEADER, date="19960231000000"
        ),
    ]
    parsed_df = read_arc(create_archives_df(spark, b"".join(map(wrap, records))))
    assert set(rows(parsed_df.select("status", "problem"))) == {
        ("200" if version == 2 else None, None)
    }
    info, page, dns_lookup, empty = convert_to_warc(parsed_df).collect()
    assert (info.record_type, info.url, info.payload_digest) == ("warcinfo", None, None)
    assert tuple(page) == (
        "response",
        f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'0.arc#{len(records[0])}')}>",
        "1996-11-04T14:21:03Z",
        "http://a.example/my%20page",
        "127.10.100.2",
        "application/http; msgtype=response",
        sha1(EDGE_CASE_PAYLOAD).hexdigest(),
        HTTP_HEADER,
        EDGE_CASE_PAYLOAD,
    )
    assert (dns_lookup.record_type, dns_lookup.date, dns_lookup.content_type) == (
        "resource",
        "1996-11-04T14:21:00Z",
        "text/dns",
    )
    assert (empty.record_type, empty.date, empty.payload) == (
        "response",
        "1970-01-01T00:00:00Z",
        b"",
    )


def test_reports_corrupt_arc_records_without_losing_valid_ones(spark):
    valid_records = {
        version: build_arc_record(version, "http://good/", HTTP_HEADER + b"fine")
        for version in (1, 2)
    }
    corrupt_records = [
        b"no header\nnor this\n",
        *(
            build_arc_record(1, "http://bad/", b"abcdef", length=n)
            for n in (3, 20, 9_999)
        ),
    ]
    content = (
        build_arc_file_header(1)
        + b"".join(record + valid_records[1] for record in corrupt_records)
        + build_arc_file_header(2)
        + valid_records[2]
    )
    actual = read_arc(
        create_archives_df(
            spark, content, gzip.compress(valid_records[1])[:-12], b"", None
        )
    ).collect()
    assert [(row.problem or row.url).split(":")[0] for row in actual] == [
        *("filedesc", "unreadable header line", "http"),
        *("wrong declared length", "http") * 3,
        *("filedesc", "http", "damaged compression"),
    ]


def test_warc_files_conform_to_spec_and_round_trip(spark, tmp_path):
    payloads = [EDGE_CASE_PAYLOAD, b"", b"x" * (17 << 20)]
    content = build_arc_file_header(1) + b"".join(
        build_arc_record(1, "http://é.example/", HTTP_HEADER + payload)
        for payload in payloads
    )
    records_df = convert_to_warc(
        read_arc(create_archives_df(spark, gzip.compress(content)))
    )
    write_warc(records_df, str(tmp_path / "out"), records_per_file=2)
    assert_tables_equal(
        read_warc(read_archive_files(spark, str(tmp_path / "out"))).select(
            records_df.columns
        ),
        records_df,
    )

    first_file, _ = sorted(
        path for path in (tmp_path / "out").glob("*.warc.gz") if path.stat().st_size
    )
    _, page = iter_gzip_members(first_file.read_bytes())
    header, block = page.split(b"\r\n\r\n", 1)
    assert (
        header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and block == HTTP_HEADER + EDGE_CASE_PAYLOAD + b"\r\n\r\n"
    )
    assert (
        b"WARC-Payload-Digest: sha1:"
        + base64.b32encode(sha1(EDGE_CASE_PAYLOAD).digest())
        in header
    )
    assert header.endswith(b"Content-Length: %d" % len(HTTP_HEADER + EDGE_CASE_PAYLOAD))

    bad_digest_record = page.replace(b"Server", b"server")
    bad_length_record = b"WARC/1.0\r\ncontent-length: 1\r\n\r\nabc\r\n\r\n"
    actual = read_warc(
        create_archives_df(
            spark, b"junk\n" + bad_digest_record + bad_length_record + page
        )
    ).collect()
    problems = [row.problem for row in actual]
    assert problems == [
        "no record starts here",
        "wrong block digest",
        "wrong declared length",
        None,
    ]


def test_large_duplicate_payloads_become_revisits_of_earliest_capture(
    spark, tmp_path, no_broadcasts
):
    captures = [
        ("late", 2001, 1_000),
        ("early", 1999, 1_000),
        ("small", 2001, 999),
        ("small", 1999, 999),
    ]
    captures += [("twin", 2000, 2_000)] * 2
    content = b"".join(
        build_arc_record(1, url, HTTP_HEADER + b"x" * size, f"{year}0101000000")
        for url, year, size in captures
    )
    write_warc(
        deduplicate_payloads(
            convert_to_warc(read_arc(create_archives_df(spark, content)))
        ),
        str(tmp_path / "out"),
    )
    result_df = resolve_revisits(
        read_warc(read_archive_files(spark, str(tmp_path / "out")))
    )
    result_df = result_df.select(
        "url",
        "record_type",
        F.length("payload"),
        "refers_to_url",
        F.length("original.payload"),
    )
    assert rows(result_df) == [
        ("early", "response", 1_000, None, None),
        ("late", "revisit", 0, "early", 1_000),
        *[("small", "response", 999, None, None)] * 2,
        ("twin", "response", 2_000, None, None),
        ("twin", "revisit", 0, "twin", 2_000),
    ]


def test_write_warc_handles_null_fields_and_escapes_line_breaks(spark, tmp_path):
    values = [(None, None, None), ("a\r\nWARC-Type: forged", None, b"body")]
    write_warc(
        spark.createDataFrame(values, "url string, http_head binary, payload binary"),
        str(tmp_path / "out"),
    )
    result_df = read_warc(read_archive_files(spark, str(tmp_path / "out")))
    result_df = result_df.select("url", "record_type", "payload", "problem")
    assert rows(result_df) == [
        (None, None, b"", None),
        ("a%0D%0AWARC-Type: forged", None, b"body", None),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(
        deduplicate_payloads(convert_to_warc(read_arc(create_archives_df(spark)))),
        str(tmp_path / "out"),
    )
    assert rows(read_warc(read_archive_files(spark, str(tmp_path / "out")))) == []


def test_cli_converts_directory_and_reports_parse_errors(spark, tmp_path):
    (tmp_path / "in" / "1996").mkdir(parents=True)
    (tmp_path / "in" / "1996" / "old.arc.gz").write_bytes(
        gzip.compress(b"junk\n" + build_arc_record(1, "http://a/", HTTP_HEADER))
    )
    main(["convert_archives", str(tmp_path / "in"), str(tmp_path / "out")])
    assert rows(
        read_warc(read_archive_files(spark, str(tmp_path / "out" / "warc"))).select(
            "url"
        )
    ) == [("http://a/",)]
    problems_df = spark.read.parquet(str(tmp_path / "out" / "problems.parquet"))
    assert rows(problems_df.drop("archive")) == [(0, "unreadable header line")]
