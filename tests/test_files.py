"""Tests that CSV I/O preserves every value and that ingestion accepts or quarantines every line."""

import csv
import gzip
import math
from itertools import cycle, product
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from recoup.experiments import queries as experiments
from recoup.functions.numeric import replace_nan_with_null
from recoup.schemas import APPLICATIONS, BI_MASTER_COLUMNS, RESULTS, MissingColumnsError
from recoup.sources import deliveries, files
from recoup.sources.csv_table import MalformedCsvError
from recoup.sources.lines import read_lines
from recoup.sources.tables import read_table
from tests.support import (
    application,
    assert_tables_equal,
    create_df_from_tuples,
    create_df_from_records,
    run_duckdb_query,
    rows,
    settings,
)

# Synthetic values, each of which breaks a misconfigured CSV dialect.
EDGE_CASE_NOTES = [
    " wide ",
    'say "no", twice',
    "back\\slash\\",
    '\\"',
    "one\ntwo\r\nthree",
    "#tag",
    "NA",
    "देय",
    "x" * 30_000,
]
NOTES_SCHEMA = {"id": "int", "note": "string", "reply": "string"}


def build_csv_line(columns, loan_id=1, **overrides):
    values = application(loan_id) | overrides
    return ",".join(str(values[name]) for name in columns)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    numbers = [0.1 + 0.2, 1e-300, 1.2345678901234567e19, math.inf, -math.inf, None]
    records = [
        {"id": n, "note": note, "x": numbers[n % 6], "flag": n < 5}
        for n, note in enumerate([*EDGE_CASE_NOTES, None])
    ]
    schema = {"note": "string", "id": "bigint", "x": "double", "flag": "boolean"}
    df = create_df_from_records(spark, schema, [*records, {}])
    path = str(tmp_path / "notes.csv")
    assert_tables_equal(files.store_csv(df, path), df)
    assert_tables_equal(files.read_columns_by_name(spark, path, schema), df)


def test_nan_is_written_as_empty_field_and_empty_string_is_quoted(spark, tmp_path):
    df = create_df_from_records(
        spark,
        {"id": "int", "x": "double", "text": "string"},
        [{"id": 1, "x": math.nan, "text": ""}],
    )
    assert rows(files.store_report(df, str(tmp_path / "out"))) == [(1, None, "")]
    assert (tmp_path / "out").read_text() == 'id,x,text\n1,,""\n'


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product('",\\\r\n\t #\0\ufeff\u2028a', repeat=length)
    ]
    schema = {"first": "string", "id": "int", "last": "string"}
    df = create_df_from_tuples(
        spark, schema, [(text, row_id, text) for row_id, text in enumerate(texts)]
    )
    assert_tables_equal(files.store_csv(df, str(tmp_path / "out")), df)


def read_at_both_block_sizes(spark, path):
    """Read the CSV as one block and as many, assert the results match, and return the rows or error message."""
    results = []
    for block_bytes, batch_rows in (("128m", "10000"), ("300", "7")):
        partition_conf = {
            "spark.sql.files.maxPartitionBytes": block_bytes,
            "spark.sql.files.maxPartitionNum": "4",
        }
        session = spark.newSession()
        for name, value in (
            partition_conf
            | {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
        ).items():
            session.conf.set(name, value)
        try:
            results.append(
                rows(files.read_columns_by_name(session, str(path), NOTES_SCHEMA))
            )
        except MalformedCsvError as error:
            results.append(str(error))
    assert results[0] == results[1]
    return results[0]


@pytest.mark.parametrize("line_ends", [["\n"], ["\r\n"], ["\r"], ["\r", "\n", "\r\n"]])
def test_csv_parsing_is_independent_of_block_size(spark, tmp_path, line_ends):
    # Synthetic fields: stray quotes, quoted line breaks, and one field that spans several blocks.
    fields = [
        "plain",
        "",
        '"a, ""b"""',
        '5" nail',
        '"one\n""two""\n\n3,three"',
        '"\r\n\r"',
        '"x"y""z',
    ]
    fields.append('"' + "7,long,note\n" * 60 + '"')
    records = [
        f"{row_id},{note},{reply}"
        for row_id, (note, reply) in enumerate(product(fields, fields))
    ]
    lines = ["", "id,note,reply", *records[:9], "   ", "", *records[9:]]
    path = tmp_path / "my notes.csv"
    path.write_bytes(
        "".join(map(str.__add__, lines, cycle(line_ends))).encode("utf-8-sig")
    )
    with path.open(newline="", encoding="utf-8-sig") as csv_file:
        _, *expected = (row for row in csv.reader(csv_file) if len(row) == 3)
    assert len(expected) == len(records)
    assert read_at_both_block_sizes(spark, path) == [
        (int(n), note or None, reply or None) for n, note, reply in expected
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (
            "id,note,reply\n" + '1,"a\nb",c\n' * 50 + "2,short\n",
            "b.csv, line 102: 2 fields, not 3",
        ),
        (
            'id,note,reply\n1,a,b\n2,a,"open\n' + "3,a,b\n" * 90,
            "b.csv, line 3: a quote is never closed",
        ),
        ("id,reply,note\n1,a,b\n", "b.csv, line 1: the header differs"),
    ],
    ids=["short", "unclosed", "header"],
)
def test_malformed_record_error_includes_file_and_line(
    spark, tmp_path, text, complaint
):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"id,note,reply\n0,a,b\n"))
    (tmp_path / "b.csv").write_text(text)
    assert complaint in read_at_both_block_sizes(spark, tmp_path)


def test_external_csv_is_read_by_column_name(spark, tmp_path):
    path = tmp_path / "results.csv"
    path.write_text(
        'remark,responded,SK_ID_CURR,urgency_flag,dti\n"a, b",1.0,7,True,inf\n,NA,8,False,NaN\n'
    )
    actual_df = files.read_columns_by_name(
        spark, str(path), RESULTS, required=["responded"]
    )
    assert actual_df.columns == ["sk_id_curr", "dti", "urgency_flag", "responded"]
    assert rows(actual_df) == [(7, math.inf, True, 1), (8, None, False, None)]


def test_invalid_input_raises_descriptive_errors(spark, tmp_path):
    path = tmp_path / "loans.csv"
    with pytest.raises(FileNotFoundError, match="loans.csv"):
        files.read_columns_by_name(spark, str(path), APPLICATIONS)
    path.write_text("sk_id_curr,target\n1,1.5\n")
    with pytest.raises(MissingColumnsError, match="amt_credit"):
        files.read_columns_by_name(spark, str(path), APPLICATIONS)
    with pytest.raises(
        PySparkException, match="target holds a value that is no int: 1.5"
    ):
        files.read_columns_by_name(
            spark, str(path), APPLICATIONS, required=()
        ).collect()


def test_bi_export_keeps_all_records_and_skips_missing_columns(
    spark, awkward_dir, tmp_path
):
    history_df = replace_nan_with_null(
        read_table(spark, awkward_dir, "ab_history")
    ).replace("", None)
    experiments.bi_master_export(spark, awkward_dir, str(tmp_path))
    exported_df = experiments.bi_master_export(spark, awkward_dir, str(tmp_path))
    assert len(exported_df.columns) == 20
    assert_tables_equal(
        exported_df,
        history_df.select(
            *(name for name in BI_MASTER_COLUMNS if name in history_df.columns)
        ),
    )


def test_line_numbers_are_preserved_across_blocks(spark, small_dir, tmp_path):
    lines = run_duckdb_query(
        small_dir,
        "SELECT * REPLACE (line_no::BIGINT AS line_no) FROM intake_lines ORDER BY ALL",
    )
    for file_name, _, text in rows(lines, ordered=True):
        with Path(tmp_path, file_name).open("a", encoding="utf-8") as input_file:
            print(text, file=input_file)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert_tables_equal(read_lines(spark, str(tmp_path)), lines)


def test_every_line_is_accepted_or_quarantined_with_reason(spark, tmp_path):
    columns = list(APPLICATIONS)
    reversed_columns = ["remark", *reversed(APPLICATIONS)]
    # Synthetic input with deliberately corrupted lines.
    lines_by_file = {
        "1.csv": [
            ",".join(columns),
            build_csv_line(columns),
            " ",
            "1,2",
            build_csv_line(columns, target="two"),
            build_csv_line(columns, "NULL"),
        ],
        "2.csv": [
            ",".join(reversed_columns).upper(),
            build_csv_line(
                reversed_columns, remark='"a,""b"""', target="1.0", code_gender='" F,"'
            ),
        ],
        "3.csv": [",".join(columns[:-1]), build_csv_line(columns[:-1])],
    }
    (tmp_path / "in").mkdir()
    for file_name, lines in lines_by_file.items():
        (tmp_path / "in" / file_name).write_text("\r\n".join(lines))
    result = deliveries.ingest_lines(
        read_lines(spark, str(tmp_path / "in")), str(tmp_path / "out")
    )
    assert rows(result.quarantine.select("file_name", "line_no", "reason")) == [
        ("1.csv", 3, "the line is blank"),
        ("1.csv", 4, "2 fields, not 15"),
        ("1.csv", 5, "no fitting number in target"),
        ("1.csv", 6, "sk_id_curr is missing"),
        ("3.csv", 2, "the file lacks ext_source_3"),
    ]
    assert rows(result.accepted.select("file_name", "line_no")) == [
        ("1.csv", 2),
        ("2.csv", 2),
    ]
    expected_df = create_df_from_records(
        spark, APPLICATIONS, [application(1, target=1, code_gender=" F,")]
    )
    assert_tables_equal(
        deliveries.get_latest_applications(result.accepted), expected_df
    )


def test_same_named_files_in_different_directories_use_own_headers(spark, tmp_path):
    input_dir = tmp_path / "my inbox"
    columns_by_subdir = {
        "day=1": list(APPLICATIONS),
        "day=2 a+b": list(reversed(APPLICATIONS)),
    }
    for subdir, names in columns_by_subdir.items():
        (input_dir / subdir).mkdir(parents=True)
        (input_dir / subdir / "loans.csv").write_text(
            "\n".join(
                [
                    ",".join(names),
                    build_csv_line(names, 1),
                    "1,2",
                    build_csv_line(names, 2),
                ]
            )
        )
    result = deliveries.ingest_lines(
        read_lines(spark, str(input_dir)), str(tmp_path / "out")
    )
    names = [f"{subdir}/loans.csv" for subdir in columns_by_subdir]
    assert rows(result.accepted.select("file_name", "line_no")) == list(
        product(names, (2, 4))
    )
    assert rows(result.quarantine.select("file_name", "line_no")) == list(
        product(names, (3,))
    )
    assert rows(
        read_lines(spark, str(input_dir / names[0])).select("file_name").distinct()
    ) == [("loans.csv",)]
