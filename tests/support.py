"""Helpers for building small test inputs and comparing results with their SQL definitions."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from recoup.definitions import load_definition
from recoup.schemas import Schema, to_ddl
from recoup.sources.tables import TABLE_SCHEMAS, get_table_path

Record = Mapping[str, object]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(14,2)": pa.decimal128(14, 2),
}


def create_arrow_table(schema: Schema, records: Sequence[Record]) -> pa.Table:
    """Create an Arrow table from records, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(records),
        pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in schema.items()}
        ),
    )


def create_df_from_records(
    spark: SparkSession, schema: Schema, records: Sequence[Record]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, records), to_ddl(schema))


def create_df_from_tuples(
    spark: SparkSession, schema: Schema, values: Sequence[Sequence[object]]
) -> DataFrame:
    """Create a DataFrame from tuples whose values follow the schema's column order."""
    return create_df_from_records(
        spark, schema, [dict(zip(schema, row, strict=True)) for row in values]
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that is incremented each time a row is read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def write_tables(data_dir: Path, **tables: Sequence[Record]) -> str:
    """Write the given tables as Parquet and return the data directory. All other tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)


def application(loan: int, **changes: object) -> dict[str, object]:
    """Build an application record from defaults and overrides; ``score`` sets all three bureau scores."""
    score = changes.pop("score", 0.75)
    defaults = {
        "sk_id_curr": loan,
        "target": 0,
        "amt_credit": 100_000.0,
        "amt_annuity": 20_000.0,
        "amt_income_total": 100_000.0,
        "days_birth": -14_600,
        "days_employed": -3_650,
        "code_gender": "F",
        "name_contract_type": "Cash loans",
        "amt_goods_price": 90_000.0,
        "cnt_fam_members": 2.0,
        "region_rating_client": 2,
        "ext_source_1": score,
        "ext_source_2": score,
        "ext_source_3": score,
    }
    return defaults | changes


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_duckdb_query(data_dir: str, query: str, **relations: pa.Table) -> pa.Table:
    """Run a DuckDB query over the tables in a data directory and any additional relations."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
        for name, relation in relations.items():
            connection.register(name, relation)
        return connection.sql(query).to_arrow_table()


def compute_expected_results(data_dir: str, assignments: pa.Table) -> pa.Table:
    """Compute the expected results table from the response log and each loan's arm in ``assignments``."""
    query = f"""
        WITH offers AS ({load_definition("borrower_offers")}), outcomes AS (
            SELECT sk_id_curr, arm, EXISTS(FROM responses AS r WHERE r.sk_id_curr = a.sk_id_curr)::INT AS responded
            FROM assigned AS a
        )
        FROM ({load_definition("valued_outcomes")})"""
    return run_duckdb_query(data_dir, query, assigned=assignments)


def rows(result: DataFrame | pa.Table, ordered: bool = False) -> list[tuple]:
    """Collect the rows as tuples, sorting them unless ``ordered`` is set."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    row_tuples = list(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )
    # Sort by floating-point columns last, so rounding errors can't misalign the rows being compared.
    sort_columns = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.field(index).type),
    )
    return (
        row_tuples
        if ordered
        else sorted(
            row_tuples,
            key=lambda row: [(row[i] is not None, row[i]) for i in sort_columns],
        )
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert equal column names, types and rows, tolerating floating-point error from summation order."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    actual_columns, expected_columns = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert actual_columns == expected_columns, f"{actual_columns} != {expected_columns}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        rows(actual, ordered), rows(expected, ordered), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under a directory, to verify that a job left it unchanged."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
