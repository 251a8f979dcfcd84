"""Synthetic test documents: regular texts in artificial languages, plus edge-case rows."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from recoup.llm.queries import read_corpus_table
from tests.support import create_df_from_tuples, rows

DOCUMENTS_SCHEMA = {"doc_id": "bigint", "text": "string"}
SYLLABLES = {
    "north": "ka ki ko tak sku rin vor".split(),
    "south": "la lé mi ño so ba lu".split(),
    "east": "до ны при ка ве ст ой".split(),
}
# Names of the operators' internal and output columns, plus names that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "Score",
    "count",
    "spans",
    "row",
    "ids",
    "fingerprint",
    "node",
    "rank",
    "n_words",
    "a.b c",
    "col",
)


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "12 345 !!",
    "  Two  spaces\n\n and  wide  　 ones \x1c \x85 too ",
    "it's \0 <s> <|endoftext|>  <|endoftext|> ▁mark▁ 🙂 देय 漢字 İß",
    "x" * 30_000,
    " " * 100,
    generate_text(0, 30_000),
]
# All edge-case texts, followed by a duplicate text, a duplicate row, a duplicate ID and rows with null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, generate_text(1, 50)),
    (21, generate_text(1, 50)),
    *[(22, generate_text(2, 50))] * 2,
    (22, generate_text(3, 50)),
    (None, generate_text(1, 50)),
    (None, generate_text(4, 50)),
    (None, None),
]


def create_documents_df(
    spark: SparkSession, values: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df_from_tuples(spark, DOCUMENTS_SCHEMA, list(values)).coalesce(3)


def create_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    """Return ``EDGE_CASE_ROWS`` as a DataFrame with extra columns to test for column name collisions."""
    return create_documents_df(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    )


def load_document_rows(spark: SparkSession, data_dir: str) -> list[tuple[int, str]]:
    return rows(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def sort_nulls_first(values: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order with nulls first."""
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])
