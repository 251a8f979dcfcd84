"""Shared conventions and helpers for operators on document tables.

A document table has the columns ``doc_id`` and ``text``. Each row is a separate document, even if its id is null
or duplicated, and null text is treated as empty. Operators that add columns overwrite existing columns of the
same name and preserve all others.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from recoup.sources.workspace import materialize

NUM_FOLDS = 4
HELD_OUT_FOLD = 2


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set for model evaluation. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(HELD_OUT_FOLD)


def text_bytes(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(column, lit("")).cast("binary")


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD, treating null as empty."""
    return make_valid_utf8(coalesce(column, lit("")))


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


@dataclass(frozen=True)
class KeyedDocuments:
    """Documents with a bigint surrogate key for joining results back to their source rows.

    Keys are unique and increase with ``doc_id``. Null ids sort last, and ties are broken by a hash of the text.
    Unique, non-null integer ids are used directly as keys. Otherwise, keys are generated and the table is
    materialized once.
    """

    rows: DataFrame
    key: str

    @classmethod
    def of(cls, documents_df: DataFrame) -> "KeyedDocuments":
        key_col = temp_column_name()
        invalid_ids_df = (
            documents_df.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1")
        )
        if (
            isinstance(documents_df.select("doc_id").schema[0].dataType, IntegralType)
            and invalid_ids_df.isEmpty()
        ):
            return cls(
                documents_df.withColumn(key_col, col("doc_id").cast("bigint")), key_col
            )
        # This first id is only a salt that lets the sort spread heavily duplicated rows across tasks.
        salted_df = documents_df.withColumn(key_col, monotonically_increasing_id())
        sorted_df = salted_df.orderBy(
            asc_nulls_last("doc_id"), xxhash64("text"), key_col
        )
        return cls(
            materialize(sorted_df.withColumn(key_col, monotonically_increasing_id())),
            key_col,
        )

    @property
    def texts(self) -> DataFrame:
        """The ``key``, ``doc_id`` and ``text`` columns only."""
        return self.rows.select(col(self.key).alias("key"), "doc_id", "text")

    def joined(self, results_df: DataFrame, how: str) -> DataFrame:
        """Join the full document rows to ``results_df``, which must have at most one row per ``key``."""
        return self.rows.join(
            results_df.withColumnRenamed("key", self.key), self.key, how
        ).drop(self.key)
