"""Create small DataFrames from Python values without starting Python workers."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from recoup.schemas import Schema, to_ddl


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    return (
        spark.range(1)
        .selectExpr(
            *(
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in schema.items()
            )
        )
        .limit(0)
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as fitted coefficients."""
    if not rows:
        return create_empty_df(spark, schema)
    columns = dict(zip(schema, zip(*rows, strict=True), strict=True))
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))
