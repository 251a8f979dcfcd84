"""Data quality metrics for the raw loan fields: missing values, ranges and rule violations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from recoup.functions.numeric import sum_or_zero, replace_nan_with_null
from recoup.schemas import BUREAU_SCORES, LOAN_FIELDS
from recoup.sources.frames import create_small_df

# Validation rule for each loan field, as a SQL predicate that valid values satisfy.
FIELD_RULES = {
    "target": "target IN (0, 1)",
    **{name: f"{name} > 0" for name in LOAN_FIELDS if name.startswith("amt_")},
    "days_birth": "days_birth < 0",
    "days_employed": "days_employed >= days_birth",
    "code_gender": "code_gender IN ('F', 'M', 'X')",
    "name_contract_type": "name_contract_type IN ('Cash loans', 'Revolving loans')",
    "cnt_fam_members": "cnt_fam_members >= 1",
    "region_rating_client": "region_rating_client IN (1, 2, 3)",
    **{name: f"{name} BETWEEN 0 AND 1" for name in BUREAU_SCORES},
}


def compute_field_quality(applications: DataFrame) -> DataFrame:
    """Return one row per loan field with its missing, distinct and invalid counts, plus min and max if numeric.

    Fields are unpivoted and grouped by value, so all exact distinct counts take one scan and one shuffle.
    """
    checks_sql = ", ".join(
        _field_check_sql(name, rule) for name, rule in FIELD_RULES.items()
    )
    value_counts = (
        replace_nan_with_null(applications)
        .selectExpr(f"posexplode(array({checks_sql})) AS (field_no, cell)")
        .groupBy("field_no", "cell.number", "cell.text")
        .agg(count("*").alias("occurrences"), count_if("cell.invalid").alias("invalid"))
    )
    fields = create_small_df(
        applications.sparkSession,
        list(enumerate(FIELD_RULES)),
        {"field_no": "int", "column_name": "string"},
    )
    has_value = isnotnull("number") | isnotnull("text")
    count_exprs = {
        "total_rows": F.sum("occurrences"),
        "missing_rows": sum_or_zero(when(~has_value, col("occurrences"))),
        "distinct_values": count_if(has_value),
        "invalid_rows": F.sum("invalid"),
    }
    metrics = value_counts.groupBy("field_no").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
    return (
        fields.join(metrics, "field_no", "left")
        .fillna(0, list(count_exprs))
        .drop("field_no")
    )


def _field_check_sql(col_name: str, rule: str) -> str:
    number_sql, text_sql = (
        ("NULL", col_name) if LOAN_FIELDS[col_name] == "string" else (col_name, "NULL")
    )
    return f"struct(double({number_sql}) AS number, string({text_sql}) AS text, NOT ({rule}) AS invalid)"
