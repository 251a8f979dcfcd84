"""Encode raw columns as model inputs, fitting all statistics on the training set only."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

MAX_DEVIATIONS = 4
# Minimum share of rows for a category to get its own one-hot input, which caps each column at 200 inputs.
MIN_LABEL_SHARE = 0.005


@dataclass(frozen=True)
class FeatureEncoding:
    """A fitted encoding: the SQL for each model input, the ``derived`` columns it uses, and the training row count."""

    derived: Mapping[str, str]
    inputs: Sequence[str]
    rows: int


@dataclass(frozen=True)
class Features:
    """A model's numeric (``numbers``) and categorical (``labels``) features, as SQL expressions.

    Numeric features are standardized and clipped to ``MAX_DEVIATIONS`` standard deviations; missing values are
    mean-imputed and flagged with an indicator. Categorical features are trimmed, uppercased and one-hot encoded,
    with rare or unseen categories encoded as all zeros.
    """

    numbers: Sequence[str]
    labels: Sequence[str] = ()

    def __add__(self, other: "Features") -> "Features":
        return Features((*self.numbers, *other.numbers), (*self.labels, *other.labels))

    def fit(self, train_df: DataFrame) -> FeatureEncoding:
        numeric = {
            f"_number_{index}": f"nanvl(double({sql}), NULL)"
            for index, sql in enumerate(self.numbers)
        }
        # Hash the categories so that no text from the data is interpolated into SQL.
        categorical = {
            f"_label_{index}": f"xxhash64(upper(trim(string({sql}))))"
            for index, sql in enumerate(self.labels)
        }
        derived_df = with_sql_columns(train_df, numeric | categorical)

        finite_exprs = [
            f"IF(abs({name}) < double('inf'), {name}, NULL)" for name in numeric
        ]
        stats_sql = ", ".join(
            f"struct(count({value}), avg({value}), stddev_pop({value}))"
            for value in finite_exprs
        )
        row_count, stats = derived_df.selectExpr(
            "count(*)", f"array({stats_sql})"
        ).first()
        inputs = []
        for name, (finite_count, mean, stddev) in zip(numeric, stats, strict=True):
            if stddev and math.isfinite(stddev):
                standardized = f"coalesce(({name} - {mean:.9e}) * {1 / stddev:.9e}, 0)"
                inputs.append(
                    f"greatest(least({standardized}, {MAX_DEVIATIONS}), -{MAX_DEVIATIONS})"
                )
            if MIN_LABEL_SHARE * row_count <= row_count - finite_count < row_count:
                inputs.append(f"double({name} IS NULL)")

        if categorical:
            counts = (
                derived_df.unpivot([], list(categorical), "name", "code")
                .groupBy("name", "code")
                .count()
            )
            frequent = counts.filter(
                col("count").between(MIN_LABEL_SHARE * row_count, row_count - 1)
            )
            inputs += [
                f"double({name} = {code})"
                for name, code, _ in sorted(frequent.collect())
            ]
        return FeatureEncoding(
            numeric | categorical, inputs or ["double(0)"], row_count
        )


def with_sql_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in columns.items()))


APPLICATION_FEATURES = Features(
    numbers=(
        "ext_source_1",
        "ext_source_2",
        "ext_source_3",
        "days_birth",
        "ln(1 - IF(days_employed > 0, 0, days_employed) / 365)",
        "int(days_employed > 0)",
        "ln(amt_credit)",
        "ln(amt_income_total)",
        "ln(try_divide(amt_annuity, amt_income_total))",
        "ln(try_divide(amt_goods_price, amt_credit))",
        "cnt_fam_members",
    ),
    labels=("code_gender", "name_contract_type", "region_rating_client", "occupation"),
)

BORROWER_FEATURES = Features(
    numbers=(
        "target",
        "ext_score_avg",
        "age_years",
        "ln(1 + employment_years)",
        "ln(amt_credit)",
        "ln(amt_income_total)",
        "ln(dti)",
        "cnt_fam_members",
    ),
    labels=(
        "dpd_bucket",
        "risk_tier",
        "code_gender",
        "name_contract_type",
        "region_rating_client",
    ),
)

OFFER_FEATURES = Features(numbers=("discount_pct",), labels=("strategy_offer",))

CONTACT_FEATURES = Features(
    numbers=("int(urgency_flag)",),
    labels=("arm", "strategy_channel", "strategy_window"),
)
