"""Training, persistence and evaluation of models that predict probabilities or proportions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, ln, when

from recoup.concurrency import run_concurrently
from recoup.functions.draws import uniform
from recoup.functions.numeric import double_sql
from recoup.models.features import FeatureEncoding, Features, with_sql_columns
from recoup.policy import SEED
from recoup.schemas import LOAN_ID

HELD_OUT_SHARE = 0.2
# Ridge penalty strength as an equivalent row count: it stabilizes small samples and is negligible in large ones.
RIDGE_ROWS = 100
AUC_BINS = 10_000


def held_out(seed: int = SEED) -> Column:
    """Return whether a loan is in the 20% holdout set, which is used for evaluation and never for training."""
    return uniform("held out", seed, LOAN_ID) < HELD_OUT_SHARE


@dataclass(frozen=True)
class RateModel:
    """Logistic regressions on shared features, each predicting one value between 0 and 1.

    The feature encoding and coefficients are compiled into one SQL statement and saved as a standard
    ``PipelineModel``, so any Spark application can score with it.
    """

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Features, outcomes: Mapping[str, Column]
    ) -> "RateModel":
        """Fit one regression per outcome, using the rows where that outcome is not null.

        Iteratively reweighted least squares needs about five passes, each aggregating one small matrix.
        """
        labels = {
            f"_{name}": outcome.cast("double") for name, outcome in outcomes.items()
        }
        encoding = features.fit(train_df)
        # Laplace prior: add one negative and one positive example with null features so any sample can be fitted.
        prior = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
            *(f"double(id) AS {label}" for label in labels)
        )
        examples = prior.unionByName(
            train_df.withColumns(labels), allowMissingColumns=True
        )
        vectors = _vectors(examples, encoding, list(labels)).persist()

        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=RIDGE_ROWS / (encoding.rows + 2), tol=1e-3
        )
        fit_tasks = [
            partial(
                estimator.fit, vectors.dropna(subset=label), {estimator.labelCol: label}
            )
            for label in labels
        ]
        try:
            models = run_concurrently(train_df.sparkSession, *fit_tasks)
        finally:
            vectors.unpersist()
        return cls(
            PipelineModel(
                [_build_scorer(encoding, dict(zip(outcomes, models, strict=True)))]
            )
        )

    @classmethod
    def load(cls, path: str) -> "RateModel":
        return cls(PipelineModel.load(path))

    def store(self, path: str) -> "RateModel":
        """Save the model, overwriting any existing one, and return the reloaded copy."""
        self.pipeline.write().overwrite().save(path)
        return self.load(path)

    def score(self, df: DataFrame) -> DataFrame:
        """Append the prediction columns."""
        return self.pipeline.transform(df)


def _vectors(
    examples: DataFrame, encoding: FeatureEncoding, labels: Sequence[str]
) -> DataFrame:
    inputs = {f"_input_{index}": sql for index, sql in enumerate(encoding.inputs)}
    encoded = with_sql_columns(with_sql_columns(examples, encoding.derived), inputs)
    return (
        VectorAssembler(inputCols=list(inputs), outputCol="features")
        .transform(encoded)
        .select("features", *labels)
    )


def _build_scorer(
    encoding: FeatureEncoding,
    regressions: Mapping[str, GeneralizedLinearRegressionModel],
) -> SQLTransformer:
    score_exprs = []
    for name, model in regressions.items():
        terms = (
            f"{double_sql(w)} * {sql}"
            for w, sql in zip(model.coefficients, encoding.inputs, strict=True)
        )
        score_exprs.append(
            f"1 / (1 + exp(-({double_sql(model.intercept)} + {' + '.join(terms)}))) AS {name}"
        )
    derived_sql = ", ".join(
        f"{sql} AS {name}" for name, sql in encoding.derived.items()
    )
    passthrough_sql = f"* EXCEPT ({', '.join(encoding.derived)})"
    return SQLTransformer(
        statement=f"SELECT {passthrough_sql}, {', '.join(score_exprs)} FROM (SELECT *, {derived_sql} FROM __THIS__)"
    )


def evaluate_classifier(
    scored: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row of holdout metrics: row count, observed and predicted rate, log loss and ROC AUC.

    AUC is computed over ``AUC_BINS`` probability bins, which bounds the input to the unpartitioned window.
    """
    label = col(label_col)
    probability = col(probability_col)
    bins = (
        scored.filter("held_out")
        .groupBy(floor(probability * AUC_BINS).alias("step"))
        .agg(
            F.sum(label).alias("yes"),
            F.sum(1 - label).alias("no"),
            F.sum(probability).alias("expected"),
            F.sum(-ln(when(label == 1, probability).otherwise(1 - probability))).alias(
                "loss"
            ),
        )
        .withColumn("no_so_far", F.sum("no").over(Window.orderBy("step")))
    )
    return bins.selectExpr(
        "sum(yes + no) AS held_out_rows",
        "sum(yes) / sum(yes + no) AS observed_rate",
        "sum(expected) / sum(yes + no) AS predicted_rate",
        "sum(loss) / sum(yes + no) AS log_loss",
        "try_divide(sum(yes * (no_so_far - no / 2)), double(sum(yes)) * sum(no)) AS auc",
    )
