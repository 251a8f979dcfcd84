"""Document-level toxicity scoring with boosted trees over dense features, calibrated to probabilities."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from recoup.llm.batches import sliced_udf
from recoup.llm.boosting import BoostedTrees, IsotonicCurve
from recoup.llm.documents import temp_column_name, sanitize_utf8
from recoup.llm.lexicon import Lexicon, learn_lexicon
from recoup.llm.toxicity_features import extract_toxicity_features
from recoup.llm.words import Words
from recoup.sources.frames import create_small_df
from recoup.sources.workspace import materialized

THRESHOLD = 0.3
CALIBRATION_FOLDS = 4


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    ensembles: tuple[BoostedTrees, ...]
    calibration: IsotonicCurve

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray) -> "ToxicityModel":
        """Cross-fit the model, training each stage on out-of-fold outputs of the previous one to limit leakage.

        A text's features use the lexicon learned on the other folds, and its margin, used for calibration,
        comes from the trees trained on the other folds.
        """
        words = Words.of(texts)
        folds = np.empty(len(texts), int)
        folds[np.argsort(labels, kind="stable")] = (
            np.arange(len(texts)) % CALIBRATION_FOLDS
        )
        train_masks = [folds != fold for fold in range(CALIBRATION_FOLDS)]
        oof_index = folds, np.arange(len(texts))
        features = np.array(
            [
                _build_feature_matrix(texts, words, learn_lexicon(words, labels, mask))
                for mask in train_masks
            ]
        )[oof_index]
        ensembles = tuple(
            BoostedTrees.fit(features[mask], labels[mask]) for mask in train_masks
        )
        calibration = IsotonicCurve.fit(
            np.array([trees.margins(features) for trees in ensembles])[oof_index],
            labels,
        )
        return cls(
            learn_lexicon(words, labels, np.ones(len(texts), bool)),
            ensembles,
            calibration,
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        features = _build_feature_matrix(texts, Words.of(texts), self.lexicon)
        return pa.array(
            np.mean(
                [self.calibration(trees.margins(features)) for trees in self.ensembles],
                axis=0,
            )
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_bytes: int = 24 << 20,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    The model is fitted on a hash-based sample of at most ``max_documents`` distinct texts and ``max_bytes`` bytes.
    Conflicting labels for an id or text resolve to toxic. If there are no toxic examples, all scores are 0.
    """
    labels = labels.select("doc_id", col("toxic").try_cast("int").alias("toxic"))
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id").distinct(), "doc_id"
    ).orderBy(xxhash64("doc_id"))
    texts = documents.select("doc_id", "text").join(
        broadcast(matched_labels.limit(max_documents)), "doc_id"
    )
    distinct = texts.groupBy(sanitize_utf8().alias("text")).agg(
        F.max("toxic").alias("toxic")
    )
    with materialized(
        distinct.withColumns({"draw": xxhash64("text"), "size": octet_length("text")})
    ) as pool:
        sample = (
            pool.join(
                broadcast(_sample_within_budget(pool, max_documents, max_bytes)), "draw"
            )
            .toArrow()
            .sort_by("draw")
        )
    return ToxicityModel.fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy()
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``predicted``: 1 at or above ``threshold``, else 0.

    Each score depends only on the row's text. A null text is scored as an empty one, whose features are all 0.
    """
    scored = documents.withColumn("score", _score_column(model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, unchanged."""
    score_col = temp_column_name()
    return (
        documents.withColumn(score_col, _score_column(model))
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def _sample_within_budget(
    pool: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Select the lowest ``draw`` hashes, skipping any text that exceeds the remaining byte budget."""
    selected, remaining_bytes = [], max_bytes
    for text_hash, size in (
        pool.select("draw", "size").orderBy("draw").take(max_documents)
    ):
        if size <= remaining_bytes:
            selected.append((text_hash,))
            remaining_bytes -= size
    return create_small_df(pool.sparkSession, selected, {"draw": "bigint"})


def _score_column(model: ToxicityModel) -> Column:
    return sliced_udf(model.scores, "double")(sanitize_utf8())


def _build_feature_matrix(
    texts: pa.Array, words: Words, lexicon: Lexicon
) -> np.ndarray:
    return np.column_stack(
        list(extract_toxicity_features(texts, words, lexicon).values())
    )
