"""Document-level language identification with a byte-level convolutional network."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    create_map,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from recoup.llm.batches import sliced_udf, build_struct_array
from recoup.llm.byte_network import PADDING, ByteNetwork
from recoup.llm.documents import (
    temp_column_name,
    text_bytes,
    sanitize_utf8,
    with_struct_fields,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    window_bytes: int
    network: ByteNetwork

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language and its probability, a length-weighted average over all windows."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_idx = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        if self.languages and len(valid_idx):
            windows, text_idx = _split_into_windows(
                texts.take(valid_idx).cast(pa.large_binary()).to_pylist(),
                self.window_bytes,
            )
            weighted_probs = np.zeros((len(valid_idx), len(self.languages)))
            np.add.at(
                weighted_probs,
                text_idx,
                self.network.probabilities(windows)
                * (windows != PADDING).sum(1, keepdims=True),
            )
            labels[valid_idx] = np.array(self.languages, object)[
                weighted_probs.argmax(axis=1)
            ]
            scores[valid_idx] = weighted_probs.max(axis=1) / weighted_probs.sum(axis=1)
        return build_struct_array(lang_pred=pa.array(labels, pa.string()), score=scores)


def train_language_model(
    labeled_df: DataFrame,
    max_windows: int = 40_000,
    window_bytes: int = 128,
    widths: Sequence[int] = (1, 2, 3, 4),
    filters_per_width: int = 8,
    steps: int = 800,
) -> LanguageModel:
    """Train a language classifier on ``text`` and ``lang``, skipping rows where either is null or the text is empty.

    The network is fitted on at most ``max_windows`` windows, sampled by hash from anywhere in the texts and
    roughly balanced across languages. Training on dozens of languages needs more filters and steps than the defaults.
    """
    num_windows = ceil(octet_length("text") / window_bytes)
    texts_df = labeled_df.select(
        col("lang").cast("string"),
        text_bytes().alias("text"),
        num_windows.alias("windows"),
    )
    texts_df = texts_df.filter("lang IS NOT NULL AND windows > 0")
    window_counts = dict(
        texts_df.groupBy("lang").sum("windows").take(MAX_LANGUAGES + 1)
    )
    if len(window_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    languages = tuple(sorted(window_counts))
    network = ByteNetwork.untrained(len(languages), widths, filters_per_width)
    if languages:
        sample = _sample_windows(
            texts_df, window_counts, max_windows, window_bytes
        ).toArrow()
        windows, _ = _split_into_windows(sample["window"].to_pylist(), window_bytes)
        network.train(
            _randomly_truncate_windows(windows),
            pc.index_in(sample["lang"], pa.array(languages)).to_numpy(),
            steps,
        )
    return LanguageModel(languages, window_bytes, network)


def identify_languages(documents_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability, ``score``. Predictions use the full text and are independent of other rows.

    Texts that are null or contain no letters get ``und`` and a score of 0, as do all texts if the model has no
    languages. Ties are broken by the sort order of the languages.
    """
    return with_struct_fields(
        documents_df, sliced_udf(model.predict, _PREDICTION_SCHEMA)(sanitize_utf8())
    )


def filter_by_language(
    documents_df: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep documents predicted to be in a ``wanted`` language with a score of at least ``min_score``.

    ``wanted`` defaults to all of the model's languages. If the model has none, only texts without letters are dropped.
    """
    if not model.languages:
        return documents_df.filter(col("text").rlike(r"\p{L}"))
    prediction_col = temp_column_name()
    predictions_df = documents_df.withColumn(
        prediction_col, sliced_udf(model.predict, _PREDICTION_SCHEMA)(sanitize_utf8())
    )
    is_wanted = col(prediction_col).lang_pred.isin(
        list(model.languages if wanted is None else wanted)
    )
    return predictions_df.filter(
        is_wanted & (col(prediction_col).score >= min_score)
    ).drop(prediction_col)


def _sample_windows(
    texts_df: DataFrame,
    window_counts: dict[str, int],
    sample_size: int,
    window_bytes: int,
) -> DataFrame:
    """Sample windows stratified by language: hash each to a rank within its language and take the lowest ranks."""
    lang_window_count = create_map(
        *(lit(item) for entry in window_counts.items() for item in entry)
    )[col("lang")]
    exploded_df = texts_df.withColumn("seed", xxhash64("text")).selectExpr(
        "*", "explode(sequence(1, windows)) AS number"
    )
    ranked_df = exploded_df.withColumn(
        "place", pmod(xxhash64("seed", "number"), lang_window_count)
    ).filter(col("place") < sample_size)
    window_expr = f"substring(text, int((number - 1) * {window_bytes} + 1), {window_bytes}) AS window"
    return (
        ranked_df.selectExpr("place", "lang", window_expr)
        .orderBy("place", "lang", "window")
        .limit(sample_size)
    )


def _split_into_windows(
    texts: list[bytes], window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded rows of ``window_bytes`` bytes. Return the rows and each row's source text index."""
    counts = [-(-len(text) // window_bytes) for text in texts]
    padded = b"".join(
        text.ljust(count * window_bytes, bytes([PADDING]))
        for text, count in zip(texts, counts, strict=True)
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, window_bytes), np.repeat(
        np.arange(len(texts)), counts
    )


def _randomly_truncate_windows(windows: np.ndarray) -> np.ndarray:
    """Truncate about half of the windows to a random length, so the network also learns to classify short texts."""
    window_bytes = windows.shape[1]
    lengths = np.random.default_rng(0).integers(1, 2 * window_bytes, (len(windows), 1))
    return np.where(np.arange(window_bytes) < lengths, windows, PADDING)
