"""Exact substring deduplication: remove passages that already occur earlier in the corpus.

Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered by document id,
then by position in the document. Null ids sort last, and ties between rows with the same id are broken arbitrarily.
"""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    struct,
)

from recoup.llm.batches import sizes_to_offsets, sliced_udf, build_struct_array
from recoup.llm.de_bruijn import TEXT_BYTES_PER_BUCKET, find_repeated_paths
from recoup.llm.documents import KeyedDocuments, temp_column_name, text_bytes
from recoup.operators.joins import lookup_join
from recoup.sources.workspace import frugally, materialize, materialized

WINDOW_WORDS = 20

_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def find_duplicate_spans(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    text_bytes_per_bucket: int = TEXT_BYTES_PER_BUCKET,
) -> DataFrame:
    """Return each duplicate span (``doc_id, start, n_words``) and its first occurrence (``source_id, source_start``).

    Start positions are zero-based word offsets. Spans may overlap, and cover exactly the windows that also occur earlier.
    """
    keyed = KeyedDocuments.of(documents)
    return _verify_duplicates(keyed, window_words, text_bytes_per_bucket).drop("key")


def remove_duplicate_spans(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    text_bytes_per_bucket: int = TEXT_BYTES_PER_BUCKET,
) -> DataFrame:
    """Remove from ``text`` every word inside a window of ``window_words`` words that also occurs earlier.

    Duplicates are detected on the original input. All rows are kept, with ``n_words`` (the original word count)
    and ``n_removed`` added. Each word is removed with its trailing whitespace. Texts without duplicates,
    including short, empty and null ones, are unchanged.
    """
    keyed = KeyedDocuments.of(documents)
    spans_col = temp_column_name()
    result_col = temp_column_name()
    duplicates = _verify_duplicates(keyed, window_words, text_bytes_per_bucket)
    with_spans = keyed.joined(
        duplicates.groupBy("key").agg(
            collect_list(array("start", "n_words")).alias(spans_col)
        ),
        "left",
    )
    remove_udf = sliced_udf(
        _remove_spans, "rest binary, n_words bigint, n_removed bigint"
    )
    updates = {
        "text": coalesce(col(result_col).rest.cast("string"), "text"),
        "n_words": col(result_col).n_words,
        "n_removed": col(result_col).n_removed,
    }
    return (
        with_spans.withColumn(result_col, remove_udf(struct(text_bytes(), spans_col)))
        .withColumns(updates)
        .drop(spans_col, result_col)
    )


def _verify_duplicates(
    keyed: KeyedDocuments, window_words: int, text_bytes_per_bucket: int
) -> DataFrame:
    """Verify candidate spans by hashing their words. The first occurrence of each digest is the source of the others."""
    texts = keyed.texts.withColumn("text", text_bytes())
    with frugally(texts.sparkSession):
        occurrences = find_repeated_paths(texts, window_words, text_bytes_per_bucket)
        by_document = occurrences.groupBy("key").agg(
            collect_list(array("start", "n_words")).alias("spans")
        )
        digests = sliced_udf(_compute_digests, "array<binary>")(struct("text", "spans"))
        hashed_spans = (
            texts.join(by_document, "key")
            .withColumn("digests", digests)
            .select("key", "doc_id", inline(arrays_zip("spans", "digests")))
            .selectExpr(
                "key",
                "doc_id",
                "spans[0] AS start",
                "spans[1] AS n_words",
                "digests AS digest",
            )
        )
        with materialized(hashed_spans) as spans:
            sources = spans.groupBy("digest").agg(
                F.min(struct("key", "start", "doc_id")).alias("source")
            )
            duplicates = lookup_join(spans, materialize(sources), ["digest"]).filter(
                "key <> source.key OR start <> source.start"
            )
            source_columns = {
                "source_id": col("source.doc_id"),
                "source_start": col("source.start"),
            }
            return materialize(
                duplicates.withColumns(source_columns).drop("digest", "source")
            )


def _iter_texts_with_spans(
    rows: pa.StructArray,
) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Yield each text with the start (inclusive) and stop (exclusive) word offsets of its spans."""
    texts, spans = rows.flatten()
    starts, lengths = spans.flatten().flatten().to_numpy().reshape(-1, 2).T
    stops = starts + lengths
    offsets = sizes_to_offsets(spans.value_lengths().fill_null(0).to_numpy()).tolist()
    for text, begin, end in zip(texts.to_pylist(), offsets, offsets[1:], strict=False):
        yield text, starts[begin:end], stops[begin:end]


def _compute_digests(rows: pa.StructArray) -> pa.Array:
    digests = []
    for text, starts, stops in _iter_texts_with_spans(rows):
        words = text.split()
        passages = (
            b" ".join(words[span])
            for span in map(slice, starts.tolist(), stops.tolist())
        )
        digests.append(
            [blake2b(passage, digest_size=16).digest() for passage in passages]
        )
    return pa.array(digests, pa.list_(pa.binary()))


def _remove_spans(rows: pa.StructArray) -> pa.Array:
    """Return each row's remaining text (null if unchanged), original word count and removed word count."""
    remaining, n_words, n_removed = zip(
        *(_remove_spans_from_text(*row) for row in _iter_texts_with_spans(rows)),
        strict=True
    )
    return build_struct_array(
        rest=pa.array(remaining, pa.binary()), n_words=n_words, n_removed=n_removed
    )


def _remove_spans_from_text(
    text: bytes, starts: np.ndarray, stops: np.ndarray
) -> tuple[bytes | None, int, int]:
    if not len(starts):
        return None, len(text.split()), 0
    content = np.frombuffer(text, np.uint8)
    word_starts = np.flatnonzero(np.diff(_IS_SPACE[content], prepend=True))[::2]
    start_counts, stop_counts = (
        np.bincount(offsets, minlength=len(word_starts) + 1)
        for offsets in (starts, stops)
    )
    is_kept = np.cumsum(start_counts - stop_counts)[:-1] == 0
    word_starts[0] = 0
    remaining = content[
        np.repeat(is_kept, np.diff(word_starts, append=len(content)))
    ].tobytes()
    return (
        remaining if is_kept[-1] else remaining.rstrip(),
        len(is_kept),
        len(is_kept) - int(is_kept.sum()),
    )
