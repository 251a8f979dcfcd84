"""Compacted de Bruijn paths must cover exactly the duplicate windows found by brute force."""

import random
from hashlib import sha256

import pytest

from recoup.llm import de_bruijn, queries
from recoup.llm.substrings import remove_duplicate_spans, find_duplicate_spans
from tests.llm.brute_force import kept_words, words_of
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_nulls_first,
    create_edge_case_documents_df,
    generate_text,
    load_document_rows,
)
from tests.support import rows


def generate_overlapping_texts():
    """Generate texts with small vocabularies and shared passages, so the graph has many branches, merges and cycles."""
    rng = random.Random(0)
    passage = generate_text(0, 200).split()
    short_texts = [
        " ".join(rng.choices("abcde", k=rng.randrange(40))) for _ in range(60)
    ]
    texts_with_excerpts = [
        f"{generate_text(seed, 9)}\n{'  '.join(passage[rng.randrange(100) : rng.randrange(200)])}"
        for seed in range(1, 30)
    ]
    return rng.sample(
        [*short_texts, *texts_with_excerpts, "la " * 500, "tick tock " * 50], 91
    )


@pytest.mark.parametrize(
    ("window", "edge_bits", "fan_out"), [(1, 63, 1_000), (5, 63, 2), (5, 10, 1_000)]
)
def test_removal_is_exact_with_low_fan_out_and_hash_collisions(
    spark, no_broadcasts, monkeypatch, window, edge_bits, fan_out
):
    monkeypatch.setattr(de_bruijn, "FAN_OUT", fan_out)
    original_window_hashes = de_bruijn._window_hashes
    monkeypatch.setattr(
        de_bruijn,
        "_window_hashes",
        lambda words, k: original_window_hashes(words, k) >> 64 - edge_bits,
    )
    texts = generate_overlapping_texts()
    documents_df = create_documents_df(
        spark, [(i * 10**17 - 2**62, text) for i, text in enumerate(texts)][::-1]
    )
    actual = rows(
        remove_duplicate_spans(documents_df, window, text_bytes_per_bucket=2_000)
    )
    assert [
        (words_of(text), n_words - n_removed) for _, text, n_words, n_removed in actual
    ] == [
        (retained_words, len(retained_words))
        for retained_words in kept_words(texts, window)
    ]


def test_duplicate_passage_compacts_to_one_span_and_splits_at_branches(spark):
    words = [f"w{i}" for i in range(1_000)]
    texts = [words, ["new", *words[100:900], "end"], [*words[:50], "other"], words[:20]]
    spans_df = find_duplicate_spans(
        create_documents_df(spark, enumerate(map(" ".join, texts))), window_words=10
    )
    assert spans_df.columns == [
        "doc_id",
        "start",
        "n_words",
        "source_id",
        "source_start",
    ]
    assert rows(spans_df) == [
        (1, 1, 800, 0, 100),
        (2, 0, 20, 0, 0),
        (2, 11, 39, 0, 11),
        (3, 0, 20, 0, 0),
    ]


def test_preserves_whitespace_in_retained_text(spark):
    texts = [" a b\tc \n", "x\n\na b c  y\tz\n", "q\na b c\n", " a b c r", "A b c "]
    actual = rows(
        remove_duplicate_spans(
            create_documents_df(spark, enumerate(texts)), window_words=3
        )
    )
    assert [text for _, text, _, _ in actual] == [
        texts[0],
        "x\n\ny\tz\n",
        "q",
        "r",
        texts[4],
    ]


def test_removes_only_later_duplicates_from_edge_case_documents(spark):
    actual_df = remove_duplicate_spans(create_edge_case_documents_df(spark))
    expected = []
    for (doc_id, text), retained_words in zip(
        EDGE_CASE_ROWS,
        kept_words([text for _, text in EDGE_CASE_ROWS], 20),
        strict=True,
    ):
        n_words = len(words_of(text))
        expected.append(
            (
                doc_id,
                text if len(retained_words) == n_words else "",
                n_words,
                n_words - len(retained_words),
                "extra",
            )
        )
    assert rows(
        actual_df.select("doc_id", "text", "n_words", "n_removed", "key")
    ) == sort_nulls_first(expected)


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_duplicate_spans(create_documents_df(spark, []))) == []


def test_job_matches_brute_force(spark, medium_dir):
    doc_ids, texts = zip(*load_document_rows(spark, medium_dir), strict=True)
    word_counts = (len(words_of(text)) for text in texts)
    assert rows(queries.repeated_passage_removal(spark, medium_dir)) == [
        (
            doc_id,
            n_words,
            n_words - len(retained_words),
            sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, n_words, retained_words in zip(
            doc_ids, word_counts, kept_words(texts, 20), strict=True
        )
    ]
