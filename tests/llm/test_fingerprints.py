"""Tests the edit embedding against a step-by-step reference walk, and clustering against all-pairs edit distances."""

import random

import pytest

from recoup.llm.edit_embedding import PERIOD, EditEmbedding, encode_symbols
from recoup.llm.fingerprints import (
    compare_texts,
    cluster_by_edit_distance,
    with_fingerprints,
)
from tests.llm.brute_force import find_connected_components, edit_distance
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import create_df_from_tuples, rows


def apply_random_edits(text, num_edits, seed):
    rng = random.Random(seed)
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "#", "#" + text[position]])
            + text[position + 1 :]
        )
    return text


def test_fingerprints_match_sampled_reference_walks():
    embedding = EditEmbedding(walks=2, samples=16, seed=3)

    def sample_reference_walk(text, walk):
        symbols = encode_symbols(text)
        output = []
        position = 0
        while position < len(symbols):
            output.append(symbols[position])
            position += int(
                embedding.coins[walk, (len(output) - 1) % PERIOD, symbols[position]]
            )
        steps = embedding.sampled_steps(walk, len(output))
        return [(output[step] + step) % 255 + 1 if output else 0 for step in steps]

    texts = [
        "",
        "a",
        "漢🙂" * 128,
        *(
            generate_text(num_words, num_words, "east")
            for num_words in (3, 40, 41, 700)
        ),
    ]
    expected = [
        sample_reference_walk(text, 0) + sample_reference_walk(text, 1)
        for text in texts
    ]
    assert embedding.fingerprints(texts).tolist() == expected


def test_similarity_decreases_with_edits_and_candidate_pairs_are_verified(spark):
    text = generate_text(1, 2_000)
    unrelated_text = generate_text(2, 2_000, "east")
    variants = [
        text,
        "#" + text[:-1],
        text[: len(text) // 2] + unrelated_text[: len(text) // 2],
        unrelated_text,
        None,
    ]
    pairs = [(n, text, variant) for n, variant in enumerate(variants)]
    pairs_df = create_df_from_tuples(
        spark, {"n": "int", "text": "string", "new": "string"}, pairs
    )
    assert rows(
        compare_texts(pairs_df, ["new"]).select(
            "n", "new_shares_band", "new_edits", "near_new"
        )
    ) == [
        (0, True, 0, 1),
        (1, True, 2, pytest.approx(1, abs=0.1)),
        (2, False, None, pytest.approx(0.5, abs=0.15)),
        (3, False, None, pytest.approx(0, abs=0.1)),
        (4, False, None, 0),
    ]


def test_clusters_match_brute_force(spark, no_broadcasts):
    texts = []
    for seed in range(6):
        original = generate_text(seed, 60)
        # A chain whose endpoints match only transitively, plus a variant beyond max_edits from every other text.
        texts += [
            original,
            original + " ab",
            original + " abcde",
            apply_random_edits(original, 1, seed),
            original + "#" * 12,
        ]
    expected = find_connected_components(
        texts, lambda a, b: abs(len(a) - len(b)) <= 3 and edit_distance(a, b) <= 3
    )
    assert len(set(expected)) == 12
    assert rows(
        cluster_by_edit_distance(
            create_documents_df(spark, enumerate(texts)), max_edits=3
        )
    ) == list(enumerate(expected))


def test_edge_case_fingerprints_are_equal_iff_texts_are_equal(spark):
    actual = with_fingerprints(create_edge_case_documents_df(spark)).collect()
    pairs = {(row.text or "", row.fingerprint) for row in actual}
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert dict(pairs)[""] == "0" * 256


def test_clustering_handles_edge_cases_and_empty_input(spark):
    actual = rows(
        cluster_by_edit_distance(create_edge_case_documents_df(spark), max_edits=2)
    )
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert [row for row in actual if row[0] != row[1]] == [
        (None, 0),
        (None, 20),
        (1, 0),
        (21, 20),
    ]
    assert rows(cluster_by_edit_distance(create_documents_df(spark, []))) == []
