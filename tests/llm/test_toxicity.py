"""Test feature extraction, boosted trees and calibration in isolation, and the full model on unseen texts.

The insults and the toxic stem "zorg" are made up for the tests.
"""

import random

import numpy as np
import pyarrow as pa
import pytest

from recoup.llm import queries
from recoup.llm.boosting import BoostedTrees, IsotonicCurve
from recoup.llm.lexicon import Lexicon
from recoup.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from recoup.llm.toxicity_features import extract_toxicity_features
from recoup.llm.words import Words
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_tables_equal, create_df_from_tuples, rows

LABELS_SCHEMA = {"doc_id": "bigint", "toxic": "int"}


def create_labelled_corpus(spark):
    """Return documents and labels where every fifth text is toxic. Some labels are null, duplicated or orphaned."""
    rng = random.Random(0)
    insults = (
        (
            " ".join(f"zorg{rng.choice('aeiou')}" for _ in range(2))
            if doc_id % 5 == 0
            else ""
        )
        for doc_id in range(300)
    )
    texts = [
        f"{generate_text(doc_id, 80)} {insult} {'zorba' * (doc_id % 3 == 0)}"
        for doc_id, insult in enumerate(insults)
    ]
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)),
        (0, 1),
        (5, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return create_documents_df(
        spark, [*enumerate(texts), (2, None)]
    ), create_df_from_tuples(spark, LABELS_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity_model(*create_labelled_corpus(spark))


def test_features_handle_case_and_obfuscation_and_respect_document_boundaries():
    texts = pa.array(["You are an ID1OT, zorga!", "s.t.u.p.i.d zorgless", "you", ""])
    features = extract_toxicity_features(
        texts, Words.of(texts), Lexicon(("zorg",), exceptions=("zorgless",))
    )
    assert {name: values.tolist() for name, values in features.items()} == {
        "lexicon_density": [2 / 5, 1 / 2, 0, 0],
        "lexicon_hits": [2, 1, 0, 0],
        "different_hits": [2, 1, 0, 0],
        "learned_density": [1 / 5, 0, 0, 0],
        "listed_density": [1 / 5, 1 / 2, 0, 0],
        "second_person_closeness": [1 / 3, 0, 0, 0],
        "addressed_density": [1 / 5, 0, 0, 0],
        "shouted_rate": [1 / 5, 0, 0, 0],
        "disguised_rate": [1 / 5, 1 / 2, 0, 0],
        "disguised_hit_rate": [1 / 5, 1 / 2, 0, 0],
        "capital_rate": [5 / 24, 0, 0, 0],
        "punctuation_rate": [2 / 24, 5 / 20, 0, 0],
        "exclamation_rate": [1 / 24, 0, 0, 0],
    }


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3_000, 3))
    labels = ((features[:, 0] > 0.3) & (features[:, 1] > 0.5)).astype(int)
    trees = BoostedTrees.fit(features[:2_000], labels[:2_000])
    assert ((trees.margins(features[2_000:]) > 0) == labels[2_000:]).mean() > 0.96


def test_calibration_pools_adjacent_violators():
    curve = IsotonicCurve.fit(
        np.array([1.0, 2, 3, 3, 4, 5]), np.array([0, 1, 1, 0, 0, 1])
    )
    assert curve(np.array([-9, 1.5, 2, 4, 5, 9])).tolist() == [0, 0.25, 0.5, 0.5, 1, 1]


def test_learned_stem_matches_unseen_variants_at_end_of_text(spark, model):
    assert model.lexicon.stems == ("zorg",)
    texts = [
        f"{generate_text(500, 100)} {suffix}" for suffix in ("ZORGISH! z0rgs", "zorba")
    ]
    toxic_row, clean_row = rows(
        score_toxicity(create_documents_df(spark, enumerate(texts)), model).drop("text")
    )
    assert toxic_row == (0, pytest.approx(1, abs=0.1), 1)
    assert clean_row == (1, pytest.approx(0, abs=0.1), 0)


def test_edge_case_documents_are_non_toxic_and_pass_through_unchanged(spark, model):
    documents_df = create_edge_case_documents_df(spark)
    assert rows(score_toxicity(documents_df, model).select("predicted")) == [
        (0,)
    ] * len(EDGE_CASE_ROWS)
    assert_tables_equal(drop_toxic(documents_df, model), documents_df)
    assert rows(score_toxicity(create_documents_df(spark, []), model)) == []


def test_scores_are_zero_without_usable_training_data(spark):
    documents_df, labels_df = create_labelled_corpus(spark)
    for train_labels_df, train_kwargs in (
        (labels_df.limit(0), {}),
        (labels_df.filter("doc_id = 1"), {}),
        (labels_df, {"max_bytes": 10}),
    ):
        degenerate_model = train_toxicity_model(
            documents_df, train_labels_df, **train_kwargs
        )
        assert rows(
            score_toxicity(documents_df, degenerate_model).select("score").distinct()
        ) == [(0,)]


def test_job_detects_held_out_toxic_documents(spark, large_dir):
    scored_df = queries.document_toxicity(spark, large_dir).filter("held_out")
    labelled_df = scored_df.join(
        queries.read_corpus_table(spark, large_dir, "labels"), "doc_id"
    )
    toxic, predicted, score = np.array(
        rows(labelled_df.select("toxic", "predicted", "score"))
    ).T
    assert 2 * (toxic @ predicted) / (toxic.sum() + predicted.sum()) > 0.95
    assert score.mean() == pytest.approx(toxic.mean(), abs=0.02)
