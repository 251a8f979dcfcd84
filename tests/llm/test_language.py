"""Tests that the byte-level network trains correctly and identifies languages from the full text."""

import zlib
from dataclasses import replace

import numpy as np
import pytest

from recoup.llm import queries
from recoup.llm.byte_network import ByteNetwork
from recoup.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import create_df_from_tuples, rows

LABELLED_TEXT_SCHEMA = {"text": "string", "lang": "string"}


@pytest.fixture(scope="module")
def model(spark):
    labelled_rows = [
        (generate_text(seed, 60, language), language)
        for seed in range(30)
        for language in SYLLABLES
    ]
    invalid_rows = [(None, "lost"), ("", "lost"), ("no label", None)]
    return train_language_model(
        create_df_from_tuples(
            spark, LABELLED_TEXT_SCHEMA, labelled_rows + invalid_rows
        ),
        steps=150,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork.untrained(
        classes=3, widths=(1, 3), filters_per_width=2, dimensions=2
    )
    network = replace(
        network, **{name: value.astype(float) for name, value in vars(network).items()}
    )
    windows = rng.integers(0, 255, (5, 9), np.uint8)
    labels = rng.integers(0, 3, 5)
    for weight, gradient in zip(
        network.weights, network.gradients(windows, labels), strict=True
    ):
        direction = gradient / np.linalg.norm(gradient)
        losses = []
        for step in (1e-3, -2e-3, 1e-3):
            weight += step * direction
            losses.append(
                -np.log(network.probabilities(windows)[range(5), labels]).mean()
            )
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            np.linalg.norm(gradient), rel=0.02
        )


def test_prediction_uses_full_text(spark, model):
    mostly_south = (
        f"{generate_text(90, 300, 'north')} {generate_text(91, 1_500, 'south')}"
    )
    texts = [mostly_south, generate_text(92, 3, "east")]
    mixed_row, short_row = rows(
        identify_languages(create_documents_df(spark, enumerate(texts)), model).drop(
            "text"
        )
    )
    assert mixed_row == (0, "south", pytest.approx(0.82, abs=0.05))
    assert short_row[1] == "east"


def test_edge_case_documents_are_undetermined_only_without_letters(spark, model):
    assert model.languages == ("east", "north", "south")
    predictions = identify_languages(
        create_edge_case_documents_df(spark), model
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (model.languages if has_letter else ["und"])
        assert 1 / 3 <= row.score <= 1 if has_letter else row.score == 0
        assert row["a.b c"] == "extra"


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    mixed_text = " ".join(
        generate_text(5, 600 if language != "east" else 320, language)
        for language in SYLLABLES
    )
    documents_df = create_documents_df(
        spark,
        enumerate(
            [
                generate_text(7, 40, "north"),
                generate_text(7, 40, "south"),
                mixed_text,
                "123",
                None,
            ]
        ),
    )
    assert rows(filter_by_language(documents_df, model).select("doc_id")) == [
        (0,),
        (1,),
    ]
    assert rows(
        filter_by_language(documents_df, model, wanted=["south"]).select("doc_id")
    ) == [(1,)]
    assert filter_by_language(create_edge_case_documents_df(spark), model).columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
    ]


def test_untrained_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    untrained_model = train_language_model(
        create_df_from_tuples(spark, LABELLED_TEXT_SCHEMA, [])
    )
    documents_df = create_documents_df(spark, [(1, "words"), (2, "123")])
    assert rows(identify_languages(documents_df, untrained_model).drop("text")) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert rows(filter_by_language(documents_df, untrained_model)) == [(1, "words")]
    assert (
        rows(identify_languages(create_documents_df(spark, []), untrained_model)) == []
    )


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    true_labels = dict(
        rows(
            queries.read_corpus_table(spark, medium_dir, "documents").select(
                "doc_id", "lang"
            )
        )
    )
    predictions = queries.document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predictions) == list(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.99
    )
