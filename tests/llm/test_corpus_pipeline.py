"""Tests that every pipeline stage takes effect, using a synthetic corpus with one injected case per stage."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from recoup.sources.workspace import materialize
from tests.llm.samples import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, generate_text
from tests.support import create_arrow_table, rows

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}


@pytest.fixture
def corpus(tmp_path):
    def write_corpus(documents, labels):
        document_records = [
            {
                "doc_id": doc_id,
                "text": text,
                "lang": lang,
                "n_chars": text and len(text) or None,
            }
            for doc_id, text, lang in documents
        ]
        schema = DOCUMENTS_SCHEMA | dict.fromkeys(CONFLICTING_COLUMN_NAMES, "string")
        pq.write_table(
            create_arrow_table(schema, document_records), tmp_path / "documents.parquet"
        )
        label_records = [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in labels]
        pq.write_table(
            create_arrow_table({"doc_id": "bigint", "toxic": "int"}, label_records),
            tmp_path / "labels.parquet",
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_removes_only_its_injected_cases(spark, corpus):
    languages = ("north", "south")
    toxic_ids = range(100, 200, 5)
    base_docs = [
        (
            n,
            generate_text(n, 200, languages[n % 2]) + " zorga zorgo" * (n in toxic_ids),
            languages[n % 2],
        )
        for n in range(100, 200)
    ]
    unique_text = generate_text(300, 300)
    duplicate_span = " ".join(base_docs[4][1].split()[:100])
    duplicate_docs = [
        (300, base_docs[2][1].upper(), "north"),
        (301, f"{unique_text} {duplicate_span}", None),
    ]
    edge_case_docs = [(doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS]
    data_dir = corpus(
        base_docs + duplicate_docs + edge_case_docs,
        [(n, int(n in toxic_ids)) for n in range(100, 180)],
    )

    documents_df, removed_ids_by_stage = (
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, documents_df, data_dir))
        assert filtered_df.dtypes == documents_df.dtypes
        removed_ids_by_stage.append(
            [
                doc_id
                for (doc_id,) in rows(
                    documents_df.select("doc_id").exceptAll(
                        filtered_df.select("doc_id")
                    )
                )
            ]
        )
        documents_df = filtered_df
    assert removed_ids_by_stage == [
        list(toxic_ids),
        [None, 0, 1, 2, 4, 8],
        [None, 21, 22, 300],
        [],
    ]
    assert rows(documents_df.filter("doc_id = 301").select("text", "n_chars")) == [
        (unique_text, len(unique_text))
    ]
    first_pieces_df = corpus_pipeline.pack_sequences(
        spark, documents_df, data_dir
    ).filter("piece = 0")
    assert rows(first_pieces_df.select("doc_id")) == rows(documents_df.select("doc_id"))


def test_empty_corpus_produces_empty_output(spark, corpus):
    assert rows(corpus_pipeline.run(spark, corpus([], []))) == []
