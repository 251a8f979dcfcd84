"""The backtracking encoder and the decoder must match the SentencePiece library on all inputs."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from recoup.llm import queries
from recoup.llm.backtracking import BacktrackingEncoder
from recoup.llm.piece_model import SentencePieceModel
from recoup.llm.pieces import decode_pieces, encode_pieces
from recoup.llm.tokens import resolve_tokenizer_path
from tests.llm.brute_force import packed_ids
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_nulls_first,
    create_edge_case_documents_df,
    load_document_rows,
)
from tests.support import rows

MODEL_PATH = resolve_tokenizer_path(queries.PIECE_MODEL_FILE)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(MODEL_PATH))


def encode_and_decode(text):
    ids = REFERENCE_TOKENIZER.encode(text or "", add_bos=True, add_eos=True)
    return packed_ids(ids), REFERENCE_TOKENIZER.decode(ids)


def test_backtracking_matches_bpe_merging():
    rng = random.Random(0)
    model = SentencePieceModel(MODEL_PATH.read_bytes())
    encoder = BacktrackingEncoder(model)
    pieces = list(model.ids)
    concatenated_pieces = ("".join(rng.choices(pieces, k=4)) for _ in range(2_000))
    repetitive_texts = (
        pattern * count + suffix
        for pattern in (" ", "=", "a", "ab", ".-")
        for count in range(70)
        for suffix in ("", "x")
    )
    for text in (*concatenated_pieces, *repetitive_texts):
        assert encoder.pieces(text) == encoder.merged(text)


def test_decoding_random_ids_matches_reference():
    rng = random.Random(1)
    space_ids = [
        REFERENCE_TOKENIZER.piece_to_id(piece)
        for piece in ("▁", "▁▁", "▁the", "<0x20>")
    ]
    candidate_ids = [0, 1, 2, *space_ids] * 30 + list(range(3, 400))
    id_sequences = [
        rng.choices(candidate_ids, k=rng.randrange(7)) for _ in range(5_000)
    ]
    decoded = SentencePieceModel(MODEL_PATH.read_bytes()).decode(
        pa.array([*map(packed_ids, id_sequences), None])
    )
    assert decoded.to_pylist() == [*map(REFERENCE_TOKENIZER.decode, id_sequences), ""]


def test_round_trip_matches_reference_for_edge_case_and_random_documents(spark):
    rng = random.Random(2)
    fragments = [*"   ▁\n\t  \0a1.é漢🙂�\U0010fffd", "the", "<s>", "<0x41>", "<unk>"]
    random_rows = [
        (100, "".join(rng.choices(fragments, k=rng.randrange(20))))
        for _ in range(3_000)
    ]
    documents_df = (
        create_edge_case_documents_df(spark)
        .unionByName(create_documents_df(spark, random_rows), allowMissingColumns=True)
        .coalesce(2)
    )
    actual_df = decode_pieces(
        encode_pieces(documents_df, MODEL_PATH), MODEL_PATH
    ).select("doc_id", "text", "ids", "decoded")
    assert rows(actual_df) == sort_nulls_first(
        (doc_id, text, *encode_and_decode(text))
        for doc_id, text in EDGE_CASE_ROWS + random_rows
    )


def test_empty_input_returns_no_rows_and_non_bpe_model_is_rejected(spark):
    assert (
        rows(
            decode_pieces(
                encode_pieces(create_documents_df(spark, []), MODEL_PATH), MODEL_PATH
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="expected a BPE model"):
        SentencePieceModel(b"")


def test_job_digests_match_reference(spark, small_dir):
    documents = load_document_rows(spark, small_dir)
    reference_results = (
        (doc_id, *encode_and_decode(text)) for doc_id, text in documents
    )
    assert rows(queries.piece_round_trip(spark, small_dir)) == [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, ids, text in reference_results
    ]
