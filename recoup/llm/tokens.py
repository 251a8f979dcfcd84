"""Tokenize texts with a byte-level BPE tokenizer file from the ``tokenizers`` library."""

import os
from itertools import chain
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from recoup.llm.batches import sizes_to_offsets, broadcast_model, sliced_udf
from recoup.llm.documents import sanitize_utf8
from recoup.llm.segments import ID_TYPE, SegmentEncoder, validate_token_boundaries

_SEGMENTS_PER_CALL = 256


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def with_token_ids(documents: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add ``ids``: the full text's token ids packed as little-endian uint32 values. A null text has no tokens.

    The ids match the output of the library's ``encode(text, add_special_tokens=False)``.
    """
    content = Path(tokenizer_path).read_bytes()
    _validate_byte_level_tokenizer(Tokenizer.from_buffer(content))
    get_encoder = broadcast_model(
        documents.sparkSession, _build_segment_encoder, content
    )
    return documents.withColumn(
        "ids",
        sliced_udf(lambda texts: get_encoder().encode(texts), "binary")(
            sanitize_utf8()
        ),
    )


def _validate_byte_level_tokenizer(tokenizer: Tokenizer) -> None:
    pre_tokenizer = tokenizer.pre_tokenizer
    splits_words = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    if (
        not splits_words
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer is not None
    ):
        raise ValueError(
            "expected a byte-level tokenizer that splits at words and leaves the text as it is"
        )
    validate_token_boundaries(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )


def _build_segment_encoder(content: bytes) -> SegmentEncoder:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Byte-level tokens use one character per byte, so string length equals size in bytes.
    token_sizes = np.array(
        [
            len(tokenizer.id_to_token(token_id) or "")
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )

    def encode_batch(segments: list[bytes]) -> list[int]:
        words = list(map(bytes.decode, segments))
        return tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )[0].ids

    def encode_segments(segments: list[bytes]) -> list[bytes]:
        batches = (
            segments[start : start + _SEGMENTS_PER_CALL]
            for start in range(0, len(segments), _SEGMENTS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(map(encode_batch, batches)), ID_TYPE)
        offsets = np.searchsorted(
            sizes_to_offsets(token_sizes[ids]),
            sizes_to_offsets([len(segment) for segment in segments]),
        )
        packed, offsets = ids.tobytes(), (offsets * ID_TYPE.itemsize).tolist()
        return [
            packed[start:stop]
            for start, stop in zip(offsets, offsets[1:], strict=False)
        ]

    return SegmentEncoder(encode_segments)
