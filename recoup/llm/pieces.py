"""SentencePiece encoding and decoding of whole texts, matching the output of the ``sentencepiece`` library."""

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from recoup.llm.backtracking import BacktrackingEncoder
from recoup.llm.batches import broadcast_model, sliced_udf, build_struct_array
from recoup.llm.documents import sanitize_utf8, with_struct_fields
from recoup.llm.piece_model import SPACE_MARK, SentencePieceModel
from recoup.llm.segments import ID_TYPE, SegmentEncoder, validate_token_boundaries


class _TextEncoder:
    def __init__(self, content: bytes):
        self.model = SentencePieceModel(content)
        validate_token_boundaries(self.model.ids)
        encode_segment = BacktrackingEncoder(self.model).encode
        self._by_segment = SegmentEncoder(
            lambda segments: [encode_segment(segment.decode()) for segment in segments]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        normalized = pc.replace_substring(texts, SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.utf8_replace_slice(normalized, 0, 0, self.model.prefix),
        )
        special_tokens = [
            token_id.to_bytes(ID_TYPE.itemsize, "little")
            for token_id in (self.model.begin_id, self.model.end_id)
        ]
        bos, eos, separator = pa.array([*special_tokens, b""], pa.large_binary())
        return pc.binary_join_element_wise(
            bos, self._by_segment.encode(prefixed), eos, separator
        )


def encode_pieces(
    documents: DataFrame, model_path: str | Path, decode_again: bool = False
) -> DataFrame:
    """Add an ``ids`` column with the text's token ids as little-endian uint32 values, wrapped in BOS and EOS ids.

    A null or empty text yields only BOS and EOS. Rows are encoded independently, without a shuffle, in time linear
    in their length. With ``decode_again``, also add the ``decoded`` column that ``decode_pieces`` would produce,
    without needing a second Python worker per task.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = get_encoder().encode(texts)
        return (
            build_struct_array(ids=ids, decoded=get_encoder().model.decode(ids))
            if decode_again
            else build_struct_array(ids=ids)
        )

    get_encoder = broadcast_model(
        documents.sparkSession, _TextEncoder, Path(model_path).read_bytes()
    )
    schema = "ids binary, decoded string" if decode_again else "ids binary"
    return with_struct_fields(
        documents, sliced_udf(encode_batch, schema)(sanitize_utf8())
    )


def decode_pieces(encoded: DataFrame, model_path: str | Path) -> DataFrame:
    """Add a ``decoded`` column with the text of ``ids``, or an empty string if ``ids`` is null.

    The round trip is lossless except for U+2581, which decodes to a space.
    """
    get_model = broadcast_model(
        encoded.sparkSession, SentencePieceModel, Path(model_path).read_bytes()
    )
    return encoded.withColumn(
        "decoded", sliced_udf(lambda ids: get_model().decode(ids), "string")(col("ids"))
    )
