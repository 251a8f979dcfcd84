"""Parse the vocabulary of a SentencePiece model file and decode token ids with it."""

import re
import struct
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recoup.llm.batches import build_binary_array, flatten_bytes
from recoup.llm.segments import ID_TYPE

SPACE_MARK = "▁"

# Field numbers and enum values from the model's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID = 41
_END_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZES_SPACES = 4
_BPE = 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

_UNDECODED_BYTE = re.compile(r"[\udc80-\udcff]")


class SentencePieceModel:
    """A lossless BPE model with byte fallback, no normalisation and no user-defined pieces.

    ``ids`` and ``scores`` hold the pieces that merges can produce, keyed by text with U+2581 replaced by a space.
    """

    def __init__(self, content: bytes):
        model_fields = list(_fields(content))
        trainer, normalizer = (
            dict(_fields(dict(model_fields).get(spec, b"")))
            for spec in (_TRAINER, _NORMALIZER)
        )
        if (
            trainer.get(_MODEL_TYPE) != _BPE
            or not trainer.get(_BYTE_FALLBACK)
            or trainer.get(_SPACE_AS_SUFFIX)
        ):
            raise ValueError(
                "expected a BPE model with byte fallback whose words start with their space"
            )
        if normalizer.get(_CHARACTER_MAP) or normalizer.get(_SQUEEZES_SPACES, True):
            raise ValueError("models that normalise their input are not supported")
        self.begin_id = trainer.get(_BEGIN_ID, 1)
        self.end_id = trainer.get(_END_ID, 2)
        self.prefix = " " if normalizer.get(_DUMMY_PREFIX, True) else ""
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids: dict[int, int] = {}
        self._surfaces: list[bytes] = []
        for piece in (
            dict(_fields(value))
            for field_number, value in model_fields
            if field_number == _PIECES
        ):
            self._add(piece, trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()))

    def _add(self, piece: dict[int, int | bytes], unknown_surface: bytes) -> None:
        token_id = len(self._surfaces)
        piece_type = piece.get(_KIND, _NORMAL)
        text = piece[_TEXT].decode().replace(SPACE_MARK, " ")
        if piece_type == _NORMAL:
            self.ids[text], self.scores[text] = (
                token_id,
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0],
            )
            self._surfaces.append(text.encode())
        elif piece_type == _BYTE:
            byte = int(text.strip("<>"), 16)
            self.byte_ids[byte] = token_id
            self._surfaces.append(bytes([byte]))
        elif piece_type in (_UNKNOWN, _CONTROL):
            self._surfaces.append(unknown_surface if piece_type == _UNKNOWN else b"")
        else:
            raise ValueError(
                f"the user-defined or unused piece {text!r} is not supported"
            )

    @cached_property
    def _spellings(self) -> tuple[pa.Array, np.ndarray]:
        """The id-to-bytes lookup table, and a mask of the ids that decode to non-empty bytes.

        The second half of the table repeats the vocabulary without the dummy prefix, for use at the start of a text.
        """
        initial_surfaces = list(self._surfaces)
        for text, token_id in self.ids.items():
            initial_surfaces[token_id] = text.removeprefix(self.prefix).encode()
        return pa.array(self._surfaces + initial_surfaces, pa.large_binary()), np.array(
            list(map(bool, self._surfaces))
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each id sequence to text, skipping control ids and replacing each invalid UTF-8 byte with U+FFFD."""
        surfaces, is_visible = self._spellings
        id_bytes, offsets = flatten_bytes(encoded)
        ids = id_bytes.view(ID_TYPE).copy()
        offsets = offsets // ID_TYPE.itemsize
        visible_positions = np.append(np.flatnonzero(is_visible[ids]), len(ids))
        first_visible = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        # Split at control ids, since bytes on either side of one must not combine into a character.
        boundaries = np.union1d(offsets, np.flatnonzero(~is_visible[ids]))
        ids[first_visible[first_visible < offsets[1:]]] += len(is_visible)
        text_bytes, byte_offsets = flatten_bytes(surfaces.take(ids))
        parts = pa.array(
            map(
                _decode_utf8,
                build_binary_array(text_bytes, byte_offsets[boundaries]).to_pylist(),
            ),
            pa.string(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), parts), ""
        )


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _UNDECODED_BYTE.sub(
            "\N{REPLACEMENT CHARACTER}", content.decode(errors="surrogateescape")
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message. Varints are decoded; other values stay as bytes."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, position)
            )
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[start : start + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, start + index + 1
    raise ValueError("not a SentencePiece model file")
