"""Word-level tokenization with caching, so that frequent words are encoded only once."""

import re
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recoup.llm.batches import byte_sizes, build_binary_array, flatten_bytes

# Token ids are packed into one binary value per text, using this dtype.
ID_TYPE = np.dtype("<u4")

MAX_CACHE_ENTRIES = 1_000_000
MAX_CACHED_SEGMENT_BYTES = 32

_CACHE_SCHEMA = pa.schema({"segment": pa.large_binary(), "ids": pa.large_binary()})
_SPACE, _COMMA, _FULL_STOP = b" ,."
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_CROSSES_BOUNDARY = re.compile(r"\S |[A-Za-z][,.]")
# The second-to-last bytes of the UTF-8 encodings of non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class SegmentEncoder:
    """Caching encoder for tokenizers that never merge a word with the following space, comma or full stop.

    Texts are split into segments at those boundaries. ``encode_new`` receives distinct uncached segments and returns
    the token ids of each as bytes. The first million short segments are cached, which covers the frequent ones.
    """

    def __init__(self, encode_new: Callable[[list[bytes]], Sequence[bytes]]):
        self._encode_new = encode_new
        self._remembered = _CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> pa.Array:
        content, text_offsets = flatten_bytes(texts)
        boundaries = _find_segment_boundaries(content, text_offsets)
        segments = build_binary_array(content, boundaries).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._ids_of(segments.dictionary).take(segments.indices)
        )
        return build_binary_array(
            ids, id_offsets[np.searchsorted(boundaries, text_offsets)]
        )

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        # Look up the cached segments in the batch to avoid a persistent hash table, which would use four times the memory.
        indices = pc.index_in(self._remembered["segment"], segments)
        hits = indices.drop_null().to_numpy()
        cached_ids = self._remembered["ids"].filter(indices.is_valid())
        misses = np.delete(np.arange(len(segments)), hits)
        uncached = segments.take(misses)
        new_ids = pa.array(
            self._encode_new(uncached.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        if len(self._remembered) < MAX_CACHE_ENTRIES:
            entries = pa.table([uncached, new_ids], schema=_CACHE_SCHEMA).filter(
                byte_sizes(uncached) <= MAX_CACHED_SEGMENT_BYTES
            )
            self._remembered = pa.concat_tables([self._remembered, entries])
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hits, misses]))
        )


def validate_token_boundaries(tokens: Iterable[str]) -> None:
    """Raise ``ValueError`` if any token crosses a segment boundary."""
    for token in filter(_CROSSES_BOUNDARY.search, tokens):
        raise ValueError(f"the token {token!r} reaches beyond the end of a word")


def _find_segment_boundaries(
    content: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the offsets of text boundaries, spaces known not to follow whitespace, and commas and full stops after a letter."""
    spaces = np.flatnonzero(content[2:] == _SPACE) + 2
    last_byte = content[spaces - 1]
    second_last_byte = content[spaces - 2]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[spaces] = (last_byte > _SPACE) & (
        (last_byte < 0x80) | ~np.isin(second_last_byte, _UNICODE_SPACE_BYTES)
    )
    punctuation = (
        np.flatnonzero((content[1:] == _COMMA) | (content[1:] == _FULL_STOP)) + 1
    )
    is_boundary[punctuation] = _IS_LETTER[content[punctuation - 1]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
