"""Split a batch of texts into words, normalizing case, punctuation and obfuscated spellings."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Letter substitutions used in obfuscated words, and the punctuation stripped from both ends of a word.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
STRIP_CHARS = string.punctuation + "¡¿«»„“”‘’…–—"

# Matches words containing leetspeak characters or asterisks, or with a single separator between each pair of letters.
_OBFUSCATED_WORD_PATTERN = r"^[013457]?\pL+(?:[013457@$!*]{1,3}\pL+)+$|^[013457]\pL{3,}$|^(?:\pL[._*-]){2,}\pL$"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: word ``i`` belongs to text ``owners[i]`` and has dictionary index ``spellings[i]``.

    The other arrays have one value per dictionary entry, so each distinct spelling is processed only once.
    """

    texts: int
    owners: np.ndarray
    spellings: np.ndarray
    plain: pa.Array
    is_capitals: np.ndarray
    is_disguised: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
        encoded = word_lists.flatten().dictionary_encode()
        normalized = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), STRIP_CHARS)
        is_obfuscated = pc.match_substring_regex(normalized, _OBFUSCATED_WORD_PATTERN)
        table = str.maketrans(LEETSPEAK_MAP | dict.fromkeys("._*-"))
        deobfuscated = pa.array(
            [
                word.translate(table)
                for word in normalized.filter(is_obfuscated).to_pylist()
            ],
            normalized.type,
        )
        return cls(
            len(texts),
            np.repeat(
                np.arange(len(texts), dtype=np.int32),
                word_lists.value_lengths().to_numpy(),
            ),
            encoded.indices.to_numpy(),
            pc.replace_with_mask(normalized, is_obfuscated, deobfuscated),
            np.asarray(pc.utf8_is_upper(encoded.dictionary)),
            np.asarray(is_obfuscated),
        )

    def places(self, dictionary_mask: np.ndarray) -> np.ndarray:
        """Return the positions of the words whose dictionary entry is selected by ``dictionary_mask``."""
        return np.flatnonzero(dictionary_mask.take(self.spellings))

    def per_text(self, positions: np.ndarray | slice) -> np.ndarray:
        return np.bincount(self.owners[positions], minlength=self.texts)

    def is_among(self, terms: Sequence[str]) -> np.ndarray:
        """Return a mask of the dictionary entries whose normalized form is in ``terms``."""
        return np.asarray(pc.is_in(self.plain, pa.array(terms, self.plain.type)))
