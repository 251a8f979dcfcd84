"""Dense features for the toxicity model, each computed over the full text."""

import string

import numpy as np
import pyarrow as pa

from recoup.llm.batches import flatten_bytes
from recoup.llm.lexicon import INSULTS, SECOND_PERSON_PRONOUNS, Lexicon
from recoup.llm.words import Words

PROXIMITY_WORDS = 3

_CHARACTER_CLASSES = {
    "capital": string.ascii_uppercase,
    "punctuation": string.punctuation,
    "exclamation": "!?",
}


def extract_toxicity_features(
    texts: pa.Array, words: Words, lexicon: Lexicon
) -> dict[str, np.ndarray]:
    """Return a mapping from feature name to its value for each text. All features are 0 for an empty text."""
    word_counts = np.maximum(words.per_text(slice(None)), 1)
    in_lexicon = lexicon.matches(words.plain)
    is_insult = words.is_among(INSULTS)
    hits = words.places(in_lexicon | is_insult)
    distinct_hits = hits[
        np.unique(
            [words.owners[hits], words.spellings[hits]], axis=1, return_index=True
        )[1]
    ]
    distances = _nearest_marker_distances(
        words, hits, words.places(words.is_among(SECOND_PERSON_PRONOUNS))
    )
    proximity = np.zeros(words.texts)
    np.maximum.at(proximity, words.owners[hits], 1 / np.maximum(distances, 1))
    return {
        "lexicon_density": words.per_text(hits) / word_counts,
        "lexicon_hits": words.per_text(hits),
        "different_hits": words.per_text(distinct_hits),
        "learned_density": words.per_text(hits[in_lexicon[words.spellings[hits]]])
        / word_counts,
        "listed_density": words.per_text(hits[is_insult[words.spellings[hits]]])
        / word_counts,
        "second_person_closeness": proximity,
        "addressed_density": words.per_text(hits[distances <= PROXIMITY_WORDS])
        / word_counts,
        "shouted_rate": words.per_text(words.places(words.is_capitals)) / word_counts,
        "disguised_rate": words.per_text(words.places(words.is_disguised))
        / word_counts,
        "disguised_hit_rate": words.per_text(
            hits[words.is_disguised[words.spellings[hits]]]
        )
        / word_counts,
        **_character_rates(texts),
    }


def _nearest_marker_distances(
    words: Words, positions: np.ndarray, markers: np.ndarray
) -> np.ndarray:
    """Return the distance in words from each position to the nearest marker in the same text, or infinity if none."""
    if not len(markers):
        return np.full(len(positions), np.inf)
    neighbours = markers.take(
        np.searchsorted(markers, positions) + [[-1], [0]], mode="clip"
    )
    return np.where(
        words.owners[neighbours] == words.owners[positions],
        np.abs(neighbours - positions),
        np.inf,
    ).min(axis=0)


def _character_rates(texts: pa.Array) -> dict[str, np.ndarray]:
    content, offsets = flatten_bytes(texts)
    rates = {}
    for name, characters in _CHARACTER_CLASSES.items():
        mask = content.tobytes().translate(
            bytes(chr(byte) in characters for byte in range(256))
        )
        counts = np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), offsets)
        )
        rates[f"{name}_rate"] = counts / np.maximum(np.diff(offsets), 1)
    return rates
