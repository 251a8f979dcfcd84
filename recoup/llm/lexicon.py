"""Toxicity lexicons: a small built-in word list, and word stems learned from labelled texts in any language."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recoup.llm.words import Words

# Common English insults and swear words.
INSULTS = tuple("""
    asshole bastard bitch bullshit clown coward creep cretin degenerate dickhead disgusting dumb dumbass filthy fool
    freak fuck fucking idiot idiotic idiots imbecile jerk liar loser losers moron morons pathetic prick scum scumbag
    shit stupid trash ugly vermin vile wanker worthless
    """.split())
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = tuple("""
    you your yours yourself you're u ur
    du dich dir dein deine euch euer
    tu toi te ton ta tes vous votre vos
    tú ti tus usted ustedes vosotros
    """.split())

STEM_LENGTHS = range(3, 11)
MAX_STEMS = 500

_MIN_TOXIC_OCCURRENCES = 2
_MIN_PRECISION = 0.4
_MAX_FORMS_PER_TEXT = 3


@dataclass(frozen=True)
class Lexicon:
    """A prefix matcher for words that start with one of ``stems`` and are not in ``exceptions``."""

    stems: tuple[str, ...] = ()
    exceptions: tuple[str, ...] = ()

    def matches(self, words: pa.Array) -> np.ndarray:
        if not self.stems:
            return np.zeros(len(words), bool)
        is_match = np.array(
            pc.match_substring_regex(
                words, f"^(?:{'|'.join(map(re.escape, self.stems))})"
            )
        )
        is_match[is_match] = ~np.asarray(
            pc.is_in(words.filter(is_match), pa.array(self.exceptions, words.type))
        )
        return is_match


def learn_lexicon(words: Words, labels: np.ndarray, train_mask: np.ndarray) -> Lexicon:
    """Learn a small set of stems that covers the toxic training texts containing no word from ``INSULTS``.

    Each greedy step selects the stem with the highest log-likelihood gain over the toxicity rate of the remaining
    texts, then removes the texts it covers, so words that merely co-occur with an insult are not learned. Training
    stops when the best gain is no longer significant. Words that match a learned stem but occur mostly in
    non-toxic texts become exceptions.
    """
    is_toxic = train_mask & (labels == 1)
    stems, stem_ids, text_ids = _find_candidate_stems(words, is_toxic, train_mask)
    is_covered = is_toxic & (words.per_text(words.places(words.is_among(INSULTS))) > 0)
    is_remaining = train_mask & ~is_covered
    selected_stems = []
    while is_remaining[text_ids].any() and len(selected_stems) < MAX_STEMS:
        stem_ids = stem_ids[is_remaining[text_ids]]
        text_ids = text_ids[is_remaining[text_ids]]
        total = np.bincount(stem_ids)
        toxic = np.bincount(stem_ids, is_toxic[text_ids])
        base_rate = _smoothed_rate(is_toxic[is_remaining].sum(), is_remaining.sum())
        rate = _smoothed_rate(toxic, total)
        gains = toxic * np.log(rate / base_rate) + (total - toxic) * np.log(
            (1 - rate) / (1 - base_rate)
        )
        gains[rate < max(_MIN_PRECISION, base_rate)] = 0
        if gains.max() <= np.log(len(words.plain)):
            break
        selected_stems.append(stems[gains.argmax()])
        is_remaining[text_ids[stem_ids == gains.argmax()]] = False

    forms = words.plain.dictionary_encode()
    group_ids = np.where(
        Lexicon(tuple(selected_stems)).matches(words.plain), forms.indices, -1
    )
    form_ids, text_ids = _find_occurrences(words, group_ids, train_mask)
    is_benign = (
        np.bincount(
            form_ids, np.where(is_toxic[text_ids], -1, 1), len(forms.dictionary)
        )
        > 0
    )
    return Lexicon(
        tuple(selected_stems), tuple(forms.dictionary.filter(is_benign).to_pylist())
    )


def _find_candidate_stems(
    words: Words, is_toxic: np.ndarray, train_mask: np.ndarray
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the stems that are frequent in toxic texts, longest first, and the stem and text ids of their occurrences.

    Each stem is evaluated twice, the second time on longer words only, since the stem itself may be a benign word.
    """
    counts = [
        np.bincount(words.spellings[mask[words.owners]], minlength=len(words.plain))
        for mask in (is_toxic, train_mask)
    ]
    stems = []
    pairs = []
    word_lengths = np.asarray(pc.utf8_length(words.plain))
    for length in reversed(STEM_LENGTHS):
        prefixes = pc.utf8_slice_codeunits(words.plain, 0, length).dictionary_encode()
        for length_mask in (word_lengths >= length, word_lengths > length):
            toxic, total = (
                np.bincount(prefixes.indices, word_counts * length_mask)
                for word_counts in counts
            )
            is_candidate = (toxic >= _MIN_TOXIC_OCCURRENCES) & (
                toxic >= _MIN_PRECISION * total
            )
            stem_ids = np.where(
                is_candidate, len(stems) + np.cumsum(is_candidate) - 1, -1
            )
            pairs.append(
                _find_occurrences(
                    words,
                    np.where(length_mask, stem_ids[prefixes.indices], -1),
                    train_mask,
                )
            )
            stems += prefixes.dictionary.filter(is_candidate).to_pylist()
    return stems, *np.hstack(pairs)


def _find_occurrences(
    words: Words, group_ids: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Return the (group id, text id) pairs that occur in the training texts.

    ``group_ids`` maps each spelling to a group; negative ids are skipped. Several distinct spellings from one group
    in the same text are stronger evidence, so the pair is repeated for each, up to ``_MAX_FORMS_PER_TEXT`` times.
    """
    positions = words.places(group_ids >= 0)
    positions = positions[train_mask[words.owners[positions]]]
    occurrences = np.unique(
        words.spellings[positions].astype(np.int64) << 32 | words.owners[positions]
    )
    spelling_ids, text_ids = np.divmod(occurrences, 2**32)
    pairs, counts = np.unique(
        group_ids[spelling_ids].astype(np.int64) << 32 | text_ids, return_counts=True
    )
    return np.array(
        np.divmod(pairs.repeat(np.minimum(counts, _MAX_FORMS_PER_TEXT)), 2**32)
    )


def _smoothed_rate(positives: np.ndarray, total: np.ndarray) -> np.ndarray:
    return (positives + 0.5) / (total + 1)
