"""Brute-force reference implementations on Python lists, used to verify the Spark operators."""

import re
import struct
from collections.abc import Callable, Sequence
from itertools import combinations

import numpy as np
import xxhash


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def packed_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def simhash(text: str | None, size: int = 4) -> int:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + size] for start in range(max(len(words) - size + 1, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    items: Sequence, has_edge: Callable[[object, object], bool]
) -> list[int]:
    """Label each item with the lowest index in its connected component."""
    labels = list(range(len(items)))
    for left, right in combinations(range(len(items)), 2):
        if labels[left] != labels[right] and has_edge(items[left], items[right]):
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    return labels


def kept_words(texts: Sequence[str | None], size: int) -> list[list[str]]:
    """Return each text's words, dropping those covered by a previously seen n-gram of ``size`` words."""
    seen_ngrams, deduplicated = set(), []
    for words in map(words_of, texts):
        duplicate_positions = set()
        for start in range(len(words) - size + 1):
            ngram = " ".join(words[start : start + size])
            if ngram in seen_ngrams:
                duplicate_positions.update(range(start, start + size))
            seen_ngrams.add(ngram)
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )
    return deduplicated


def edit_distance(left: str, right: str) -> int:
    offsets = np.arange(len(right) + 1)
    right_chars = np.array(list(right), str)
    row = offsets
    for i, left_char in enumerate(left, 1):
        row = np.concatenate(
            [[i], np.minimum(row[1:] + 1, row[:-1] + (right_chars != left_char))]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def nearest(
    vectors: dict[int, Sequence[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    scores = (np.array(list(vectors.values())) * vectors[query_id]).sum(axis=1).tolist()
    candidates = [
        pair for pair in zip(vectors, scores, strict=True) if pair[0] != query_id
    ]
    return sorted(candidates, key=lambda pair: (-pair[1], pair[0]))[:k]
