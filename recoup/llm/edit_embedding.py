"""The randomized CGK embedding of edit distance into Hamming distance (Chakraborty et al., 2016).

At each step, a random walk emits the current character and advances if the random bit for that step and
character is set. All texts share the same random bits, so two walks misaligned by an edit soon resynchronize.
As a result, k edits change about k^2 output positions, regardless of text length.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from recoup.llm.batches import sizes_to_offsets

# Number of steps after which the random bits repeat.
PERIOD = 256

_ALPHABET_SIZE = 256
_TILE_SIZE = 256
_MAX_STEPS = 2**40


@dataclass(frozen=True)
class EditEmbedding:
    """Computes fingerprints from ``walks`` random walks, taking ``samples`` one-byte coordinates from each output.

    Coordinates are sampled uniformly over the whole output, and consistently, so that outputs of similar length
    share nearly all of them. The fraction of matching bytes in two fingerprints therefore estimates the Hamming
    similarity of the two embeddings.
    """

    walks: int = 4
    samples: int = 32
    seed: int = 0

    @cached_property
    def coins(self) -> np.ndarray:
        """Random bits that decide whether a walk advances, indexed by walk, step and symbol."""
        return (
            np.random.default_rng([self.seed, 0]).random(
                (self.walks, PERIOD, _ALPHABET_SIZE)
            )
            < 0.5
        )

    def sampled_steps(self, walk: int, output_length: int) -> np.ndarray:
        """Return the output positions sampled for the fingerprint."""
        change_steps, positions = self._reservoirs[walk]
        return positions[change_steps.searchsorted(output_length) - 1]

    def fingerprints(self, texts: list[str]) -> np.ndarray:
        """Return one row of fingerprint bytes per text. Empty texts get all zeros."""
        fingerprints = np.zeros((len(texts), self.walks, self.samples), np.uint8)
        order = sorted(
            (index for index, text in enumerate(texts) if text),
            key=lambda index: -len(texts[index]),
        )
        if order:
            encoded_texts = [encode_symbols(texts[index]) for index in order]
            for index, symbols, run_lengths in zip(
                order, encoded_texts, self._stays(encoded_texts), strict=True
            ):
                for walk, run_ends in enumerate(
                    run_lengths.cumsum(axis=1, dtype=np.int64)
                ):
                    steps = self.sampled_steps(walk, run_ends[-1])
                    # Add the step so that equal symbols sampled at different coordinates don't count as a match.
                    fingerprints[index, walk] = (
                        symbols[run_ends.searchsorted(steps, "right")] + steps
                    ) % (_ALPHABET_SIZE - 1) + 1
        return fingerprints.reshape(len(texts), self.walks * self.samples)

    @cached_property
    def _reservoirs(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each walk, the steps at which any sample is replaced, and all sample positions from each such step on.

        Each sample is a reservoir of size one that skips directly to its next replacement, as in jump consistent
        hashing (Lamping and Veach, 2014).
        """
        rng = np.random.default_rng([self.seed, 1])
        jumps = [np.zeros((self.walks, self.samples))]
        while jumps[-1].min() < _MAX_STEPS:
            jumps.append(
                np.minimum(
                    (jumps[-1] + 1) // (1 - rng.random(jumps[-1].shape)), _MAX_STEPS
                )
            )
        reservoirs = []
        for walk_jumps in np.stack(jumps, axis=-1).astype(np.int64):
            change_steps = np.unique(walk_jumps)
            positions = [
                sample_jumps[sample_jumps.searchsorted(change_steps, "right") - 1]
                for sample_jumps in walk_jumps
            ]
            reservoirs.append((change_steps, np.column_stack(positions)))
        return reservoirs

    @cached_property
    def _moves(self) -> np.ndarray:
        """A flat transition table from (walk, symbol, arrival step) to the arrival step at the next symbol."""
        advance_steps = np.where(
            np.tile(self.coins.transpose(0, 2, 1), 2), np.arange(2 * PERIOD), 2 * PERIOD
        )
        next_advance = np.minimum.accumulate(advance_steps[:, :, ::-1], axis=2)[
            :, :, ::-1
        ]
        return ((next_advance[:, :, :PERIOD] + 1) % PERIOD).astype(np.uint8).ravel()

    def _stays(self, encoded_texts: list[np.ndarray]) -> list[np.ndarray]:
        """Return, for each text, the number of steps each walk spends on each character.

        Texts must be sorted longest first. All texts and walks advance in lockstep, one character at a time, and
        are processed in tiles for memory locality.
        """
        tile_counts = np.array(
            [-(-len(symbols) // _TILE_SIZE) for symbols in encoded_texts]
        )
        tile_offsets = sizes_to_offsets(tile_counts)
        tiles = np.zeros((tile_offsets[-1], _TILE_SIZE), np.uint8)
        for symbols, offset in zip(encoded_texts, tile_offsets, strict=False):
            tiles[offset:].ravel()[: len(symbols)] = symbols
        run_lengths = np.empty((self.walks, *tiles.shape), np.uint8)
        walk_offsets = (
            np.arange(self.walks, dtype=np.int32)[:, None] * _ALPHABET_SIZE * PERIOD
        )
        last_steps = np.zeros((self.walks, len(encoded_texts)), np.uint8)
        lookup_transition = self._moves.take
        for tile_idx in range(tile_counts[0]):
            active_tiles = tile_offsets[:-1][tile_counts > tile_idx] + tile_idx
            table_offsets = (
                tiles[active_tiles].T.astype(np.int32, order="C")[:, None] * PERIOD
                + walk_offsets
            ).reshape(_TILE_SIZE, -1)
            steps = np.empty((_TILE_SIZE + 1, table_offsets.shape[1]), np.uint8)
            steps[0] = last_steps[:, : len(active_tiles)].ravel()
            for table_offset, current_step, next_step in zip(
                table_offsets, steps, steps[1:], strict=False
            ):
                lookup_transition(table_offset + current_step, None, next_step, "clip")
            steps = steps.reshape(_TILE_SIZE + 1, self.walks, len(active_tiles))
            run_lengths[:, active_tiles], last_steps = (
                np.diff(steps, axis=0).transpose(1, 2, 0),
                steps[-1],
            )
        run_lengths = run_lengths.reshape(self.walks, -1)
        return [
            run_lengths[:, offset * _TILE_SIZE :][:, : len(symbols)]
            for symbols, offset in zip(encoded_texts, tile_offsets, strict=False)
        ]


def encode_symbols(text: str) -> np.ndarray:
    """Encode each code point as one nonzero byte. Code points less than 255 apart never collide."""
    return (
        np.frombuffer(text.encode("utf-32-le"), "<u4") % (_ALPHABET_SIZE - 1) + 1
    ).astype(np.uint8)
