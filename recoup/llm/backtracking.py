"""Exact BPE encoding by backtracking instead of applying merges (van Antwerpen and Neubeck, 2024).

A sequence of pieces is a text's BPE encoding if and only if every adjacent pair, encoded in isolation, yields
the same pair. The encoder greedily takes the longest piece compatible with the previous one, and backtracks
when there is none. Each position is reachable by only one path and is never revisited after it fails.
"""

import struct

import ahocorasick

from recoup.llm.piece_model import SentencePieceModel

MAX_CACHED_PAIRS = 500_000


class BacktrackingEncoder:
    """BPE encoder backed by an Aho-Corasick automaton and a map from each piece to its longest proper prefix piece."""

    def __init__(self, model: SentencePieceModel):
        self._scores = model.scores
        if not set("".join(model.ids)) <= model.ids.keys():
            raise ValueError("every character of a piece must be a piece itself")
        # A piece can only appear in an encoding if merging its own characters produces it.
        reachable = {
            piece: token_id
            for piece, token_id in model.ids.items()
            if self.merged(piece) == [piece]
        }
        self._packed = {
            piece: struct.pack("<I", token_id) for piece, token_id in reachable.items()
        }
        self._packed_bytes = {
            byte: struct.pack("<I", token_id)
            for byte, token_id in model.byte_ids.items()
        }
        self._shorter: dict[str, str] = {}
        self._automaton = ahocorasick.Automaton()
        for piece in reachable:
            self._automaton.add_word(piece, piece)
            self._shorter.update(
                (piece, piece[:length])
                for length in range(1, len(piece))
                if piece[:length] in reachable
            )
        self._automaton.make_automaton()
        self._compatible: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Run naive BPE on a short text: repeatedly merge the highest-scoring adjacent pair, leftmost first."""
        pieces = list(text)
        while True:
            pairs = enumerate(map(str.__add__, pieces, pieces[1:]))
            candidates = [
                (-self._scores[pair], index, pair)
                for index, pair in pairs
                if pair in self._scores
            ]
            if not candidates:
                return pieces
            _, index, pair = min(candidates)
            pieces[index : index + 2] = [pair]

    def encode(self, text: str) -> bytes:
        """Encode text as packed token IDs, using byte fallback for out-of-vocabulary characters."""
        packed_ids = self._packed
        return b"".join(
            [packed_ids.get(piece) or self._spelt(piece) for piece in self.pieces(text)]
        )

    def pieces(self, text: str) -> list[str]:
        longest_match = [*text, None]
        for last_index, piece in self._automaton.iter(text):
            longest_match[last_index + 1 - len(piece)] = piece
        failed_bitset = bytearray(len(text) // 8 + 1)
        stack: list[str] = []
        position, piece = 0, longest_match[0]
        while position < len(text):
            if piece is None:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                position -= len(stack[-1])
                piece = self._shorter.get(stack.pop())
                continue
            end = position + len(piece)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and (
                not stack or self._are_compatible(stack[-1], piece)
            ):
                stack.append(piece)
                position, piece = end, longest_match[end]
            else:
                piece = self._shorter.get(piece)
        return stack

    def _are_compatible(self, left: str, right: str) -> bool:
        is_compatible = self._compatible.get((left, right))
        if is_compatible is None:
            if len(self._compatible) >= MAX_CACHED_PAIRS:
                self._compatible.clear()
            is_compatible = self._compatible[left, right] = self.merged(
                left + right
            ) == [left, right]
        return is_compatible

    def _spelt(self, character: str) -> bytes:
        return b"".join(map(self._packed_bytes.__getitem__, character.encode()))
