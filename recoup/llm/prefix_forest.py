"""An LSH forest (Bawa, Condie and Ganesan, 2005) for maximum inner product search within one shard of vectors."""

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np

from recoup.llm.batches import concat_ranges

HASH_BITS = 32

_ROWS_PER_BATCH = 512


class LSHForest:
    """An LSH index that stores each tree as a sorted array of hashes, so a hash prefix maps to a contiguous range.

    Hashes have one bit per random hyperplane. Vectors are augmented with an extra coordinate that equalises their
    norms, which reduces maximum inner product search to angular search (Neyshabur and Srebro, 2015).
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int):
        self._ids, self._vectors = ids, vectors
        self._planes = np.random.default_rng(seed).standard_normal(
            (trees, vectors.shape[1] + 1, HASH_BITS), np.float32
        )
        norms = np.hypot.reduce(np.abs(vectors), axis=1)
        self._longest = norms.max()
        self._coarse = (vectors / self._longest).astype(np.float32)
        hashes = self._hashes(
            np.column_stack([self._coarse, np.sqrt(1 - (norms / self._longest) ** 2)])
        )
        self._rows = np.argsort(hashes, axis=1).astype(np.int32)
        self._sorted = np.take_along_axis(hashes, self._rows, axis=1)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        recall: float,
        rank_bound: int | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and inner products of the top ``k`` candidates for each query.

        Each of the true top ``rank_bound`` neighbours (default ``k``) is retrieved with probability at least ``recall``.
        """
        norms = np.hypot.reduce(np.abs(queries), axis=1)
        unit_queries = (queries / norms[:, None]).astype(np.float32)
        prefix_ranges = chain.from_iterable(
            map(self._descend, _iter_batches(np.pad(unit_queries, ((0, 0), (0, 1)))))
        )
        for query_id, query, unit_query, ranges in zip(
            query_ids, queries, unit_queries, prefix_ranges, strict=True
        ):
            rows = np.empty(0, int)
            cosines = np.empty(0, np.float32)
            for depth, new_rows in self._ascend(*ranges, self._ids == query_id):
                new_cosines = (
                    self._coarse.take(batch, axis=0) @ unit_query
                    for batch in _iter_batches(new_rows)
                )
                rows, cosines = self._contenders(
                    np.concatenate([rows, new_rows]),
                    np.concatenate([cosines, *new_cosines]),
                    k,
                )
                if (
                    len(rows) >= k
                    and self._chance_of_meeting(
                        np.sort(cosines)[-(rank_bound or k)], depth
                    )
                    >= recall
                ):
                    break
            ids = self._ids[rows]
            scores = np.einsum("ij,j->i", self._vectors[rows], query)
            top_k = np.lexsort((ids, -scores))[:k]
            yield ids[top_k], scores[top_k]

    def _contenders(
        self, rows: np.ndarray, cosines: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the top ``k`` candidates by float32 cosine, plus any within rounding error of the k-th best."""
        if len(rows) <= k:
            return rows, cosines
        tolerance = 2 * (self._coarse.shape[1] + 2) * np.finfo(np.float32).eps
        is_candidate = cosines >= np.partition(cosines, -k)[-k] - tolerance
        return rows[is_candidate], cosines[is_candidate]

    def _hashes(self, unit_vectors: np.ndarray) -> np.ndarray:
        unit_vectors = unit_vectors.astype(np.float32)
        return np.array(
            [
                np.packbits(unit_vectors @ planes > 0).view(">u4")
                for planes in self._planes
            ],
            np.uint32,
        )

    def _descend(
        self, unit_queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Return, for each query, the ranges of sorted hashes that share its prefix, indexed by prefix length and tree."""
        suffix_masks = np.array(
            [2 ** (HASH_BITS - depth) - 1 for depth in range(HASH_BITS + 1)], np.uint32
        )
        trees = list(
            zip(self._sorted, self._hashes(unit_queries)[:, :, None], strict=True)
        )
        starts = [
            np.searchsorted(tree, hashes & ~suffix_masks).astype(np.int32)
            for tree, hashes in trees
        ]
        stops = [
            np.searchsorted(tree, hashes | suffix_masks, "right").astype(np.int32)
            for tree, hashes in trees
        ]
        return zip(np.stack(starts, axis=-1), np.stack(stops, axis=-1), strict=True)

    def _ascend(
        self, starts: np.ndarray, stops: np.ndarray, visited: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse all trees in lockstep from the longest prefix match to the root, yielding each depth and its new rows."""
        tree_offsets = np.tile(np.arange(len(self._rows)) * len(self._ids), 2)
        low = high = starts[-1]
        for depth in np.flatnonzero(np.diff((stops - starts).sum(axis=1), append=0))[
            ::-1
        ]:
            range_starts = np.concatenate([starts[depth], high])
            next_visited = visited.copy()
            next_visited[
                self._rows.take(
                    concat_ranges(
                        tree_offsets + range_starts,
                        np.concatenate([low, stops[depth]]) - range_starts,
                    )
                )
            ] = True
            yield depth, np.flatnonzero(next_visited ^ visited)
            low = starts[depth]
            high = stops[depth]
            visited = next_visited

    def _chance_of_meeting(self, cosine: float, depth: int) -> float:
        """Return the probability that a vector at this cosine to the query collides on ``depth`` prefix bits in any tree."""
        bit_collision_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
        return 1 - (1 - bit_collision_prob**depth) ** len(self._rows)


def _iter_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _ROWS_PER_BATCH]
        for start in range(0, len(rows), _ROWS_PER_BATCH)
    )
