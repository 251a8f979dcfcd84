"""Find the repeated paths in a corpus's de Bruijn graph and locate their occurrences.

Each window of k words is an edge from its first k - 1 words to its last k - 1, and each document is a walk.
An edge occurrence is identified by its position (``key``, ``start``). A path is non-branching at a node if every
occurrence of the incoming edge is followed by the outgoing edge, and every occurrence of the outgoing edge is
preceded by the incoming one. Each endpoint of an edge is therefore identified by a node hash: the sum of the
hashed positions at which the edge's occurrences pass through it. Two edges chain exactly when these hashes match.

A walk that enters a non-branching path must traverse all of it. The occurrences of the first edge therefore
locate every occurrence of the path, and a passage of any length is compacted to a single row.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lead, octet_length
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from recoup.functions.scrambling import splitmix64
from recoup.llm.batches import (
    iter_bounded_slices,
    byte_sizes,
    sizes_to_offsets,
    concat_ranges,
)
from recoup.llm.packets import pack_columns, unpack_columns
from recoup.operators.joins import lookup_join
from recoup.sources.workspace import materialize, materialized

TEXT_BYTES_PER_BUCKET = 4 << 20
FAN_OUT = 1_000

_PACKET_SCHEMA = "bucket bigint, firsts binary, sums binary, others binary"
_OCCURRENCE_SCHEMA = pa.schema(
    {
        "edge": "int64",
        "key": "int64",
        "start": "int32",
        "source": "int64",
        "target": "int64",
    }
)
_WORDS_PER_BATCH = 4_096


def find_repeated_paths(
    texts: DataFrame, k: int, text_bytes_per_bucket: int = TEXT_BYTES_PER_BUCKET
) -> DataFrame:
    """Return ``key, start, n_words`` for every occurrence of each maximal non-branching path of repeated edges.

    ``texts`` must have a unique ``key`` and a binary ``text``. Edges are identified by hash, so callers must
    still compare the words of two occurrences to rule out collisions.
    """
    with materialized(
        _find_repeated_occurrences(texts, k, text_bytes_per_bucket)
    ) as edge_occurrences_df:
        paths_df = materialize(
            _compact_paths(edge_occurrences_df.where("source IS NOT NULL"))
        )
        path_occurrences_df = lookup_join(
            edge_occurrences_df.select("edge", "key", "start"), paths_df, ["edge"]
        )
        return materialize(
            path_occurrences_df.select(
                "key", "start", (col("edges") + k - 1).alias("n_words")
            )
        )


def _compact_paths(edges_df: DataFrame) -> DataFrame:
    """Return each path's first ``edge`` and its length in ``edges``, given the first occurrence of each edge.

    Joining the edges on their nodes leaves the two endpoints of each path unmatched. First occurrences along a
    path are consecutive, so the path ends at the next endpoint in the same document and no traversal is needed.
    """
    outgoing_df = edges_df.selectExpr("source AS node", "key", "start AS place", "edge")
    incoming_df = edges_df.selectExpr(
        "target AS node", "key", "start + 1 AS place", "true AS is_reached"
    )
    endpoints_df = outgoing_df.join(
        incoming_df, ["node", "key", "place"], "full"
    ).where("edge IS NULL OR is_reached IS NULL")
    next_endpoint = lead("place").over(
        Window.partitionBy("key").orderBy("place", isnotnull("edge"))
    )
    return endpoints_df.select(
        "edge", (next_endpoint - col("place")).alias("edges")
    ).where("edge IS NOT NULL")


def _find_repeated_occurrences(
    texts: DataFrame, k: int, text_bytes_per_bucket: int
) -> DataFrame:
    """Return all occurrences of repeated edges. Only an edge's first occurrence has ``source`` and ``target`` set.

    Most edges occur once and are dropped at their bucket, so they are shuffled in packed form at about ten bytes
    each. Each sender writes to at most ``FAN_OUT`` buckets to keep packets from getting too small. With more
    buckets than that, the shuffle has multiple stages: a sender targets a range of ``stride`` buckets, and one
    bucket in that range forwards the packet's contents.
    """
    num_buckets = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // text_bytes_per_bucket + 1
    strides = [-(-num_buckets // FAN_OUT)]
    while strides[-1] > 1:
        strides.append(-(-strides[-1] // FAN_OUT))

    def build_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty = np.empty((3, 0), np.int64)
        for batch in batches:
            for row_slice in iter_bounded_slices(byte_sizes(batch["text"])):
                if (occurrences := _extract_edge_occurrences(batch[row_slice], k)).size:
                    yield _Tally.of(occurrences, empty, empty).packets(
                        num_buckets, strides[0]
                    )

    def make_forwarder(stride: int) -> Callable[[pa.Table], pa.Table]:
        return lambda group: pa.table(
            _Tally.unpacked(group).packets(num_buckets, stride)
        )

    # Sort so that a retried task produces the same slices, since some of its packets may already have been consumed.
    packets_df = (
        texts.select("key", "text")
        .sortWithinPartitions("key")
        .mapInArrow(build_packets, _PACKET_SCHEMA)
    )
    for stride in strides[1:]:
        packets_df = packets_df.groupBy("bucket").applyInArrow(
            make_forwarder(stride), _PACKET_SCHEMA
        )
    return packets_df.groupBy("bucket").applyInArrow(
        lambda group: _Tally.unpacked(group).repeated_visits(),
        from_arrow_schema(_OCCURRENCE_SCHEMA),
    )


class _Tally(NamedTuple):
    """A partial aggregate of edge occurrences, stored as (edge, key, start) columns.

    An edge's bucket needs only its first occurrence and, if it is ``repeated``, the ``sums`` of the node hashes of
    its other occurrences (``others``). This bounds skew: even an edge that makes up the entire corpus sends only
    one entry per sender to its bucket.
    """

    firsts: np.ndarray
    repeated: np.ndarray
    sums: np.ndarray
    others: np.ndarray

    @classmethod
    def of(
        cls, occurrences: np.ndarray, sums_by_edge: np.ndarray, others: np.ndarray
    ) -> "_Tally":
        edge_ids = (
            pa.array(np.concatenate([occurrences[0], sums_by_edge[0]]))
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_repeated = np.bincount(edge_ids) > 1
        edge_ids, sum_edge_ids = np.split(edge_ids, [occurrences.shape[1]])
        repeated_idx = np.flatnonzero(is_repeated[edge_ids])
        repeated_idx = repeated_idx[
            np.lexsort((occurrences[2, repeated_idx], occurrences[1, repeated_idx]))
        ]
        first_idx = np.unique(edge_ids[repeated_idx], return_index=True)[1]
        later_idx = np.delete(repeated_idx, first_idx)
        sums = np.zeros((2, len(is_repeated)), np.int64)
        group_ids = np.concatenate([edge_ids[later_idx], sum_edge_ids])
        for total, terms in zip(
            sums,
            np.hstack(
                [_compute_node_hashes(occurrences[:, later_idx]), sums_by_edge[1:]]
            ),
            strict=True,
        ):
            np.add.at(total, group_ids, terms)
        others = np.hstack([others, occurrences[:, later_idx]])
        return cls(
            np.delete(occurrences, later_idx, axis=1),
            occurrences[:, repeated_idx[first_idx]],
            sums[:, is_repeated],
            others,
        )

    @classmethod
    def unpacked(cls, packets: pa.Table) -> "_Tally":
        return cls.of(
            *(unpack_columns(packets[name], 3) for name in ("firsts", "sums", "others"))
        )

    def packets(self, num_buckets: int, stride: int) -> pa.RecordBatch:
        """Serialize to one row per destination bucket. ``others`` are known repeats, so they can go to any bucket."""
        sender_hash = int(
            splitmix64(np.concatenate([self.firsts[1], self.others[1]])).sum()
        )

        def assign_buckets(hashes: np.ndarray) -> np.ndarray:
            return hashes % num_buckets // stride * stride + sender_hash % stride

        salts = (
            splitmix64(self.others[1] + self.others[2] // _WORDS_PER_BATCH) % FAN_OUT
        )
        payloads = {
            "firsts": pack_columns(self.firsts, assign_buckets(self.firsts[0])),
            "sums": pack_columns(
                np.vstack([self.repeated[0], self.sums]),
                assign_buckets(self.repeated[0]),
            ),
            "others": pack_columns(
                self.others, assign_buckets(splitmix64(salts, seed=sender_hash))
            ),
        }
        bucket_ids = sorted(set().union(*payloads.values()))
        columns = {
            name: pa.array(map(packets.get, bucket_ids), pa.binary())
            for name, packets in payloads.items()
        }
        return pa.record_batch({"bucket": bucket_ids, **columns})

    def repeated_visits(self) -> pa.Table:
        null_hashes = pa.nulls(self.others.shape[1], pa.int64())
        node_hashes = (
            pa.chunked_array([hashes, null_hashes])
            for hashes in self.sums + _compute_node_hashes(self.repeated)
        )
        return pa.table(
            [*np.hstack([self.repeated, self.others]), *node_hashes],
            schema=_OCCURRENCE_SCHEMA,
        ).sort_by("edge")


def _extract_edge_occurrences(batch: pa.RecordBatch, k: int) -> np.ndarray:
    word_hashes = [
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
        for text in batch["text"].to_pylist()
    ]
    word_counts = np.array([len(doc_hashes) for doc_hashes in word_hashes])
    window_counts = np.maximum(word_counts - k + 1, 0)
    hashes = _window_hashes(np.concatenate([*word_hashes, np.zeros(k, np.uint64)]), k)
    keys = np.repeat(batch["key"].to_numpy(), window_counts)
    return np.stack(
        [
            hashes[concat_ranges(sizes_to_offsets(word_counts)[:-1], window_counts)],
            keys,
            concat_ranges(np.zeros_like(window_counts), window_counts),
        ]
    )


def _window_hashes(words: np.ndarray, k: int) -> np.ndarray:
    return np.einsum(
        "ij,j->i",
        sliding_window_view(words, k),
        splitmix64(np.arange(k)) | np.uint64(1),
    ).view(np.int64)


def _compute_node_hashes(occurrences: np.ndarray) -> np.ndarray:
    """Return each occurrence's contribution to the source and target node hashes of its edge."""
    positions = splitmix64(occurrences[1]) + occurrences[2].astype(np.uint64)
    return np.stack([splitmix64(positions), splitmix64(positions + np.uint64(1))]).view(
        np.int64
    )
