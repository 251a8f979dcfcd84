"""Hamming-distance search over 64-bit fingerprints, using an inverted index on (position, byte).

Fingerprints that differ in at most d bits share at least 8 - d bytes, so both appear in the posting list of
their first shared byte. Within a list, counting equal bytes prunes nearly all other pairs before the Hamming
distance is computed. An oversized list is intersected with the lists of later positions, on the next byte
that a matching pair must share, so lists stay short as the corpus grows without any loss of recall.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    greatest,
    least,
    pmod,
    sort_array,
    xxhash64,
)

from recoup.llm.batches import iter_bounded_slices, concat_ranges
from recoup.operators.components import DisjointSets
from recoup.operators.joins import lookup_join
from recoup.sources.workspace import materialize

FINGERPRINT_BYTES = 8
MAX_POSTING_LIST_LENGTH = 2_048

_POSTINGS_PER_BATCH = 16_384
_POSTING_LIST_KEYS = ["mask", "bytes"]


def find_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    max_length: int = MAX_POSTING_LIST_LENGTH,
) -> DataFrame:
    """Return edges (``a``, ``b``) that span the connected components of distinct fingerprints within ``max_distance``.

    Matching pairs in a posting list are reduced to one star per component, so a list has fewer edges than members.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(
            f"the distance must be below {FINGERPRINT_BYTES}, or close fingerprints need have no byte in common"
        )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["members"].value_lengths().to_numpy()
            for row_slice in iter_bounded_slices(lengths, _POSTINGS_PER_BATCH):
                yield _find_spanning_pairs(
                    batch["members"][row_slice].flatten().to_numpy(),
                    lengths[row_slice],
                    max_distance,
                )

    postings = reduce(
        DataFrame.unionByName,
        _build_posting_lists(
            fingerprints, FINGERPRINT_BYTES - max_distance, max_length
        ),
    )
    # Posting lists are expensive to process relative to their size, so stop AQE from coalescing the partitions.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    grouped_postings = postings.repartition(num_partitions, "list").groupBy("list")
    # Sort the members so that a retried task produces the same pairs.
    posting_lists = grouped_postings.agg(
        sort_array(collect_list("fingerprint")).alias("members")
    ).select("members")
    return (
        posting_lists.filter("size(members) > 1")
        .mapInArrow(find_edges, "a bigint, b bigint")
        .distinct()
    )


def _build_posting_lists(
    fingerprints: DataFrame, min_shared_bytes: int, max_length: int
) -> Iterator[DataFrame]:
    """Yield postings keyed by ``list``, a hash of selected byte positions and their values.

    Hash collisions are harmless: they only cause extra comparisons.
    """
    postings = fingerprints.selectExpr("fingerprint", "0L AS mask", "-1 AS position")
    for remaining_bytes in reversed(range(min_shared_bytes)):
        postings = (
            postings.selectExpr(
                "fingerprint",
                "mask",
                f"explode(sequence(position + 1, {FINGERPRINT_BYTES - 1 - remaining_bytes}))",
            )
            .selectExpr(
                "fingerprint",
                "mask | shiftleft(255L, 8 * col) AS mask",
                "col AS position",
            )
            .withColumn("bytes", expr("fingerprint & mask"))
        )
        oversized_lists = materialize(
            postings.groupBy(*_POSTING_LIST_KEYS)
            .count()
            .filter(col("count") > max_length)
        )
        if oversized_lists.isEmpty():
            yield postings.select(
                xxhash64(*_POSTING_LIST_KEYS).alias("list"), "fingerprint"
            )
            return
        postings_with_counts = materialize(
            lookup_join(postings, oversized_lists, _POSTING_LIST_KEYS, "left")
        )
        yield postings_with_counts.filter("count IS NULL").select(
            xxhash64(*_POSTING_LIST_KEYS).alias("list"), "fingerprint"
        )
        postings = postings_with_counts.filter("count IS NOT NULL")
    yield _tile_oversized_lists(postings, max_length)


def _tile_oversized_lists(postings: DataFrame, max_length: int) -> DataFrame:
    """Hash-partition oversized lists with no shared byte left to split on, and emit one tile per pair of buckets."""
    return (
        postings.withColumn("parts", ceil(2 * col("count") / max_length))
        .withColumn("own", pmod(xxhash64("fingerprint"), "parts"))
        .withColumn(
            "other", expr("explode(array_remove(sequence(0L, parts - 1), own))")
        )
        .select(
            xxhash64(
                *_POSTING_LIST_KEYS, least("own", "other"), greatest("own", "other")
            ).alias("list"),
            "fingerprint",
        )
    )


def _find_spanning_pairs(
    members: np.ndarray, lengths: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each flattened posting list, by increasing offset, and return (root, member) edges."""
    num_following = np.repeat(lengths - 1, lengths) - concat_ranges(
        np.zeros_like(lengths), lengths
    )
    components = DisjointSets(len(members))
    left = np.arange(len(members))
    for offset in range(1, lengths.max()):
        left = left[num_following[left] >= offset]
        diff_bits = (members[left] ^ members[offset:][left]).view(np.uint64)
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= FINGERPRINT_BYTES - max_distance)
        matches = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        components.unite(matches, matches + offset)
    is_non_root = components.root != np.arange(len(members))
    return pa.record_batch(
        {"a": members[components.root[is_non_root]], "b": members[is_non_root]}
    )
