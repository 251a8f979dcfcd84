"""Near-duplicate detection by edit distance: embed texts, find candidates with bit-sampling LSH, then verify them.

This follows EmbedJoin (Zhang and Zhang, 2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    get,
    length,
    levenshtein,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)

from recoup.functions.scrambling import splitmix64
from recoup.llm.batches import sliced_udf, build_struct_array
from recoup.llm.documents import KeyedDocuments, sanitize_utf8, with_struct_fields
from recoup.llm.edit_embedding import EditEmbedding
from recoup.operators.components import connected_components
from recoup.operators.joins import lookup_join
from recoup.sources.workspace import materialize

MAX_EDITS = 8

# The embedding is vectorized across texts, so it is only efficient on large batches.
_SLICE_BYTES = 32 << 20
_BAND_BITS = 64


@dataclass(frozen=True)
class Fingerprinter:
    """An embedding with ``bands_per_walk`` LSH bands per walk. Each band samples 64 bits from a few of its bytes."""

    embedding: EditEmbedding = EditEmbedding()
    bands_per_walk: int = 4
    bytes_per_band: int = 10

    @cached_property
    def _band_bits(self) -> np.ndarray:
        rng = np.random.default_rng([self.embedding.seed, 2])
        num_samples = self.embedding.samples
        walks = np.arange(self.embedding.walks).repeat(self.bands_per_walk)
        band_bytes = [
            walk * num_samples
            + rng.choice(num_samples, (self.bytes_per_band, 1), replace=False)
            for walk in walks
        ]
        return np.concatenate(
            [
                rng.choice((8 * byte_idx + range(8)).ravel(), _BAND_BITS, replace=False)
                for byte_idx in band_bytes
            ]
        )

    def bands(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return one hash per band for each fingerprint, combining the band's index and its sampled bits."""
        bits = np.packbits(
            np.unpackbits(fingerprints, axis=1).take(self._band_bits, axis=1), axis=1
        ).view(np.uint64)
        return (bits ^ splitmix64(np.arange(bits.shape[1]))).view(np.int64)

    def describe(self, texts: pa.Array) -> pa.Array:
        fingerprints = self.embedding.fingerprints(texts.to_pylist())
        return build_struct_array(
            fingerprint=_to_hex(fingerprints), bands=list(self.bands(fingerprints))
        )

    def compare(self, texts: pa.StructArray) -> pa.Array:
        """Compare the first field of each row with the remaining fields. Each distinct text is embedded only once."""
        encoded = pa.concat_arrays(texts.flatten()).dictionary_encode()
        base_idx, *other_indices = encoded.indices.to_numpy().reshape(-1, len(texts))
        fingerprints = self.embedding.fingerprints(encoded.dictionary.to_pylist())
        bands = self.bands(fingerprints)
        fields = {"fingerprint": _to_hex(fingerprints[base_idx])}
        for name, other_idx in zip(texts.type.names[1:], other_indices, strict=True):
            fields[f"{name}_fingerprint"] = _to_hex(fingerprints[other_idx])
            fields[f"near_{name}"] = (
                fingerprints[base_idx] == fingerprints[other_idx]
            ).mean(axis=1)
            fields[f"{name}_shares_band"] = (bands[base_idx] == bands[other_idx]).any(
                axis=1
            )
        return build_struct_array(**fields)


DEFAULT_FINGERPRINTER = Fingerprinter()


def with_fingerprints(
    documents_df: DataFrame, fingerprinter: Fingerprinter = DEFAULT_FINGERPRINTER
) -> DataFrame:
    """Add a hex ``fingerprint`` of each full text and its LSH ``bands``. Null or empty text gets a zero fingerprint."""
    fingerprint_udf = sliced_udf(
        fingerprinter.describe,
        "fingerprint string, bands array<bigint>",
        _SLICE_BYTES // 2,
    )
    return with_struct_fields(documents_df, fingerprint_udf(sanitize_utf8()))


def compare_texts(
    df: DataFrame,
    other_cols: Sequence[str],
    max_edits: int = MAX_EDITS,
    fingerprinter: Fingerprinter = DEFAULT_FINGERPRINTER,
) -> DataFrame:
    """Compare ``text`` with other text columns in the same row, such as earlier revisions. Null is treated as empty.

    Adds ``fingerprint`` and, for each column X in ``other_cols``:

    - ``X_fingerprint``: the fingerprint of X.
    - ``near_X``: the fraction of bytes that match between the two fingerprints.
    - ``X_shares_band``: whether the two texts share an LSH band.
    - ``X_edits``: the exact edit distance, or null if no band is shared or the distance exceeds ``max_edits``.
    """
    fields = [
        f"`{name}_fingerprint` string, `near_{name}` double, `{name}_shares_band` boolean"
        for name in other_cols
    ]
    compare_udf = sliced_udf(
        fingerprinter.compare, ", ".join(["fingerprint string", *fields]), _SLICE_BYTES
    )
    compared_df = with_struct_fields(
        df,
        compare_udf(
            struct(*(sanitize_utf8(name).alias(name) for name in ("text", *other_cols)))
        ),
    )
    return compared_df.withColumns(
        {
            f"{name}_edits": when(
                col(f"{name}_shares_band"),
                _bounded_edit_distance("text", name, max_edits),
            )
            for name in other_cols
        }
    )


def cluster_by_edit_distance(
    documents_df: DataFrame,
    max_edits: int = MAX_EDITS,
    fingerprinter: Fingerprinter = DEFAULT_FINGERPRINTER,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its connected component of near-duplicates.

    Two texts are connected if they share a band and are at most ``max_edits`` edits apart. Exact duplicates,
    including null and empty texts, are first reduced to one representative. Each bucket's members are then
    verified against its lowest node, which resolves large groups of near-duplicates in linear time. Members still
    outside that node's component are verified against the rest of the bucket, so no connection is missed.
    """
    texts_df = KeyedDocuments.of(documents_df).texts
    hashed_df = with_fingerprints(texts_df, fingerprinter).withColumn(
        "digest", unhex(sha2(sanitize_utf8(), 256))
    )
    hashed_df = materialize(
        hashed_df.withColumn("chars", length(sanitize_utf8())).drop(
            "text", "fingerprint"
        )
    )
    representatives_df = materialize(
        hashed_df.groupBy("digest").agg(F.min("key").alias("node"))
    )
    members_df = lookup_join(hashed_df, representatives_df, ["digest"])
    postings_df = materialize(
        members_df.filter("key = node").select(
            "node", "chars", explode("bands").alias("band")
        )
    )
    buckets_df = (
        postings_df.groupBy("band")
        .agg(F.min("node").alias("lowest"), count("*").alias("size"))
        .filter("size > 1")
    )
    postings_df = materialize(
        lookup_join(postings_df, materialize(buckets_df), ["band"])
    )

    edges_df = _verify_pairs(
        postings_df.selectExpr("lowest AS a", "node AS b"), texts_df, max_edits
    )
    candidates_df = _find_candidate_pairs(
        postings_df, connected_components(edges_df), max_edits
    )
    edges_df = edges_df.union(_verify_pairs(candidates_df, texts_df, max_edits))
    members_df = materialize(
        _with_component(members_df, connected_components(edges_df)).select(
            "doc_id", "component"
        )
    )
    clusters_df = materialize(
        members_df.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    )
    return lookup_join(members_df, clusters_df, ["component"]).drop("component")


def _find_candidate_pairs(
    postings_df: DataFrame, components_df: DataFrame, max_edits: int
) -> DataFrame:
    """Return pairs of nodes that share a bucket but belong to different components.

    At least one node in each pair is outside the component of the bucket's lowest node. Text length is also part
    of the join key, because connected texts differ in length by at most ``max_edits``.
    """
    labeled_df = materialize(_with_component(postings_df, components_df))
    main_components_df = labeled_df.filter("node = lowest").select("band", "component")
    unmatched_df = materialize(
        labeled_df.join(main_components_df, ["band", "component"], "left_anti")
    )
    unmatched_df = unmatched_df.withColumn(
        "chars", explode(sequence(col("chars") - max_edits, col("chars") + max_edits))
    )
    pairs_df = unmatched_df.alias("stray").join(
        labeled_df.alias("other"), ["band", "chars"]
    )
    pairs_df = pairs_df.filter("stray.component <> other.component")
    return pairs_df.selectExpr(
        "least(stray.node, other.node) AS a", "greatest(stray.node, other.node) AS b"
    )


def _verify_pairs(
    pairs_df: DataFrame, texts_df: DataFrame, max_edits: int
) -> DataFrame:
    pairs_df = materialize(pairs_df.filter("a <> b").distinct())
    pair_texts_df = materialize(
        texts_df.join(
            pairs_df.selectExpr("explode(array(a, b)) AS key").distinct(),
            "key",
            "left_semi",
        )
    )
    for side in ("a", "b"):
        pairs_df = lookup_join(
            pairs_df,
            pair_texts_df.selectExpr(f"key AS {side}", f"text AS text_{side}"),
            [side],
        )
    return materialize(
        pairs_df.filter(
            _bounded_edit_distance("text_a", "text_b", max_edits).isNotNull()
        ).select("a", "b")
    )


def _with_component(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    return lookup_join(nodes_df, components_df, ["node"], "left").withColumn(
        "component", coalesce("component", "node")
    )


def _bounded_edit_distance(left_col: str, right_col: str, max_edits: int) -> Column:
    """Return the edit distance, or null if it exceeds ``max_edits``. Avoids ``nullif``, which evaluates it twice."""
    distance = levenshtein(sanitize_utf8(left_col), sanitize_utf8(right_col), max_edits)
    return get(array_remove(array(distance), -1), 0)


def _to_hex(fingerprints: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in fingerprints]
