"""Near-duplicate detection with SimHash (Charikar, 2002), based on the Hamming distance between fingerprints."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from xxhash import xxh64_intdigest

from recoup.llm.batches import sliced_udf
from recoup.llm.byte_index import find_similar_fingerprints
from recoup.llm.documents import KeyedDocuments, text_bytes
from recoup.operators.components import connected_components
from recoup.operators.joins import lookup_join
from recoup.sources.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the bigint fingerprint of ``text``: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one shingle is
    treated as a single shingle. A null text, or one with no words, has fingerprint zero.
    """

    def fingerprint_text(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(words[offset:] for offset in range(min(shingle_words, len(words)))),
                strict=False
            ),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(fingerprint_text, texts.to_pylist())), np.int64)
        )

    return sliced_udf(fingerprint_batch, "bigint")(text_bytes())


def simhash_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Each distinct fingerprint is indexed once.
    Rows with a null or duplicate id are connected like any other; a component with only null ids has a null id.
    """
    fingerprints = materialize(
        documents.select("doc_id", simhash(shingle_words).alias("fingerprint"))
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest"))
    )
    components = connected_components(find_similar_fingerprints(distinct, max_distance))
    labelled = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "fingerprint"))
    )
    min_ids = materialize(
        labelled.groupBy("component").agg(F.min("lowest").alias("component_id"))
    )
    component_ids = lookup_join(labelled, min_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(
        fingerprints, materialize(component_ids), ["fingerprint"]
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per connected component, with all its columns, choosing the smallest id (nulls last)."""
    keyed = KeyedDocuments.of(documents)
    components = simhash_components(
        keyed.texts.selectExpr("key AS doc_id", "text"), shingle_words, max_distance
    )
    duplicates = components.filter("doc_id <> component_id").selectExpr("doc_id AS key")
    return keyed.joined(materialize(duplicates), "left_anti")
