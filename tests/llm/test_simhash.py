"""Compare SimHash fingerprints with a reference implementation, and the byte index with an all-pairs search."""

import random

import pytest

from recoup.llm import queries
from recoup.llm.byte_index import find_similar_fingerprints
from recoup.llm.simhash import drop_near_duplicates, simhash_components
from tests.llm.brute_force import find_connected_components, simhash
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_nulls_first,
    create_edge_case_documents_df,
    load_document_rows,
)
from tests.support import create_df_from_tuples, rows


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize(("max_distance", "max_length"), [(4, 2_048), (4, 20), (7, 20)])
def test_index_components_match_all_pairs_search(spark, max_distance, max_length):
    rng = random.Random(max_length)

    def flip_bits(value, byte_indices):
        return value ^ sum(
            1 << 8 * byte_index + rng.randrange(8) for byte_index in byte_indices
        )

    centres = [rng.getrandbits(64) for _ in range(150)]
    # Each flipped bit is in a different byte, so a pair shares exactly the guaranteed number of bytes, or one fewer.
    neighbours = [
        flip_bits(centre, rng.sample(range(8), max_distance + i % 2))
        for i, centre in enumerate(centres)
    ]
    dense_cluster = [
        flip_bits(flip_bits(centres[0], (1, 3, 6, 7)), (1, 3, 6, 7)) for _ in range(150)
    ]
    fingerprints = sorted(
        {value - 2**63 for value in centres + neighbours + dense_cluster}
    )
    fingerprints_df = create_df_from_tuples(
        spark, {"fingerprint": "bigint"}, [(value,) for value in fingerprints]
    )
    edges = set(
        map(
            frozenset,
            rows(find_similar_fingerprints(fingerprints_df, max_distance, max_length)),
        )
    )
    expected = find_connected_components(
        fingerprints, lambda left, right: distance(left, right) <= max_distance
    )
    assert (
        find_connected_components(fingerprints, lambda *pair: set(pair) in edges)
        == expected
    )


def test_edge_case_components_match_brute_force(spark, no_broadcasts):
    actual = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in rows(
            simhash_components(create_edge_case_documents_df(spark))
        )
    ]
    fingerprints = [simhash(text) for _, text in EDGE_CASE_ROWS]
    component_roots = find_connected_components(
        fingerprints, lambda left, right: distance(left, right) <= 4
    )
    assert sort_nulls_first(actual) == sort_nulls_first(
        (row[0], fingerprints[i], EDGE_CASE_ROWS[component_roots[i]][0])
        for i, row in enumerate(EDGE_CASE_ROWS)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    documents_df = create_edge_case_documents_df(spark)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert [doc_id for (doc_id,) in rows(deduplicated_df.select("doc_id"))] == [
        None,
        0,
        3,
        4,
        5,
        6,
        7,
        9,
        20,
        22,
        22,
    ]


def test_empty_input_returns_no_groups(spark):
    assert rows(simhash_components(create_documents_df(spark, []))) == []


def test_job_matches_brute_force(spark, small_dir):
    doc_ids, texts = zip(*load_document_rows(spark, small_dir), strict=True)
    fingerprints = list(map(simhash, texts))
    component_roots = find_connected_components(
        fingerprints, lambda left, right: distance(left, right) <= 4
    )
    expected = [
        (doc_id, f"{fingerprints[i]:016x}", doc_ids[component_roots[i]])
        for i, doc_id in enumerate(doc_ids)
    ]
    assert rows(queries.near_duplicate_groups(spark, small_dir)) == expected
