"""Tests LSH forest nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from recoup.llm import queries
from recoup.llm.neighbours import measure_recall, find_nearest_neighbours
from recoup.llm.prefix_forest import LSHForest
from tests.llm.brute_force import nearest
from tests.support import rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def test_meets_recall_target_with_varying_norms_across_shards(spark):
    rng = np.random.default_rng(0)
    vectors = dict(
        enumerate(
            (
                rng.standard_normal((3_000, 16)) * rng.lognormal(0, 0.5, (3_000, 1))
            ).tolist()
        )
    )
    vectors_df = spark.createDataFrame(vectors.items(), VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id < 60")
    neighbours_df = find_nearest_neighbours(
        vectors_df, queries_df, k=10, shard_rows=1_100, block_rows=40
    ).cache()
    expected = {
        (query_id, neighbour_id): score
        for query_id in range(60)
        for neighbour_id, score in nearest(vectors, query_id, 10)
    }
    actual = {
        (query_id, neighbour_id): score
        for query_id, _, neighbour_id, score in rows(neighbours_df)
    }
    hits = [
        actual[pair] == pytest.approx(expected[pair])
        for pair in actual.keys() & expected.keys()
    ]
    assert all(hits) and len(hits) >= 0.9 * 600
    assert [row[:2] for row in rows(neighbours_df)] == [
        (query_id, rank) for query_id in range(60) for rank in range(1, 11)
    ]
    assert (
        measure_recall(neighbours_df, vectors_df, queries_df, k=10) == len(hits) / 600
    )


def test_search_scans_few_candidates_on_clustered_data(monkeypatch):
    rng = np.random.default_rng(1)
    candidate_counts = []
    original_ascend = LSHForest._ascend
    vectors = rng.standard_normal((100, 32)).repeat(
        50, axis=0
    ) + 0.2 * rng.standard_normal((5_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    def ascend_spy(*args):
        for depth, candidates in original_ascend(*args):
            candidate_counts.append(len(candidates))
            yield depth, candidates

    monkeypatch.setattr(LSHForest, "_ascend", ascend_spy)
    query_ids = np.arange(0, 5_000, 50)
    results = LSHForest(np.arange(5_000), vectors, trees=16, seed=0).search(
        query_ids, vectors[query_ids], 5, 0.9
    )
    assert all((ids // 50 == cluster).all() for cluster, (ids, _) in enumerate(results))
    assert sum(candidate_counts) < 0.02 * len(query_ids) * 5_000


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (3, [2.0, -1.0]),
        (3, [0.5, 9.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])],
        VECTORS_SCHEMA,
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["score", "rank", "shard", "query_id"], lit("extra"))
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1 OR vec_id >= 10 OR vec_id IS NULL")
    )
    assert rows(neighbours_df) == [(1, 1, 3, 2.0), (1, 2, 5, 2.0), (1, 3, 4, -1.0)]
    assert (
        rows(find_nearest_neighbours(vectors_df.limit(0), vectors_df))
        == rows(find_nearest_neighbours(vectors_df, vectors_df.limit(0)))
        == []
    )


def test_returns_smallest_ids_among_duplicate_vectors(spark):
    vectors_df = (
        spark.range(900).toDF("vec_id").withColumn("embedding", lit([0.5, 2.0]))
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1"), k=3, shard_rows=400
    )
    assert rows(neighbours_df) == [(1, 1, 0, 4.25), (1, 2, 2, 4.25), (1, 3, 3, 4.25)]


def test_job_meets_recall_target(spark, large_dir):
    vectors_df = queries.read_corpus_table(spark, large_dir, "embeddings")
    neighbours_df = queries.embedding_neighbours(spark, large_dir)
    assert (
        measure_recall(neighbours_df, vectors_df, vectors_df.filter("vec_id % 20 = 0"))
        >= 0.9
    )
