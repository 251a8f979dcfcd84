"""Approximate nearest neighbour search by inner product, using one LSH forest per shard of vectors."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from recoup.llm.prefix_forest import LSHForest
from recoup.sources.workspace import materialize

# (shard ids, shard vectors, query ids, query vectors) -> the top ids and scores for each query.
SearchFn = Callable[
    [np.ndarray, np.ndarray, np.ndarray, np.ndarray],
    Iterator[tuple[np.ndarray, np.ndarray]],
]

SHARD_ROWS = 32_768
BLOCK_ROWS = 32_768

# Smaller query blocks barely amortise the cost of building a forest.
_MIN_BLOCK_ROWS = 1_024


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.93,
    num_trees: int = 64,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return up to ``k`` nearest vectors for each query, as ``query_id, rank, vec_id, score``.

    Both DataFrames need ``vec_id`` and ``embedding`` columns. Every vector is indexed, and the search expands until
    each true neighbour is retrieved with probability ``recall``, regardless of the data distribution. Scores are
    exact inner products in double precision, with ties broken by the smaller id. A query never matches its own id
    or vectors of a different dimension.

    Rows are dropped if the id is null or the vector is null, all zeros or has a null or non-finite component.
    Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """

    def search_shard(
        ids: np.ndarray, shard: np.ndarray, query_ids: np.ndarray, block: np.ndarray
    ) -> Iterator[tuple]:
        return LSHForest(ids, shard, num_trees, seed).search(
            query_ids, block, k, shard_recall, rank_bound
        )

    vectors = materialize(_clean_vectors(vectors))
    num_shards = vectors.count() // shard_rows + 1
    # Spend a tenth of the allowed miss probability on a shallower search in each shard.
    rank_bound = _shard_rank_bound(k, num_shards, (1 - recall) / 10)
    shard_recall = recall + (1 - recall) / 10
    return _search_in_blocks(vectors, num_shards, queries, block_rows, search_shard, k)


def measure_recall(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, k: int = 20
) -> float:
    """Return the recall@k of ``results`` against a brute-force search, or 1 if there are no true neighbours."""

    def search_exact(
        ids: np.ndarray, shard: np.ndarray, query_ids: np.ndarray, block: np.ndarray
    ) -> Iterator[tuple]:
        for query_id, query in zip(query_ids, block, strict=True):
            scores = np.einsum("ij,j->i", shard, query)
            order = np.lexsort((ids, -scores))
            top_k = order[ids[order] != query_id][:k]
            yield ids[top_k], scores[top_k]

    num_shards = vectors.count() // SHARD_ROWS + 1
    exact_df = _search_in_blocks(
        _clean_vectors(vectors), num_shards, queries, BLOCK_ROWS, search_exact, k
    ).select("query_id", "vec_id")
    hits, total = (
        exact_df.join(results, ["query_id", "vec_id"], "left")
        .agg(count("rank"), count("*"))
        .first()
    )
    return hits / total if total else 1.0


def _shard_rank_bound(k: int, num_shards: int, failure_prob: float) -> int:
    """Return the within-shard rank that a true neighbour exceeds with probability at most ``failure_prob``.

    The bound falls to 1 when there are very many shards.
    """
    if num_shards == 1:
        return k
    # The number of other true neighbours in the same shard is binomially distributed.
    log_pmf = (k - 1) * math.log1p(-1 / num_shards)
    cdf = 0.0
    for rank in range(1, k):
        cdf += math.exp(log_pmf)
        if cdf > 1 - failure_prob:
            return rank
        log_pmf += math.log((k - rank) / rank / (num_shards - 1))
    return k


def _search_in_blocks(
    vectors: DataFrame,
    num_shards: int,
    queries: DataFrame,
    block_rows: int,
    search_fn: SearchFn,
    k: int,
) -> DataFrame:
    """Run ``search_fn`` on every pair of vector shard and query block, and keep the top ``k`` results per query.

    Both sides are hash-partitioned by id, so duplicate vectors are spread across partitions.
    """

    def search_group(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids, results = np.empty(0, np.int64), []
        if shard.num_rows and block.num_rows:
            query_ids = block["vec_id"].to_numpy()
            results = list(
                search_fn(
                    shard["vec_id"].to_numpy(),
                    _to_embedding_matrix(shard),
                    query_ids,
                    _to_embedding_matrix(block),
                )
            )
        return pa.table(
            {
                "query_id": np.repeat(query_ids, [len(ids) for ids, _ in results]),
                "vec_id": pa.chunked_array(
                    [ids for ids, _ in results], pa.int64()
                ).combine_chunks(),
                "score": pa.chunked_array(
                    [scores for _, scores in results], pa.float64()
                ).combine_chunks(),
            }
        )

    queries = materialize(_clean_vectors(queries))
    # The search is expensive relative to its input size, so Spark must not coalesce the partitions by size.
    num_partitions = max(
        int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), num_shards
    )
    # All vectors are replicated for each block, so use small blocks only when tasks would otherwise be idle.
    num_queries = queries.count()
    num_blocks = max(
        num_queries // block_rows + 1,
        min(num_queries // _MIN_BLOCK_ROWS + 1, num_partitions // num_shards),
    )
    bucketed_dfs = (
        vectors.withColumn("shard", _hash_bucket(num_shards)).withColumn(
            "block", _explode_buckets(num_blocks)
        ),
        queries.withColumn("shard", _explode_buckets(num_shards)).withColumn(
            "block", _hash_bucket(num_blocks)
        ),
    )
    group_keys = ("shard", "block", "dimensions")
    vector_groups, query_groups = (
        df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in bucketed_dfs
    )
    candidates = vector_groups.cogroup(query_groups).applyInArrow(
        search_group, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    is_nonzero = exists("embedding", lambda component: component != 0)
    return (
        vectors.filter(isnotnull("vec_id") & is_finite & is_nonzero)
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("dimensions", size("embedding"))
    )


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(table.num_rows, -1)
    )
