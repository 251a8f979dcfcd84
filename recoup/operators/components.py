"""Connected components for graphs with long chains and high-degree nodes."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, collect_set

from recoup.functions.scrambling import splitmix64
from recoup.operators.joins import lookup_join
from recoup.sources.workspace import materialize, materialized

BATCHES_PER_BLOCK = 100


class DisjointSets:
    """Vectorized union-find over ``range(size)``. ``root[i]`` is the smallest element of the set containing ``i``."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while (unmerged := self.root[left] != self.root[right]).any():
            left = self.root[left[unmerged]]
            right = self.root[right[unmerged]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(self.root, compressed := self.root[self.root]):
                self.root = compressed


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Label each ``node`` of the bigint edge list (``a``, ``b``) with its ``component``, a representative node ID.

    Edges are partitioned by node, and each block of edges is contracted to one root per local component.
    A node with several roots links them, and those edges form the next, smaller graph. Roots are chosen by
    a reseeded hash, so each iteration removes a constant fraction of the nodes in expectation for any graph
    (Bögeholz, Brand and Todor, 2020). Spark splits a high-degree node's partition like any other skewed one.
    """
    with materialized(_roots_by_node(edges, seed)) as roots:
        targets = roots.withColumn("target", array_min("roots"))
        root_edges = targets.selectExpr("target AS a", "explode(roots) AS b").filter(
            "a <> b"
        )
        if root_edges.isEmpty():
            return materialize(targets.selectExpr("node", "target AS component"))
        labels = connected_components(
            root_edges.distinct(), seed + 1
        ).withColumnRenamed("node", "target")
        # An unlabelled target had no remaining edges, so it already represents a whole component.
        labelled = lookup_join(targets.drop("roots"), labels, ["target"], "left")
        return materialize(
            labelled.selectExpr("node", "coalesce(component, target) AS component")
        )


def _roots_by_node(edges: DataFrame, seed: int) -> DataFrame:
    """Collect each node's roots from all the blocks it appears in."""

    def contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while block := [
            np.column_stack(batch.columns)
            for batch in islice(batches, BATCHES_PER_BLOCK)
        ]:
            endpoints = np.concatenate(block).ravel()
            _, first_indices, ranks = np.unique(
                splitmix64(endpoints, seed), return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            union_find = DisjointSets(len(first_indices))
            union_find.unite(ranks[0::2], ranks[1::2])
            yield pa.record_batch({"node": nodes, "root": nodes[union_find.root]})

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    # Sort on both columns so that a retried task forms the same blocks.
    partitioned = symmetric_edges.hint("rebalance", "node").sortWithinPartitions(
        "node", "neighbour"
    )
    contracted = partitioned.mapInArrow(contract_blocks, "node bigint, root bigint")
    return contracted.groupBy("node").agg(collect_set("root").alias("roots"))
