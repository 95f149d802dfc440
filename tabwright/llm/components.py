"""Distributed connected components for graphs that need not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.shuffles import salted_join, checkpoint_and_clean_shuffles

# A task merges at most this many Arrow batches of edges at once: two million edges by default.
BATCHES_PER_MERGE = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an edge list (two integer columns) with the smallest node ID in its ``component``.

    Each task runs union-find on its own edges and labels each local component with its smallest node.
    A node seen by several tasks links their roots, and those links form the next, smaller graph. The
    result does not depend on how the edges are partitioned, so Spark may split a high-degree node.
    """
    levels = []
    while not levels or not edges.isEmpty():
        directed_edges = edges.toDF("node", "other")
        symmetric_edges = directed_edges.union(
            directed_edges.select("other", "node")
        ).hint("rebalance", "node")
        local_roots = symmetric_edges.mapInArrow(
            _merge_locally, "node bigint, root bigint"
        )
        # A node has one root per task that saw it, regardless of its degree.
        roots = checkpoint_and_clean_shuffles(
            local_roots.groupBy("node").agg(
                F.array_sort(F.collect_set("root")).alias("roots")
            )
        )
        min_root = F.col("roots")[0]
        levels.append(roots.select("node", min_root.alias("component")))
        edges = roots.select(
            min_root, F.explode(F.slice("roots", 2, F.size("roots")))
        ).distinct()

    components = levels.pop()
    for level in reversed(levels):
        components = checkpoint_and_clean_shuffles(
            relabel_components(level, components)
        )
    return components


def relabel_components(components: DataFrame, merged: DataFrame) -> DataFrame:
    """Replace each node's component with the one it was merged into. Both inputs are ``(node, component)``."""
    mapping_df = merged.select(
        F.col("node").alias("component"), F.col("component").alias("merged")
    )
    joined_df = salted_join(
        components, mapping_df, "component", spread_by="node", how="left"
    )
    return joined_df.select(
        "node", F.coalesce("merged", "component").alias("component")
    )


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, BATCHES_PER_MERGE)):
        edges = pa.Table.from_batches(chunk)
        nodes, indices = np.unique(
            np.concatenate([column.to_numpy() for column in edges.columns]),
            return_inverse=True,
        )
        left, right = indices.reshape(2, -1)
        parents = np.arange(len(nodes))
        while len(left):
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
            unmerged = parents[left] != parents[right]
            left = parents[left[unmerged]]
            right = parents[right[unmerged]]
        yield pa.record_batch(
            {"node": nodes.astype(np.int64), "root": nodes[parents].astype(np.int64)}
        )
