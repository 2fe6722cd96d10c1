"""Connected components of a graph, and task-local reduction of dense adjacency matrix tiles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotworth.staging import prepare_lookup, materialize_with_metrics, staged

TILE_SUMMARY_SCHEMA = "node bigint, root bigint, n_links bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges (node, root), return (node, root) with root set to the component's smallest ID.

    Roots and isolated nodes are omitted. Each iteration repoints a node from its parent (smallest neighbour) to
    its grandparent and moves its other edges to the parent (Liu and Tarjan, 2019). The edge count never grows and
    long paths halve. High-degree nodes only go through a partial min aggregation and a join that Spark can split.
    """
    edges = _orient_links(edges, F.col("node"), F.col("root")).distinct()
    edges, metrics = materialize_with_metrics(edges, n_moved=F.count("*"))
    while metrics["n_moved"]:
        parents = prepare_lookup(
            edges.groupBy("node").agg(F.min("root").alias("parent"))
        )
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        is_parent_edge = F.col("root") == F.col("parent")
        joined = joined.withColumn(
            "moved", ~is_parent_edge | F.col("above").isNotNull()
        )
        src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        edges = _orient_links(joined, src, F.coalesce("above", "root"), "moved")
        edges, metrics = materialize_with_metrics(
            edges.distinct(), staged, n_moved=F.count_if("moved")
        )
        edges = edges.drop("moved")
    return edges


def _orient_links(
    df: DataFrame, src: Column, dst: Column, *extra_cols: str
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    return df.filter(src != dst).select(*endpoints, *extra_cols)


def summarise_tile(
    nodes: np.ndarray,
    copy_counts: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    adjacency: np.ndarray,
) -> pa.Table:
    """Reduce the edges between two sets of rows to one `TILE_SUMMARY_SCHEMA` row per input row.

    `adjacency[i, j]` connects rows `left[i]` and `right[j]`; in a diagonal tile both sets are the same. `root` is
    the smallest node reachable from a row within the tile, and `n_links` sums the `copy_counts` of its neighbours.
    """
    i, j = np.nonzero(
        np.triu(adjacency, 1) if np.array_equal(left, right) else adjacency
    )
    src, dst = left[i], right[j]
    n_links = np.bincount(src, copy_counts[dst], len(nodes)) + np.bincount(
        dst, copy_counts[src], len(nodes)
    )

    label = np.arange(len(nodes))
    while len(src):
        np.minimum.at(label, np.maximum(src, dst), np.minimum(src, dst))
        while (label != label[label]).any():
            label = label[label]
        unmerged = label[src] != label[dst]
        src = label[src[unmerged]]
        dst = label[dst[unmerged]]
    root = nodes.copy()
    np.minimum.at(root, label, nodes)
    return pa.table(
        {"node": nodes, "root": root[label], "n_links": n_links.astype(np.int64)}
    )
