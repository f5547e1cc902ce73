"""Compute the connected components of a graph given as an edge list.

Large-star and small-star steps alternate until every node points to the minimum node of its
component (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge count
never grows, and even a long chain converges in a polylogarithmic number of iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from clicksieve.operators.joins import attach_groups, summarise_groups
from clicksieve.sources.workspace import checkpoint_rows


def local_component_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the minimum node of each node's component, for a graph that fits in one task.

    Nodes are numbered from 0, and ``edges`` holds the endpoints with shape ``(2, num_edges)``.
    """
    roots = np.arange(num_nodes)
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _shortcut_within_batches(edges: DataFrame) -> DataFrame:
    """Connect each node to the minimum node reachable within its Arrow batch.

    This local step preserves the components and needs no shuffle, but saves entire iterations.
    """

    def shortcut_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = np.concatenate([column.to_numpy() for column in batch.columns])
            nodes, endpoint_indexes = np.unique(endpoints, return_inverse=True)
            roots = local_component_roots(len(nodes), endpoint_indexes.reshape(2, -1))
            is_non_root = nodes != nodes[roots]
            yield pa.record_batch(
                {"node": nodes[is_non_root], "parent": nodes[roots][is_non_root]}
            )

    return edges.mapInArrow(shortcut_partition, "node long, parent long").distinct()


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("parent", "node")).toDF("node", "neighbour")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    min_node = F.min(least("node", "neighbour")).alias("smallest")
    min_nodes = summarise_groups(_symmetrise_edges(edges), ["node"], min_node)
    edges_with_min = attach_groups(
        edges, min_nodes.withColumnRenamed("node", "parent"), ["parent"]
    )
    return edges_with_min.select("node", col("smallest").alias("parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    parents = summarise_groups(edges, ["node"], F.min("parent").alias("smallest"))
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return (
        attach_groups(edges, parents, ["node"])
        .select(child, "smallest")
        .toDF("node", "parent")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every component is a star, i.e. no node with a parent has another edge."""
    nodes = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("links"), F.min("neighbour").alias("smallest"))
    )
    return nodes.where((col("smallest") < col("node")) & (col("links") > 1)).isEmpty()


def component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node of its component.

    ``edges`` must have two non-null bigint columns. Edge direction, duplicates and self-loops are
    ignored.
    """
    edges = checkpoint_rows(_shortcut_within_batches(edges))
    while not _has_converged(edges):
        edges = checkpoint_rows(_large_star(edges))
        edges = checkpoint_rows(_shortcut_within_batches(_small_star(edges)))
    return edges.toDF("node", "root")
