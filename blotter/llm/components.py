"""Connected components over links between groups of duplicate documents.

The number of links can be quadratic in a task's nodes, so tasks emit ``LINK_SUMMARY_SCHEMA`` rows
instead of individual links. Each row holds a linked node, the number of documents it links to and
the smallest node reachable from it within the task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from blotter.plans.workspace import Store

LINK_SUMMARY_SCHEMA = "node long, root long, links long"


def summarise_links(
    nodes: np.ndarray, group_sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Build ``LINK_SUMMARY_SCHEMA`` rows from distinct node pairs.

    ``left`` and ``right`` are indices into ``nodes`` and ``group_sizes``.
    """
    endpoints = np.concatenate([left, right])
    neighbours = np.concatenate([right, left])
    link_counts = np.bincount(endpoints, group_sizes[neighbours], len(nodes)).astype(
        np.int64
    )

    sorted_nodes, rank = np.unique(nodes, return_inverse=True)
    root = np.arange(len(nodes))
    left = rank[left]
    right = rank[right]
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    summary = pa.table(
        {"node": nodes, "root": sorted_nodes[root[rank]], "links": link_counts}
    )
    return summary.filter(pa.array(link_counts > 0))


def find_component_roots(edges: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` with an edge to a smaller ``root`` to the smallest node in its component.

    Each iteration links a node's other roots to its minimum root, then redirects every edge to its
    root's minimum root. This pointer jumping halves paths without collecting a node's neighbours.
    """
    root, min_root = col("root"), col("least")
    edges = edges.filter(col("node") != root).select(
        "node", "root", lit(True).alias("moved")
    )
    while not edges.filter("moved").isEmpty():
        # Materialize so both join sides are plain shuffles, letting Spark split skewed partitions.
        min_roots = store(edges.groupBy("node").agg(F.min(root).alias("least")))
        relinked_edges = edges.join(min_roots, "node").select(
            when(root == min_root, col("node")).otherwise(root).alias("node"),
            min_root.alias("root"),
            (root != min_root).alias("moved"),
        )
        edges = store(
            relinked_edges.join(min_roots.toDF("root", "least"), "root", "left")
            .groupBy("node", coalesce(min_root, root).alias("root"))
            .agg(F.max(col("moved") | min_root.isNotNull()).alias("moved"))
        )
    return edges.drop("moved")


def assign_components(
    duplicate_groups: DataFrame, summaries: DataFrame, store: Store
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to duplicate groups (``node, copies, first_id``).

    ``n_links`` counts the other members of a document's group plus all members of linked groups.
    ``component_id`` is the smallest ``first_id`` in the component.
    """
    link_counts = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    groups_with_roots = store(
        duplicate_groups.join(link_counts, "node", "left")
        .join(find_component_roots(summaries, store), "node", "left")
        .select(
            *duplicate_groups.columns,
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
            coalesce("root", "node").alias("root"),
        )
    )
    component_ids = store(
        groups_with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return store(groups_with_roots.join(component_ids, "root").drop("root"))
