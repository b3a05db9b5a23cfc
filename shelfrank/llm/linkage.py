"""Cluster verified near-duplicate pairs into connected components, without enumerating all pairs in a component."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.graphs import connected_components
from shelfrank.core.joins import join_lookup
from shelfrank.core.scratch import materialize


def find_component_roots(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given local edges as indices ``src`` and ``dst`` into ``nodes``.

    Linking each node to its root preserves the connectivity of the edges, using only one row per node.
    """
    sorted_nodes, rank = np.unique(nodes, return_inverse=True)
    root = np.arange(len(sorted_nodes))
    src = rank[src]
    dst = rank[dst]
    while (needs_merge := src != dst).any():
        src, dst = src[needs_merge], dst[needs_merge]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        src, dst = root[src], root[dst]
    return sorted_nodes[root[rank]]


def label_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each linked ``node``, its ``component``, and the component's minimum ``first`` as ``class_first``.

    ``links`` holds edges between a ``node`` and a ``root``.
    """
    components = connected_components(
        links.selectExpr("root AS low", "node AS high").distinct()
    )
    members = materialize(components.join(nodes.select("node", "first"), "node"))
    representatives = materialize(
        members.groupBy("component").agg(F.min("first").alias("class_first"))
    )
    return join_lookup(members.drop("first"), representatives, ["component"])
