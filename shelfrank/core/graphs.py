"""Connected components of a graph stored as an edge list."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.joins import join_lookup
from shelfrank.core.scratch import materialize

_EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by one of the component's nodes.

    ``edges`` holds the endpoints in ``low`` and ``high``. Each iteration contracts every node into the minimum of
    itself and its neighbours, until no edges remain. Even iterations order nodes by value, which collapses a star
    centred on its smallest node in one step. Odd iterations order them by a reseeded hash (Bögeholz et al., 2020),
    which shrinks any graph by a constant factor, so a path of n nodes takes about log n iterations for any id order.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    edges = materialize(edges.select("low", "high").where("low <> high"))
    mappings = []
    for iteration in count():
        if not (n_edges := edges.count()):
            break
        n_tasks = max(parallelism, n_edges // _EDGES_PER_TASK)
        mapping = materialize(
            _select_min_neighbours(edges, iteration).coalesce(n_tasks)
        )
        mappings.append(mapping)
        for endpoint in ("low", "high"):
            edges = join_lookup(
                edges, mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint]
            )
        contracted = edges.selectExpr(
            "least(new_low, new_high) AS low", "greatest(new_low, new_high) AS high"
        )
        edges = materialize(
            contracted.where("low <> high").distinct().coalesce(n_tasks)
        )
    labels = (mappings.pop() if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        joined = join_lookup(mapping, labels.toDF("target", "component"), ["target"])
        labels = materialize(
            joined.selectExpr("node", "coalesce(component, target) AS component")
        )
    return labels


def _select_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    neighbours = edges.selectExpr("stack(2, low, high, high, low) AS (node, other)")
    node_key, other_key = (
        f"struct(xxhash64({iteration}, {col}) AS key, {col} AS node)"
        for col in ("node", "other")
    )
    min_node_expr = (
        f"min(least({node_key}, {other_key})).node"
        if iteration % 2
        else "min(least(node, other))"
    )
    return neighbours.groupBy("node").agg(F.expr(f"{min_node_expr} AS target"))
