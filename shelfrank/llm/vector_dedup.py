"""Find near-duplicate embeddings with random-projection locality-sensitive hashing (LSH; Charikar, 2002).

Each pass concatenates the signs of new random projections into an LSH key, sorts the vectors by that key, and compares
them within a sliding window. Verified pairs from all passes are merged into connected components.

In dense regions, a *range* of keys sharing a prefix can contain more vectors than a window. These oversized ranges are
compared exhaustively in block pairs, so the probability of missing a pair depends only on its angle, not on density.

Edges are then counted exactly within each component. Vectors within half the threshold angle of the component's centre
(its *core*) form a clique, so they do not need to be compared with each other.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfrank.core.joins import join_lookup
from shelfrank.core.matrices import as_arrays, map_batches, unit_rows
from shelfrank.core.ordering import add_row_numbers
from shelfrank.core.scratch import frees_scratch, materialize
from shelfrank.llm.columns import materialize_with_row_ids
from shelfrank.llm.linkage import label_components, find_component_roots

_KEY_BITS = 48
_BLOCK_VECTORS = 512
_PASSES_PER_SHUFFLE = 4
_MAX_BROADCAST_VALUES = 2**22
_ROUNDING_MARGIN = 1e-9

# Vectors are only compared if they match on these columns.
_BLOCKING_KEY = ("label", "width")
_RANGE_KEY = ("pass", *_BLOCKING_KEY, "prefix")

_IS_VALID_SQL = (
    "label IS NOT NULL AND exists(embedding, x -> x <> 0) "
    "AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
)


def compute_required_passes(
    n_vectors: int, threshold: float, window: int, miss_rate: float
) -> int:
    """Return the number of passes needed so a pair at the threshold is missed with probability at most ``miss_rate``.

    A pair is compared if its keys share enough prefix bits to narrow ``n_vectors`` uniform vectors to half a window.
    """
    p_match = (1 - math.acos(threshold) / math.pi) ** _range_bits(n_vectors, window)
    return (
        1
        if n_vectors <= window or p_match >= 1
        else math.ceil(math.log(miss_rate) / math.log1p(-p_match))
    )


@frees_scratch
def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float,
    window: int = 128,
    miss_rate: float = 1e-4,
    seed: int = 42,
) -> DataFrame:
    """Cluster near-duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label`` columns. Vectors with the same label and dimension are
    linked if their double-precision cosine similarity is at least ``threshold``. There are no false positives; see
    :func:`compute_required_passes` for the false negative rate. ``component_id`` is the smallest ID in the connected
    component, and rows with that ID are marked ``kept``.

    A vector has no links if it or its label is null, or if it is empty, all zeros, or has a null or non-finite element.
    Duplicate rows and identical vectors are linked to each other. ``component_id`` is null only if every ID in the
    component is null. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < threshold <= 1 or not 0 < window <= _BLOCK_VECTORS:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, and the window from 1 to {_BLOCK_VECTORS}"
        )
    fingerprint = "(xxhash64(label, embedding) AS high, xxhash64(size(embedding), embedding, label) AS low)"
    fingerprinted = vectors.selectExpr(
        "vec_id", "embedding", "label", f"{fingerprint} AS fingerprint"
    )
    nodes = materialize_with_row_ids(
        fingerprinted.where(_IS_VALID_SQL)
        .groupBy("fingerprint", "label", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
        .withColumn("width", F.size("embedding")),
        "node",
    )
    max_group_size, max_dim = (
        nodes.groupBy(*_BLOCKING_KEY)
        .count()
        .agg(F.max("count"), F.max("width"))
        .first()
    )
    n_passes = compute_required_passes(
        max_group_size or 0, threshold, window, miss_rate
    )
    keys = _compute_lsh_keys(nodes, n_passes, seed)
    components = label_components(
        nodes, _find_window_edges(nodes, keys, threshold, window, n_passes)
    )
    oversized = _find_oversized_ranges(
        keys, components, window, int(_range_bits(max_group_size or 0, window))
    )
    if (
        not oversized.isEmpty()
        and not (
            edges := _find_range_edges(nodes, oversized, threshold, n_passes)
        ).isEmpty()
    ):
        components = label_components(
            nodes, edges.union(components.select("node", "component"))
        )
    members = materialize(nodes.join(components, "node"))
    edge_counts = materialize(
        _count_edges(members, threshold, max_dim or 1).join(
            components.drop("component"), "node"
        )
    )

    results = join_lookup(nodes, edge_counts, ["node"]).selectExpr(
        "fingerprint",
        "coalesce(class_first, first) AS first",
        "copies - 1 + coalesce(n_links, 0) AS n_links",
    )
    results = materialize(results.where("n_links > 0"))
    return join_lookup(
        fingerprinted.select("vec_id", "fingerprint"), results, ["fingerprint"]
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "bigint(coalesce(first, vec_id)) AS component_id",
        "vec_id <=> coalesce(first, vec_id) AS kept",
    )


def _range_bits(n_vectors: int, window: int) -> float:
    return math.log2(max(2 * n_vectors / window, 1))


def _compute_lsh_keys(nodes: DataFrame, n_passes: int, seed: int) -> DataFrame:
    """Compute the LSH ``key`` for each ``node`` and ``pass``."""

    def hash_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        dims = batch["width"].to_numpy()
        keys = np.empty((len(batch), n_passes), np.int64)
        for dim in np.unique(dims):
            normalized = _unit_vectors(batch["embedding"].filter(dims == dim))
            for pass_idx in range(n_passes):
                hyperplanes = np.random.default_rng([seed, pass_idx]).normal(
                    size=(dim, _KEY_BITS)
                )
                keys[dims == dim, pass_idx] = (normalized @ hyperplanes > 0) @ (
                    1 << np.arange(_KEY_BITS)
                )
        return [as_arrays(keys)]

    columns = ["node", *_BLOCKING_KEY]
    hashed = materialize(
        map_batches(
            nodes.select(*columns, "embedding"),
            hash_batch,
            "keys array<bigint>",
            columns,
        )
    )
    return hashed.select(*columns, F.posexplode("keys").alias("pass", "key"))


def _find_window_edges(
    nodes: DataFrame, keys: DataFrame, threshold: float, window: int, n_passes: int
) -> DataFrame:
    """Return a spanning forest of the sliding-window matches as (``node``, ``root``) edges."""

    def find_edges(block: pa.Table) -> pa.Table:
        block = block.sort_by("rank").combine_chunks()
        normalized = _unit_vectors(block["embedding"])
        node_ids = block["node"].to_numpy()
        left, right = np.tril(
            np.triu(normalized @ normalized.T >= threshold, 1), window
        ).nonzero()
        same_key = np.all(
            [
                pc.equal(block[name].take(left), block[name].take(right))
                for name in _BLOCKING_KEY
            ],
            axis=0,
        )
        roots = find_component_roots(node_ids, left[same_key], right[same_key])
        return pa.table({"node": node_ids, "root": roots}).filter(node_ids != roots)

    # Replicate each block's first vectors into the previous block so windows are not truncated at block boundaries.
    blocks = f"array_distinct(array(rank div {_BLOCK_VECTORS}, greatest(rank - {window}, 0) div {_BLOCK_VECTORS}))"
    ranked = add_row_numbers(keys, ["pass"], [*_BLOCKING_KEY, "key", "node"], "rank")
    assignments = ranked.selectExpr(
        "node", "pass", "rank", f"explode({blocks}) AS block"
    )
    nodes = nodes.select("node", *_BLOCKING_KEY, "embedding")
    return _build_spanning_forests(
        assignments,
        n_passes,
        lambda df: df.join(nodes, "node").groupBy("pass", "block"),
        find_edges,
    )


def _find_oversized_ranges(
    keys: DataFrame, components: DataFrame, window: int, n_bits: int
) -> DataFrame:
    """Return nodes in ranges that exceed the window and span multiple components, marking the largest as the core."""
    bucketed = keys.join(
        components.select("node", "component"), "node", "left"
    ).withColumns(
        {
            "prefix": F.shiftright("key", _KEY_BITS - n_bits),
            "component": F.coalesce("component", "node"),
        }
    )
    counts = bucketed.groupBy(*_RANGE_KEY, "component").agg(F.count("*").alias("n"))
    sizes = counts.groupBy(*_RANGE_KEY).agg(
        F.expr("sum(n) AS n"), F.expr("max(struct(n, component)) AS largest")
    )
    range_stats = sizes.where(f"n > {window + 1} AND n > largest.n").selectExpr(
        *_RANGE_KEY,
        "largest.component AS core",
        f"ceil(largest.n / {_BLOCK_VECTORS}) AS core_blocks",
        f"ceil((n - largest.n) / {_BLOCK_VECTORS}) AS fringe_blocks",
    )
    oversized = join_lookup(
        bucketed.drop("key"), materialize(range_stats), _RANGE_KEY
    ).where("core IS NOT NULL")
    return materialize(
        oversized.withColumn("is_core", F.expr("component = core")).drop("core")
    )


def _find_range_edges(
    nodes: DataFrame, oversized: DataFrame, threshold: float, n_passes: int
) -> DataFrame:
    """Return a spanning forest of the edges between components in each oversized range."""

    def find_edges(key: tuple[pa.Scalar, ...], block_pair: pa.Table) -> pa.Table:
        left, right, is_similar = _compare_block_pair(key, block_pair, threshold)
        components, (rows, columns) = (
            block_pair["component"].to_numpy(),
            is_similar.nonzero(),
        )
        roots = find_component_roots(components, left[rows], right[columns])
        return pa.table({"node": components, "root": roots}).filter(components != roots)

    nodes = nodes.select("node", "embedding")
    return _build_spanning_forests(
        oversized,
        n_passes,
        lambda df: _group_block_pairs(df.join(nodes, "node"), _RANGE_KEY, "component"),
        find_edges,
    )


def _build_spanning_forests(
    assignments: DataFrame,
    n_passes: int,
    group_fn: Callable[[DataFrame], GroupedData],
    edge_fn: Callable[..., pa.Table],
) -> DataFrame:
    """Build spanning forests a few passes at a time to limit the number of vectors per shuffle."""
    forests = [
        materialize(
            group_fn(
                assignments.where(
                    F.col("pass").between(start, start + _PASSES_PER_SHUFFLE - 1)
                )
            ).applyInArrow(edge_fn, "node bigint, root bigint")
        )
        for start in range(0, n_passes, _PASSES_PER_SHUFFLE)
    ]
    return reduce(DataFrame.union, forests)


def _count_edges(members: DataFrame, threshold: float, max_dim: int) -> DataFrame:
    """Count the edges (``n_links``) from each ``node`` to others in its component, weighted by their ``copies``."""
    core_threshold = math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN

    def is_core(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            np.einsum(
                "ij,ij->i",
                _unit_vectors(batch["embedding"]),
                _unit_vectors(batch["centre"]),
            )
            >= core_threshold
        ]

    centres = members.where("node = component").selectExpr(
        "component", "embedding AS centre"
    )
    columns = ["component", "node", "copies", "embedding"]
    with_centres = join_lookup(
        members.select(columns),
        centres,
        ["component"],
        _MAX_BROADCAST_VALUES // max_dim,
    )
    members = materialize(
        map_batches(with_centres, is_core, "is_core boolean", columns)
    )
    component_stats = members.groupBy("component").agg(
        F.expr("sum(if(is_core, copies, 0)) AS core_rows"),
        F.expr(f"ceil(count_if(is_core) / {_BLOCK_VECTORS}) AS core_blocks"),
        F.expr(f"ceil(count_if(NOT is_core) / {_BLOCK_VECTORS}) AS fringe_blocks"),
    )
    members = join_lookup(members, materialize(component_stats), ["component"])
    core_counts = members.selectExpr(
        "node", "if(is_core, core_rows - copies, 0) AS n_links"
    )
    counts = core_counts.union(
        _count_non_core_edges(members.where("fringe_blocks > 0"), threshold)
    )
    return counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _count_non_core_edges(members: DataFrame, threshold: float) -> DataFrame:
    """Count the edges within each non-core block and between it and every other block of its component."""

    def count_pair_edges(key: tuple[pa.Scalar, ...], block_pair: pa.Table) -> pa.Table:
        left, right, is_similar = _compare_block_pair(key, block_pair, threshold)
        copies = block_pair["copies"].to_numpy()
        n_links = np.zeros(len(block_pair), np.int64)
        n_links[left] += is_similar @ copies[right]
        n_links[right] += copies[left] @ is_similar
        return pa.table({"node": block_pair["node"], "n_links": n_links})

    return _group_block_pairs(members, ["component"], "node", "copies").applyInArrow(
        count_pair_edges, "node bigint, n_links bigint"
    )


def _group_block_pairs(
    members: DataFrame, group_keys: Sequence[str], *columns: str
) -> GroupedData:
    """Pair each non-core block with itself and with every other block that shares its ``group_keys``."""
    block = "if(is_core, fringe_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), fringe_blocks))"
    partner = "explode(sequence(0, fringe_blocks + if(is_core, 0, core_blocks) - 1))"
    pairs = members.selectExpr(
        *group_keys, *columns, "embedding", f"{block} AS block", f"{partner} AS partner"
    )
    pairs = pairs.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    return pairs.groupBy(*group_keys, "low", "high")


def _compare_block_pair(
    key: tuple[pa.Scalar, ...], block_pair: pa.Table, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the row indices of both blocks and a boolean matrix of similar pairs, counting each pair once."""
    normalized = _unit_vectors(block_pair["embedding"])
    left, right = (
        np.flatnonzero(block_pair["block"].to_numpy() == block.as_py())
        for block in key[-2:]
    )
    is_similar = normalized[left] @ normalized[right].T >= threshold
    return left, right, np.triu(is_similar, 1) if key[-2] == key[-1] else is_similar


def _unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize valid vectors, zero-padding them to the largest dimension."""
    dims = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(dims), dims.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < dims[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return unit_rows(matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=0))
