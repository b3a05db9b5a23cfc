"""Approximate nearest neighbour search over products, using an inverted file (IVF) index.

The n products are partitioned by nearest centroid into about sqrt(n) cells. To avoid comparing all pairs, each query
searches only the cells whose centroids are within a similarity margin of its nearest one, so a query in the middle of
a cluster searches fewer cells than one near a boundary. The right margin depends on the data, so it is tuned: an exact
search runs on a small sample of probe products first, and the margin is set to reach the target recall on that sample.
"""

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.frames import create_small_df
from shelfrank.core.matrices import (
    as_matrix,
    map_vectors,
    sum_vectors,
    sum_by_label,
    unit_rows,
)
from shelfrank.core.ordering import first_per_key, top_n_per_key
from shelfrank.core.scratch import materialize
from shelfrank.functions.fields import random_fraction
from shelfrank.functions.vectors import is_valid_vector

logger = logging.getLogger(__name__)

MAX_CELLS = 65_536
PROBE_SAMPLE_SIZE = 400
CENTROID_ITERATIONS = 3

# Each task compares about this many queries with about as many indexed products. Larger cells are split into tiles.
TILE_SIZE = 20_000

_MATCH_SCHEMA = "product_id string, neighbour_id string, cosine double"
_MAX_COSINES_PER_BLOCK = 2**22


class _SearchParams(NamedTuple):
    """Cell selection settings: search cells within ``margin`` of the best cosine, and at least ``min_cells``."""

    margin: float
    min_cells: int = 1


def get_product_vectors(listings_df: DataFrame, size: int) -> DataFrame:
    """Return each product's ``embedding``, taken from its first listing with a valid, non-zero vector."""
    valid_df = listings_df.where(is_valid_vector("embedding", size)).where(
        "product_id IS NOT NULL AND (array_max(embedding) > 0 OR array_min(embedding) < 0)"
    )
    return first_per_key(valid_df, ["product_id"], ["listing_id"]).select(
        "product_id", "embedding"
    )


def find_nearest_products(
    products_df: DataFrame, k: int = 5, recall: float = 0.97, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours for each ``product_id``, ranked by exact cosine similarity.

    ``recall`` is the target fraction of true nearest neighbours to find. A recall of 1 searches every cell.
    """
    products_df = materialize(products_df)
    # Ties are broken by smallest ID, so only the first k + 1 products with the same vector can be neighbours.
    index_df = materialize(
        top_n_per_key(products_df, ["embedding"], ["product_id"], k + 1, "copy").drop(
            "copy"
        )
    )
    n_indexed = index_df.count()
    if n_indexed < 2:
        matches_df = create_small_df(products_df.sparkSession, [], _MATCH_SCHEMA)
    else:
        centroids = _fit_cell_centroids(
            index_df, min(math.isqrt(n_indexed), MAX_CELLS), n_indexed
        )
        index_df = materialize(_assign_nearest_cell(index_df, centroids))
        params = (
            _SearchParams(margin=math.inf)
            if recall >= 1
            else _tune_search_params(index_df, centroids, k, recall)
        )
        matches_df = _search_cells(
            materialize(_with_search_cells(products_df, centroids, params)),
            index_df,
            k,
            tile_size,
        )
    ranked_df = top_n_per_key(
        matches_df,
        ["product_id"],
        [F.desc("cosine"), "neighbour_id"],
        k,
        "neighbour_rank",
    )
    return ranked_df.select("product_id", "neighbour_rank", "neighbour_id", "cosine")


def _fit_cell_centroids(
    index_df: DataFrame, n_cells: int, n_indexed: int
) -> np.ndarray:
    """Fit cell centroids with a few spherical k-means iterations, initialized from randomly sampled products."""
    # Pre-filter to about twice the rows needed, so the top-k that follows has little to merge.
    sample_key = random_fraction("product_id")
    sample = (
        index_df.where(sample_key < (2 * n_cells + 64) / n_indexed)
        .orderBy(sample_key)
        .limit(n_cells)
        .toArrow()
    )
    centroids = unit_rows(as_matrix(sample["embedding"]))

    def sum_unit_vectors_by_cell(points: np.ndarray, _: pa.RecordBatch) -> np.ndarray:
        unit_vectors = unit_rows(points)
        return sum_by_label(
            unit_vectors,
            _find_top_k_indices(unit_vectors, centroids, 1)[:, 0],
            len(centroids),
        )

    for _ in range(CENTROID_ITERATIONS):
        centroids = unit_rows(
            sum_vectors(index_df, sum_unit_vectors_by_cell, centroids.shape) + centroids
        )
    return centroids.astype(np.float32)


def _assign_nearest_cell(products_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign_batch(points: np.ndarray, _: pa.RecordBatch) -> list[np.ndarray]:
        return [_find_top_k_indices(unit_rows(points), centroids, 1)[:, 0]]

    return map_vectors(
        products_df, assign_batch, "cell bigint", ["product_id", "embedding"]
    )


def _with_search_cells(
    products_df: DataFrame, centroids: np.ndarray, params: _SearchParams
) -> DataFrame:
    """Add a ``cells`` column listing the cells to search for each product."""

    def select_block_cells(unit_vectors: np.ndarray) -> pa.Array:
        cosines = unit_vectors @ centroids.T
        n_cells = min(params.min_cells, len(centroids))
        thresholds = np.minimum(
            cosines.max(axis=1) - params.margin,
            np.partition(cosines, -n_cells)[:, -n_cells],
        )
        product_idx, cell_idx = np.nonzero(cosines >= thresholds[:, None])
        return pa.ListArray.from_arrays(
            np.searchsorted(product_idx, range(len(unit_vectors) + 1)), cell_idx
        )

    def select_batch_cells(points: np.ndarray, _: pa.RecordBatch) -> list[pa.Array]:
        blocks = np.array_split(
            unit_rows(points),
            math.ceil(len(points) * len(centroids) / _MAX_COSINES_PER_BLOCK),
        )
        return [pa.concat_arrays(list(map(select_block_cells, blocks)))]

    return map_vectors(
        products_df,
        select_batch_cells,
        "cells array<bigint>",
        ["product_id", "embedding"],
    )


def _tune_search_params(
    index_df: DataFrame, centroids: np.ndarray, k: int, recall: float
) -> _SearchParams:
    """Choose search parameters that reach ``recall`` on the probe sample and always yield enough candidates."""
    probes = (
        index_df.orderBy(random_fraction("product_id", seed=1))
        .limit(PROBE_SAMPLE_SIZE)
        .toArrow()
    )
    probe_vectors = unit_rows(as_matrix(probes["embedding"]))

    def find_top_k_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            probe_idx, match_idx, cosines = _find_top_k_pairs(
                probe_vectors, unit_rows(as_matrix(batch["embedding"])), k + 1
            )
            yield pa.record_batch(
                [probe_idx, batch["cell"].take(match_idx), cosines],
                names=["probe", "cell", "cosine"],
            )

    candidates_df = index_df.mapInArrow(
        find_top_k_per_batch, "probe bigint, cell bigint, cosine double"
    )
    # Each probe's best match is itself, so take one extra and drop the first.
    ranked_df = top_n_per_key(
        candidates_df, ["probe"], [F.desc("cosine"), "cell"], k + 1, "place"
    )
    ground_truth = ranked_df.where("place > 1").toArrow()
    required_margins = []
    for probe_idx, cell_idx in zip(
        ground_truth["probe"].to_numpy(), ground_truth["cell"].to_numpy()
    ):
        centroid_cosines = centroids @ probe_vectors[probe_idx]
        required_margins.append(centroid_cosines.max() - centroid_cosines[cell_idx])
    # Search enough cells to yield k neighbours even if they are the smallest ones.
    cell_sizes = np.sort(index_df.groupBy("cell").count().toArrow()["count"].to_numpy())
    min_cells = (
        len(centroids)
        - len(cell_sizes)
        + np.searchsorted(cell_sizes.cumsum(), k + 1)
        + 1
    )
    return _SearchParams(
        float(np.quantile(required_margins, recall, method="higher")), int(min_cells)
    )


def _search_cells(
    queries_df: DataFrame, index_df: DataFrame, k: int, tile_size: int
) -> DataFrame:
    """Return the top matches for each query product in each cell it searches."""
    query_cells_df = queries_df.selectExpr(
        "product_id", "embedding", "explode(cells) AS cell", "false AS is_filed"
    )
    combined_df = query_cells_df.unionByName(
        index_df.selectExpr("*", "true AS is_filed")
    )
    # With column pruning, this reads only the cell assignments, not the vectors.
    cell_sizes = (
        combined_df.groupBy("cell")
        .agg(F.expr("count_if(NOT is_filed)"), F.expr("count_if(is_filed)"))
        .collect()
    )
    logger.info(
        "comparing %d pairs of products",
        sum(n_queries * n_indexed for _, n_queries, n_indexed in cell_sizes),
    )
    grid_shapes = [
        (cell, *(math.ceil(n_rows / tile_size) for n_rows in row_counts))
        for cell, *row_counts in cell_sizes
    ]
    grids_df = create_small_df(
        index_df.sparkSession,
        grid_shapes,
        "cell bigint, n_across bigint, n_down bigint",
    )
    # Hash each product to one strip (row or column) of its cell's grid and replicate it to every tile in that strip,
    # so each pair of query and indexed product lands in exactly one tile.
    tiled_df = (
        combined_df.join(
            F.broadcast(grids_df.where("n_across > 0 AND n_down > 0")), "cell"
        )
        .withColumn(
            "strip",
            F.expr("pmod(xxhash64(product_id), if(is_filed, n_down, n_across))"),
        )
        .withColumn(
            "step", F.expr("explode(sequence(0, if(is_filed, n_across, n_down) - 1))")
        )
        .withColumn(
            "tile",
            F.expr("if(is_filed, strip * n_across + step, step * n_across + strip)"),
        )
        .select("cell", "tile", "is_filed", "product_id", "embedding")
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        is_indexed = tile["is_filed"].to_numpy()
        queries = tile.filter(~is_indexed)
        candidates = tile.filter(is_indexed)
        if not len(queries) or not len(candidates):
            query_idx = match_idx = np.zeros(0, np.int64)
            cosines = np.zeros(0)
        else:
            unit_vectors = [
                unit_rows(as_matrix(table["embedding"]))
                for table in (queries, candidates)
            ]
            query_idx, match_idx, cosines = _find_top_k_pairs(*unit_vectors, k + 1)
        columns = [
            queries["product_id"].take(query_idx),
            candidates["product_id"].take(match_idx),
            cosines,
        ]
        return pa.table(columns, names=["product_id", "neighbour_id", "cosine"])

    return (
        tiled_df.groupBy("cell", "tile")
        .applyInArrow(search_tile, _MATCH_SCHEMA)
        .where("product_id <> neighbour_id")
    )


def _find_top_k_pairs(
    left: np.ndarray, right: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left indices, right indices and cosine similarities of each left unit vector's top ``k`` matches."""
    top_idx = _find_top_k_indices(left, right, k)
    left_idx = np.repeat(np.arange(len(left)), top_idx.shape[1])
    right_idx = top_idx.ravel()
    return (
        left_idx,
        right_idx,
        np.einsum("ij,ij->i", left[left_idx], right[right_idx]).clip(-1.0, 1.0),
    )


def _find_top_k_indices(left: np.ndarray, right: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` most similar right vectors for each left unit vector, in no particular order."""
    k = min(k, len(right))
    block_size = max(1, _MAX_COSINES_PER_BLOCK // len(right))
    top_idx = np.empty((len(left), k), np.int64)
    for start in range(0, len(left), block_size):
        cosines = left[start : start + block_size] @ right.T
        block_top_idx = (
            cosines.argmax(axis=1)[:, None]
            if k == 1
            else np.argpartition(cosines, -k, axis=1)[:, -k:]
        )
        top_idx[start : start + block_size] = block_top_idx
    return top_idx
