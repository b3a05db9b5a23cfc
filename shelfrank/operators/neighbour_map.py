"""Project vectors to two dimensions while preserving local neighbourhoods.

Spark reduces the vectors to a fixed number of anchors with k-means and computes the affinity between each pair of
anchors from the vectors near both. Only this small graph is laid out, using an approach similar to t-SNE (van der
Maaten and Hinton, 2008). Each task then interpolates its vectors' coordinates from their nearest anchors, so no step
needs an all-pairs comparison.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfrank.core.matrices import (
    as_matrix,
    dot_products,
    map_vectors,
    packed,
    squared_lengths,
    sum_vectors,
)
from shelfrank.core.scratch import materialize
from shelfrank.functions.fields import DEFAULT_SEED
from shelfrank.operators.clustering import run_lloyd
from shelfrank.operators.sampling import distinct_points

ANCHOR_COUNT = 256

_N_NEAREST_ANCHORS = 16
_LAYOUT_STEPS = 600


def build_neighbour_map(
    df: DataFrame,
    keep_cols: Sequence[str],
    n_anchors: int = ANCHOR_COUNT,
    seed: int = DEFAULT_SEED,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return ``keep_cols``, ``map_x`` and ``map_y`` for each ``embedding``. Equal vectors get the same coordinates.

    The anchors converge when the fraction of distinct vectors reassigned to another anchor is at most ``tolerance``.
    """
    distinct_df = materialize(
        distinct_points(df.select("embedding"), seed).selectExpr(
            "embedding", "draw", "1D weight"
        )
    )
    sample = distinct_df.orderBy("draw").limit(n_anchors).toArrow()
    if not len(sample):
        return df.selectExpr(*keep_cols, "0D AS map_x", "0D AS map_y")
    with packed(distinct_df) as points:
        (model,) = run_lloyd(
            points,
            [as_matrix(sample["embedding"])],
            max_passes=100,
            tolerance=tolerance,
        )
        # Round to single precision to remove floating-point noise from the order in which task results are summed.
        anchors = model.means.astype(np.float32).astype(np.float64)

        def compute_affinities(vectors: np.ndarray, _: pa.RecordBatch) -> np.ndarray:
            nearest_idx = _find_nearest_anchors(vectors, anchors)[0]
            rank_weights = np.broadcast_to(
                np.arange(nearest_idx.shape[1], 0, -1), nearest_idx.shape
            )
            flat_idx = nearest_idx[:, :1] * len(anchors) + nearest_idx
            return np.bincount(
                flat_idx.ravel(), rank_weights.ravel(), len(anchors) ** 2
            ).reshape(len(anchors), -1)

        anchor_coords = _compute_force_layout(
            sum_vectors(points, compute_affinities, (len(anchors), len(anchors))), seed
        )
    projection_axes = np.random.default_rng(seed).normal(size=(2, anchors.shape[1]))

    def project_batch(vectors: np.ndarray, _: pa.RecordBatch) -> list[np.ndarray]:
        return list(_place(vectors, anchors, anchor_coords, projection_axes).T)

    return map_vectors(
        df.select(*keep_cols, "embedding"),
        project_batch,
        "map_x double, map_y double",
        keep_cols,
    )


def _find_nearest_anchors(
    vectors: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each vector's nearest anchors, nearest first."""
    squared_distances = (
        squared_lengths(vectors)[:, None]
        - 2 * dot_products(vectors, anchors)
        + squared_lengths(anchors)
    )
    nearest_idx = np.argsort(squared_distances, axis=1, kind="stable")[
        :, :_N_NEAREST_ANCHORS
    ]
    return nearest_idx, np.take_along_axis(squared_distances, nearest_idx, axis=1).clip(
        min=0
    )


def _compute_force_layout(affinities: np.ndarray, seed: int) -> np.ndarray:
    """Compute 2D anchor coordinates with a force-directed layout.

    Connected anchors attract each other, with early exaggeration, and all anchors repel each other.
    """
    np.fill_diagonal(affinities, 0)
    target_probs = affinities / np.maximum(affinities.sum(axis=1, keepdims=True), 1)
    target_probs = (target_probs + target_probs.T) / (2 * len(affinities))
    coords, velocity = (
        np.random.default_rng(seed).normal(0, 0.01, (len(affinities), 2)),
        0.0,
    )
    for step in range(_LAYOUT_STEPS):
        similarities = 1 / (
            1 + sum(np.subtract.outer(axis, axis) ** 2 for axis in coords.T)
        )
        np.fill_diagonal(similarities, 0)
        exaggeration = 4 if step < _LAYOUT_STEPS // 3 else 1
        force_weights = (
            exaggeration * target_probs - similarities / max(similarities.sum(), 1e-12)
        ) * similarities
        forces = (
            dot_products(force_weights, coords.T)
            - force_weights.sum(axis=1, keepdims=True) * coords
        )
        velocity = 0.8 * velocity + len(affinities) / 4 * forces
        coords = coords + velocity
    return coords


def _place(
    vectors: np.ndarray,
    anchors: np.ndarray,
    anchor_coords: np.ndarray,
    projection_axes: np.ndarray,
) -> np.ndarray:
    """Interpolate each vector's coordinates from nearby anchors, downweighting those far from its nearest in 2D."""
    nearest_idx, squared_distances = _find_nearest_anchors(vectors, anchors)
    base_coords = anchor_coords[nearest_idx[:, 0]]
    scale = squared_distances[:, -1:] + 1e-30
    offsets = anchor_coords[nearest_idx] - base_coords[:, None]
    weights = (squared_distances / scale + 0.1) ** -3 / (
        1 + (offsets**2).sum(axis=2) / 4
    )
    # A small random projection of the residual separates vectors that have the same distances to all anchors.
    jitter = (
        dot_products(vectors - anchors[nearest_idx[:, 0]], projection_axes)
        / np.sqrt(scale)
        / 100
    )
    return (
        base_coords
        + np.einsum("ij,ijk->ik", weights, offsets) / weights.sum(axis=1, keepdims=True)
        + jitter
    )
