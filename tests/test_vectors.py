"""Clustering, projection, separation and similarity, checked against brute force in NumPy."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shelfrank.core.matrices import as_arrays, packed
from shelfrank.operators import clustering, neighbours
from shelfrank.operators.categories import assign_categories
from shelfrank.plans.inputs import Inputs
from shelfrank.sources.store import Table
from tests.support import collect_sorted_rows

all_datasets = pytest.mark.parametrize("dataset", ["tiny", "small", "awkward"])


def usable(data_dir: str, table: str, size: int) -> pd.DataFrame:
    df = pd.read_parquet(f"{data_dir}/{table}.parquet")
    is_valid = df.embedding.map(
        lambda vector: vector is not None
        and len(vector) == size
        and np.isfinite(vector).all()
    )
    return df[is_valid].set_index(df.columns[0]).sort_index()


def stack_embeddings(df: pd.DataFrame) -> np.ndarray:
    return np.stack(df.embedding).astype(np.float64)


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.column_stack([np.linalg.norm(left - point, axis=1) for point in right])


def pairwise_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norm_products = np.outer(
        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    )
    return np.divide(
        left @ right.T,
        norm_products,
        out=np.zeros_like(norm_products),
        where=norm_products > 0,
    )


def compute_cluster_means(
    points: np.ndarray, labels: np.ndarray, fallback: np.ndarray
) -> np.ndarray:
    return np.array(
        [
            points[labels == k].mean(axis=0) if (labels == k).any() else centroid
            for k, centroid in enumerate(fallback)
        ]
    )


def compute_best_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia across ten k-means++ fits, each run to convergence."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        while True:
            updated = compute_cluster_means(
                points, pairwise_distances(points, centroids).argmin(axis=1), centroids
            )
            if np.array_equal(updated, centroids):
                break
            centroids = updated
        inertias.append((pairwise_distances(points, centroids).min(axis=1) ** 2).sum())
    return min(inertias)


def compute_exact_silhouettes(distances: np.ndarray, labels: np.ndarray) -> np.ndarray:
    is_member = labels[:, None] == np.unique(labels)
    distance_sums = distances @ is_member
    cluster_sizes = is_member.sum(axis=0)
    other_member_counts = is_member @ cluster_sizes - 1
    a = distance_sums[is_member] / np.maximum(other_member_counts, 1)
    b = np.where(is_member, np.inf, distance_sums / cluster_sizes).min(axis=1)
    return np.where(other_member_counts > 0, (b - a) / np.maximum(a, b), 0.0)


def make_vector_df(spark, points: np.ndarray, **columns):
    base_columns = {
        "id": np.arange(len(points)),
        "embedding": as_arrays(np.asarray(points, np.float32)),
    }
    return spark.createDataFrame(pa.table(base_columns | columns))


def make_clustered_points(n: int, size: int = 24, seed: int = 1) -> np.ndarray:
    """Generate points in eight clusters, including a third that are identical and a few outliers."""
    rng = np.random.default_rng(seed)
    points = np.eye(size)[rng.integers(8, size=n)] + rng.normal(0, 0.15, (n, size))
    points[: n // 3] = points[0]
    points[-n // 200 :] *= 60
    return points.astype(np.float32).astype(np.float64)


def test_kmeans_does_not_depend_on_partitioning(spark):
    input_df = make_vector_df(spark, make_clustered_points(4000))
    coalesced_df, repartitioned_df = (
        clustering.assign_clusters(df, 24, ["id"])
        for df in (input_df.coalesce(1), input_df.repartition(7))
    )
    assert collect_sorted_rows(
        coalesced_df, "id", "product_cluster"
    ) == collect_sorted_rows(repartitioned_df, "id", "product_cluster")


def test_k_is_capped_at_distinct_vector_count(spark):
    input_df = make_vector_df(
        spark, [[0.0, 0.0], [-0.0, 0.0], [3.0, 4.0], [3.0, 4.0], [9.0, 4.0]]
    )
    assert collect_sorted_rows(
        clustering.compute_elbow_curve(input_df, 2), "k", "inertia"
    ) == [(2, 24.0), (3, 0.0)]
    clustered_df = clustering.assign_clusters(input_df, 2, ["id"])
    assert set(collect_sorted_rows(clustered_df, "product_cluster", "distance")) == {
        (0, 0.0),
        (1, 0.0),
        (2, 0.0),
    }


def test_near_duplicate_vectors_get_separate_clusters(spark):
    points = np.ones((10, 24))
    points[:, 0] = np.arange(10) * 1e-9
    assert (
        len(
            set(
                collect_sorted_rows(
                    clustering.assign_clusters(make_vector_df(spark, points), 24, []),
                    "product_cluster",
                )
            )
        )
        == 10
    )


def test_empty_cluster_is_reseeded(spark):
    points = np.array([[0.0], [1.0], [10.0], [11.0]])
    with packed(make_vector_df(spark, points, weight=np.ones(4))) as weighted_points:
        (model,) = clustering.run_lloyd(
            weighted_points, [np.array([[5.0], [100.0]])], 10, 0.0, spares=points
        )
    assert sorted(model.means.ravel()) == [0.5, 10.5]


def test_paginated_category_assignment_matches_default(spark, datasets):
    inputs = Inputs(spark, datasets["awkward"])
    paginated_df = assign_categories(
        inputs.table("review_vectors"), inputs.category_vectors, 32, page_size=1
    )
    assert collect_sorted_rows(paginated_df) == collect_sorted_rows(inputs.categories)


def compute_mean_neighbour_rank(
    source_points: np.ndarray, target_points: np.ndarray
) -> float:
    """Return the mean normalised target-space rank of each point's 15 nearest source-space neighbours."""
    self_mask = np.diag(np.full(len(source_points), np.inf))
    source_dist, target_dist = (
        pairwise_distances(points, points) + self_mask
        for points in (source_points, target_points)
    )
    ranks = target_dist.argsort(axis=1).argsort(axis=1)
    return np.take_along_axis(
        ranks, source_dist.argsort(axis=1)[:, :15], axis=1
    ).mean() / (len(ranks) - 1)


def validate_and_compute_recall(
    neighbours_df: pd.DataFrame, ids: list[str], points: np.ndarray
) -> float:
    """Validate a neighbour table and return recall@5, the fraction of rows that are true top-five neighbours."""
    index_by_id = {product_id: i for i, product_id in enumerate(ids)}
    similarity = pairwise_cosines(points, points) - np.diag([np.inf] * len(ids))
    product_idx = neighbours_df.product_id.map(index_by_id)
    neighbour_idx = neighbours_df.neighbour_id.map(index_by_id)
    assert neighbours_df.cosine.to_numpy() == pytest.approx(
        similarity[product_idx, neighbour_idx], abs=1e-12
    )
    assert not neighbours_df.duplicated(["product_id", "neighbour_id"]).any()
    sorted_df = neighbours_df.sort_values(
        ["product_id", "cosine", "neighbour_id"], ascending=[True, False, True]
    )
    k = min(5, len(ids) - 1)
    assert list(sorted_df.neighbour_rank) == list(range(1, k + 1)) * len(ids)
    return (
        neighbours_df.cosine >= np.sort(similarity, axis=1)[product_idx, -k] - 1e-9
    ).mean()


@pytest.mark.parametrize(
    ("points", "options", "lowest"),
    [
        (make_clustered_points(3000), {"tile_size": 40}, 0.95),
        (
            np.random.default_rng(2)
            .normal(size=(2000, 24))
            .round(1)
            .astype(np.float32),
            {},
            0.95,
        ),
        (make_clustered_points(400), {"recall": 1.0}, 1.0),
        (np.eye(3), {}, 1.0),
        (np.ones((20, 3)), {}, 1.0),
    ],
    ids=["hot vector in tiles", "no structure", "exact", "three products", "all alike"],
)
def test_neighbour_search_meets_minimum_recall(spark, points, options, lowest):
    ids = [f"p{i}" for i in range(len(points))]
    products_df = make_vector_df(spark, points, product_id=ids).select(
        "product_id", "embedding"
    )
    neighbours_df = neighbours.find_nearest_products(products_df, **options).toPandas()
    assert (
        validate_and_compute_recall(neighbours_df, ids, points.astype(np.float64))
        >= lowest
    )
