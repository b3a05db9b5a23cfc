import math
from collections import Counter

import numpy as np

from shelfrank.core.frames import create_small_df
from shelfrank.llm.vector_dedup import near_duplicate_vectors, compute_required_passes
from tests.llm.corpus import (
    to_multiset,
    compute_component_ids,
    with_conflicting_columns,
)

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def test_near_duplicate_pairs_chains_and_large_clusters_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base_vectors = rng.normal(size=(600, 32))
    angles = np.arange(12) * 0.3
    vector_groups = [
        base_vectors,
        base_vectors[:300] + rng.normal(0, 0.39, (300, 32)),
        base_vectors[400] + rng.normal(0, 0.05, (600, 32)),
        base_vectors[400] + rng.normal(0, 0.28, (600, 32)),
        np.repeat(base_vectors[400:402], 50, axis=0),
        np.outer(np.cos(angles), np.eye(32)[0])
        + np.outer(np.sin(angles), np.eye(32)[1]),
    ]
    vectors = np.concatenate(vector_groups).astype(np.float32)
    ids = rng.permutation(len(vectors)).tolist()
    labels = (np.arange(len(vectors)) % 50 == 0).astype(int)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    components = compute_component_ids(
        ids, [np.flatnonzero(row).tolist() for row in adjacency]
    )

    vectors_df = create_small_df(
        spark, zip(ids, vectors.tolist(), labels.tolist()), SCHEMA
    ).repartition(3)
    expected = zip(
        ids,
        adjacency.sum(axis=1).tolist(),
        components,
        np.equal(ids, components).tolist(),
    )
    assert to_multiset(near_duplicate_vectors(vectors_df, 0.93)) == Counter(expected)


def test_pairs_in_dense_cluster_match_brute_force(spark):
    # Synthetic cluster with pairwise cosine similarity near 0.87, pairs near the threshold and one tight subcluster.
    rng = np.random.default_rng(7)
    cluster = 1 + rng.normal(0, 0.38, (6000, 128))
    near_duplicates = 1 + 0.5 * (cluster[:1500] - 1) + rng.normal(0, 0.33, (1500, 128))
    vectors = np.concatenate(
        [cluster, near_duplicates, cluster[0] + rng.normal(0, 0.01, (600, 128))]
    ).astype(np.float32)
    ids = list(range(len(vectors)))
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = np.concatenate(
        [batch @ unit_vectors.T >= 0.93 for batch in np.array_split(unit_vectors, 16)]
    )
    np.fill_diagonal(adjacency, False)
    components = compute_component_ids(
        ids, [np.flatnonzero(row).tolist() for row in adjacency]
    )

    vectors_df = create_small_df(
        spark, zip(ids, vectors.tolist(), [0] * len(ids)), SCHEMA
    ).repartition(3)
    actual_df = near_duplicate_vectors(vectors_df, 0.93)
    assert actual_df.where("kept").count() == len(set(components))
    assert to_multiset(actual_df) == Counter(
        zip(
            ids,
            adjacency.sum(axis=1).tolist(),
            components,
            np.equal(ids, components).tolist(),
        )
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    singletons = [
        (100 + index, vector, 1) for index, vector in enumerate(invalid_vectors * 2)
    ]
    singletons += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 2),
        (23, [1.0, 1.0, 0.0], 1),
    ]
    singletons += [
        (24, [-1.0, -1.0], 1),
        (None, [1.0, -1.0], 1),
        (25, [1.0] * 20_000, 1),
    ]
    duplicates = [
        (3, [1.0, 1.0], 1),
        (3, [1.0, 1.0], 1),
        (4, [3e38, 3e38], 1),
        (None, [1e-44, 1e-44], 1),
    ]
    actual_df = near_duplicate_vectors(
        with_conflicting_columns(
            create_small_df(spark, singletons + duplicates, SCHEMA)
        ),
        0.93,
    )
    expected = [(row[0], 0, row[0], True) for row in singletons] + [
        (row[0], 3, 3, row[0] == 3) for row in duplicates
    ]
    assert to_multiset(actual_df) == Counter(expected)


def test_required_passes_increase_with_vector_count():
    counts = [
        compute_required_passes(n_vectors, 0.93, 128, 1e-4)
        for n_vectors in (0, 128, 10**3, 10**6)
    ]
    assert counts[0] == counts[1] == 1 < counts[2] < counts[3]
