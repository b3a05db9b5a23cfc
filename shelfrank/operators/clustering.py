"""k-means clustering over an ``embedding`` column.

MLlib's estimator does not accept initial centroids, fits one k per run, and initializes differently depending on
partitioning. Here each iteration is a single Spark job shared by any number of models, and initialization depends
only on the vectors.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.frames import create_small_df
from shelfrank.core.matrices import (
    PackedRows,
    map_vectors,
    packed,
    squared_lengths,
    sum_vectors,
)
from shelfrank.core.ordering import top_n_per_key
from shelfrank.functions.fields import DEFAULT_SEED
from shelfrank.operators.categories import CategoryList
from shelfrank.operators.sampling import (
    WeightedSample,
    distinct_points,
    weighted_samples,
)
from shelfrank.operators.words import get_top_words

CLUSTER_COUNT = 10

# Initial centroids come from the best of several trials on a sample of about this size.
_INIT_SAMPLE_SIZE = 1000
_INIT_TRIALS = 4
_INIT_ITERATIONS = 30


@dataclass(frozen=True)
class FittedKMeans:
    """A fitted k-means model.

    Attributes:
        centres: The centroids used for assignment. Each point goes to the nearest, with ties broken by lowest index.
        means: The mean of each cluster's points. An empty cluster uses its centroid.
        inertia: The sum of squared distances from each point to its nearest centroid in the last iteration.
    """

    centres: np.ndarray
    means: np.ndarray
    inertia: float

    def locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's cluster label and its distance to that cluster's mean."""
        labels = find_nearest_centroids(points, self.centres)
        return labels, np.sqrt(squared_lengths(points - self.means[labels]))


@dataclass(frozen=True)
class KMeansFits:
    """Models fitted to the same points for several values of k, with the point count and total sum of squares."""

    by_k: dict[int, FittedKMeans]
    n_points: int
    total_ss: float


@dataclass
class _LloydState:
    """Training state of one model: the result of the last iteration and the centroids for the next."""

    model: FittedKMeans
    centres: np.ndarray
    centres_are_means: bool = False
    settled: bool = False

    def advance(
        self, totals: np.ndarray, tolerance: float, spares: np.ndarray | None
    ) -> None:
        """Update the state with one iteration's :func:`_compute_cluster_totals` result."""
        sums, (sizes, costs, reassigned) = totals[:, :-3], totals[:, -3:].T
        needs_relocation = spares is not None and not sizes.all()
        if (
            self.centres_are_means
            and not needs_relocation
            and reassigned.sum() <= tolerance * sizes.sum()
        ):
            # Converged: the previous model's means reassign few points, so keep that model.
            self.model, self.settled = (
                replace(self.model, inertia=float(costs.sum())),
                True,
            )
            return
        means = np.where(
            sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], self.centres
        )
        self.model = FittedKMeans(self.centres, means, float(costs.sum()))
        self.centres = (
            _relocate_empty_centroids(means, sizes, spares)
            if needs_relocation
            else means
        )
        self.centres_are_means = not needs_relocation


def find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid, breaking ties by lowest index."""
    squared_norms = squared_lengths(centroids)
    scores = squared_norms[:, None] - 2 * centroids @ points.T
    labels = scores.argmin(axis=0)
    # The matrix product is fast but has rounding error, so resolve near-ties by computing distances directly.
    margin = 1e-12 * (squared_norms.max() + squared_lengths(points))
    is_near_tie = (scores <= scores.min(axis=0) + margin).sum(axis=0) > 1
    if is_near_tie.any():
        labels[is_near_tie] = np.argmin(
            [squared_lengths(points[is_near_tie] - centroid) for centroid in centroids],
            axis=0,
        )
    return labels


def fit_kmeans(
    df: DataFrame,
    size: int,
    k_values: Sequence[int],
    seed: int = DEFAULT_SEED,
    max_passes: int = 100,
    tolerance: float = 0.005,
) -> KMeansFits:
    """Fit k-means to all rows for each k, capping k at the number of distinct vectors.

    A model converges when the fraction of rows closer to another cluster's mean is at most ``tolerance``.
    """

    def compute_moments(vectors: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        weights = batch["weight"].to_numpy()
        return np.array(
            [
                *(weights @ vectors),
                weights @ squared_lengths(vectors),
                weights.sum(),
                len(weights),
            ]
        )

    with packed(distinct_points(df.select("embedding"), seed)) as points:
        *sums, sum_of_squares, n_points, n_distinct = sum_vectors(
            points, compute_moments, (size + 3,)
        )
        if not n_points:
            return KMeansFits({}, 0, 0.0)
        mean = np.array(sums) / n_points
        total_ss = max(sum_of_squares - n_points * (mean @ mean), 0.0)
        sample_size = max(_INIT_SAMPLE_SIZE, 10 * max(k_values))

        # Oversample frequent points and outliers, which influence the centroids most (Bachem et al., 2018).
        def compute_sampling_rates(
            vectors: np.ndarray, batch: pa.RecordBatch
        ) -> tuple[np.ndarray, np.ndarray]:
            importance = np.maximum(
                1 / n_points, squared_lengths(vectors - mean) / (total_ss or 1.0)
            )
            rates = sample_size * np.maximum(
                batch["weight"].to_numpy() * importance, 1 / n_distinct
            )
            return np.zeros((1, len(vectors)), np.int64), rates[None, :]

        (sample,) = weighted_samples(points, compute_sampling_rates).values()
        capped_k_values = sorted({min(k, len(sample.points)) for k in k_values})
        initial_centroids = [
            _init_centroids(sample, k, np.random.default_rng([seed, k]))
            for k in capped_k_values
        ]
        models = run_lloyd(
            points, initial_centroids, max_passes, tolerance, spares=sample.points
        )
    return KMeansFits(
        dict(zip(capped_k_values, models)), int(n_points), float(total_ss)
    )


def run_lloyd(
    points: PackedRows,
    initial_centroids: Sequence[np.ndarray],
    max_passes: int,
    tolerance: float,
    spares: np.ndarray | None = None,
) -> list[FittedKMeans]:
    """Run weighted Lloyd iterations from each set of initial centroids until convergence or ``max_passes``.

    An empty cluster's centroid is relocated to the farthest point in ``spares``, or left unchanged if that is None.
    """
    states = [
        _LloydState(FittedKMeans(centroids, centroids, np.inf), centroids)
        for centroids in initial_centroids
    ]
    for _ in range(max_passes):
        active_states = [state for state in states if not state.settled]
        if not active_states:
            break
        totals_by_model = _compute_cluster_totals(
            points, [(state.centres, state.model.centres) for state in active_states]
        )
        for state, totals in zip(active_states, totals_by_model):
            state.advance(totals, tolerance, spares)
    return [state.model for state in states]


def assign_clusters(
    df: DataFrame,
    size: int,
    keep_cols: Sequence[str],
    k: int = CLUSTER_COUNT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``keep_cols`` with each row's zero-based ``product_cluster`` and ``distance`` to the cluster mean."""
    models = list(fit_kmeans(df, size, [k], seed).by_k.values())

    def predict_clusters(points: np.ndarray, _: pa.RecordBatch) -> list[np.ndarray]:
        labels, distances = models[0].locate(points)
        return [labels.astype(np.int32), distances]

    input_df = df.select(*dict.fromkeys([*keep_cols, "embedding"]))
    return map_vectors(
        input_df, predict_clusters, "product_cluster int, distance double", keep_cols
    )


def compute_elbow_curve(
    df: DataFrame,
    size: int,
    k_values: Sequence[int] = range(2, 16),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the inertia for each k up to the number of distinct vectors. The elbow suggests a cluster count."""
    fits = fit_kmeans(df, size, k_values, seed)
    # Round to ten significant digits to remove floating-point noise from the order in which task results are summed.
    curve = [
        (
            k,
            fits.n_points,
            float(f"{fits.total_ss:.10g}"),
            float(f"{min(model.inertia, fits.total_ss):.10g}"),
        )
        for k, model in fits.by_k.items()
        if k in k_values
    ]
    return create_small_df(
        df.sparkSession,
        curve,
        "k int, n_points bigint, total_ss double, inertia double",
    )


def refine_categories(
    vectors_df: DataFrame, categories: CategoryList, max_passes: int = 20
) -> DataFrame:
    """Run k-means from the category vectors and return each review's initial and final category and final distance."""
    result_schema = "first_category string, final_category string, distance double"
    if not categories.names:
        return create_small_df(
            vectors_df.sparkSession, [], f"src_pos bigint, {result_schema}"
        )
    with packed(vectors_df.selectExpr("embedding", "1D AS weight")) as points:
        (model,) = run_lloyd(points, [categories.vectors], max_passes, tolerance=0.0)

    def predict_categories(points: np.ndarray, _: pa.RecordBatch) -> list:
        labels, distances = model.locate(points)
        return [
            categories.named(find_nearest_centroids(points, categories.vectors)),
            categories.named(labels),
            distances,
        ]

    return map_vectors(
        vectors_df.select("src_pos", "embedding"),
        predict_categories,
        result_schema,
        ["src_pos"],
    )


def compute_cluster_sizes(members_df: DataFrame) -> DataFrame:
    """Return the ``cluster_size`` of each ``product_cluster``."""
    return members_df.groupBy("product_cluster").agg(F.expr("count(*) AS cluster_size"))


def describe_clusters(
    members_df: DataFrame, text_col: str, n_words: int = 5
) -> DataFrame:
    """Return each cluster's size and a ``cluster_label`` built from the most frequent words in ``text_col``."""
    top_words_df = get_top_words(members_df, "product_cluster", text_col, n_words)
    label_expr = F.expr(
        "listagg(word, ', ') WITHIN GROUP (ORDER BY word_rank) AS cluster_label"
    )
    labels_df = top_words_df.groupBy("product_cluster").agg(label_expr)
    return (
        compute_cluster_sizes(members_df)
        .join(labels_df, "product_cluster", "left")
        .fillna("")
    )


def select_cluster_examples(
    members_df: DataFrame, order_by: str, n_examples: int = 5
) -> DataFrame:
    """Return the first ``n_examples`` members of each cluster, numbered in ``example_no``, with the cluster size."""
    examples_df = top_n_per_key(
        members_df, ["product_cluster"], [order_by], n_examples, "example_no"
    )
    return examples_df.join(compute_cluster_sizes(members_df), "product_cluster")


def _compute_cluster_totals(
    points: PackedRows, centroid_pairs: Sequence[tuple[np.ndarray, np.ndarray]]
) -> list[np.ndarray]:
    """Compute each cluster's weighted vector sum, total weight, cost and reassigned weight in a single pass."""
    cluster_counts = [len(centroids) for centroids, _ in centroid_pairs]

    def aggregate_batch(vectors: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        totals = []
        for centroids, prev_centroids in centroid_pairs:
            labels = find_nearest_centroids(vectors, centroids)
            costs = squared_lengths(vectors - centroids[labels])
            reassigned = labels != find_nearest_centroids(vectors, prev_centroids)
            membership = _build_membership_matrix(
                labels, len(centroids), batch["weight"].to_numpy()
            )
            totals.append(
                np.column_stack(
                    [
                        membership @ vectors,
                        membership.sum(axis=1),
                        membership @ costs,
                        membership @ reassigned,
                    ]
                )
            )
        return np.vstack(totals)

    return np.split(
        sum_vectors(
            points,
            aggregate_batch,
            (sum(cluster_counts), centroid_pairs[0][0].shape[1] + 3),
        ),
        np.cumsum(cluster_counts)[:-1],
    )


def _build_membership_matrix(
    labels: np.ndarray, k: int, weights: np.ndarray
) -> np.ndarray:
    """Return a cluster-by-point matrix with each point's weight in its cluster's row and zeros elsewhere."""
    return (labels == np.arange(k)[:, None]) * weights


def _relocate_empty_centroids(
    means: np.ndarray, sizes: np.ndarray, spares: np.ndarray
) -> np.ndarray:
    centroids = means.copy()
    for empty_idx in np.flatnonzero(sizes == 0):
        centroids[empty_idx] = spares[_compute_point_costs(spares, centroids).argmax()]
    return centroids


def _compute_point_costs(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return squared_lengths(
        points - centroids[find_nearest_centroids(points, centroids)]
    )


def _init_centroids(
    sample: WeightedSample, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the centroids of the best of several fits to the sample, to reduce passes over the full dataset.

    Each fit starts with extra centroids and merges them down to k, which avoids poor local optima caused by outliers.
    """
    n_candidates = min(2 * k + 4, len(sample.points))
    candidate_sets = [
        _refine_centroids(sample, _init_kmeans_plus_plus(sample, n_candidates, rng))
        for _ in range(_INIT_TRIALS)
    ]
    trials = [
        _refine_centroids(sample, _merge_clusters_ward(sample, centroids, k))
        for centroids in candidate_sets
    ]
    # Compare in single precision so that noise from summation order does not break ties between equal fits.
    return min(
        trials,
        key=lambda centroids: np.float32(
            sample.weights @ _compute_point_costs(sample.points, centroids)
        ),
    )


def _init_kmeans_plus_plus(
    sample: WeightedSample, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose k initial centroids with k-means++ (Arthur and Vassilvitskii, 2007)."""
    centroids, costs = [], np.inf
    for _ in range(k):
        sampling_weights = sample.weights * costs if centroids else sample.weights
        centroids.append(
            rng.choice(sample.points, p=sampling_weights / sampling_weights.sum())
        )
        costs = np.minimum(costs, squared_lengths(sample.points - centroids[-1]))
    return np.array(centroids)


def _merge_clusters_ward(
    sample: WeightedSample, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Repeatedly merge the pair of clusters with the smallest cost increase (Ward, 1963) until k remain."""
    sizes = np.bincount(
        find_nearest_centroids(sample.points, centroids), sample.weights, len(centroids)
    ).clip(min=1)
    while len(centroids) > k:
        left, right = np.triu_indices(len(centroids), 1)
        best_idx = (
            squared_lengths(centroids[left] - centroids[right])
            / (1 / sizes[left] + 1 / sizes[right])
        ).argmin()
        pair = [left[best_idx], right[best_idx]]
        centroids = np.vstack(
            [
                np.delete(centroids, pair, axis=0),
                np.average(centroids[pair], axis=0, weights=sizes[pair]),
            ]
        )
        sizes = np.append(np.delete(sizes, pair), sizes[pair].sum())
    return centroids


def _refine_centroids(sample: WeightedSample, centroids: np.ndarray) -> np.ndarray:
    labels = None
    for _ in range(_INIT_ITERATIONS):
        prev_labels = labels
        labels = find_nearest_centroids(sample.points, centroids)
        membership = _build_membership_matrix(labels, len(centroids), sample.weights)
        sizes = membership.sum(axis=1, keepdims=True)
        if np.array_equal(prev_labels, labels) or not sizes.all():
            break
        centroids = membership @ sample.points / sizes
    return centroids
