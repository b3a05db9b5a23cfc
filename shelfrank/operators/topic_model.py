"""Fit a topic model to all reviews using expectation maximization (EM) over hashed word features.

Each iteration is one Spark job that computes every document's posterior topic probabilities and sums them per word
(Nigam et al., 2000). Iterations continue until the log likelihood converges.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.core.matrices import (
    Batches,
    as_arrays,
    as_matrix,
    map_batches,
    packed,
    sum_batches,
    sum_by_label,
)
from shelfrank.core.ordering import top_n_per_key
from shelfrank.core.scratch import materialize
from shelfrank.functions.fields import DEFAULT_SEED
from shelfrank.functions.text import STOP_WORDS
from shelfrank.operators.tokens import TokenizedTexts, tokenize_texts, count_by_key
from shelfrank.operators.topics import CATEGORY_COUNT

# Number of feature hashing buckets, which bounds the model size regardless of vocabulary size.
N_FEATURES = 2**17

_SMOOTHING = 0.1
_INFERENCE_ITERATIONS = 10

# Values are rounded to multiples of this step so their sums are exact and independent of partitioning.
_QUANTIZATION_STEP = 2.0**-12


@dataclass(frozen=True)
class TopicModelResult:
    """Result of fitting a topic model.

    Attributes:
        words: Each topic's most representative words, in rank order.
        rows: The input rows with ``topic_shares``, ``main_topic`` (0-based) and that topic's ``topic_words``.
    """

    words: list[list[str]]
    rows: DataFrame


def fit_topic_model(
    df: DataFrame,
    text_col: str,
    n_topics: int = CATEGORY_COUNT,
    n_words: int = 5,
    seed: int = DEFAULT_SEED,
    tolerance: float = 1e-4,
) -> TopicModelResult:
    """Fit ``n_topics`` topics to ``text_col``, which is dropped from the result. Each word counts once per document.

    Fitting stops once the relative improvement in log likelihood is at most ``tolerance``.
    """
    passthrough_cols = [name for name in df.columns if name != text_col]
    documents = materialize(df)
    word_shares = _fit_word_distributions(
        documents, text_col, n_topics, seed, tolerance
    )

    def infer_topics(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            as_arrays(
                _infer_topic_distributions(
                    _get_distinct_words(batch[text_col]), len(batch), word_shares
                )
            )
        ]

    doc_topics = materialize(
        map_batches(documents, infer_topics, "topic_shares array<double>", df.columns)
    )
    top_words = _get_top_topic_words(doc_topics, text_col, n_topics, n_words)
    main_topic = F.expr(
        "int(array_position(topic_shares, array_max(topic_shares))) - 1 AS main_topic"
    )
    topic_words = F.get(F.lit(top_words).cast("array<array<string>>"), "main_topic")
    return TopicModelResult(
        top_words,
        doc_topics.select(*passthrough_cols, "topic_shares", main_topic).withColumn(
            "topic_words", topic_words
        ),
    )


def _get_distinct_words(texts: pa.Array) -> TokenizedTexts:
    """Return the first occurrence of each content word in each text."""
    tokens = tokenize_texts(texts)
    content_idx = np.flatnonzero(tokens.has_content(STOP_WORDS))
    first_idx = content_idx[
        np.sort(
            np.unique(
                tokens.rows[content_idx] << 32 | tokens.ids[content_idx],
                return_index=True,
            )[1]
        )
    ]
    return TokenizedTexts(
        tokens.vocabulary, tokens.ids[first_idx], tokens.rows[first_idx]
    )


def _fit_word_distributions(
    documents: DataFrame, text_col: str, n_topics: int, seed: int, tolerance: float
) -> np.ndarray:
    """Run EM and return P(feature | topic) as a feature-by-topic matrix."""

    def hash_features(batch: pa.RecordBatch) -> list[pa.Array]:
        tokens = _get_distinct_words(batch[text_col])
        offsets = np.searchsorted(tokens.rows, range(len(batch) + 1))
        return [pa.ListArray.from_arrays(offsets, tokens.hashes() % N_FEATURES)]

    weights = np.random.default_rng(seed).uniform(0.5, 1.5, (N_FEATURES, n_topics))
    log_likelihood = -np.inf
    with packed(
        map_batches(
            documents.select(text_col), hash_features, "features array<bigint>", []
        )
    ) as hashed_docs:
        while True:
            word_shares = (weights / weights.sum(axis=0)).astype(np.float32)
            totals = sum_batches(
                hashed_docs,
                partial(_compute_expected_counts, word_shares),
                (N_FEATURES + 1, n_topics),
            )
            prev_log_likelihood, log_likelihood = log_likelihood, totals[-1, 0]
            if log_likelihood - prev_log_likelihood <= tolerance * abs(log_likelihood):
                return word_shares
            # Smooth observed features only. The rest get an epsilon so a topic with no documents stays well defined.
            weights = totals[:-1] + np.where(
                totals[:-1].any(axis=1, keepdims=True), _SMOOTHING, 1e-30
            )


def _compute_expected_counts(
    word_shares: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Return expected feature counts per topic (E-step), plus a final row with the log likelihood in its first cell."""
    features = batch["features"].flatten().to_numpy()
    row_indices = pc.list_parent_indices(batch["features"]).to_numpy()
    log_probs = sum_by_label(np.log(word_shares[features]), row_indices, len(batch))
    log_likelihoods = np.logaddexp.reduce(log_probs, axis=1, keepdims=True)
    totals = sum_by_label(
        _quantize(np.exp(log_probs - log_likelihoods))[row_indices],
        features,
        N_FEATURES + 1,
    ).astype(np.float64)
    totals[-1, 0] = _quantize(log_likelihoods).sum()
    return totals


def _infer_topic_distributions(
    tokens: TokenizedTexts, n_texts: int, word_shares: np.ndarray
) -> np.ndarray:
    """Infer each text's topic distribution from its tokens. Texts with no tokens get a uniform distribution."""
    token_probs = word_shares[tokens.hashes() % N_FEATURES]
    topic_shares = np.ones((n_texts, word_shares.shape[1]))
    for _ in range(_INFERENCE_ITERATIONS):
        token_weights = token_probs * topic_shares[tokens.rows]
        topic_shares = (
            sum_by_label(
                token_weights / token_weights.sum(axis=1, keepdims=True),
                tokens.rows,
                n_texts,
            )
            + _SMOOTHING
        )
    return topic_shares / topic_shares.sum(axis=1, keepdims=True)


def _get_top_topic_words(
    doc_topics: DataFrame, text_col: str, n_topics: int, n_words: int
) -> list[list[str]]:
    """Aggregate over the full vocabulary and return the words that are common in each topic and rare in the others."""

    def compute_word_weights(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            tokens = _get_distinct_words(batch[text_col])
            topic_shares = _quantize(as_matrix(batch["topic_shares"]))
            word_ids = count_by_key(tokens.ids)[0]
            weights = sum_by_label(
                topic_shares[tokens.rows], tokens.ids, len(tokens.vocabulary)
            )[word_ids].astype(np.float64)
            words = pa.array(tokens.vocabulary, pa.string()).take(word_ids)
            yield pa.record_batch({"word": words, "weights": as_arrays(weights)})

    word_weights = doc_topics.select(text_col, "topic_shares").mapInArrow(
        compute_word_weights, "word string, weights array<double>"
    )
    sums = [F.sum(F.col("weights")[topic]) for topic in range(n_topics)]
    word_scores = word_weights.groupBy("word").agg(
        F.array(*[weight * weight / sum(sums) for weight in sums]).alias("typicality")
    )
    by_topic = word_scores.select(
        "word", F.posexplode("typicality").alias("topic", "typicality")
    )
    top_words = top_n_per_key(
        by_topic, ["topic"], [F.desc("typicality"), "word"], n_words, "place"
    )
    ranked_rows = sorted(top_words.select("place", "topic", "word").collect())
    return [
        [row.word for row in ranked_rows if row.topic == topic]
        for topic in range(n_topics)
    ]


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.round(values / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
