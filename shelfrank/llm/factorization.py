"""A second-order factorization machine (Rendle, 2010) with a logistic output, over sets of term IDs."""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from shelfrank.core.matrices import sum_by_label
from shelfrank.llm.batches import bounds, segment_ids, segment_positions

_BATCH_ROWS = 256
_MIN_STEPS = 400
_EPOCHS = 4
_LEARNING_RATES = {"bias": 0.5, "weights": 0.5, "factors": 0.1}

# Gaussian prior variances (L2 regularization), which suppress terms that correlate with a label only by chance.
_PRIOR_VARIANCES = {"bias": 100.0, "weights": 25.0, "factors": 1.0}


class TermSets(NamedTuple):
    """Sparse rows, stored as concatenated term IDs and the number of terms per row."""

    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_matrix(cls, term_matrix: np.ndarray) -> Self:
        """Build term sets from the nonzero entries of a matrix with one column per term."""
        return cls(
            term_matrix.nonzero()[1].astype(np.int32),
            np.count_nonzero(term_matrix, axis=1),
        )

    def take(self, indices: np.ndarray) -> Self:
        """Select the rows at the given indices."""
        counts = self.counts[indices]
        return TermSets(
            self.terms[
                np.repeat(bounds(self.counts)[indices], counts)
                + segment_positions(counts)
            ],
            counts,
        )


@dataclass
class FactorizationMachine:
    """Scores a row by summing its terms' linear weights and the pairwise dot products of their latent factors.

    A term's feature value is its fixed entry in ``strengths`` rather than 1.
    """

    strengths: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: TermSets,
        labels: np.ndarray,
        feature_values: np.ndarray,
        rank: int,
        seed: int,
    ) -> Self:
        """Train with mini-batch AdaGrad. With no training examples, the model predicts about 0.25 for every row."""
        rng = np.random.default_rng(seed)
        prior_logit = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1.5))
        factors = rng.normal(0, 0.05, (len(feature_values), rank))
        model = cls(
            feature_values,
            np.array([prior_logit]),
            np.zeros(len(feature_values)),
            factors,
        )
        squared_grad_sums = dict.fromkeys(_LEARNING_RATES, 1e-4)
        for _ in range(
            max(_MIN_STEPS, _EPOCHS * len(labels) // _BATCH_ROWS) if len(labels) else 0
        ):
            batch = rng.choice(
                len(labels), min(_BATCH_ROWS, len(labels)), replace=False
            )
            for name, gradient in model._gradients(
                rows.take(batch), labels[batch]
            ).items():
                param = getattr(model, name)
                gradient = gradient + param / (_PRIOR_VARIANCES[name] * len(labels))
                squared_grad_sums[name] = squared_grad_sums[name] + gradient**2
                param -= (
                    _LEARNING_RATES[name] * gradient / np.sqrt(squared_grad_sums[name])
                )
        return model

    def probabilities(self, rows: TermSets) -> np.ndarray:
        """Predict the probability of label 1 for each row, in time linear in its number of terms."""
        return self._forward(rows)[0]

    def _forward(self, rows: TermSets) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities and, for each term, the sum of the scaled factors of the other terms in its row."""
        row_ids = segment_ids(rows.counts)
        values = self.strengths[rows.terms]
        term_factors = self.factors[rows.terms] * values[:, None]
        other_factor_sums = (
            sum_by_label(term_factors, row_ids, len(rows.counts))[row_ids]
            - term_factors
        )
        contributions = (
            self.weights[rows.terms] * values
            + np.einsum("ij,ij->i", term_factors, other_factor_sums) / 2
        )
        logits = self.bias + np.bincount(row_ids, contributions, len(rows.counts))
        return (1 + np.tanh(logits / 2)) / 2, other_factor_sums

    def _gradients(self, rows: TermSets, labels: np.ndarray) -> dict[str, np.ndarray]:
        probabilities, other_factor_sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        term_grads = np.repeat(errors, rows.counts) * self.strengths[rows.terms]
        return {
            "bias": errors.sum(keepdims=True),
            "weights": np.bincount(rows.terms, term_grads, len(self.weights)),
            "factors": sum_by_label(
                other_factor_sums * term_grads[:, None], rows.terms, len(self.weights)
            ),
        }
