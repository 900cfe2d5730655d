"""A second-order factorization machine for binary features and labels.

Based on Rendle, "Factorization Machines" (2010). Each feature has a linear weight and a latent
vector, and each pair of active features contributes the dot product of their vectors. The sum over
all pairs is computed in linear time as (square of the sum - sum of the squares) / 2.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from orderlake.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_ids,
)


class Machine(NamedTuple):
    """Model parameters, with one ``weights`` entry and one ``factors`` column per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a ragged array of feature indices."""
        return self._forward(features, offsets)[0]

    def gradient(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> "Machine":
        """Compute the gradient of the mean logistic loss."""
        probs, vectors, sums = self._forward(features, offsets)
        errors = (probs - labels) / len(labels)
        rows = offsets_to_row_ids(offsets)
        n_features = len(self.weights)
        entry_grads = (sums.take(rows, axis=1) - vectors) * errors[rows]
        weight_grad = np.bincount(features, errors[rows], n_features)
        factor_grad = np.array(
            [np.bincount(features, grad, n_features) for grad in entry_grads]
        )
        return Machine(
            errors.sum(keepdims=True),
            weight_grad,
            factor_grad.reshape(self.factors.shape),
        )

    def _forward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        vectors = self.factors.take(features, axis=1)
        sums = row_sums(vectors, offsets)
        unary_terms = self.weights - (self.factors**2).sum(axis=0) / 2
        logits = (
            self.bias
            + row_sums(unary_terms[features], offsets)
            + (sums**2).sum(axis=0) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, vectors, sums


@dataclass(frozen=True)
class TrainingConfig:
    """Proximal AdaGrad hyperparameters. Penalties are relative to the loss summed over all rows.

    ``weight_penalty`` is an L1 penalty that keeps most weights at zero, so rows with many features
    do not accumulate noise. ``factor_penalty`` is an L2 penalty. ``rank`` 0 gives a linear model.
    """

    rank: int = 8
    steps: int = 400
    batch_rows: int = 512
    learning_rate: float = 2.0
    factor_learning_rate: float = 0.1
    weight_penalty: float = 1.0
    factor_penalty: float = 5.0
    seed: int = 0

    def fit(
        self,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        l1_multipliers: np.ndarray,
        scales: np.ndarray | float = 1.0,
    ) -> Machine:
        """Fit a factorization machine. Deterministic given the same rows in the same order.

        ``l1_multipliers`` scales the weight penalty per feature, as in the adaptive lasso.
        ``scales`` is each feature's value in pairwise interactions. It is absorbed into the latent
        vector, so a smaller scale means smaller initial values, a lower learning rate and stronger
        regularization.
        """
        rng = np.random.default_rng(self.seed)
        n_rows = len(labels)
        n_features = len(l1_multipliers)
        prior = np.log([(labels.sum() + 1) / (n_rows - labels.sum() + 2)])
        model = Machine(
            prior,
            np.zeros(n_features),
            rng.normal(0, 0.01, (self.rank, n_features)) * scales,
        )
        sum_sq_grads = [np.full_like(param, 1e-4) for param in model]
        rates = (
            self.learning_rate,
            self.learning_rate,
            self.factor_learning_rate * scales,
        )
        decay = self.factor_penalty / scales**2

        for _ in range(self.steps if n_features else 0):
            rows = rng.choice(n_rows, min(n_rows, self.batch_rows), replace=False)
            sizes = offsets[rows + 1] - offsets[rows]
            batch = (
                features[concat_ranges(offsets[rows], sizes)],
                sizes_to_offsets(sizes),
                labels[rows],
            )
            grads = model.gradient(*batch)
            sum_sq_grads = [acc + grad**2 for acc, grad in zip(sum_sq_grads, grads)]
            step_sizes = Machine(
                *(rate / np.sqrt(acc) for rate, acc in zip(rates, sum_sq_grads))
            )
            updated = Machine(
                *(
                    param - lr * grad
                    for param, lr, grad in zip(model, step_sizes, grads)
                )
            )
            l1_threshold = (
                step_sizes.weights * l1_multipliers * self.weight_penalty / n_rows
            )
            model = updated._replace(
                weights=updated.weights
                - updated.weights.clip(-l1_threshold, l1_threshold),
                factors=updated.factors / (1 + step_sizes.factors * decay / n_rows),
            )
        return model
