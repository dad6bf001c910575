"""A factorization machine (Rendle, 2010) for binary classification over binary features.

Each feature has a linear weight and a latent vector, and each feature pair contributes the dot
product of its vectors. Unlike Spark's ``FMClassifier``, training uses per-feature regularization
that zeroes uninformative features, so noise does not accumulate over the terms of a long text.
"""

from dataclasses import dataclass

import numpy as np

from roofmatch.llm.blocks import lengths_to_offsets, concat_ranges

_BATCH_ROWS = 1024
_INITIAL_LEARNING_RATE = 0.15
_INIT_SCALE = 0.05
# Penalty multiplier for interactions, so that they fit only what the linear terms cannot.
_INTERACTION_PENALTY = 6
# Adam's decay rates for the first and second moments of the gradient.
_ADAM_BETAS = 0.9, 0.999


@dataclass(frozen=True)
class FactorizationMachine:
    """A model over CSR input. Row ``i`` is ``features[offsets[i] : offsets[i + 1]]``, with no duplicates."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, offsets: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        return self._forward(offsets, features)[0]

    def gradients(
        self, offsets: np.ndarray, features: np.ndarray, labels: np.ndarray
    ) -> tuple:
        """Return the gradients of mean log loss with respect to the bias, weights and factors."""
        probabilities, row_ids, factor_sums = self._forward(offsets, features)
        errors = (probabilities - labels) / len(labels)
        n_features = len(self.weights)
        weight_grads = np.bincount(features, errors[row_ids], n_features)
        weighted_sums = [
            np.bincount(features, (errors * sums)[row_ids], n_features)
            for sums in factor_sums
        ]
        factor_grads = (
            np.reshape(weighted_sums, self.factors.shape) - weight_grads * self.factors
        )
        return errors.sum(), weight_grads, factor_grads

    def _forward(self, offsets: np.ndarray, features: np.ndarray) -> tuple:
        # The pairwise interactions sum to (square of the sum - sum of the squares) / 2.
        n_rows = len(offsets) - 1
        row_ids = np.repeat(np.arange(n_rows), np.diff(offsets))
        unary_terms = self.weights - (self.factors**2).sum(axis=0) / 2
        factor_sums = [
            np.bincount(row_ids, factor[features], n_rows) for factor in self.factors
        ]
        logits = self.bias + np.bincount(row_ids, unary_terms[features], n_rows)
        logits += sum(sums**2 for sums in factor_sums) / 2
        return (1 + np.tanh(logits / 2)) / 2, row_ids, factor_sums


def fit_machine(
    offsets: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    penalties: np.ndarray,
    n_factors: int,
    n_steps: int,
) -> FactorizationMachine:
    """Minimize the total log loss with mini-batch proximal Adam, using a fixed random seed.

    Each penalty applies to a feature's absolute weight and to the L2 norm of its latent vector.
    The vector penalty is warmed up so that vectors are not zeroed before they can learn.
    """
    rng = np.random.default_rng(0)
    n_rows = len(labels)
    model = FactorizationMachine(
        bias=np.array(np.log((labels.sum() + 1) / (n_rows - labels.sum() + 1))),
        weights=np.zeros(len(penalties)),
        factors=rng.normal(0, _INIT_SCALE, (n_factors, len(penalties))),
    )
    params = model.bias, model.weights, model.factors
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(param) for param in params] for _ in _ADAM_BETAS
    )
    for step in range(1, n_steps + 1 if len(features) else 0):
        row_ids = rng.choice(n_rows, min(n_rows, _BATCH_ROWS), replace=False)
        lengths = offsets[row_ids + 1] - offsets[row_ids]
        batch = (
            lengths_to_offsets(lengths),
            features[concat_ranges(offsets[row_ids], lengths)],
        )
        gradients = model.gradients(*batch, labels[row_ids])
        lr = _INITIAL_LEARNING_RATE * (1 - (step - 1) / n_steps)
        step_sizes = []
        for param, gradient, exp_avg, exp_avg_sq in zip(
            params, gradients, exp_avgs, exp_avg_sqs
        ):
            exp_avg += (1 - _ADAM_BETAS[0]) * (gradient - exp_avg)
            exp_avg_sq += (1 - _ADAM_BETAS[1]) * (gradient**2 - exp_avg_sq)
            step_sizes.append(
                lr / (np.sqrt(exp_avg_sq / (1 - _ADAM_BETAS[1] ** step)) + 1 / n_rows)
            )
            param -= step_sizes[-1] * exp_avg
        interaction_penalty = _INTERACTION_PENALTY * min(4 * step / n_steps, 1)
        _soft_threshold_columns(model.weights[None], step_sizes[1] * penalties / n_rows)
        _soft_threshold_columns(
            model.factors, interaction_penalty * step_sizes[2] * penalties / n_rows
        )
    return model


def _soft_threshold_columns(vectors: np.ndarray, thresholds: np.ndarray) -> None:
    """Apply group soft-thresholding in place, shrinking each column toward zero."""
    norms = np.maximum(np.linalg.norm(vectors, axis=0), np.finfo(float).eps)
    vectors *= np.maximum(1 - thresholds / norms, 0)
