"""A second-order factorisation machine (Rendle 2010) with a logistic output.

Each feature has a weight and a short vector of latent factors, and two features interact through
the inner product of their vectors. A row's pairwise interactions take linear time, by the identity
sum over i < j of <v_i, v_j> x_i x_j = (|sum of v_i x_i|^2 - sum of |v_i|^2 x_i^2) / 2.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from staymart.llm.words import lengths_to_offsets, concat_ranges

# Clip standardised features to this many standard deviations so that no single feature dominates.
MAX_DEVIATIONS = 4


@dataclass(frozen=True)
class Features:
    """Feature matrix with a few `dense` columns and hashed sparse features in CSR layout.

    `bounds` holds the row offsets into `slots` (the hash bucket indices) and `values`.
    """

    dense: np.ndarray
    bounds: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each sparse entry."""
        return np.repeat(np.arange(len(self.dense)), np.diff(self.bounds))

    def take(self, row_indices: np.ndarray) -> "Features":
        """Return the features for the given rows."""
        lengths = np.diff(self.bounds)[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], lengths)
        sparse = (
            lengths_to_offsets(lengths),
            self.slots[entry_indices],
            self.values[entry_indices],
        )
        return Features(self.dense[row_indices], *sparse)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and hyperparameters for mini-batch AdaGrad with L2 regularisation.

    `prior` is the initial probability of label 1, and the prediction if there is no training data.
    """

    slots: int = 1 << 16
    rank: int = 8
    steps: int = 400
    batch_rows: int = 128
    rate: float = 0.15
    dense_penalty: float = 1e-3
    slot_penalty: float = 1e-4
    prior: float = 0.8
    seed: int = 0


class FactorisationMachine:
    """Binary classifier over dense and hashed sparse features.

    Row 0 of each parameter matrix holds the linear weights; the other rows hold the latent factors.
    """

    def __init__(
        self, features: Features, labels: np.ndarray, training: TrainingConfig
    ):
        """Fit the model to examples with labels 0 and 1."""
        rng = np.random.default_rng(training.seed)
        n_dense = features.dense.shape[1]
        self.bias = np.log([training.prior / (1 - training.prior)])
        self.dense = np.zeros((1 + training.rank, n_dense))
        self.sparse = np.zeros((1 + training.rank, training.slots))
        self.centre = np.zeros(n_dense)
        self.spread = np.ones(n_dense)
        if not len(labels):
            return
        self.centre = features.dense.mean(0)
        self.spread = features.dense.std(0) + 0.02
        for param in (self.dense, self.sparse):
            param[1:] = rng.normal(0, 0.01, param[1:].shape)
        params = (self.bias, self.dense, self.sparse)
        accumulators = [np.full_like(param, 1e-4) for param in params]
        for _ in range(training.steps):
            row_indices = rng.integers(len(labels), size=training.batch_rows)
            gradients = self._gradients(
                features.take(row_indices), labels[row_indices], training
            )
            for param, accumulator, gradient in zip(params, accumulators, gradients):
                accumulator += gradient**2
                param -= training.rate * gradient / np.sqrt(accumulator)

    def standardise(self, dense: np.ndarray) -> np.ndarray:
        """Centre and scale the dense features, clipping at `MAX_DEVIATIONS`."""
        return np.clip(
            (dense - self.centre) / self.spread, -MAX_DEVIATIONS, MAX_DEVIATIONS
        )

    def probabilities(self, features: Features) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return self._forward(features)[0]

    def _forward(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities and the weighted feature sums for each parameter matrix row."""
        dense = self.standardise(features.dense)
        n_rows = len(features.dense)

        def sparse_dot(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.bincount(
                features.owners, weights[features.slots] * values, n_rows
            )

        sums = np.einsum("fd,rd->fr", self.dense, dense)
        sums += [sparse_dot(weights, features.values) for weights in self.sparse]
        sum_of_squares = np.einsum("d,rd->r", (self.dense[1:] ** 2).sum(0), dense**2)
        sum_of_squares += sparse_dot((self.sparse[1:] ** 2).sum(0), features.values**2)
        logits = self.bias + sums[0] + ((sums[1:] ** 2).sum(0) - sum_of_squares) / 2
        return (1 + np.tanh(logits / 2)) / 2, sums

    def _gradients(
        self, batch: Features, labels: np.ndarray, training: TrainingConfig
    ) -> tuple:
        probabilities, sums = self._forward(batch)
        errors = (probabilities - labels) / len(labels)
        dense = self.standardise(batch.dense)
        sums_grad = np.vstack([errors, sums[1:] * errors])

        def sum_by_slot(row_weights: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.bincount(
                batch.slots, row_weights[batch.owners] * values, training.slots
            )

        dense_grad = training.dense_penalty * self.dense + sums_grad @ dense
        dense_grad[1:] -= self.dense[1:] * (errors @ dense**2)
        sparse_grad = training.slot_penalty * self.sparse + [
            sum_by_slot(g, batch.values) for g in sums_grad
        ]
        sparse_grad[1:] -= self.sparse[1:] * sum_by_slot(errors, batch.values**2)
        return errors.sum(), dense_grad, sparse_grad
