"""A second-order factorisation machine binary classifier (Rendle, "Factorization Machines", 2010).

Each feature has a linear weight and a latent vector, and pairwise interactions are dot products of
those vectors. The sum over all pairs equals half of (the square of the sum minus the sum of the
squares), so scoring a row is linear in its number of non-zero features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A row's feature indices and values. Indices must be non-empty and unique.
SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for AdaGrad on the logistic loss, with an L2 ``penalty``."""

    rank: int = 8
    steps: int = 600
    batch_rows: int = 48
    learning_rate: float = 0.1
    penalty: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class _Batch:
    indices: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[SparseRow]) -> "_Batch":
        indices, values = zip(*rows)
        return cls(
            np.concatenate(indices),
            np.concatenate(values),
            np.array([*map(len, values)]),
        )

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        return np.add.reduceat(terms, np.cumsum(self.sizes) - self.sizes, axis=-1)


@dataclass(frozen=True)
class FactorisationMachine:
    """``parameters`` has one column per feature: its linear weight, then its latent vector."""

    bias: float
    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: Sequence[SparseRow],
        labels: np.ndarray,
        num_features: int,
        training: TrainingConfig,
    ) -> "FactorisationMachine":
        """Fit the model to 0/1 labels. With no training rows, it always predicts 0.5."""
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        model = cls(bias, np.zeros((1 + training.rank, num_features)))
        if not rows:
            return model
        rng = np.random.default_rng(training.seed)
        model.parameters[1:] = rng.normal(0, 0.01, (training.rank, num_features))
        squared_grads = np.full_like(model.parameters, 1e-3)
        for batch_indices in rng.integers(
            len(rows), size=(training.steps, training.batch_rows)
        ):
            gradient = model.gradient(
                [rows[index] for index in batch_indices], labels[batch_indices]
            )
            gradient += training.penalty * model.parameters
            squared_grads += gradient**2
            model.parameters[:] -= (
                training.learning_rate * gradient / np.sqrt(squared_grads)
            )
        return model

    def probabilities(self, rows: Sequence[SparseRow]) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        return self._forward(_Batch.of(rows))[0]

    def gradient(self, rows: Sequence[SparseRow], labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean logistic loss with respect to ``parameters``."""
        batch = _Batch.of(rows)
        probabilities, terms, sums = self._forward(batch)
        errors = (
            np.repeat((probabilities - labels) / len(rows), batch.sizes) * batch.values
        )
        logit_grads = np.repeat(sums, batch.sizes, axis=1) - terms
        logit_grads[0] = 1
        num_features = self.parameters.shape[1]
        return np.stack(
            [
                np.bincount(batch.indices, grad * errors, num_features)
                for grad in logit_grads
            ]
        )

    def _forward(self, batch: _Batch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(batch.indices, axis=1) * batch.values
        sums = batch.row_sums(terms)
        interactions = (sums[1:] ** 2 - batch.row_sums(terms[1:] ** 2)).sum(axis=0) / 2
        return (1 + np.tanh((self.bias + sums[0] + interactions) / 2)) / 2, terms, sums
