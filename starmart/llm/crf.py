"""A batched linear-chain conditional random field (Lafferty et al., 2001).

Arrays have one column per token, with sequences concatenated. Each time step is vectorised across
all sequences, so the Python loops only iterate up to the maximum sequence length.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SequenceBatch:
    """``features`` holds one row of feature IDs per template; ``lengths`` are sequence lengths."""

    features: np.ndarray
    lengths: np.ndarray

    def steps(self) -> list[np.ndarray]:
        """Return the token column indices for each time step after the first."""
        longest_first = np.argsort(-self.lengths, kind="stable")
        starts = (np.cumsum(self.lengths) - self.lengths)[longest_first]
        positions = np.arange(1, self.lengths.max(initial=0))
        active_counts = np.searchsorted(-self.lengths[longest_first], -positions)
        return [
            starts[:count] + position
            for position, count in zip(positions, active_counts)
        ]


@dataclass(frozen=True)
class ChainModel:
    """A CRF with emission weights by (tag, feature) and transitions by (previous, next) tag."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batch: SequenceBatch,
        tags: np.ndarray,
        shape: tuple[int, int],
        epochs: int = 60,
        learning_rate: float = 0.3,
        l2_penalty: float = 0.3,
    ) -> "ChainModel":
        """Fit ``shape`` weights with AdaGrad to maximise L2-penalised likelihood of ``tags``."""
        model = cls(np.zeros(shape), np.zeros((shape[0], shape[0])))
        parameters = (model.weights, model.transitions)
        squared_grads = [np.ones_like(param) for param in parameters]
        for _ in range(epochs):
            for param, gradient, acc in zip(
                parameters, model.gradients(batch, tags), squared_grads
            ):
                gradient += l2_penalty * param
                acc += 0.3 * (gradient**2 + 1 - acc)
                param -= learning_rate * gradient / np.sqrt(acc)
            learning_rate *= 0.96
        return model

    def decode(self, batch: SequenceBatch) -> np.ndarray:
        """Return each sequence's most likely tags using Viterbi. Ties go to the lower tag index."""
        scores = self.emissions(batch)
        steps = batch.steps()
        for tokens in steps:
            scores[:, tokens] += (
                scores[:, None, tokens - 1] + self.transitions[..., None]
            ).max(axis=0)
        tags = scores.argmax(axis=0)
        for tokens in reversed(steps):
            tags[tokens - 1] = (
                scores[:, tokens - 1] + self.transitions[:, tags[tokens]]
            ).argmax(0)
        return tags

    def emissions(self, batch: SequenceBatch) -> np.ndarray:
        """Compute the emission score of each tag for each token from its features."""
        return sum(
            self.weights.take(feature_ids, axis=1) for feature_ids in batch.features
        )

    def gradients(
        self, batch: SequenceBatch, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute gradients of the negative log-likelihood: expected minus observed counts."""
        scores = self.emissions(batch)
        steps = batch.steps()
        exp_emissions = np.exp(scores - scores.max(axis=0))
        exp_transitions = np.exp(self.transitions)
        alpha = _normalized(exp_emissions)
        beta = np.ones_like(exp_emissions)
        for tokens in steps:
            alpha[:, tokens] = _normalized(
                exp_transitions.T @ alpha[:, tokens - 1] * exp_emissions[:, tokens]
            )

        transition_grads = np.zeros_like(exp_transitions)
        for tokens in reversed(steps):
            weighted_beta = exp_emissions[:, tokens] * beta[:, tokens]
            prev_alpha = alpha[:, tokens - 1]
            prev_beta = exp_transitions @ weighted_beta
            beta[:, tokens - 1] = _normalized(prev_beta)
            transition_grads += exp_transitions * (
                (prev_alpha / (prev_alpha * prev_beta).sum(axis=0)) @ weighted_beta.T
            )
            np.subtract.at(transition_grads, (tags[tokens - 1], tags[tokens]), 1)

        errors = _normalized(alpha * beta)
        errors[tags, np.arange(len(tags))] -= 1
        feature_ids = batch.features.ravel()
        num_templates = len(batch.features)
        num_features = self.weights.shape[1]
        weight_grads = [
            np.bincount(feature_ids, np.tile(error, num_templates), num_features)
            for error in errors
        ]
        return np.stack(weight_grads), transition_grads


def _normalized(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=0)
