"""A log-bilinear model of the next token given the previous two (Mnih and Hinton, 2007).

The context embeddings, each multiplied by its position matrix, sum to a predicted embedding. Its
dot product with a token's target embedding, plus the token's bias, is the log of the factor by
which the context scales that token's prior probability. Training uses noise-contrastive estimation
(Mnih and Teh, 2012), with the prior as the noise distribution.

Examples are arrays with three columns: the two context tokens in order, then the target token.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_LEARNING_RATE = 0.1
# Examples in a group share their noise samples, so one matrix product scores the whole group.
_GROUP, _NOISE_PER_GROUP = 32, 12
_EXAMPLES_PER_STEP = 64 * _GROUP
_EXAMPLES_PER_PRODUCT = 8192


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``table[rows] += values``, accumulating over repeated row indices."""
    width = table.shape[1]
    flat_idx = rows.reshape(-1, 1) * width + np.arange(width)
    np.add.at(table.reshape(-1), flat_idx.reshape(-1), values.reshape(-1))


@dataclass(frozen=True)
class LogBilinear:
    """Model parameters: each token's ``prior``, and all learned ``weights`` in one matrix.

    The matrix stacks the context embeddings, the target embeddings and the two position matrices.
    The last component of a prediction is fixed at 1, so the last component of a target embedding
    acts as its bias.
    """

    prior: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(cls, prior: np.ndarray, dimensions: int, seed: int) -> LogBilinear:
        """Initialise a model that predicts the prior in every context."""
        contexts = np.random.default_rng(seed).normal(0, 0.1, (len(prior), dimensions))
        positions = np.tile(np.eye(dimensions), (2, 1))
        return cls(
            prior, np.vstack([contexts, 0 * contexts, positions]).astype(np.float32)
        )

    def train(
        self, examples: np.ndarray, squared_grads: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one AdaGrad epoch, updating the per-row accumulator ``squared_grads`` in place."""
        prior_cdf = np.cumsum(self.prior)
        examples = examples[rng.permutation(len(examples))]
        for start in range(0, len(examples), _EXAMPLES_PER_STEP):
            batch = examples[start : start + _EXAMPLES_PER_STEP]
            # Pad an incomplete final group by repeating examples.
            groups = np.resize(batch, (-(-len(batch) // _GROUP), _GROUP, 3))
            draws = rng.random((len(groups), _NOISE_PER_GROUP)) * prior_cdf[-1]
            gradient = self.gradient(groups, np.searchsorted(prior_cdf, draws))
            squared_grads += np.mean(gradient**2, axis=1)
            self.weights[:] += (
                gradient * (_LEARNING_RATE / np.sqrt(squared_grads))[:, None]
            )

    def gradient(self, groups: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Compute the NCE log-likelihood gradient for each group's targets and noise samples."""
        _, targets, positions = self._parts(self.weights)
        embedded, predicted = self._predict(groups)
        positives = targets.take(groups[..., 2], axis=0)
        negatives = targets.take(noise, axis=0)
        log_noise_count = np.float32(np.log(noise.shape[1]))
        pos_weight = _sigmoid(
            log_noise_count - np.einsum("ged,ged->ge", predicted, positives)
        )[..., None]
        neg_weight = _sigmoid(predicted @ negatives.mT - log_noise_count)
        error = (pos_weight * positives - neg_weight @ negatives).reshape(
            len(embedded), -1
        )
        error[:, -1] = 0

        # Avoid zeros_like: add.at is many times slower with the dtype object of an unpickled array.
        gradient = np.zeros(self.weights.shape, np.float32)
        context_grad, target_grad, position_grad = self._parts(gradient)
        _scatter_add(target_grad, groups[..., 2], pos_weight * predicted)
        _scatter_add(target_grad, noise, -(neg_weight.mT @ predicted))
        _scatter_add(context_grad, groups[..., :2], error @ positions.T)
        position_grad[:] = embedded.T @ error
        return gradient

    def log_normalisers(self) -> np.ndarray:
        """Compute the log normalising constant for every pair of context tokens.

        A token's scaling factor is the product of one factor per position, so a single matrix
        product gives all the constants exactly, and scoring never has to sum over the vocabulary.
        """
        contexts, targets, positions = self._parts(self.weights)
        shared_bias = (np.log(self.prior).astype(np.float32) + targets[:, -1]) / 2
        factors, max_logits = [], []
        for position in np.split(positions, 2):
            logits = contexts @ position[:, :-1] @ targets[:, :-1].T + shared_bias
            max_logits.append(logits.max(axis=1, keepdims=True))
            factors.append(np.exp(logits - max_logits[-1]))
        return np.log(factors[0] @ factors[1].T) + max_logits[0] + max_logits[1].T

    def log_gains(
        self, examples: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the log ratio of each target token's normalised probability to its prior."""
        _, targets, _ = self._parts(self.weights)
        scores = [
            np.einsum(
                "ed,ed->e", self._predict(chunk)[1], targets.take(chunk[:, 2], axis=0)
            )
            for chunk in np.array_split(
                examples, len(examples) // _EXAMPLES_PER_PRODUCT + 1
            )
        ]
        return np.concatenate(scores) - log_normalisers[examples[:, 0], examples[:, 1]]

    def _parts(self, matrix: np.ndarray) -> list[np.ndarray]:
        return np.split(matrix, [len(self.prior), 2 * len(self.prior)])

    def _predict(self, examples: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings and the predicted target embedding."""
        contexts, _, positions = self._parts(self.weights)
        embedded = contexts.take(examples[..., :2], axis=0).reshape(-1, len(positions))
        predicted = embedded @ positions
        predicted[:, -1] = 1
        return embedded, predicted.reshape(*examples.shape[:-1], -1)
