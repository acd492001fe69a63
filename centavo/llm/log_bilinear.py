"""A log-bilinear language model in NumPy (Mnih and Hinton, 2007), trained with NCE (Mnih and Teh, 2012)."""

import math
from dataclasses import dataclass

import numpy as np

# Groups per training step and tokens per group. Tokens in the same group share their noise samples.
_GROUPS, _GROUP_TOKENS = 64, 32
STEP_TOKENS = _GROUPS * _GROUP_TOKENS
_NOISE_SAMPLES = 10
_LEARNING_RATE = 0.1
# Small enough for a batch's logits to stay in the CPU cache.
_SCORING_BATCH_TOKENS = 256


@dataclass(frozen=True)
class LogBilinear:
    """Predicts a vector from the embeddings of the previous ``context`` tokens, using one matrix per position.

    An outcome's logit is the dot product of that vector and the outcome's embedding, plus its bias, plus its log
    probability under ``noise``. All weights are stored in one flat array so that they are easy to transfer and average.
    """

    inputs: int
    context: int
    dimension: int
    noise: np.ndarray

    def initial_weights(self) -> np.ndarray:
        """Return weights initialised so that the model predicts the noise distribution."""
        weights = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        embeddings, matrices, _, _ = self._parts(weights)
        rng = np.random.default_rng(0)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        matrices[:] = np.tile(np.eye(self.dimension), (self.context, 1))
        return weights

    def log_probabilities(
        self, weights: np.ndarray, contexts: np.ndarray, outcomes: np.ndarray
    ) -> np.ndarray:
        """Return each outcome's natural log probability given its row of ``contexts``, using the full softmax."""
        embeddings, matrices, output_embeddings, biases = self._parts(weights)
        # Append a constant 1 to each predicted vector so that one matrix product gives the logits, including the biases.
        output_weights = np.column_stack(
            [output_embeddings, biases + np.log(self.noise)]
        ).astype(np.float32)
        predicted = np.ones((_SCORING_BATCH_TOKENS, self.dimension + 1), np.float32)
        columns = np.arange(_SCORING_BATCH_TOKENS)
        log_probs = np.empty(len(outcomes), np.float32)
        for start in range(0, len(outcomes), _SCORING_BATCH_TOKENS):
            # Pad to a full batch so that floating-point rounding does not depend on a token's position in the corpus.
            batch = np.minimum(start + columns, len(outcomes) - 1)
            predicted[:, :-1] = (
                embeddings.take(contexts[batch], axis=0).reshape(
                    _SCORING_BATCH_TOKENS, -1
                )
                @ matrices
            )
            logits = output_weights @ predicted.T
            logits -= logits.max(axis=0)
            log_probs[batch] = logits[outcomes[batch], columns] - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_probs

    def train(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        outcomes: np.ndarray,
        epochs: int,
        seed: int,
    ) -> np.ndarray:
        """Run ``epochs`` passes of Adagrad over the tokens in random order and return the updated weights."""
        # An unpickled array has its own copy of the dtype, which makes np.add.at 50x slower. The view resets the dtype.
        weights = weights.view(np.float32).copy()
        squared_grad_sum = np.ones_like(weights)
        rng = np.random.default_rng(seed)
        steps = math.ceil(len(outcomes) / STEP_TOKENS)
        for _ in range(epochs):
            batches = np.resize(
                rng.permutation(len(outcomes)), (steps, _GROUPS, _GROUP_TOKENS)
            )
            samples = rng.choice(
                len(self.noise), (steps, _GROUPS, _NOISE_SAMPLES), p=self.noise
            )
            for batch, noise in zip(batches, samples):
                gradient = self.contrastive_gradient(
                    weights, contexts.take(batch, axis=0), outcomes[batch], noise
                )
                squared_grad_sum += gradient * gradient
                weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        return weights

    def contrastive_gradient(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        outcomes: np.ndarray,
        noise: np.ndarray,
    ) -> np.ndarray:
        """Return the noise-contrastive estimation (NCE) loss gradient for each group's ``outcomes`` versus ``noise``."""
        embeddings, matrices, output_embeddings, biases = self._parts(weights)
        inputs = embeddings.take(contexts, axis=0).reshape(outcomes.size, -1)
        predicted = (inputs @ matrices).reshape(*outcomes.shape, -1)
        true_embeddings = output_embeddings.take(outcomes, axis=0)
        noise_embeddings = output_embeddings.take(noise, axis=0)

        # Logits are already relative to the noise distribution, so the log-odds only need a sample count correction.
        adjusted_biases = biases - math.log(noise.shape[1])
        true_error = (
            _sigmoid(
                np.einsum("gtd,gtd->gt", predicted, true_embeddings)
                + adjusted_biases[outcomes]
            )[..., None]
            - 1
        )
        noise_error = _sigmoid(
            predicted @ noise_embeddings.mT + adjusted_biases[noise][:, None]
        )
        predicted_grad = (
            true_error * true_embeddings + noise_error @ noise_embeddings
        ).reshape(outcomes.size, -1)

        gradient = np.zeros_like(weights)
        embedding_grad, matrix_grad, output_grad, bias_grad = self._parts(gradient)
        _scatter_add_rows(embedding_grad, contexts, predicted_grad @ matrices.T)
        matrix_grad[:] = inputs.T @ predicted_grad
        _scatter_add_rows(output_grad, outcomes, true_error * predicted)
        _scatter_add_rows(output_grad, noise, noise_error.mT @ predicted)
        np.add.at(bias_grad, outcomes.ravel(), true_error.ravel())
        np.add.at(bias_grad, noise.ravel(), noise_error.sum(axis=1).ravel())
        return gradient

    @property
    def _shapes(self) -> list[tuple[int, ...]]:
        dim, n_outcomes = self.dimension, len(self.noise)
        return [
            (self.inputs, dim),
            (self.context * dim, dim),
            (n_outcomes, dim),
            (n_outcomes,),
        ]

    def _parts(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split ``weights`` into views of the input embeddings, stacked context matrices, output embeddings and biases."""
        ends = np.cumsum(list(map(math.prod, self._shapes)))
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(weights, ends), self._shapes)
        ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _scatter_add_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``matrix[rows] += values``, accumulating repeated rows. ``np.add.at`` is only fast on flat arrays."""
    width = matrix.shape[1]
    np.add.at(
        matrix.ravel(),
        (rows.reshape(-1, 1) * np.intp(width) + np.arange(width)).ravel(),
        values.ravel(),
    )
