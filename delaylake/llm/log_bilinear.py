"""A log-bilinear language model over word classes, in NumPy (Mnih and Teh, ICML 2012).

The context's class embeddings are multiplied by position-specific matrices and summed into a
predicted vector. A class's score is the dot product of its output embedding with that prediction,
plus its bias and log frequency. Training uses noise-contrastive estimation (NCE) with unigram
noise, which avoids summing over all classes. Scoring uses the full softmax, so probabilities are
exactly normalized.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

_LEARNING_RATE = 0.15
_INITIAL_SCALE = 0.1
_BATCH_TOKENS = 1024
# Tokens in a group share noise samples, so noise scores can be computed as matrix products.
_GROUP_TOKENS = 16
_NOISE_SAMPLES = 16
_CONTEXTS_PER_MATMUL = 256
_TOKENS_PER_MATMUL = 4096


@dataclass(frozen=True)
class LogBilinear:
    """Log-bilinear model with zero-based class ids. The id after the last marks the start of text.

    ``state`` has two rows, the weights and Adagrad's accumulated squared gradients, so models from
    multiple tasks can be averaged as flat vectors.
    """

    frequencies: np.ndarray
    context: int
    dimensions: int
    state: np.ndarray

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, context: int, dimensions: int, seed: int
    ) -> "LogBilinear":
        """Initialize a model that predicts the unigram frequencies regardless of context."""
        shapes = _parameter_shapes(len(frequencies), context, dimensions)
        state = np.zeros((2, sum(map(math.prod, shapes))), np.float32)
        state[1] = 1
        model = cls(frequencies, context, dimensions, state)
        input_emb, position_weights, _, _ = model._parts(state[0])
        input_emb[:] = np.random.default_rng(seed).normal(
            0, _INITIAL_SCALE, input_emb.shape
        )
        position_weights[:] = np.tile(np.eye(dimensions), (context, 1))
        return model

    def with_state(self, state: np.ndarray) -> "LogBilinear":
        """Return a new model with the same configuration and a copy of ``state``."""
        return replace(self, state=state.astype(np.float32).reshape(self.state.shape))

    def contexts_of(self, class_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the class ids preceding each token within its text, nearest first."""
        position = np.arange(len(class_ids)) - np.repeat(offsets[:-1], np.diff(offsets))
        bos_id = len(self.frequencies)
        lags = range(1, self.context + 1)
        return np.column_stack(
            [np.where(position >= k, np.roll(class_ids, k), bos_id) for k in lags]
        )

    def learn(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one shuffled epoch of NCE training, updating the state in place."""
        n_groups = math.ceil(len(targets) / _GROUP_TOKENS)
        shuffled_indices = np.resize(
            rng.permutation(len(targets)), (n_groups, _GROUP_TOKENS)
        )
        noise = rng.choice(
            len(self.frequencies), (n_groups, _NOISE_SAMPLES), p=self.frequencies
        )
        weights, sum_squared_grads = self.state
        step = _BATCH_TOKENS // _GROUP_TOKENS
        for start in range(0, n_groups, step):
            batch = shuffled_indices[start : start + step].ravel()
            gradient = self._gradient(
                contexts[batch], targets[batch], noise[start : start + step]
            )
            sum_squared_grads += gradient**2
            weights += _LEARNING_RATE * gradient / np.sqrt(sum_squared_grads)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's natural log probability, normalizing once per unique context."""
        input_emb, position_weights, output_emb, biases = self._parts(self.state[0])
        biases = biases + np.log(self.frequencies).astype(np.float32)
        shape = (len(input_emb),) * self.context
        codes, inverse = np.unique(
            np.ravel_multi_index(contexts.T, shape), return_inverse=True
        )
        unique_contexts = np.column_stack(np.unravel_index(codes, shape))
        predicted = (
            input_emb[unique_contexts].reshape(len(unique_contexts), -1)
            @ position_weights
        )
        log_normalizers = np.empty(len(unique_contexts))
        for start in range(0, len(unique_contexts), _CONTEXTS_PER_MATMUL):
            rows = slice(start, start + _CONTEXTS_PER_MATMUL)
            scores = predicted[rows] @ output_emb.T
            scores += biases
            max_scores = scores.max(axis=1)
            scores -= max_scores[:, None]
            log_normalizers[rows] = max_scores + np.log(
                np.exp(scores, out=scores).sum(axis=1)
            )
        target_scores = np.empty(len(targets), predicted.dtype)
        for start in range(0, len(targets), _TOKENS_PER_MATMUL):
            rows = slice(start, start + _TOKENS_PER_MATMUL)
            target_scores[rows] = np.einsum(
                "td,td->t", predicted[inverse[rows]], output_emb[targets[rows]]
            )
        return target_scores + biases[targets] - log_normalizers[inverse]

    def _gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the NCE log-likelihood gradient for the targets and per-group noise samples."""
        input_emb, position_weights, output_emb, biases = self._parts(self.state[0])
        context_emb = input_emb[contexts].reshape(len(targets), -1)
        predicted = context_emb @ position_weights
        grouped = predicted.reshape(len(noise), _GROUP_TOKENS, self.dimensions)
        target_emb = output_emb[targets]
        noise_emb = output_emb[noise]

        # The log frequency in a class's score cancels with its log probability under the noise.
        nce_biases = biases - np.float32(math.log(_NOISE_SAMPLES))
        grad_target = _sigmoid(
            -np.einsum("td,td->t", predicted, target_emb) - nce_biases[targets]
        )[:, None]
        grad_noise = -_sigmoid(
            grouped @ noise_emb.swapaxes(1, 2) + nce_biases[noise][:, None, :]
        )
        grad_predicted = grad_target * target_emb + (grad_noise @ noise_emb).reshape(
            predicted.shape
        )

        gradient = np.zeros_like(self.state[0])
        grad_input_emb, grad_position_weights, grad_output_emb, grad_biases = (
            self._parts(gradient)
        )
        grad_position_weights[:] = context_emb.T @ grad_predicted
        _scatter_add(grad_input_emb, contexts, grad_predicted @ position_weights.T)
        _scatter_add(grad_output_emb, targets, grad_target * predicted)
        _scatter_add(grad_output_emb, noise, grad_noise.swapaxes(1, 2) @ grouped)
        np.add.at(grad_biases, targets, grad_target.ravel())
        np.add.at(grad_biases, noise.ravel(), grad_noise.sum(axis=1).ravel())
        return gradient

    def _parts(self, flat: np.ndarray) -> list[np.ndarray]:
        """Return views of the input embeddings, position matrices, output embeddings and biases."""
        shapes = _parameter_shapes(len(self.frequencies), self.context, self.dimensions)
        end_offsets = np.cumsum([math.prod(shape) for shape in shapes])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(flat, end_offsets), shapes)
        ]


def _parameter_shapes(n_classes: int, context: int, dim: int) -> list[tuple[int, ...]]:
    return [(n_classes + 1, dim), (context * dim, dim), (n_classes, dim), (n_classes,)]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``table[rows] += values``, accumulating over duplicate row indices.

    The arrays are flattened because ``np.add.at`` is only fast on 1-D input.
    """
    width = table.shape[1]
    flat_indices = rows.reshape(-1, 1) * width + np.arange(width)
    np.add.at(table.reshape(-1), flat_indices.ravel(), values.ravel())
