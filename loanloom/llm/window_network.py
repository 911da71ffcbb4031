"""A small neural network that predicts a masked token's class from its left and right context.

It takes a sequence of input IDs and predicts every position that has a full context window.
The target token is masked by excluding it from its own window.
"""

from typing import NamedTuple

import numpy as np

_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99


class WindowNetwork(NamedTuple):
    """Embeddings, one hidden layer over the full window, and a softmax layer with its bias in the last weight column."""

    embeddings: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray

    @classmethod
    def untrained(
        cls,
        vocab_size: int,
        priors: np.ndarray,
        radius: int,
        embed_dim: int,
        hidden_dim: int,
    ) -> "WindowNetwork":
        """Initialise a network whose predictions approximate the class `priors` for any input."""
        rng = np.random.default_rng(0)
        params = (
            rng.normal(0, 0.3, (vocab_size, embed_dim)),
            rng.normal(
                0,
                (2 * radius * embed_dim) ** -0.5,
                (hidden_dim, 2 * radius * embed_dim),
            ),
            np.zeros((hidden_dim, 1)),
            np.column_stack(
                [
                    rng.normal(0, 0.3 * hidden_dim**-0.5, (len(priors), hidden_dim)),
                    np.log(priors),
                ]
            ),
        )
        return cls(*(param.astype(np.float32) for param in params))

    @property
    def radius(self) -> int:
        """The number of context tokens on each side of the target."""
        return self.hidden_weights.shape[1] // self.embeddings.shape[1] // 2

    def _places(self, seq_len: int) -> list[slice]:
        """Return the slice of the input sequence for each context position in the window."""
        offsets = (
            offset for offset in range(2 * self.radius + 1) if offset != self.radius
        )
        return [slice(offset, offset + seq_len - 2 * self.radius) for offset in offsets]

    def _forward(
        self, input_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return context embeddings, hidden activations with a trailing 1 for the bias, and logits shifted to <= 0.

        Each predicted position is a row of the embeddings and a column of the other two arrays.
        """
        windows = np.column_stack(
            [input_ids[context_slice] for context_slice in self._places(len(input_ids))]
        )
        embedded = self.embeddings.take(windows, axis=0).reshape(len(windows), -1)
        hidden = np.empty((self.output_weights.shape[1], len(windows)), embedded.dtype)
        activations, hidden[-1] = (
            np.matmul(self.hidden_weights, embedded.T, out=hidden[:-1]),
            1,
        )
        np.tanh(np.add(activations, self.hidden_bias, out=activations), out=activations)
        logits = self.output_weights @ hidden
        logits -= logits.max(axis=0)
        return embedded, hidden, logits

    def log_probabilities(
        self, input_ids: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of the target class at each input position, excluding `radius` at either end."""
        *_, logits = self._forward(input_ids)
        target_logits = logits[targets, np.arange(len(targets))]
        return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

    def gradients(
        self, input_ids: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
    ) -> "WindowNetwork":
        """Compute gradients of the weighted negative log-likelihood. Buffers are reused for CPU cache locality."""
        embedded, hidden, logits = self._forward(input_ids)
        grad_logits = np.exp(logits, out=logits)
        grad_logits *= sample_weights / grad_logits.sum(axis=0)
        grad_logits[targets, np.arange(len(targets))] -= sample_weights
        grad_output_weights = grad_logits @ hidden.T

        grad_hidden = self.output_weights[:, :-1].T @ grad_logits
        activations = hidden[:-1]
        grad_hidden *= np.subtract(
            1, np.square(activations, out=activations), out=activations
        )
        grad_hidden_weights = grad_hidden @ embedded

        context_slices = self._places(len(input_ids))
        grad_windows = np.matmul(
            self.hidden_weights.T,
            grad_hidden,
            out=embedded.reshape(embedded.shape[::-1]),
        )
        grad_sequence = np.zeros(
            (self.embeddings.shape[1], len(input_ids)), embedded.dtype
        )
        for context_slice, grad_slice in zip(
            context_slices, np.split(grad_windows, len(context_slices))
        ):
            grad_sequence[:, context_slice] += grad_slice
        grads_by_dim = [
            np.bincount(input_ids, row, len(self.embeddings)) for row in grad_sequence
        ]
        grad_embeddings = np.stack(grads_by_dim, axis=1, dtype=embedded.dtype)
        return WindowNetwork(
            grad_embeddings,
            grad_hidden_weights,
            grad_hidden.sum(axis=1, keepdims=True),
            grad_output_weights,
        )


class Adam:
    """Adam optimiser (Kingma and Ba 2015) that trains a copy of the given network."""

    def __init__(self, network: WindowNetwork, learning_rate: float):
        self.network = WindowNetwork(*(param.copy() for param in network))
        self.means, self.scales = (
            [np.zeros_like(param) for param in network] for _ in range(2)
        )
        self.learning_rate, self.steps = learning_rate, 0

    def step(
        self, input_ids: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
    ) -> None:
        """Run one optimisation step on a chunk of the input sequence."""
        self.steps += 1
        step_size = (
            self.learning_rate
            * (1 - _SCALE_MEMORY**self.steps) ** 0.5
            / (1 - _MOMENTUM**self.steps)
        )
        gradients = self.network.gradients(input_ids, targets, sample_weights)
        for param, gradient, first_moment, second_moment in zip(
            self.network, gradients, self.means, self.scales
        ):
            # The epsilon terms keep the moments of unused embeddings from decaying into slow subnormal floats.
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment + 1e-20)
            second_moment += (1 - _SCALE_MEMORY) * (
                gradient * gradient - second_moment + 1e-8
            )
            param -= step_size * first_moment / np.sqrt(second_moment)
