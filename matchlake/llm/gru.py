"""A byte-level bidirectional GRU (Cho et al., 2014) for sequence labelling."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np

from matchlake.llm.training import softmax

PADDING = 256

_SYMBOLS = PADDING + 1
_DIRECTIONS, _GATES = 2, 3


class ByteGRU:
    """A bidirectional GRU over ``windows``, a (step, window) byte matrix with trailing ``PADDING``.

    Both directions are computed in the same array operations. Padding embeddings are fixed at zero, so the backward
    direction is still in its initial state at a window's last byte. Gates and candidate states use the softsign
    activation, which is shaped like tanh at a quarter of the cost.
    """

    def __init__(
        self,
        num_classes: int,
        hidden_size: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ):
        def init_weights(std: float, *shape: int) -> np.ndarray:
            return rng.normal(0, std, shape).astype(dtype)

        self.inputs = init_weights(0.1, _GATES, _DIRECTIONS * _SYMBOLS, hidden_size)
        self.inputs[:, PADDING::_SYMBOLS] = 0
        self.recurrent = init_weights(
            hidden_size**-0.5, _GATES, _DIRECTIONS, hidden_size, hidden_size
        )
        self.readout = init_weights(
            hidden_size**-0.5, _DIRECTIONS, num_classes, hidden_size
        )
        self.bias = np.zeros((num_classes, 1), dtype)

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters, in the same order as their gradients."""
        return [self.inputs, self.recurrent, self.readout, self.bias]

    def label(
        self, windows: np.ndarray, initial_state: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (step, class, window) probabilities, zeroed at padded positions, and the final hidden states.

        Hidden states have shape (direction, window, unit). ``initial_state`` defaults to zeros.
        """
        logits = (
            np.zeros((len(windows), len(self.bias), windows.shape[1]), self.bias.dtype)
            + self.bias
        )
        for step, (state, *_) in enumerate(
            self._steps(_stack_directions(windows, windows), initial_state)
        ):
            forward, backward = self.readout @ state.mT
            logits[step] += forward
            logits[-1 - step] += backward
        return softmax(logits, axis=1) * (windows != PADDING)[:, None], state

    def approach(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Return both directions' hidden states at the boundary between two windows, starting from zero states."""
        [(state, *_)] = deque(self._steps(_stack_directions(before, after)), maxlen=1)
        return state

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Backpropagate through time the mean cross-entropy of unpadded positions against their window's label."""
        symbols = _stack_directions(windows, windows)
        states, resets, updates, candidates, candidate_hidden_proj = map(
            np.stack, zip(*self._steps(symbols))
        )
        outputs = self.readout @ states.mT
        grad_logits = softmax(outputs[:, 0] + outputs[::-1, 1] + self.bias, axis=1)
        grad_logits[:, labels, np.arange(len(labels))] -= 1
        grad_logits *= (windows != PADDING)[:, None] / np.count_nonzero(
            windows != PADDING
        )
        grad_outputs = np.stack([grad_logits, grad_logits[::-1]], axis=1)
        grad_from_readout = grad_outputs.mT @ self.readout

        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        grad_input = np.empty((_GATES, *states.shape), states.dtype)
        grad_recurrent = np.zeros_like(self.recurrent)
        grad_state = np.zeros_like(states[0])
        for step in reversed(range(len(windows))):
            reset = resets[step]
            update = updates[step]
            candidate = candidates[step]
            grad_state += grad_from_readout[step]
            grad_candidate = grad_state * update * _softsign_derivative(candidate)
            grad_update = (
                grad_state
                * (candidate - prev_states[step])
                * 0.5
                * _softsign_derivative(2 * update - 1)
            )
            grad_reset = (
                grad_candidate
                * candidate_hidden_proj[step]
                * 0.5
                * _softsign_derivative(2 * reset - 1)
            )
            grad_input[:, step] = grad_reset, grad_update, grad_candidate
            grad_hidden_proj = np.stack(
                [grad_reset, grad_update, grad_candidate * reset]
            )
            grad_recurrent += prev_states[step].mT @ grad_hidden_proj
            grad_state = grad_state * (1 - update) + (
                grad_hidden_proj @ self.recurrent.mT
            ).sum(axis=0)

        grad_embeddings = np.empty_like(self.inputs)
        for gate, unit in np.ndindex(_GATES, states.shape[-1]):
            grad_embeddings[gate, :, unit] = np.bincount(
                symbols.ravel(), grad_input[gate, ..., unit].ravel(), 2 * _SYMBOLS
            )
        grad_embeddings[:, PADDING::_SYMBOLS] = 0
        return [
            grad_embeddings,
            grad_recurrent,
            (grad_outputs @ states).sum(axis=0),
            grad_logits.sum(axis=(0, 2))[:, None],
        ]

    def _steps(
        self, symbols: np.ndarray, state: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield both directions' hidden states and intermediate activations after each time step."""
        if state is None:
            state = np.zeros(
                (*symbols.shape[1:], self.inputs.shape[-1]), self.inputs.dtype
            )
        for symbol in symbols:
            embeddings = self.inputs.take(symbol, axis=1)
            hidden_proj = state @ self.recurrent
            reset, update = 0.5 + 0.5 * _softsign(embeddings[:2] + hidden_proj[:2])
            candidate = _softsign(embeddings[2] + reset * hidden_proj[2])
            state = state + update * (candidate - state)
            yield state, reset, update, candidate, hidden_proj[2]


def extract_windows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, num_steps: int = 0
) -> np.ndarray:
    """Extract slices of ``data`` as matrix columns, padded to ``num_steps`` or, by default, to the longest slice."""
    steps = np.arange(num_steps or sizes.max())[:, None]
    return np.where(
        steps < sizes, data.take(starts + steps, mode="clip"), np.int64(PADDING)
    )


def _softsign(values: np.ndarray) -> np.ndarray:
    return values / (1 + np.abs(values))


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of softsign from its output."""
    return np.square(1 - np.abs(activations))


def _stack_directions(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    return np.stack([forward, backward[::-1] + _SYMBOLS], axis=1)
