"""A bidirectional GRU with attention pooling, with forward and backward passes in NumPy.

Windows are processed in batches. Arrays are indexed by (step, direction, unit, window), so both
directions are computed in the same vectorised operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Weights(NamedTuple):
    """Per-direction weights for the update gate, reset gate, candidate state and two `heads`.

    The heads project each hidden state to an attention score and a value.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    biases: np.ndarray
    heads: np.ndarray

    @classmethod
    def random(cls, n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
        def sample(fan_out: int, fan_in: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (2, fan_out, fan_in)).astype(np.float32)

        biases = np.zeros((2, 3 * n_hidden, 1), np.float32)
        return cls(
            sample(3 * n_hidden, n_inputs),
            sample(3 * n_hidden, n_hidden),
            biases,
            sample(2, n_hidden),
        )


class _Step(NamedTuple):
    read: np.ndarray
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def _run_forward_steps(weights: Weights, windows: np.ndarray) -> Iterator[_Step]:
    n_hidden = weights.recurrent.shape[2]
    state = np.zeros((2, n_hidden, windows.shape[1]), windows.dtype)
    for x_forward, x_backward in zip(windows, windows[::-1]):
        x = np.stack([x_forward, x_backward]).mT
        prev_state = state
        input_proj = weights.inputs @ x + weights.biases
        hidden_proj = weights.recurrent @ prev_state
        gates = sigmoid(input_proj[:, :-n_hidden] + hidden_proj[:, :-n_hidden])
        update = gates[:, :n_hidden]
        reset = gates[:, n_hidden:]
        hidden_proj = hidden_proj[:, -n_hidden:]
        candidate = np.tanh(input_proj[:, -n_hidden:] + reset * hidden_proj)
        state = candidate + update * (prev_state - candidate)
        yield _Step(x, prev_state, update, reset, hidden_proj, candidate, state)


def _compute_attention(
    weights: Weights, steps: Iterator[_Step]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the attention weight and value at each position, combining both directions."""
    head_outputs = np.stack([weights.heads @ step.state for step in steps])
    scores, values = (head_outputs[:, 0] + head_outputs[::-1, 1]).swapaxes(0, 1)
    attention = np.exp(scores - scores.max(axis=0))
    return attention / attention.sum(axis=0), values


def logits(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return one logit per window. `windows` is indexed by (position, window, input)."""
    attention, values = _compute_attention(
        weights, _run_forward_steps(weights, windows)
    )
    return (attention * values).sum(axis=0)


def gradients(
    weights: Weights, windows: np.ndarray, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate `d_logits` and return the gradients for `weights` and `windows`."""
    steps = list(_run_forward_steps(weights, windows))
    attention, values = _compute_attention(weights, iter(steps))
    d_values = attention * d_logits
    d_head_outputs = np.stack(
        [d_values * (values - (attention * values).sum(axis=0)), d_values], axis=1
    )
    d_head_outputs = np.stack([d_head_outputs, d_head_outputs[::-1]], axis=1)

    d_inputs, d_recurrent, d_biases, d_heads = d_weights = Weights(
        *map(np.zeros_like, weights)
    )
    d_windows, d_state = np.zeros_like(windows), 0.0
    for t, step in reversed(list(enumerate(steps))):
        d_state = d_state + weights.heads.mT @ d_head_outputs[t]
        d_candidate = d_state * (1 - step.update) * (1 - step.candidate**2)
        d_update = (
            d_state * (step.before - step.candidate) * step.update * (1 - step.update)
        )
        d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
        d_input_proj = np.concatenate([d_update, d_reset, d_candidate], axis=1)
        d_hidden_proj = np.concatenate(
            [d_update, d_reset, d_candidate * step.reset], axis=1
        )

        d_heads += d_head_outputs[t] @ step.state.mT
        d_inputs += d_input_proj @ step.read.mT
        d_biases += d_input_proj.sum(axis=2, keepdims=True)
        d_recurrent += d_hidden_proj @ step.before.mT
        d_x_forward, d_x_backward = d_input_proj.mT @ weights.inputs
        d_windows[t] += d_x_forward
        d_windows[-1 - t] += d_x_backward
        d_state = d_state * step.update + weights.recurrent.mT @ d_hidden_proj
    return d_weights, d_windows
