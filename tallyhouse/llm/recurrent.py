"""Forward and backward passes for a bidirectional GRU with attention pooling.

Arrays have shape (step, feature, window). Internal arrays add a direction axis after the step axis.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
BackwardFn = Callable[[np.ndarray], tuple[Weights, np.ndarray]]

_GATE_MASK_LOGIT = np.float32(-1e4)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Return small random weights. Each direction's rows are ordered update gate, reset gate, candidate state."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "state": rng.normal(
            0, 0.3 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.zeros(2 * hidden_size),
        "output": rng.normal(0, 0.01, 2 * hidden_size),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, BackwardFn]:
    """Return each window's logit and a backward function mapping logit gradients to weight and input gradients.

    Steps where `mask` is false leave the hidden state unchanged and get zero attention weight.
    """
    num_steps, _, num_windows = inputs.shape
    hidden_size = weights["state"].shape[2]
    update, reset, candidate = (
        slice(part * hidden_size, (part + 1) * hidden_size) for part in range(3)
    )
    update_reset = slice(2 * hidden_size)

    sequences = _stack_bidirectional(inputs)
    mask_bias = np.where(mask, np.float32(0), _GATE_MASK_LOGIT)
    gates = weights["input"] @ sequences
    gates += weights["gate_bias"]
    gates[:, :, update] += _stack_bidirectional(mask_bias[:, None])
    states = np.zeros((num_steps + 1, 2, hidden_size, num_windows), inputs.dtype)
    for step, gate in enumerate(gates):
        state_proj = weights["state"] @ states[step]
        gate[:, update_reset] = sigmoid(
            gate[:, update_reset] + state_proj[:, update_reset]
        )
        gate[:, candidate] = np.tanh(
            gate[:, candidate] + gate[:, reset] * state_proj[:, candidate]
        )
        states[step + 1] = states[step] + gate[:, update] * (
            gate[:, candidate] - states[step]
        )

    outputs = np.concatenate((states[1:, 0], states[:0:-1, 1]), axis=1)
    scores = weights["attention"] @ outputs + mask_bias
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("sw,sfw->fw", attention, outputs)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_pooled = weights["output"][:, None] * d_logits
        d_scores = attention * np.einsum("fw,sfw->sw", d_pooled, outputs - pooled)
        d_outputs = (
            attention[:, None] * d_pooled
            + d_scores[:, None] * weights["attention"][:, None]
        )
        d_states = np.stack(
            (d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]), axis=1
        )

        candidate_state_proj = weights["state"][:, candidate] @ states[:-1]
        d_gates = np.empty_like(gates)
        d_state_proj = np.empty_like(gates)
        d_state = 0
        for step in reversed(range(num_steps)):
            z, r, n = (gates[step, :, part] for part in (update, reset, candidate))
            d_state = d_state + d_states[step]
            d_gates[step, :, candidate] = d_candidate = d_state * z * (1 - n * n)
            d_gates[step, :, update] = d_state * (n - states[step]) * z * (1 - z)
            d_gates[step, :, reset] = (
                d_candidate * candidate_state_proj[step] * r * (1 - r)
            )
            d_state_proj[step, :, update_reset], d_state_proj[step, :, candidate] = (
                d_gates[step, :, update_reset],
                d_candidate * r,
            )
            d_state = d_state * (1 - z) + weights["state"].mT @ d_state_proj[step]

        d_sequences = weights["input"].mT @ d_gates
        gradients = {
            "input": (d_gates @ sequences.mT).sum(axis=0),
            "state": (d_state_proj @ states[:-1].mT).sum(axis=0),
            "gate_bias": d_gates.sum(axis=0).sum(axis=2, keepdims=True),
            "attention": np.einsum("sw,sfw->f", d_scores, outputs),
            "output": pooled @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_sequences[:, 0] + d_sequences[::-1, 1]

    return weights["output"] @ pooled + weights["output_bias"], backward


class Adam:
    """Adam with weight decay and one step size per array, so rarely used rows get small updates."""

    def __init__(self, weights: Weights, weight_decay: float) -> None:
        self._weights = weights
        self._decay = weight_decay
        self._steps = 0
        self._means = dict.fromkeys(weights, 0.0)
        self._squares = dict.fromkeys(weights, 0.0)

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one gradient update to the weights in place."""
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] = 0.9 * self._means[name] + 0.1 * gradient
            self._squares[name] = 0.99 * self._squares[name] + 0.01 * float(
                np.square(gradient).max()
            )
            scale = (self._squares[name] / (1 - 0.99**self._steps)) ** 0.5 * (
                1 - 0.9**self._steps
            ) + 1e-8
            self._weights[name] -= learning_rate * (
                self._means[name] / scale + self._decay * self._weights[name]
            )


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack((sequence, sequence[::-1]), axis=1)
