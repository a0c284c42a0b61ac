"""A numpy implementation of a bidirectional GRU with attention pooling, including backpropagation.

It takes a batch of windows as `inputs[step, window, feature]` and outputs one logit per window. The first feature is 1
for every word, so its weights act as the biases. Short windows are zero-padded; padding leaves the backward hidden
state at zero and is masked out of the attention.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Network(NamedTuple):
    """Network parameters. The first axis of each array is the direction: forward, then backward.

    `from_input` and `from_state` are the input and recurrent weights of the update gate, reset gate and candidate
    state. `readout` projects a hidden state to an attention score and a per-word logit; pooling these logits is
    equivalent to pooling the hidden states and then applying the output layer.
    """

    from_input: np.ndarray
    from_state: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_inputs: int, n_units: int, rng: np.random.Generator
    ) -> "Network":
        def init_weights(n_rows: int, n_columns: int) -> np.ndarray:
            return (
                rng.standard_normal((2, n_rows, n_columns)) / np.sqrt(n_columns)
            ).astype(np.float32)

        recurrent_weights = init_weights(3 * n_units, n_units) / 2
        return cls(
            init_weights(3 * n_units, n_inputs),
            recurrent_weights,
            init_weights(2, n_units) / 2,
            np.zeros(2, np.float32),
        )


class _Step(NamedTuple):
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def window_logits(network: Network, inputs: np.ndarray) -> np.ndarray:
    """Run the forward pass and return one logit per window."""
    readouts = np.array(
        [network.readout @ step.state for step in _forward_steps(network, inputs)]
    )
    attention, word_logits = _compute_attention(readouts, inputs)
    return (attention * word_logits).sum(axis=0) + network.bias.sum()


def compute_gradients(
    network: Network, inputs: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[Network, np.ndarray]:
    """Return the gradients of the weighted logistic loss with respect to the network parameters and the inputs."""
    steps = list(_forward_steps(network, inputs))
    states = np.array([step.state for step in steps])
    attention, word_logits = _compute_attention(network.readout @ states, inputs)
    pooled = (attention * word_logits).sum(axis=0)
    grad_logit = (
        sample_weights * (sigmoid(pooled + network.bias.sum()) - labels)
    ).astype(inputs.dtype)
    grad_readout = _stack_bidirectional(
        np.stack([attention * (word_logits - pooled), attention], axis=1) * grad_logit
    )
    grad_states = network.readout.mT @ grad_readout

    grad_input_proj = []
    grad_state_proj = []
    grad_state = 0
    for step, grad_output in zip(steps[::-1], grad_states[::-1], strict=True):
        grad_state = grad_state + grad_output
        update, reset = np.split(step.gates, 2, axis=1)
        grad_candidate = grad_state * update * (1 - step.candidate**2)
        grad_gates = np.concatenate(
            [
                grad_state * (step.candidate - step.previous),
                grad_candidate * step.recalled,
            ],
            axis=1,
        )
        grad_gates *= step.gates * (1 - step.gates)
        grad_input_proj.append(np.concatenate([grad_gates, grad_candidate], axis=1))
        grad_state_proj.append(
            np.concatenate([grad_gates, grad_candidate * reset], axis=1)
        )
        grad_state = (
            grad_state * (1 - update) + network.from_state.mT @ grad_state_proj[-1]
        )

    grad_input_proj = np.array(grad_input_proj[::-1])
    grad_state_proj = np.array(grad_state_proj[::-1])
    grad_network = Network(
        (grad_input_proj @ _stack_bidirectional(inputs)).sum(axis=0),
        (grad_state_proj[1:] @ states[:-1].mT).sum(axis=0),
        (grad_readout @ states.mT).sum(axis=0),
        np.full_like(network.bias, grad_logit.sum()),
    )
    grad_inputs = grad_input_proj.mT @ network.from_input
    return grad_network, grad_inputs[:, 0] + grad_inputs[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the network parameters in place."""

    def __init__(self, network: Network, betas: tuple[float, float] = (0.9, 0.99)):
        self._arrays = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in network
        ]
        self._decays = betas
        self._n_steps = 0

    def step(self, gradients: Network, learning_rate: float) -> None:
        self._n_steps += 1
        beta1, beta2 = self._decays
        learning_rate *= np.sqrt(1 - beta2**self._n_steps) / (1 - beta1**self._n_steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._arrays, gradients, strict=True
        ):
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def _forward_steps(network: Network, inputs: np.ndarray) -> Iterator[_Step]:
    """Yield each time step's activations for both directions. States have shape `[direction, unit, window]`."""
    n_units = network.from_state.shape[2]
    state = np.zeros((2, n_units, inputs.shape[1]), inputs.dtype)
    for forward, backward in zip(inputs, inputs[::-1], strict=True):
        input_proj = network.from_input @ np.stack([forward, backward]).mT
        state_proj = network.from_state @ state
        gates = sigmoid(input_proj[:, :-n_units] + state_proj[:, :-n_units])
        candidate = np.tanh(
            input_proj[:, -n_units:] + gates[:, n_units:] * state_proj[:, -n_units:]
        )
        prev_state = state
        state = state + gates[:, :n_units] * (candidate - state)
        yield _Step(prev_state, gates, state_proj[:, -n_units:], candidate, state)


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _compute_attention(
    readouts: np.ndarray, inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's attention weight (a masked softmax over its window) and its logit."""
    scores, word_logits = (readouts[:, 0] + readouts[::-1, 1]).swapaxes(0, 1)
    scores = np.where(inputs[:, :, 0] != 0, scores, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    return attention / attention.sum(axis=0), word_logits
