"""NumPy implementation of a bidirectional GRU for per-byte classification, including training.

The cell follows Cho et al. (2014) but uses the softsign activation x / (1 + |x|), which costs a quarter
as much as tanh. Inputs are symbol matrices of shape (position, segment). Both directions are vectorized
along an axis of size two.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Padding symbol after the end of a segment. Its input weights are zero, so a zero hidden state stays zero.
PAD = 256
N_SYMBOLS = 257

# Decay rates of Adam's first and second moment estimates (Kingma and Ba, 2015).
_ADAM_BETAS = 0.9, 0.99


class Weights(NamedTuple):
    """GRU parameters. Gate order is update, reset, candidate; direction order is forward, backward."""

    inputs: np.ndarray  # (gate, direction, symbol, unit)
    recurrent: np.ndarray  # (gate, direction, input unit, output unit)
    outputs: np.ndarray  # (direction, label, unit)
    bias: np.ndarray  # (label,)


def init_weights(n_units: int, n_labels: int, rng: np.random.Generator) -> Weights:
    inputs = rng.normal(0, 0.1, (3, 2, N_SYMBOLS, n_units))
    # Bias the update gates towards zero so that the untrained network retains several words of context.
    inputs[0] -= np.linspace(0, 6, n_units)
    inputs[:, :, PAD] = 0
    recurrent = rng.normal(0, n_units**-0.5, (3, 2, n_units, n_units))
    outputs = rng.normal(0, n_units**-0.5, (2, n_labels, n_units))
    return Weights(
        *(
            param.astype(np.float32)
            for param in (inputs, recurrent, outputs, np.zeros(n_labels))
        )
    )


def predict_label_probabilities(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return probabilities of shape (label, position, segment), with zeros at padded positions."""
    return _output_probabilities(weights, _forward(weights, symbols), symbols)


def compute_gradients(
    weights: Weights, symbols: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean per-position cross-entropy using backpropagation through time."""
    cache = []
    states = _forward(weights, symbols, cache)
    text_mask = symbols != PAD
    grad_logits = _output_probabilities(weights, states, symbols)
    grad_logits[labels, :, np.arange(len(labels))] -= text_mask.T
    grad_logits /= text_mask.sum()
    grad_logits_by_direction = np.stack([grad_logits, grad_logits[:, ::-1]])
    grad_from_outputs = np.einsum(
        "dlts,dlu->dtsu", grad_logits_by_direction, weights.outputs, optimize=True
    )

    grad_inputs = np.empty((3, *states.shape), states.dtype)
    grad_recurrent = np.zeros_like(weights.recurrent)
    grad_state = np.zeros_like(states[:, 0])
    for step, (prev_state, gate_softsign, gates, recurrent_proj, candidate) in reversed(
        list(enumerate(cache))
    ):
        grad_state += grad_from_outputs[:, step]
        grad_candidate = grad_state * gates[0] * _softsign_derivative(candidate)
        grad_preacts = np.stack(
            [
                grad_state * (candidate - prev_state),
                grad_candidate * recurrent_proj,
                grad_candidate,
            ]
        )
        grad_preacts[:2] *= 0.5 * _softsign_derivative(gate_softsign)
        grad_inputs[:, :, step] = grad_preacts
        grad_preacts[2] *= gates[1]
        grad_recurrent += prev_state.mT @ grad_preacts
        grad_state = grad_state * (1 - gates[0]) + (
            grad_preacts @ weights.recurrent.mT
        ).sum(axis=0)

    grad_outputs = np.einsum(
        "dlts,dtsu->dlu", grad_logits_by_direction, states, optimize=True
    )
    return Weights(
        _sum_by_symbol(grad_inputs, symbols),
        grad_recurrent,
        grad_outputs,
        grad_logits.sum(axis=(1, 2)),
    )


def train(
    symbols: np.ndarray,
    labels: np.ndarray,
    n_units: int,
    n_steps: int,
    batch_size: int = 64,
    learning_rate: float = 0.05,
) -> Weights:
    """Train the network with Adam on segments and their zero-based labels. Training is deterministic."""
    rng = np.random.default_rng(0)
    weights = init_weights(n_units, labels.max() + 1, rng)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    sample_weights = 1 / np.bincount(labels)[labels]
    for step, indices in enumerate(
        rng.choice(
            len(labels), (n_steps, batch_size), p=sample_weights / sample_weights.sum()
        ),
        1,
    ):
        # Randomly truncate some segments so that the network also learns texts of one or two words.
        lengths = rng.integers(1, 2 * len(symbols), batch_size)
        batch = np.where(
            np.arange(len(symbols))[:, None] < lengths, symbols[:, indices], PAD
        )
        step_size = (
            learning_rate
            * (1 - step / (n_steps + 1))
            * (1 - _ADAM_BETAS[1] ** step) ** 0.5
            / (1 - _ADAM_BETAS[0] ** step)
        )
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            weights, compute_gradients(weights, batch, labels[indices]), moments
        ):
            exp_avg += (1 - _ADAM_BETAS[0]) * (grad - exp_avg)
            exp_avg_sq += (1 - _ADAM_BETAS[1]) * (grad**2 - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
    return weights


def _input_row_indices(symbols: np.ndarray) -> np.ndarray:
    """Return indices of shape (direction, step, segment) into the concatenated input weights of both directions."""
    return np.stack([symbols, symbols[::-1] + N_SYMBOLS]).astype(np.intp, order="C")


def _forward(
    weights: Weights, symbols: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Run the forward pass and return hidden states of shape (direction, step, segment, unit).

    If `cache` is given, the activations needed for backpropagation are appended to it.
    """
    n_units = weights.inputs.shape[-1]
    embeddings = weights.inputs.reshape(3, -1, n_units)
    indices = _input_row_indices(symbols)
    states = np.empty((*indices.shape, n_units), embeddings.dtype)
    state = np.zeros_like(states[:, 0])
    for step in range(len(symbols)):
        preacts = embeddings.take(indices[:, step], axis=1)
        recurrent_proj = state @ weights.recurrent
        preacts[:2] += recurrent_proj[:2]
        gate_softsign = _softsign_inplace(preacts[:2])
        gates = gate_softsign * 0.5
        gates += 0.5
        preacts[2] += gates[1] * recurrent_proj[2]
        candidate = _softsign_inplace(preacts[2])
        if cache is not None:
            cache.append((state, gate_softsign, gates, recurrent_proj[2], candidate))
        delta = candidate - state
        delta *= gates[0]
        state = np.add(state, delta, out=states[:, step])
    return states


def _softsign_inplace(values: np.ndarray) -> np.ndarray:
    """Apply the softsign activation in place."""
    scale = np.abs(values)
    scale += 1
    values /= scale
    return values


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    return (1 - np.abs(activations)) ** 2


def _output_probabilities(
    weights: Weights, states: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    forward, backward = (
        weights.outputs @ states.reshape(2, symbols.size, -1).mT
    ).reshape(2, -1, *symbols.shape)
    logits = forward + backward[:, ::-1] + weights.bias[:, None, None]
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits * ((symbols != PAD) / exp_logits.sum(axis=0))


def _sum_by_symbol(grad_inputs: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    n_units = grad_inputs.shape[-1]
    flat_indices = (
        _input_row_indices(symbols)[..., None] * n_units + np.arange(n_units)
    ).ravel()
    sums = np.stack(
        [
            np.bincount(flat_indices, gate_grad.ravel(), 2 * N_SYMBOLS * n_units)
            for gate_grad in grad_inputs
        ]
    )
    grad_by_symbol = sums.reshape(3, 2, N_SYMBOLS, n_units).astype(grad_inputs.dtype)
    grad_by_symbol[:, :, PAD] = 0
    return grad_by_symbol
