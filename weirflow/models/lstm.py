"""The arithmetic of a stacked LSTM with a linear output on its last step, for use inside tasks.

All weights are one flat vector, which is what tasks exchange and average. Sequences have the shape
``(count, steps, features)``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np

from weirflow.models.families import SEED, RecurrentParams

# Adam's usual decay rates and its guard against dividing by zero.
_MOMENTUM = 0.9
_VARIANCE_DECAY = 0.999
_EPSILON = 1e-8

# The state of training has a row for the weights and one for each of Adam's two moments.
OPTIMIZER_STATE_ROWS = 3

# The states of this many sequences fit the cache.
_PREDICT_BATCH_SIZE = 256

# From this many sequences on, a transposed matrix is worth copying before it is multiplied at every step.
_MIN_SIZE_FOR_COPY = 32

Batch = tuple[np.ndarray, np.ndarray]


def _weight_shapes(n_features: int, setting: RecurrentParams) -> list[tuple[int, int]]:
    """Per layer a matrix from (input, state, 1) to the four gates, then one from (state, 1) to the output."""
    inputs = [n_features] + [setting.units] * (setting.layers - 1)
    return [(size + setting.units + 1, 4 * setting.units) for size in inputs] + [
        (setting.units + 1, 1)
    ]


def _unflatten_weights(
    weights: np.ndarray, n_features: int, setting: RecurrentParams
) -> list[np.ndarray]:
    shapes = _weight_shapes(n_features, setting)
    bounds = pairwise(
        accumulate((rows * columns for rows, columns in shapes), initial=0)
    )
    return [
        weights[start:end].reshape(shape) for (start, end), shape in zip(bounds, shapes)
    ]


def initial_weights(n_features: int, setting: RecurrentParams) -> np.ndarray:
    count = sum(rows * columns for rows, columns in _weight_shapes(n_features, setting))
    return (
        np.random.default_rng(SEED).uniform(-1, 1, count) / np.sqrt(setting.units)
    ).astype(np.float32)


def _forward_layer(
    matrix: np.ndarray, inputs: np.ndarray, trace: list | None = None
) -> np.ndarray:
    """A layer's state at every step. ``trace`` receives what the gradient needs.

    A step's cell, proposal and three gates are *planes* of one array, so that all arithmetic is on contiguous memory.
    """
    (count, steps, width), units = inputs.shape, matrix.shape[1] // 4
    joined = np.empty((steps + 1, count, len(matrix)), matrix.dtype)
    joined[:-1, :, :width], joined[0, :, width:], joined[:, :, -1] = (
        inputs.swapaxes(0, 1),
        0,
        1,
    )
    # A gate's logistic function is a tanh of half its input, halved and shifted.
    by_plane = matrix.reshape(-1, 4, units).swapaxes(0, 1).copy()
    by_plane[1:] *= 0.5
    states, cell = joined[1:, :, width:-1], 0
    for step in range(steps):
        planes = np.empty((5, count, units), matrix.dtype)
        planes[0], raw, gates = cell, planes[1:], planes[2:]
        np.tanh(np.matmul(joined[step], by_plane, out=raw), out=raw)
        gates *= 0.5
        gates += 0.5
        cell, proposal, admit, keep, show = planes
        cell = keep * cell + admit * proposal
        squashed = np.tanh(cell)
        states[step] = show * squashed
        if trace is not None:
            trace.append((planes, squashed))
    if trace is not None:
        trace.append(joined[:-1].reshape(-1, len(matrix)))
    return states.swapaxes(0, 1)


def _backpropagate(
    matrix: np.ndarray, trace: list, d_states: np.ndarray, d_matrix: np.ndarray
) -> np.ndarray:
    """Fill in the gradient for a layer's matrix, given that for its states. Returns that for its raw gates."""
    (count, steps, units), joined = d_states.shape, trace[-1]
    d_raw = np.empty((steps, count, 4 * units), matrix.dtype)
    d_planes = np.empty((4, count, units), matrix.dtype)
    d_raw_planes = d_raw.reshape(steps, count, 4, units).swapaxes(1, 2)
    from_state = matrix[-units - 1 : -1].T
    from_state = from_state.copy() if count >= _MIN_SIZE_FOR_COPY else from_state
    d_state = d_cell = 0
    for step in reversed(range(steps)):
        planes, squashed = trace[step]
        (_, proposal, _, keep, show), gates, d_gates = planes, planes[2:], d_planes[1:]
        d_state = d_state + d_states[:, step]
        d_cell = d_cell + d_state * show * (1 - squashed * squashed)
        np.multiply(planes[2::-1], d_cell, out=d_planes[:3])
        np.multiply(d_state, squashed, out=d_planes[3])
        d_planes[0] *= 1 - proposal * proposal
        d_gates *= gates
        d_gates *= 1 - gates
        d_raw_planes[step] = d_planes
        if step:
            d_state = d_raw[step] @ from_state
            d_cell = d_cell * keep
    d_raw = d_raw.reshape(-1, 4 * units)
    np.matmul(joined.T, d_raw, out=d_matrix)
    return d_raw


def predict(
    weights: np.ndarray, sequences: np.ndarray, setting: RecurrentParams
) -> np.ndarray:
    *layers, head = _unflatten_weights(weights, sequences.shape[2], setting)
    outputs = []
    for signal in np.array_split(
        sequences.astype(weights.dtype), len(sequences) // _PREDICT_BATCH_SIZE + 1
    ):
        for matrix in layers:
            signal = _forward_layer(matrix, signal)
        outputs.append(signal[:, -1] @ head[:-1] + head[-1])
    return np.concatenate(outputs).ravel().astype(float)


def group_by_length(
    steps: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For sequences whose steps follow each other in one array: the numbers and the stack of those of each length."""
    ends = np.cumsum(lengths)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        yield rows, steps[ends[rows, None] + np.arange(-length, 0)]


def predict_ragged(
    weights: np.ndarray,
    steps: np.ndarray,
    lengths: np.ndarray,
    setting: RecurrentParams,
) -> np.ndarray:
    """The output for each sequence of ``by_length``; NaN for an empty one."""
    outputs = np.full(len(lengths), np.nan)
    for rows, sequences in group_by_length(steps, lengths):
        outputs[rows] = predict(weights, sequences, setting)
    return outputs


def compute_gradient(
    weights: np.ndarray,
    batch: Batch,
    setting: RecurrentParams,
    random: np.random.Generator,
) -> np.ndarray:
    """The gradient of a batch's mean squared error, with dropout between the layers."""
    signal, labels = (part.astype(weights.dtype, copy=False) for part in batch)
    *layers, head = _unflatten_weights(weights, signal.shape[2], setting)
    traces = []
    masks = []
    boost = weights.dtype.type(1 / (1 - setting.dropout))
    for matrix in layers:
        if traces:
            masks.append((random.random(signal.shape) >= setting.dropout) * boost)
            signal = signal * masks[-1]
        traces.append([])
        signal = _forward_layer(matrix, signal, traces[-1])

    slope = np.empty_like(weights)
    *d_layers, d_head = _unflatten_weights(slope, batch[0].shape[2], setting)
    d_output = (
        2 * (signal[:, -1] @ head[:-1] + head[-1] - labels[:, None]) / len(labels)
    )
    d_head[:-1], d_head[-1] = signal[:, -1].T @ d_output, d_output.sum()
    d_signal = np.zeros_like(signal)
    d_signal[:, -1] = d_output @ head[:-1].T
    for matrix, trace, d_matrix in reversed(list(zip(layers, traces, d_layers))):
        d_raw = _backpropagate(matrix, trace, d_signal, d_matrix)
        if masks:
            d_inputs = (d_raw @ matrix[: setting.units].T).reshape(
                -1, len(labels), setting.units
            )
            d_signal = d_inputs.swapaxes(0, 1)
            d_signal *= masks.pop()
    return slope


def shuffled_batches(
    examples: Batch, size: int, random: np.random.Generator
) -> Iterator[Batch]:
    sequences, labels = examples
    order = random.permutation(len(labels))
    for start in range(0, len(order), size):
        yield sequences[order[start : start + size]], labels[
            order[start : start + size]
        ]


def initial_state(n_features: int, setting: RecurrentParams) -> np.ndarray:
    weights = initial_weights(n_features, setting)
    return np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])


def descend(
    state: np.ndarray,
    batches: Iterable[Batch],
    setting: RecurrentParams,
    random: np.random.Generator,
    steps_done: int,
) -> np.ndarray:
    """The state after one more step of Adam for each batch."""
    state = state.copy()
    (weights, mean, variance), spare = state, np.empty_like(state[0])
    for step, batch in enumerate(batches, start=steps_done + 1):
        slope = compute_gradient(weights, batch, setting, random)
        mean += np.multiply(
            np.subtract(slope, mean, out=spare), 1 - _MOMENTUM, out=spare
        )
        slope *= slope
        variance += np.multiply(
            np.subtract(slope, variance, out=slope), 1 - _VARIANCE_DECAY, out=slope
        )
        size = setting.rate * (1 - _VARIANCE_DECAY**step) ** 0.5 / (1 - _MOMENTUM**step)
        deviation = np.add(np.sqrt(variance, out=spare), _EPSILON, out=spare)
        weights -= np.divide(np.multiply(mean, size, out=slope), deviation, out=slope)
    return state
