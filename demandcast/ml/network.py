"""The arithmetic of a small regression network, as run inside tasks."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise, zip_longest

import numpy as np

# Adam's decay rates and the constant that keeps its divisor from zero (Kingma and Ba, 2015).
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-7
# Gradient steps need no more precision than this. Validation and scoring use doubles.
TRAINING_FLOAT = np.float32
# The activations of this many rows stay in the processor's cache.
_PREDICTION_ROWS = 512


@dataclass(frozen=True)
class Network:
    """ReLU layers and one linear output. One flat vector holds all weights, so they average."""

    sizes: tuple[int, ...]
    weights: np.ndarray

    @classmethod
    def initial(cls, inputs: int, hidden: tuple[int, ...], seed: int) -> Network:
        """Glorot-uniform matrices and zero biases."""
        random = np.random.default_rng(seed)
        sizes = (inputs, *hidden, 1)
        parts = []
        for rows, columns in pairwise(sizes):
            bound = math.sqrt(6 / (rows + columns))
            parts += [random.uniform(-bound, bound, rows * columns), np.zeros(columns)]
        return cls(sizes, np.concatenate(parts))

    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each layer's matrix and bias, as views of the flat vector."""
        layers, start = [], 0
        for rows, columns in pairwise(self.sizes):
            end = start + rows * columns
            layers.append(
                (
                    self.weights[start:end].reshape(rows, columns),
                    self.weights[end : end + columns],
                )
            )
            start = end + columns
        return layers

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        layers = self.layers()
        outputs = np.empty(len(inputs))
        buffers = None
        for start in range(0, len(inputs), _PREDICTION_ROWS):
            rows = inputs[start : start + _PREDICTION_ROWS]
            buffers = _Buffers.fitting(layers, rows, buffers)
            outputs[start : start + len(rows)] = _forward(layers, rows, buffers)
        return outputs


@dataclass(frozen=True)
class NetworkTrainer:
    """A network in training: Adam's moments, and the errors met during its last epoch."""

    network: Network
    momentum: np.ndarray
    variance: np.ndarray
    steps: float = 0
    loss: float = math.nan
    mae: float = math.nan

    @classmethod
    def start(cls, network: Network) -> NetworkTrainer:
        return cls(
            network, np.zeros_like(network.weights), np.zeros_like(network.weights)
        )

    @classmethod
    def from_vector(cls, sizes: tuple[int, ...], vector: np.ndarray) -> NetworkTrainer:
        weights, momentum, variance = np.split(vector[:-3], 3)
        return cls(Network(sizes, weights), momentum, variance, *vector[-3:].tolist())

    def vector(self) -> np.ndarray:
        """The whole state as one vector, to be averaged across shards or stored."""
        return np.concatenate(
            [
                self.network.weights,
                self.momentum,
                self.variance,
                [self.steps, self.loss, self.mae],
            ]
        )

    def after_epoch(
        self, inputs: np.ndarray, targets: np.ndarray, batch_size: int, rate: float
    ) -> NetworkTrainer:
        """The state after one pass over the rows in their order, descending the squared error.

        The pass runs in the precision of `inputs`.
        """
        network = Network(self.network.sizes, self.network.weights.astype(inputs.dtype))
        slopes = Network(self.network.sizes, np.empty_like(network.weights))
        weights = network.weights
        gradient = slopes.weights
        layers = network.layers()
        slope_layers = slopes.layers()
        momentum = self.momentum.astype(inputs.dtype)
        variance = self.variance.astype(inputs.dtype)
        steps = self.steps
        errors = np.empty(len(targets))
        step = np.empty_like(weights)
        divisor = np.empty_like(weights)
        buffers = None
        share_1, share_2, epsilon = (
            np.array(value, inputs.dtype)
            for value in (1 - _BETA_1, 1 - _BETA_2, _EPSILON)
        )

        for start in range(0, len(targets), batch_size):
            batch = slice(start, start + batch_size)
            rows = inputs[batch]
            buffers = _Buffers.fitting(layers, rows, buffers)
            errors[batch] = backpropagate(
                layers, rows, targets[batch], slope_layers, buffers
            )
            steps += 1
            momentum += np.multiply(
                np.subtract(gradient, momentum, step), share_1, step
            )
            variance += np.multiply(
                np.subtract(np.multiply(gradient, gradient, step), variance, step),
                share_2,
                step,
            )
            step_size = rate * math.sqrt(1 - _BETA_2**steps) / (1 - _BETA_1**steps)
            np.add(np.sqrt(variance, divisor), epsilon, divisor)
            weights -= np.divide(np.multiply(momentum, step_size, step), divisor, step)

        return NetworkTrainer(
            Network(network.sizes, weights.astype(float)),
            momentum,
            variance,
            steps,
            *mean_errors(errors),
        )


class _Buffers:
    """Each layer's working arrays for a batch, which later batches of the same length use again."""

    def __init__(self, layers: list, inputs: np.ndarray):
        dtype = np.result_type(inputs, layers[0][0])
        shapes = [(len(inputs), len(bias)) for _, bias in layers]
        self.ones = np.ones(len(inputs), dtype)
        self.outputs = [np.empty(shape, dtype) for shape in shapes]
        # NumPy compares two whole arrays several times faster than an array and a number.
        self.zeros = [np.zeros(shape, dtype) for shape in shapes[:-1]]

    @classmethod
    def fitting(
        cls, layers: list, inputs: np.ndarray, previous: _Buffers | None
    ) -> _Buffers:
        return (
            previous
            if previous and len(previous.ones) == len(inputs)
            else cls(layers, inputs)
        )


def backpropagate(
    layers: list,
    inputs: np.ndarray,
    targets: np.ndarray,
    slopes: list,
    buffers: _Buffers | None = None,
) -> np.ndarray:
    """Write the gradient of a batch's mean squared error into `slopes`; return its errors."""
    buffers = buffers or _Buffers(layers, inputs)
    errors = _forward(layers, inputs, buffers) - targets
    signal = errors[:, None] * (2 / len(targets))
    np.add.reduce(signal, out=slopes[-1][1])
    for depth in range(len(layers) - 1, 0, -1):
        activation = buffers.outputs[depth - 1]
        activation.T.dot(signal, slopes[depth][0])
        is_active = activation > buffers.zeros[depth - 1]
        # The activation has served its purpose, so the signal takes its place.
        signal = signal.dot(layers[depth][0].T, activation)
        signal *= is_active
        buffers.ones.dot(signal, slopes[depth - 1][1])
    np.matmul(inputs.T, signal, slopes[0][0])
    return errors


def mean_errors(errors: np.ndarray) -> tuple[float, float]:
    """The mean squared and the mean absolute error."""
    return float((errors * errors).sum() / len(errors)), float(
        np.abs(errors).sum() / len(errors)
    )


def _forward(layers: list, inputs: np.ndarray, buffers: _Buffers) -> np.ndarray:
    """Leave every layer's activations in `buffers`, and return the last one's."""
    for (matrix, bias), output, zeros in zip_longest(
        layers, buffers.outputs, buffers.zeros
    ):
        inputs = np.matmul(inputs, matrix, output)
        output += bias
        if zeros is not None:
            np.maximum(output, zeros, out=output)
    return inputs[:, 0]
