"""Training utilities shared by the lightweight classifiers."""

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * log_odds))


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates parameter arrays in place."""

    def __init__(self, parameters: list[np.ndarray], rate: float):
        self._parameters = parameters
        self._rate = rate
        self._steps = 0
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def descend(self, gradients: list[np.ndarray]) -> None:
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            self._parameters, gradients, self._moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
