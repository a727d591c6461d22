"""Optimizer for training the NumPy neural networks."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the given weights in place."""

    def __init__(self, weights: Sequence[np.ndarray]):
        self.weights, self.steps = weights, 0
        self.means = [np.zeros_like(param) for param in weights]
        self.squares = [np.zeros_like(param) for param in weights]

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        )
        for param, gradient, first_moment, second_moment in zip(
            self.weights, gradients, self.means, self.squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
