"""Follow-the-regularised-leader with an elastic net, for sparse linear models."""

from __future__ import annotations

import numpy as np


class ProximalLeader:
    """Weights of shape (features, outputs) learned one gradient at a time.

    Each coordinate has its own step size. ``l1`` keeps weights at exactly 0 until
    their gradients add up to more, ``l2`` shrinks the others.
    """

    def __init__(self, features: int, outputs: int, rate: float, l1: float, l2: float) -> None:
        self.pull, self.square = np.zeros((features, outputs)), np.zeros((features, outputs))
        self.rate, self.l1, self.l2 = rate, l1, l2

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[features]
        steps = (1 + np.sqrt(self.square[features])) / self.rate + self.l2
        return np.where(np.abs(pull) > self.l1, (np.sign(pull) * self.l1 - pull) / steps, 0)

    def learn(self, features: np.ndarray | slice, gradient: np.ndarray) -> None:
        """Take the gradient of the loss at the given features, each named once."""
        old = self.square[features]
        new = old + gradient**2
        self.pull[features] += gradient - (np.sqrt(new) - np.sqrt(old)) / self.rate * self.weights(features)
        self.square[features] = new


def in_batches(rows: int, size: int, epochs: int, seed: int = 7) -> list[np.ndarray]:
    """Row numbers of shuffled batches, all rows once in each epoch."""
    draw = np.random.default_rng(seed)
    return [order[i : i + size] for order in (draw.permutation(rows) for _ in range(epochs)) for i in range(0, rows, size)]
