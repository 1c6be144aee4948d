"""Gradient steps shared by the models that are trained here."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def climb(gradient: Callable[[np.ndarray], np.ndarray], size: int, steps: int, rate: float) -> np.ndarray:
    """Maximise a smooth function of ``size`` weights from zero by Adam steps (Kingma and Ba, 2015)."""
    w, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        g = gradient(w)
        mean = 0.9 * mean + 0.1 * g
        square = 0.99 * square + 0.01 * g**2
        w += rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w
