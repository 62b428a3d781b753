"""Least-squares lines with NumPy, as expected values for the distributed fits."""

from __future__ import annotations

import math

import numpy as np

_POINTS, _WEIGHTS = np.polynomial.legendre.leggauss(400)


def tail_probability(r: float, n: int) -> float:
    """Two-sided p-value of a correlation over n pairs, by integrating the t density over its angle."""
    free = n - 2
    if free < 1 or abs(r) >= 1:
        return 0.0
    angle = math.atan(abs(r) / math.sqrt(1 - r * r))
    half = (math.pi / 2 - angle) / 2
    area = half * (_WEIGHTS @ np.cos(angle + half * (1 + _POINTS)) ** (free - 1))
    return 2 * area * math.exp(math.lgamma((free + 1) / 2) - math.lgamma(free / 2)) / math.sqrt(math.pi)


def line(x, y, least: int = 3) -> tuple[float, float] | None:
    """(slope, p-value) over the complete pairs; None for fewer than ``least`` pairs or no spread."""
    pairs = np.array([x, y], float)
    pairs = pairs[:, np.isfinite(pairs).all(axis=0)]
    if pairs.shape[1] < least or (np.ptp(pairs, axis=1) <= 1e-11 * np.abs(pairs).max(axis=1)).any():
        return None
    return float(np.polyfit(*(pairs - pairs.mean(axis=1, keepdims=True)), 1)[0]), tail_probability(float(np.corrcoef(pairs)[0, 1]), pairs.shape[1])
