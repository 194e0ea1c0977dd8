"""Probabilities of gamma and chi-square distributions for whole arrays."""

from __future__ import annotations

import math

import numpy as np


def gamma_below(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Chance that a gamma variable of rate 1 stays below x, by its power series."""
    far = x > shape + 20 * np.sqrt(shape) + 60  # the chance of more is under 1e-20 there
    x = np.where(far, 0.0, x)
    term = total = np.ones_like(x)
    step = 0
    while (term > 1e-17 * total).any():
        step += 1
        term = term * x / (shape + step)
        total = total + term
    log_gamma = np.array([math.lgamma(s + 1) for s in shape])
    below = np.exp(shape * np.log(np.maximum(x, 1e-300)) - x - log_gamma) * total
    return np.where(far, 1.0, np.minimum(below, 1.0))


def gamma_quantile(shape: np.ndarray, chance: float) -> np.ndarray:
    """The value that a gamma variable of rate 1 stays below with the given chance, by bisection."""
    spread = 12 * np.sqrt(shape) + 40
    low, high = np.maximum(shape - spread, 0.0), shape + spread
    for _ in range(80):
        middle = (low + high) / 2
        below = gamma_below(shape, middle) < chance
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return (low + high) / 2
