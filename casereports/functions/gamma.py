"""The logarithm of the gamma function, its derivatives, and gamma distributions, for arrays of positive numbers."""

from __future__ import annotations

import numpy as np

_SHIFT = 12  # the asymptotic series are exact to double precision from here on


def log_gamma(x: np.ndarray) -> np.ndarray:
    below = sum(np.log(x + i) for i in range(_SHIFT))
    x = x + _SHIFT
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7) - below


def digamma(x: np.ndarray) -> np.ndarray:
    below = sum(1 / (x + i) for i in range(_SHIFT))
    x = x + _SHIFT
    return np.log(x) - 1 / (2 * x) - 1 / (12 * x**2) + 1 / (120 * x**4) - 1 / (252 * x**6) + 1 / (240 * x**8) - below


def trigamma(x: np.ndarray) -> np.ndarray:
    below = sum(1 / (x + i) ** 2 for i in range(_SHIFT))
    x = x + _SHIFT
    return 1 / x + 1 / (2 * x**2) + 1 / (6 * x**3) - 1 / (30 * x**5) + 1 / (42 * x**7) - 1 / (30 * x**9) + below


def gamma_cdf(shape: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The share of a gamma distribution of the given shape and rate 1 that lies below ``x``."""
    term = np.exp(shape * np.log(x) - x - log_gamma(shape + 1))
    total, n = term.copy(), 0
    while np.any(term > 1e-16 * total):
        n += 1
        term = term * x / (shape + n)
        total += term
    return np.minimum(total, 1.0)


def mixture_quantile(share: float, weight: np.ndarray, shapes: tuple[np.ndarray, np.ndarray], rates: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The value below which ``share`` of a mixture of two gamma distributions lies, found by halving a range of its logarithm.

    ``weight`` is that of the first. Shapes are 1 or more, and ``share`` lies below a half.
    """
    means = [shape / rate for shape, rate in zip(shapes, rates)]
    low, high = np.log(np.minimum(*means) * share / 2), np.log(np.maximum(*means))
    for _ in range(48):
        middle = (low + high) / 2
        below = sum(w * gamma_cdf(shape, np.exp(middle) * rate) for w, shape, rate in zip((weight, 1 - weight), shapes, rates))
        low, high = np.where(below < share, middle, low), np.where(below < share, high, middle)
    return np.exp((low + high) / 2)
