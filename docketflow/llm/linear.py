"""Softmax regression over hashed features, fitted with numpy on a bounded sample."""

from __future__ import annotations

import numpy as np


def scores(weights: np.ndarray, index: np.ndarray, value: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of value * weight over each row's features; row i owns features first[i]:first[i + 1]."""
    rows = len(first) - 1
    row = np.repeat(np.arange(rows, dtype=np.int32), np.diff(first))
    # One class at a time keeps the temporary arrays small.
    return np.stack([np.bincount(row, value * w[index], minlength=rows) for w in weights.T], axis=1)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(
    index: np.ndarray,
    value: np.ndarray,
    first: np.ndarray,
    classes: np.ndarray,
    n_features: int,
    n_classes: int,
    steps: int = 150,
    rate: float = 0.3,
    penalty: float = 1e-6,
) -> tuple[np.ndarray, np.ndarray]:
    """Weights (feature, class) and intercepts, by full-batch Adam; classes count equally whatever their size."""
    weights, bias = np.zeros((n_features, n_classes)), np.zeros(n_classes)
    row = np.repeat(np.arange(len(classes), dtype=np.int32), np.diff(first))
    share = 1 / np.maximum(np.bincount(classes, minlength=n_classes), 1)
    share = share[classes] / share[classes].sum()
    truth = np.eye(n_classes)[classes]
    m, v = np.zeros_like(weights), np.zeros_like(weights)
    mb, vb = np.zeros(n_classes), np.zeros(n_classes)
    for step in range(1, steps + 1):
        error = (softmax(scores(weights, index, value, first) + bias) - truth) * share[:, None]
        grad = np.stack(
            [np.bincount(index, weights=value * error[row, c], minlength=n_features) for c in range(n_classes)], axis=1
        )
        for p, g, a, b in ((weights, grad + penalty * weights, m, v), (bias, error.sum(axis=0), mb, vb)):
            a *= 0.9
            a += 0.1 * g
            b *= 0.99
            b += 0.01 * g * g
            p -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-9)
    return weights, bias


def calibrate(z: np.ndarray, classes: np.ndarray) -> float:
    """The factor on scores `z` that makes held-out probabilities most likely."""
    factors = np.geomspace(0.05, 5, 60)
    loss = [-np.log(softmax(f * z)[np.arange(len(z)), classes] + 1e-9).mean() for f in factors]
    return float(factors[int(np.argmin(loss))])
