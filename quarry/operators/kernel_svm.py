"""Support-vector classifiers for many kernels and penalties at once.

Rows are described by their dot products with a bounded number of landmark rows.
From these, every kernel of dot products and distances gets an explicit feature
map, in which a kernel classifier is a linear one. All settings and folds are then
fitted together: each pass over the stored rows gives every model's cost and slope,
and only these are added up.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from quarry.functions.batches import pieces

SMOOTH = 0.02  # the hinge is rounded off over this width


def kernel(dots: np.ndarray, own: np.ndarray, landmarks: np.ndarray, gamma: float | None) -> np.ndarray:
    """Linear kernel, or ``exp(-gamma |a - b|^2)`` from dot products and squared lengths."""
    return dots if gamma is None else np.exp(-gamma * np.maximum(own[:, None] + landmarks - 2 * dots, 0))


class FeatureMap:
    """Rows to features whose dot products are the kernel's values, exactly for landmarks and closely for other rows."""

    def __init__(self, landmarks: np.ndarray, gammas: Sequence[float | None]):
        self.squares, self.gammas, self.roots = np.diag(landmarks).copy(), list(gammas), []
        for gamma in gammas:
            values, vectors = np.linalg.eigh(kernel(landmarks, self.squares, self.squares, gamma))
            used = values > 1e-8 * max(values.max(), 1e-300)
            root = np.zeros_like(vectors)
            root[:, used] = vectors[:, used] / np.sqrt(values[used])
            self.roots.append(root)

    def features(self, dots: np.ndarray, own: np.ndarray, i: int) -> np.ndarray:
        """Features for kernel ``i`` and a constant 1."""
        return np.c_[kernel(dots, own, self.squares, self.gammas[i]) @ self.roots[i], np.ones(len(dots))]


def _cost_and_slope(rows: DataFrame, maps, fits, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Summed hinge loss and its slope for every fit; ``fits`` has (kernel, penalty, fold left out) for each."""
    shared = rows.sparkSession.sparkContext.broadcast((maps, fits, weights))

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        maps, fits, weights = shared.value
        total = np.zeros((len(fits), weights.shape[1] + 1))
        kernels, folds = np.array([f[0] for f in fits]), np.array([-1 if f[2] is None else f[2] for f in fits])
        for batch in pieces(batches, 1_000):
            dots, y = np.stack(batch["dots"]), batch["y"].to_numpy()
            for i in range(len(maps.gammas)):
                mine = np.flatnonzero(kernels == i)
                x = maps.features(dots, batch["own"].to_numpy(), i)
                short = 1 - y[:, None] * (x @ weights[mine].T)
                counts = batch["fold"].to_numpy()[:, None] != folds[mine]
                inside = np.clip(short / SMOOTH, 0, 1)
                total[mine, 0] += (counts * np.where(short > SMOOTH, short - SMOOTH / 2, inside * short / 2)).sum(axis=0)
                total[mine, 1:] -= (counts * inside * y[:, None]).T @ x
        yield pd.DataFrame({"fit": np.arange(len(fits)), "total": list(total)})

    parts = rows.mapInPandas(part, "fit int, total array<double>")
    if rows.rdd.getNumPartitions() > 1:
        parts = parts.groupBy("fit").applyInPandas(
            lambda p: pd.DataFrame({"fit": [p["fit"].iloc[0]], "total": [np.sum(np.stack(p["total"]), axis=0)]}),
            "fit int, total array<double>")
    found = parts.toPandas().sort_values("fit")
    shared.destroy()
    total = np.stack(found["total"])
    return total[:, 0], total[:, 1:]


def fit_together(rows: DataFrame, maps: FeatureMap, fits: Sequence[tuple[int, float, int | None]], passes: int = 60,
                 memory: int = 8, tolerance: float = 1e-3) -> np.ndarray:
    """Weights of a support-vector classifier for each ``(kernel number, c, fold left out or None)``.

    ``rows`` has ``dots``, ``own`` (squared length), ``y`` (1 or -1) and ``fold``.
    Each fit minimises ``c`` times the summed hinge loss plus half the squared
    weights, by steps that learn the curvature from the last ``memory`` slopes
    (L-BFGS), all fits side by side. ``passes`` bounds the number of passes over
    the rows; fits whose slope fell to ``tolerance`` of the first one rest.
    """
    c, d = np.array([f[1] for f in fits], float), len(maps.squares) + 1
    free = np.r_[np.ones(d - 1), 0.0]  # no penalty on the constant

    def at(w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        loss, slope = _cost_and_slope(rows, maps, fits, w)
        return loss + ((w * free) ** 2).sum(axis=1) / (2 * c), slope + w * free / c[:, None]

    w = np.zeros((len(fits), d))
    cost, slope = at(w)
    first, step = np.linalg.norm(slope, axis=1), np.ones(len(fits))
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    direction = -slope / np.maximum(first, 1e-12)[:, None]
    for _ in range(passes):
        trial = w + step[:, None] * direction
        trial_cost, trial_slope = at(trial)
        better = trial_cost <= cost + 1e-4 * step * (slope * direction).sum(axis=1)
        moves = [*moves[-memory + 1:], (np.where(better[:, None], trial - w, 0), np.where(better[:, None], trial_slope - slope, 0))]
        w, slope = np.where(better[:, None], trial, w), np.where(better[:, None], trial_slope, slope)
        cost = np.where(better, trial_cost, cost)
        if (np.linalg.norm(slope, axis=1) <= tolerance * first).all():
            break
        q, used = slope.copy(), []
        scale = np.ones(len(fits)) / np.maximum(first, 1e-12)
        for s, y in reversed(moves):
            sy = (s * y).sum(axis=1)
            ok = sy > 1e-12
            rho = np.where(ok, 1 / np.where(ok, sy, 1), 0)
            alpha = rho * (s * q).sum(axis=1)
            q -= alpha[:, None] * y
            used.append((s, y, rho, alpha))
        for s, y, rho, _ in used[::-1]:
            scale = np.where(rho > 0, 1 / np.maximum(rho * (y * y).sum(axis=1), 1e-300), scale)
        q *= scale[:, None]
        for s, y, rho, alpha in reversed(used):
            q += (alpha - rho * (y * q).sum(axis=1))[:, None] * s
        fresh = np.where((q * slope).sum(axis=1, keepdims=True) > 0, -q, -slope * scale[:, None])
        step = np.where(better, 1.0, step / 4)
        direction = np.where(better[:, None], fresh, direction)
    return w
