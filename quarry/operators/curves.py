"""Smooth curves through a series: least squares on Gaussian bumps with a ridge or lasso penalty."""

from __future__ import annotations

import numpy as np


def gaussian_basis(x: np.ndarray, centres: int, spread: float = 2.0) -> np.ndarray:
    """A column for each of ``centres`` bumps spread evenly over ``x``, each ``spread`` spacings wide."""
    places = np.linspace(x.min(), x.max(), centres)
    width = spread * (places[1] - places[0])
    return np.exp(-((x[:, None] - places) / width) ** 2 / 2)


def ridge_fit(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Fitted values that minimise squared errors plus ``penalty`` times the squared weights; the intercept is free."""
    centred, mean = x - x.mean(axis=0), y.mean()
    weights = np.linalg.solve(centred.T @ centred + penalty * np.eye(x.shape[1]), centred.T @ (y - mean))
    return mean + centred @ weights


def lasso_weights(x: np.ndarray, y: np.ndarray, penalty: float, tolerance: float = 1e-4) -> np.ndarray:
    """Weights that minimise ``|y - xw|^2 / 2n + penalty * |w|_1`` for centred ``x`` and ``y``.

    The column that would lower the cost most joins the ones in use, which then
    move to the exact optimum of their signs; a weight that reaches 0 on the way
    leaves (feature-sign search, Lee et al., 2006). So a fit takes about as many
    small equation systems as it has columns, however alike these are. Rounds of
    coordinate descent help where rounding stops that search. It ends when the
    duality gap shows that the cost is within ``tolerance`` of the minimum.
    """
    n = len(y)
    gram, target = x.T @ x / n, x.T @ y / n
    w = np.zeros(x.shape[1])

    def gap(w: np.ndarray) -> tuple[float, float]:
        rest = y - x @ w
        cost = rest @ rest / (2 * n) + penalty * np.abs(w).sum()
        steepest = np.abs(x.T @ rest).max() / n
        scaled = rest * min(1.0, penalty / steepest) if steepest else rest
        return cost, cost - (y @ y - (y - scaled) @ (y - scaled)) / (2 * n)

    def search(w: np.ndarray) -> np.ndarray:
        signs, slope = np.sign(w), target - gram @ w
        new = np.where(signs == 0, np.abs(slope), 0).argmax()
        if signs[new] == 0 and abs(slope[new]) > penalty:
            signs[new] = np.sign(slope[new])
        while (used := np.flatnonzero(signs)).size:
            exact, part, pull = np.zeros_like(w), gram[np.ix_(used, used)], target[used] - penalty * signs[used]
            exact[used] = np.linalg.lstsq(part, pull, rcond=1e-12)[0]
            rest = pull - part @ exact[used]
            if np.abs(rest).max() > 1e-6 * penalty:  # columns that depend on each other: the cost falls along this way to the next 0
                exact[used] = w[used] + rest * (1e3 * (1 + np.abs(w).max()) / np.abs(rest).max())
            crossed = used[exact[used] * signs[used] <= 0]
            if not crossed.size:
                return exact
            share = w[crossed] / np.where(w[crossed] == exact[crossed], 1, w[crossed] - exact[crossed])
            w = w + share.min() * (exact - w)
            gone = crossed[share == share.min()]
            w[gone] = signs[gone] = 0
        return w

    cost, left = gap(w)
    for _ in range(10_000):
        if left <= tolerance * cost or cost == 0:
            return w
        found = search(w)
        if not gap(found)[0] < cost:
            found = w.copy()
            for _ in range(50):
                for j in np.flatnonzero(np.diag(gram) > 1e-15):
                    step = target[j] - gram[j] @ found + gram[j, j] * found[j]
                    found[j] = np.sign(step) * max(abs(step) - penalty, 0.0) / gram[j, j]
        w = found
        cost, left = gap(w)
    raise RuntimeError("the lasso fit did not converge")


def lasso_fit(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Fitted values of :func:`lasso_weights` with a free intercept."""
    centred, mean = x - x.mean(axis=0), y.mean()
    return mean + centred @ lasso_weights(centred, y - mean, penalty)
