"""Axes that separate labelled groups best, from scatter matrices summed over the whole table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_sums(rows: DataFrame, label: str, x: str, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count, sum and sum of outer products of the vectors ``x`` of each group; ``size`` is their length."""
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = [F.sum(F.col(x)[i]) for i in range(size)] + [F.sum(F.col(x)[i] * F.col(x)[j]) for i, j in pairs]
    found = rows.groupBy(label).agg(F.count(F.lit(1)).alias("n"), F.array(*sums).alias("s")).orderBy(label).collect()
    s = np.array([r["s"] for r in found]).reshape(-1, size + len(pairs))
    outer = np.zeros((len(found), size, size))
    for k, (i, j) in enumerate(pairs):
        outer[:, i, j] = outer[:, j, i] = s[:, size + k]
    return np.array([r["n"] for r in found], float), s[:, :size], outer


def discriminant_axes(counts: np.ndarray, sums: np.ndarray, outer: np.ndarray, axes: int = 2) -> tuple[np.ndarray, np.ndarray] | None:
    """The overall mean and the directions with the greatest scatter between groups for the scatter within them.

    Each direction has a scatter of rows minus groups within the groups, and none
    together with the ones before; its largest entry is positive. None if the
    scatter within groups is singular or there are too few groups.
    """
    if len(counts) <= axes:
        return None
    means, mean = sums / counts[:, None], sums.sum(axis=0) / counts.sum()
    within = outer.sum(axis=0) - (means * counts[:, None]).T @ means
    between = ((means - mean) * counts[:, None]).T @ (means - mean)
    scale = np.sqrt(np.maximum(np.diag(within), 0))
    if not scale.all() or np.linalg.cond(within / np.outer(scale, scale)) > 1e12:
        return None
    root = np.linalg.inv(np.linalg.cholesky(within))
    found = root.T @ np.linalg.eigh(root @ between @ root.T)[1][:, ::-1][:, :axes]
    found *= np.sqrt(counts.sum() - len(counts))
    return mean, found * np.sign(found[np.abs(found).argmax(axis=0), np.arange(axes)])
