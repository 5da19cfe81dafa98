"""Palettes: the colours of one picture clustered around a few centres."""

from __future__ import annotations

import numpy as np


def spread_out(colours: np.ndarray, k: int) -> np.ndarray:
    """``k`` different rows, each the farthest from those before it."""
    chosen = [0]
    far = ((colours - colours[0]) ** 2).sum(axis=1)
    while len(chosen) < k:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, ((colours - colours[chosen[-1]]) ** 2).sum(axis=1))
    return colours[chosen]


def palette(pixels: np.ndarray, size: int = 16) -> tuple[np.ndarray, np.ndarray, float]:
    """Centres, the number of each pixel's centre, and the mean squared distance between them.

    Runs until no pixel changes its centre. Every centre is the mean of its pixels
    and has at least one; there are fewer than ``size`` if there are fewer colours.
    """
    colours, place, times = np.unique(pixels.astype(float), axis=0, return_inverse=True, return_counts=True)
    centres = spread_out(colours, min(size, len(colours)))
    own = np.full(len(colours), -1)
    while True:
        distance = ((colours[:, None] - centres) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        at = np.arange(len(colours))
        stays = (own >= 0) & (distance[at, own] <= distance[at, nearest] + 1e-9)
        nearest = np.where(stays, own, nearest)
        for empty in np.setdiff1d(np.arange(len(centres)), nearest):
            shared = np.bincount(nearest, minlength=len(centres))[nearest] > 1
            nearest[np.where(shared, distance[at, nearest], -1).argmax()] = empty
        if (nearest == own).all():
            return centres, own[place.ravel()], float((distance[at, own] * times).sum() / times.sum())
        own = nearest
        centres = np.stack([np.average(colours[own == i], axis=0, weights=times[own == i]) for i in range(len(centres))])
