"""Features of sounds that don't depend on how often they were sampled."""

from __future__ import annotations

import numpy as np

BANDS = np.geomspace(100, 3800, 25)  # hertz; below half of the lowest usual rate


def band_energies(samples: np.ndarray, rate: int, window: float = 0.032, hop: float = 0.016) -> np.ndarray:
    """Logarithms of the energy in each band of hertz, for windows of equal seconds."""
    size = max(int(round(window * rate)), 8)
    step = max(int(round(hop * rate)), 1)
    x = np.pad(np.asarray(samples, float), (0, max(0, size - len(samples))))
    frames = np.lib.stride_tricks.sliding_window_view(x, size)[::step] * np.hanning(size)
    spectrum = np.abs(np.fft.rfft(frames, axis=1)) ** 2 / (size * np.hanning(size).sum())
    edges = np.searchsorted(np.fft.rfftfreq(size, 1 / rate), BANDS)
    sums = np.c_[np.zeros(len(frames)), np.cumsum(spectrum, axis=1)]
    return np.log((sums[:, np.maximum(edges[1:], edges[:-1] + 1)] - sums[:, edges[:-1]]) + 1e-3)


def sound_features(samples: np.ndarray | None, rate: int | None, parts: int = 8) -> np.ndarray:
    """The course of a sound's bands over ``parts`` equal spans of time, without its loudness, and its length; zeros for no sound."""
    bands = len(BANDS) - 1
    if samples is None or not len(samples) or not rate or rate <= 0:
        return np.zeros(parts * bands + 1)
    energy = band_energies(samples, rate)
    loud = energy.max(axis=1) > energy.max() - 8  # without the silence around the word
    energy = energy[loud.argmax():len(loud) - loud[::-1].argmax()]
    energy = energy - energy.mean()
    spans = np.linspace(0, len(energy), parts + 1)
    course = [energy[int(a):max(int(np.ceil(b)), int(a) + 1)].mean(axis=0) for a, b in zip(spans, spans[1:])]
    return np.r_[np.concatenate(course), len(samples) / rate]


def pitch_course(samples: np.ndarray, rate: int, parts: int = 16) -> np.ndarray:
    """Logarithm of the loudest frequency at ``parts`` equally spaced times of a sound, silence around it left out."""
    size = max(int(round(0.064 * rate)), 8)
    x = np.pad(np.asarray(samples, float), (0, max(0, size - len(samples))))
    frames = np.lib.stride_tricks.sliding_window_view(x, size)[::max(size // 4, 1)] * np.hanning(size)
    energy = (frames ** 2).sum(axis=1)
    loud = np.flatnonzero(energy >= energy.max() * 0.05)
    frames = frames[np.linspace(loud[0], loud[-1], parts).round().astype(int)]
    points = max(int(1.024 * rate), size)  # a bin is about one hertz wide at every rate
    frequency = np.fft.rfftfreq(points, 1 / rate)
    heard = (frequency >= 80) & (frequency <= 3800)
    if not heard.any():
        return np.zeros(parts)
    return np.log(frequency[heard])[np.abs(np.fft.rfft(frames, points, axis=1))[:, heard].argmax(axis=1)]
