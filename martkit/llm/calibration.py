"""Isotonic calibration: a non-decreasing mapping from raw scores to the probability of a positive label."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Calibration:
    """A piecewise linear curve through the points (`scores`, `probabilities`), constant outside their range."""

    scores: tuple[float, ...] = (0.0,)
    probabilities: tuple[float, ...] = (0.5,)

    @classmethod
    def fit(cls, bins: Iterable[tuple[float, float, float]]) -> Calibration:
        """Fit bins of (score, row count, positive count) with the pool adjacent violators algorithm (PAVA).

        If there are no bins, every score maps to 0.5.
        """
        pools: list[np.ndarray] = []
        for score, row_count, positive_count in sorted(bins):
            pool = np.array([score * row_count, row_count, positive_count], float)
            while pools and pools[-1][2] * pool[1] > pool[2] * pools[-1][1]:
                pool += pools.pop()
            pools.append(pool)
        if not pools:
            return cls()
        score_sums, row_count, positive_count = np.transpose(pools)
        return cls(
            tuple((score_sums / row_count).tolist()),
            tuple((positive_count / row_count).tolist()),
        )

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)

    def threshold(self, probability: float) -> float:
        """Return the lowest score that maps to at least `probability`, or infinity if none does."""
        upper_idx = int(np.searchsorted(self.probabilities, probability))
        if upper_idx == len(self.scores):
            return float("inf")
        segment = slice(max(upper_idx - 1, 0), upper_idx + 1)
        return float(
            np.interp(probability, self.probabilities[segment], self.scores[segment])
        )
