"""Isotonic calibration of scores from counts per score bin."""

from __future__ import annotations

import numpy as np


def isotonic(positive: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Share of positives per bin, made non-decreasing by pooling neighbours.

    Bins without rows take the value between their neighbours'.
    """
    pools: list[list[float]] = []  # share, weight, bins
    used = np.flatnonzero(total > 0)
    for k in used:
        pools.append([positive[k] / total[k], float(total[k]), 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            share, weight, bins = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + share * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += bins
    if not len(used):
        return np.full(len(total), 0.5)
    values = np.concatenate([[share] * bins for share, _, bins in pools])
    return np.interp(np.arange(len(total)), used, values)
