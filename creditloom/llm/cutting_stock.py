"""Cutting stock by column generation over a histogram of piece lengths."""

from __future__ import annotations

from collections import Counter

import numpy as np

_GAP = 2e-3  # relative distance to the lower bound at which the search stops


def _best_patterns(value: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: what the pieces that fit one sequence are worth at
    most, and for each length the best pattern that holds it, best first."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), "right").tolist()
    for c in range(int(lengths[0]), capacity + 1):
        worth = best[c - lengths[:fits[c]]] + value[:fits[c]]
        k = worth.argmax()
        if worth[k] > best[c - 1] + 1e-12:
            best[c], last[c] = worth[k], k
        else:
            best[c] = best[c - 1]
    worth = value + best[capacity - lengths]
    order = np.argsort(-worth)
    order = order[worth[order] > 1 + _GAP]
    patterns = np.zeros((len(order), len(lengths)))
    for row, k in enumerate(order.tolist()):
        patterns[row, k], c = 1, capacity - int(lengths[k])
        while c > 0:
            if last[c] < 0:
                c -= 1
            else:
                patterns[row, last[c]] += 1
                c -= int(lengths[last[c]])
    return float(best[capacity]), patterns


def _relaxed(demand: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often each is cut, fractions allowed, by the
    revised simplex method; the knapsack prices new patterns."""
    # Slightly less than asked for, by a different part for each length: ties
    # between patterns would let the method turn in circles.
    demand = demand * (1 - 1e-6 * (np.arange(len(demand)) * 0.6180339887 % 1))
    patterns = np.diag((capacity // lengths).astype(float))
    inverse = np.diag(1 / np.diag(patterns))
    times = inverse @ demand
    price = inverse.sum(0)
    while True:
        worth, found = _best_patterns(price, lengths, capacity)
        if worth <= 1 + _GAP:  # 1 / worth of the cost is a lower bound
            return patterns, times
        for new in found:
            gain = float(price @ new) - 1
            if gain <= _GAP / 2:
                continue  # no longer better than the patterns in use
            step = inverse @ new
            up = np.flatnonzero(step > 1e-9)
            ratio = times[up] / step[up]
            out = up[int(ratio.argmin())]
            row = inverse[out] / step[out]
            times -= ratio.min() * step
            times[out] = ratio.min()
            np.maximum(times, 0, out=times)
            step[out] -= 1
            inverse -= np.outer(step, inverse[out] / (step[out] + 1))
            patterns[:, out] = new
            price -= gain * row


def cut(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(times, {length: pieces}) for the patterns that together hold exactly the
    pieces of the histogram, lengths from 1 to `capacity`.

    Whole numbers of the fractional solution's patterns are taken as they are.
    What then is left, a few pieces for each length whatever the histogram's
    size, is packed by first fit, longest first.
    """
    lengths = np.array(sorted(k for k, n in histogram.items() if n), np.int64)
    if not len(lengths):
        return []
    demand = np.array([histogram[k] for k in lengths.tolist()], float)
    patterns, times = _relaxed(demand, lengths, capacity)
    whole = np.floor(times)
    out = [(int(n), {int(lengths[k]): int(p[k]) for k in np.flatnonzero(p)}) for n, p in zip(whole, patterns.T) if n]
    left = np.rint(demand - patterns @ whole).astype(int)
    bins: list[tuple[int, Counter[int]]] = []
    for k in np.repeat(np.arange(len(lengths)), np.maximum(left, 0))[::-1]:
        size = int(lengths[k])
        at = next((i for i, (room, _) in enumerate(bins) if room >= size), None)
        if at is None:
            bins.append((capacity, Counter()))
            at = len(bins) - 1
        bins[at][1][size] += 1
        bins[at] = bins[at][0] - size, bins[at][1]
    return out + [(1, dict(b)) for _, b in bins]
