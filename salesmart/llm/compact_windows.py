"""Compact windows: represent the passages of a text that share a min-hash as a single interval.

In the Cartesian tree over a text's token hashes, each token is the minimum of its subtree, which
extends to the nearest smaller token on either side. Every passage within that subtree that contains
the token has it as its min-hash. Only about ``2n / width`` of a text's ``n`` subtrees can
contain a passage of ``width`` tokens (Peng, Wang and Deng, "Near-duplicate sequence search at scale
for large language model memorization evaluation", 2023).
"""

from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

import numpy as np


def compact_windows(
    hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's center and the first and last start of its ``width``-token passages.

    ``hashes`` may contain multiple texts, each with a 0 sentinel before and after it. A passage
    whose minimum occurs more than once has no unique center and belongs to no window.
    """
    padding = np.zeros(width - 1, hashes.dtype)
    minima = sliding_extreme(
        np.minimum, np.concatenate([padding, hashes, padding]), width
    )
    centers = np.flatnonzero(hashes == sliding_extreme(np.maximum, minima, width))
    center_hashes = hashes[centers]

    # Runs of passages sharing a minimum map, in order, to one center or to consecutive tied ones.
    change_points = np.flatnonzero(minima[1:] != minima[:-1]) + 1
    bounds = np.concatenate([[0], change_points, [len(minima)]]) - len(padding)
    hash_changed = center_hashes[1:] != center_hashes[:-1]
    run_ids = np.concatenate([[0], hash_changed.cumsum()])
    first_starts = np.maximum(bounds[run_ids], centers - width + 1)
    last_starts = np.minimum(bounds[run_ids + 1] - 1, centers)

    tied = np.flatnonzero(~hash_changed)
    first_starts[tied + 1] = np.maximum(first_starts[tied + 1], centers[tied] + 1)
    last_starts[tied] = np.minimum(last_starts[tied], centers[tied + 1] - width)
    is_valid = (first_starts <= last_starts) & (center_hashes > 0)
    return centers[is_valid], first_starts[is_valid], last_starts[is_valid]


def tied_runs(
    first_starts: np.ndarray, last_starts: np.ndarray, sentinels: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last start of each run of passages not covered by any window."""
    starts = np.sort(np.r_[first_starts, sentinels - width + 1])
    ends = np.sort(np.r_[last_starts, sentinels])
    gaps = np.flatnonzero(ends[:-1] + 1 < starts[1:])
    return ends[gaps] + 1, starts[gaps + 1] - 1


def covered_runs(
    first_starts: Iterable[int], last_starts: Iterable[int], min_windows: int
) -> list[list[int]]:
    """Return half-open intervals of passage starts covered by at least ``min_windows`` windows."""
    runs: list[list[int]] = []
    for first, last in zip(
        sorted(first_starts)[min_windows - 1 :], sorted(last_starts), strict=False
    ):
        if first > last:
            continue
        if runs and first <= runs[-1][1]:
            runs[-1][1] = last + 1
        else:
            runs.append([first, last + 1])
    return runs


def interval_join(
    windows: list[tuple[int, int, int]], min_windows: int
) -> dict[int, list[list[int]]]:
    """Find runs of passage starts covered by at least ``min_windows`` (first, last, label) windows.

    Runs are returned as half-open intervals, keyed by the labels of the windows that cover them.
    """
    if len(windows) < min_windows:
        return {}
    first_starts, last_starts, labels = zip(*windows, strict=True)
    if not (covered := covered_runs(first_starts, last_starts, min_windows)):
        return {}
    if len(set(labels)) == 1:
        return {labels[0]: covered}

    events = []
    for first, last, label in windows:
        events += (first, 1, label), (last + 1, -1, label)
    runs = defaultdict(list)
    open_windows = defaultdict(int)
    depth = 0
    for (start, delta, label), (end, _, _) in pairwise(sorted(events)):
        depth += delta
        open_windows[label] += delta
        if not open_windows[label]:
            del open_windows[label]
        if start < end and depth >= min_windows:
            for label_runs in map(runs.__getitem__, open_windows):
                if label_runs and label_runs[-1][1] == start:
                    label_runs[-1][1] = end
                else:
                    label_runs.append([start, end])
    return runs


def sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding minimum or maximum over ``width`` values, depending on ``reducer``."""
    current_width = 1
    while step := min(current_width, width - current_width):
        values = reducer(values[:-step], values[step:])
        current_width = current_width + step
    return values


def sliding_distinct_counts(values: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct values in each sliding window of ``width`` values.

    The count is ``width`` minus the number of values whose next occurrence is in the same window.
    """
    order = values.argsort(kind="stable")
    sorted_values = values[order]
    prev_pos = order[:-1]
    next_pos = order[1:]
    is_duplicate = (sorted_values[1:] == sorted_values[:-1]) & (
        next_pos - prev_pos < width
    )
    deltas = np.zeros(len(values) + width, np.int64)
    deltas[next_pos[is_duplicate]] = 1
    deltas[prev_pos[is_duplicate] + width] -= 1
    return width - deltas.cumsum()[width - 1 : len(values)]
