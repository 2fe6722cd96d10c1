"""Helpers for grouped data stored in flat arrays. Points are complex numbers: x + iy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PAIRS_PER_CHUNK = 1 << 20


def as_points(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Combine two arrays into complex numbers, which sort by x and then by y."""
    points = np.empty(len(x), np.complex128)
    points.real, points.imag = x, y
    return points


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Flag the first element of every run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def group_min(group: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Return the minimum per group, ignoring NaN. Groups without values yield NaN."""
    minimums = np.full(n_groups, np.nan)
    np.fmin.at(minimums, group, values)
    return minimums


def group_max(group: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Return the maximum per group, ignoring NaN. Groups without values yield NaN."""
    return -group_min(group, -values, n_groups)


def group_any(group: np.ndarray, mask: np.ndarray, n_groups: int) -> np.ndarray:
    """Return whether `mask` is true for any element of each group."""
    return np.bincount(group[mask], minlength=n_groups) > 0


def index_pairs(
    start: np.ndarray, stop: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every (i, j) with start[i] <= j < stop[i], in one or more chunks of bounded size."""
    sizes = stop - start
    offsets = sizes_to_offsets(sizes)
    split_indices = np.flatnonzero(run_starts(offsets[:-1] // PAIRS_PER_CHUNK))[1:]
    for chunk in np.split(np.arange(len(sizes)), split_indices):
        i = np.repeat(chunk, sizes[chunk])
        shift = np.repeat(
            start[chunk] - sizes_to_offsets(sizes[chunk])[:-1], sizes[chunk]
        )
        yield i, np.arange(len(i)) + shift
