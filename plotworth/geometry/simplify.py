"""Douglas-Peucker (1973) simplification that retains every ring and preserves geometry validity."""

from __future__ import annotations

import numpy as np

from plotworth.geometry.arrays import group_any, run_starts
from plotworth.geometry.edges import Edges
from plotworth.geometry.outlines import Outlines
from plotworth.geometry.validity import valid_rows


def simplify(outlines: Outlines, tolerance: np.ndarray) -> Outlines:
    """Drop vertices that lie within each row's `tolerance` of the simplified ring."""
    points = outlines.points
    ring = outlines.point_ring
    row = outlines.point_row
    tolerance = tolerance[row]
    is_ring_start = run_starts(ring)
    keep_mask = (
        is_ring_start
        | np.roll(is_ring_start, -1)
        | group_any(row, ~np.isfinite(points), outlines.n_rows)[row]
    )

    _keep_three_corners(outlines, keep_mask, tolerance)
    needs_repair = group_any(row, ~keep_mask, outlines.n_rows)
    needs_repair &= ~valid_rows(outlines.keep_points(keep_mask & needs_repair[row]))
    needs_repair &= valid_rows(outlines.keep_points(needs_repair[row]))
    while needs_repair.any():
        _refine(
            points,
            keep_mask,
            tolerance,
            _find_vertices_to_restore(outlines, keep_mask, needs_repair),
        )
        needs_repair &= ~valid_rows(outlines.keep_points(keep_mask & needs_repair[row]))
    return outlines.keep_points(keep_mask)


def _keep_three_corners(
    outlines: Outlines, keep_mask: np.ndarray, tolerance: np.ndarray
) -> None:
    """Refine all rings, then restore the farthest vertices where fewer than three distinct ones remain."""
    points = outlines.points
    ring = outlines.point_ring
    _refine(points, keep_mask, tolerance, np.flatnonzero(~keep_mask), force=False)
    is_distinct = points != points[outlines.ring_origin]
    for _ in range(2):
        needs_vertex = ~group_any(ring, is_distinct & keep_mask, outlines.n_rings)[ring]
        candidates = np.flatnonzero(is_distinct & needs_vertex)
        start, end = _shortcut_ends(keep_mask, candidates)
        distance = _distance_to_segment(points[candidates], points[start], points[end])
        keep_mask[candidates[_argmax_per_run(ring[candidates], distance)]] = True
        _refine(
            points,
            keep_mask,
            tolerance,
            np.flatnonzero(needs_vertex & ~keep_mask),
            force=False,
        )
        kept_vertex = np.full(outlines.n_rings, np.nan, complex)
        kept_vertex[ring[is_distinct & keep_mask]] = points[is_distinct & keep_mask]
        is_distinct &= points != kept_vertex[ring]


def _refine(
    points: np.ndarray,
    keep_mask: np.ndarray,
    tolerance: np.ndarray,
    dropped_idx: np.ndarray,
    force: bool = True,
) -> None:
    """Split the segments spanning `dropped_idx` at their farthest vertex until within tolerance.

    Updates `keep_mask` in place. With `force`, each segment is split at least once.
    """
    start, end = _shortcut_ends(keep_mask, dropped_idx)
    while len(dropped_idx):
        distance = _distance_to_segment(points[dropped_idx], points[start], points[end])
        farthest = _argmax_per_run(start, distance)[np.cumsum(run_starts(start)) - 1]
        pivot = dropped_idx[farthest]
        should_split = force | (distance[farthest] > tolerance[dropped_idx])
        keep_mask[pivot[should_split]] = True
        start = np.where(dropped_idx > pivot, pivot, start)
        end = np.where(dropped_idx < pivot, pivot, end)
        pending = should_split & (dropped_idx != pivot)
        dropped_idx = dropped_idx[pending]
        start = start[pending]
        end = end[pending]
        force = False


def _shortcut_ends(
    keep_mask: np.ndarray, dropped_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    kept_idx = np.flatnonzero(keep_mask)
    rank = np.searchsorted(kept_idx, dropped_idx)
    return kept_idx[rank - 1], kept_idx[rank]


def _distance_to_segment(p: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    fraction = np.divide(p - a, b - a, out=np.zeros_like(p), where=a != b).real
    return np.nan_to_num(np.abs(p - a - (b - a) * np.clip(fraction, 0, 1)), nan=np.inf)


def _argmax_per_run(run_ids: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Return the first index of the maximum distance in each run of equal IDs."""
    is_run_start = run_starts(run_ids)
    max_distance = np.maximum.reduceat(distance, np.flatnonzero(is_run_start))
    max_idx = np.flatnonzero(distance == max_distance[np.cumsum(is_run_start) - 1])
    return max_idx[run_starts(run_ids[max_idx])]


def _find_vertices_to_restore(
    outlines: Outlines, keep_mask: np.ndarray, row_mask: np.ndarray
) -> np.ndarray:
    """Return the selected rows' dropped vertices whose simplified segment intersects another edge.

    If a row has no such segment, return all of its dropped vertices.
    """
    points, row = outlines.points, outlines.point_row
    kept_idx = np.flatnonzero(keep_mask & row_mask[row])
    simplified = outlines.keep_points(kept_idx)
    has_length = simplified.points != simplified.points[simplified.successor]
    edges = Edges(
        simplified.point_row, simplified.points, simplified.points[simplified.successor]
    ).take(has_length)
    i, j, _ = edges.meetings()
    intersects = (
        np.bincount(kept_idx[has_length][np.concatenate([i, j])], minlength=len(points))
        > 2
    )
    dropped_idx = np.flatnonzero(~keep_mask & row_mask[row])
    should_restore = intersects[_shortcut_ends(keep_mask, dropped_idx)[0]]
    return dropped_idx[
        should_restore
        | ~group_any(row[dropped_idx], should_restore, outlines.n_rows)[
            row[dropped_idx]
        ]
    ]
