"""Clip polygons to the cells of a square grid or to a triangle."""

from __future__ import annotations

from dataclasses import replace

import numpy as np

from plotworth.geometry.arrays import as_points, run_starts
from plotworth.geometry.outlines import MULTIPOLYGON, POLYGON, Outlines


def clip_to_grid(
    outlines: Outlines, cell_size: np.ndarray
) -> tuple[Outlines, np.ndarray, np.ndarray, np.ndarray]:
    """Split each row's geometry at multiples of its `cell_size` along x and y.

    Returns the parts in row order, with the source row, grid column and grid row of each. A part
    covers the correct area under the even-odd rule, but its boundary may overlap itself along a clip line.
    """
    parts, row = outlines.corners(), np.arange(outlines.n_rows)
    parts, row = _assemble_outlines(
        parts, row, parts.point_row, parts.point_ring, parts.points
    )
    for _ in "xy":
        while True:
            first, last = _grid_index_range(parts, cell_size[row], "x")
            if (first == last).all():
                break
            grid_line = np.where(
                first < last, (first + last + 1) // 2 * cell_size[row], np.inf
            )
            parts, row = _split_at_line(parts, row, grid_line)
        parts = parts.project(lambda x, y: (y, x))
    grid_column, grid_line = (
        _grid_index_range(parts, cell_size[row], axis)[0] for axis in "xy"
    )
    return parts.closed(), row, grid_column, grid_line


def clip_to_triangle(
    outlines: Outlines, inradius: float
) -> tuple[Outlines, np.ndarray]:
    """Clip to an east-pointing equilateral triangle centred on the origin; return the parts and their source rows."""
    parts = outlines.corners()
    row = np.arange(outlines.n_rows)
    for _ in range(3):
        halves, row = _split_at_line(parts, row, np.full(len(row), -inradius))
        parts = halves.keep_points(
            (halves.envelopes()["xmax"] > -inradius)[halves.point_row]
        )
        parts = replace(parts, points=parts.points * np.exp(2j * np.pi / 3))
    return parts, row


def _grid_index_range(
    parts: Outlines, cell_size: np.ndarray, axis: str
) -> tuple[np.ndarray, ...]:
    """Return the first and last cell index along an axis, comparing against the exact values used for clipping."""
    envelopes = parts.envelopes()
    low = envelopes[f"{axis}min"]
    high = envelopes[f"{axis}max"]
    first = np.rint(low / cell_size)
    last = np.rint(high / cell_size)
    first = first - (low < first * cell_size)
    last = last - (high <= last * cell_size)
    return first.astype(np.int64), np.maximum(first, last).astype(np.int64)


def _split_at_line(
    parts: Outlines, row: np.ndarray, split_x: np.ndarray
) -> tuple[Outlines, np.ndarray]:
    """Clip each part to both sides of its vertical split line (Sutherland and Hodgman 1974)."""
    a = parts.points
    b = parts.points[parts.successor]
    x = split_x[parts.point_row]
    crosses = (np.minimum(a.real, b.real) < x) & (x < np.maximum(a.real, b.real))
    west, east = np.sort([a[crosses], b[crosses]], axis=0)
    y = west.imag + (x[crosses] - west.real) / (east - west).real * (east - west).imag
    intersections = a.copy()
    intersections[crosses] = as_points(
        x[crosses], np.clip(y, *np.sort([west.imag, east.imag], axis=0))
    )

    # Each edge yields two candidate vertices for the west and east halves: its start, then its intersection.
    candidates = np.stack([a, intersections], axis=1).ravel()
    masks = [
        np.stack([inside, crosses], axis=1).ravel()
        for inside in (a.real <= x, a.real >= x)
    ]
    half, selected = np.nonzero(masks)
    part_idx = 2 * parts.point_row[selected // 2] + half
    order = np.argsort(part_idx, kind="stable")
    part_idx = part_idx[order]
    selected = selected[order]
    return _assemble_outlines(
        parts,
        np.repeat(row, 2),
        part_idx,
        parts.point_ring[selected // 2],
        candidates[selected],
    )


def _assemble_outlines(
    source: Outlines,
    row: np.ndarray,
    part_idx: np.ndarray,
    ring_idx: np.ndarray,
    points: np.ndarray,
) -> tuple[Outlines, np.ndarray]:
    """Build the non-empty parts from points labelled with a part index and a ring index into `source`."""
    is_part_start = run_starts(part_idx)
    is_polygon_start = run_starts(part_idx, source.ring_polygon[ring_idx])
    is_ring_start = run_starts(part_idx, ring_idx)
    polygon_row = (np.cumsum(is_part_start) - 1)[is_polygon_start]
    ring_polygon = (np.cumsum(is_polygon_start) - 1)[is_ring_start]
    geometry_types = np.where(np.bincount(polygon_row) == 1, POLYGON, MULTIPOLYGON)
    parts = Outlines(
        geometry_types, polygon_row, ring_polygon, np.cumsum(is_ring_start) - 1, points
    )
    return parts, row[part_idx[is_part_start]]
