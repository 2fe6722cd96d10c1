"""Columnar representation of a batch of polygons and multipolygons."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from plotworth.geometry.arrays import (
    as_points,
    group_max,
    group_min,
    sizes_to_offsets,
    run_starts,
)

# WKB geometry type codes; 0 marks a null row.
NULL, POINT, POLYGON, MULTIPOLYGON = 0, 1, 3, 6


@dataclass(frozen=True)
class Outlines:
    """A batch of geometries nested as rows, polygons, rings (shell first) and points.

    Each level is stored in order as a flat array of parent indices.
    """

    kinds: np.ndarray
    polygon_row: np.ndarray
    ring_polygon: np.ndarray
    point_ring: np.ndarray
    points: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.kinds)

    @property
    def n_polygons(self) -> int:
        return len(self.polygon_row)

    @property
    def n_rings(self) -> int:
        return len(self.ring_polygon)

    @cached_property
    def ring_row(self) -> np.ndarray:
        return self.polygon_row[self.ring_polygon]

    @cached_property
    def point_polygon(self) -> np.ndarray:
        return self.ring_polygon[self.point_ring]

    @cached_property
    def point_row(self) -> np.ndarray:
        return self.ring_row[self.point_ring]

    @cached_property
    def ring_sizes(self) -> np.ndarray:
        return np.bincount(self.point_ring, minlength=self.n_rings)

    @cached_property
    def is_shell(self) -> np.ndarray:
        return run_starts(self.ring_polygon)

    @cached_property
    def is_hole(self) -> np.ndarray:
        return ~self.is_shell & (self.ring_sizes > 0)

    @cached_property
    def is_filled(self) -> np.ndarray:
        """Whether each polygon has at least one vertex."""
        return np.bincount(self.ring_polygon, self.ring_sizes, self.n_polygons) > 0

    @cached_property
    def ring_origin(self) -> np.ndarray:
        """Index of the first point in each point's ring."""
        return sizes_to_offsets(self.ring_sizes)[self.point_ring]

    @cached_property
    def successor(self) -> np.ndarray:
        """Index of the next point in each point's ring, wrapping from the last to the first."""
        is_last = np.roll(run_starts(self.point_ring), -1)
        return np.where(is_last, self.ring_origin, np.arange(1, len(self.points) + 1))

    def project(self, projection: Callable) -> Outlines:
        """Return a copy with `projection(x, y)` applied to every vertex."""
        x, y = projection(self.points.real, self.points.imag)
        return replace(self, points=as_points(x, y))

    def keep_points(self, selection: np.ndarray) -> Outlines:
        """Select points by mask or index array. All rings are retained, even if they become empty."""
        return replace(
            self, point_ring=self.point_ring[selection], points=self.points[selection]
        )

    def corners(self) -> Outlines:
        """Drop non-finite vertices, consecutive duplicates and closing vertices."""
        finite = self.keep_points(np.isfinite(self.points))
        return finite.keep_points(finite.points != finite.points[finite.successor])

    def closed(self) -> Outlines:
        """Append each ring's first point, restoring the closing vertex dropped by `corners`."""
        starts = np.flatnonzero(run_starts(self.point_ring))
        ends = starts + self.ring_sizes[self.point_ring[starts]]
        return self.keep_points(np.insert(np.arange(len(self.points)), ends, starts))

    def polygons(self) -> Outlines:
        """Explode the batch into one row per polygon."""
        rows = np.arange(self.n_polygons)
        return replace(self, kinds=np.full(self.n_polygons, POLYGON), polygon_row=rows)

    def envelopes(self) -> dict[str, np.ndarray]:
        """Return each row's bounding box, or NaN for rows without vertices."""
        x = self.points.real
        y = self.points.imag
        row = self.point_row
        n = self.n_rows
        return {
            "xmin": group_min(row, x, n),
            "ymin": group_min(row, y, n),
            "xmax": group_max(row, x, n),
            "ymax": group_max(row, y, n),
        }

    def ring_areas(self) -> np.ndarray:
        """Return the signed area of each ring, positive for counter-clockwise winding."""
        start = self.points - self.points[self.ring_origin]
        end = start[self.successor]
        cross_products = start.real * end.imag - start.imag * end.real
        return np.bincount(self.point_ring, cross_products, self.n_rings) / 2

    def polygon_areas(self) -> np.ndarray:
        """Return the area of each polygon, excluding holes."""
        signed_areas = np.abs(self.ring_areas()) * np.where(self.is_shell, 1, -1)
        return np.bincount(self.ring_polygon, signed_areas, self.n_polygons).astype(
            float
        )

    def row_areas(self) -> np.ndarray:
        return np.bincount(self.polygon_row, self.polygon_areas(), self.n_rows).astype(
            float
        )

    def interior_points(self) -> np.ndarray:
        """Return the midpoint of each row's widest interior scan-line interval, or NaN if there is none.

        Each polygon's scan line is near mid-height, halfway between two vertices so that it intersects no vertex.
        """
        y = self.points.imag
        polygon = self.point_polygon
        n = self.n_polygons
        is_below = (
            y <= ((group_min(polygon, y, n) + group_max(polygon, y, n)) / 2)[polygon]
        )
        scan_y = (
            group_max(polygon[is_below], y[is_below], n)
            + group_min(polygon[~is_below], y[~is_below], n)
        ) / 2

        crossing_edges = np.flatnonzero(is_below != is_below[self.successor])
        # Sort the endpoints so that an edge traversed in both directions yields a width of exactly zero.
        a, b = np.sort(
            [self.points[crossing_edges], self.points[self.successor[crossing_edges]]],
            axis=0,
        )
        polygon = polygon[crossing_edges]
        x = a.real + (scan_y[polygon] - a.imag) * (b.real - a.real) / (b.imag - a.imag)
        x = x[np.lexsort((x, polygon))]
        west = x[::2]
        east = x[1::2]
        polygon = polygon[::2]

        row = self.polygon_row[polygon]
        widest = np.lexsort((west - east, row))[run_starts(row)]
        widest = widest[east[widest] > west[widest]]
        midpoints = np.full(self.n_rows, complex(np.nan, np.nan))
        midpoints[row[widest]] = as_points(
            (west + east)[widest] / 2, scan_y[polygon[widest]]
        )
        return midpoints
