"""Intersection, noding and point-in-polygon operations on groups of line segments."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from plotworth.geometry.arrays import as_points, group_any, index_pairs, run_starts

# Relative error bound of a floating-point 2x2 determinant (Shewchuk 1997), rounded up.
DETERMINANT_ERROR = 4e-16
# From the 54th pass on, every intersection snaps to an endpoint regardless of distance, so no new points are created.
MAX_SPLITTING_PASSES = 200


def orientation_sign(a: np.ndarray, b: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Return the exact orientation of p relative to the line from a to b: 1 if left, -1 if right, 0 if collinear."""
    u, v = b - a, p - a
    left, right = u.real * v.imag, u.imag * v.real
    sign = np.sign(left - right)
    needs_exact = np.abs(left - right) < DETERMINANT_ERROR * (
        np.abs(left) + np.abs(right)
    )
    for i in np.flatnonzero(needs_exact & (p != b)):
        ax, bx, px = (Fraction(point[i].real) for point in (a, b, p))
        ay, by, py = (Fraction(point[i].imag) for point in (a, b, p))
        determinant = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
        sign[i] = (determinant > 0) - (determinant < 0)
    return sign


class Edges(NamedTuple):
    """Directed edges from `a` to `b`. Each group is processed independently."""

    group: np.ndarray
    a: np.ndarray
    b: np.ndarray

    def take(self, selection: np.ndarray) -> Edges:
        return Edges(self.group[selection], self.a[selection], self.b[selection])

    def bounds(self) -> tuple[np.ndarray, ...]:
        """Return the bounding box (xmin, ymin, xmax, ymax) of each edge."""
        xs = (self.a.real, self.b.real)
        ys = (self.a.imag, self.b.imag)
        return np.minimum(*xs), np.minimum(*ys), np.maximum(*xs), np.maximum(*ys)

    def meetings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return index pairs (i, j) of intersecting edges, and whether each pair crosses in both interiors."""
        xmin, ymin, xmax, ymax = self.bounds()
        sort_key = as_points(self.group, ymin)
        order = np.argsort(sort_key, kind="stable")
        stop = np.searchsorted(
            sort_key[order], as_points(self.group, ymax)[order], "right"
        )
        a = self.a[order]
        b = self.b[order]
        xmin = xmin[order]
        xmax = xmax[order]
        matches = []
        for i, j in index_pairs(np.arange(1, len(order) + 1), stop):
            overlaps_x = (xmin[i] <= xmax[j]) & (xmin[j] <= xmax[i])
            i, j = i[overlaps_x], j[overlaps_x]
            ai, bi, aj, bj = a[i], b[i], a[j], b[j]
            sign_product = np.maximum(
                orientation_sign(ai, bi, aj) * orientation_sign(ai, bi, bj),
                orientation_sign(aj, bj, ai) * orientation_sign(aj, bj, bi),
            )
            intersects = sign_product <= 0
            matches.append(
                (
                    order[i[intersects]],
                    order[j[intersects]],
                    sign_product[intersects] < 0,
                )
            )
        return tuple(np.concatenate(chunks) for chunks in zip(*matches))

    def east_of(
        self, group: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, edge) index pairs where a ray cast east from just above the point crosses the edge."""
        point_idx, edge_idx, on_edge = self._east_of_or_under(group, points)
        return point_idx[~on_edge], edge_idx[~on_edge]

    def encloses(self, group: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return whether each point lies on its group's edges or inside them under the even-odd rule."""
        point_idx, _, on_edge = self._east_of_or_under(group, points)
        return group_any(point_idx, on_edge, len(points)) | (
            np.bincount(point_idx, minlength=len(points)) % 2 == 1
        )

    def _east_of_or_under(
        self, group: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        xmin, ymin, xmax, ymax = self.bounds()
        sort_key = as_points(group, points.imag)
        order = np.argsort(sort_key, kind="stable")
        start = np.searchsorted(sort_key[order], as_points(self.group, ymin), "left")
        stop = np.searchsorted(sort_key[order], as_points(self.group, ymax), "right")
        matches = []
        for edge_idx, rank in index_pairs(start, stop):
            a = self.a[edge_idx]
            b = self.b[edge_idx]
            p = points[order[rank]]
            orientation = orientation_sign(a, b, p)
            on_edge = (
                (orientation == 0)
                & (xmin[edge_idx] <= p.real)
                & (p.real <= xmax[edge_idx])
            )
            is_hit = on_edge | (
                (orientation * (b.imag - a.imag) > 0) & (p.imag < ymax[edge_idx])
            )
            matches.append((order[rank[is_hit]], edge_idx[is_hit], on_edge[is_hit]))
        return tuple(np.concatenate(chunks) for chunks in zip(*matches))


def split_at_intersections(edges: Edges) -> tuple[Edges, np.ndarray]:
    """Split edges until they share only endpoints; return the segments and the source edge of each.

    Rounding error in a computed intersection can create new intersections, so splitting repeats,
    snapping intersections to endpoints with a larger tolerance on each pass.
    """
    source = np.arange(len(edges.group))
    for iteration in range(MAX_SPLITTING_PASSES):
        i, j, crosses = edges.meetings()
        edge_idx, points = _find_endpoints_on_edges(edges, i[~crosses], j[~crosses])
        if len(edge_idx):
            edges, source = _split_edges(edges, source, edge_idx, points)
            i, j, crosses = edges.meetings()
        if not crosses.any():
            return edges, source
        i, j = i[crosses], j[crosses]
        points = _intersection_points(
            edges.take(i), edges.take(j), snap_ulps=2.0 ** (iteration + 1)
        )
        edges, source = _split_edges(
            edges, source, np.concatenate([i, j]), np.concatenate([points, points])
        )
    raise ValueError(
        f"the edges of the outline at x={points[0].real}, y={points[0].imag} cannot be untangled"
    )


def _find_endpoints_on_edges(
    edges: Edges, i: np.ndarray, j: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    edge_idx = np.concatenate([i, i, j, j])
    endpoints = np.concatenate([edges.a[j], edges.b[j], edges.a[i], edges.b[i]])
    a, b = edges.a[edge_idx], edges.b[edge_idx]
    between = np.flatnonzero(
        ((a < endpoints) & (endpoints < b)) | ((b < endpoints) & (endpoints < a))
    )
    on_edge = between[orientation_sign(a[between], b[between], endpoints[between]) == 0]
    return edge_idx[on_edge], endpoints[on_edge]


def _intersection_points(first: Edges, second: Edges, snap_ulps: float) -> np.ndarray:
    # Put the four endpoints in canonical order so that duplicate edges yield identical intersections.
    endpoints = np.concatenate(
        [np.sort([first.a, first.b], axis=0), np.sort([second.a, second.b], axis=0)]
    )
    endpoints = np.where(
        endpoints[0] < endpoints[2], endpoints, np.roll(endpoints, 2, axis=0)
    )
    a, b, c, d = endpoints
    area_a, area_b = (
        np.abs((np.conj(d - c) * (endpoint - c)).imag) for endpoint in (a, b)
    )
    total = area_a + area_b
    points = a + (b - a) * np.divide(
        area_a, total, out=np.full(len(a), 0.5), where=total > 0
    )
    for xmin, ymin, xmax, ymax in first.bounds(), second.bounds():
        points = as_points(
            np.clip(points.real, xmin, xmax), np.clip(points.imag, ymin, ymax)
        )
    nearest = endpoints[
        np.abs(endpoints - points).argmin(axis=0), np.arange(len(points))
    ]
    should_snap = np.abs(nearest - points) <= snap_ulps * np.spacing(
        np.abs(endpoints).max(axis=0)
    )
    return np.where(should_snap, nearest, points)


def _split_edges(
    edges: Edges, source: np.ndarray, edge_idx: np.ndarray, points: np.ndarray
) -> tuple[Edges, np.ndarray]:
    parent = np.concatenate([np.arange(len(source)), edge_idx])
    start = np.concatenate([edges.a, points])
    direction = (edges.b - edges.a)[parent]
    x_key = start.real * np.sign(direction.real)
    y_key = start.imag * np.sign(direction.imag)
    is_steep = np.abs(direction.imag) > np.abs(direction.real)
    major = np.where(is_steep, y_key, x_key)
    minor = np.where(is_steep, x_key, y_key)
    order = np.lexsort((minor, major, start != edges.a[parent], parent))
    parent, start = parent[order], start[order]
    end = np.where(np.roll(run_starts(parent), -1), edges.b[parent], np.roll(start, -1))
    return (
        Edges(edges.group[parent], start, end).take(start != end),
        source[parent][start != end],
    )
