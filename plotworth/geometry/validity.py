"""Validate geometries against the Simple Features rules and repair invalid ones."""

from __future__ import annotations

import numpy as np

from plotworth.geometry.arrays import group_any, run_starts
from plotworth.geometry.edges import Edges, orientation_sign
from plotworth.geometry.faces import HalfEdges, is_counter_clockwise
from plotworth.geometry.outlines import MULTIPOLYGON, NULL, POLYGON, Outlines


def valid_polygons(outlines: Outlines) -> np.ndarray:
    """Check each polygon for simple rings, non-overlapping holes inside the shell and a connected interior."""
    n = outlines.n_polygons
    non_empty = outlines.ring_sizes > 0
    valid = ~group_any(outlines.ring_polygon, non_empty & ~_simple_rings(outlines), n)
    has_holes = valid & group_any(outlines.ring_polygon, outlines.is_hole, n)
    if has_holes.any():
        corners = outlines.keep_points(has_holes[outlines.point_polygon]).corners()
        half_edges = HalfEdges(_orient_edges(corners, corners.point_polygon))
        ring, edge_idx = half_edges.rings()
        is_shell = is_counter_clockwise(
            ring, half_edges.origin[edge_idx], ring.max(initial=-1) + 1
        )
        n_interiors = np.bincount(
            half_edges.group[edge_idx[run_starts(ring)]], is_shell, n
        )
        valid &= (n_interiors <= 1) & ~_find_overlapping_groups(half_edges, n)
    return valid


def valid_rows(
    outlines: Outlines, polygon_is_valid: np.ndarray | None = None
) -> np.ndarray:
    """Check that each row's polygons are valid and share only isolated points. Empty rows are valid."""
    if polygon_is_valid is None:
        polygon_is_valid = valid_polygons(outlines)
    n = outlines.n_rows
    valid = ~group_any(outlines.polygon_row, ~polygon_is_valid, n)
    is_multipart = valid & (
        np.bincount(outlines.polygon_row, outlines.is_filled, n) > 1
    )
    if is_multipart.any():
        corners = outlines.keep_points(is_multipart[outlines.point_row]).corners()
        valid &= ~_find_overlapping_groups(
            HalfEdges(_orient_edges(corners, corners.point_row)), n
        )
    return valid


def _simple_rings(outlines: Outlines) -> np.ndarray:
    n, points = outlines.n_rings, outlines.points
    unclosed = (outlines.successor == outlines.ring_origin) & (
        points != points[outlines.ring_origin]
    )
    malformed = group_any(outlines.point_ring, unclosed | ~np.isfinite(points), n)
    corners = outlines.corners()
    ring, a, b = edges = Edges(
        corners.point_ring, corners.points, corners.points[corners.successor]
    )

    # Fast path: most rings are star-shaped around their vertex centroid, which proves they are simple.
    size = np.maximum(corners.ring_sizes, 1)
    centroid = (
        (np.bincount(ring, a.real, n) + 1j * np.bincount(ring, a.imag, n)) / size
    )[ring]
    n_windings = np.bincount(
        ring, (a.imag <= centroid.imag) & (b.imag > centroid.imag), n
    )
    star_shaped = (
        np.abs(np.bincount(ring, orientation_sign(a, b, centroid), n)) == size
    ) & (n_windings == 1)

    # In any other simple ring, each edge intersects only its two neighbours.
    needs_check = ~star_shaped[ring]
    pending = edges.take(needs_check)
    edge_idx, _, _ = pending.meetings()
    has_turn = group_any(
        pending.group,
        orientation_sign(pending.a, pending.b, b[corners.successor[needs_check]]) != 0,
        n,
    )
    return ~malformed & (
        star_shaped
        | (has_turn & (np.bincount(pending.group[edge_idx], minlength=n) == size))
    )


def _orient_edges(corners: Outlines, group: np.ndarray) -> Edges:
    is_ccw = is_counter_clockwise(corners.point_ring, corners.points, corners.n_rings)
    forward = (is_ccw == corners.is_shell)[corners.point_ring]
    a = corners.points
    b = corners.points[corners.successor]
    return Edges(group, np.where(forward, a, b), np.where(forward, b, a))


def _find_overlapping_groups(half_edges: HalfEdges, n_groups: int) -> np.ndarray:
    """Flag groups whose rings share a segment or have interiors that contradict the even-odd rule."""
    valid = (half_edges.copies() == 1) & half_edges.enclosed_on_left()
    return group_any(half_edges.pieces.group, ~valid[half_edges.of_piece], n_groups)


def make_valid(outlines: Outlines) -> Outlines:
    """Return valid geometries covering the area each row's rings enclose under the even-odd rule."""
    corners = outlines.corners()
    half_edges = HalfEdges(
        Edges(corners.point_row, corners.points, corners.points[corners.successor])
    )
    ring, edge_idx = half_edges.rings()
    ring_row = half_edges.group[edge_idx[run_starts(ring)]]
    traced_rings = Outlines(
        outlines.kinds,
        ring_row,
        np.arange(len(ring_row)),
        ring,
        half_edges.origin[edge_idx],
    )
    is_shell = is_counter_clockwise(ring, traced_rings.points, traced_rings.n_rings)

    shell = _find_enclosing_shell(traced_rings, is_shell, half_edges.node[edge_idx])
    ring_order = np.lexsort((~is_shell, shell))
    point_ring = np.argsort(ring_order)[ring]
    point_order = np.argsort(point_ring, kind="stable")
    has_single_shell = np.bincount(ring_row, is_shell, outlines.n_rows) == 1
    return Outlines(
        kinds=np.select(
            [outlines.kinds == NULL, has_single_shell], [NULL, POLYGON], MULTIPOLYGON
        ),
        polygon_row=ring_row[is_shell],
        ring_polygon=np.cumsum(is_shell[ring_order]) - 1,
        point_ring=point_ring[point_order],
        points=traced_rings.points[point_order],
    ).closed()


def _find_enclosing_shell(
    traced_rings: Outlines, is_shell: np.ndarray, node: np.ndarray
) -> np.ndarray:
    """Map each shell to itself and each hole to the smallest shell strictly containing one of its vertices."""
    ring = traced_rings.point_ring
    row = traced_rings.point_row
    points = traced_rings.points
    n = traced_rings.n_rings
    shell_vertices = np.flatnonzero(is_shell[ring])
    hole_vertices = np.flatnonzero(~is_shell[ring])
    shell_edges = Edges(row, points, points[traced_rings.successor]).take(
        shell_vertices
    )
    vertex_idx, edge_idx = shell_edges.east_of(
        row[hole_vertices], points[hole_vertices]
    )
    pair_keys, crossings = np.unique(
        hole_vertices[vertex_idx] * n + ring[shell_vertices[edge_idx]],
        return_counts=True,
    )
    vertex_idx, enclosing_shell = np.divmod(pair_keys[crossings % 2 == 1], max(n, 1))
    strictly_inside = ~np.isin(node[vertex_idx] * n + enclosing_shell, node * n + ring)
    hole = ring[vertex_idx[strictly_inside]]
    enclosing_shell = enclosing_shell[strictly_inside]
    order = np.lexsort((traced_rings.ring_areas()[enclosing_shell], hole))
    smallest = order[run_starts(hole[order])]
    shell = np.arange(n)
    shell[hole[smallest]] = enclosing_shell[smallest]
    return shell
