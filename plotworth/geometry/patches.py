"""Subdivide a geometry's envelope into patches: rectangles that each need only a few of its edges.

Within its rectangle, a patch gives the same point-in-polygon result as the full geometry, by
counting the edges crossed by an eastward ray. Edges are never clipped. Those east of the rectangle
are merged into a few proxy edges at x = FAR_EAST, which cross the same rays but touch no geometry.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from plotworth.geometry.arrays import as_points, group_any, run_starts
from plotworth.geometry.edges import Edges
from plotworth.geometry.faces import HalfEdges
from plotworth.geometry.outlines import Outlines

FAR_EAST = 1e100
EDGES_PER_PATCH = 32
# A split copies long edges into both halves; stop once a row's edge count has grown by this factor.
MAX_GROWTH = 4
MAX_SPLIT_DEPTH = 32


class Patches(NamedTuple):
    """Bounding boxes (xmin, ymin, xmax, ymax) with their source row, and edges grouped by box."""

    row: np.ndarray
    box: np.ndarray
    edges: Edges
    opens_ring: np.ndarray


def subdivide(outlines: Outlines, edges_per_patch: int = EDGES_PER_PATCH) -> Patches:
    """Return patches that tile the envelope of each non-empty row, in row order."""
    outlines = outlines.keep_points(np.isfinite(outlines.points))
    a = outlines.points
    b = outlines.points[outlines.successor]
    is_row_start = run_starts(outlines.point_row)
    is_ring_start = run_starts(outlines.point_ring)
    edge_mask = (a != b) | is_ring_start
    row = outlines.point_row[is_row_start]
    box = np.stack(list(outlines.envelopes().values()), axis=1)[row]
    edges = Edges(np.cumsum(is_row_start) - 1, a, b).take(edge_mask)
    patches = Patches(row, box, edges, is_ring_start[edge_mask])

    max_edges = MAX_GROWTH * np.bincount(outlines.point_row, minlength=outlines.n_rows)
    for _ in range(MAX_SPLIT_DEPTH):
        edge_counts = np.bincount(patches.edges.group, minlength=len(patches.row))
        under_limit = np.bincount(patches.row, edge_counts, outlines.n_rows) < max_edges
        should_split = (edge_counts > edges_per_patch) & under_limit[patches.row]
        if not should_split.any():
            break
        patches = _drop_distant_edges(_split_patches(patches, should_split))
    return patches


def _split_patches(patches: Patches, should_split: np.ndarray) -> Patches:
    """Bisect the longer side of each selected patch, copying all its edges to both halves."""
    parent = np.repeat(np.arange(len(should_split)), 1 + should_split)
    box = patches.box[parent]
    first_child = np.flatnonzero(run_starts(parent))
    low = first_child[should_split]
    axis = (box[low, 2:] - box[low, :2]).argmax(axis=1)
    box[low, axis + 2] = box[low + 1, axis] = (box[low, axis] + box[low, axis + 2]) / 2

    group, a, b = patches.edges
    edge_idx = np.concatenate(
        [np.arange(len(group)), np.flatnonzero(should_split[group])]
    )
    child = first_child[group[edge_idx]] + (np.arange(len(edge_idx)) >= len(group))
    edges = Edges(child, a[edge_idx], b[edge_idx])
    return Patches(patches.row[parent], box, edges, patches.opens_ring[edge_idx])


def _drop_distant_edges(patches: Patches) -> Patches:
    group = patches.edges.group
    xmin, ymin, xmax, ymax = patches.edges.bounds()
    west, south, east, north = patches.box[group].T
    overlaps_y = (ymax >= south) & (ymin <= north)
    overlaps_box = overlaps_y & (xmax >= west) & (xmin <= east)
    is_east = overlaps_y & (xmin > east)

    # An edge east of the box flips the crossing parity at each endpoint's y; flips at the same y cancel.
    endpoint_y = np.clip([ymin[is_east], ymax[is_east]], south[is_east], north[is_east])
    endpoint_y[1, ymax[is_east] > north[is_east]] += 1
    flips, count = np.unique(
        as_points(np.tile(group[is_east], 2), endpoint_y.ravel()), return_counts=True
    )
    flips = flips[count % 2 == 1]
    endpoints = FAR_EAST + 1j * flips.imag
    proxy_edges = Edges(
        flips.real[::2].astype(np.int64), endpoints[::2], endpoints[1::2]
    )

    edges = Edges(
        *map(np.concatenate, zip(patches.edges.take(overlaps_box), proxy_edges))
    )
    is_ring_start = np.concatenate(
        [patches.opens_ring[overlaps_box], np.zeros(len(endpoints) // 2, bool)]
    )
    order = np.argsort(edges.group, kind="stable")
    return Patches(patches.row, patches.box, edges.take(order), is_ring_start[order])


def extends_outside(outlines: Outlines, box: np.ndarray, boundary: Edges) -> np.ndarray:
    """Return whether each row's geometry extends outside a valid polygon, based on a single patch.

    `box` and `boundary` are the bounding box and edges of each row's patch of the polygon.
    Touching the boundary does not count as outside.
    """
    n = outlines.n_rows
    finite = outlines.keep_points(np.isfinite(outlines.points))
    point_outside = _in_box(finite.points, box[finite.point_row]) & ~boundary.encloses(
        finite.point_row, finite.points
    )
    row_outside = group_any(finite.point_row, point_outside, n)

    outline_edges = Edges(
        finite.point_row, finite.points, finite.points[finite.successor]
    )
    edges = Edges(*map(np.concatenate, zip(outline_edges, boundary)))
    candidates = np.flatnonzero(~row_outside[edges.group] & (edges.a != edges.b))
    i, j, is_crossing = edges.take(candidates).meetings()
    is_boundary = candidates >= len(outline_edges.a)
    row_outside |= group_any(
        edges.group[candidates[i]], is_crossing & (is_boundary[i] != is_boundary[j]), n
    )

    # The remaining rows can only touch the boundary or enclose a hole: compare the faces at each node.
    candidates = candidates[~row_outside[edges.group[candidates]]]
    half_edges = HalfEdges(edges.take(candidates))
    from_boundary = candidates[half_edges.source] >= len(outline_edges.a)
    off_boundary = half_edges.copies(from_boundary) == 0
    outside = ~half_edges.enclosed_on_left(from_boundary) & (
        half_edges.enclosed_on_left(~from_boundary) | off_boundary
    )
    return row_outside | group_any(
        half_edges.group, outside & _in_box(half_edges.origin, box[half_edges.group]), n
    )


def _in_box(points: np.ndarray, box: np.ndarray) -> np.ndarray:
    xy = np.stack([points.real, points.imag], axis=1)
    return ((box[:, :2] <= xy) & (xy <= box[:, 2:])).all(axis=1)
