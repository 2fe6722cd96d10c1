"""Polygonize a set of edges using the even-odd rule."""

from __future__ import annotations

import numpy as np

from plotworth.geometry.arrays import sizes_to_offsets, run_starts
from plotworth.geometry.edges import Edges, orientation_sign, split_at_intersections


class HalfEdges:
    """Planar graph of edges split at their intersections, with two opposite half-edges per segment.

    A node's outgoing half-edges are stored contiguously, counter-clockwise from just above due east.
    """

    def __init__(self, edges: Edges):
        self.pieces, self.source = split_at_intersections(edges)
        group, a, b = self.pieces
        directed_edges = Edges(
            np.tile(group, 2), np.concatenate([a, b]) + 0j, np.concatenate([b, a]) + 0j
        )
        order = _sort_by_node_and_angle(directed_edges)
        distinct = run_starts(*directed_edges.take(order))
        self.group, self.origin, self.target = directed_edges.take(order[distinct])
        self.opens_node = run_starts(self.group, self.origin)
        self.node = np.cumsum(self.opens_node) - 1

        half_edge = np.empty(len(order), np.int64)
        half_edge[order] = np.cumsum(distinct) - 1
        self.of_piece = half_edge[: len(a)]
        self.twin = np.empty(len(self.node), np.int64)
        self.twin[half_edge] = np.roll(half_edge, len(a))

    def copies(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the selected segments that coincide with each half-edge, in either direction."""
        forward_counts = np.bincount(self.of_piece[selection], minlength=len(self.node))
        return forward_counts + forward_counts[self.twin]

    def enclosed_on_left(
        self, selection: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return whether the selected segments enclose the face to the left of each half-edge."""
        node_starts = np.flatnonzero(self.opens_node)
        node, _ = self.pieces.take(selection).east_of(
            self.group[node_starts], self.origin[node_starts]
        )
        cumulative_counts = sizes_to_offsets(self.copies(selection))
        ray_crossings = np.bincount(node, minlength=len(node_starts))
        return (
            (ray_crossings - cumulative_counts[node_starts])[self.node]
            + cumulative_counts[1:]
        ) % 2 == 1

    def rings(self) -> tuple[np.ndarray, np.ndarray]:
        """Trace the boundary of the enclosed area as simple rings with the interior on their left.

        Returns the ring index and half-edge index of each boundary edge, in traversal order.
        """
        boundary = np.flatnonzero(self.copies() % 2 == 1)
        is_node_start = run_starts(self.node[boundary])
        next_clockwise = np.zeros(len(self.node), np.int64)
        next_clockwise[boundary] = np.roll(boundary, 1)
        next_clockwise[boundary[is_node_start]] = boundary[np.roll(is_node_start, -1)]
        outgoing = boundary[self.enclosed_on_left()[boundary]]
        successors = dict(
            zip(outgoing.tolist(), next_clockwise[self.twin[outgoing]].tolist())
        )

        node = self.node.tolist()
        ring_edges = []
        ring_sizes = []
        for half_edge in outgoing.tolist():
            path, visited = [], {}
            while half_edge in successors:
                visited[node[half_edge]] = len(path)
                path.append(half_edge)
                half_edge = successors.pop(half_edge)
                if node[half_edge] in visited:
                    cycle = path[visited[node[half_edge]] :]
                    del path[-len(cycle) :]
                    for cycle_edge in cycle:
                        del visited[node[cycle_edge]]
                    ring_edges += cycle
                    ring_sizes.append(len(cycle))
        return np.repeat(np.arange(len(ring_sizes)), ring_sizes), np.array(
            ring_edges, np.int64
        )


def _sort_by_node_and_angle(half_edges: Edges) -> np.ndarray:
    """Return the sort order by node and angle, resolving near-equal angles with an exact orientation test."""
    group, a, b = half_edges
    angle = np.angle(a - b)
    order = np.lexsort((b, angle, a, group))
    same_node = ~run_starts(group[order], a[order])[1:]
    near_ties = np.flatnonzero(same_node & (np.diff(angle[order]) < 1e-12))
    while True:
        swaps = near_ties[
            orientation_sign(
                a[order[near_ties]], b[order[near_ties]], b[order[near_ties + 1]]
            )
            < 0
        ]
        if not len(swaps):
            return order
        swaps = swaps[np.diff(swaps, prepend=-2) > 1]
        order[swaps], order[swaps + 1] = order[swaps + 1], order[swaps]


def is_counter_clockwise(
    point_ring: np.ndarray, points: np.ndarray, n_rings: int
) -> np.ndarray:
    """Test each ring's winding order at its leftmost vertex. Rings must be simple, without closing vertices."""
    ring_starts = np.flatnonzero(run_starts(point_ring))
    ring_sizes = np.diff(ring_starts, append=len(point_ring))
    leftmost = np.lexsort((points, point_ring))[ring_starts] - ring_starts
    prev_vertex, vertex, next_vertex = (
        points[ring_starts + (leftmost + offset) % ring_sizes] for offset in (-1, 0, 1)
    )
    is_ccw = np.zeros(n_rings, bool)
    is_ccw[point_ring[ring_starts]] = (
        orientation_sign(prev_vertex, vertex, next_vertex) > 0
    )
    return is_ccw
