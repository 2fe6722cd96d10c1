"""Exact spatial predicates on points, bounding boxes and geometry patches, as native Spark expressions.

Arguments are column names. A box is a struct (xmin, ymin, xmax, ymax). A patch is a box with an
array of edges (x0, y0, x1, y1, opens_ring) where y0 <= y1, as produced by `functions.outlines.build_patches`.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F


def _orientation_sql(edge: str, x: str, y: str) -> str:
    """Build an orientation test: positive if the point is west of the edge, zero if it is collinear."""
    return f"(({edge}.x1 - {edge}.x0) * ({y} - {edge}.y0) - ({edge}.y1 - {edge}.y0) * ({x} - {edge}.x0))"


def _in_box_sql(box: str, x: str, y: str) -> str:
    return f"({x} >= {box}.xmin AND {x} <= {box}.xmax AND {y} >= {box}.ymin AND {y} <= {box}.ymax)"


def _point_in_polygon_sql(edges: str, x: str, y: str) -> str:
    """Build a ray-casting test: true if an eastward ray crosses an odd number of edges; null on the boundary."""
    orientation = _orientation_sql("e", x, y)
    return f"""aggregate({edges}, false, (odd, e) -> CASE
        WHEN {y} < e.y0 OR {y} > e.y1 THEN odd
        WHEN {orientation} > 0 THEN odd != ({y} < e.y1)
        WHEN {x} >= least(e.x0, e.x1) AND {x} <= greatest(e.x0, e.x1) AND {orientation} = 0 THEN NULL
        ELSE odd END)"""


def _in_or_east_of_box_sql(edge: str, box: str) -> str:
    return f"{edge}.y0 <= {box}.ymax AND {edge}.y1 >= {box}.ymin AND greatest({edge}.x0, {edge}.x1) >= {box}.xmin"


def _near_box_sql(edge: str, box: str) -> str:
    return f"{_in_or_east_of_box_sql(edge, box)} AND least({edge}.x0, {edge}.x1) <= {box}.xmax"


def _edges_intersect_sql(edge: str, other_edge: str) -> str:
    pairs = (edge, other_edge), (other_edge, edge)
    overlap_conditions = [
        f"{a}.y0 <= {b}.y1 AND least({a}.x0, {a}.x1) <= greatest({b}.x0, {b}.x1)"
        for a, b in pairs
    ]
    straddle_conditions = [
        f"sign({_orientation_sql(a, f'{b}.x0', f'{b}.y0')}) * sign({_orientation_sql(a, f'{b}.x1', f'{b}.y1')}) <= 0"
        for a, b in pairs
    ]
    return " AND ".join(overlap_conditions + straddle_conditions)


def boxes_intersect(box: str, other_box: str) -> Column:
    """Check whether two boxes overlap or touch."""
    pairs = (box, other_box), (other_box, box)
    return F.expr(
        " AND ".join(
            f"{a}.{axis}min <= {b}.{axis}max" for axis in "xy" for a, b in pairs
        )
    )


def box_within(inner: str, outer: str, strictly: bool = False) -> Column:
    """Check whether `inner` is within `outer`. With `strictly`, their boundaries must not touch."""
    op = "<" if strictly else "<="
    conditions = (
        f"{outer}.{axis}min {op} {inner}.{axis}min AND {inner}.{axis}max {op} {outer}.{axis}max"
        for axis in "xy"
    )
    return F.expr(" AND ".join(conditions))


def patch_contains(box: str, edges: str, x: str, y: str) -> Column:
    """Check whether a point is in the patch and strictly inside its geometry, using the even-odd rule."""
    return F.expr(
        f"{_in_box_sql(box, x, y)} AND coalesce({_point_in_polygon_sql(edges, x, y)}, false)"
    )


def patches_intersect(box: str, edges: str, other_box: str, other_edges: str) -> Column:
    """Check whether two patches show an intersection between their geometries.

    Geometries intersect if a ring of one starts inside the other, or if any of their edges intersect.
    """

    def ring_starts_inside_sql(
        ring_edges: str, patch_box: str, patch_edges: str
    ) -> str:
        is_inside = (
            f"coalesce({_point_in_polygon_sql(patch_edges, 's.x0', 's.y0')}, true)"
        )
        return f"exists({ring_edges}, s -> s.opens_ring AND {_in_box_sql(patch_box, 's.x0', 's.y0')} AND {is_inside})"

    edges_intersect = f"""exists({other_edges}, a -> {_near_box_sql("a", box)}
        AND exists({edges}, b -> {_edges_intersect_sql("a", "b")}))"""
    starts_inside_other = ring_starts_inside_sql(edges, other_box, other_edges)
    return F.expr(
        f"{starts_inside_other} OR {ring_starts_inside_sql(other_edges, box, edges)} OR {edges_intersect}"
    )


def filter_edges_for_box(edges: str, box: str) -> Column:
    """Filter a patch's edges to those needed to evaluate predicates within a smaller box."""
    return F.expr(f"filter({edges}, e -> {_in_or_east_of_box_sql('e', box)})")


def patch_covers_box(patch_box: str, edges: str, box: str) -> Column:
    """Check whether the geometry covers the part of a box within a patch; null if its boundary intersects the box."""
    orientations = ", ".join(
        _orientation_sql("e", f"{box}.x{x}", f"{box}.y{y}")
        for x, y in product(("min", "max"), repeat=2)
    )
    boundary_intersects = f"exists({edges}, e -> {_near_box_sql('e', box)} AND least({orientations}) <= 0 AND greatest({orientations}) >= 0)"
    corner = (f"greatest({box}.{axis}min, {patch_box}.{axis}min)" for axis in "xy")
    return F.expr(
        f"CASE WHEN NOT {boundary_intersects} THEN {_point_in_polygon_sql(edges, *corner)} END"
    )
