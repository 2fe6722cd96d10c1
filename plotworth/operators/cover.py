"""Compute exact polygon-hexagon overlaps from a table of edges, without polygon clipping.

By Green's theorem, the intersection area of a polygon and a cell is a sum over the polygon's edges:
a northbound edge adds the part of the cell due west of it, and a southbound edge subtracts it. For
cells that the edge crosses, this contribution has a closed form. For all cells farther west in the
same row it is constant, so it is computed with a running sum.

Work is distributed by edge and then by grid row, so one large polygon spreads over many tasks.
Positions are (u, v) grid coordinates, in which a hexagon has width 1, height 4/3 and area 1.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotworth.functions import hexgrid
from plotworth.functions.outlines import parts_as_edges
from plotworth.operators.layers import explode_parts

# Smaller overlaps are rounding noise.
MIN_OVERLAP = 1e-9


def cover_polygons(
    areas: DataFrame, keys: Sequence[str], with_coarser: bool = False
) -> DataFrame:
    """Return one row per area and cell at its `res`, with the covered fraction of the cell as `w_isect`.

    Only usable polygons are included, and their overlaps are summed per cell. Areas with an unsupported
    `res` produce no rows. `with_coarser` also covers each area at all coarser resolutions.
    """
    edges = extract_usable_edges(areas, keys)
    if with_coarser:
        edges = edges.withColumn(
            "res", F.explode(F.sequence(F.lit(hexgrid.MIN_RES), "res"))
        )
    return cover_edges(edges, keys)


def extract_usable_edges(areas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per edge of each usable polygon, for areas with a supported `res`."""
    supported_areas = areas.filter(
        F.col("res").between(hexgrid.MIN_RES, hexgrid.MAX_RES)
    )
    polygons = explode_parts(
        supported_areas.select(*keys, "res", "geom"), parts_as_edges
    ).filter("usable")
    return polygons.select(*keys, "res", F.inline("edges"))


def cover_edges(
    edges: DataFrame,
    keys: Sequence[str],
    step: Callable[[int], complex] = hexgrid.step,
    min_overlap: float = MIN_OVERLAP,
) -> DataFrame:
    """Return the cells enclosed by each key's edges, with `w_isect`, on the grid with the given step vector."""
    endpoint_cols = {}
    for end in "01":
        grid_coords = hexgrid.plane_to_grid(
            F.col(f"x{end}"), F.col(f"y{end}"), F.col("res"), step
        )
        endpoint_cols |= zip((f"u{end}", f"v{end}"), grid_coords)
    row_keys = [*keys, "res", "r"]
    cells = _scanline_fill(
        _aggregate_crossed_cells(
            _split_edges_by_row(edges.withColumns(endpoint_cols)), row_keys
        ),
        row_keys,
    )
    return cells.select(*keys, "res", "q", "r", "w_isect").filter(
        F.col("w_isect") > min_overlap
    )


def _split_edges_by_row(edges: DataFrame) -> DataFrame:
    """Split edges into segments for the lower tip, middle band and upper tip of each grid row they cross.

    A segment runs from (s0, t0) to (s1, t1), relative to the centre of the row's cell 0. The
    hexagon half-width varies linearly from h0 to h1 along it.
    """
    rows_expr = "sequence(int(floor(least(v0, v1) + 1 / 3)), int(floor(greatest(v0, v1) + 2 / 3)))"
    bands_expr = "array((-2 / 3, -1 / 3), (-1 / 3, 1 / 3), (1 / 3, 2 / 3))"
    return (
        edges.selectExpr("*", f"explode({rows_expr}) AS r")
        .selectExpr(
            "*",
            "v0 - r AS rise0",
            "v1 - r AS rise1",
            f"inline({bands_expr}) AS (low, high)",
        )
        .selectExpr(
            "*", *(f"greatest(low, least(high, rise{end})) AS t{end}" for end in "01")
        )
        .filter("t0 != t1")
        .selectExpr(
            "*",
            *(
                f"u0 - r / 2 + (u1 - u0) * (t{end} - rise0) / (rise1 - rise0) AS s{end}"
                for end in "01"
            ),
            *(f"least(0.5D, 1 - 1.5D * abs(t{end})) AS h{end}" for end in "01"),
        )
    )


def _aggregate_crossed_cells(segments: DataFrame, row_keys: Sequence[str]) -> DataFrame:
    """Sum the signed area that edges contribute to each crossed cell (`own`) and to each cell west of it (`onward`)."""

    def mean_positive_part(a: str, b: str) -> str:
        return f"""CASE WHEN least({a}, {b}) >= 0 THEN ({a} + {b}) / 2
            WHEN greatest({a}, {b}) <= 0 THEN 0
            ELSE pow(greatest({a}, {b}), 2) / (2 * abs({a} - {b})) END"""

    q_range = "sequence(int(floor(least(s0, s1) + 0.5D)), int(floor(greatest(s0, s1) + 0.5D)))"
    past_west_side, past_east_side = (
        mean_positive_part(f"(s0 - q {sign} h0)", f"(s1 - q {sign} h1)")
        for sign in "+-"
    )
    return (
        segments.selectExpr("*", f"posexplode({q_range}) AS (step, q)")
        .groupBy(*row_keys, "q")
        .agg(
            F.expr(f"sum((t1 - t0) * ({past_west_side} - {past_east_side})) AS own"),
            F.expr("sum(if(step = 0, (t1 - t0) * (h0 + h1), 0)) AS onward"),
        )
    )


def _scanline_fill(crossed_cells: DataFrame, row_keys: Sequence[str]) -> DataFrame:
    """Scan each grid row from east to west and fill the interior spans between crossed cells."""
    scan_window = Window.partitionBy(*row_keys).orderBy(F.desc("q"))
    with_depth = crossed_cells.select(
        "*",
        F.sum("onward")
        .over(scan_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("depth"),
        F.lead("q").over(scan_window).alias("next_q"),
    )
    # Between crossed cells the depth is an integer, except along an edge parallel to the row.
    span_expr = f"sequence(q, if(depth > {MIN_OVERLAP}, coalesce(next_q + 1, q), q))"
    cells = with_depth.selectExpr(
        *row_keys,
        "own - onward + depth AS share",
        "depth",
        f"posexplode({span_expr}) AS (step, q)",
    )
    return cells.withColumn(
        "w_isect", F.expr("if(step = 0, share, rint(depth * 1e12) / 1e12)")
    )
