"""H3 indexing of points and polygons using column expressions, so cell tables can be shared with other tools.

H3 applies the same aperture-7 grid as `functions.hexgrid` to each face of an icosahedron. An id is a
base cell followed by one digit per resolution, which encodes the direction from parent to child.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotworth.functions import hexgrid
from plotworth.functions.outlines import extract_face_edges, square_pieces
from plotworth.functions.world_cells import (
    BASE_SHIFT,
    CELL_MODE,
    DIGIT_BITS,
    DIGITS,
    RES_SHIFT,
    SPHERE_RADIUS,
    h3_cell_geometry,
    step,
)
from plotworth.geometry import icosahedron
from plotworth.geometry.icosahedron import CENTRE
from plotworth.operators import surface
from plotworth.operators.columns import with_computed_columns, with_struct_fields
from plotworth.operators.cover import MIN_OVERLAP, cover_edges
from plotworth.operators.layers import explode_parts
from plotworth.operators.quantiles import copies
from plotworth.staging import checkpointed, prepare_lookup, with_merge_hint, staged

# Polygons are split into square pieces of this size in degrees before covering. The gnomonic projection's
# scale varies across a face, but by at most 0.1% within one piece.
PIECE_DEGREES = 1 / 32


def _dot_product_sql(vector_name: str) -> str:
    """Return SQL for the dot product of (`unit0`, `unit1`, `unit2`) and the named vector of the row's `face`."""
    faces = icosahedron.faces()
    axis_literals = (
        ", ".join(f"{getattr(face, vector_name)[axis]:.17e}" for face in faces)
        for axis in range(3)
    )
    return " + ".join(
        f"unit{axis} * get(array({literals}), face)"
        for axis, literals in enumerate(axis_literals)
    )


def _with_unit_vector(points: DataFrame) -> DataFrame:
    components = (
        "cos(radians(lat)) * cos(radians(lon))",
        "cos(radians(lat)) * sin(radians(lon))",
        "sin(radians(lat))",
    )
    return points.selectExpr(
        "*", *(f"{expr} AS unit{axis}" for axis, expr in enumerate(components))
    )


def _project_to_faces(points: DataFrame) -> DataFrame:
    """Add the nearest `face` and the position (`face_x`, `face_y`) in its gnomonic plane."""
    faces = icosahedron.faces()
    dot_products = (
        " + ".join(f"unit{axis} * {face.centre[axis]:.17e}" for axis in range(3))
        for face in faces
    )
    return (
        _with_unit_vector(points)
        .selectExpr("*", f"array({', '.join(dot_products)}) AS nearness")
        .selectExpr(
            "*", "int(array_position(nearness, array_max(nearness))) - 1 AS face"
        )
        .select(
            *points.columns,
            "face",
            F.expr(
                f"({_dot_product_sql('axis')}) / ({_dot_product_sql('centre')}) AS face_x"
            ),
            F.expr(
                f"({_dot_product_sql('left')}) / ({_dot_product_sql('centre')}) AS face_y"
            ),
        )
    )


def _ascend_to_base_cell(cells: DataFrame, max_res: int) -> DataFrame:
    """Convert (`q`, `r`) to resolution 0, recording each child's direction from its parent's centre."""
    for level in range(max_res, 0, -1):
        (a, b), (c, d) = hexgrid.PARENT_TRANSFORM_NUMERATORS[level % 2]
        direction_by_remainder = {
            (a * q + b * r) % 7: i
            for i, (q, r) in enumerate((*hexgrid.NEIGHBOUR_OFFSETS, (0, 0)))
        }
        directions = ", ".join(
            str(direction_by_remainder[remainder]) for remainder in range(7)
        )
        has_level = f"res >= {level}"
        cells = cells.withColumns(
            {
                f"way{level}": F.expr(
                    f"if({has_level}, get(array({directions}), pmod({a} * q + {b} * r, 7)), {CENTRE})"
                ),
                "q": F.expr(f"if({has_level}, int(rint(({a} * q + {b} * r) / 7)), q)"),
                "r": F.expr(f"if({has_level}, int(rint(({c} * q + {d} * r) / 7)), r)"),
            }
        )
    return cells


def h3_ancestor(cell: Column, res: Column) -> Column:
    """Return the id of a cell's ancestor at `res`, with all finer digits set to 7 (unused)."""
    unused_mask = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), BASE_SHIFT - DIGIT_BITS * res
        )
        - 1
    )
    header = res.cast("long") * (1 << RES_SHIFT) + CELL_MODE
    return F.coalesce(
        header + cell.bitwiseAND((1 << RES_SHIFT) - 1).bitwiseOR(unused_mask), F.lit(0)
    )


def _with_h3_ids(cells: DataFrame, max_res: int) -> DataFrame:
    """Replace `face`, `q` and `r` with the H3 id column `cell`."""
    levels = range(1, max_res + 1)
    leading = F.coalesce(
        *(F.expr(f"nullif(way{level}, {CENTRE})") for level in levels), F.lit(CENTRE)
    )
    base_coords = _ascend_to_base_cell(cells, max_res).withColumn(
        "position", F.struct("face", "q", "r", leading.alias("leading"))
    )
    join_keys = ["face", "q", "r", "leading"]
    lookup = cells.sparkSession.createDataFrame(
        pa.Table.from_pylist(list(icosahedron.base_cell_table()))
    )
    joined = with_struct_fields(base_coords.drop(*join_keys), F.col("position")).join(
        F.broadcast(lookup), join_keys
    )

    terms = [f"shiftleft(base, {BASE_SHIFT})"]
    for level in levels:
        digit = f"if(way{level} = {CENTRE}, 0L, get(array{DIGITS}, int(way{level} + turn) % 6))"
        terms.append(f"shiftleft({digit}, {BASE_SHIFT - DIGIT_BITS * level})")
    cell = h3_ancestor(F.expr(" + ".join(terms)), F.col("res")).alias("cell")
    return joined.select(
        *(name for name in cells.columns if name not in join_keys), cell
    )


def index_points_h3(
    points: DataFrame, resolutions: Sequence[int] = hexgrid.RESOLUTIONS
) -> DataFrame:
    """Return one row per point (`lon`, `lat`) and `res`, with its bigint H3 id in `cell`. Null points are dropped."""
    projected = _project_to_faces(points).withColumn(
        "res", F.explode(F.lit(list(resolutions)))
    )
    q, r = hexgrid.nearest_cell(
        *hexgrid.plane_to_grid(F.col("face_x"), F.col("face_y"), F.col("res"), step)
    )
    return _with_h3_ids(
        projected.select(*points.columns, "res", "face", q.alias("q"), r.alias("r")),
        max(resolutions),
    )


def cover_polygons_h3(
    areas: DataFrame, keys: Sequence[str], with_coarser: bool = False
) -> DataFrame:
    """Cover polygons with H3 cells, like `cover_polygons`. `w_isect` is the fraction of cell surface area covered.

    Each piece is covered in the plane of every face it overlaps, then corrected for local projection distortion.
    """
    valid_res_areas = areas.filter(
        F.col("res").between(hexgrid.MIN_RES, hexgrid.MAX_RES)
    )
    polygons = explode_parts(valid_res_areas.select(*keys, "res", "geom")).filter(
        "usable"
    )
    pieces = polygons.select(
        *keys, "res", F.inline(square_pieces("geom", F.lit(PIECE_DEGREES)))
    )
    # Repartition to avoid skew: otherwise a single task processes every piece of a large polygon.
    pieces = pieces.repartition(
        int(areas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    edges = pieces.select(
        *keys, "res", "column", "line", F.inline(extract_face_edges("geom"))
    )
    if with_coarser:
        edges = edges.withColumn(
            "res", F.explode(F.sequence(F.lit(hexgrid.MIN_RES), "res"))
        )
    overlaps = cover_edges(
        edges, [*keys, "column", "line", "face"], step, min_overlap=MIN_OVERLAP / 1e4
    )

    piece_centre = {
        name: (F.col(index) + 0.5) * PIECE_DEGREES
        for name, index in (("lon", "column"), ("lat", "line"))
    }
    hex_area = hexgrid.lookup_by_resolution(
        F.col("res"), lambda res: abs(step(res) * SPHERE_RADIUS) ** 2 * 3**0.5 / 2
    )
    overlap_area = (
        F.col("w_isect") * hex_area * F.expr(_dot_product_sql("centre")) ** 3
    ).alias("ground")
    overlaps = _with_unit_vector(overlaps.withColumns(piece_centre)).select(
        *keys, "res", "face", "q", "r", overlap_area
    )
    cells = (
        _with_h3_ids(overlaps, hexgrid.MAX_RES)
        .groupBy(*keys, "res", "cell")
        .agg(F.sum("ground").alias("ground"))
    )
    cells = with_computed_columns(
        cells, w_isect=F.col("ground") / h3_cell_geometry("cell")["area_m2"]
    )
    return cells.filter(F.col("w_isect") > MIN_OVERLAP).drop("ground")


def apply_h3_ancestor_fallback(
    areas: DataFrame, cell_values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace unpriced H3 cells with their nearest priced ancestor, like `estimates.apply_ancestor_fallback`."""
    areas = areas.withColumn("own_res", F.col("res"))
    covers = checkpointed(
        cover_polygons_h3(areas, [*keys, "own_res"], with_coarser=True)
    )
    ancestor_levels = covers.filter("res = own_res").selectExpr(
        *keys, "cell AS own_cell", f"explode(sequence({hexgrid.MIN_RES}, res)) AS res"
    )
    candidates = ancestor_levels.withColumn(
        "cell", h3_ancestor(F.col("own_cell"), F.col("res"))
    )
    candidates = candidates.join(
        prepare_lookup(cell_values.drop("res")), "cell"
    ).groupBy(*keys, "own_cell", "property_type")
    finest_priced = candidates.agg(
        *(
            F.max_by(name, "res").alias(name)
            for name in ("cell", "price_m2", "tx_count")
        )
    )
    weighted = (
        finest_priced.drop("own_cell")
        .distinct()
        .join(with_merge_hint(covers), [*keys, "cell"])
    )
    return weighted.withColumn("is_ancestor", F.expr("res < own_res")).drop("own_res")


def h3_to_string(cell: Column | str) -> Column:
    """Format an H3 id as the standard 15-digit hexadecimal string."""
    return F.lower(F.hex(cell))


def compute_h3_price_surface(located_sales: DataFrame) -> DataFrame:
    """Compute the price surface on H3 cells, with columns res, cell, property_type, price_m2 and tx_count."""
    located_sales = staged(
        located_sales.withColumn("n", copies(located_sales)).select(
            "lon", "lat", *surface.SALE_FACT_COLUMNS
        )
    )
    bounds_res = F.greatest(
        F.col("res") - surface.BOUNDS_LEVELS_UP, F.lit(hexgrid.MIN_RES)
    )
    indexed = index_points_h3(surface.with_recency_weight(located_sales))
    indexed = indexed.withColumn("bounds_cell", h3_ancestor(F.col("cell"), bounds_res))
    return surface.compute_cell_geomean(
        surface.trim_outliers(indexed, surface.build_bounds_lookup(indexed)), ["res"]
    )
