"""Points and cells on the hexagonal grid. A cell is identified by the columns `res`, `q` and `r`."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotworth.functions import hexgrid, outlines
from plotworth.geometry.projections import DEGREES, GRID_PLANE, degrees_to_plane
from plotworth.operators.columns import with_struct_fields

CELL_KEY = ["res", "q", "r"]
ANCESTOR_KEY = ["ancestor_res", "ancestor_q", "ancestor_r"]


# Building a large expression takes hundreds of JVM calls, so cache the ones that every job uses.
@cache
def _project_lon_lat(projection: Callable) -> Column:
    return F.struct(*projection(F.col("lon"), F.col("lat"), F))


@cache
def _point_to_cell_columns() -> dict[str, Column]:
    return dict(
        zip(
            "qr",
            hexgrid.nearest_cell(
                *hexgrid.plane_to_grid(F.col("x"), F.col("y"), F.col("res"))
            ),
        )
    )


def project_points(
    points: DataFrame, projection: Callable = degrees_to_plane
) -> DataFrame:
    """Add `x` and `y` by projecting `lon` and `lat`, by default onto the grid plane."""
    return with_struct_fields(
        points.withColumn("xy", _project_lon_lat(projection)), F.col("xy"), "x", "y"
    ).drop("xy")


def index_points(
    points: DataFrame, resolutions: Iterable[int] = hexgrid.RESOLUTIONS
) -> DataFrame:
    """Return one row per point (`x`, `y` in the grid plane) and resolution, with the containing cell."""
    return points.withColumn("res", F.explode(F.lit(list(resolutions)))).withColumns(
        _point_to_cell_columns()
    )


def explode_cell_ancestors(cells: DataFrame) -> DataFrame:
    """Return one row per cell and ancestor (`ANCESTOR_KEY`), from the cell itself up to the coarsest resolution.

    Hexagons do not nest exactly, so ancestors are computed one parent at a time.
    """
    level_keys, with_parents = [CELL_KEY], cells
    for step in range(1, len(hexgrid.RESOLUTIONS)):
        res, q, r = map(F.col, level_keys[-1])
        level_keys.append([f"{name}_{step}" for name in CELL_KEY])
        with_parents = with_parents.withColumns(
            dict(zip(level_keys[-1], (res - 1, *hexgrid.parent(res, q, r))))
        )
    stacked = F.stack(
        F.lit(len(level_keys)), *(name for key in level_keys for name in key)
    )
    ancestors = with_parents.select(*cells.columns, stacked.alias(*ANCESTOR_KEY))
    return ancestors.filter(F.col("ancestor_res") >= hexgrid.MIN_RES)


def with_cell_polygons(cells: DataFrame) -> DataFrame:
    """Add each cell's centre (`lon`, `lat`), `area_m2` and polygon `geom`, with coordinates in degrees."""
    res, q, r = map(F.col, CELL_KEY)
    centre = outlines.reproject_point(
        *hexgrid.grid_to_plane(q + r / 2, r, res), GRID_PLANE, DEGREES
    )
    hexagon = outlines.from_ring(hexgrid.cell_boundary(res, q, r))
    return with_struct_fields(cells, centre, "lon", "lat").withColumns(
        {
            "area_m2": hexgrid.cell_area(res),
            "geom": outlines.reproject(hexagon, GRID_PLANE, DEGREES),
        }
    )
