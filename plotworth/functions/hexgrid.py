"""An aperture-7 hexagonal grid (Sahr, White and Kimerling 2003) implemented as column expressions.

The grid lies in an equal-area plane, so all cells of one resolution have the same ground area.
Cells use axial coordinates: the centre of (q, r) is q steps along the first axis and r steps along the
second, which is 60 degrees counter-clockwise from it. Odd resolutions are rotated so that every coarse
centre is also a fine centre and every cell has seven children.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RES, MAX_RES = 2, 8
RESOLUTIONS = range(MIN_RES, MAX_RES + 1)
FINEST_CELL_AREA_M2 = 737_300.0
ODD_RES_ROTATION = math.asin(math.sqrt(3 / 28))
# Offsets in (q, r) to the six neighbours, counter-clockwise from the first axis.
NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (-1, 1), (-1, 0), (0, -1), (1, -1))
# Matrices that map (q, r) to parent coordinates, for even and odd resolutions. Results must be divided by 7.
PARENT_TRANSFORM_NUMERATORS = ((3, 1), (-1, 2)), ((2, -1), (1, 3))

_ROW_HEIGHT = math.sqrt(3) / 2
_FINEST_POSSIBLE_RES = 15
_AXIS_BITS = 28
_AXIS_OFFSET = 1 << (_AXIS_BITS - 1)


def _cell_area_m2(res: int) -> float:
    return FINEST_CELL_AREA_M2 * 7 ** (MAX_RES - res)


def step(res: int) -> complex:
    """Return the vector between adjacent cell centres along the first axis, in metres."""
    rotation = ODD_RES_ROTATION * (res % 2)
    return math.sqrt(_cell_area_m2(res) / _ROW_HEIGHT) * complex(
        math.cos(rotation), math.sin(rotation)
    )


def lookup_by_resolution(res: Column, value_fn: Callable[[int], float]) -> Column:
    """Look up a constant that depends only on the resolution."""
    literals = ", ".join(
        f"{float(value_fn(level))!r}D" for level in range(_FINEST_POSSIBLE_RES + 1)
    )
    return F.get(F.expr(f"array({literals})"), res)


def cell_area(res: Column) -> Column:
    """Return the ground area of a cell in square metres."""
    return lookup_by_resolution(res, _cell_area_m2)


def plane_to_grid(
    x: Column, y: Column, res: Column, step_fn: Callable[[int], complex] = step
) -> tuple[Column, Column]:
    """Convert plane coordinates to grid coordinates (u, v), where cell (q, r) is centred at (q + r / 2, r)."""
    cos = lookup_by_resolution(res, lambda level: (1 / step_fn(level)).real)
    sin = lookup_by_resolution(res, lambda level: (1 / step_fn(level)).imag)
    return x * cos - y * sin, (x * sin + y * cos) * (1 / _ROW_HEIGHT)


def grid_to_plane(u: Column, v: Column, res: Column) -> tuple[Column, Column]:
    """Convert grid coordinates to plane coordinates; the inverse of `plane_to_grid`."""
    cos = lookup_by_resolution(res, lambda level: step(level).real)
    sin = lookup_by_resolution(res, lambda level: step(level).imag)
    height = v * _ROW_HEIGHT
    return u * cos - height * sin, u * sin + height * cos


def nearest_cell(u: Column, v: Column) -> tuple[Column, Column]:
    """Return the (q, r) of the cell centre nearest to a grid position, breaking ties by smaller q, then r.

    Three families of parallel lines divide the plane into triangles, six per hexagon.
    """
    vertical = F.ceil(u * 2)
    falling = F.ceil(u + v * 1.5)
    rising = F.ceil(u - v * 1.5)
    q = F.floor((vertical + rising) / 3)
    r = F.floor((falling - rising + 1) / 3)
    return q.cast("int"), r.cast("int")


def parent(res: Column, q: Column, r: Column) -> tuple[Column, Column]:
    """Return the (q, r) of the cell one resolution coarser that contains this cell's centre."""
    is_odd = res % 2 == 1
    even, odd = (
        [q * a + r * b for a, b in matrix] for matrix in PARENT_TRANSFORM_NUMERATORS
    )
    return tuple(
        F.rint(F.when(is_odd, o).otherwise(e) / 7).cast("int")
        for e, o in zip(even, odd)
    )


def cell_id(res: Column, q: Column, r: Column) -> Column:
    """Pack a cell into a positive bigint that sorts by resolution, q and r; 0 means no cell.

    The id is non-nullable, so using it as a join key adds no null filter that would evaluate it twice.
    """
    packed = (res.cast("long") * (1 << _AXIS_BITS) + q + _AXIS_OFFSET) * (
        1 << _AXIS_BITS
    )
    return F.coalesce(packed + r + _AXIS_OFFSET, F.lit(0))


def unpack_cell_id(cell: Column | str) -> list[Column]:
    """Unpack a cell id into the columns res, q and r."""
    res, q, r = (
        F.shiftright(cell, _AXIS_BITS * index) % (1 << _AXIS_BITS)
        for index in (2, 1, 0)
    )
    fields = {"res": res, "q": q - _AXIS_OFFSET, "r": r - _AXIS_OFFSET}
    return [field.cast("int").alias(name) for name, field in fields.items()]


def cell_boundary(res: Column, q: Column, r: Column) -> Column:
    """Return a cell's boundary as a closed ring of [x, y] plane coordinates."""
    # Vertex offsets from the centre, in units of 1/2 along u and 1/3 along v.
    ring = (1, 1), (0, 2), (-1, 1), (-1, -1), (0, -2), (1, -1), (1, 1)
    offsets = F.expr(f"array({', '.join(f'array{vertex}' for vertex in ring)})")
    return F.transform(
        offsets,
        lambda offset: F.array(
            *grid_to_plane((q * 2 + r + offset[0]) / 2, (r * 3 + offset[1]) / 3, res)
        ),
    )
