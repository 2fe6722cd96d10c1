"""H3 index bit layout and conversion from an index to its cell geometry.

A cell is constructed in the plane of one icosahedron face. Any part that extends beyond that face is folded
onto the adjacent face, and the result is mapped to the sphere by inverse gnomonic projection.
"""

from __future__ import annotations

import cmath
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from plotworth.functions import hexgrid
from plotworth.functions.batches import apply_arrow_udf, to_struct_array
from plotworth.geometry import icosahedron
from plotworth.geometry.icosahedron import CENTRE
from plotworth.geometry.outlines import POLYGON, Outlines
from plotworth.geometry.wkb import write_outlines

SPHERE_RADIUS = 6_371_007.181
# The H3 digit for each direction, counter-clockwise from a face's first axis, and the index bit layout.
DIGITS = (4, 6, 2, 3, 1, 5)
CELL_MODE = 1 << 59
RES_SHIFT = 52
BASE_SHIFT = 45
DIGIT_BITS = 3
FINEST_RES = BASE_SHIFT // DIGIT_BITS

_HEX_ROTATIONS = np.exp(1j * np.pi / 3 * np.arange(6))
# Cosine of the angle between the centres of two faces that share an edge.
_ADJACENT_FACE_COS = np.sqrt(5) / 3
_EDGE_TOLERANCE = 1e-12


def step(res: int) -> complex:
    """Return the vector between adjacent cell centres along the first axis, in a face plane at unit distance."""
    return cmath.rect(
        icosahedron.BASE_STEP * 7 ** (-res / 2), hexgrid.ODD_RES_ROTATION * (res % 2)
    )


def h3_cell_geometry(cell: Column | str) -> Column:
    """Return an H3 cell's centre, spherical area and WKB polygon as a struct (lon, lat, area_m2, geom)."""

    def build_cell_geometries(cells: pa.Array) -> pa.Array:
        face, centre, vertices, is_pentagon = _decode_cells(np.asarray(cells))
        # For pentagons, drop the vertex farthest from the face centre.
        row, vertex_idx = np.nonzero(
            ~is_pentagon[:, None]
            | (np.arange(6) != np.abs(vertices).argmax(1)[:, None])
        )
        row, ring = _insert_face_crossings(
            row, *_fold_onto_faces(face[row], vertices[row, vertex_idx])
        )
        centre = _normalize_vectors(_fold_onto_faces(face, centre)[1])
        ring = _normalize_vectors(ring)

        a = centre[row]
        b = ring
        c = ring[_next_in_ring(row)]
        spherical_excess = 2 * np.arctan2(
            _dot(a, np.cross(b - a, c - a)), 1 + _dot(a, b) + _dot(b, c) + _dot(c, a)
        )
        indices = np.arange(len(cells))
        lon_lat = _to_lon_lat(centre)
        geom = write_outlines(
            Outlines(
                np.full(len(cells), POLYGON), indices, indices, row, _to_lon_lat(ring)
            ).closed()
        )
        area = np.bincount(row, spherical_excess, len(cells)) * SPHERE_RADIUS**2
        return to_struct_array(
            lon=lon_lat.real, lat=lon_lat.imag, area_m2=area, geom=geom
        )

    return apply_arrow_udf(
        build_cell_geometries,
        "lon double, lat double, area_m2 double, geom binary",
        cell,
    )


@cache
def _build_home_face_table() -> np.ndarray:
    """Build a lookup table from (base cell, leading direction in its own frame) to (face, q, r, rotation).

    For a pentagon, the face is the one that the leading direction points into.
    """
    table = np.zeros((1 << RES_SHIFT - BASE_SHIFT, CENTRE + 1, 4), np.int64)
    for face, q, r, leading, base_cell, rotation in map(
        dict.values, icosahedron.base_cell_table()
    ):
        inward = -q / 2, -r / 2
        is_inner = (q, r) in (*hexgrid.NEIGHBOUR_OFFSETS, (0, 0))
        is_vertex = inward in hexgrid.NEIGHBOUR_OFFSETS[1::2]
        if is_inner or (
            is_vertex and leading in (CENTRE, hexgrid.NEIGHBOUR_OFFSETS.index(inward))
        ):
            table[
                base_cell, CENTRE if leading == CENTRE else (leading + rotation) % 6
            ] = (face, q, r, rotation)
    return table


def _decode_cells(
    cells: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each cell's face, its centre and six vertices in that face's plane, and a pentagon flag."""
    resolutions = np.arange(1, FINEST_RES + 1)
    steps = np.array([step(res) for res in range(FINEST_RES + 1)])
    digit_to_direction = np.array(
        [DIGITS.index(digit) if digit in DIGITS else CENTRE for digit in range(8)]
    )
    directions = digit_to_direction[
        cells[:, None] >> BASE_SHIFT - DIGIT_BITS * resolutions & 7
    ]
    leading = directions[np.arange(len(cells)), (directions != CENTRE).argmax(1)]
    face, q, r, rotation = _build_home_face_table()[
        cells >> BASE_SHIFT & 127, leading
    ].T

    base = q + r * _HEX_ROTATIONS[1]
    offsets = (directions != CENTRE) * _HEX_ROTATIONS[
        (directions - rotation[:, None]) % 6
    ]
    centre = base * steps[0] + offsets @ steps[1:]
    to_vertex = steps[cells >> RES_SHIFT & 15] * (1 + _HEX_ROTATIONS[1]) / 3
    return (
        face,
        centre,
        centre[:, None] + to_vertex[:, None] * _HEX_ROTATIONS,
        (abs(base) > 1.9) & (leading == CENTRE),
    )


def _fold_onto_faces(
    face: np.ndarray, position: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fold face-plane positions onto the icosahedron and return the resulting faces and 3D points."""
    centres, x_axes, y_axes = np.array(icosahedron.faces()).transpose(1, 0, 2)
    point = (
        centres[face]
        + position.real[:, None] * x_axes[face]
        + position.imag[:, None] * y_axes[face]
    )
    for _ in range(2):
        heights = np.where(
            np.isclose(centres[face] @ centres.T, _ADJACENT_FACE_COS),
            point @ centres.T - 1,
            0,
        )
        adjacent_face = heights.argmax(1)
        height = heights.max(1)
        point -= (
            height[:, None]
            * (centres[face] + centres[adjacent_face])
            / (1 + _ADJACENT_FACE_COS)
        )
        face = np.where(height > 0, adjacent_face, face)
    return face, point


def _insert_face_crossings(
    row: np.ndarray, face: np.ndarray, vertices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Insert a vertex wherever a ring edge crosses from one icosahedron face to another."""
    next_idx = _next_in_ring(row)
    centre = np.array(icosahedron.faces())[face, 0]
    ends = []
    for point, own, other in (vertices, centre, centre[next_idx]), (
        vertices[next_idx],
        centre[next_idx],
        centre,
    ):
        depth = 1 - _dot(point, other)
        ends.append(
            (
                depth,
                point
                + depth[:, None]
                * (other - _ADJACENT_FACE_COS * own)
                / (1 - _ADJACENT_FACE_COS**2),
            )
        )
    (depth, proj), (next_depth, next_proj) = ends
    is_adjacent = np.isclose(_dot(centre, centre[next_idx]), _ADJACENT_FACE_COS)
    edge = np.flatnonzero(
        is_adjacent & (np.minimum(depth, next_depth) > _EDGE_TOLERANCE)
    )
    crossing = (
        proj[edge]
        + (next_proj - proj)[edge] * (depth[edge] / (depth + next_depth)[edge])[:, None]
    )
    return np.insert(row, edge + 1, row[edge]), np.insert(
        vertices, edge + 1, crossing, axis=0
    )


def _next_in_ring(row: np.ndarray) -> np.ndarray:
    first_idx = np.searchsorted(row, row)
    next_idx = np.arange(1, len(row) + 1)
    return np.where(next_idx == np.searchsorted(row, row, "right"), first_idx, next_idx)


def _dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(1)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_lon_lat(unit_xyz: np.ndarray) -> np.ndarray:
    return np.degrees(np.arctan2(unit_xyz[:, 1], unit_xyz[:, 0])) + 1j * np.degrees(
        np.arcsin(unit_xyz[:, 2])
    )
