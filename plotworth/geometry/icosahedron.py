"""The 20 icosahedron faces and 122 base cells of the H3 grid, derived from its fixed orientation."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np

# H3's orientation, in radians: latitude and longitude of its first face's centre, and the azimuth
# from there to the northernmost vertex.
FIRST_FACE = 0.803582649718989942, 1.248397419617396099, 5.619958268523939882
# Distance between base cell centres in a face's gnomonic plane; vertices are two steps from the face centre.
BASE_STEP = (3 - math.sqrt(5)) / 2
# Directions are multiples of 60 degrees from a face's first axis; this sentinel means no direction.
CENTRE = 6

_NEIGHBOUR_OFFSETS = (1, 0), (0, 1), (-1, 1), (-1, 0), (0, -1), (1, -1)
# Directions of the edge base cells that a face owns, for each of the four rings of five faces, north to south.
_OWNED_EDGES = (1, 3), (5,), (1,), (3, 5)
# The five valid directions of a pentagon, counter-clockwise from its home face.
_PENTAGON_DIRECTIONS = 3, 5, 0, 1, 2


class Face(NamedTuple):
    """Orthonormal basis of a face: its centre, its first axis, and that axis rotated 90 degrees counter-clockwise."""

    centre: np.ndarray
    axis: np.ndarray
    left: np.ndarray

    def project(
        self, lon: np.ndarray, lat: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Project lon/lat in degrees onto the face's gnomonic plane; NaN for the opposite hemisphere."""
        lon, lat = np.radians(lon), np.radians(lat)
        unit_xyz = np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)
        depth, x, y = (sum(map(np.multiply, vector, unit_xyz)) for vector in self)
        depth[depth < 1e-6] = np.nan
        return x / depth, y / depth

    def point(self, q: int, r: int) -> np.ndarray:
        """Return the unit vector to the centre of the base cell at axial coordinates (q, r)."""
        offset = (q + r / 2) * self.axis + r * math.sqrt(3) / 2 * self.left
        return _normalize(self.centre + BASE_STEP * offset)


def _normalize(vector: np.ndarray) -> np.ndarray:
    return vector / np.linalg.norm(vector)


def _build_face(first_vertex: np.ndarray, *other_vertices: np.ndarray) -> Face:
    centre = _normalize(first_vertex + sum(other_vertices))
    left = _normalize(np.cross(centre, first_vertex))
    return Face(centre, np.cross(left, centre), left)


@cache
def faces() -> tuple[Face, ...]:
    """Return the faces, ordered by ring from north to south and eastward within each ring."""
    lat, lon, azimuth = FIRST_FACE
    centre = np.array(
        [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
    )
    east = _normalize(np.cross([0, 0, 1], centre))
    axis = math.cos(azimuth) * np.cross(centre, east) + math.sin(azimuth) * east
    first_face = Face(centre, axis, np.cross(centre, axis))

    apex = first_face.point(2, 0)
    neighbour = first_face.point(-2, 2)
    pivot = apex * (apex @ neighbour)
    angles = np.arange(10) * 2 * math.pi / 5
    upper = [
        pivot
        + (neighbour - pivot) * math.cos(t)
        + np.cross(apex, neighbour) * math.sin(t)
        for t in angles
    ]
    lower = [-vertex for vertex in upper[3:]]
    return (
        *(_build_face(apex, upper[k], upper[k + 1]) for k in range(5)),
        *(_build_face(lower[k], upper[k], upper[k + 1]) for k in range(5)),
        *(_build_face(upper[k + 1], lower[k], lower[k + 1]) for k in range(5)),
        *(_build_face(-apex, lower[k], lower[(k + 4) % 5]) for k in range(5)),
    )


def _build_base_cells() -> list[tuple[np.ndarray, Face]]:
    """Return the centre and home face of each base cell, numbered from north to south."""
    cells = []
    for face_idx, face in enumerate(faces()):
        ring, position = divmod(face_idx, 5)
        owned_coords = [
            (0, 0),
            *(
                _NEIGHBOUR_OFFSETS[direction]
                for direction in (0, 2, 4, *_OWNED_EDGES[ring])
            ),
        ]
        if ring in (1, 2) or position == 0:
            owned_coords.append((2, 0))
        cells += [(face.point(q, r), face) for q, r in owned_coords]
    return sorted(cells, key=lambda cell: -cell[0][2])


def base_cell_table() -> Iterator[dict[str, int]]:
    """Yield the base cell at each face position and the rotation (`turn`) into that cell's coordinate frame.

    For pentagons, the rotation also depends on `leading`, the first non-centre direction in the index.
    """
    cells = _build_base_cells()
    centres = np.array([centre for centre, _ in cells])
    for (face_idx, face), q, r in product(
        enumerate(faces()), range(-2, 3), range(-2, 3)
    ):
        if abs(q + r) > 2:
            continue
        base_cell = int(np.argmax(centres @ face.point(q, r)))
        centre, home_face = cells[base_cell]
        rotations = [0] * (CENTRE + 1)
        if (q / 2, r / 2) in _NEIGHBOUR_OFFSETS[::2]:
            face_dir, home_dir = (np.cross(centre, f.centre) for f in (face, home_face))
            sector = round(
                math.atan2(np.cross(home_dir, face_dir) @ centre, home_dir @ face_dir)
                * 2.5
                / math.pi
            )
            for offset in -1, 0, 1:
                leading = (_NEIGHBOUR_OFFSETS.index((q / 2, r / 2)) + 3 + offset) % 6
                rotations[leading] = (
                    _PENTAGON_DIRECTIONS[(sector + offset) % 5] - leading
                )
        else:
            bisector = home_face.centre + face.centre
            unfolded = (
                home_face.axis
                - (home_face.axis @ face.centre) / (bisector @ face.centre) * bisector
            )
            rotations = [
                -round(
                    math.atan2(unfolded @ face.left, unfolded @ face.axis) * 3 / math.pi
                )
            ] * len(rotations)
        for leading, rotation in enumerate(rotations):
            yield {
                "face": face_idx,
                "q": q,
                "r": r,
                "leading": leading,
                "base": base_cell,
                "turn": rotation % 6,
            }
