"""Non-vectorised reference geometry operations on nested lists (polygons of rings of (x, y) vertices)."""

import cmath
import math
import struct
from functools import cache
from itertools import pairwise, product

EARTH_RADIUS = 6378137.0


def ring(*corners):
    return [*corners, corners[0]]


def box(xmin, ymin, xmax, ymax):
    return ring((xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax))


def polygon(*rings, order="<"):
    """Encode rings as a WKB Polygon."""
    body = b"".join(
        struct.pack(
            f"{order}I{2 * len(points)}d", len(points), *sum(map(tuple, points), ())
        )
        for points in rings
    )
    return struct.pack(f"{order}BII", order == "<", 3, len(rings)) + body


def multipolygon(*polygons, order="<"):
    """Encode polygons, each a list of rings, as a WKB MultiPolygon."""
    parts = b"".join(polygon(*rings, order=order) for rings in polygons)
    return struct.pack(f"{order}BII", order == "<", 6, len(polygons)) + parts


def point(x, y):
    return struct.pack("<BI2d", 1, 1, x, y)


def decode(wkb):
    """Decode WKB into its non-empty polygons, or the coordinates of a point. Null yields an empty list."""
    offset = 0

    def unpack(fmt):
        nonlocal offset
        values = struct.unpack_from(fmt, wkb, offset)
        offset += struct.calcsize(fmt)
        return values

    def read_geometry():
        order = "<" if unpack("B")[0] else ">"
        geometry_type = unpack(order + "I")[0]
        if geometry_type == 1:
            return unpack(order + "2d")
        count = unpack(order + "I")[0]
        if geometry_type == 6:
            return [part for _ in range(count) for part in read_geometry()]
        rings = [
            [unpack(order + "2d") for _ in range(unpack(order + "I")[0])]
            for _ in range(count)
        ]
        return [rings] if any(rings) else []

    return [] if wkb is None else read_geometry()


def flatten_rings(polygons):
    return [points for rings in polygons for points in rings]


def vertices(polygons):
    return [vertex for points in flatten_rings(polygons) for vertex in points]


def reproject(polygons, *projections):
    for projection in projections:
        polygons = [
            [[projection(*vertex) for vertex in points] for points in rings]
            for rings in polygons
        ]
    return polygons


def envelope(polygons):
    xs = [x for x, _ in vertices(polygons)]
    ys = [y for _, y in vertices(polygons)]
    bounds = [
        float(agg(values)) if values else None
        for agg in (min, max)
        for values in (xs, ys)
    ]
    return dict(zip(("xmin", "ymin", "xmax", "ymax"), bounds))


def envelopes_intersect(a, b):
    if a["xmin"] is None or b["xmin"] is None:
        return False
    return (
        a["xmin"] <= b["xmax"]
        and b["xmin"] <= a["xmax"]
        and a["ymin"] <= b["ymax"]
        and b["ymin"] <= a["ymax"]
    )


def ring_area(points):
    if not points:
        return 0.0
    shifted = [(x - points[0][0], y - points[0][1]) for x, y in points]
    return sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in pairwise(shifted)) / 2


def area(polygons):
    return sum(
        abs(ring_area(shell)) - sum(abs(ring_area(hole)) for hole in holes)
        for shell, *holes in polygons
    )


def strictly_contains(polygons, x, y):
    """Test point-in-polygon using the even-odd rule over all rings. Boundary points count as outside."""
    inside = False
    for points in flatten_rings(polygons):
        for (x0, y0), (x1, y1) in pairwise(points):
            if y0 <= y <= y1 or y1 <= y <= y0:
                cross = (x1 - x0) * (y - y0) - (y1 - y0) * (x - x0)
                if cross == 0 and min(x0, x1) <= x <= max(x0, x1):
                    return False
                inside ^= (y0 > y) != (y1 > y) and cross * (y1 - y0) > 0
    return inside


def intersection_area(polygons, convex_ring):
    """Return the area of valid polygons clipped to a closed, counter-clockwise convex ring."""

    def clip_ring(points):
        for (ax, ay), (bx, by) in pairwise(convex_ring):
            cross_products = [
                (bx - ax) * (y - ay) - (by - ay) * (x - ax) for x, y in points
            ]
            clipped = []
            for (p, d), (q, e) in pairwise(zip(points, cross_products)):
                if d >= 0:
                    clipped.append(p)
                if d * e < 0:
                    clipped.append(
                        (
                            p[0] + (q[0] - p[0]) * d / (d - e),
                            p[1] + (q[1] - p[1]) * d / (d - e),
                        )
                    )
            points = clipped + clipped[:1]
        return points

    return area([[clip_ring(points) for points in rings] for rings in polygons])


def distance_to_ring(vertex, points):
    p, min_distance = complex(*vertex), math.inf
    for a, b in pairwise(complex(*coords) for coords in points):
        t = min(1, max(0, ((p - a) / (b - a)).real)) if a != b else 0
        min_distance = min(min_distance, abs(p - a - t * (b - a)))
    return min_distance


# The published parameters of EPSG:2154: eccentricity, cone constant, scale and the pole's northing.
E, CONE, SCALE, POLE = (
    0.0818191910428158,
    0.725607765053267,
    11754255.426096,
    12655612.049876,
)


def from_lambert(x, y):
    t = (math.hypot(x - 700000, POLE - y) / SCALE) ** (1 / CONE)
    phi = 0.8
    for _ in range(8):
        phi = math.pi / 2 - 2 * math.atan(
            t * ((1 - E * math.sin(phi)) / (1 + E * math.sin(phi))) ** (E / 2)
        )
    return 3 + math.degrees(math.atan2(x - 700000, POLE - y) / CONE), math.degrees(phi)


def to_mercator(lon, lat):
    return EARTH_RADIUS * math.radians(lon), EARTH_RADIUS * math.log(
        math.tan(math.pi / 4 + math.radians(lat) / 2)
    )


def to_plane(lon, lat):
    e = 0.08181919084262149

    def authalic_q(lat_degrees):
        s = math.sin(math.radians(lat_degrees))
        return (1 - e * e) * (
            s / (1 - e * e * s * s) - math.log((1 - e * s) / (1 + e * s)) / (2 * e)
        )

    b = math.asin(authalic_q(lat) / authalic_q(90))
    b0 = math.asin(authalic_q(47) / authalic_q(90))
    dlon = math.radians(lon - 2.35)
    authalic_radius = EARTH_RADIUS * math.sqrt(authalic_q(90) / 2)
    phi0 = math.radians(47)
    scale_factor = (
        EARTH_RADIUS
        * math.cos(phi0)
        / math.sqrt(1 - (e * math.sin(phi0)) ** 2)
        / (authalic_radius * math.cos(b0))
    )
    k = authalic_radius * math.sqrt(
        2
        / (1 + math.sin(b0) * math.sin(b) + math.cos(b0) * math.cos(b) * math.cos(dlon))
    )
    north = math.cos(b0) * math.sin(b) - math.sin(b0) * math.cos(b) * math.cos(dlon)
    return k * scale_factor * math.cos(b) * math.sin(dlon), k / scale_factor * north


def cell_area(res):
    return 737300.0 * 7 ** (8 - res)


@cache
def _grid_basis_vector(res):
    return cmath.rect(
        math.sqrt(2 * cell_area(res) / math.sqrt(3)),
        res % 2 * math.asin(math.sqrt(3 / 28)),
    )


def centre(res, q, r):
    position = _grid_basis_vector(res) * (q + r * cmath.rect(1, math.pi / 3))
    return position.real, position.imag


@cache
def hexagon(res, q, r):
    cell_centre = complex(*centre(res, q, r))
    corners = [
        cell_centre
        + _grid_basis_vector(res) * cmath.rect(3**-0.5, math.pi / 6 + k * math.pi / 3)
        for k in range(6)
    ]
    return ring(*((corner.real, corner.imag) for corner in corners))


def cell_at(res, x, y):
    grid_position = complex(x, y) / _grid_basis_vector(res)
    r = grid_position.imag * 2 / math.sqrt(3)
    candidates = product(
        *(
            range(math.floor(coord), math.floor(coord) + 2)
            for coord in (grid_position.real - r / 2, r)
        )
    )
    return min(
        ((res, *axial) for axial in candidates),
        key=lambda cell: math.dist(centre(*cell), (x, y)),
    )


@cache
def ancestors(cell):
    """Return the cell and its ancestors, from finest to coarsest resolution."""
    return (
        (cell, *ancestors(cell_at(cell[0] - 1, *centre(*cell))))
        if cell[0] > 2
        else (cell,)
    )


def overlap(plane_polygons, cell):
    return intersection_area(plane_polygons, hexagon(*cell)) / cell_area(cell[0])


def cover(plane_polygons, res):
    """Return the overlap fraction per cell, computed by clipping to every candidate cell around each polygon."""
    candidates = set()
    for rings in plane_polygons:
        _, qs, rs = zip(*(cell_at(res, *vertex) for vertex in rings[0]))
        candidates |= set(
            product(
                [res], range(min(qs) - 1, max(qs) + 2), range(min(rs) - 1, max(rs) + 2)
            )
        )
    return {
        cell: fraction
        for cell in candidates
        if (fraction := overlap(plane_polygons, cell)) > 1e-9
    }
