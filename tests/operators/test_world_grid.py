"""Tests checking H3 cell IDs against published reference values and grid invariants."""

import math
from collections import Counter

import numpy as np
import pytest

from plotworth.functions.world_cells import SPHERE_RADIUS, h3_cell_geometry
from plotworth.geometry import icosahedron
from plotworth.operators.world_grid import (
    cover_polygons_h3,
    index_points_h3,
    h3_to_string,
)
from tests.support import shapes
from tests.support.rows import make_df, index_by_key, collect_dicts

# Each entry is (latitude, longitude, H3 ID). The second hex digit of the ID is the resolution.
H3_REFERENCE_CELLS = [
    (37.3615593, -122.0553238, "87283472bffffff"),
    (37.3615593, -122.0553238, "85283473fffffff"),
    (37.775938728915946, -122.41795063018799, "8928308280fffff"),
    (40.689167, -74.044444, "8a2a1072b59ffff"),
    (48.8584, 2.2945, "881fb46741fffff"),
    (51.5074, -0.1278, "88195da49bfffff"),
    (0.0, 0.0, "89754e64993ffff"),
    (90.0, 0.0, "81033ffffffffff"),
    (-90.0, 0.0, "81f2bffffffffff"),
    (64.7, 10.536199, "85080003fffffff"),
]
PENTAGON_BASE_CELLS = {4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117}


def index_vectors(spark, vectors, resolutions):
    x, y, z = np.transpose(vectors)
    points = zip(
        range(len(x)),
        np.degrees(np.atan2(y, x)),
        np.degrees(np.atan2(z, np.hypot(x, y))),
    )
    return collect_dicts(
        index_points_h3(
            make_df(spark, "id int, lon double, lat double", points), resolutions
        )
    )


def collect_cell_outlines(spark, cells):
    geometries_df = make_df(spark, "cell bigint", zip(cells)).select(
        "cell", h3_cell_geometry("cell").alias("outline")
    )
    return collect_dicts(geometries_df.select("cell", "outline.*"))


def to_unit_vector(lon, lat):
    lon, lat = math.radians(lon), math.radians(lat)
    return np.array(
        [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
    )


def test_cell_centre_area_and_vertex_match_reference_values(spark):
    (cell,) = collect_cell_outlines(spark, [0x85283473FFFFFFF])
    assert (cell["lat"], cell["lon"], cell["area_m2"]) == pytest.approx(
        (37.3457933754, -121.976375973, 265_092_558)
    )
    vertices = shapes.vertices(shapes.decode(cell["geom"]))
    assert (
        min(math.dist(vertex, (-121.915080327, 37.271355867)) for vertex in vertices)
        < 1e-8
    )


def test_h3_ids_match_reference_values(spark):
    points_df = make_df(
        spark,
        "lat double, lon double, id string",
        [*H3_REFERENCE_CELLS, (None, None, "nowhere")],
    )
    indexed_df = index_points_h3(points_df, [1, 5, 7, 8, 9, 10]).withColumn(
        "text", h3_to_string("cell")
    )
    actual = {
        row["id"]: row["text"]
        for row in collect_dicts(indexed_df)
        if row["id"][1] == f"{row['res']:x}"
    }
    assert actual == {h3_id: h3_id for _, _, h3_id in H3_REFERENCE_CELLS}


def test_grid_tiles_the_globe_with_expected_cell_counts_and_pentagons(spark):
    n = 30_000
    z = 1 - (2 * np.arange(n) + 1) / n
    azimuth = np.arange(n) * math.pi * (3 - math.sqrt(5))
    xy_radius = np.sqrt(1 - z**2)
    rows = index_vectors(
        spark,
        np.stack([xy_radius * np.cos(azimuth), xy_radius * np.sin(azimuth), z], axis=1),
        [1, 2],
    )
    cells = {res: {row["cell"] for row in rows if row["res"] == res} for res in (1, 2)}
    assert (len(cells[1]), len(cells[2])) == (842, 5882)
    assert {
        base_cell
        for base_cell, count in Counter(cell >> 45 & 127 for cell in cells[1]).items()
        if count == 6
    } == PENTAGON_BASE_CELLS

    for res, vertex_counts in (1, {6, 7, 8, 10}), (2, {5, 6}):
        geometries, probes, edge_counts = (
            collect_cell_outlines(spark, cells[res]),
            [],
            Counter(),
        )
        assert sum(row["area_m2"] for row in geometries) == pytest.approx(
            4 * math.pi * SPHERE_RADIUS**2, rel=1e-12
        )
        for row in geometries:
            centre = to_unit_vector(row["lon"], row["lat"])
            ring = [
                to_unit_vector(*vertex)
                for vertex in shapes.vertices(shapes.decode(row["geom"]))
            ]
            assert len(ring) - 1 in vertex_counts
            probes += [
                (row["cell"], centre + 0.999 * (point - centre))
                for point in (centre, *ring[1:])
            ]
            edge_counts.update(tuple((a + b).round(7)) for a, b in zip(ring, ring[1:]))
        assert set(edge_counts.values()) == {2}
        actual = index_vectors(spark, [point for _, point in probes], [res])
        assert len(actual) == len(probes) and all(
            row["cell"] == probes[row["id"]][0] for row in actual
        )


def test_adjacent_faces_assign_same_cell_id_on_shared_edge(spark):
    vectors = []
    for face in icosahedron.faces():
        vertices = [face.point(*coords) for coords in ((2, 0), (-2, 2), (0, -2))]
        for a, b in zip(vertices, vertices[1:] + vertices[:1]):
            for fraction in 1e-4, 0.0123, 0.0987, 0.2345, 0.4321:
                vectors += [
                    a + (b - a) * fraction + offset * np.cross(a, b)
                    for offset in (-1e-11, 1e-11)
                ]
    # Use odd resolutions only: at even resolutions, a third of each face edge is also a cell boundary.
    rows = index_by_key(index_vectors(spark, vectors, [1, 3, 7]), "id", "res")
    assert all(
        row["cell"] == rows[point_id ^ 1, res]["cell"]
        for (point_id, res), row in rows.items()
    )


def test_cover_weights_match_point_sampling_across_two_faces(spark):
    west = 0.4
    south = 44.0
    east = 2.4
    north = 45.0
    n = 120
    sample_points = [
        (west + (east - west) * (i + 0.5) / n, south + (north - south) * (j + 0.5) / n)
        for i, j in np.ndindex(n, n)
    ]
    face_distances = np.array(
        [
            np.hypot(*face.project(*np.transpose(sample_points)))
            for face in icosahedron.faces()
        ]
    )
    assert len(set(np.nanargmin(face_distances, axis=0))) == 2

    points_df = make_df(spark, "lon double, lat double", sample_points)
    point_counts = Counter(
        row["cell"] for row in collect_dicts(index_points_h3(points_df, [4]))
    )
    edge_lons = np.linspace(west, east, 21)
    shell = shapes.ring(
        *((lon, south) for lon in edge_lons), *((lon, north) for lon in edge_lons[::-1])
    )
    area_df = make_df(
        spark, "id int, res int, geom binary", [(1, 4, shapes.polygon(shell))]
    )
    weights = {
        row["cell"]: row["w_isect"]
        for row in collect_dicts(cover_polygons_h3(area_df, ["id"]))
    }
    assert point_counts.keys() <= weights.keys() and max(
        weights.values()
    ) == pytest.approx(1, abs=1e-4)
    points_per_cell = n * n / sum(weights.values())
    assert {
        cell: point_counts[cell] / points_per_cell for cell in weights
    } == pytest.approx(weights, abs=0.03)
