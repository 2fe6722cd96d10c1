"""Tests for the geometry jobs, checked against JTS and per-vertex reference calculations."""

import math
import statistics
from collections import defaultdict

import pytest

from plotworth.plans import cities, land
from plotworth.sources.layers import read_layer
from tests.support import shapes
from tests.support.atlas import Feature
from tests.support.rows import assert_rows_match, index_by_key, collect_dicts


def assert_geometry_close(wkb, polygons, tolerance):
    actual = shapes.decode(wkb)
    assert [list(map(len, rings)) for rings in actual] == [
        list(map(len, rings)) for rings in polygons
    ]
    assert all(
        math.dist(*pair) <= tolerance
        for pair in zip(shapes.vertices(actual), shapes.vertices(polygons))
    )


@pytest.fixture(scope="module")
def register(sql):
    return index_by_key(sql("FROM cadastre"), "fid")


def test_build_areas_includes_all_levels(spark, data_dir, atlas, tmp_path):
    rows = collect_dicts(land.build_areas(spark, data_dir, str(tmp_path)))
    assert_rows_match(rows, [area.row | area.box for area in atlas.areas], "level fid")
    by_key = index_by_key(rows, "level", "fid")
    for area in atlas.areas:
        assert_geometry_close(
            by_key[area.row["level"], area.row["fid"]]["geom"], area.polygons, 1e-10
        )
    assert spark.read.parquet(f"{tmp_path}/areas/level=region").count() == len(
        atlas.level("region")
    )


def test_build_parcels_simplifies_within_one_metre(
    spark, data_dir, atlas, register, jts, tmp_path
):
    rows = index_by_key(land.build_parcels(spark, data_dir, str(tmp_path)), "fid")
    assert_rows_match(rows.values(), [parcel.row for parcel in atlas.parcels], "fid")
    n_dropped = 0
    for fid, row in rows.items():
        original = register[fid]["geometry"]
        if original is None:
            assert (
                row["geom"],
                row["n_polygons"],
                row["n_holes"],
                row["n_vertices"],
            ) == (None,) * 4
            continue
        before = shapes.decode(original)
        after = shapes.decode(row["geom"])
        assert list(map(len, after)) == list(map(len, before))
        assert (row["n_polygons"], row["n_vertices"]) == (
            len(after),
            len(shapes.vertices(after)),
        )
        assert row["n_holes"] == len(shapes.flatten_rings(after)) - len(after)
        if row["n_vertices"] == len(shapes.vertices(before)):
            continue
        for ring, simplified in zip(
            shapes.flatten_rings(before), shapes.flatten_rings(after)
        ):
            lambert_by_lon_lat = {
                shapes.from_lambert(*vertex): vertex for vertex in ring
            }
            nearest = [
                min(lambert_by_lon_lat, key=lambda point: math.dist(point, vertex))
                for vertex in simplified
            ]
            assert max(map(math.dist, nearest, simplified)) < 1e-10
            retained_vertices = [lambert_by_lon_lat[point] for point in nearest]
            assert len(set(retained_vertices)) >= min(3, len(set(ring)))
            assert (
                max(
                    shapes.distance_to_ring(vertex, retained_vertices)
                    for vertex in ring
                )
                <= 1 + 1e-9
            )
            n_dropped += len(ring) - len(simplified)
        assert jts.is_valid(row["geom"]) or not jts.is_valid(original)
    assert n_dropped > 0
    assert read_layer(spark, f"{tmp_path}/parcels").first().srid == 4326


def test_reprojection_keeps_every_vertex(spark, data_dir, register):
    rows = index_by_key(land.reproject_cadastre(spark, data_dir), "fid")
    assert rows.keys() == {
        fid for fid, row in register.items() if row["geom_srid"] == 2154
    }
    for fid, row in rows.items():
        lon_lat = shapes.reproject(
            shapes.decode(register[fid]["geometry"]), shapes.from_lambert
        )
        mercator = shapes.reproject(lon_lat, shapes.to_mercator)
        assert_geometry_close(row["geom_4326"], lon_lat, 1e-10)
        assert_geometry_close(row["geom_3857"], mercator, 1e-4)
        bounds = [
            *shapes.envelope(lon_lat).values(),
            *shapes.envelope(mercator).values(),
        ]
        assert list(row.values())[2:10] == (
            pytest.approx(bounds, rel=1e-9, abs=1e-6) if lon_lat else bounds
        )
        assert (row["geom_3857"] is None) == (register[fid]["geometry"] is None)


def test_validity_matches_jts(spark, data_dir, register, jts):
    expected = []
    for fid, row in register.items():
        polygons = shapes.decode(row["geometry"])
        status = "missing" if row["geometry"] is None else "empty"
        if polygons:
            status = "valid" if jts.is_valid(row["geometry"]) else "invalid"
        n_invalid = sum(
            not jts.is_valid(shapes.polygon(*rings))
            for rings in polygons
            if status == "invalid"
        )
        expected.append(
            {
                "fid": fid,
                "status": status,
                "n_polygons": len(polygons),
                "n_invalid_polygons": n_invalid,
            }
        )
    assert_rows_match(land.check_polygon_validity(spark, data_dir), expected, "fid")


def test_repair_preserves_even_odd_interior(spark, data_dir, register, jts):
    rows = index_by_key(land.repair_polygons(spark, data_dir), "fid")
    assert rows.keys() == register.keys()
    assert jts.all_valid([row["geom"] for row in rows.values() if row["geom"]])
    for fid, row in rows.items():
        original = register[fid]["geometry"]
        repaired = shapes.decode(row["geom"])
        assert row["area_m2"] == (
            None if original is None else pytest.approx(shapes.area(repaired))
        )
        if not row["repaired"]:
            assert row["geom"] == original
            continue
        assert not jts.is_valid(original)
        before = shapes.decode(original)
        xmin, ymin, xmax, ymax = shapes.envelope(before).values()
        for step in range(1, 200):
            x = xmin + (xmax - xmin) * (step * 0.754877 % 1)
            y = ymin + (ymax - ymin) * (step * 0.569841 % 1)
            assert shapes.strictly_contains(repaired, x, y) == shapes.strictly_contains(
                before, x, y
            )


def test_build_shape_polygons_flags_usable_polygons(spark, data_dir, atlas):
    expected = [
        {
            "shape_id": shape.row["shape_id"],
            "polygon_no": polygon_no,
            "n_holes": len(rings) - 1,
            "is_valid": rings in shape.valid,
            "area_m2": (
                shapes.area(shapes.reproject([rings], shapes.to_plane))
                if rings in shape.valid
                else None
            ),
            "usable": rings in shape.usable,
        }
        for shape in atlas.shapes
        for polygon_no, rings in enumerate(shape.polygons)
    ]
    assert_rows_match(
        land.build_shape_polygons(spark, data_dir),
        expected,
        "shape_id polygon_no",
        near=1e-5,
    )


def test_measure_parcel_areas(spark, data_dir, atlas):
    expected = []
    for parcel in atlas.parcels:
        measured_area = (
            shapes.area(shapes.reproject(parcel.valid, shapes.to_plane))
            if parcel.valid
            else None
        )
        registered_area = parcel.row["land_area_sqm"]
        ratio = (
            measured_area / registered_area
            if measured_area and registered_area
            else None
        )
        expected.append(parcel.row | {"area_m2": measured_area, "area_ratio": ratio})
    assert_rows_match(
        land.measure_parcel_areas(spark, data_dir), expected, "fid", near=1e-5
    )


def test_join_places_to_areas(spark, data_dir, atlas, sql):
    places = {
        row["id"]: shapes.decode(row["geometry"])
        for row in sql("FROM places WHERE geometry IS NOT NULL")
    }
    expected = [
        {
            "place_id": place_id,
            "level": area.row["level"],
            "fid": area.row["fid"],
            "area_id": area.row["id"],
        }
        for area in atlas.areas
        for place_id, point in places.items()
        if area.contains(*point)
    ]
    assert_rows_match(
        land.join_places_to_areas(spark, data_dir), expected, "place_id level fid"
    )


def test_filter_sections_intersecting_shapes(spark, data_dir, atlas, jts):
    masks = [
        Feature({}, [rings], jts) for shape in atlas.shapes for rings in shape.usable
    ]
    intersecting = [
        area.row for area in atlas.level("section") if area.touches_any(masks)
    ]
    expected = [
        {name: row[name] for name in ("fid", "id", "name")} for row in intersecting
    ]
    assert_rows_match(
        land.filter_sections_intersecting_shapes(spark, data_dir), expected, "fid"
    )


def test_count_parcels_within_shapes(spark, data_dir, atlas):
    expected = [
        {
            "shape_id": shape_id,
            "n_near": len(near),
            "n_within": len(within),
            "land_area_sqm": sum(parcel.row["land_area_sqm"] or 0 for parcel in within),
        }
        for shape_id, (near, within) in atlas.parcels_by_shape.items()
    ]
    assert_rows_match(
        land.count_parcels_within_shapes(spark, data_dir), expected, "shape_id"
    )


def test_median_prices_within_shapes(spark, data_dir, atlas, sql):
    recent_sales_by_parcel = defaultdict(list)
    expected = []
    for sale in sql(
        "FROM clean_sales WHERE transaction_date > DATE '2025-01-01' AND parcel_id IS NOT NULL"
    ):
        recent_sales_by_parcel[sale["parcel_id"]].append(sale)
    for shape_id, (_, within) in atlas.parcels_by_shape.items():
        sales = [
            sale
            for parcel in within
            for sale in recent_sales_by_parcel[parcel.row["parcel_id"]]
        ]
        expected.append({"shape_id": shape_id, "n_sales": len(sales)})
        for property_type in "all", "maison", "appartement":
            prices = [
                sale["price_m2"]
                for sale in sales
                if property_type in ("all", sale["property_type"].lower())
            ]
            expected[-1][f"price_{property_type}"] = (
                statistics.median(prices) if prices else None
            )
    assert_rows_match(cities.shape_price_report(spark, data_dir), expected, "shape_id")


def test_build_cities_buffers_top_cities(spark, data_dir, sql):
    rows = index_by_key(cities.build_cities(spark, data_dir), "place_id")
    assert_rows_match(
        rows.values(),
        sql("SELECT * EXCLUDE (is_top) FROM inland_towns WHERE is_top"),
        "place_id",
    )
    for city in sql("FROM lambert_points WHERE is_top"):
        angles = [i * math.pi / 16 for i in range(32)]
        ring = shapes.ring(
            *(
                (city["x"] + 5000 * math.cos(a), city["y"] + 5000 * math.sin(a))
                for a in angles
            )
        )
        buffer, row = (
            shapes.reproject([[ring]], shapes.from_lambert),
            rows[city["place_id"]],
        )
        assert_geometry_close(row["geom"], buffer, 1e-10)
        assert {name: row[name] for name in shapes.envelope(buffer)} == pytest.approx(
            shapes.envelope(buffer)
        )
