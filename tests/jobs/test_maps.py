"""Tests for the jobs that build map tiles and layers and serve map queries."""

import gzip
import json
import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from plotworth.geometry.validity import make_valid
from plotworth.geometry.wkb import read_outlines, write_outlines
from plotworth.plans import maps, refresh
from tests.support import shapes
from tests.support.atlas import (
    ESTIMATE_COLUMN_BY_TYPE,
    MERCATOR_HALF_EXTENT,
    ZOOMS_BY_LEVEL,
    tile_intersection_areas,
    tile_bounds,
)
from tests.support.rows import assert_rows_match, index_by_key, collect_dicts
from tests.support.vector_tiles import decode_tile


@pytest.fixture(scope="module")
def pieces(atlas, jts):
    """Map each tile to the features that intersect it and their clipped areas."""
    areas_by_tile = defaultdict(dict)
    for area in atlas.areas:
        wkb = shapes.multipolygon(*area.on_map)
        if not jts.is_valid(wkb):
            wkb = write_outlines(make_valid(read_outlines(pa.array([wkb]))))[0].as_py()
        for z in ZOOMS_BY_LEVEL[area.row["level"]]:
            for tile, clipped_area in tile_intersection_areas(
                shapes.decode(wkb), z
            ).items():
                areas_by_tile[tile][area] = clipped_area
    return areas_by_tile


def tile_to_dict(tile):
    return dict(zip("zxy", tile))


def test_cut_tiles_clips_features_to_tile_bounds(spark, data_dir, atlas, pieces, jts):
    rows = collect_dicts(maps.cut_tiles(spark, data_dir))
    expected = [
        tile_to_dict(tile)
        | atlas.priced[area]
        | {"layer": "prices", "piece_area": clipped_area}
        for tile, areas in pieces.items()
        for area, clipped_area in areas.items()
    ]
    assert_rows_match(rows, expected, "z x y fid", rel=1e-7, near=1e-2)
    assert jts.all_valid([row["geom"] for row in rows])
    for row in rows:
        clipped, (west, south, east, north) = shapes.decode(row["geom"]), tile_bounds(
            row["z"], row["x"], row["y"]
        )
        assert math.isclose(shapes.area(clipped), row["piece_area"], rel_tol=1e-9)
        xmin, ymin, xmax, ymax = shapes.envelope(clipped).values()
        assert max(west - xmin, south - ymin, xmax - east, ymax - north) < 1e-6


def test_tile_load_report(spark, data_dir, atlas, pieces):
    expected = []
    for tile, areas in pieces.items():
        prices = [
            price for area in areas if (price := atlas.priced[area]["price_estimate"])
        ]
        price_range = {
            "min_price": min(prices, default=None),
            "max_price": max(prices, default=None),
        }
        coverage = sum(areas.values()) / (2 * MERCATOR_HALF_EXTENT / 2 ** tile[0]) ** 2
        counts = {"n_features": len(areas), "n_priced": len(prices)}
        expected.append(
            tile_to_dict(tile) | counts | price_range | {"covered_share": coverage}
        )
    assert_rows_match(
        maps.build_tile_load_report(spark, data_dir), expected, "z x y", rel=1e-7
    )


def test_find_tiles_to_refresh(spark, data_dir, atlas, pieces):
    def get_rounded_prices(area, surface):
        return [price and round(price) for price in area.estimates(surface).values()]

    previous = atlas.edition("before_newest_release")
    changed = {
        area
        for area in atlas.areas
        if get_rounded_prices(area, previous) != get_rounded_prices(area, atlas.surface)
    }
    expected = [
        tile_to_dict(tile)
        | {"n_changed": len(changed.intersection(areas)), "n_features": len(areas)}
        for tile, areas in pieces.items()
        if not changed.isdisjoint(areas)
    ]
    assert_rows_match(refresh.find_tiles_to_refresh(spark, data_dir), expected, "z x y")


def rings_to_multipolygon(rings):
    """Convert vector tile rings to a multipolygon. Positive-area rings start a polygon; the others are holes."""
    polygons = []
    for ring in rings:
        if shapes.ring_area(ring) > 0:
            polygons.append([])
        polygons[-1].append(ring)
    return shapes.multipolygon(*polygons)


def test_vector_tiles_decode_to_clipped_features(
    spark, data_dir, atlas, pieces, jts, tmp_path
):
    rows = index_by_key(
        maps.encode_vector_tiles(spark, data_dir, str(tmp_path)), "z", "x", "y"
    )
    assert rows.keys() == pieces.keys()
    tilejson = json.loads((tmp_path / "tile_set" / "tiles.json").read_text())
    assert (
        tilejson["minzoom"],
        tilejson["maxzoom"],
        tilejson["vector_layers"][0]["id"],
    ) == (1, 14, "prices")
    geometries = []
    for tile, row in rows.items():
        assert (
            tmp_path / "tile_set" / tilejson["tiles"][0].format(**tile_to_dict(tile))
        ).read_bytes() == row["tile"]
        header, features = decode_tile(row["tile"])
        assert (header, len(features)) == (("prices", 2, 4096), row["n_features"])
        assert row["n_features"] + row["n_dropped"] == len(pieces[tile])
        unit = 2 * MERCATOR_HALF_EXTENT / 2 ** tile[0] / 4096
        for area, clipped_area in pieces[tile].items():
            feature = features.pop(area.row["fid"] % 2**64, None)
            if feature is None:
                # Only a sliver less than two tile units wide can collapse during quantization.
                tile_geom = jts.geometry([[shapes.box(*tile_bounds(*tile))]])
                sliver = jts.geometry(area.on_map).buffer(0.0).intersection(tile_geom)
                assert sliver.buffer(-unit).isEmpty()
                continue
            geometries.append(rings_to_multipolygon(feature["rings"]))
            # No vertex moves by more than one tile unit, so the area changes by less than the perimeter.
            perimeter = sum(
                sum(map(math.dist, ring, ring[1:])) for ring in feature["rings"]
            )
            assert (
                abs(
                    sum(map(shapes.ring_area, feature["rings"]))
                    - clipped_area / unit**2
                )
                < perimeter
            )
            properties = {
                name: atlas.priced[area][name]
                for name in ("id", "name", *ESTIMATE_COLUMN_BY_TYPE.values())
            }
            assert feature["properties"] == pytest.approx(
                {k: v for k, v in properties.items() if v is not None}
            )
        assert not features
    assert jts.all_valid(geometries)


def test_archive_contains_every_tile(spark, data_dir, pieces, tmp_path):
    rows = index_by_key(
        maps.build_tile_archive(spark, data_dir, str(tmp_path)), "z", "x", "y"
    )
    assert rows.keys() == pieces.keys()
    content = (tmp_path / "prices.pmtiles").read_bytes()
    for tile, row in rows.items():
        assert (
            gzip.decompress(
                content[row["byte_offset"] : row["byte_offset"] + row["byte_length"]]
            )
            == row["tile"]
        )
        features = decode_tile(row["tile"])[1]
        assert len(features) == row["n_features"] and features.keys() <= {
            a.row["fid"] % 2**64 for a in pieces[tile]
        }


def test_zoom_pyramid(spark, data_dir, atlas, jts):
    rows = index_by_key(maps.build_zoom_pyramid(spark, data_dir), "z", "fid")
    assert len(rows) == 2 * len(atlas.areas)
    assert jts.all_valid([row["geom"] for row in rows.values() if row["geom"]])
    hausdorff = (
        spark._jvm.org.locationtech.jts.algorithm.distance.DiscreteHausdorffDistance.distance
    )
    for level, zooms in ZOOMS_BY_LEVEL.items():
        for feature_id, area in enumerate(atlas.level(level), 1):
            price_row, original = atlas.priced[area], jts.geometry(area.on_map)
            properties = {"name": price_row["name"] or ""} | {
                c: price_row[c] and round(price_row[c])
                for c in ESTIMATE_COLUMN_BY_TYPE.values()
            }
            for z in zooms[-2:]:
                row = rows[z, area.row["fid"]]
                metadata = {
                    "level": level,
                    "layer_index": 1,
                    "layer": "prices",
                    "tolerance_m": 2 ** (14 - z),
                }
                assert (
                    properties | metadata | {"feature_id": str(feature_id)}
                ).items() <= row.items()
                assert json.loads(row["properties"]) == properties | {
                    "id": str(feature_id)
                }
                if area.polygons and original.isValid():
                    assert (
                        hausdorff(original, jts.read(row["geom"]))
                        <= row["tolerance_m"] + 1e-5
                    )


def test_read_exported_layer_filters_by_bbox(spark, data_dir, atlas):
    bbox = {"xmin": 0, "ymin": 45, "xmax": 5, "ymax": 49}
    expected = [
        {name: value for name, value in atlas.priced[area].items() if name != "level"}
        | area.box
        | {"srid": 4326, "n_vertices": len(shapes.vertices(area.polygons))}
        for area in atlas.level("section")
        if shapes.envelopes_intersect(area.box, bbox)
    ]
    sections = maps.read_exported_layer(spark, data_dir)
    assert_rows_match(sections, expected, "fid", rel=1e-7)
    assert all("/level=section/" in path for path in sections.inputFiles())


def test_geojson_layers_round_trip(spark, data_dir, atlas, tmp_path):
    rows = index_by_key(
        maps.export_geojson_layers(spark, data_dir, str(tmp_path)), "level", "fid"
    )
    assert_rows_match(rows.values(), atlas.priced.values(), "level fid", rel=1e-7)
    for area in atlas.level("postcode") + atlas.level("country"):
        assert (
            shapes.decode(rows[area.row["level"], area.row["fid"]]["geom"])
            == area.polygons
        )
    for path in tmp_path.glob("geojson/level=section/part-*"):
        for feature in map(json.loads, path.read_bytes().splitlines()):
            geometry = feature["geometry"]
            wkb = rows["section", feature["properties"]["fid"]]["geom"]
            assert wkb == (
                geometry
                and getattr(shapes, geometry["type"].lower())(*geometry["coordinates"])
            )


def test_lookup_prices_at_points(spark, data_dir, atlas):
    null_row = dict.fromkeys(["fid", "id", "name", *ESTIMATE_COLUMN_BY_TYPE.values()])
    expected = [
        {"probe_id": probe["probe_id"], "level": level}
        | atlas.priced.get(area, null_row)
        for probe, level, area in atlas.probes
    ]
    assert_rows_match(
        maps.lookup_prices_at_points(spark, data_dir), expected, "probe_id", rel=1e-7
    )


def test_highlight_features(spark, data_dir, atlas):
    areas_by_level_and_id = defaultdict(list)
    for area in atlas.areas:
        areas_by_level_and_id[area.row["level"], area.row["id"]].append(area)
    expected = [
        {"probe_id": probe["probe_id"], **area.row, "is_hovered": area is hovered}
        for probe, level, hovered in atlas.probes
        if hovered and hovered.row["id"] is not None
        for area in areas_by_level_and_id[level, hovered.row["id"]]
    ]
    assert_rows_match(
        maps.highlight_features(spark, data_dir), expected, "probe_id fid"
    )


def test_choropleth_styles(spark, data_dir, atlas):
    stops = {
        "red": (0, 34, 255, 255),
        "green": (0, 139, 255, 0),
        "blue": (0, 34, 0, 0),
        "alpha": (0, 1, 1, 1),
    }
    expected = []
    for row in atlas.priced.values():
        color = {
            c: float(np.interp(row["price_estimate"] or 0, (0, 1000, 3500, 7000), v))
            for c, v in stops.items()
        }
        color["color"] = "#" + "".join(
            f"{round(color[channel]):02X}" for channel in ("red", "green", "blue")
        )
        for z in ZOOMS_BY_LEVEL[row["level"]]:
            opacity = float(np.interp(z, (8, 14), (0.7, 0.3)))
            expected.append(
                {
                    "level": row["level"],
                    "fid": row["fid"],
                    "z": z,
                    **color,
                    "opacity": opacity,
                }
            )
    assert_rows_match(
        maps.build_choropleth_styles(spark, data_dir),
        expected,
        "level fid z",
        near=1e-5,
    )


def test_format_price_labels(spark, data_dir, atlas):
    def format_label(price):
        return f"{int(price + 0.5):,} €".replace(",", " ") if price else "N/A"

    expected = [
        {name: row[name] for name in ("level", "fid", "name")}
        | {
            f"label_{property_type.lower()}": format_label(row[column])
            for property_type, column in ESTIMATE_COLUMN_BY_TYPE.items()
        }
        for row in atlas.priced.values()
    ]
    assert_rows_match(maps.format_price_labels(spark, data_dir), expected, "level fid")
