"""Tests for hexagonal grid indexing, polygon covers and neighbour operations."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from plotworth.functions import hexgrid
from plotworth.geometry.projections import plane_to_degrees
from plotworth.operators import cells, neighbours
from plotworth.operators.changes import SURFACE_SCHEMA
from plotworth.operators.cover import cover_polygons
from tests.support import shapes
from tests.support.drawings import BOW_TIE, U_SHAPE
from tests.support.rows import make_df, index_by_key, collect_dicts
from tests.support.shapes import box


def test_points_are_assigned_to_nearest_cell_centre(spark):
    rng = random.Random(3)
    points = [
        (0.0, 0.0),
        *((rng.uniform(-9e6, 9e6), rng.uniform(-9e6, 9e6)) for _ in range(300)),
    ]
    for row in collect_dicts(
        cells.index_points(make_df(spark, "x double, y double", points))
    ):
        assert (row["res"], row["q"], row["r"]) == shapes.cell_at(
            row["res"], row["x"], row["y"]
        )


def test_nearest_cell_breaks_ties_by_smaller_q_then_r(spark):
    midpoints = [
        ((q + r / 2) / 2, r / 2, *min((0, 0), (q, r)))
        for q, r in hexgrid.NEIGHBOUR_OFFSETS
    ]
    df = make_df(spark, "u double, v double, q int, r int", midpoints)
    assert all(
        row[:2] == row[2:]
        for row in df.select("q", "r", *hexgrid.nearest_cell(df.u, df.v)).collect()
    )


def test_ancestors_follow_parent_chain_and_have_seven_children(spark):
    cells_df = make_df(
        spark,
        "res int, q int, r int",
        list(product((7, 8), range(-9, 10), range(-9, 10))),
    )
    rows = [
        tuple(row.values())
        for row in collect_dicts(cells.explode_cell_ancestors(cells_df))
    ]
    assert sorted(rows) == sorted(
        (*cell, *ancestor)
        for cell in cells_df.collect()
        for ancestor in shapes.ancestors(tuple(cell))
    )
    child_counts = Counter(row[3:] for row in rows if row[3] == row[0] - 1)
    assert {child_counts[cell] for cell in product((6, 7), (-1, 0, 1), (-1, 0, 1))} == {
        7
    }


def covers(spark, geometries, res):
    lon_lat_wkbs = (
        shapes.multipolygon(*shapes.reproject(polygons, plane_to_degrees))
        for polygons in geometries
    )
    areas_df = make_df(
        spark, "id int, geom binary", list(enumerate(lon_lat_wkbs))
    ).withColumn("res", F.lit(res).cast("int"))
    rows = collect_dicts(cover_polygons(areas_df, ["id"]))
    return [
        {
            (row["res"], row["q"], row["r"]): row["w_isect"]
            for row in rows
            if row["id"] == i
        }
        for i in range(len(geometries))
    ]


@pytest.mark.parametrize("res", [2, 7, 8])
def test_cover_weights_match_polygon_clipping(spark, res):
    large_u_shape = shapes.reproject(
        [[U_SHAPE]], lambda x, y: (x * 4000 - 9000, y * 4000 + 300)
    )
    geometries = [
        large_u_shape,
        [[large_u_shape[0][0][::-1]]],
        [[box(-9000, -9000, 9000, 9000), box(-4000, -4000, 4000, 4000)]],
        [[box(0, 0, 5000, 5000)], [box(1000, 1000, 6000, 6000)]],
        [[box(0, 0, 30_000, 1)]],
        [[shapes.hexagon(8, 5, -3)]],
    ]
    for actual, polygons in zip(covers(spark, geometries, res), geometries):
        assert actual == pytest.approx(shapes.cover(polygons, res), abs=1e-9)


def test_cover_skips_invalid_or_tiny_polygons_and_unsupported_resolutions(spark):
    square = [box(0, 0, 100, 100)]
    self_intersecting = shapes.reproject([[BOW_TIE]], lambda x, y: (x * 99, y * 99))[0]
    actual = covers(
        spark,
        [[self_intersecting], [[box(0, 0, 0.9, 0.9)]], [], [self_intersecting, square]],
        8,
    )
    assert actual == [{}, {}, {}, {(8, 0, 0): pytest.approx(10_000 / 737_300)}]
    assert covers(spark, [[square]], 9) == covers(spark, [[square]], None) == [{}]


def test_fill_gaps_expands_one_ring_per_step(spark):
    surface_df = make_df(
        spark,
        SURFACE_SCHEMA,
        [(7, 0, 0, "Maison", 1000.0, 1), (7, 2, 0, "Maison", 4000.0, 9)],
    )
    filled = index_by_key(neighbours.fill_gaps(surface_df, steps=2), "q", "r")
    assert (
        filled[1, 0]["price_m2"] == pytest.approx(2000)
        and filled[0, 0]["price_m2"] == 1000
    )
    assert len(filled) == 29
    for (q, r), row in filled.items():
        assert row["fill_round"] == min(
            max(abs(q - seed_q), abs(r), abs(q - seed_q + r)) for seed_q in (0, 2)
        )


def test_label_zones_merges_connected_components_across_blocks(spark):
    winding_path = [
        (q, r)
        for q in range(-40, 41)
        for r in range(-40, 41)
        if r % 2 == 0 or q == (40 if r % 4 == 1 else -40)
    ]
    rows = [(8, q, r, "Maison") for q, r in (*winding_path, (50, 50), (51, 51))] + [
        (8, 0, 0, "Appartement")
    ]
    labelled_df = neighbours.label_zones(
        make_df(spark, "res int, q int, r int, property_type string", rows),
        block_cells=8,
    )
    zone_sizes = Counter(
        tuple(row)
        for row in labelled_df.select(
            "property_type", *hexgrid.unpack_cell_id("zone")[1:]
        ).collect()
    )
    assert zone_sizes == {
        ("Maison", -40, -40): len(winding_path),
        ("Maison", 50, 50): 1,
        ("Maison", 51, 51): 1,
        ("Appartement", 0, 0): 1,
    }
