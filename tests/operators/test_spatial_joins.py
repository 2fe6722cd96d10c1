"""Tests comparing spatial joins with brute-force results, using both broadcast and shuffle joins."""

import math
import random
from itertools import product

import pytest

from plotworth.operators import map_lookup
from plotworth.operators.containment import (
    BlockIndex,
    contains_join,
    count_parcels,
    compute_median_prices_within,
)
from plotworth.operators.nearest import nearest_join
from plotworth.operators.spatial_join import (
    bbox_join,
    index_boxes,
    index_outlines,
    points_within,
    spatial_semi_join,
)
from tests.support import shapes
from tests.support.drawings import BOW_TIE, U_SHAPE, random_polygons
from tests.support.rows import make_df, index_by_key
from tests.support.shapes import box, multipolygon, ring

# This ring has enough vertices to be subdivided into many patches. All vertices lie on a half-unit grid.
COMB_RING = ring(*((x / 2, 3 + x % 2 * 3) for x in range(-60, 61)), (30, -6), (-30, -6))


@pytest.fixture(params=["10MB", "-1"], ids=["broadcast", "shuffle"])
def either_way(request, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": request.param})


def make_layer_df(spark, key, geometries):
    rows = [(i, multipolygon(*polygons)) for i, polygons in enumerate(geometries)]
    return make_df(
        spark, f"{key} bigint, geom binary", [*rows, (-1, None), (-2, multipolygon())]
    )


def collect_sorted_pairs(joined_df, *columns):
    return sorted(map(tuple, joined_df.select(*columns).collect()))


def test_bbox_join_returns_each_intersecting_pair_once_across_box_sizes(
    spark, either_way
):
    rng = random.Random(4)

    def make_random_boxes():
        corners = (
            (rng.randint(-16, 16) / 4, rng.randint(-16, 16) / 4) for _ in range(120)
        )
        sizes = [0, 1 / 512, 0.25, 1, 3, 70]
        return [
            shapes.envelope([[box(x, y, x + rng.choice(sizes), y + rng.choice(sizes))]])
            for x, y in corners
        ]

    join_sides = {"a": make_random_boxes(), "b": make_random_boxes()}
    bbox_type = "struct<xmin double, ymin double, xmax double, ymax double>"
    joined_df = bbox_join(
        *(
            index_boxes(
                make_df(
                    spark, f"{key} int, box {bbox_type}", enumerate(join_sides[key])
                )
            )
            for key in join_sides
        )
    )
    expected = [
        (i, j)
        for (i, a), (j, b) in product(*map(enumerate, join_sides.values()))
        if shapes.envelopes_intersect(a, b)
    ]
    assert collect_sorted_pairs(joined_df, "a", "b") == expected


def test_points_within_excludes_boundaries_and_holes(spark, either_way):
    rng = random.Random(5)
    geometries = [
        [[COMB_RING, box(-1, -1, 1, 1)]],
        *(random_polygons(rng, corners=12) for _ in range(25)),
    ]
    points = [(x / 2, y / 2) for x, y in product(range(-4, 14), repeat=2)]
    points_df = make_df(
        spark,
        "lon double, lat double",
        [*points, (None, 1.0), (math.nan, math.nan), (1.0, math.inf)],
    )
    joined_df = points_within(
        points_df, index_outlines(make_layer_df(spark, "fid", geometries))
    )
    all_pairs = product(enumerate(geometries), points)
    expected = [
        (fid, *point)
        for (fid, polygons), point in all_pairs
        if shapes.strictly_contains(polygons, *point)
    ]
    assert collect_sorted_pairs(joined_df, "fid", "lon", "lat") == expected


def test_semi_join_keeps_touching_features_and_drops_features_inside_holes(
    spark, either_way
):
    mask = [[[COMB_RING, box(-3, -3, 3, 1)]], [[box(100, 100, 101, 101)]]] * 2
    intersecting = [
        box(5, -2, 6, -1),
        box(90, 90, 110, 110),
        box(101, 101, 102, 102),
        box(-3, -3, 3, 1),
        box(99, 100.4, 102, 100.6),
        box(0.25, 6, 0.75, 7),
    ]
    disjoint = [
        [box(-2, -2, 2, 0)],
        [box(0.9, 5, 1.1, 7)],
        [box(90, 90, 110, 110), box(99, 99, 102, 102)],
    ]
    features_df = make_layer_df(
        spark,
        "fid",
        [*([[shell]] for shell in intersecting), *([rings] for rings in disjoint)],
    )
    matched_df = spatial_semi_join(
        features_df, ["fid"], make_layer_df(spark, "mask_id", mask)
    )
    assert index_by_key(matched_df, "fid").keys() == set(range(len(intersecting)))


def test_contains_join_matches_jts_across_block_sizes(spark, jts, either_way):
    def to_lon_lat(polygons):
        return shapes.reproject(polygons, lambda x, y: (2 + x / 1024, 47 + y / 1024))

    areas = [
        [[COMB_RING, box(-1, -1, 1, 1)]],
        [[U_SHAPE]],
        [[U_SHAPE]],
        [[box(-5, -5, 4.25, 4.25)], [box(-0.5, -0.5, 9, 9)]],
        [[box(0, 0, 1.25, 4)], [box(1.25, 0, 4, 4)], [BOW_TIE]],
    ]
    squares = [
        [[box(x / 2, y / 2, x / 2 + 0.5, y / 2 + 0.5)]]
        for x, y in product(range(-8, 14), repeat=2)
    ]
    features = [
        *squares,
        squares[200],
        [[box(-1, -1, 1, 1)]],
        [[box(-2, -2, 2, 2)]],
        [[box(0.5, 2, 5, 3)]],
        [[U_SHAPE]],
    ]
    features += [
        [[box(-2, -2, 2, 2), box(-1, -1, 1, 1)]],
        [[box(-25, -4, 25, -3)]],
        [[BOW_TIE]],
    ]
    layers = make_layer_df(spark, "host", map(to_lon_lat, areas)), make_layer_df(
        spark, "guest", map(to_lon_lat, features)
    )
    joined_df = contains_join(*layers, outlines_per_block=2)
    all_pairs = product(enumerate(areas), enumerate(features))
    expected = [
        (i, j)
        for (i, area), (j, feature) in all_pairs
        if any(jts.holds(rings, feature) for rings in area[:2])
    ]
    assert collect_sorted_pairs(joined_df, "host", "guest") == expected


def test_contains_join_matches_jts_for_parcels_spanning_multiple_patches(spark, jts):
    rng = random.Random(8)

    def polar_to_lon_lat(radius, angle):
        return 2 + radius * math.cos(angle) / 100, 47 + radius * math.sin(angle) / 100

    def make_wavy_ring(radius):
        return ring(
            *(
                polar_to_lon_lat(
                    radius + 0.05 * math.sin(i * math.pi / 20), i * math.pi / 200
                )
                for i in range(400)
            )
        )

    def make_random_triangle(angle):
        return [
            [
                ring(
                    *(
                        polar_to_lon_lat(
                            rng.uniform(0.55, 1.05), angle + rng.uniform(0, 1.2)
                        )
                        for _ in range(3)
                    )
                )
            ]
        ]

    area = [make_wavy_ring(1), make_wavy_ring(0.6)]
    parcels = [make_random_triangle(rng.uniform(0, 7)) for _ in range(400)]
    expected = [(i,) for i, parcel in enumerate(parcels) if jts.holds(area, parcel)]
    assert 50 < len(expected) < 350
    assert (
        collect_sorted_pairs(
            contains_join(
                make_layer_df(spark, "host", [[area]]),
                make_layer_df(spark, "guest", parcels),
            ),
            "guest",
        )
        == expected
    )


def test_semi_join_matches_jts_for_random_features_and_subdivided_mask(spark, jts):
    rng = random.Random(9)
    corners = [
        (rng.randint(-130, 130) / 4, rng.randint(-28, 28) / 4) for _ in range(600)
    ]
    features = [
        [[ring((x, y), (x + 0.25, y + rng.randint(-3, 3) / 4), (x, y + 0.5))]]
        for x, y in corners
    ]
    features += [
        shapes.reproject([[COMB_RING]], lambda x, y, dy=dy: (x + 0.5, dy - y))
        for dy in (8.75, 9, 9.25)
    ]
    mask = [[COMB_RING, box(-20, -5, 20, 2)]]
    matched_df = spatial_semi_join(
        make_layer_df(spark, "fid", features),
        ["fid"],
        make_layer_df(spark, "mask_id", [mask]),
    )
    intersects_mask = jts.prepared(mask).intersects
    assert index_by_key(matched_df, "fid").keys() == {
        fid
        for fid, feature in enumerate(features)
        if intersects_mask(jts.geometry(feature))
    }


def test_count_parcels_returns_zero_for_areas_without_parcels(spark):
    parcel_wkb = multipolygon([box(2.001, 47.001, 2.002, 47.002)])
    parcels_df = make_df(
        spark,
        "land_area_sqm bigint, geom binary",
        [(70, parcel_wkb), (None, parcel_wkb), (5, None)],
    )
    triangle = ring((2, 47.01), (2.01, 47), (2.01, 47.01))
    counts_df = count_parcels(
        make_layer_df(spark, "id", [[[box(2, 47, 2.01, 47.01)]], [[triangle]]]),
        parcels_df,
    )
    assert collect_sorted_pairs(counts_df, *counts_df.columns) == [
        (-2, 0, 0, 0),
        (-1, 0, 0, 0),
        (0, 2, 2, 70),
        (1, 2, 0, 0),
    ]


def test_block_index_deduplicates_geometries_without_shuffle(spark):
    geometries = [[[box(2, 47, 2.001, 47.001)]]] * 3 + [[[box(2, 47, 2.002, 47.001)]]]
    leaf_level_df = BlockIndex(make_layer_df(spark, "fid", geometries)).levels[-1]
    assert len(leaf_level_df.collect()) == 2
    assert (
        "hashpartitioning"
        not in leaf_level_df._jdf.queryExecution().executedPlan().toString()
    )


def test_area_medians_count_duplicates_and_skip_missing_ids_and_geometries(
    spark, either_way
):
    contained, overlapping = (
        multipolygon([box(2, 47, east, 47.001)]) for east in (2.001, 2.003)
    )
    parcels = [("twice", contained)] * 2 + [
        ("redrawn", contained),
        ("redrawn", overlapping),
        ("twin", contained),
    ]
    parcels += [(None, contained), ("missing", None), ("empty", multipolygon())]
    sales = [("twice", "Maison", 1000)] * 2 + [
        ("redrawn", "Appartement", 3000),
        ("twin", "Appartement", 4001),
    ]
    sales += [
        (parcel_id, "Maison", 9000)
        for parcel_id in (None, "missing", "empty", "unknown")
    ]
    medians_df = compute_median_prices_within(
        make_layer_df(
            spark, "id", [[[box(2, 47, 2.002, 47.002)]]] * 2 + [[[box(5, 44, 6, 45)]]]
        ),
        make_df(spark, "parcel_id string, geom binary", parcels),
        make_df(spark, "parcel_id string, property_type string, price_m2 int", sales),
    )
    with_sales = (6, 1000.0, 1000.0, 3500.5)
    no_sales = (0, None, None, None)
    assert collect_sorted_pairs(medians_df, *medians_df.columns) == [
        (-2, *no_sales),
        (-1, *no_sales),
        (0, *with_sales),
        (1, *with_sales),
        (2, *no_sales),
    ]


def test_nearest_join_matches_brute_force_in_and_near_dense_clusters(spark, either_way):
    rng = random.Random(6)
    sites = [
        (rng.gauss(0, stddev), rng.gauss(0, stddev))
        for stddev in (20, 300, 3000)
        for _ in range(150)
    ]
    sites += [(700.0, 700.0)] * 100 + [(20_000.0, 1000.0)]
    queries = [
        (rng.gauss(0, stddev), rng.gauss(0, stddev))
        for stddev in (20, 1500)
        for _ in range(60)
    ]
    queries += [(700.0, 700.0), (20_000.0, 0.0), (-90_000.0, 0.0)]
    tables = [
        make_df(
            spark,
            f"{key} int, x double, y double",
            [(i, *point) for i, point in enumerate(points)],
        )
        for key, points in (("query", queries), ("site", sites))
    ]
    expected = []
    for query_id, point in enumerate(queries):
        nearest_sites = sorted(
            (math.dist(point, site), site_id) for site_id, site in enumerate(sites)
        )[:5]
        expected += [
            (query_id, rank, site_id)
            for rank, (distance_m, site_id) in enumerate(nearest_sites, 1)
            if distance_m <= 1000
        ]
    assert (
        collect_sorted_pairs(
            nearest_join(*tables, "query", "site", 5, 1000, 16),
            "query",
            "nearness",
            "site",
        )
        == expected
    )


def test_map_lookup_returns_first_containing_area_for_zoom_level(spark):
    square = multipolygon([box(0, 0, 2, 2)])
    rows = [("section", 9, square), ("section", 7, square), ("country", 1, square)]
    rows += [("section", 8, multipolygon([box(0, 0, 4, 4)]))]
    areas_df = make_df(spark, "level string, fid bigint, geom binary", rows)
    probes = [
        (1.0, 18.0),
        (3.0, 13.0),
        (2.0, 4.99),
        (1.0, 5.0),
        (1.0, 0.9),
        (1.0, math.nan),
        (None, 1.0),
        (1.0, None),
    ]
    duplicated_probes = [
        (probe_id, 1.0, *probe) for probe_id, probe in enumerate(probes)
    ] * 2
    probes_df = make_df(
        spark, "probe_id int, lat double, lon double, zoom double", duplicated_probes
    )
    actual = collect_sorted_pairs(
        map_lookup.find_containing_areas(
            probes_df, map_lookup.index_visible_areas(areas_df)
        ),
        "probe_id",
        "level",
        "fid",
    )
    assert [row[1] for row in actual] == [
        "section",
        "section",
        "country",
        "region",
        None,
        None,
        "country",
        None,
    ]
    assert [row[2] for row in actual] == [7, 8] + [None] * 6


def test_contains_join_uses_at_most_two_python_workers_per_task(spark, monkeypatch):
    areas_df = make_layer_df(spark, "a", [[[box(0, 0, 4, 4)]]])
    features_df = make_layer_df(spark, "b", [[[box(1, 1, 2, 2)]], [[box(3, 3, 5, 5)]]])
    arrow_eval_counts = []
    original_checkpoint = type(areas_df).checkpoint

    def checkpoint_spy(df):
        arrow_eval_counts.append(
            df._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython")
        )
        return original_checkpoint(df)

    monkeypatch.setattr(type(areas_df), "checkpoint", checkpoint_spy)
    assert collect_sorted_pairs(contains_join(areas_df, features_df), "a", "b") == [
        (0, 0)
    ]
    assert max(arrow_eval_counts) == 2
