import datetime
import math
import random

import pytest

from plotworth.operators import buildings, cities
from plotworth.sources.tables import SCHEMAS
from tests.support.rows import assert_rows_match, make_df, index_by_key
from tests.support.shapes import box, point, polygon, ring


def make_place(place_id, population, name="Aville", at=(1.0, 46.0), **overrides):
    bbox = {"xmin": at[0], "xmax": at[0], "ymin": at[1], "ymax": at[1]}
    record = {
        "id": place_id,
        "names": name and {"primary": name},
        "population": population,
        "bbox": bbox,
    }
    return (
        record
        | {
            "country": "FR",
            "subtype": "locality",
            "class": "city",
            "geometry": point(*at),
        }
        | overrides
    )


def test_top_cities_are_strictly_inside_mainland_and_ranked_by_population(spark):
    places = [
        make_place("unknown size", None),
        make_place("unnamed", 50, name=None),
        make_place("later name", 50, name="Bville"),
        make_place("twin b", 50),
        make_place("twin a", 50),
        make_place("on the border", 900, at=(0.0, 46.0)),
        make_place("in the enclave", 900, at=(3.5, 46.5)),
        make_place("lower case", 900, country="fr"),
        make_place("no envelope", 900, bbox=None),
        make_place("no point", 900, geometry=None),
    ]
    mainland = polygon(box(0, 45, 5, 49), box(3, 46, 4, 47))
    island = polygon(box(-9, 0, 9, 80))
    mask = cities.get_first_feature(
        make_df(spark, "fid bigint, geom binary", [(5, island), (2, mainland)])
    )
    top_cities_df = cities.get_top_cities(
        cities.inland_places(make_df(spark, SCHEMAS["places"], places), mask)
    )
    assert [row.place_id for row in top_cities_df.collect()] == [
        "twin a",
        "twin b",
        "later name",
        "unnamed",
        "unknown size",
    ]


def test_zone_is_a_32_vertex_polygon_not_a_circle(spark):
    def make_triangle(distance_m, angle):
        tip = 700_000 + distance_m * math.cos(angle), 6_600_000 + distance_m * math.sin(
            angle
        )
        return polygon(ring((700_000, 6_600_000), tip, (700_000, 6_600_010)))

    geometries = {
        "to a corner": make_triangle(5000, 0),
        "short of a side": make_triangle(4975, math.pi / 32),
        "past a side": make_triangle(4977, -math.pi / 32),
        "empty": polygon(),
        "missing": None,
    }
    parcels_df = make_df(
        spark, "parcel_id string, geom binary", [*geometries.items()] * 2
    )
    centre_df = make_df(
        spark, "place_id string, lon double, lat double", [("origin", 3.0, 46.5)]
    )
    parcel_counts = cities.count_parcels_in_zones(
        parcels_df, centre_df, ["place_id"]
    ).collect()
    assert {row.parcel_id: row.n for row in parcel_counts} == {
        "to a corner": 2,
        "short of a side": 2,
    }


def test_block_aggregation_reduces_join_rows_and_preserves_town_medians(spark):
    rng, parcels, sales = random.Random(1), [], []
    for i in range(6000):
        x = rng.gauss(700_000, 1500)
        y = rng.gauss(6_600_000, 1500)
        side = rng.choice([20] * 999 + [3000])
        parcels += [(str(i), polygon(box(x, y, x + side, y + side)))] * rng.choice(
            [1, 1, 2]
        )
        sales += [
            (str(i), rng.choice(["Maison", "Appartement"]), rng.randint(100, 9000))
        ] * (i % 3)
    towns = [(str(i), rng.gauss(3, 0.03), rng.gauss(46.5, 0.02)) for i in range(40)]
    sales = make_df(
        spark, "parcel_id string, property_type string, price_m2 int", sales
    )
    parcels = make_df(spark, "parcel_id string, geom binary", [*parcels, ("1", None)])
    towns = make_df(spark, "place_id string, lon double, lat double", towns)

    pairs_df = cities.count_parcels_in_zones(parcels, towns, ["place_id"])
    assert_rows_match(
        cities.town_medians(sales, parcels, towns),
        cities.compute_zone_medians(sales, pairs_df, ["place_id"]),
        "place_id",
    )
    assert (
        cities.find_units_in_zones(cities.assign_parcel_blocks(parcels), towns).count()
        < pairs_df.count() / 8
    )


def test_town_medians_avoid_pricing_and_shuffling_interior_parcels_individually(
    spark, shuffled_by
):
    corners = [
        (699_000 + 40 * (i % 50), 6_599_000 + 40 * (i // 50)) for i in range(2500)
    ]
    parcels = [
        (str(i), polygon(box(x, y, x + 20, y + 20))) for i, (x, y) in enumerate(corners)
    ]
    sales = [(str(i), "Maison", 1000 + i % 3) for i in range(len(corners))]
    sales = make_df(
        spark, "parcel_id string, property_type string, price_m2 int", sales
    )
    parcels = make_df(spark, "parcel_id string, geom binary", parcels)
    town_df = make_df(
        spark, "place_id string, lon double, lat double", [("origin", 3.0, 46.5)]
    )
    assert (
        0
        < shuffled_by(lambda: cities.town_medians(sales, parcels, town_df))["rows"]
        < 18 * len(corners)
    )


@pytest.mark.parametrize("threshold", ["10MB", "-1"], ids=["broadcast", "shuffle"])
def test_town_medians_count_duplicates_and_skip_missing_ids_and_geometries(
    spark, configure, threshold
):
    def make_parcel(x_offset):
        return polygon(
            box(700_000 + x_offset, 6_600_000, 700_010 + x_offset, 6_600_010)
        )

    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    parcels = [("twice", make_parcel(0))] * 2 + [
        ("redrawn", make_parcel(4980)),
        ("redrawn", make_parcel(4995)),
        ("twin", make_parcel(4980)),
    ]
    parcels += [(None, make_parcel(0)), ("missing", None), ("empty", polygon())]
    sales = [("twice", "Maison", 1000)] * 2 + [
        ("redrawn", "Appartement", 3000),
        ("twin", "Appartement", 4001),
    ]
    sales += [
        (parcel_id, "Maison", 9000)
        for parcel_id in (None, "missing", "empty", "unknown")
    ]
    towns = [("origin", 3.0, 46.5), ("far", 5.0, 44.0), ("nowhere", None, None)]
    medians_df = cities.town_medians(
        make_df(spark, "parcel_id string, property_type string, price_m2 int", sales),
        make_df(spark, "parcel_id string, geom binary", parcels),
        make_df(spark, "place_id string, lon double, lat double", towns),
    )
    assert list(map(tuple, medians_df.collect())) == [
        ("origin", 6, 1000.0, 1000.0, 3500.5)
    ]


def test_monthly_trailing_medians_include_sales_up_to_364_days_old(spark):
    sale_dates = [
        datetime.date(2023, 3, 1),
        datetime.date(2023, 3, 2),
        datetime.date(2023, 3, 3),
        datetime.date(2019, 1, 1),
    ]
    schema = "sale int, transaction_date date, property_type string, price_m2 int"
    sales_df = make_df(
        spark,
        schema,
        [(i, sale_date, "Maison", 1000) for i, sale_date in enumerate(sale_dates)],
    )
    medians_df = cities.compute_monthly_trailing_medians(
        sales_df, ["sale"], datetime.date(2022, 1, 1), datetime.date(2026, 1, 1)
    )
    months = [
        datetime.date(year, month, 1)
        for year in (2022, 2023, 2024)
        for month in range(1, 13)
    ]
    expected = {
        (i, month)
        for i, sale_date in enumerate(sale_dates)
        for month in months
        if 0 <= (month - sale_date).days <= 364
    }
    assert index_by_key(medians_df, "sale", "as_of").keys() == expected


def test_joins_buildings_to_parcels_and_selects_main_building(spark):
    groups = [
        ("a", None, None, 0, 1990, "A", "Résidentiel individuel"),
        ("c", None, 80.0, None, 1990, "a", "Individuel"),
        ("b", None, 80.0, None, None, "G", None),
        ("d", None, 10.0, None, None, None, None),
        ("unlinked", None, 999.0, None, None, None, None),
    ]
    links = [
        ("a", "p"),
        ("a", "p"),
        ("a", "q"),
        ("a", "lost"),
        ("b", "p"),
        ("c", "p"),
        ("d", None),
        ("ghost", "p"),
    ]
    tables = make_df(spark, SCHEMAS["building_groups"], groups), make_df(
        spark, SCHEMAS["building_parcels"], links
    )
    parcels_df = make_df(
        spark,
        "parcel_id string, land_area_sqm bigint",
        [("p", 100), ("p", 300), ("q", 300), (None, 9)],
    )
    actual = {
        row[0]: row[3:]
        for row in buildings.join_building_parcels(*tables, parcels_df).collect()
    }
    assert actual == {
        "a": (600, 0, 6, 1),
        "b": (300, None, 0, 0),
        "c": (300, 1990, 3, 0),
        "d": (None, None, 3, 0),
    }
    assert {
        row[0]: row[1] for row in buildings.select_main_buildings(*tables).collect()
    } == {"p": "b", "q": "a", "lost": "a"}
