"""Tests for outlier trimming, weighting and price estimation, using cases small enough to verify by hand."""

import datetime
import math
from bisect import bisect

import pytest
from pyspark.sql import functions as F

from plotworth.functions import styling
from plotworth.functions.prices import DECAY_RATE, RecencyWeighting
from plotworth.geometry.projections import plane_to_degrees
from plotworth.operators import estimates, summaries, surface
from plotworth.operators.changes import SURFACE_SCHEMA, surface_changes
from tests.support import shapes
from tests.support.rows import assert_rows_match, make_df, index_by_key, collect_dicts

LOCATED_SALE_SCHEMA = (
    "x double, y double, transaction_date date, property_type string, price_m2 int"
)
SALE_DATE = datetime.date(2025, 6, 1)


def make_sales(q, prices, sale_date=SALE_DATE, kind="Maison"):
    """Build sale rows at the centre of a coarsest-resolution cell, which is a cell centre at every resolution."""
    return [(*shapes.centre(2, q, 0), sale_date, kind, price) for price in prices]


def test_price_surface_trims_outliers_and_weights_sales_by_recency(spark):
    two_years_before = SALE_DATE - datetime.timedelta(730)
    sales = [
        *make_sales(0, [1000, 2000, 3000, 4000]),
        *make_sales(0, [50_000], kind="Appartement"),
        *make_sales(1, [1000, 2000]),
        *make_sales(2, [1234] * 6),
        *make_sales(2, [1234], datetime.date.max),
        *make_sales(3, [1000, 1000], two_years_before),
        *make_sales(3, [8000, 8000]),
    ]
    sales_df = make_df(spark, LOCATED_SALE_SCHEMA, sales)
    bounds = index_by_key(
        surface.unpack_cells(surface.cell_bounds(surface.index_sales(sales_df, [2]))),
        "q",
    )
    assert [(bounds[q]["p5"], bounds[q]["p95"]) for q in range(3)] == [
        (1200, 40_800),
        (1050, 1950),
        (1234, 1234),
    ]

    cells = collect_dicts(surface.compute_price_surface(sales_df))
    coarsest_cells = {
        row["q"]: (row["price_m2"], row["tx_count"]) for row in cells if row["res"] == 2
    }
    assert len(cells) == 7 * 3
    assert coarsest_cells[0] == (pytest.approx((2000 * 3000 * 4000) ** (1 / 3)), 3)
    assert coarsest_cells[2] == (pytest.approx(1234), 7)
    assert coarsest_cells[3] == (pytest.approx(4000, rel=1e-3), 4)
    assert_rows_match(
        surface.compute_price_surface(sales_df.repartition(3)), cells, "res q r"
    )


def test_recency_weight_ratios_are_stable_across_full_date_range(spark):
    def make_two_year_pair(end_date):
        return [(end_date - datetime.timedelta(730), 1000), (end_date, 8000)]

    era_start = datetime.date.fromordinal(RecencyWeighting().era_days)
    cases = [
        make_two_year_pair(end_date)
        for end_date in (datetime.date(3, 1, 1), era_start, datetime.date.max)
    ]
    cases += [[(datetime.date(3800, 1, 1), 1000), (datetime.date(4000, 1, 1), 4000)]]
    cases += [
        [
            (datetime.date.min, 200),
            (SALE_DATE, 300),
            (datetime.date(4000, 1, 1), 1000),
            (datetime.date.max, 4000),
        ]
    ]
    sales = [
        sale
        for q, case in enumerate(cases)
        for sale_date, price in case
        for sale in make_sales(q, [price] * 2, sale_date)
    ]
    cells = index_by_key(
        surface.compute_price_surface(make_df(spark, LOCATED_SALE_SCHEMA, sales), [2]),
        "q",
    )
    weighted_price = 1000 * 8 ** (1 / (1 + math.exp(-730 * DECAY_RATE)))
    assert [cells[q]["price_m2"] for q in range(5)] == pytest.approx(
        [weighted_price] * 3 + [4000] * 2, rel=1e-11
    )


def test_duplicate_parcel_points_weight_sales_without_join_fan_out(spark):
    schema = (
        "parcel_id string, transaction_date date, property_type string, price_m2 int"
    )
    prices_by_parcel = {"hot": range(1000, 4000), "plain": range(5000, 45_000, 2)}
    sales_df = make_df(
        spark,
        schema,
        [
            (parcel_id, SALE_DATE, "Maison", price)
            for parcel_id, prices in prices_by_parcel.items()
            for price in prices
        ],
    )
    parcel_points = [("hot", 2.0, 47.0)] * 50 + [("plain", 2.0, 47.0)]
    points_df = make_df(
        spark, "parcel_id string, lon double, lat double", parcel_points
    )
    located_df = surface.join_sales_distinct_points(sales_df, points_df)
    assert located_df.count() == sales_df.count()
    sorted_prices = sorted(
        [*prices_by_parcel["hot"]] * 50 + [*prices_by_parcel["plain"]]
    )
    for row in summaries.approximate_bounds(located_df).collect():
        ranks = [
            bisect(sorted_prices, bound) / row.n_sales for bound in (row.p5, row.p95)
        ]
        assert row.n_sales == len(sorted_prices) and ranks == pytest.approx(
            [0.05, 0.95], abs=0.005
        )


def test_sale_has_no_bounds_when_ancestor_cell_is_empty(spark):
    def is_outside_ancestor(x):
        return list(shapes.ancestors(shapes.cell_at(8, x, 900.0)))[2] != shapes.cell_at(
            6, x, 900.0
        )

    x = next(filter(is_outside_ancestor, map(float, range(0, 9000, 50))))
    indexed_df = surface.index_sales(
        make_df(spark, LOCATED_SALE_SCHEMA, [(x, 900.0, SALE_DATE, "Maison", 2000)])
    )
    assert (
        index_by_key(
            surface.find_outliers(indexed_df, surface.build_bounds_lookup(indexed_df)),
            "res",
        )[8]["reason"]
        == "no_bounds"
    )


def test_estimates_weight_by_sqrt_of_sale_count_and_fall_back_only_when_enabled(spark):
    def make_squares(*cells):
        squares = [
            [shapes.box(x - 50, y - 50, x + 50, y + 50)]
            for x, y in (shapes.centre(*cell) for cell in cells)
        ]
        return shapes.multipolygon(*shapes.reproject(squares, plane_to_degrees))

    surface_rows = [
        (8, 0, 0, "Maison", 1000.0, 4),
        (8, 1, 0, "Maison", 8000.0, 16),
        (6, 0, 0, "Appartement", 3000.0, 5),
    ]
    areas = [
        ("both", 8, make_squares((8, 0, 0), (8, 1, 0))),
        ("far", 8, make_squares((8, 900, 0))),
        ("none", 8, None),
    ]
    inputs = (
        make_df(spark, "id string, res int, geom binary", areas),
        make_df(spark, SURFACE_SCHEMA, surface_rows),
        ["id"],
    )
    columns = (
        "price_estimate",
        "price_estimate_appartement",
        "cells_appartement",
        "ancestors_appartement",
    )
    for fallback, expected in (False, [4000, None, 0, 0]), (True, [4000, 3000, 1, 1]):
        rows = index_by_key(estimates.estimate_areas(*inputs, fallback=fallback), "id")
        assert [
            rows["both"][column] and round(rows["both"][column], 4)
            for column in columns
        ] == expected
        assert [rows[key][column] for key in ("far", "none") for column in columns] == [
            None,
            None,
            0,
            0,
        ] * 2


def test_diff_surfaces_classifies_cell_changes(spark):
    def make_surface_df(*rows):
        return make_df(
            spark,
            SURFACE_SCHEMA,
            [(8, q, 0, "Maison", price, count) for q, price, count in rows],
        )

    old_df = make_surface_df((0, 100.0, 1), (1, 100.0, 1), (2, 100.0, 1), (3, 100.0, 1))
    new_df = make_surface_df(
        (0, 100.0005, 1), (1, 100.002, 1), (2, 100.0, 2), (4, 100.0, 1)
    )
    rows = index_by_key(surface_changes(old_df, new_df), "q")
    assert [rows[q]["action"] for q in range(5)] == [
        "keep",
        "update",
        "update",
        "delete",
        "insert",
    ]


def test_formats_price_colours_and_labels(spark):
    expected = {
        None: ("#000000", "N/A"),
        0.0: ("#000000", "N/A"),
        999.5: ("#228B22", "1\N{NARROW NO-BREAK SPACE}000 €"),
        3500.0: ("#FFFF00", "3\N{NARROW NO-BREAK SPACE}500 €"),
        1234568.5: (
            "#FF0000",
            "1\N{NARROW NO-BREAK SPACE}234\N{NARROW NO-BREAK SPACE}569 €",
        ),
    }
    prices_df = make_df(spark, "price double", zip(expected)).withColumns(
        styling.fill_channels("price")
    )
    styled_df = prices_df.select(
        "price",
        styling.hex_color("red", "green", "blue"),
        styling.format_price_label(F.col("price")),
    )
    assert {row[0]: row[1:] for row in styled_df.collect()} == expected
