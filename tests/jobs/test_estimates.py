"""Tests for polygon price estimation, using a brute-force reference that clips each outline to every nearby hexagon."""

import datetime
import math
import statistics
from collections import defaultdict

import numpy as np
import pytest

from plotworth.plans import estimates, surface
from tests.support import shapes
from tests.support.atlas import ESTIMATE_COLUMN_BY_TYPE, RESOLUTION_BY_LEVEL
from tests.support.rows import assert_rows_match, index_by_key, collect_dicts


def area_key(area):
    return {"level": area.row["level"], "fid": area.row["fid"]}


def cell_to_dict(cell):
    return dict(zip(("res", "q", "r"), cell))


def test_cover_areas_with_cells(spark, data_dir, atlas):
    expected = [
        area_key(area) | cell_to_dict(cell) | {"w_isect": overlap}
        for area in atlas.areas
        for cell, overlap in area.cover.items()
    ]
    assert_rows_match(
        estimates.cover_areas_with_cells(spark, data_dir), expected, "level fid q r"
    )


def test_estimate_all_levels(spark, data_dir, atlas):
    assert_rows_match(
        estimates.estimate_all_levels(spark, data_dir),
        atlas.priced.values(),
        "level fid",
        rel=1e-7,
    )


def test_estimate_levels_with_fallback(spark, data_dir, atlas):
    expected = []
    for area in atlas.areas:
        expected.append(area.row | area.estimates(atlas.surface, fallback=True))
        for property_type in ESTIMATE_COLUMN_BY_TYPE:
            cells = area.priced_cells(atlas.surface, property_type, fallback=True)
            expected[-1][f"ancestors_{property_type.lower()}"] = len(
                cells.keys() - area.cover.keys()
            )
    assert_rows_match(
        estimates.estimate_levels_with_fallback(spark, data_dir),
        expected,
        "level fid",
        rel=1e-7,
    )


def test_coverage_report(spark, data_dir, atlas):
    expected = []
    for level in RESOLUTION_BY_LEVEL:
        for property_type in ESTIMATE_COLUMN_BY_TYPE:
            estimate_pairs = [
                [
                    area.estimate(atlas.surface, property_type, fallback)
                    for fallback in (False, True)
                ]
                for area in atlas.level(level)
            ]
            ratios = [
                with_fallback / direct
                for direct, with_fallback in estimate_pairs
                if direct
            ]
            counts = {
                "n_areas": len(estimate_pairs),
                "n_direct": len(ratios),
                "n_fallback_only": sum(
                    1
                    for direct, with_fallback in estimate_pairs
                    if with_fallback and not direct
                ),
                "n_unpriced": estimate_pairs.count([None, None]),
            }
            mean_ratio = statistics.fmean(ratios) if ratios else None
            expected.append(
                {
                    "level": level,
                    "property_type": property_type,
                    **counts,
                    "mean_ratio": mean_ratio,
                }
            )
    assert_rows_match(
        estimates.estimate_coverage_report(spark, data_dir),
        expected,
        "level property_type",
        rel=1e-7,
    )


def test_shape_cell_values(spark, data_dir, atlas):
    expected = [
        {
            "shape_id": shape.row["shape_id"],
            **cell_to_dict(cell),
            "property_type": property_type,
            "w_isect": overlap,
        }
        | dict(zip(("price_m2", "tx_count"), atlas.surface[cell, property_type]))
        for shape in atlas.shapes
        for property_type in ESTIMATE_COLUMN_BY_TYPE
        for cell, overlap in shape.priced_cells(atlas.surface, property_type).items()
    ]
    assert_rows_match(
        estimates.shape_cell_values(spark, data_dir),
        expected,
        "shape_id q r property_type",
    )


def test_estimate_shapes(spark, data_dir, atlas):
    expected = [
        shape.row
        | shape.estimates(atlas.surface)
        | {
            f"cells_{property_type.lower()}": len(
                shape.priced_cells(atlas.surface, property_type)
            )
            for property_type in ESTIMATE_COLUMN_BY_TYPE
        }
        for shape in atlas.shapes
    ]
    assert_rows_match(
        estimates.estimate_shapes(spark, data_dir), expected, "shape_id", rel=1e-7
    )


def test_rank_most_expensive_sections(spark, data_dir, atlas, sql):
    cadastre_by_fid = index_by_key(sql("SELECT fid, departement FROM cadastre"), "fid")
    groups = defaultdict(list)
    for row in (atlas.priced[area] for area in atlas.level("section")):
        for property_type, column in ESTIMATE_COLUMN_BY_TYPE.items():
            if row[column]:
                groups[
                    cadastre_by_fid[row["fid"]]["departement"], property_type
                ].append((-round(row[column]), row["fid"], row["id"]))
    expected = [
        {
            "departement": code,
            "property_type": property_type,
            "price_rank": rank,
            "fid": fid,
            "id": section_id,
            "price_m2": -neg_price,
        }
        for (code, property_type), sections in groups.items()
        for rank, (neg_price, fid, section_id) in enumerate(sorted(sections)[:10], 1)
    ]
    assert_rows_match(
        estimates.rank_most_expensive_sections(spark, data_dir),
        expected,
        "departement property_type price_rank",
    )


def test_affordability(spark, data_dir, atlas, sql):
    incomes = index_by_key(
        sql(
            "SELECT commune, avg(median_income) AS income FROM commune_incomes GROUP BY 1"
        ),
        "commune",
    )
    expected = []
    for row in (atlas.priced[area] for area in atlas.level("commune")):
        income = incomes.get(row["id"], {}).get("income")
        expected.append(
            {name: value for name, value in row.items() if name != "level"}
            | {"median_income": income}
        )
        for property_type, column in ESTIMATE_COLUMN_BY_TYPE.items():
            expected[-1][f"m2_{property_type.lower()}"] = (
                None if None in (income, row[column]) else income / row[column]
            )
    assert_rows_match(
        estimates.commune_affordability(spark, data_dir), expected, "fid", rel=1e-7
    )


def test_compare_estimates_with_medians(spark, data_dir, atlas, sql):
    sale_points = sql(
        """SELECT lon, lat, property_type, list(price_m2) AS prices FROM located_sales
        WHERE transaction_date > DATE '2025-01-01' GROUP BY ALL"""
    )
    expected = []
    for area in atlas.areas:
        area_points = [
            point for point in sale_points if area.contains(point["lon"], point["lat"])
        ]
        for property_type, column in ESTIMATE_COLUMN_BY_TYPE.items():
            if prices := [
                price
                for point in area_points
                if point["property_type"] == property_type
                for price in point["prices"]
            ]:
                median = statistics.median(prices)
                estimate = atlas.priced[area][column]
                metrics = {
                    "n_sales": len(prices),
                    "median_price_m2": median,
                    "estimate": estimate,
                }
                ratio = estimate and estimate / median
                expected.append(
                    area_key(area)
                    | {"property_type": property_type, **metrics, "ratio": ratio}
                )
    assert_rows_match(
        estimates.compare_estimates_with_medians(spark, data_dir),
        expected,
        "level fid property_type",
        rel=1e-7,
    )


def compute_expected_surface(sales):
    prices_by_cell = defaultdict(list)
    inliers = defaultdict(list)
    for sale in sales:
        prices_by_cell[sale["res"], sale["q"], sale["r"]].append(sale["price_m2"])
    bounds = {
        cell: np.percentile(prices, [5, 95]).round(6)
        for cell, prices in prices_by_cell.items()
    }
    for sale in sales:
        low, high = bounds.get(
            (sale["ancestor_res"], sale["ancestor_q"], sale["ancestor_r"]), (1, 0)
        )
        if low <= sale["price_m2"] <= high:
            cell = sale["res"], sale["q"], sale["r"]
            inliers[cell, sale["property_type"]].append(
                (math.log(sale["price_m2"]), sale["weight"])
            )
    return {
        key: (math.exp(statistics.fmean(*zip(*samples))), len(samples))
        for key, samples in inliers.items()
    }


def test_history_ignores_later_sales(spark, data_dir, sql, atlas):
    rows = index_by_key(
        estimates.area_price_history(spark, data_dir),
        "level",
        "fid",
        "property_type",
        "as_of",
    )
    sales, expected = sql("FROM sale_cells"), []
    for as_of in (datetime.date(year, 1, 1) for year in range(2022, 2027)):
        surface_as_of = compute_expected_surface(
            [sale for sale in sales if sale["transaction_date"] < as_of]
        )
        expected += [
            area_key(area)
            | {"property_type": property_type, "as_of": as_of, "estimate": estimate}
            for area in atlas.areas
            for property_type in ESTIMATE_COLUMN_BY_TYPE
            if (estimate := area.estimate(surface_as_of, property_type))
        ]
    assert_rows_match(
        rows.values(), expected, "level fid property_type as_of", rel=1e-7
    )
    for (*series_key, day), row in rows.items():
        prior_year_row = rows.get((*series_key, day.replace(year=day.year - 1)))
        assert row["year_ratio"] == (
            prior_year_row
            and pytest.approx(row["estimate"] / prior_year_row["estimate"])
        )


def test_export_cell_polygons(spark, data_dir, atlas):
    rows = collect_dicts(surface.export_cell_polygons(spark, data_dir))
    assert index_by_key(rows, "res", "q", "r").keys() == {
        cell for cell, _ in atlas.surface
    }
    for row in rows:
        cell, outline = (row["res"], row["q"], row["r"]), shapes.decode(row["geom"])
        prices, counts = zip(
            *(
                atlas.surface.get((cell, property_type), (None, 0))
                for property_type in ESTIMATE_COLUMN_BY_TYPE
            )
        )
        assert (row["price_maison"], row["price_appartement"]) == pytest.approx(prices)
        assert (row["tx_count"], row["area_m2"]) == (
            sum(counts),
            shapes.cell_area(row["res"]),
        )
        assert (
            math.dist(shapes.to_plane(row["lon"], row["lat"]), shapes.centre(*cell))
            < 1e-5
        )
        vertices = shapes.vertices(shapes.reproject(outline, shapes.to_plane))
        assert (
            vertices[0] == vertices[6]
            and max(map(math.dist, vertices, shapes.hexagon(*cell))) < 1e-5
        )
        assert shapes.envelope(outline).items() <= row.items()
