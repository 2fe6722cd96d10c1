"""Tests for the H3 jobs, checked against aggregates of the indexed sales and equal-area JTS intersections."""

import math
import statistics
from collections import Counter, defaultdict
from itertools import chain, pairwise

import numpy as np
import pytest

from plotworth.functions.world_cells import h3_cell_geometry
from plotworth.operators.world_grid import cover_polygons_h3
from plotworth.plans import estimates, surface
from plotworth.plans.steps import InputTables
from tests.support import shapes
from tests.support.atlas import ESTIMATE_COLUMN_BY_TYPE, RESOLUTION_BY_LEVEL
from tests.support.rows import assert_rows_match, index_by_key, collect_dicts


@pytest.fixture(scope="module")
def indexed(spark, data_dir, sql):
    located_sales = index_by_key(sql("FROM located_sales"), "record_id", "fid")
    rows = collect_dicts(surface.index_sales_by_h3(spark, data_dir))
    assert index_by_key(rows, "record_id", "fid", "res").keys() == {
        (*key, res) for key in located_sales for res in range(2, 9)
    }
    return [located_sales[row["record_id"], row["fid"]] | row for row in rows]


def h3_parent(cell, res):
    return cell & ~(15 << 52) | res << 52 | 8 ** (15 - res) - 1


def test_h3_cell_values_match_trimmed_weighted_geometric_mean(indexed, values):
    prices_by_cell = defaultdict(list)
    inliers = defaultdict(list)
    for sale in indexed:
        prices_by_cell[sale["cell"]].append(sale["price_m2"])
    bounds = {
        cell: np.round(np.percentile(prices, [5, 95]), 6)
        for cell, prices in prices_by_cell.items()
    }
    for sale in indexed:
        low, high = bounds.get(h3_parent(sale["cell"], max(2, sale["res"] - 2)), (1, 0))
        if low <= sale["price_m2"] <= high:
            inliers[f"{sale['cell']:x}", sale["property_type"]].append(
                (math.log(sale["price_m2"]), sale["weight"])
            )
    expected = [
        {
            "h3": cell_hex,
            "property_type": property_type,
            "price_m2": math.exp(statistics.fmean(*zip(*samples))),
            "tx_count": len(samples),
        }
        for (cell_hex, property_type), samples in inliers.items()
    ]
    assert_rows_match(values.values(), expected, "h3 property_type")


@pytest.fixture(scope="module")
def values(spark, data_dir):
    return index_by_key(
        surface.build_h3_cell_values(spark, data_dir), "cell", "property_type"
    )


@pytest.fixture(scope="module")
def exported(spark, data_dir):
    return index_by_key(surface.export_h3_cell_polygons(spark, data_dir), "cell")


def project_to_equal_area(polygons):
    """Densify polygon edges linearly in lon/lat, then project them to the equal-area plane."""

    def densify(ring):
        edge_points = (
            np.linspace(a, b, int(math.dist(a, b) / 0.02) + 2)[:-1].tolist()
            for a, b in pairwise(ring)
        )
        return [*chain.from_iterable(edge_points), ring[-1]]

    return shapes.reproject(
        [list(map(densify, rings)) for rings in polygons], shapes.to_plane
    )


class ProjectedCells:
    """H3 cell boundaries projected to the equal-area plane for computing intersections with JTS."""

    def __init__(self, rows, jts):
        self.jts, self.by_res = jts, defaultdict(list)
        for row in rows:
            lon, lat = np.radians(shapes.vertices(shapes.decode(row["geom"]))).T
            vertices = np.column_stack(
                [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
            )
            n_steps = 2 ** max(0, 7 - row["res"])
            x, y, z = np.concatenate(
                [
                    np.linspace(a, b, n_steps, endpoint=False)
                    for a, b in pairwise(vertices)
                ]
            ).T
            arc_points = zip(
                np.degrees(np.atan2(y, x)), np.degrees(np.atan2(z, np.hypot(x, y)))
            )
            cell_geom = shapes.reproject([[shapes.ring(*arc_points)]], shapes.to_plane)
            self.by_res[row["res"]].append(
                (row["cell"], shapes.envelope(cell_geom), cell_geom)
            )

    def shares(self, feature, res):
        coverage = Counter()
        for rings in project_to_equal_area(feature.usable):
            bbox = shapes.envelope([rings])
            for cell, cell_bbox, cell_geom in self.by_res[res]:
                if shapes.envelopes_intersect(bbox, cell_bbox):
                    intersection = self.jts.geometry([rings]).intersection(
                        self.jts.geometry(cell_geom)
                    )
                    coverage[cell] += intersection.getArea() / shapes.area(cell_geom)
        return {
            cell: fraction for cell, fraction in coverage.items() if fraction > 1e-9
        }


def estimate(coverage, values, property_type):
    priced_cells = [
        (values[cell, property_type], fraction)
        for cell, fraction in coverage.items()
        if (cell, property_type) in values
    ]
    samples = [
        (math.log(row["price_m2"]), row["tx_count"] ** 0.5 * fraction)
        for row, fraction in priced_cells
    ]
    return math.exp(statistics.fmean(*zip(*samples))) if samples else None


def test_exported_cells_match_surface_values(exported, values):
    assert exported.keys() == {cell for cell, _ in values}
    for cell, row in exported.items():
        cell_values, boundary = [
            values.get((cell, property_type), {})
            for property_type in ESTIMATE_COLUMN_BY_TYPE
        ], shapes.decode(row["geom"])
        assert [row["price_maison"], row["price_appartement"]] == pytest.approx(
            [value.get("price_m2") for value in cell_values]
        )
        assert (row["cell_hex"], row["tx_count"]) == (
            f"{cell:x}",
            sum(value.get("tx_count", 0) for value in cell_values),
        )
        assert (
            row["n_vertices"] == len(shapes.vertices(boundary))
            and shapes.envelope(boundary).items() <= row.items()
        )


def test_area_estimates_aggregate_overlapping_cells(
    spark, data_dir, atlas, exported, values, jts
):
    cells = ProjectedCells(exported.values(), jts)
    expected = []
    for area in atlas.areas:
        coverage = cells.shares(area, RESOLUTION_BY_LEVEL[area.row["level"]])
        expected.append(
            area.row
            | {
                column: estimate(coverage, values, property_type)
                for property_type, column in ESTIMATE_COLUMN_BY_TYPE.items()
            }
        )
    assert_rows_match(
        estimates.estimate_levels_h3(spark, data_dir), expected, "level fid", rel=3e-4
    )


def test_shape_estimates_with_and_without_ancestor_fallback(
    spark, data_dir, atlas, exported, values, jts
):
    priced_cells = ProjectedCells(exported.values(), jts)
    expected = []
    covering_df = (
        cover_polygons_h3(InputTables(spark, data_dir).shapes(), ["shape_id"])
        .select("res", "cell")
        .distinct()
    )
    candidates = ProjectedCells(
        collect_dicts(covering_df.withColumn("geom", h3_cell_geometry("cell")["geom"])),
        jts,
    )
    cell_areas = {
        cell: shapes.area(cell_geom)
        for cells in candidates.by_res.values()
        for cell, _, cell_geom in cells
    }
    for shape in atlas.shapes:
        res, row = shape.row["res"], dict(shape.row)
        coverage, resolutions = candidates.shares(shape, res), (
            range(res, 1, -1) if res in range(2, 9) else ()
        )
        if coverage:
            covered_area = sum(
                fraction * cell_areas[cell] for cell, fraction in coverage.items()
            )
            assert covered_area == pytest.approx(
                shapes.area(project_to_equal_area(shape.usable)), rel=1e-3
            )
        priced_coverage = {
            cell: fraction
            for parent_res in resolutions
            for cell, fraction in priced_cells.shares(shape, parent_res).items()
        }
        for property_type, column in ESTIMATE_COLUMN_BY_TYPE.items():
            ancestor_chains = (
                [h3_parent(cell, parent_res) for parent_res in resolutions]
                for cell in coverage
            )
            fallback_cells = {
                next((cell for cell in cells if (cell, property_type) in values), None)
                for cells in ancestor_chains
            }
            row[column] = estimate(coverage, values, property_type)
            row[f"fallback_{property_type.lower()}"] = estimate(
                {
                    c: priced_coverage[c]
                    for c in fallback_cells & priced_coverage.keys()
                },
                values,
                property_type,
            )
        expected.append(row)
    assert_rows_match(
        estimates.estimate_shapes_h3(spark, data_dir), expected, "shape_id", rel=3e-4
    )
