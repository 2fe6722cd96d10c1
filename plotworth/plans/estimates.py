"""Jobs that estimate area, shape and parcel prices from the price surface and report on the estimates."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from plotworth.functions.prices import ESTIMATE_COLUMNS, RUN_DATE
from plotworth.geometry.projections import DEGREES
from plotworth.operators import area_reports, estimates, surface, world_grid
from plotworth.operators.areas import (
    AREA_KEY,
    LEVEL_RESOLUTIONS,
    LEVELS,
    extract_cadastre_areas,
)
from plotworth.operators.buildings import extract_commune_incomes
from plotworth.operators.cells import CELL_KEY
from plotworth.operators.cover import cover_polygons
from plotworth.operators.sales import filter_trailing_days
from plotworth.plans.steps import PRICED_AREA_COLUMNS, InputTables, resolve_output_dir
from plotworth.session import run_concurrently
from plotworth.sources.layers import write_layer
from plotworth.staging import checkpointed, prepare_lookup

HISTORY_YEARS = 5


def _load_areas_and_surface(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    inputs = InputTables(spark, data_dir)
    return run_concurrently(
        spark,
        lambda: checkpointed(inputs.areas()),
        lambda: checkpointed(inputs.surface()),
    )


def _estimate_cadastre_level(
    inputs: InputTables, level: str, *extra_cols: str
) -> DataFrame:
    areas = estimates.with_level_resolution(
        extract_cadastre_areas(inputs.table("cadastre"), *extra_cols, level=level)
    )
    return estimates.with_estimates(
        areas, inputs.area_cells(areas, ["fid"], [LEVELS[level].res]), ["fid"]
    )


def estimate_all_levels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write house and apartment prices per square metre for every area at all six levels."""
    path = f"{resolve_output_dir(spark, out_dir)}/estimates"
    return write_layer(
        InputTables(spark, data_dir).priced_areas(), path, DEGREES, ["level"]
    )


def estimate_levels_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate area prices, falling back to ancestors of empty cells so areas with sparse sales get a price."""
    areas, cells = _load_areas_and_surface(spark, data_dir)
    priced = estimates.estimate_areas(
        estimates.with_level_resolution(areas), cells, AREA_KEY, fallback=True
    )
    return priced.select(
        *PRICED_AREA_COLUMNS, "ancestors_maison", "ancestors_appartement"
    )


def estimate_levels_h3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate area prices from the H3 price surface, for comparison with other H3-based tools."""
    inputs = InputTables(spark, data_dir)
    areas, cells = run_concurrently(
        spark,
        lambda: checkpointed(inputs.areas()),
        lambda: prepare_lookup(
            world_grid.compute_h3_price_surface(inputs.counted_sales())
        ),
    )
    cover = world_grid.cover_polygons_h3(
        estimates.with_level_resolution(areas), AREA_KEY
    )
    return estimates.with_estimates(
        areas, cover.join(cells, ["res", "cell"]), AREA_KEY
    ).select(*PRICED_AREA_COLUMNS)


def estimate_shapes_h3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prices for each user-drawn shape on H3 cells, with and without ancestor fallback."""
    inputs = InputTables(spark, data_dir)
    cell_values = world_grid.compute_h3_price_surface(inputs.counted_sales())
    cells = world_grid.apply_h3_ancestor_fallback(
        inputs.shapes(), cell_values, ["shape_id"]
    )
    return estimates.with_direct_and_fallback_estimates(
        inputs.shapes().drop("geom"), cells, ["shape_id"]
    )


def estimate_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per level, how many areas have an estimate and how much ancestor fallback changes the estimates."""
    return estimates.compute_coverage_by_level(
        *_load_areas_and_surface(spark, data_dir)
    )


def cover_areas_with_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that each area overlaps, with the fraction of each cell covered."""
    return cover_polygons(
        estimates.with_level_resolution(InputTables(spark, data_dir).areas()), AREA_KEY
    )


def shape_cell_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priced cells that contribute to each shape's estimate, with their overlap fractions."""
    inputs = InputTables(spark, data_dir)
    cells = inputs.area_cells(inputs.shapes(), ["shape_id"])
    return cells.select(
        "shape_id", *CELL_KEY, "property_type", "price_m2", "tx_count", "w_isect"
    )


def estimate_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prices for each user-drawn shape at its requested resolution."""
    inputs = InputTables(spark, data_dir)
    priced = estimates.with_estimates(
        inputs.shapes(), shape_cell_values(spark, data_dir), ["shape_id"]
    )
    return priced.select(
        "shape_id",
        "title",
        "res",
        *ESTIMATE_COLUMNS.values(),
        "cells_maison",
        "cells_appartement",
    )


def estimate_parcel_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prices for every parcel, sold or not, from the finest priced cells that contain it."""
    inputs = InputTables(spark, data_dir)
    points = checkpointed(inputs.parcel_points())
    cells = surface.compute_price_surface(
        surface.materialise_located_sales(
            surface.join_sales_distinct_points(inputs.sales(), points)
        )
    )
    return estimates.estimate_points(points, cells)


def rank_most_expensive_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most expensive sections in each department, separately for houses and apartments."""
    sections = _estimate_cadastre_level(
        InputTables(spark, data_dir), "section", "departement"
    )
    return area_reports.rank_by_price(sections, "departement")


def commune_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many square metres the median annual income buys in each commune."""
    inputs = InputTables(spark, data_dir)
    communes = _estimate_cadastre_level(inputs, "commune").select(
        "fid", "id", "name", *ESTIMATE_COLUMNS.values()
    )
    return area_reports.compute_affordability(
        communes, extract_commune_incomes(inputs.table("income_stats"))
    )


def compare_estimates_with_medians(
    spark: SparkSession, data_dir: str, run_date: datetime.date = RUN_DATE
) -> DataFrame:
    """Compare each area's estimate with its trailing-year median sale price."""
    inputs = InputTables(spark, data_dir)
    (areas, cover), located_sales = run_concurrently(
        spark,
        inputs.covered_areas,
        lambda: surface.materialise_located_sales(inputs.counted_sales(), "lon", "lat"),
    )
    cells, medians = run_concurrently(
        spark,
        lambda: prepare_lookup(
            surface.compute_price_surface(located_sales, LEVEL_RESOLUTIONS)
        ),
        lambda: area_reports.compute_area_medians(
            areas, filter_trailing_days(located_sales, run_date)
        ),
    )
    priced = estimates.with_estimates(
        areas, estimates.lookup_cell_values(cover, cells), AREA_KEY
    )
    return area_reports.compare_with_estimates(medians, priced)


def area_price_history(
    spark: SparkSession, data_dir: str, run_date: datetime.date = RUN_DATE
) -> DataFrame:
    """Estimate area prices as of 1 January for each of the last five years, with the year-over-year change."""
    inputs = InputTables(spark, data_dir)
    as_of_dates = [
        datetime.date(run_date.year - offset, 1, 1) for offset in range(HISTORY_YEARS)
    ]

    def compute_yearly_surfaces() -> DataFrame:
        sales_as_of = area_reports.expand_sales_as_of(
            inputs.placed_sales(), as_of_dates
        )
        return prepare_lookup(
            surface.compute_price_surface(sales_as_of, LEVEL_RESOLUTIONS, by=["as_of"])
        )

    (areas, cover), surfaces = run_concurrently(
        spark, inputs.covered_areas, compute_yearly_surfaces
    )
    return area_reports.compute_price_history(
        cover.join(prepare_lookup(areas.select(AREA_KEY)), AREA_KEY, "left_semi"),
        surfaces,
    )
