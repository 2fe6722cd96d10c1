"""Jobs that build, analyse and backtest the hex grid price surface."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotworth.functions.hexgrid import cell_id
from plotworth.functions.outlines import BOX_FIELDS
from plotworth.functions.prices import RUN_DATE, decay_weight
from plotworth.functions.world_cells import h3_cell_geometry
from plotworth.geometry.projections import DEGREES
from plotworth.operators import (
    backtest,
    cells,
    neighbours,
    summaries,
    surface,
    world_grid,
)
from plotworth.operators.cells import CELL_KEY
from plotworth.operators.columns import with_struct_fields
from plotworth.operators.layers import with_measures
from plotworth.plans.steps import InputTables, resolve_output_dir
from plotworth.sources.layers import write_layer
from plotworth.sources.tables import write_table

_ERROR_METRICS = "n_predicted", "mean_abs_error", "bias_ratio"


def index_parcel_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hex cell containing each parcel's interior point at every resolution."""
    points = (
        InputTables(spark, data_dir).parcel_points().filter(F.col("lon").isNotNull())
    )
    indexed = cells.index_points(cells.project_points(points))
    return indexed.select(
        "fid", "parcel_id", *CELL_KEY, cell_id(*map(F.col, CELL_KEY)).alias("cell")
    )


def cell_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the coarser-resolution ancestors of each cell that contains a parcel."""
    return cells.explode_cell_ancestors(
        index_parcel_cells(spark, data_dir).select(CELL_KEY).distinct()
    )


def locate_sales(
    spark: SparkSession, data_dir: str, run_date: datetime.date = RUN_DATE
) -> DataFrame:
    """Join each cleaned sale to its parcel's interior point and add its recency weight."""
    located = (
        InputTables(spark, data_dir)
        .located_sales()
        .withColumn("weight", decay_weight("transaction_date", run_date))
    )
    sale_columns = "parcel_id", "transaction_date", "price_m2", "property_type"
    return located.select("record_id", "fid", *sale_columns, "lon", "lat", "weight")


def build_cell_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the recency-weighted price per square metre of each cell with sales, excluding outliers."""
    path = f"{resolve_output_dir(spark, out_dir)}/cell_values"
    return write_table(InputTables(spark, data_dir).surface(), path, ["res"])


def cell_price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 5th and 95th price percentiles of each cell with sales."""
    return surface.unpack_cells(
        surface.cell_bounds(
            surface.index_sales(InputTables(spark, data_dir).counted_sales())
        )
    )


def trimmed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales excluded from the surface as outliers at each resolution, with the bounds applied."""
    inputs = InputTables(spark, data_dir)
    located = surface.join_sales_parcels(
        inputs.sales(), cells.project_points(inputs.parcel_points())
    )
    indexed = surface.index_sales(
        surface.materialise_located_sales(located, "record_id", "fid")
    )
    outliers = surface.find_outliers(indexed, surface.build_bounds_lookup(indexed))
    return outliers.select("record_id", "fid", "res", "price_m2", "p5", "p95", "reason")


def export_cell_polygons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the surface as a map layer of hexagons with house and apartment prices, partitioned by resolution."""
    cell_prices = surface.pivot_property_types(InputTables(spark, data_dir).surface())
    polygons = with_measures(cells.with_cell_polygons(cell_prices), *BOX_FIELDS)
    layer = polygons.select(
        *cell_prices.columns, "lon", "lat", *BOX_FIELDS, "area_m2", "geom"
    )
    return write_layer(
        layer, f"{resolve_output_dir(spark, out_dir)}/cell_polygons", DEGREES, ["res"]
    )


def index_sales_by_h3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each located sale's H3 cell id at every resolution, as both an integer and a string."""
    located = (
        InputTables(spark, data_dir)
        .located_sales()
        .select("record_id", "fid", "lon", "lat")
    )
    return world_grid.index_points_h3(located).withColumn(
        "h3", world_grid.h3_to_string("cell")
    )


def build_h3_cell_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the H3 price surface, for tools that use H3 cell ids as a join key."""
    located = InputTables(spark, data_dir).counted_sales()
    cell_values = world_grid.compute_h3_price_surface(located).withColumn(
        "h3", world_grid.h3_to_string("cell")
    )
    return write_table(
        cell_values, f"{resolve_output_dir(spark, out_dir)}/world_cell_values", ["res"]
    )


def export_h3_cell_polygons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the H3 surface as a map layer with both prices and exact cell boundaries and areas, partitioned by resolution."""
    cell_values = world_grid.compute_h3_price_surface(
        InputTables(spark, data_dir).counted_sales()
    )
    cell_values = cell_values.withColumn("cell_hex", world_grid.h3_to_string("cell"))
    cell_prices = surface.pivot_property_types(cell_values, ["res", "cell", "cell_hex"])
    polygons = with_measures(
        with_struct_fields(cell_prices, h3_cell_geometry("cell")),
        "n_vertices",
        *BOX_FIELDS,
    )
    layer = polygons.select(
        *cell_prices.columns, "lon", "lat", "n_vertices", *BOX_FIELDS, "area_m2", "geom"
    )
    return write_layer(
        layer,
        f"{resolve_output_dir(spark, out_dir)}/world_cell_polygons",
        DEGREES,
        ["res"],
    )


def fill_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the sparse surface by propagating prices up to five cells outward."""
    return neighbours.fill_gaps(
        InputTables(spark, data_dir).surface(resolutions=[neighbours.FILL_RES])
    )


def expensive_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent high-price cells into zones, regardless of administrative boundaries."""
    return neighbours.find_expensive_zones(
        InputTables(spark, data_dir).surface(resolutions=[neighbours.ZONE_RES])
    )


def adaptive_price_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median prices on an adaptive grid: fine where sales are dense and coarse where they are sparse."""
    return summaries.adaptive_cells(InputTables(spark, data_dir).counted_sales())


def approx_cell_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate outlier bounds per cell, for quick previews."""
    return summaries.approximate_bounds(InputTables(spark, data_dir).counted_sales())


def approx_parcels_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the distinct count of parcels sold per cell, to detect prices based on small samples."""
    inputs = InputTables(spark, data_dir)
    return summaries.approximate_parcel_counts(inputs.sales(), inputs.parcel_points())


def backtest_price_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well earlier sales predict later ones, comparing geometric and arithmetic means."""
    errors = backtest.compare_means(InputTables(spark, data_dir).placed_sales())
    return errors.select("res", "mean_kind", "property_type", "n_test", *_ERROR_METRICS)


def compare_decay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare backtest errors for no decay, a two-year half-life and a one-year half-life."""
    errors = backtest.compare_rates(InputTables(spark, data_dir).placed_sales())
    return errors.select("rate_per_100k", "res", "property_type", *_ERROR_METRICS)
