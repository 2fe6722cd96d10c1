"""Jobs that build a web map from the priced areas and answer map queries."""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotworth.functions.outlines import BOX_FIELDS
from plotworth.functions.prices import ESTIMATE_COLUMNS, RUN_DATE
from plotworth.functions.vector_tiles import feature_count
from plotworth.geometry.projections import WEB_MERCATOR
from plotworth.operators import map_lookup, tiles
from plotworth.operators.layers import with_measures
from plotworth.operators.nearest import comparable_sales
from plotworth.plans.estimates import estimate_all_levels
from plotworth.plans.steps import InputTables, resolve_output_dir
from plotworth.sources.geojson import scan_geojson_lines, write_geojson_lines
from plotworth.sources.layers import Window, read_layer, write_layer
from plotworth.sources.tables import write_table
from plotworth.sources.tile_archive import read_tile_archive, write_tile_archive
from plotworth.sources.tile_set import write_tile_set
from plotworth.staging import checkpointed

CENTRAL_BBOX = Window(xmin=0.0, ymin=45.0, xmax=5.0, ymax=49.0)
TILE_FIELDS = {
    name: "Number" if name in ESTIMATE_COLUMNS.values() else "String"
    for name in tiles.TILE_PROPERTIES
}

log = logging.getLogger(__name__)


def read_exported_layer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    level: str = "section",
    window: Window = CENTRAL_BBOX,
) -> DataFrame:
    """Export the priced layers, then read back the areas at `level` that intersect the bounding box `window`."""
    out_dir = resolve_output_dir(spark, out_dir)
    estimate_all_levels(spark, data_dir, out_dir)
    visible_areas = with_measures(
        read_layer(spark, f"{out_dir}/estimates", window, level=level), "n_vertices"
    )
    return visible_areas.select(
        "fid", *tiles.TILE_PROPERTIES, "srid", "n_vertices", *BOX_FIELDS, "geom"
    )


def export_geojson_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the priced layers as line-delimited GeoJSON for GIS tools and tilers, then read them back."""
    priced_areas = InputTables(spark, data_dir).priced_areas()
    path = f"{resolve_output_dir(spark, out_dir)}/geojson"
    write_geojson_lines(priced_areas, path, ["level"])
    properties_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in priced_areas.drop("level", "geom").dtypes
    )
    return scan_geojson_lines(spark, path, properties_schema, ["level"]).select(
        priced_areas.columns
    )


def build_zoom_pyramid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a simplified map layer of priced areas for each zoom level from 3 to 14."""
    out_dir = resolve_output_dir(spark, out_dir)
    pyramid = tiles.build_zoom_layers(estimate_all_levels(spark, data_dir, out_dir))
    return write_layer(pyramid, f"{out_dir}/zoom_layers", WEB_MERCATOR, ["z"])


def store_tile_pieces(estimates: DataFrame, path: str) -> DataFrame:
    """Clip priced areas to tiles and write the features, partitioned by zoom level."""
    clipped = tiles.clip_areas_to_tiles(estimates).withColumn(
        "layer", F.lit(tiles.LAYER_NAME)
    )
    columns = (
        *tiles.TILE_KEY,
        "fid",
        "layer",
        "level",
        *tiles.TILE_PROPERTIES,
        "piece_area",
        "geom",
    )
    return write_table(
        clipped.select(*columns, F.lit(WEB_MERCATOR).alias("srid")), path, ["z"]
    ).drop("srid")


def cut_tiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clip each priced area to the tiles in its zoom range and write the result, for zoom levels 1 to 14."""
    out_dir = resolve_output_dir(spark, out_dir)
    return store_tile_pieces(
        estimate_all_levels(spark, data_dir, out_dir), f"{out_dir}/tiles"
    )


def encode_vector_tiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode the vector tiles and write them both as a table and as files for a web server."""
    out_dir = resolve_output_dir(spark, out_dir)
    clipped = tiles.clip_areas_to_tiles(InputTables(spark, data_dir).priced_areas())
    encoded = write_table(tiles.encode_tiles(clipped), f"{out_dir}/vector_tiles", ["z"])
    tile_count = write_tile_set(
        encoded, f"{out_dir}/tile_set", tiles.LAYER_NAME, TILE_FIELDS
    )
    log.info("%d vector tiles published in %s/tile_set", tile_count, out_dir)
    return encoded


def build_tile_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all vector tiles to a single PMTiles archive for the web map, then read them back."""
    path = f"{resolve_output_dir(spark, out_dir)}/{tiles.LAYER_NAME}.pmtiles"
    encoded = tiles.encode_tiles(
        tiles.clip_areas_to_tiles(InputTables(spark, data_dir).priced_areas())
    )
    write_tile_archive(encoded, path, tiles.LAYER_NAME, TILE_FIELDS)
    archived_tiles = read_tile_archive(spark, path).withColumn(
        "n_features", feature_count("tile")
    )
    return archived_tiles.select(
        *tiles.TILE_KEY, "tile_id", "n_features", "byte_offset", "byte_length", "tile"
    )


def build_tile_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-tile statistics to detect overloaded and blank tiles before publishing."""
    return tiles.compute_tile_stats(
        tiles.clip_areas_to_tiles(
            InputTables(spark, data_dir).priced_areas(), with_outlines=False
        )
    )


def build_choropleth_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's fill colour and its opacity at every zoom level where it is visible."""
    return tiles.build_choropleth_style(InputTables(spark, data_dir).priced_areas())


def format_price_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each area's two price estimates as map popup text."""
    return tiles.format_popup_labels(InputTables(spark, data_dir).priced_areas())


def lookup_prices_at_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the area visible at each map probe's location and zoom level, along with its prices."""
    inputs = InputTables(spark, data_dir)
    priced_areas = checkpointed(inputs.priced_areas())
    matches = map_lookup.find_containing_areas(
        inputs.table("map_probes"), map_lookup.index_visible_areas(priced_areas)
    )
    return map_lookup.with_area_details(matches, priced_areas)


def highlight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each map probe, return all features with the same id as the area containing it."""
    inputs = InputTables(spark, data_dir)
    areas = checkpointed(inputs.areas())
    matches = map_lookup.find_containing_areas(
        inputs.table("map_probes"), map_lookup.index_visible_areas(areas)
    )
    return map_lookup.get_highlighted_features(matches, areas)


def nearest_comparable_sales(
    spark: SparkSession, data_dir: str, run_date: datetime.date = RUN_DATE
) -> DataFrame:
    """For each map probe, return the latest sale of each of the five nearest recently sold parcels within 1 km."""
    inputs = InputTables(spark, data_dir)
    return comparable_sales(
        inputs.table("map_probes"),
        inputs.recent_sales(run_date),
        inputs.parcel_points(),
    )
