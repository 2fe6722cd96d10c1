"""Build web map outputs from area price estimates: zoom layers, tiles, colours and labels."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotworth.functions import outlines, styling, vector_tiles
from plotworth.functions.parsing import round_to_euros
from plotworth.functions.prices import ESTIMATE_COLUMNS
from plotworth.geometry.projections import DEGREES, EQUATOR_RADIUS, WEB_MERCATOR
from plotworth.operators.areas import AREA_KEY, get_level_setting
from plotworth.operators.columns import with_computed_columns
from plotworth.operators.layers import repair_layer, reproject_layer, simplify_layer
from plotworth.operators.numbering import assign_row_ids
from plotworth.staging import materialize_with_metrics

TILE_KEY = ["z", "x", "y"]
LAYER_NAME = "prices"
TILE_PROPERTIES = ("id", "name", *ESTIMATE_COLUMNS.values())
# Zoom range of the simplified layers. The tolerance is 1 m at MAX_ZOOM and doubles at each lower zoom.
PYRAMID_MIN_ZOOM, MAX_ZOOM = 3, 14
WORLD_METRES = 2 * math.pi * EQUATOR_RADIUS
# Clipped pieces up to this area, in projected square metres, are dropped as slivers.
MIN_PIECE_AREA = 1.0
# Areas are first clipped to blocks of this many tiles per side, which tasks then clip to tiles independently.
TILES_PER_BLOCK = 16
PIECES_PER_TASK = 200_000


def explode_zoom_levels(areas: DataFrame, min_zoom: int = 1) -> DataFrame:
    """Return one row per area and zoom `z` at which the area's level is visible."""
    zooms = F.sequence(get_level_setting("min_zoom"), get_level_setting("max_zoom"))
    return areas.withColumn("z", F.explode(zooms)).filter(F.col("z") >= min_zoom)


def zoom_tolerance(z: Column, max_zoom: int = MAX_ZOOM, factor: int = 2) -> Column:
    """Return the simplification tolerance at zoom `z`, in projected metres."""
    return F.pow(F.lit(factor), max_zoom - z).cast("int")


def tile_side_metres(z: Column | str) -> Column:
    """Return the side length of a tile at zoom `z`, in projected metres."""
    return F.pow(F.lit(0.5), z) * WORLD_METRES


def build_zoom_layers(
    estimates: DataFrame, srid: int = WEB_MERCATOR, layer_name: str = LAYER_NAME
) -> DataFrame:
    """Build one reprojected, simplified and repaired feature per area and pyramid zoom, with an id and properties."""
    with_ids = assign_row_ids(estimates, "fid", "feature_id", ["level"])
    areas_by_zoom = explode_zoom_levels(
        reproject_layer(with_ids, DEGREES, srid), PYRAMID_MIN_ZOOM
    )
    areas_by_zoom = areas_by_zoom.withColumn("tolerance_m", zoom_tolerance(F.col("z")))
    simplified = repair_layer(simplify_layer(areas_by_zoom, F.col("tolerance_m")))

    price_columns = list(ESTIMATE_COLUMNS.values())
    features = simplified.withColumns(
        {
            "layer_index": F.lit(1),
            "layer": F.lit(layer_name),
            "feature_id": F.col("feature_id").cast("string"),
            "name": F.coalesce("name", F.lit("")),
            **{column: round_to_euros(column) for column in price_columns},
        }
    )
    properties_struct = F.struct(
        F.col("feature_id").alias("id"), "name", *price_columns
    )
    properties = F.to_json(properties_struct, {"ignoreNullFields": "false"}).alias(
        "properties"
    )
    columns = (
        "layer_index",
        "layer",
        "feature_id",
        "name",
        *price_columns,
        "tolerance_m",
    )
    return features.select("z", *AREA_KEY, *columns, properties, "geom")


def clip_areas_to_tiles(areas: DataFrame, with_outlines: bool = True) -> DataFrame:
    """Clip areas (in degrees) to the tiles in their zoom range, returning z, x, y, `piece_area` and optionally `geom`.

    Pieces are valid EPSG:3857 geometries with no tile buffer. Clipping in two steps distributes a large area
    across tasks and avoids copying its boundary to every tile. A block of a few bytes can produce hundreds
    of pieces, so the partition count for the second step is derived from the area covered.
    """
    attribute_columns = [name for name in areas.columns if name != "geom"]

    def clip_to_grid(
        geometries: DataFrame,
        tiles_per_side: int,
        split_fn: Callable[[str, Column], Column],
    ) -> DataFrame:
        pieces = split_fn("geom", tile_side_metres("z") * tiles_per_side)
        return geometries.select(*attribute_columns, "z", F.inline(pieces)).filter(
            F.col("area") > MIN_PIECE_AREA
        )

    repaired = repair_layer(reproject_layer(areas, DEGREES, WEB_MERCATOR))
    blocks = clip_to_grid(
        explode_zoom_levels(repaired), TILES_PER_BLOCK, outlines.square_pieces
    )
    blocks, metrics = materialize_with_metrics(
        blocks, n_pieces=F.sum(F.ceil(F.col("area") / tile_side_metres("z") ** 2))
    )
    n_partitions = max(
        areas.sparkSession.sparkContext.defaultParallelism,
        (metrics["n_pieces"] or 0) // PIECES_PER_TASK,
    )
    blocks = blocks.repartition(n_partitions, "z", "column", "line", "fid")
    pieces = clip_to_grid(
        blocks, 1, outlines.square_pieces if with_outlines else outlines.square_areas
    )

    with_tile_coords = pieces.selectExpr(
        "z",
        "shiftleft(1, z - 1) + column AS x",
        "shiftleft(1, z - 1) - 1 - line AS y",
        "* EXCEPT (z, column, line)",
    ).withColumnRenamed("area", "piece_area")
    in_bounds = with_tile_coords.filter(
        "least(x, y) >= 0 AND greatest(x, y) < shiftleft(1, z)"
    )
    return in_bounds.withColumns({axis: F.col(axis).cast("int") for axis in "xy"})


def encode_tiles(pieces: DataFrame, layer_name: str = LAYER_NAME) -> DataFrame:
    """Return one row per non-empty tile: the binary `tile`, `n_features` encoded and `n_dropped` as too small.

    Geometries are encoded as compact drawing commands on the tile's grid before grouping, to reduce shuffle size.
    """
    tile_size = tile_side_metres("z")
    west = F.col("x") * tile_size - WORLD_METRES / 2
    north = WORLD_METRES / 2 - F.col("y") * tile_size
    encoded = with_computed_columns(
        pieces, drawing=vector_tiles.encode_geometry("geom", west, north, tile_size)
    )
    feature = F.when(
        F.length("drawing") > 0, F.struct("fid", "drawing", *TILE_PROPERTIES)
    )
    n_dropped = F.count_if(F.length("drawing") == 0).cast("int").alias("n_dropped")
    tiles = encoded.groupBy(*TILE_KEY).agg(
        F.sort_array(F.collect_list(feature)).alias("features"), n_dropped
    )
    tile = vector_tiles.encode_tile("features", layer_name).alias("tile")
    return tiles.select(
        *TILE_KEY, F.size("features").alias("n_features"), "n_dropped", tile
    )


def compute_tile_stats(pieces: DataFrame) -> DataFrame:
    """Compute the feature counts, house price range and fraction of area covered for each tile."""
    return pieces.groupBy(*TILE_KEY).agg(
        F.count("*").alias("n_features"),
        F.count("price_estimate").alias("n_priced"),
        F.min("price_estimate").alias("min_price"),
        F.max("price_estimate").alias("max_price"),
        (F.sum("piece_area") / tile_side_metres("z") ** 2).alias("covered_share"),
    )


def find_changed_tiles(areas: DataFrame) -> DataFrame:
    """Return the tiles that overlap an area flagged as `changed`, with their changed and total area counts."""
    tiles = clip_areas_to_tiles(
        areas.select(*AREA_KEY, "changed", "geom"), with_outlines=False
    ).groupBy(*TILE_KEY)
    counts = tiles.agg(
        F.count_if("changed").alias("n_changed"), F.count("*").alias("n_features")
    )
    return counts.filter(F.col("n_changed") > 0)


def build_choropleth_style(estimates: DataFrame) -> DataFrame:
    """Compute each area's fill colour from its house price, and its opacity at every zoom where it is visible."""
    colored = estimates.withColumns(styling.fill_channels("price_estimate"))
    colored = colored.withColumn("color", styling.hex_color("red", "green", "blue"))
    opacity = styling.interpolate(F.col("z"), styling.OPACITY_STOPS).alias("opacity")
    return explode_zoom_levels(colored).select(
        *AREA_KEY, "z", *styling.CHANNELS, opacity, "color"
    )


def format_popup_labels(estimates: DataFrame) -> DataFrame:
    """Return each area's name and both price estimates, formatted for the map popup."""
    labels = [
        styling.format_price_label(F.col(column)).alias(
            f"label_{property_type.lower()}"
        )
        for property_type, column in ESTIMATE_COLUMNS.items()
    ]
    return estimates.select(*AREA_KEY, "name", *labels)
