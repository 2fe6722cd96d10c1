"""Geometry jobs for parcels, areas and user-drawn shapes, including spatial joins between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotworth.functions.outlines import BOX_FIELDS
from plotworth.geometry.projections import DEGREES, WEB_MERCATOR
from plotworth.operators import layers
from plotworth.operators.areas import AREA_KEY, extract_cadastre_areas
from plotworth.operators.cities import flatten_places
from plotworth.operators.containment import count_parcels
from plotworth.operators.parcels import (
    reproject_to_lon_lat,
    extract_cadastre_objects,
    simplify_parcels,
)
from plotworth.operators.spatial_join import (
    index_outlines,
    points_within,
    spatial_semi_join,
)
from plotworth.plans.steps import InputTables, resolve_output_dir
from plotworth.sources.layers import write_layer


def _read_cadastre(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        InputTables(spark, data_dir)
        .table("cadastre")
        .selectExpr("fid", "type_objet", "geometry AS geom")
    )


def build_parcels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cadastre parcels in lon/lat coordinates, simplified with a one-metre tolerance."""
    parcels = simplify_parcels(InputTables(spark, data_dir).table("cadastre"))
    count_columns = "n_polygons", "n_holes", "n_vertices"
    measured = layers.with_measures(parcels, *count_columns, *BOX_FIELDS)
    stored = write_layer(
        measured, f"{resolve_output_dir(spark, out_dir)}/parcels", DEGREES
    )
    return stored.select(*parcels.drop("geom").columns, *count_columns, "geom")


def store_areas(inputs: InputTables, out_dir: str) -> DataFrame:
    """Write the areas of all six levels with their bounding boxes."""
    stored = write_layer(
        layers.with_measures(inputs.areas(), *BOX_FIELDS),
        f"{out_dir}/areas",
        DEGREES,
        ["level"],
    )
    return stored.select(*AREA_KEY, "id", "name", *BOX_FIELDS, "geom")


def build_areas(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the country, region, department, commune, postcode and section areas, partitioned by level."""
    return store_areas(InputTables(spark, data_dir), resolve_output_dir(spark, out_dir))


def reproject_cadastre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject the full cadastre to EPSG:4326 and EPSG:3857, with bounding boxes in both."""
    objects = extract_cadastre_objects(
        InputTables(spark, data_dir).table("cadastre")
    ).select("fid", "type_objet", "geom")
    bbox_names_4326 = dict(
        zip(BOX_FIELDS, ("lon_min", "lat_min", "lon_max", "lat_max"))
    )
    bbox_names_3857 = dict(zip(BOX_FIELDS, ("x_min", "y_min", "x_max", "y_max")))
    wgs84 = layers.with_measures(
        reproject_to_lon_lat(objects), *BOX_FIELDS
    ).withColumnsRenamed(bbox_names_4326)
    mercator = layers.reproject_layer(
        wgs84.withColumn("geom_4326", F.col("geom")), DEGREES, WEB_MERCATOR
    )
    result = layers.with_measures(mercator, *BOX_FIELDS).withColumnsRenamed(
        {**bbox_names_3857, "geom": "geom_3857"}
    )
    return result.select(
        "fid",
        "type_objet",
        *bbox_names_4326.values(),
        *bbox_names_3857.values(),
        "geom_4326",
        "geom_3857",
    )


def parcel_interior_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an interior point for each parcel, even if it is concave, multipart or has holes."""
    return InputTables(spark, data_dir).parcel_points()


def check_polygon_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each cadastre geometry as missing, empty, valid or invalid."""
    return layers.flag_validity(_read_cadastre(spark, data_dir)).drop("geom")


def repair_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair invalid cadastre geometries, leaving the rest unchanged."""
    repaired = layers.repair_layer(_read_cadastre(spark, data_dir))
    return repaired.selectExpr("fid", "repaired", "area AS area_m2", "geom")


def build_shape_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode shapes into polygons and flag those usable for pricing: valid and over one square metre."""
    return layers.explode_parts(
        InputTables(spark, data_dir).shapes().select("shape_id", "geom")
    ).drop("geom")


def measure_parcel_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parcel's ellipsoidal area and its ratio to the registered land area."""
    parcels = (
        InputTables(spark, data_dir)
        .parcels()
        .select("fid", "parcel_id", "land_area_sqm", "geom")
    )
    measured = layers.with_ground_area(reproject_to_lon_lat(parcels))
    return measured.withColumn("area_ratio", F.try_divide("area_m2", "land_area_sqm"))


def join_places_to_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each gazetteer place to the areas that strictly contain it, across all six levels."""
    inputs = InputTables(spark, data_dir)
    areas = index_outlines(
        inputs.areas().selectExpr(*AREA_KEY, "id AS area_id", "geom")
    )
    places = flatten_places(inputs.table("places")).select("place_id", "lon", "lat")
    return points_within(places, areas).drop("lon", "lat")


def filter_sections_intersecting_shapes(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the sections that intersect a usable polygon of any shape."""
    inputs = InputTables(spark, data_dir)
    mask = layers.explode_parts(inputs.shapes().select("geom").distinct()).filter(
        "usable"
    )
    sections = extract_cadastre_areas(inputs.table("cadastre"), level="section")
    return spatial_semi_join(sections, ["fid"], mask).select("fid", "id", "name")


def count_parcels_within_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nearby and fully contained parcels per shape, and sum the land area of the contained ones."""
    inputs = InputTables(spark, data_dir)
    return count_parcels(
        inputs.shapes().select("shape_id", "geom"),
        reproject_to_lon_lat(inputs.parcels()),
    )
