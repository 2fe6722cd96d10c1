"""Read and write GeoJSON features with polygon or multipolygon geometry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotworth.functions.outlines import (
    COORDINATES_SCHEMA,
    from_coordinates,
    to_coordinates,
)
from plotworth.sources.tables import source_file_name

AREA_PROPERTIES = "code string, nom string"


def _feature_schema(properties: str) -> str:
    # The nesting depth of the coordinates depends on the geometry type, so read them as a string first.
    geometry = "type string, coordinates string"
    return f"struct<id string, properties struct<{properties}>, geometry struct<{geometry}>>"


def _flatten_features(features: DataFrame) -> DataFrame:
    """Replace the `feature` struct with its properties, `geometry_type` and a WKB `geom` column."""
    geometry_type = F.col("feature.geometry.type")
    coords_json = F.col("feature.geometry.coordinates")
    polygons_json = F.when(geometry_type == "MultiPolygon", coords_json).when(
        geometry_type == "Polygon", F.format_string("[%s]", coords_json)
    )
    polygons = F.from_json(polygons_json, COORDINATES_SCHEMA)
    return features.select(
        "*",
        "feature.properties.*",
        geometry_type.alias("geometry_type"),
        from_coordinates(polygons, geometry_type == "MultiPolygon").alias("geom"),
    ).drop("feature")


def parse_features(df: DataFrame, properties: str = AREA_PROPERTIES) -> DataFrame:
    """Parse the `feature` column, which holds one GeoJSON feature string per row."""
    return _flatten_features(
        df.withColumn("feature", F.from_json("feature", _feature_schema(properties)))
    )


def scan_geojson(
    spark: SparkSession, path: str, properties: str = AREA_PROPERTIES
) -> DataFrame:
    """Read the FeatureCollection files at `path` into one row per feature, with its id as `fid`.

    `layer` is the file name without its extension. A collection is a single JSON value and is not splittable,
    so one task explodes each file into features, which are then repartitioned for parsing. Supply a
    multi-gigabyte layer as several files, or as newline-delimited GeoJSON.
    """
    schema = f"features array<{_feature_schema(properties)}>"
    collections = spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")
    layer_name = F.regexp_replace(source_file_name(), r"\.[^.]*\z", "")
    features = collections.select(
        layer_name.alias("layer"), F.explode("features").alias("feature")
    )
    features = features.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return _flatten_features(
        features.withColumn("fid", F.col("feature.id").try_cast("bigint"))
    )


def scan_geojson_lines(
    spark: SparkSession,
    path: str,
    properties: str = AREA_PROPERTIES,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read splittable, newline-delimited GeoJSON files, with their partition columns as strings."""
    schema = ", ".join(f"{name} string" for name in ("feature", *partition_by))
    return parse_features(spark.read.schema(schema).text(path), properties)


def write_geojson_lines(
    layer: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a layer with coordinates in degrees as newline-delimited GeoJSON, with its other columns as properties."""
    properties = F.struct(
        *(name for name in layer.columns if name not in ("geom", *partition_by))
    )
    multipolygon = F.expr(
        "to_json(struct('MultiPolygon' AS type, geom.polygons AS coordinates))"
    )
    polygon = F.expr(
        "to_json(struct('Polygon' AS type, geom.polygons[0] AS coordinates))"
    )
    geometry = (
        F.when(F.col("geom").isNull(), "null")
        .when(F.col("geom.is_multi"), multipolygon)
        .otherwise(polygon)
    )
    template = '{"type":"Feature","properties":%s,"geometry":%s}'
    feature = F.format_string(
        template, F.to_json(properties, {"ignoreNullFields": "false"}), geometry
    )
    lines = layer.withColumn("geom", to_coordinates("geom")).select(
        *partition_by, feature.alias("value")
    )
    lines.write.mode("overwrite").partitionBy(*partition_by).text(path)
