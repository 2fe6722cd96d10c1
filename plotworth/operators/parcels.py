"""Extract and transform cadastre (land register) objects, primarily parcels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotworth.geometry.projections import DEGREES, LAMBERT_93
from plotworth.operators.layers import interior_points, reproject_layer, simplify_layer
from plotworth.staging import with_merge_hint

SIMPLIFY_METRES = 1.0


def extract_cadastre_objects(cadastre: DataFrame, *object_types: str) -> DataFrame:
    """Return the Lambert-93 cadastre rows with a `geom` column, optionally filtered by object type."""
    objects = cadastre.filter(F.col("geom_srid") == LAMBERT_93).withColumnRenamed(
        "geometry", "geom"
    )
    return (
        objects.filter(F.col("type_objet").isin(*object_types))
        if object_types
        else objects
    )


def extract_parcels(cadastre: DataFrame) -> DataFrame:
    """Return the parcels as registered, in EPSG:2154. Parcel IDs are not necessarily unique."""
    column_mapping = {"id": "parcel_id", "contenance": "land_area_sqm"}
    return extract_cadastre_objects(cadastre, "parcelles").withColumnsRenamed(
        column_mapping
    )


def reproject_to_lon_lat(objects: DataFrame) -> DataFrame:
    """Reproject cadastre objects to longitude and latitude."""
    return reproject_layer(objects, LAMBERT_93, DEGREES)


def simplify_parcels(
    cadastre: DataFrame, tolerance_m: float = SIMPLIFY_METRES
) -> DataFrame:
    """Simplify parcels while their coordinates are still in metres, then reproject them to degrees."""
    columns = (
        "fid",
        "parcel_id",
        "departement",
        "commune",
        "section",
        "prefixe",
        "land_area_sqm",
    )
    return reproject_to_lon_lat(
        simplify_layer(extract_parcels(cadastre).select(*columns, "geom"), tolerance_m)
    )


def parcel_points(cadastre: DataFrame) -> DataFrame:
    """Return `fid`, `parcel_id` and an interior point per parcel. The point is null if there is no geometry."""
    return interior_points(
        reproject_to_lon_lat(
            extract_parcels(cadastre).select("fid", "parcel_id", "geom")
        )
    )


def get_latest_versions(batch: DataFrame) -> DataFrame:
    """Return the latest row per parcel ID. A null `updated` counts as oldest, and the highest `fid` breaks ties."""
    versions = extract_parcels(batch).filter(F.col("parcel_id").isNotNull())
    record = F.struct(
        "fid", "updated", "land_area_sqm", F.col("geom").alias("geometry")
    )
    latest_record = F.max_by(record, F.struct("updated", "fid")).alias("newest")
    return (
        versions.groupBy("parcel_id").agg(latest_record).select("parcel_id", "newest.*")
    )


def get_versions_to_upsert(batch: DataFrame, current: DataFrame) -> DataFrame:
    """Return the latest versions in `batch` that are missing from `current` or newer than the stored version."""
    version_key = F.struct("updated", "fid")
    current_versions = current.select("parcel_id", version_key.alias("held"))
    joined = get_latest_versions(batch).join(
        with_merge_hint(current_versions), "parcel_id", "left"
    )
    return joined.filter(F.col("held").isNull() | (version_key > F.col("held"))).drop(
        "held"
    )
