"""Jobs that ingest raw source files in their published formats."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotworth.functions.outlines import BOX_FIELDS
from plotworth.operators.cities import COUNTRY_CODE, flatten_places
from plotworth.operators.layers import drop_empty_geometries, with_measures
from plotworth.operators.sales import clean_sales
from plotworth.plans.sales import store_transactions
from plotworth.plans.steps import resolve_output_dir
from plotworth.session import run_concurrently
from plotworth.sources.gazetteer import scan_gazetteer
from plotworth.sources.geojson import scan_geojson
from plotworth.sources.geopackage import scan_geopackage, scan_sqlite
from plotworth.sources.sale_files import FILE_PATTERN, scan_sale_files
from plotworth.sources.tables import SCHEMAS, write_table
from plotworth.staging import with_merge_hint

# Default layer and table names in the GeoPackage files.
POSTCODE_LAYER = "codes_postaux"
BUILDING_LAYER = "batiment_groupe_compile"
BUILDING_LINK_TABLE = "rel_batiment_groupe_parcelle"

log = logging.getLogger(__name__)


def _quarantine(malformed: DataFrame, out_dir: str) -> None:
    path = f"{out_dir}/malformed_lines"
    log.info(
        "%d lines with a wrong field count set aside in %s",
        write_table(malformed, path).count(),
        path,
    )


def import_sale_files(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    pattern: str = FILE_PATTERN,
) -> DataFrame:
    """Ingest a directory of yearly sale files into one raw table, quarantining malformed lines."""
    out_dir = resolve_output_dir(spark, out_dir)
    records, malformed = scan_sale_files(spark, source, pattern)
    raw_sales, _ = run_concurrently(
        spark,
        lambda: write_table(records, f"{out_dir}/raw_sales"),
        lambda: _quarantine(malformed, out_dir),
    )
    return raw_sales.drop("record_id")


def clean_sales_from_files(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    pattern: str = FILE_PATTERN,
) -> DataFrame:
    """Clean and write sales directly from a directory of yearly sale files."""
    out_dir = resolve_output_dir(spark, out_dir)
    records, malformed = scan_sale_files(spark, source, pattern)
    cleaned = clean_sales(records, ["record_id", "file_name"])
    transactions, _ = run_concurrently(
        spark,
        lambda: store_transactions(cleaned, f"{out_dir}/transactions"),
        lambda: _quarantine(malformed, out_dir),
    )
    return transactions.drop("record_id")


def import_geojson_outlines(spark: SparkSession, source: str) -> DataFrame:
    """Read a directory of GeoJSON collections, one per layer, into a feature table with geometry statistics."""
    measure_cols = "n_polygons", "n_holes", "n_vertices", *BOX_FIELDS
    features = with_measures(scan_geojson(spark, source), *measure_cols)
    return features.select(
        "fid", "layer", "code", "nom", "geometry_type", *measure_cols, "geom"
    )


def import_postcode_areas(
    spark: SparkSession, source: str, layer: str = POSTCODE_LAYER
) -> DataFrame:
    """Read postcode areas from the GeoPackage files matching a glob pattern, dropping empty geometries."""
    measure_cols = "n_polygons", "n_vertices", *BOX_FIELDS
    features = drop_empty_geometries(
        scan_geopackage(spark, source, layer, SCHEMAS["postcode_areas"]), *measure_cols
    )
    return features.select(
        "fid", "code_postal", "nom_de_la_commune", "srid", *measure_cols, "geom"
    )


def import_geopackage_buildings(spark: SparkSession, source: str) -> DataFrame:
    """Read buildings from the GeoPackage files matching a glob pattern and count their parcel links."""
    buildings = scan_sqlite(spark, source, BUILDING_LAYER, SCHEMAS["building_groups"])
    links = scan_sqlite(spark, source, BUILDING_LINK_TABLE, SCHEMAS["building_parcels"])
    link_counts = links.groupBy("batiment_groupe_id").agg(
        F.count("*").alias("n_links"), F.count_distinct("parcel_id").alias("n_parcels")
    )
    return buildings.join(
        with_merge_hint(link_counts), "batiment_groupe_id", "left"
    ).fillna(0, ["n_links", "n_parcels"])


def scan_partitioned_places(
    spark: SparkSession, source: str, country: str = COUNTRY_CODE
) -> DataFrame:
    """Read and flatten one country's places from the partitioned gazetteer."""
    partition_cols = "theme", "type", "country"
    places = flatten_places(
        scan_gazetteer(spark, source, country),
        *partition_cols,
        "subtype",
        "class",
        "bbox",
    )
    return places.select(
        "place_id",
        *partition_cols,
        "name",
        "population",
        "subtype",
        "class",
        "bbox.*",
        "lon",
        "lat",
    )
