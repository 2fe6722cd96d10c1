"""Read Parquet input tables with their declared schemas, and read and write output tables."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plotworth import files

# The string fields of a sale record.
SALE_FIELDS = (
    "date_mutation",
    "nature_mutation",
    "valeur_fonciere",
    "no_voie",
    "voie",
    "code_postal",
    "commune",
    "code_departement",
    "code_commune",
    "prefixe_de_section",
    "section",
    "no_plan",
    "premier_lot",
    "deuxieme_lot",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "surface_terrain",
)

SCHEMAS = {
    "sale_records": "record_id bigint, release_date date, "
    + ", ".join(f"{field} string" for field in SALE_FIELDS),
    "cadastre": """fid bigint, id string, type_objet string, nom string, departement string,
        commune string, prefixe string, section string, contenance bigint, updated date,
        geom_srid int, geometry binary""",
    "admin_outlines": "fid bigint, layer string, feature string",
    "postcode_areas": "fid bigint, code_postal string, nom_de_la_commune string, geom binary",
    "places": """id string, names struct<primary: string>, population bigint, country string,
        subtype string, class string,
        bbox struct<xmin: double, xmax: double, ymin: double, ymax: double>, geometry binary""",
    "building_groups": """batiment_groupe_id string, code_iris string, s_geom_groupe double,
        ffo_bat_annee_construction int, dpe_mix_arrete_annee_construction_dpe int,
        dpe_mix_arrete_classe_bilan_dpe string, usage_principal_bdnb_open string""",
    "building_parcels": "batiment_groupe_id string, parcel_id string",
    "income_stats": """geo string, geo_object string, unit_measure string, age_rf string,
        obs_value double""",
    "query_shapes": "shape_id bigint, title string, res int, geometry binary",
    "map_probes": "probe_id bigint, probed_at timestamp, lon double, lat double, zoom double",
}

_SCHEMA_FILE = "_schema.json"


def input_path(input_dir: str, name: str) -> str:
    """Return the path of an input table: a Parquet file or directory named after the table."""
    return f"{input_dir}/{name}.parquet"


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(input_dir, name))


def validate_inputs(spark: SparkSession, input_dir: str, names: Iterable[str]) -> None:
    """Fail fast on a missing table or column. A declared schema would silently read a missing column as nulls."""
    for name in names:
        path = input_path(input_dir, name)
        if not files.exists(spark, path):
            raise FileNotFoundError(
                f"input table {name} is missing: there is no {path}"
            )
        actual_columns = spark.read.parquet(path).columns
        missing = [
            column
            for column in StructType.fromDDL(SCHEMAS[name]).names
            if column not in actual_columns
        ]
        if missing:
            raise ValueError(
                f"input table {name} lacks the column(s) {', '.join(missing)}"
            )


def source_file_name() -> Column:
    """Return the URL-decoded name of each row's source file."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def scan_csv(spark: SparkSession, path: str, schema: str, sep: str = ";") -> DataFrame:
    """Read delimited text with a header, selecting the columns in `schema` by case-insensitive name.

    Types are not inferred, so codes keep their leading zeros. Values that fail to cast become null.
    """
    raw_df = spark.read.csv(path, header=True, sep=sep, escape='"', enforceSchema=False)
    fields = StructType.fromDDL(schema)
    return raw_df.select(
        [
            raw_df[field.name].try_cast(field.dataType).alias(field.name)
            for field in fields
        ]
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any existing one, and return a DataFrame that reads it back."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    files.write(df.sparkSession, f"{path}/{_SCHEMA_FILE}", df.schema.json())
    return load(df.sparkSession, path)


def load(spark: SparkSession, path: str, **partition: str | int) -> DataFrame:
    """Read a table written by `write_table`, or a single partition of it without scanning the others."""
    schema = StructType.fromJson(
        json.loads(files.read_text(spark, f"{path}/{_SCHEMA_FILE}"))
    )
    scan_path = "/".join(
        [path, *(f"{column}={value}" for column, value in partition.items())]
    )
    if partition and not files.exists(spark, scan_path):
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(scan_path)
        .select(schema.names)
    )


def is_table_written(spark: SparkSession, path: str) -> bool:
    """Return whether a `write_table` call has completed at this path."""
    return files.exists(spark, f"{path}/{_SCHEMA_FILE}")
