"""The six levels of areas, conformed from their sources into one table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotworth.operators.columns import map_column_values
from plotworth.operators.parcels import reproject_to_lon_lat, extract_cadastre_objects
from plotworth.operators.spatial_join import (
    BoxIndex,
    index_outlines,
    filter_intersecting,
)
from plotworth.session import run_concurrently
from plotworth.staging import prepare_lookup


class Level(NamedTuple):
    """The grid resolution at which a level is priced, and the map zoom range in which it is shown."""

    res: int
    min_zoom: int
    max_zoom: int


LEVELS = {
    "country": Level(3, 1, 4),
    "region": Level(4, 5, 6),
    "department": Level(5, 7, 8),
    "commune": Level(6, 9, 10),
    "postcode": Level(6, 11, 12),
    "section": Level(7, 13, 14),
}
LEVEL_RESOLUTIONS = sorted({level.res for level in LEVELS.values()})
# `id` may have duplicates within a level; `fid` is unique.
AREA_KEY = ["level", "fid"]
COUNTRY_ID, COUNTRY_NAME = "1", "France"

# Map source layers and cadastre object types to area levels.
ADMIN_LAYERS = {"country": "country", "regions": "region", "departements": "department"}
CADASTRE_TYPE_LEVELS = {"communes": "commune", "sections": "section"}


def get_level_setting(field: str) -> Column:
    """Map the `level` column to the given field of its `Level`."""
    return map_column_values(
        "level", {name: getattr(level, field) for name, level in LEVELS.items()}
    )


def conform_areas(
    source: DataFrame, level: Column, area_id: Column, name: Column, *extra_cols: str
) -> DataFrame:
    """Conform a source layer to the common area schema, also keeping `extra_cols`."""
    return source.select(
        level.alias("level"),
        "fid",
        area_id.alias("id"),
        name.alias("name"),
        *extra_cols,
        "geom",
    )


def extract_admin_areas(features: DataFrame) -> DataFrame:
    """Extract the country, regions and departments from GeoJSON features with a `layer` column."""
    is_country = F.col("layer") == "country"
    return conform_areas(
        features.filter(F.col("layer").isin(*ADMIN_LAYERS)),
        map_column_values("layer", ADMIN_LAYERS),
        F.when(is_country, COUNTRY_ID).otherwise(F.col("code")),
        F.when(is_country, COUNTRY_NAME).otherwise(F.col("nom")),
    )


def extract_cadastre_areas(
    cadastre: DataFrame, *extra_cols: str, level: str | None = None
) -> DataFrame:
    """Extract communes and sections, or only the given `level`, from the cadastre, reprojected to lon/lat."""
    type_levels = {
        object_type: name
        for object_type, name in CADASTRE_TYPE_LEVELS.items()
        if level in (None, name)
    }
    objects = reproject_to_lon_lat(extract_cadastre_objects(cadastre, *type_levels))
    return conform_areas(
        objects,
        map_column_values("type_objet", type_levels),
        F.col("id"),
        F.col("nom"),
        *extra_cols,
    )


def postcode_areas(features: DataFrame) -> DataFrame:
    """Extract postcode areas, each named after its main commune."""
    return conform_areas(
        features, F.lit("postcode"), F.col("code_postal"), F.col("nom_de_la_commune")
    )


def union_metropolitan_areas(
    admin: DataFrame, cadastre: DataFrame, postcodes: DataFrame
) -> DataFrame:
    """Union the conformed sources into one table of six levels, without clipping, repairing or merging geometries.

    The sources also cover overseas territories. To exclude them, regions and departments must intersect
    the country, and postcodes must intersect one of those departments.
    """
    (metropolitan_keys, department_index), postcode_index = run_concurrently(
        admin.sparkSession,
        lambda: _find_metropolitan_areas(admin),
        lambda: index_outlines(postcodes.select(*AREA_KEY, "geom")),
    )
    matched_postcodes = postcodes.join(
        prepare_lookup(filter_intersecting(postcode_index, department_index)),
        AREA_KEY,
        "left_semi",
    )
    return (
        admin.join(metropolitan_keys, AREA_KEY, "left_semi")
        .unionByName(cadastre)
        .unionByName(matched_postcodes)
    )


def _find_metropolitan_areas(admin: DataFrame) -> tuple[DataFrame, BoxIndex]:
    """Return the keys of the country and the areas intersecting it, and an index of the departments among them."""
    is_country = F.col("level") == "country"
    admin_index = index_outlines(admin.select(*AREA_KEY, "geom"))
    country_index = admin_index.narrowed(lambda df: df.filter(is_country))
    subdivision_index = admin_index.narrowed(lambda df: df.filter(~is_country))
    keys = prepare_lookup(
        filter_intersecting(subdivision_index, country_index).union(
            admin.filter(is_country).select(AREA_KEY)
        )
    )
    department_index = admin_index.narrowed(
        lambda df: df.filter(df.level == "department").join(keys, AREA_KEY, "left_semi")
    )
    return keys, department_index
