"""Row-level transformations of feature layers (tables with a WKB `geom` column). None of them shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotworth.functions import outlines
from plotworth.operators.columns import with_computed_columns, with_struct_fields

# Polygons with this ground area or less are treated as digitising errors.
MIN_USABLE_M2 = 1.0


def reproject_layer(layer: DataFrame, source_srid: int, target_srid: int) -> DataFrame:
    """Reproject `geom` between coordinate systems, preserving every vertex."""
    return layer.withColumn(
        "geom", outlines.reproject("geom", source_srid, target_srid)
    )


def simplify_layer(layer: DataFrame, tolerance: Column | float) -> DataFrame:
    """Simplify `geom` with a tolerance in its coordinate units. Shared boundaries may no longer align."""
    return layer.withColumn(
        "geom", outlines.simplify_geometry("geom", F.lit(tolerance))
    )


def with_measures(layer: DataFrame, *measures: str) -> DataFrame:
    """Add any of n_polygons, n_holes, n_vertices, xmin, ymin, xmax and ymax."""
    if not measures:
        return layer
    measured = with_computed_columns(layer, measures=outlines.describe_geometry("geom"))
    return measured.select(*layer.columns, *(f"measures.{name}" for name in measures))


def with_bbox(layer: DataFrame) -> DataFrame:
    """Add the bounding box as the struct `box`, dropping features without vertices."""
    measured = with_measures(layer, *outlines.BOX_FIELDS).filter(
        F.col("xmin").isNotNull()
    )
    return measured.select(*layer.columns, F.struct(*outlines.BOX_FIELDS).alias("box"))


def drop_empty_geometries(layer: DataFrame, *measures: str) -> DataFrame:
    """Drop features without vertices, and add `measures` as in `with_measures`."""
    measured = with_measures(layer, *dict.fromkeys([*measures, "n_vertices"]))
    return measured.filter(F.col("n_vertices") > 0).select(*layer.columns, *measures)


def interior_points(layer: DataFrame) -> DataFrame:
    """Replace `geom` (in degrees) with the `lon` and `lat` of an interior point."""
    points = layer.withColumn("geom", outlines.interior_point("geom"))
    return with_struct_fields(points, F.col("geom"), "lon", "lat").drop("geom")


def flag_validity(layer: DataFrame) -> DataFrame:
    """Add `status` (missing, empty, valid or invalid), `n_polygons` and `n_invalid_polygons`."""
    status = (
        F.when(F.col("geom").isNull(), "missing")
        .when(F.col("n_polygons") == 0, "empty")
        .when(F.col("is_valid"), "valid")
        .otherwise("invalid")
    )
    with_validity = with_struct_fields(layer, outlines.check_validity("geom"))
    return with_validity.select(
        *layer.columns, status.alias("status"), "n_polygons", "n_invalid_polygons"
    )


def repair_layer(layer: DataFrame) -> DataFrame:
    """Make `geom` valid, and add a `repaired` flag and its planar `area`."""
    return (
        layer.withColumn("fix", outlines.repair("geom"))
        .drop("geom")
        .select("*", "fix.*")
        .drop("fix")
    )


def explode_parts(
    layer: DataFrame, split_fn: Callable[[str], Column] = outlines.parts
) -> DataFrame:
    """Explode `geom` (in degrees) into one row per non-empty polygon.

    Adds `polygon_no`, the fields returned by `split_fn`, and whether the polygon is `usable` for pricing.
    """
    passthrough_cols = [name for name in layer.columns if name != "geom"]
    parts = layer.select(
        *passthrough_cols, F.posexplode(split_fn("geom")).alias("polygon_no", "part")
    )
    is_usable = F.col("part.is_valid") & (F.col("part.area_m2") > MIN_USABLE_M2)
    return parts.select(
        *passthrough_cols,
        "polygon_no",
        "part.*",
        is_usable.eqNullSafe(True).alias("usable"),
    )


def with_ground_area(layer: DataFrame) -> DataFrame:
    """Replace `geom` (in degrees) with `area_m2`, the ellipsoidal area of its valid polygons, or null if none."""
    areas = layer.withColumn("geom", outlines.parts("geom")["area_m2"])
    total_area = F.aggregate(
        "geom",
        F.lit(None).cast("double"),
        lambda acc, area: F.coalesce(acc + area, acc, area),
    )
    return areas.withColumn("area_m2", total_area).drop("geom")
