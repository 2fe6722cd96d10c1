"""Batch lookup of the map features displayed at a given point and zoom."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotworth.operators.areas import AREA_KEY, LEVELS
from plotworth.operators.spatial_join import BoxIndex, index_outlines, points_within
from plotworth.staging import prepare_lookup


def get_level_at_zoom(zoom: Column) -> Column:
    """Return the level displayed at `zoom`, or null below the minimum zoom. The finest level has no upper limit."""
    level = F.when(F.isnan(zoom), None)
    for name, config in reversed(LEVELS.items()):
        level = level.when(zoom >= config.min_zoom, name)
    return level


def index_visible_areas(areas: DataFrame) -> BoxIndex:
    """Index areas for `find_containing_areas`. Among duplicate geometries in a level, only the lowest `fid` is visible."""
    return index_outlines(areas.groupBy("level", "geom").agg(F.min("fid").alias("fid")))


def find_containing_areas(
    probes: DataFrame, area_index: BoxIndex, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct `probe_id` with its `level` and the lowest `fid` strictly containing it there, or null."""
    level = get_level_at_zoom(F.col("zoom")).alias("level")
    points = probes.select(
        "probe_id", *passthrough_cols, level, "lon", "lat"
    ).distinct()
    matches = points_within(points, area_index, on=["level"], how="left")
    return matches.groupBy("probe_id", *passthrough_cols, "level").agg(
        F.min("fid").alias("fid")
    )


def with_area_details(matches: DataFrame, areas: DataFrame) -> DataFrame:
    """Add the non-geometry columns of each probe's area. Unmatched probes get nulls."""
    details = areas.drop("geom")
    detail_cols = [name for name in details.columns if name not in AREA_KEY]
    return matches.join(prepare_lookup(details), AREA_KEY, "left").select(
        *matches.columns, *detail_cols
    )


def select_features(selections: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each selection to all features with the same `level` and `id`."""
    return selections.join(areas, ["level", "id"])


def get_highlighted_features(matches: DataFrame, areas: DataFrame) -> DataFrame:
    """Return all features that share the ID of each probe's area, such as the parts of one postcode."""
    features = prepare_lookup(areas.select(*AREA_KEY, "id", "name"))
    hovered = matches.join(features, AREA_KEY).selectExpr(
        "probe_id", "level", "id", "fid AS hovered"
    )
    selected = select_features(hovered, features)
    return selected.selectExpr(
        "probe_id", *AREA_KEY, "id", "name", "fid = hovered AS is_hovered"
    )
