"""Spatial joins implemented as equi-joins on the squares of a hierarchical grid.

Bounding boxes are bucketed into tiers by size, and each tier has a grid with squares of about that
size. Two boxes are joined on the grid of the larger one, where each covers at most four squares. This
supports very different geometry sizes in one table, limits row replication and pairs only nearby boxes.

Outlines are split into patches: rectangles holding only the few dozen edges relevant to them. This avoids
copying a long boundary to every candidate pair and keeps the exact predicate a short native expression.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotworth.functions import predicates
from plotworth.functions.outlines import build_patches
from plotworth.operators.skew import HotKeys, SaltedLookup
from plotworth.session import run_concurrently
from plotworth.staging import (
    fits_broadcast,
    prepare_lookup,
    materialize_with_metrics,
    row_size_bytes,
    with_merge_hint,
)

# Grid squares in tier t have side length 4 ** t. With coordinates in degrees, the finest are about 100 m wide.
TIER_FACTOR = 4
FINEST_TIER = -5

_SQUARE_KEY = ("grid", "square_x", "square_y")


@dataclass(frozen=True)
class BoxIndex:
    """Checkpointed rows with `box` and `tier` columns, plus their size in bytes once exploded to grid squares."""

    rows: DataFrame
    tiers: tuple[int, ...]
    n_bytes: int

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> BoxIndex:
        """Return a copy of the index with a filter or projection applied to its rows."""
        return replace(self, rows=transform(self.rows))


def index_boxes(df: DataFrame) -> BoxIndex:
    """Build a reusable spatial index from rows with a non-null `box` struct."""
    extent = "greatest(box.xmax - box.xmin, box.ymax - box.ymin)"
    tier = F.expr(f"int(greatest(ceil(log({TIER_FACTOR}, {extent})), {FINEST_TIER}))")
    square_size = f"pow({TIER_FACTOR}, tier)"
    spans = (
        f"(floor(box.{axis}max / {square_size}) - floor(box.{axis}min / {square_size}) + 1)"
        for axis in "xy"
    )
    tiered, metrics = materialize_with_metrics(
        df.withColumn("tier", tier),
        tiers=F.collect_set("tier"),
        n_bytes=F.sum(row_size_bytes(df) * F.expr(" * ".join(spans))),
    )
    return BoxIndex(
        tiered, tuple(sorted(metrics["tiers"])) or (0,), metrics["n_bytes"] or 0
    )


def index_outlines(layer: DataFrame) -> BoxIndex:
    """Index a layer as patches, exploding each `geom` into rows with `box` and `edges`."""
    return index_boxes(layer.select("*", F.inline(build_patches("geom"))).drop("geom"))


def _replicate_to_grids(
    df: DataFrame, right_tiers: Sequence[int], left_tiers: Sequence[int] = ()
) -> DataFrame:
    """Replicate each row per grid. `of_right` marks grids for pairs whose right box has the same or a higher tier."""
    grids = [(tier, True) for tier in right_tiers] + [
        (tier, False) for tier in left_tiers
    ]
    grids_sql = ", ".join(
        f"({grid_id}, {tier}, {float(TIER_FACTOR**tier)!r}D, {is_right_grid})"
        for grid_id, (tier, is_right_grid) in enumerate(grids)
    )
    return df.selectExpr(
        "*", f"inline(array({grids_sql})) AS (grid, grid_tier, grid_side, of_right)"
    )


def _explode_to_squares(df: DataFrame) -> DataFrame:
    for axis in "xy":
        squares = f"sequence(floor(box.{axis}min / grid_side), floor(box.{axis}max / grid_side))"
        df = df.selectExpr("*", f"explode({squares}) AS square_{axis}")
    return df


def _join_on_squares(
    left: DataFrame,
    left_columns: Sequence[str],
    right: BoxIndex,
    left_tiers: Sequence[int],
    conditions: Sequence[Column],
    on: Sequence[str],
    how: str,
) -> DataFrame:
    grids = _replicate_to_grids(right.rows, right.tiers, left_tiers)
    squares = _explode_to_squares(
        grids.filter("if(of_right, tier = grid_tier, tier < grid_tier)")
    )
    payload_columns = [name for name in right.rows.columns if name not in ("tier", *on)]
    join_keys = [*_SQUARE_KEY, *on]
    right_squares = squares.select(*join_keys, *payload_columns)
    if fits_broadcast(left.sparkSession, right.n_bytes * (1 + len(left_tiers))):
        right_squares = F.broadcast(right_squares)
    else:
        hot_keys = HotKeys(left, join_keys)
        left, right_squares, join_keys = (
            hot_keys.spread(left),
            with_merge_hint(hot_keys.replicate(right_squares)),
            [*join_keys, "salt"],
        )

    right_aliases = {name: f"area_{name}" for name in (*join_keys, "box", "edges")}
    keys_match = F.expr(" AND ".join(f"{key} = area_{key}" for key in join_keys))
    joined = left.join(
        right_squares.withColumnsRenamed(right_aliases),
        reduce(operator.and_, conditions, keys_match),
        how,
    )
    right_columns = (
        []
        if how == "left_semi"
        else [right_aliases.get(name, name) for name in payload_columns]
    )
    return joined.select(*left_columns, *right_columns)


def bbox_join(
    left: BoxIndex, right: BoxIndex, *conditions: Column, how: str = "inner"
) -> DataFrame:
    """Join rows whose bounding boxes intersect and that satisfy `conditions`, returning each pair once.

    The right side's `box` and `edges` are renamed to `area_box` and `area_edges`. With how="left_semi",
    matching stops at the first match in each square, so a left row may be returned once per square.
    """
    left_tiers = [tier for tier in left.tiers if tier > right.tiers[0]]
    grids = _replicate_to_grids(left.rows, right.tiers, left_tiers)
    squares = _explode_to_squares(
        grids.filter("if(of_right, tier <= grid_tier, tier = grid_tier)")
    )
    # To avoid duplicate pairs, match only in the square containing the south-west corner of the intersection.
    is_reference_square = " AND ".join(
        f"square_{axis} = floor(greatest(box.{axis}min, area_box.{axis}min) / grid_side)"
        for axis in "xy"
    )
    conditions = (
        predicates.boxes_intersect("box", "area_box"),
        F.expr(is_reference_square),
        *conditions,
    )
    left_columns = [name for name in left.rows.columns if name != "tier"]
    return _join_on_squares(
        squares, left_columns, right, left_tiers, conditions, (), how
    )


def points_within(
    points: DataFrame, areas: BoxIndex, on: Sequence[str] = (), how: str = "inner"
) -> DataFrame:
    """Join points (`lon`, `lat`) to the indexed outlines that strictly contain them and match on the `on` columns.

    With how="left", a point also yields a null-padded row per unmatched grid; callers must aggregate these away.
    """
    squares = _replicate_to_grids(points, areas.tiers).selectExpr(
        "*", "floor(lon / grid_side) AS square_x", "floor(lat / grid_side) AS square_y"
    )
    # A point on the boundary between two patches belongs to the eastern or northern one.
    below_upper_bounds = F.expr("lon < area_box.xmax AND lat < area_box.ymax")
    is_inside = predicates.patch_contains("area_box", "area_edges", "lon", "lat")
    pairs = _join_on_squares(
        squares, points.columns, areas, (), [below_upper_bounds, is_inside], on, how
    )
    return pairs.drop("area_box", "area_edges")


def filter_intersecting(features: BoxIndex, mask: BoxIndex) -> DataFrame:
    """Return the non-geometry columns of the indexed outlines that intersect `mask`. May contain duplicates."""
    mask_geometry = mask.narrowed(lambda df: df.select("box", "edges", "tier"))
    intersects = predicates.patches_intersect("box", "edges", "area_box", "area_edges")
    return bbox_join(features, mask_geometry, intersects, how="left_semi").drop(
        "box", "edges"
    )


def spatial_semi_join(
    layer: DataFrame, keys: Sequence[str], mask: DataFrame
) -> DataFrame:
    """Return the features that intersect any outline in `mask`, once each and unclipped."""
    feature_index, mask_index = run_concurrently(
        layer.sparkSession,
        lambda: index_outlines(layer.select(*keys, "geom")),
        lambda: index_outlines(mask.select("geom")),
    )
    return layer.join(
        prepare_lookup(filter_intersecting(feature_index, mask_index)),
        list(keys),
        "left_semi",
    )


def join_within_radius(
    points: DataFrame, centres: DataFrame, radius: float
) -> DataFrame:
    """Join points (`x`, `y`) to the centres (`centre_x`, `centre_y`) at `distance` <= `radius`."""
    join_keys = ["square_x", "square_y"]
    for axis, key in zip("xy", join_keys):
        neighbour_range = (
            F.floor(F.col(f"centre_{axis}") / radius) + offset for offset in (-1, 1)
        )
        centres = centres.withColumn(key, F.explode(F.sequence(*neighbour_range)))
        points = points.withColumn(key, F.floor(F.col(axis) / radius))
    pairs = SaltedLookup(centres, join_keys, points).join(points).drop(*join_keys)
    distance = F.expr("sqrt(pow(x - centre_x, 2) + pow(y - centre_y, 2))")
    return pairs.withColumn("distance", distance).filter(F.col("distance") <= radius)
