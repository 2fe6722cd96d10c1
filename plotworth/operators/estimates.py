"""Estimate prices for any table of polygons or points from the hexagonal price surface."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotworth.functions import hexgrid
from plotworth.functions.prices import (
    ESTIMATE_COLUMNS,
    PROPERTY_TYPES,
    geometric_mean,
    when_property_type,
)
from plotworth.operators.areas import AREA_KEY, get_level_setting
from plotworth.operators.cells import (
    ANCESTOR_KEY,
    CELL_KEY,
    explode_cell_ancestors,
    index_points,
    project_points,
)
from plotworth.operators.cover import cover_polygons
from plotworth.staging import checkpointed, prepare_lookup, with_merge_hint, staged


def lookup_cell_values(cover: DataFrame, surface: DataFrame) -> DataFrame:
    """Return the priced covering cells, one row per property type. `surface` comes from `prepare_lookup`."""
    return cover.join(surface, CELL_KEY)


def find_nearest_priced_ancestors(cells: DataFrame, surface: DataFrame) -> DataFrame:
    """Return the finest priced `ANCESTOR_KEY` per distinct cell and property type, which may be the cell itself."""
    ancestor_prices = prepare_lookup(
        surface.withColumnsRenamed(dict(zip(CELL_KEY, ANCESTOR_KEY)))
    )
    candidates = explode_cell_ancestors(cells.select(CELL_KEY).distinct()).join(
        ancestor_prices, ANCESTOR_KEY
    )
    agg_exprs = [
        F.max_by(name, "ancestor_res").alias(name)
        for name in (*ANCESTOR_KEY, "price_m2", "tx_count")
    ]
    return candidates.groupBy(*CELL_KEY, "property_type").agg(*agg_exprs)


def apply_ancestor_fallback(
    areas: DataFrame, surface: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the priced cells covering each area, falling back to an ancestor for unpriced cells.

    An ancestor shared by several cells counts once, weighted by the area's overlap with the ancestor's hexagon.
    """
    areas = areas.withColumn("own_res", F.col("res"))
    covers = checkpointed(cover_polygons(areas, [*keys, "own_res"], with_coarser=True))
    base_cells = covers.filter("res = own_res").select(*keys, *CELL_KEY)
    resolved = (
        base_cells.join(
            prepare_lookup(find_nearest_priced_ancestors(base_cells, surface)), CELL_KEY
        )
        .drop(*CELL_KEY)
        .distinct()
    )
    weighted = resolved.withColumnsRenamed(dict(zip(ANCESTOR_KEY, CELL_KEY))).join(
        with_merge_hint(covers), [*keys, *CELL_KEY]
    )
    return weighted.withColumn("is_ancestor", F.expr("res < own_res")).drop("own_res")


def get_area_cell_values(
    areas: DataFrame, surface: DataFrame, keys: Sequence[str], fallback: bool = False
) -> DataFrame:
    """Return the cells used to price each area (`geom` in degrees, at its `res`), with their overlap `w_isect`."""
    if fallback:
        return apply_ancestor_fallback(areas, surface, keys)
    direct_cells = lookup_cell_values(
        cover_polygons(areas, keys), prepare_lookup(surface)
    )
    return direct_cells.withColumn("is_ancestor", F.lit(False))


def overlap_weighted_geomean(condition: Column | None = None) -> Column:
    """Return the weighted geometric mean of cell prices over the rows matching `condition`.

    The weight is the overlap times the square root of the sale count, so high-volume cells do not dominate.
    """
    weight = F.sqrt("tx_count") * F.col("w_isect")
    return geometric_mean(
        "price_m2", weight if condition is None else F.when(condition, weight)
    )


def with_estimates(
    areas: DataFrame, area_cells: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add an estimate per property type to each area, with counts of the contributing cells and ancestors."""
    estimates, counts = {}, {}
    for property_type, estimate_col in ESTIMATE_COLUMNS.items():
        matches_type = F.col("property_type") == property_type
        estimates[estimate_col] = overlap_weighted_geomean(matches_type)
        counts[f"cells_{property_type.lower()}"] = F.count_if(matches_type).cast("int")
        if "is_ancestor" in area_cells.columns:
            counts[f"ancestors_{property_type.lower()}"] = F.count_if(
                matches_type & F.col("is_ancestor")
            ).cast("int")
    summary = area_cells.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in (estimates | counts).items())
    )
    return areas.join(prepare_lookup(summary), list(keys), "left").fillna(
        0, list(counts)
    )


def with_direct_and_fallback_estimates(
    areas: DataFrame, area_cells: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add direct estimates from each area's own cells, and `fallback_...` estimates that also include ancestors."""
    direct_exprs, fallback_exprs = [], []
    for property_type, estimate_col in ESTIMATE_COLUMNS.items():
        matches_type = F.col("property_type") == property_type
        direct_exprs.append(
            overlap_weighted_geomean(matches_type & ~F.col("is_ancestor")).alias(
                estimate_col
            )
        )
        fallback_exprs.append(
            overlap_weighted_geomean(matches_type).alias(
                f"fallback_{property_type.lower()}"
            )
        )
    return areas.join(
        with_merge_hint(area_cells.groupBy(*keys).agg(*direct_exprs, *fallback_exprs)),
        list(keys),
        "left",
    )


def estimate_areas(
    areas: DataFrame, surface: DataFrame, keys: Sequence[str], fallback: bool = False
) -> DataFrame:
    """Estimate prices for each row of `areas`, identified by `keys`. Areas without priced cells get null."""
    return with_estimates(
        areas, get_area_cell_values(areas, surface, keys, fallback), keys
    )


def with_level_resolution(areas: DataFrame) -> DataFrame:
    """Add the `res` at which each area's level is priced."""
    return areas.withColumn("res", get_level_setting("res"))


def unpivot_estimates(estimates: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the two estimate columns into rows with `property_type` and `estimate`."""
    stack_args = (
        arg
        for property_type, name in ESTIMATE_COLUMNS.items()
        for arg in (F.lit(property_type), F.col(name))
    )
    stacked = F.stack(F.lit(len(ESTIMATE_COLUMNS)), *stack_args)
    return estimates.select(*id_cols, stacked.alias("property_type", "estimate"))


def compute_coverage_by_level(areas: DataFrame, surface: DataFrame) -> DataFrame:
    """Count directly priced, fallback-only and unpriced areas per level and property type."""
    estimates = (
        apply_ancestor_fallback(with_level_resolution(areas), surface, AREA_KEY)
        .groupBy(*AREA_KEY, "property_type")
        .agg(
            overlap_weighted_geomean(~F.col("is_ancestor")).alias("direct"),
            overlap_weighted_geomean().alias("wide"),
        )
    )
    priced_stats = estimates.groupBy("level", "property_type").agg(
        F.count("direct").alias("n_direct"),
        F.count_if(F.col("direct").isNull()).alias("n_fallback_only"),
        F.avg(F.col("wide") / F.col("direct")).alias("mean_ratio"),
    )
    totals = areas.groupBy("level").agg(F.count("*").alias("n_areas"))
    totals = totals.withColumn("property_type", F.explode(F.lit(list(PROPERTY_TYPES))))
    count_cols = ["n_areas", "n_direct", "n_fallback_only"]
    report = totals.join(priced_stats, ["level", "property_type"], "left").fillna(
        0, count_cols
    )
    unpriced_expr = "n_areas - n_direct - n_fallback_only AS n_unpriced"
    return report.selectExpr(
        "level", "property_type", *count_cols, unpriced_expr, "mean_ratio"
    )


def estimate_points(points: DataFrame, surface: DataFrame) -> DataFrame:
    """Replace `lon` and `lat` with the price and resolution of the point's finest priced cell or ancestor."""
    passthrough_cols = [name for name in points.columns if name not in ("lon", "lat")]
    indexed = staged(
        index_points(project_points(points), [hexgrid.MAX_RES]).select(
            *passthrough_cols, *CELL_KEY
        )
    )
    agg_exprs = [
        F.max(when_property_type(property_type, F.col(source_col))).alias(
            f"{prefix}_{property_type.lower()}"
        )
        for property_type in PROPERTY_TYPES
        for prefix, source_col in (("price", "price_m2"), ("res", "ancestor_res"))
    ]
    prices = (
        find_nearest_priced_ancestors(indexed, surface)
        .groupBy(*CELL_KEY)
        .agg(*agg_exprs)
    )
    return indexed.join(prepare_lookup(prices), CELL_KEY, "left").drop(*CELL_KEY)
