"""Exact k-nearest-neighbour join of two point tables that handles densely clustered points.

Each query starts with the surrounding 3x3 grid squares. Their counts and bounding boxes give an upper
bound on the distance to its k-th neighbour, and squares beyond it are pruned. The remaining dense
squares are subdivided and searched again; only sparse squares are joined to all of their sites.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotworth.operators.cells import project_points
from plotworth.staging import (
    checkpointed,
    with_join_hint,
    prepare_lookup,
    materialize_with_metrics,
    row_size_bytes,
)

N_COMPARABLES = 5
COMPARABLE_RADIUS_METRES = 1000.0
SITES_PER_SQUARE = 64
# A power of two, so that squares nest exactly in floating point.
SUBDIVISION_FACTOR = 4

# Key columns of a site's square and of its parent square from the previous iteration.
_SQUARE = ["square_x", "square_y"]
_OUTER = ["outer_x", "outer_y"]


def _euclidean_distance(dx: str, dy: str) -> Column:
    return F.expr(f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))")


def nearest_join(
    queries: DataFrame,
    sites: DataFrame,
    query_key: str,
    site_key: str,
    k: int,
    radius: float,
    sites_per_square: int = SITES_PER_SQUARE,
) -> DataFrame:
    """Join each query to its k nearest sites within `radius`. Both inputs need `x`, `y` and a unique key.

    Returns the query key, the 1-based rank `nearness`, the site's non-coordinate columns and `distance`.
    Ties are broken by ascending site key.
    """
    payload_cols = [name for name in sites.columns if name not in ("x", "y")]
    # Among sites with identical coordinates, only the first k can appear in any result.
    colocated_rank = F.row_number().over(Window.partitionBy("x", "y").orderBy(site_key))
    sites = (
        sites.withColumn("rank", colocated_rank)
        .filter(F.col("rank") <= k)
        .selectExpr(*payload_cols, "x AS site_x", "y AS site_y")
    )

    frontier = queries.select(query_key, "x", "y", F.lit(float(radius)).alias("reach"))
    state_cols = frontier.columns
    for axis, parent_col in zip("xy", _OUTER):
        grid_coord = F.floor(F.col(axis) / radius)
        frontier = frontier.withColumn(
            parent_col, F.explode(F.sequence(grid_coord - 1, grid_coord + 1))
        )

    candidate_dfs = []
    square_sizes = (radius, radius)
    is_dense = F.col("n") > max(sites_per_square, k)
    while True:
        sites, squares, any_dense = _bucket_sites(sites, *square_sizes, is_dense)
        query_squares = _prune_by_search_radius(
            frontier.join(squares, _OUTER), query_key, k
        ).select(*state_cols, *_SQUARE, "n")
        if not any_dense:
            candidate_dfs.append(query_squares.join(sites, _SQUARE))
            break
        query_squares = checkpointed(query_squares)
        candidate_dfs.append(query_squares.filter(~is_dense).join(sites, _SQUARE))
        frontier = (
            query_squares.filter(is_dense)
            .drop("n")
            .withColumnsRenamed(dict(zip(_SQUARE, _OUTER)))
        )
        sites, square_sizes = sites.join(
            squares.filter(is_dense), _SQUARE, "left_semi"
        ), (square_sizes[1], square_sizes[1] / SUBDIVISION_FACTOR)

    candidates = reduce(DataFrame.unionByName, candidate_dfs).withColumn(
        "distance", _euclidean_distance("site_x - x", "site_y - y")
    )
    distance_rank = F.row_number().over(
        Window.partitionBy(query_key).orderBy("distance", site_key)
    )
    ranked = candidates.filter("distance <= reach").withColumn(
        "nearness", distance_rank
    )
    return ranked.filter(F.col("nearness") <= k).select(
        query_key, "nearness", *payload_cols, "distance"
    )


def _bucket_sites(
    sites: DataFrame, parent_size: float, square_size: float, is_dense: Column
) -> tuple[DataFrame, DataFrame, bool]:
    """Bucket sites into squares. Return the sites, per-square counts and bounds, and whether any square is dense."""

    def build_grid_cols(names: list[str], size: float) -> dict[str, Column]:
        return {
            name: F.floor(F.col(f"site_{axis}") / size)
            for name, axis in zip(names, "xy")
        }

    sites = sites.withColumns(build_grid_cols(_SQUARE, square_size))
    sites, site_metrics = materialize_with_metrics(
        sites, n_bytes=F.sum(row_size_bytes(sites))
    )
    bounds = [
        F.expr(f"{agg}(site_{axis}) AS {axis}{agg}")
        for agg in ("min", "max")
        for axis in "xy"
    ]
    grouped = sites.withColumns(build_grid_cols(_OUTER, parent_size)).groupBy(
        *_OUTER, *_SQUARE
    )
    squares = grouped.agg(F.count("*").alias("n"), *bounds)
    squares, square_metrics = materialize_with_metrics(
        squares, n_crowded=F.count_if(is_dense), n_bytes=F.sum(row_size_bytes(squares))
    )
    return (
        with_join_hint(sites, site_metrics["n_bytes"] or 0),
        with_join_hint(squares, square_metrics["n_bytes"] or 0),
        square_metrics["n_crowded"] > 0,
    )


def _prune_by_search_radius(
    query_squares: DataFrame, query_key: str, k: int
) -> DataFrame:
    """Cap each query's radius `reach` at the far corner of any square with at least k sites, and prune squares beyond."""
    min_distance = _euclidean_distance(
        *(f"greatest({axis}min - {axis}, {axis} - {axis}max, 0)" for axis in "xy")
    )
    max_distance = _euclidean_distance(
        *(f"greatest({axis}max - {axis}, {axis} - {axis}min)" for axis in "xy")
    )
    upper_bound = F.least("reach", F.when(F.col("n") >= k, max_distance))
    query_squares = query_squares.withColumns(
        {"nearest": min_distance, "reach": upper_bound}
    ).filter("nearest <= reach")
    return query_squares.withColumn(
        "reach", F.min("reach").over(Window.partitionBy(query_key))
    ).filter("nearest <= reach")


def comparable_sales(
    probes: DataFrame,
    sales: DataFrame,
    points: DataFrame,
    k: int = N_COMPARABLES,
    radius_m: float = COMPARABLE_RADIUS_METRES,
) -> DataFrame:
    """Return the latest sale of each of the k nearest sold parcels, per distinct probe with valid coordinates."""
    sale = F.struct("transaction_date", "record_id", "property_type", "price_m2")
    latest_sales = (
        sales.groupBy("parcel_id")
        .agg(F.max(sale).alias("sale"))
        .select("parcel_id", "sale.*")
    )
    sold_parcels = project_points(points.filter(F.col("lon").isNotNull())).join(
        prepare_lookup(latest_sales), "parcel_id"
    )
    sites = sold_parcels.select(
        "fid", "record_id", "property_type", "price_m2", "x", "y"
    )

    valid_probes = probes.filter("lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90")
    queries = project_points(valid_probes.select("probe_id", "lon", "lat").distinct())
    # The antipode of the projection centre has no finite projected coordinates, and no nearby parcels either.
    queries = queries.filter("abs(x) + abs(y) < double('inf')")
    return nearest_join(
        queries, sites, "probe_id", "fid", k, radius_m
    ).withColumnRenamed("distance", "distance_m")
