"""The price surface: outlier-trimmed, recency-weighted prices per hexagon at seven resolutions.

Located sales are materialized once with a narrow schema and scanned twice. The first pass counts prices
per cell to find the outlier bounds. The second joins the small bounds table and uses map-side
aggregation, so the sales themselves are not shuffled again.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotworth.functions import hexgrid
from plotworth.functions.prices import (
    PROPERTY_TYPES,
    RecencyWeighting,
    when_property_type,
)
from plotworth.operators.cells import CELL_KEY, index_points, project_points
from plotworth.operators.quantiles import (
    Quantile,
    copies,
    count_sales_by_price,
    compute_price_quantiles,
)
from plotworth.staging import prepare_lookup, with_merge_hint, staged

# A sale's outlier bounds are these percentiles of the ancestor cell this many resolutions above its own.
BOUND_PERCENTILES = (0.05, 0.95)
BOUNDS_LEVELS_UP = 2
# Round the bounds: floating-point error in interpolation could otherwise reject all sales priced exactly at one.
BOUND_DECIMALS = 6

# The sale columns the surface requires in addition to the coordinates.
SALE_FACT_COLUMNS = ("transaction_date", "property_type", "price_m2", "n")


def join_sales_parcels(sales: DataFrame, points: DataFrame) -> DataFrame:
    """Locate sales with an inner join on `parcel_id`, returning one row per sale and matching non-null point.

    Uses a plain shuffle join so that adaptive query execution can split partitions skewed by a hot parcel.
    """
    return sales.join(
        with_merge_hint(points.filter(F.col("lon").isNotNull())), "parcel_id"
    )


def aggregate_parcel_points(points: DataFrame) -> DataFrame:
    """Deduplicate parcel points, counting occurrences as `n`, and project them to `x` and `y` in the grid's plane."""
    groups = points.filter(F.col("lon").isNotNull()).groupBy("parcel_id", "lon", "lat")
    return project_points(groups.agg(F.count("*").alias("n")))


def join_sales_distinct_points(sales: DataFrame, points: DataFrame) -> DataFrame:
    """Locate sales for aggregation, using `aggregate_parcel_points` to avoid fan-out from cadastre duplicates."""
    return join_sales_parcels(sales, aggregate_parcel_points(points))


def materialise_located_sales(
    located_sales: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Stage the sale columns the surface requires. The input must have `x` and `y` in the grid's plane."""
    return staged(
        located_sales.withColumn("n", copies(located_sales)).select(
            "x", "y", *SALE_FACT_COLUMNS, *passthrough_columns
        )
    )


@cache
def _parent_cell_columns() -> dict[str, Column]:
    res, q, r = map(F.col, CELL_KEY)
    parent_columns = zip(CELL_KEY, (res - 1, *hexgrid.parent(res, q, r)))
    return {
        name: F.when(res > hexgrid.MIN_RES, parent_value).otherwise(F.col(name))
        for name, parent_value in parent_columns
    }


def index_sales(
    located_sales: DataFrame, resolutions: Iterable[int] = hexgrid.RESOLUTIONS
) -> DataFrame:
    """Return one row per sale and `res`, with the ids of its `cell` and the `bounds_cell` used for outlier bounds."""
    cell_id = hexgrid.cell_id(*map(F.col, CELL_KEY))
    indexed_sales = index_points(located_sales, resolutions).withColumns(
        {"cell": cell_id, "own_res": F.col("res")}
    )
    for _ in range(BOUNDS_LEVELS_UP):
        indexed_sales = indexed_sales.withColumns(_parent_cell_columns())
    return indexed_sales.select(
        *located_sales.columns,
        F.col("own_res").alias("res"),
        "cell",
        cell_id.alias("bounds_cell"),
    )


def cell_bounds(indexed_sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_sales` and the exact percentiles `p5` and `p95` per `cell`, across both property types."""
    keys, (low, high) = [*by, "cell"], map(Quantile, BOUND_PERCENTILES)
    bounds = compute_price_quantiles(
        count_sales_by_price(indexed_sales, keys), keys, p5=low, p95=high
    )
    return bounds.withColumns(
        {name: F.round(name, BOUND_DECIMALS) for name in ("p5", "p95")}
    )


def build_bounds_lookup(indexed_sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a lookup table of outlier bounds to join on `bounds_cell`."""
    coarse_res_sales = indexed_sales.filter(
        F.col("res") <= hexgrid.MAX_RES - BOUNDS_LEVELS_UP
    )
    return prepare_lookup(
        cell_bounds(coarse_res_sales, by).select(
            *by, F.col("cell").alias("bounds_cell"), "p5", "p95"
        )
    )


def trim_outliers(
    indexed_sales: DataFrame, bounds: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Keep sales priced within their bounds (inclusive). Sales without bounds are dropped."""
    with_bounds = indexed_sales.join(bounds, [*by, "bounds_cell"])
    return with_bounds.filter("price_m2 BETWEEN p5 AND p95").drop("p5", "p95")


def find_outliers(indexed_sales: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the rows that `trim_outliers` drops, with `p5`, `p95` and the `reason`."""
    price = F.col("price_m2")
    low = F.col("p5")
    high = F.col("p95")
    reason = (
        F.when(low.isNull(), "no_bounds")
        .when(price < low, "low")
        .when(price > high, "high")
    )
    with_reason = indexed_sales.join(bounds, "bounds_cell", "left").withColumn(
        "reason", reason
    )
    return with_reason.filter(F.col("reason").isNotNull())


def with_recency_weight(sales: DataFrame) -> DataFrame:
    """Add `era` and the recency `weight` within that era, multiplied by the number of sales the row represents."""
    era, weight = RecencyWeighting().of_day("transaction_date")
    return sales.withColumns({"era": era, "weight": weight * copies(sales)})


@cache
def _recency_weighted_geomean() -> Column:
    return F.exp(
        RecencyWeighting().mean(F.ln("price_m2"), F.col("era"), F.col("weight"))
    )


def compute_cell_geomean(
    trimmed_sales: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute the weighted geometric mean `price_m2`, `tx_count` and `extra_aggs` per `cell` and property type."""
    return trimmed_sales.groupBy(*by, "cell", "property_type").agg(
        _recency_weighted_geomean().alias("price_m2"),
        F.sum(copies(trimmed_sales)).alias("tx_count"),
        *extra_aggs,
    )


def aggregate_price_sums(indexed_sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum sale counts and weights per cell, property type, price and era. These partial aggregates can be unioned."""
    groups = indexed_sales.groupBy(
        *by, "res", "cell", "bounds_cell", "property_type", "price_m2", "era"
    )
    return groups.agg(
        F.sum(copies(indexed_sales)).alias("n"), F.sum("weight").alias("weight")
    )


def unpack_cells(df: DataFrame) -> DataFrame:
    """Replace the `cell` id with leading columns `res`, `q` and `r`."""
    return df.select(
        *hexgrid.unpack_cell_id("cell"),
        *(name for name in df.columns if name != "cell"),
    )


def compute_price_surface(
    located_sales: DataFrame,
    resolutions: Sequence[int] = hexgrid.RESOLUTIONS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute a price surface (res, q, r, property_type, price_m2, tx_count) for each `by` group.

    Resolutions are indexed and trimmed independently. No run date is needed, as it would scale all weights equally.
    """
    bounds_resolutions = sorted(
        {max(res - BOUNDS_LEVELS_UP, hexgrid.MIN_RES) for res in resolutions}
    )
    bounds = build_bounds_lookup(index_sales(located_sales, bounds_resolutions), by)
    indexed_sales = index_sales(with_recency_weight(located_sales), resolutions)
    return unpack_cells(
        compute_cell_geomean(trim_outliers(indexed_sales, bounds, by), by)
    )


def pivot_property_types(
    surface: DataFrame, cell_key: Sequence[str] = CELL_KEY
) -> DataFrame:
    """Pivot to one row per cell, with a price column per property type and the total `tx_count`."""
    price_columns = [
        F.max(when_property_type(property_type, F.col("price_m2"))).alias(
            f"price_{property_type.lower()}"
        )
        for property_type in PROPERTY_TYPES
    ]
    return surface.groupBy(*cell_key).agg(
        *price_columns, F.sum("tx_count").alias("tx_count")
    )
