"""Change detection for the price surface and the map after a new release of sales data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotworth.functions.parsing import round_to_euros
from plotworth.functions.prices import PROPERTY_TYPES
from plotworth.operators.areas import AREA_KEY
from plotworth.operators.cells import CELL_KEY
from plotworth.operators.estimates import lookup_cell_values, overlap_weighted_geomean
from plotworth.staging import with_merge_hint

SURFACE_KEY = [*CELL_KEY, "property_type"]
SURFACE_SCHEMA = (
    "res int, q int, r int, property_type string, price_m2 double, tx_count bigint"
)
# A price that differs by at most this many euros is treated as unchanged.
PRICE_TOLERANCE = 0.001


def surface_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each cell of either surface with its old and new values and an `action`: insert, update, delete, keep."""
    old = old.withColumnsRenamed(
        {"price_m2": "old_price_m2", "tx_count": "old_tx_count"}
    )
    price_changed = F.abs(F.col("price_m2") - F.col("old_price_m2")) > PRICE_TOLERANCE
    action = (
        F.when(F.col("old_tx_count").isNull(), "insert")
        .when(F.col("tx_count").isNull(), "delete")
        .when((F.col("tx_count") != F.col("old_tx_count")) | price_changed, "update")
        .otherwise("keep")
    )
    value_cols = "old_price_m2", "old_tx_count", "price_m2", "tx_count"
    return old.join(new, SURFACE_KEY, "full").select(
        *SURFACE_KEY, action.alias("action"), *value_cols
    )


def build_sales_snapshots(sales: DataFrame, is_new: Column) -> DataFrame:
    """Build two snapshots, flagged by `is_after`: one before and one after the new sales are added."""
    return sales.withColumn("is_after", F.explode(F.lit([False, True]))).filter(
        F.col("is_after") | ~is_new
    )


def flag_repriced_areas(
    areas: DataFrame, cell_cover: DataFrame, surfaces: DataFrame
) -> DataFrame:
    """Add a `changed` flag: whether any displayed price, in whole euros, differs between the two surface snapshots."""
    changed = F.lit(False)
    for property_type in PROPERTY_TYPES:
        before, after = (
            round_to_euros(
                overlap_weighted_geomean(
                    (F.col("property_type") == property_type)
                    & (F.col("is_after") == is_after)
                )
            )
            for is_after in (False, True)
        )
        changed |= ~before.eqNullSafe(after)
    flags = (
        lookup_cell_values(cell_cover, surfaces)
        .groupBy(*AREA_KEY)
        .agg(changed.alias("changed"))
    )
    return areas.join(with_merge_hint(flags), AREA_KEY, "left").fillna(
        False, ["changed"]
    )
