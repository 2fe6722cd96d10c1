"""Exact quantile aggregations that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotworth.functions.prices import PROPERTY_TYPES, when_property_type
from plotworth.session import run_concurrently
from plotworth.staging import checkpointed, prepare_lookup

BANDS_PER_LOG_UNIT = 4096
# Widths of price bands as powers of two: all prices, 1,024 euros, 32 euros and single prices.
PRICE_BAND_BITS = 31, 10, 5, 0
# Band refinement itself produces on the order of a hundred count rows per group, so it only pays off above this many.
LARGE_GROUP_THRESHOLD = 256


def copies(sales: DataFrame) -> Column:
    """Return the number of sales each row represents: `n` if that column exists, otherwise 1."""
    return F.col("n") if "n" in sales.columns else F.lit(1)


def count_sales_by_price(sales: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Count sales per group and `price_m2` as `n`.

    Clean prices are whole euros in a fixed range, so a group of any size reduces to fewer than
    50,000 rows, and the aggregation is distributed over that many shuffle keys.
    """
    return sales.groupBy(*keys, "price_m2").agg(F.sum(copies(sales)).alias("n"))


class Quantile(NamedTuple):
    """A price quantile to compute: `share` is the probability and `counted_by` names the frequency column."""

    share: float
    counted_by: str = "n"


def compute_price_quantiles(
    counts: DataFrame, keys: Sequence[str], **quantiles: Quantile
) -> DataFrame:
    """Compute `n_sales` and exact, linearly interpolated quantiles per group from `count_sales_by_price` output."""
    price_window = Window.partitionBy(*keys).orderBy("price_m2")
    frame_ends = {"so_far": Window.currentRow, "total": Window.unboundedFollowing}
    window_sums = {
        f"{count_col}_{name}": F.sum(count_col).over(
            price_window.rowsBetween(Window.unboundedPreceding, end)
        )
        for count_col in sorted(
            {quantile.counted_by for quantile in quantiles.values()}
        )
        for name, end in frame_ends.items()
    }

    def interpolate_quantile(probability: float, count_col: str) -> Column:
        position = f"({probability}D * ({count_col}_total - 1))"
        low, high = (
            f"min(if({count_col}_so_far > {round_fn}({position}), price_m2, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return F.expr(f"{low} + ({high} - {low}) * max({position} - floor({position}))")

    quantile_columns = [
        interpolate_quantile(*quantile).alias(name)
        for name, quantile in quantiles.items()
    ]
    return (
        counts.withColumns(window_sums)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n_sales"), *quantile_columns)
    )


def compute_median_price(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `n_sales` and the exact `median_price_m2` per group."""
    return compute_price_quantiles(
        count_sales_by_price(sales, keys), keys, median_price_m2=Quantile(0.5)
    )


def compute_medians_by_type(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `n_sales` and the exact overall, house and apartment median prices per group."""
    type_counts = {
        property_type.lower(): when_property_type(property_type, F.col("n"))
        for property_type in PROPERTY_TYPES
    }
    counts = count_sales_by_price(sales, [*keys, "property_type"]).withColumns(
        type_counts
    )
    type_medians = {
        f"price_{property_type}": Quantile(0.5, property_type)
        for property_type in type_counts
    }
    return compute_price_quantiles(
        counts, keys, price_all=Quantile(0.5), **type_medians
    )


def compute_median_ratio(
    ratio_counts: DataFrame, keys: Sequence[str], ratio_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per group of positive values of any cardinality, weighted by frequency `n`.

    A histogram of narrow bands locates the median, so only values in the bands containing it are sorted.
    """
    keys = list(keys)
    band = F.floor(F.ln(ratio_col) * BANDS_PER_LOG_UNIT).alias("band")
    value_counts = checkpointed(
        ratio_counts.groupBy(*keys, ratio_col)
        .agg(F.sum("n").alias("n"))
        .select("*", band)
    )

    group_window = Window.partitionBy(*keys)
    bands = value_counts.groupBy(*keys, "band").agg(F.sum("n").alias("n"))
    bands = bands.withColumns(
        {
            "total": F.sum("n").over(group_window),
            "before": F.sum("n").over(group_window.orderBy("band")) - bands.n,
        }
    )
    contains_median = F.expr("2 * before <= total AND total <= 2 * (before + n)")
    candidates = value_counts.join(
        prepare_lookup(bands.filter(contains_median).drop("n")), [*keys, "band"]
    )
    band_running_count = F.sum("n").over(
        Window.partitionBy(*keys, "band").orderBy(ratio_col)
    )
    candidates = candidates.withColumn(
        "before", F.col("before") + band_running_count - F.col("n")
    )
    return (
        candidates.filter(contains_median)
        .groupBy(*keys)
        .agg(F.avg(ratio_col).alias(output_col))
    )


def aggregate_price_counts_by_unit(
    counts: DataFrame, unit_parcels: DataFrame
) -> DataFrame:
    """Roll up per-parcel price counts by unit and property type, using a (unit, parcel_id) mapping."""
    joined = counts.join(
        prepare_lookup(unit_parcels.groupBy("unit", "parcel_id").count()), "parcel_id"
    )
    return checkpointed(
        count_sales_by_price(
            joined.withColumn("n", F.col("n") * F.col("count")),
            ["unit", "property_type"],
        )
    )


def compute_medians_over_units(
    members: DataFrame, price_counts: DataFrame, key: str
) -> DataFrame:
    """Apply `compute_medians_by_type` to groups of units (key, unit), given price counts per unit and property type.

    Groups with at most `LARGE_GROUP_THRESHOLD` count rows across their units are joined directly. Only
    larger groups, and the prices of their units, go through the iterative `_refine_counts_around_medians`.
    """
    price_counts = price_counts.filter(F.col("price_m2") >= 0)
    members = _flag_large_groups(members, price_counts, key)
    small_groups = members.filter("large IS NULL").drop("large")
    large_groups = members.filter("large").drop("large")
    large_group_counts = checkpointed(
        price_counts.join(
            prepare_lookup(large_groups.select("unit").distinct()), "unit", "left_semi"
        )
    )
    small_group_counts = price_counts.join(prepare_lookup(small_groups), "unit").select(
        key, "property_type", "price_m2", "n"
    )
    return compute_medians_by_type(
        small_group_counts.unionByName(
            _refine_counts_around_medians(large_groups, large_group_counts, key)
        ),
        [key],
    )


def _flag_large_groups(
    members: DataFrame, price_counts: DataFrame, key: str
) -> DataFrame:
    """Checkpoint `members` with a `large` flag: true for groups over `LARGE_GROUP_THRESHOLD` count rows, else null."""
    checkpointed_members, unit_sizes = run_concurrently(
        members.sparkSession,
        lambda: checkpointed(members),
        lambda: prepare_lookup(price_counts.groupBy("unit").count()),
    )
    large_groups = (
        checkpointed_members.join(unit_sizes, "unit")
        .groupBy(key)
        .agg((F.sum("count") > LARGE_GROUP_THRESHOLD).alias("large"))
        .filter("large")
    )
    return checkpointed(
        checkpointed_members.join(prepare_lookup(large_groups), key, "left")
    )


def _refine_counts_around_medians(
    members: DataFrame, price_counts: DataFrame, key: str
) -> DataFrame:
    """Count sales per group and property type, by exact price near the medians and by price band elsewhere.

    Many groups may share a unit with thousands of distinct prices. To limit join fan-out, each group starts
    with counts in coarse price bands and refines only the few bands that contain one of its medians.
    """
    bands_to_refine = members.withColumn("band", F.lit(0))
    finalized_counts = []
    for coarse_bits, fine_bits in pairwise(PRICE_BAND_BITS):
        band_columns = _price_band(coarse_bits).alias("band"), _price_band(
            fine_bits
        ).alias("price_m2")
        banded = price_counts.select("unit", "property_type", "n", *band_columns)
        if fine_bits:
            banded = count_sales_by_price(banded, ["unit", "band", "property_type"])
        counts = count_sales_by_price(
            bands_to_refine.join(prepare_lookup(banded), ["unit", "band"]),
            [key, "property_type"],
        )
        counts = reduce(DataFrame.unionByName, finalized_counts, counts)
        if fine_bits:
            counts = checkpointed(counts.withColumn("open", _contains_median(key)))
            finalized_counts = [counts.filter("NOT open").drop("open")]
            bands_to_refine = members.join(
                prepare_lookup(
                    counts.filter("open").selectExpr(key, "price_m2 AS band").distinct()
                ),
                key,
            )
    return counts


def _price_band(bits: int) -> Column:
    return F.shiftleft(F.shiftright("price_m2", bits), bits)


def _contains_median(key: str) -> Column:
    price_window = Window.partitionBy(key).orderBy("price_m2")
    contains_median = F.lit(False)
    for sale_count in F.col("n"), *(
        when_property_type(property_type, F.col("n"))
        for property_type in PROPERTY_TYPES
    ):
        n_below, n_at_or_below, total = (
            F.zeroifnull(
                F.sum(sale_count).over(
                    price_window.rangeBetween(Window.unboundedPreceding, end)
                )
            )
            for end in (-1, Window.currentRow, Window.unboundedFollowing)
        )
        contains_median |= (n_below < n_at_or_below) & total.between(
            2 * n_below, 2 * n_at_or_below
        )
    return contains_median
