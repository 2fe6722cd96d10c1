"""Reports on area price estimates: rankings, affordability, history and validation against sales."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotworth.functions.outlines import hash_geometry
from plotworth.functions.parsing import round_to_euros
from plotworth.functions.prices import ESTIMATE_COLUMNS
from plotworth.operators.areas import AREA_KEY
from plotworth.operators.buildings import build_income_lookup
from plotworth.operators.estimates import (
    unpivot_estimates,
    lookup_cell_values,
    overlap_weighted_geomean,
)
from plotworth.operators.quantiles import compute_median_price, count_sales_by_price
from plotworth.operators.skew import SaltedLookup
from plotworth.operators.spatial_join import index_outlines, points_within
from plotworth.session import run_concurrently
from plotworth.staging import checkpointed, prepare_lookup, with_merge_hint

N_MOST_EXPENSIVE = 10


def rank_by_price(
    estimates: DataFrame, group_col: str, top_n: int = N_MOST_EXPENSIVE
) -> DataFrame:
    """Return the most expensive areas per group and property type, ranked by price in whole euros, then by fid."""
    priced = unpivot_estimates(estimates, group_col, "fid", "id").filter(
        F.col("estimate").isNotNull()
    )
    priced = priced.withColumn("price_m2", round_to_euros("estimate"))
    rank_window = Window.partitionBy(group_col, "property_type").orderBy(
        F.desc("price_m2"), "fid"
    )
    ranked = priced.withColumn("price_rank", F.row_number().over(rank_window))
    top_areas = ranked.filter(F.col("price_rank") <= top_n)
    return top_areas.select(
        group_col, "property_type", "price_rank", "fid", "id", "price_m2"
    )


def compute_affordability(communes: DataFrame, incomes: DataFrame) -> DataFrame:
    """Add each priced commune's `median_income` and the square metres that one year of that income buys."""
    joined = communes.join(
        build_income_lookup(incomes), F.col("id") == F.col("commune"), "left"
    )
    affordable_m2 = {
        f"m2_{property_type.lower()}": F.try_divide("median_income", price_col)
        for property_type, price_col in ESTIMATE_COLUMNS.items()
    }
    return joined.drop("commune").withColumns(affordable_m2)


def compute_area_medians(areas: DataFrame, geocoded_sales: DataFrame) -> DataFrame:
    """Compute the median price of the geocoded sales inside each area, per property type.

    Points and geometries are deduplicated before the spatial join, so each is looked up only once.
    """
    point_key = ["lon", "lat"]
    hashed_areas = areas.withColumn("outline", hash_geometry("geom"))
    counts, spatial_index = run_concurrently(
        areas.sparkSession,
        lambda: checkpointed(
            count_sales_by_price(geocoded_sales, [*point_key, "property_type"])
        ),
        lambda: index_outlines(hashed_areas.select("outline", "geom").distinct()),
    )
    outline_lookup = SaltedLookup(
        points_within(counts.select(point_key).distinct(), spatial_index),
        point_key,
        counts,
    )
    medians = compute_median_price(
        outline_lookup.join(counts), ["outline", "property_type"]
    )
    return (
        hashed_areas.select(*AREA_KEY, "outline")
        .join(prepare_lookup(medians), "outline")
        .drop("outline")
    )


def compare_with_estimates(medians: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add the `estimate` for each area and property type, and its `ratio` to the median price."""
    joined = medians.join(
        with_merge_hint(unpivot_estimates(estimates, *AREA_KEY)),
        [*AREA_KEY, "property_type"],
        "left",
    )
    return joined.withColumn("ratio", F.col("estimate") / F.col("median_price_m2"))


def expand_sales_as_of(
    sales: DataFrame, as_of_dates: Sequence[datetime.date]
) -> DataFrame:
    """Explode each sale into one row per `as_of` date later than its transaction date."""
    return sales.withColumn("as_of", F.explode(F.lit(list(as_of_dates)))).filter(
        "transaction_date < as_of"
    )


def compute_price_history(cell_cover: DataFrame, surfaces: DataFrame) -> DataFrame:
    """Compute each area's `estimate` from the surface of each `as_of` date, and its year-over-year ratio."""
    series_key = [*AREA_KEY, "property_type"]
    grouped = lookup_cell_values(cell_cover, surfaces).groupBy(*series_key, "as_of")
    history = grouped.agg(overlap_weighted_geomean().alias("estimate"))
    series_window = Window.partitionBy(*series_key).orderBy("as_of")
    has_prior_year = F.add_months(F.lag("as_of").over(series_window), 12) == F.col(
        "as_of"
    )
    prior_year_estimate = F.when(has_prior_year, F.lag("estimate").over(series_window))
    return history.withColumn("year_ratio", F.col("estimate") / prior_year_estimate)
