"""Jobs that report unweighted median prices around cities and towns, and inside shapes."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from plotworth.functions.outlines import BOX_FIELDS
from plotworth.functions.prices import RUN_DATE
from plotworth.geometry.projections import DEGREES
from plotworth.operators import cities
from plotworth.operators.containment import compute_median_prices_within
from plotworth.operators.layers import with_measures
from plotworth.operators.parcels import reproject_to_lon_lat
from plotworth.plans.steps import InputTables, resolve_output_dir
from plotworth.sources.layers import write_layer
from plotworth.staging import checkpointed, prepare_lookup, with_merge_hint

HISTORY_YEARS = 4


def store_cities(inputs: InputTables, out_dir: str) -> DataFrame:
    """Write the largest cities with their buffer zones."""
    top_cities = cities.get_top_cities(inputs.inland_places())
    zones = with_measures(cities.buffer_points(top_cities), *BOX_FIELDS).select(
        *top_cities.columns, *BOX_FIELDS, "geom"
    )
    return write_layer(zones, f"{out_dir}/cities", DEGREES)


def build_cities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the country's ten most populous cities, each with a 5 km buffer zone."""
    return store_cities(
        InputTables(spark, data_dir), resolve_output_dir(spark, out_dir)
    )


def city_price_report(
    spark: SparkSession, data_dir: str, run_date: datetime.date = RUN_DATE
) -> DataFrame:
    """Report trailing-year median prices around the ten largest cities, largest first."""
    inputs = InputTables(spark, data_dir)
    city_parcels = cities.count_parcels_in_zones(inputs.parcels(), inputs.cities())
    return cities.city_medians(inputs.recent_sales(run_date), city_parcels)


def town_price_report(
    spark: SparkSession, data_dir: str, run_date: datetime.date = RUN_DATE
) -> DataFrame:
    """Report trailing-year median prices around every city and town, including those without sales."""
    inputs = InputTables(spark, data_dir)
    towns = checkpointed(inputs.inland_places(["city", "town"]))
    medians = cities.town_medians(
        inputs.recent_sales(run_date), inputs.parcels(), towns
    )
    return (
        towns.drop("lon", "lat")
        .join(with_merge_hint(medians), "place_id", "left")
        .fillna(0, ["n_sales"])
    )


def city_price_history(
    spark: SparkSession, data_dir: str, run_date: datetime.date = RUN_DATE
) -> DataFrame:
    """Compute the city report as of the first day of each month for the last four years."""
    inputs = InputTables(spark, data_dir)
    city_keys = ["place_id", "name"]
    end_month = run_date.replace(day=1)
    city_parcels = prepare_lookup(
        cities.count_parcels_in_zones(inputs.parcels(), inputs.cities(), city_keys)
    )
    sales = inputs.sales().join(city_parcels, "parcel_id")
    return cities.compute_monthly_trailing_medians(
        sales,
        city_keys,
        end_month.replace(year=end_month.year - HISTORY_YEARS),
        end_month,
    )


def city_distance_gradient(
    spark: SparkSession, data_dir: str, run_date: datetime.date = RUN_DATE
) -> DataFrame:
    """Report trailing-year median prices in 1 km distance bands around the centres of the largest cities."""
    inputs = InputTables(spark, data_dir)
    sales = inputs.recent_sales(run_date)
    return cities.medians_by_distance(
        sales, inputs.parcel_points(), inputs.cities(), ["place_id", "name"]
    )


def shape_price_report(
    spark: SparkSession, data_dir: str, run_date: datetime.date = RUN_DATE
) -> DataFrame:
    """Report trailing-year median prices for parcels fully contained in each user-drawn shape."""
    inputs = InputTables(spark, data_dir)
    shapes = inputs.shapes().select("shape_id", "geom")
    return compute_median_prices_within(
        shapes, reproject_to_lon_lat(inputs.parcels()), inputs.recent_sales(run_date)
    )
