"""Jobs that process building and income data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plotworth.operators import buildings
from plotworth.plans.steps import InputTables, resolve_output_dir
from plotworth.sources.tables import SCHEMAS, scan_csv, write_table


def _load_buildings_and_links(inputs: InputTables) -> tuple[DataFrame, DataFrame]:
    return inputs.table("building_groups"), inputs.table("building_parcels")


def build_buildings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the footprint, land area, year, energy score and house flag of each building on a parcel."""
    inputs = InputTables(spark, data_dir)
    buildings_df = buildings.join_building_parcels(
        *_load_buildings_and_links(inputs), inputs.parcels()
    )
    return write_table(buildings_df, f"{resolve_output_dir(spark, out_dir)}/buildings")


def build_income(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv: str | None = None,
    sep: str = ";",
) -> DataFrame:
    """Write the median annual income per commune, read from `csv` if given or from the input table otherwise."""
    if csv:
        income_stats = scan_csv(spark, csv, SCHEMAS["income_stats"], sep)
    else:
        income_stats = InputTables(spark, data_dir).table("income_stats")
    return write_table(
        buildings.extract_commune_incomes(income_stats),
        f"{resolve_output_dir(spark, out_dir)}/income",
    )


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each cleaned sale with its parcel's main building and its commune's median income."""
    inputs = InputTables(spark, data_dir)
    incomes = buildings.extract_commune_incomes(inputs.table("income_stats"))
    enriched = buildings.with_building_and_income(
        inputs.sales(), *_load_buildings_and_links(inputs), incomes
    )
    sale_cols = (
        "record_id",
        "parcel_id",
        "commune",
        "transaction_date",
        "property_type",
        "price_m2",
        "built_area_m2",
    )
    return enriched.select(
        *sale_cols,
        "building_id",
        "construction_year",
        "energy_score",
        "is_house",
        "median_income",
    )


def energy_score_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price premiums by energy score, controlling for each commune's price level."""
    inputs = InputTables(spark, data_dir)
    return buildings.compute_energy_score_premiums(
        inputs.sales(), *_load_buildings_and_links(inputs)
    )
