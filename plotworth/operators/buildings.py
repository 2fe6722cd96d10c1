"""Building attributes and commune incomes used to enrich sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotworth.functions.parsing import extract_commune_code
from plotworth.operators.columns import map_column_values
from plotworth.operators.quantiles import (
    compute_median_ratio,
    compute_median_price,
    count_sales_by_price,
)
from plotworth.session import run_concurrently
from plotworth.staging import checkpointed, prepare_lookup, with_merge_hint

# Energy classes from best to worst; unrated buildings default to the middle score.
ENERGY_SCORES = {"A": 6, "B": 5, "C": 4, "D": 3, "E": 2, "F": 1, "G": 0}
DEFAULT_ENERGY_SCORE = 3


def rated_energy_score() -> Column:
    """Return a building's energy score, or null if it has no valid energy class."""
    return map_column_values("dpe_mix_arrete_classe_bilan_dpe", ENERGY_SCORES)


def building_attribute_columns() -> list[Column]:
    """Return the `construction_year`, `energy_score` and `is_house` columns.

    The construction year in the tax records takes precedence over the one in the energy audit.
    """
    year = F.coalesce(
        "ffo_bat_annee_construction", "dpe_mix_arrete_annee_construction_dpe"
    )
    is_house = F.col("usage_principal_bdnb_open").contains("individuel")
    return [
        year.alias("construction_year"),
        F.coalesce(rated_energy_score(), F.lit(DEFAULT_ENERGY_SCORE)).alias(
            "energy_score"
        ),
        F.when(is_house, 1).otherwise(0).alias("is_house"),
    ]


def join_building_parcels(
    buildings: DataFrame, parcel_links: DataFrame, parcels: DataFrame
) -> DataFrame:
    """Return one row per linked building, with its attributes and the total land area of its distinct parcels."""
    land_areas = parcels.groupBy("parcel_id").agg(
        F.max("land_area_sqm").alias("land_area_sqm")
    )
    linked_parcels = parcel_links.distinct().join(
        prepare_lookup(land_areas), "parcel_id", "left"
    )
    area_totals = linked_parcels.groupBy("batiment_groupe_id").agg(
        F.sum("land_area_sqm").alias("parcel_area")
    )
    return buildings.join(with_merge_hint(area_totals), "batiment_groupe_id").select(
        F.col("batiment_groupe_id").alias("building_id"),
        F.col("code_iris").alias("neighborhood_id"),
        F.col("s_geom_groupe").cast("float").alias("building_area"),
        "parcel_area",
        *building_attribute_columns(),
    )


def select_main_buildings(buildings: DataFrame, parcel_links: DataFrame) -> DataFrame:
    """Return the id and attributes of the linked building with the largest footprint for each parcel id."""
    footprint = F.col("s_geom_groupe")
    building_struct = F.struct(
        footprint.isNull().alias("unmeasured"),
        (-footprint).alias("smallness"),
        F.col("batiment_groupe_id").alias("building_id"),
        *building_attribute_columns(),
    )
    candidates = parcel_links.filter(F.col("parcel_id").isNotNull()).join(
        with_merge_hint(
            buildings.select("batiment_groupe_id", building_struct.alias("building"))
        ),
        "batiment_groupe_id",
    )
    main_buildings = candidates.groupBy("parcel_id").agg(
        F.min("building").alias("main")
    )
    return main_buildings.select("parcel_id", "main.*").drop("unmeasured", "smallness")


def extract_commune_incomes(statistics: DataFrame) -> DataFrame:
    """Extract each commune's median annual income across all ages. Communes are not deduplicated."""
    filters = {"geo_object": "COM", "unit_measure": "EUR_YR", "age_rf": "_T"}
    for column, value in filters.items():
        statistics = statistics.filter(F.col(column) == value)
    non_null = statistics.filter(F.col("obs_value").isNotNull())
    return non_null.select(
        F.col("geo").alias("commune"), F.col("obs_value").alias("median_income")
    )


def build_income_lookup(incomes: DataFrame) -> DataFrame:
    """Materialize a lookup table with one income per commune, averaging over duplicates."""
    return prepare_lookup(
        incomes.groupBy("commune").agg(F.avg("median_income").alias("median_income"))
    )


def with_building_and_income(
    sales: DataFrame, buildings: DataFrame, parcel_links: DataFrame, incomes: DataFrame
) -> DataFrame:
    """Add each sale's `commune`, main building and `median_income`, preserving the row count."""
    building_lookup, income_lookup = run_concurrently(
        sales.sparkSession,
        lambda: prepare_lookup(select_main_buildings(buildings, parcel_links)),
        lambda: build_income_lookup(incomes),
    )
    enriched = sales.join(building_lookup, "parcel_id", "left").withColumn(
        "commune", extract_commune_code("parcel_id")
    )
    return enriched.join(income_lookup, "commune", "left")


def compute_energy_score_premiums(
    sales: DataFrame, buildings: DataFrame, parcel_links: DataFrame
) -> DataFrame:
    """Compute median prices per energy score, absolute and relative to the same commune, property type and year."""
    score_lookup = prepare_lookup(
        select_main_buildings(buildings, parcel_links).select(
            "parcel_id", "energy_score"
        )
    )
    scored_sales = sales.join(score_lookup, "parcel_id").withColumns(
        {
            "commune": extract_commune_code("parcel_id"),
            "year": F.year("transaction_date"),
        }
    )
    market_key = ["commune", "year", "property_type"]
    group_cols = ["property_type", "energy_score"]
    counts = checkpointed(
        count_sales_by_price(scored_sales, [*market_key, "energy_score"])
    )
    with_medians = counts.join(
        prepare_lookup(compute_median_price(counts, market_key)), market_key
    )
    relative_prices = with_medians.withColumn(
        "ratio", F.col("price_m2") / F.col("median_price_m2")
    )
    premiums = compute_median_ratio(
        relative_prices, group_cols, "ratio", "median_relative_price"
    )
    return compute_median_price(counts, group_cols).join(premiums, group_cols)
