"""Sale price prediction: a linear model of dwelling features plus a location effect."""

from __future__ import annotations

import datetime
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotworth.functions import hexgrid, parsing
from plotworth.models.least_squares import fit_least_squares, predict_linear
from plotworth.operators.buildings import DEFAULT_ENERGY_SCORE
from plotworth.operators.cells import project_points
from plotworth.operators.quantiles import compute_median_price
from plotworth.operators.sales import PLAUSIBLE_RANGES, filter_has_parcel_id
from plotworth.sources.tables import load, write_table
from plotworth.staging import checkpointed, prepare_lookup, staged

FEATURES = ("ln_area", "energy", "ln_income", "no_income", "years")
# A parcel's location hierarchy, coarsest to finest. Each level refines the location effect of the previous one.
LOCATION_LEVELS = (
    "country",
    "department",
    "commune",
    "cell_7",
    "section",
    "cell_8",
    "parcel",
)
# Shrinkage strength: with this many sales, a location has the same weight as the estimate from coarser levels.
PRIOR_SALES = 5.0
RIDGE_PENALTY = 5.0
# The time trend is clamped to this range of years relative to the end of training.
TREND_YEARS = (-10, 2)


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def prepare_sales(
    enriched: DataFrame, points: DataFrame, trained_until: datetime.date
) -> DataFrame:
    """Add model features and coordinates to the enriched sales that have a parcel id, and stage the result."""
    first_point = [F.min_by(axis, "fid").alias(axis) for axis in "xy"]
    positions = (
        project_points(points.filter(F.col("lon").isNotNull()))
        .groupBy("parcel_id")
        .agg(*first_point)
    )
    sales = filter_has_parcel_id(enriched).join(
        prepare_lookup(positions), "parcel_id", "left"
    )

    income = F.when(F.col("median_income").between(1, 1e9), F.col("median_income"))
    features = {
        "ln_area": F.ln("built_area_m2"),
        "energy": F.coalesce("energy_score", F.lit(DEFAULT_ENERGY_SCORE)),
        "ln_income": F.coalesce(F.ln(income / 20_000), F.lit(0)),
        "no_income": income.isNull().cast("int"),
        "years": _clamp(
            F.datediff("transaction_date", F.lit(trained_until)) / 365, *TREND_YEARS
        ),
    }
    columns = (
        "record_id",
        "parcel_id",
        "transaction_date",
        "property_type",
        "price_m2",
        "x",
        "y",
    )
    return staged(sales.withColumns(features).select(*columns, *FEATURES))


def _explode_location_levels(sales: DataFrame) -> DataFrame:
    """Explode each row over `LOCATION_LEVELS`, adding the level index as `depth` and the location code as `place`."""
    codes = {
        "country": F.lit(""),
        "department": F.substring("parcel_id", 1, 2),
        "commune": parsing.extract_commune_code("parcel_id"),
        "section": parsing.extract_section_id("parcel_id"),
        "parcel": F.col("parcel_id"),
    }
    for res in 7, 8:
        q, r = hexgrid.nearest_cell(
            *hexgrid.plane_to_grid(F.col("x"), F.col("y"), F.lit(res))
        )
        codes[f"cell_{res}"] = F.concat(q.cast("string"), F.lit(","), r.cast("string"))
    return sales.select(
        "*",
        F.posexplode(F.array(*(codes[name] for name in LOCATION_LEVELS))).alias(
            "depth", "place"
        ),
    )


@dataclass(frozen=True)
class SalePriceModel:
    """A fitted model: `dwellings` holds coefficients per property type and `places` holds location effects."""

    dwellings: DataFrame
    places: DataFrame

    @classmethod
    def fit(cls, training: DataFrame) -> SalePriceModel:
        """Fit the model on the output of `prepare_sales`.

        Dwelling coefficients are fitted on prices relative to the commune median, so they do not absorb the
        location effect. Location effects are medians of the log price residuals, which are robust to outliers.
        """
        sales = training.withColumn(
            "commune", parsing.extract_commune_code("parcel_id")
        )
        premium = _clamp(F.ln(F.col("price_m2") / F.col("median_price_m2")), -1, 1)
        labelled = sales.join(
            prepare_lookup(compute_median_price(sales, ["commune"])), "commune"
        ).withColumn("premium", premium)
        coefficients = fit_least_squares(
            labelled, ["property_type"], "premium", FEATURES, RIDGE_PENALTY
        )
        dwellings = checkpointed(
            coefficients.join(
                compute_median_price(training, ["property_type"]), "property_type"
            ).selectExpr(
                "property_type", "coefficients", "median_price_m2 AS baseline_price_m2"
            )
        )

        residual = F.ln("price_m2") - predict_linear(FEATURES)
        with_residuals = training.join(
            F.broadcast(dwellings), "property_type"
        ).withColumn("rest", residual)
        by_location = _explode_location_levels(with_residuals).groupBy("depth", "place")
        median_residual = F.percentile_approx("rest", 0.5, 200).alias("level")
        return cls(dwellings, by_location.agg(F.count("*").alias("n"), median_residual))

    def save(self, path: str) -> None:
        """Write the model as two Parquet tables."""
        write_table(self.dwellings, f"{path}/dwellings")
        write_table(self.places, f"{path}/places")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SalePriceModel:
        """Read a model written by `save`."""
        return cls(load(spark, f"{path}/dwellings"), load(spark, f"{path}/places"))

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add `baseline_price_m2` and `predicted_price_m2`; both are null for property types unseen in training."""
        parcels = sales.select("parcel_id", "x", "y").distinct()
        by_parcel = (
            _explode_location_levels(parcels)
            .join(prepare_lookup(self.places), ["depth", "place"])
            .groupBy("parcel_id")
        )
        hierarchies = by_parcel.agg(
            F.sort_array(F.collect_list(F.struct("depth", "n", "level"))).alias("chain")
        )
        shrinkage_sql = f"(around, own) -> (own.n * own.level + {PRIOR_SALES}D * around) / (own.n + {PRIOR_SALES}D)"
        effects = hierarchies.selectExpr(
            "parcel_id", f"aggregate(chain, chain[0].level, {shrinkage_sql}) AS level"
        )

        joined = sales.join(prepare_lookup(effects), "parcel_id", "left")
        joined = joined.join(F.broadcast(self.dwellings), "property_type", "left")
        ln_price = _clamp(
            F.col("level") + predict_linear(FEATURES),
            *map(math.log, PLAUSIBLE_RANGES["price_m2"]),
        )
        return joined.select(
            *sales.columns,
            "baseline_price_m2",
            F.exp(ln_price).alias("predicted_price_m2"),
        )
