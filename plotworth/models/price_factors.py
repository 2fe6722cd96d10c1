"""Regress log price per square metre on built area, energy score, local income and time."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotworth.functions.prices import RUN_DATE
from plotworth.models.least_squares import fit_least_squares

TYPICAL_VALUES = {
    "ln_area": 4.3,
    "energy_score": 3,
    "ln_income": 10,
    "years": -2.5,
    "ln_price": 8,
}


def fit_price_factors(
    enriched_sales: DataFrame, run_date: datetime.date = RUN_DATE
) -> DataFrame:
    """Fit ln(price) on sales with no missing features, returning one `coefficient` per property type and `term`."""
    features = {
        "ln_area": F.ln("built_area_m2"),
        "energy_score": F.col("energy_score"),
        "ln_income": F.ln("median_income"),
        "years": F.datediff("transaction_date", F.lit(run_date)) / 365,
    }
    complete_sales = enriched_sales.filter(
        "building_id IS NOT NULL AND median_income > 0 AND NOT isnan(median_income)"
    )
    training_df = complete_sales.withColumns({**features, "ln_price": F.ln("price_m2")})
    models = fit_least_squares(
        training_df,
        ["property_type"],
        "ln_price",
        list(features),
        typical=TYPICAL_VALUES,
    )
    terms = models.select(
        "*", F.posexplode(F.lit(["intercept", *features])).alias("place", "term")
    )
    return terms.selectExpr(
        "property_type", "term", "coefficients[place] AS coefficient", "n AS n_sales"
    )
