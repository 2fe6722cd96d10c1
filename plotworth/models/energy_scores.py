"""Impute energy scores for unrated buildings from construction year, usage and footprint."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotworth.models.least_squares import fit_least_squares, predict_linear
from plotworth.operators.buildings import (
    DEFAULT_ENERGY_SCORE,
    ENERGY_SCORES,
    rated_energy_score,
)
from plotworth.staging import prepare_lookup

N_FOLDS = 5
# Building standards tightened unevenly, so the score is piecewise linear between these years.
YEAR_KNOTS = (1940, 1970, 2000, 2030)
RIDGE_PENALTY = 1.0


def _build_features() -> dict[str, Column]:
    year_columns = "ffo_bat_annee_construction", "dpe_mix_arrete_annee_construction_dpe"
    year = F.coalesce(*(F.nullif(F.col(name), F.lit(0)) for name in year_columns))
    year_features = {
        f"after_{start}": F.least(
            F.greatest((year - float(start)) / (end - start), F.lit(0)), F.lit(1)
        )
        for start, end in pairwise(YEAR_KNOTS)
    }
    is_apartment_block = F.lower("usage_principal_bdnb_open").contains("collectif")
    return {
        **year_features,
        "undated": year.isNull().cast("int"),
        "is_block": F.when(is_apartment_block, 1).otherwise(0),
        "ln_footprint": F.ln(
            F.least(F.greatest("s_geom_groupe", F.lit(20)), F.lit(5000))
        ),
    }


def predict_energy_scores(
    building_groups: DataFrame, n_folds: int = N_FOLDS
) -> DataFrame:
    """Return each building's `known_score`, `predicted_score` and `energy_score` (known if present, else predicted).

    Buildings are assigned to folds by id hash, and each fold is predicted by a model trained on the other folds.
    A building's own rating never leaks into its prediction, so the error on rated buildings is out-of-sample.
    """
    features = _build_features()
    fold = F.pmod(F.xxhash64("batiment_groupe_id"), F.lit(n_folds)).cast("int")
    features_df = building_groups.withColumns(
        {**features, "known_score": rated_energy_score(), "fold": fold}
    )
    other_folds = F.explode(F.array_remove(F.lit(list(range(n_folds))), F.col("fold")))
    training_df = features_df.filter(F.col("known_score").isNotNull()).withColumn(
        "fold", other_folds
    )
    models = fit_least_squares(
        training_df, ["fold"], "known_score", list(features), RIDGE_PENALTY
    )

    unclipped = F.coalesce(
        F.rint(predict_linear(list(features))), F.lit(DEFAULT_ENERGY_SCORE)
    )
    min_score = min(ENERGY_SCORES.values())
    max_score = max(ENERGY_SCORES.values())
    predicted = F.least(F.greatest(unclipped, F.lit(min_score)), F.lit(max_score)).cast(
        "int"
    )
    return features_df.join(prepare_lookup(models), "fold", "left").select(
        F.col("batiment_groupe_id").alias("building_id"),
        "known_score",
        predicted.alias("predicted_score"),
        F.coalesce("known_score", predicted).alias("energy_score"),
    )
