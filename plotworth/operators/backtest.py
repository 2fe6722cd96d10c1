"""Backtests that build a price surface from earlier sales and evaluate it on later ones."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotworth.functions.prices import RecencyWeighting, weighted_mean
from plotworth.operators.surface import index_sales, trim_outliers, build_bounds_lookup
from plotworth.staging import prepare_lookup

TEST_START_DATE = datetime.date(2025, 1, 1)
# Decay rates per 100,000 days: no decay, a two-year half-life and a one-year half-life.
DECAY_RATES = (0, 95, 190)


def compute_prediction_errors(
    sales: DataFrame,
    mean_exprs: Mapping[str | int, Column],
    label_col: str,
    test_start: datetime.date,
) -> DataFrame:
    """Compute log price errors per resolution and property type for each cell averaging method.

    `mean_exprs` maps a label, returned in `label_col`, to an aggregate over the outlier-trimmed training
    sales. All methods share one pass over the training set and one over the test set, which is not trimmed.
    """
    indexed = index_sales(sales)
    is_training = F.col("transaction_date") < test_start
    training = indexed.filter(is_training)
    trimmed = trim_outliers(training, build_bounds_lookup(training))
    surface = trimmed.groupBy("cell", "property_type").agg(
        F.array(*mean_exprs.values()).alias("predicted")
    )
    predictions = indexed.filter(~is_training).join(
        prepare_lookup(surface), ["cell", "property_type"], "left"
    )

    metrics = []
    n_predicted = F.when(F.col("predicted").isNotNull(), F.col("n")).otherwise(0)
    for i, label in enumerate(mean_exprs):
        log_error = F.ln(F.col("predicted")[i] / F.col("price_m2"))
        mae = weighted_mean(F.abs(log_error), n_predicted)
        bias = F.exp(weighted_mean(log_error, n_predicted))
        metrics.append(
            F.struct(
                F.lit(label).alias(label_col),
                mae.alias("mean_abs_error"),
                bias.alias("bias_ratio"),
            )
        )
    totals = predictions.groupBy("res", "property_type").agg(
        F.sum("n").alias("n_test"),
        F.sum(n_predicted).alias("n_predicted"),
        F.array(*metrics).alias("scores"),
    )
    return totals.select("*", F.inline("scores")).drop("scores")


def _recency_weighted_mean(
    value: Column, recency: RecencyWeighting = RecencyWeighting()
) -> Column:
    era, weight = recency.of_day("transaction_date")
    return recency.mean(value, era, weight * F.col("n"))


def compare_means(
    sales: DataFrame, test_start: datetime.date = TEST_START_DATE
) -> DataFrame:
    """Compare the prediction errors of the geometric and arithmetic means, labelled by `mean_kind`."""
    mean_exprs = {
        "geometric": F.exp(_recency_weighted_mean(F.ln("price_m2"))),
        "arithmetic": _recency_weighted_mean(F.col("price_m2")),
    }
    return compute_prediction_errors(sales, mean_exprs, "mean_kind", test_start)


def compare_rates(
    sales: DataFrame,
    rates: Sequence[int] = DECAY_RATES,
    test_start: datetime.date = TEST_START_DATE,
) -> DataFrame:
    """Compare the prediction errors of the geometric mean across decay rates, labelled by `rate_per_100k`."""
    mean_exprs = {
        rate: F.exp(
            _recency_weighted_mean(F.ln("price_m2"), RecencyWeighting(rate / 100_000))
        )
        for rate in rates
    }
    return compute_prediction_errors(
        sales, mean_exprs, "rate_per_100k", test_start
    ).filter("n_predicted > 0")
