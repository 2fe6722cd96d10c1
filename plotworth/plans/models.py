"""Model training jobs."""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotworth.functions.parsing import round_to_euros
from plotworth.functions.prices import RUN_DATE
from plotworth.models.energy_scores import predict_energy_scores
from plotworth.models.price_classes import classify_prices
from plotworth.models.price_factors import fit_price_factors
from plotworth.models.repeat_sales import fit_repeat_sales_index
from plotworth.models.sale_prices import SalePriceModel, prepare_sales
from plotworth.operators.areas import AREA_KEY
from plotworth.operators.backtest import TEST_START_DATE
from plotworth.operators.buildings import DEFAULT_ENERGY_SCORE
from plotworth.plans.buildings import enrich_sales
from plotworth.plans.steps import InputTables, resolve_output_dir
from plotworth.staging import checkpointed, materialize_with_metrics

log = logging.getLogger(__name__)


def train_sale_price_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: datetime.date = TEST_START_DATE,
) -> DataFrame:
    """Train and save a price model on sales before `test_from`, then reload it to score the test set."""
    path = f"{resolve_output_dir(spark, out_dir)}/sale_price_model"
    sales = prepare_sales(
        enrich_sales(spark, data_dir),
        InputTables(spark, data_dir).parcel_points(),
        test_from,
    )
    is_train = F.col("transaction_date") < test_from
    SalePriceModel.fit(sales.filter(is_train)).save(path)

    predictions = SalePriceModel.load(spark, path).predict(sales.filter(~is_train))
    prediction_columns = "baseline_price_m2", "predicted_price_m2"
    result, errors = materialize_with_metrics(
        predictions.select(
            "record_id", "property_type", "price_m2", *prediction_columns
        ),
        **{
            name: F.percentile_approx(F.expr(f"abs(ln({name} / price_m2))"), 0.5, 1000)
            for name in prediction_columns
        },
    )
    log.info("median absolute log error on later sales: %s", errors)
    return result


def learn_price_factors(
    spark: SparkSession, data_dir: str, run_date: datetime.date = RUN_DATE
) -> DataFrame:
    """Estimate the effects of size, energy score, local income and time on price, per property type."""
    return fit_price_factors(enrich_sales(spark, data_dir), run_date)


def learn_energy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each building's energy score, to impute missing ratings more accurately than a fixed default."""
    known_score = F.col("known_score")
    scores, errors = materialize_with_metrics(
        predict_energy_scores(InputTables(spark, data_dir).table("building_groups")),
        model=F.avg(F.abs(F.col("predicted_score") - known_score)),
        default=F.avg(F.abs(DEFAULT_ENERGY_SCORE - known_score)),
    )
    log.info("mean absolute error on rated buildings: %s", errors)
    return scores


def learn_repeat_sales_index(
    spark: SparkSession, data_dir: str, run_date: datetime.date = RUN_DATE
) -> DataFrame:
    """Fit a quarterly repeat-sales price index, which controls for changes in the mix of dwellings sold."""
    sales = InputTables(spark, data_dir).sales("premier_lot")
    return fit_repeat_sales_index(sales.filter(F.col("transaction_date") < run_date))


def fit_price_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster house prices into five classes per level, as an alternative to fixed colour stops."""
    priced_areas = (
        InputTables(spark, data_dir)
        .priced_areas()
        .filter(F.col("price_estimate").isNotNull())
    )
    return classify_prices(
        checkpointed(
            priced_areas.select(
                *AREA_KEY, round_to_euros("price_estimate").alias("price_m2")
            )
        )
    )
