"""Create streaming jobs from the static input tables and run them on a directory of incoming files."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from plotworth.functions.prices import RUN_DATE
from plotworth.plans.steps import InputTables
from plotworth.staging import checkpointed
from plotworth.streaming import probes, sales
from plotworth.streaming.job import StreamJob


def create_stream_job(
    inputs: InputTables,
    stream: str,
    out_dir: str,
    run_date: datetime.date = RUN_DATE,
    frozen_on: datetime.date = sales.BOUNDS_FROZEN_ON,
) -> StreamJob:
    """Create the named streaming job, precomputing the static data it needs."""

    def build_market_snapshot() -> sales.MarketSnapshot:
        return sales.MarketSnapshot(
            inputs.table("sale_records"), inputs.table("cadastre"), frozen_on
        )

    spark = inputs.spark
    job_factories = {
        "clean_sales": lambda: sales.CleanSalesJob(spark, out_dir),
        "cell_prices": lambda: sales.CellPricesJob(
            spark, out_dir, build_market_snapshot()
        ),
        "outlier_alerts": lambda: sales.OutlierAlertsJob(
            spark, out_dir, build_market_snapshot()
        ),
        "monthly_sales": lambda: sales.MonthlySalesJob(spark, out_dir),
        "city_prices": lambda: sales.CityPricesJob(
            spark, out_dir, inputs.city_parcels(), run_date
        ),
        "price_lookups": lambda: probes.PriceLookupsJob(
            spark, out_dir, checkpointed(inputs.priced_areas())
        ),
    }
    if stream not in job_factories:
        raise ValueError(
            f"unknown stream {stream!r}; there are {', '.join(job_factories)}"
        )
    return job_factories[stream]()


def run_stream_available_now(
    spark: SparkSession,
    data_dir: str,
    stream: str,
    inbox: str,
    out_dir: str,
    run_date: datetime.date = RUN_DATE,
    frozen_on: datetime.date = sales.BOUNDS_FROZEN_ON,
) -> DataFrame:
    """Process the files added to `inbox` since the stream last ran, and return its result.

    Supported streams are clean_sales, cell_prices, outlier_alerts, monthly_sales, city_prices and price_lookups.
    City prices cover the year before `run_date`, which may advance between runs. Outlier bounds
    are computed from the releases before `frozen_on`.
    """
    job = create_stream_job(
        InputTables(spark, data_dir), stream, f"{out_dir}/{stream}", run_date, frozen_on
    )
    job.catch_up(inbox)
    return job.result()
