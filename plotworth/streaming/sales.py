"""Streaming jobs for raw sale records."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from plotworth.functions import hexgrid
from plotworth.functions.parsing import extract_commune_code
from plotworth.functions.prices import RUN_DATE, RecencyWeighting, geometric_mean
from plotworth.operators import surface
from plotworth.operators.cells import project_points
from plotworth.operators.changes import SURFACE_KEY, SURFACE_SCHEMA
from plotworth.operators.cities import CITY_COLUMNS
from plotworth.operators.parcels import parcel_points
from plotworth.operators.quantiles import compute_medians_by_type, count_sales_by_price
from plotworth.operators.sales import (
    SALE_DEDUP_KEY,
    clean_sales,
    filter_trailing_days,
    filter_has_parcel_id,
)
from plotworth.operators.skew import deduplicate_skewed_stream, join_micro_batch
from plotworth.sources.versioned import VersionedTable
from plotworth.staging import checkpointed, prepare_lookup, staged
from plotworth.streaming.job import (
    FILES_PER_BATCH,
    AppendJob,
    ForeachBatchJob,
    UpsertJob,
)

# Outlier bounds are computed from releases before this date and then held fixed.
BOUNDS_FROZEN_ON = datetime.date(2025, 1, 1)


class MarketSnapshot:
    """Static reference data for incoming sales: parcel points and outlier bounds from earlier releases."""

    def __init__(
        self,
        raw_df: DataFrame,
        cadastre: DataFrame,
        frozen_on: datetime.date = BOUNDS_FROZEN_ON,
    ):
        self.frozen_on = frozen_on
        self.points = staged(
            project_points(parcel_points(cadastre).filter(F.col("lon").isNotNull()))
        )
        self.spots = staged(surface.aggregate_parcel_points(self.points))
        history_df = surface.join_sales_parcels(
            clean_sales(raw_df.filter(F.col("release_date") < frozen_on)), self.spots
        )
        self.bounds = surface.build_bounds_lookup(surface.index_sales(history_df))


class CleanSalesJob(AppendJob):
    """Append clean sales to the transactions table."""

    schema = """record_id bigint, parcel_id string, transaction_date date, price_eur int, price_m2 int,
        built_area_m2 int, land_area_m2 int, main_rooms int, property_type string"""

    def transform(self, stream: DataFrame) -> DataFrame:
        return clean_sales(stream)


class CellPricesJob(UpsertJob):
    """Update the price surface incrementally. With frozen bounds, each cell is a running mean with fixed-size state.

    Each cell also stores the log of its total weight and its last batch ID, so a replayed batch is not applied twice.
    """

    schema, key = f"{SURFACE_SCHEMA}, log_weight double, batch bigint", tuple(
        SURFACE_KEY
    )

    def __init__(self, spark: SparkSession, out_dir: str, market: MarketSnapshot):
        super().__init__(spark, out_dir)
        self.market = market

    def transform(self, stream: DataFrame) -> DataFrame:
        return clean_sales(stream)

    def sink(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.foreachBatch(self._add_batch)

    def result(self) -> DataFrame:
        return super().result().drop("log_weight", "batch")

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        located_df = join_micro_batch(
            checkpointed(batch_df), self.market.spots, "parcel_id"
        )
        trimmed_df = surface.trim_outliers(
            surface.index_sales(surface.with_recency_weight(located_df)),
            self.market.bounds,
        )
        log_weight = (
            RecencyWeighting()
            .log_total(F.col("era"), F.col("weight"))
            .alias("log_weight")
        )
        updates_df = checkpointed(
            surface.unpack_cells(
                surface.compute_cell_geomean(trimmed_df, (), log_weight)
            )
        )

        existing_df = self.table.read().join(
            prepare_lookup(updates_df.select(SURFACE_KEY)), SURFACE_KEY, "left_semi"
        )
        combined_df = updates_df.unionByName(existing_df, allowMissingColumns=True)
        combined_df = combined_df.withColumn(
            "heavier", F.max("log_weight").over(Window.partitionBy(SURFACE_KEY))
        )
        weight = F.exp(F.col("log_weight") - F.col("heavier"))
        merged_df = combined_df.groupBy(SURFACE_KEY).agg(
            geometric_mean("price_m2", weight).alias("price_m2"),
            F.sum("tx_count").alias("tx_count"),
            (F.max("heavier") + F.ln(F.sum(weight))).alias("log_weight"),
            F.max("batch").alias("batch"),
        )
        self.table.upsert(
            merged_df.filter(f"batch IS DISTINCT FROM {batch_id}").withColumn(
                "batch", F.expr(f"{batch_id}L")
            )
        )


class OutlierAlertsJob(ForeachBatchJob):
    """Append an alert for each newly released sale that is an outlier at the finest resolution."""

    schema = "record_id bigint, fid bigint, parcel_id string, price_m2 int, p5 double, p95 double, reason string"

    def __init__(self, spark: SparkSession, out_dir: str, market: MarketSnapshot):
        super().__init__(spark, out_dir)
        self.market = market

    def transform(self, stream: DataFrame) -> DataFrame:
        return clean_sales(
            stream.filter(F.col("release_date") >= self.market.frozen_on)
        )

    def process(self, batch_df: DataFrame) -> DataFrame:
        located_df = join_micro_batch(batch_df, self.market.points, "parcel_id")
        return surface.find_outliers(
            surface.index_sales(located_df, [hexgrid.MAX_RES]), self.market.bounds
        )


class MonthlySalesJob(UpsertJob):
    """Maintain deduplicated sale counts and prices per commune and month, including late-arriving sales."""

    schema = "commune string, sale_month date, property_type string, n_sales bigint, total_eur bigint, price_m2 double"
    key = "commune", "sale_month", "property_type"

    def transform(self, stream: DataFrame) -> DataFrame:
        deduped_df = deduplicate_skewed_stream(
            filter_has_parcel_id(clean_sales(stream)).select(
                *SALE_DEDUP_KEY, "price_m2"
            ),
            SALE_DEDUP_KEY,
        )
        month = F.trunc("transaction_date", "month").alias("sale_month")
        return deduped_df.groupBy(
            extract_commune_code("parcel_id").alias("commune"), month, "property_type"
        ).agg(
            F.count("*").alias("n_sales"),
            F.sum("price_eur").alias("total_eur"),
            geometric_mean("price_m2").alias("price_m2"),
        )


class CityPricesJob(ForeachBatchJob):
    """Maintain exact median prices around selected cities, storing one report per run date.

    Each micro-batch is stored as counts per city, day and price, regardless of sale age. The job can therefore
    be restarted with a later run date: old sales drop out of the new report and earlier reports are retained.
    """

    schema = """place_id string, name string, population bigint, transaction_date date, property_type string,
        price_m2 int, n bigint"""
    report_schema = """run_date date, place_id string, name string, population bigint, n_sales bigint,
        price_all double, price_maison double, price_appartement double"""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        city_parcels: DataFrame,
        run_date: datetime.date = RUN_DATE,
    ):
        """`city_parcels` is the materialized output of `count_parcels_in_zones` grouped by `CITY_COLUMNS`."""
        super().__init__(spark, out_dir)
        self.city_parcels = city_parcels
        self.run_date = run_date
        self.reports = VersionedTable(
            spark, f"{out_dir}/reports", self.report_schema, ["run_date", "place_id"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return clean_sales(stream)

    def process(self, batch_df: DataFrame) -> DataFrame:
        city_sales_df = join_micro_batch(batch_df, self.city_parcels, "parcel_id")
        return count_sales_by_price(
            city_sales_df, [*CITY_COLUMNS, "transaction_date", "property_type"]
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store_batch(batch_df, batch_id)
        self.publish()

    def catch_up(self, input_dir: str, files_per_batch: int = FILES_PER_BATCH) -> bool:
        has_new_rows = super().catch_up(input_dir, files_per_batch)
        if not has_new_rows:
            self.publish()
        return has_new_rows

    def publish(self) -> None:
        """Recompute and overwrite the report for this run date from all data ingested so far."""
        medians_df = compute_medians_by_type(
            filter_trailing_days(super().result(), self.run_date), CITY_COLUMNS
        )
        other_reports_df = self.reports.read().filter(
            F.col("run_date") != self.run_date
        )
        self.reports.replace(
            other_reports_df.unionByName(
                medians_df.withColumn("run_date", F.lit(self.run_date))
            )
        )

    def result(self) -> DataFrame:
        return (
            self.reports.read()
            .filter(F.col("run_date") == self.run_date)
            .drop("run_date")
        )
