"""Jobs that clean raw sale records and report on data quality."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from plotworth.operators import sales
from plotworth.operators.numbering import assign_row_ids
from plotworth.operators.summaries import approximate_medians
from plotworth.plans.steps import InputTables, resolve_output_dir
from plotworth.sources.tables import write_table
from plotworth.staging import staged

log = logging.getLogger(__name__)


def parse_sale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw sale records into typed columns: parcel id, date, numeric fields and price per square metre."""
    raw_sales = InputTables(spark, data_dir).table("sale_records")
    return sales.parse_sales(raw_sales).select("record_id", *sales.SALE_COLUMNS)


def store_transactions(cleaned_sales: DataFrame, path: str) -> DataFrame:
    """Assign transaction ids to cleaned sales in `record_id` order, write them and log the row count."""
    transactions = write_table(
        assign_row_ids(staged(cleaned_sales), "record_id", "transaction_id"), path
    )
    log.info("%d clean sales stored in %s", transactions.count(), path)
    return transactions


def build_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the plausible single-lot house and apartment sales, with ids assigned in source order."""
    return store_transactions(
        InputTables(spark, data_dir).sales(),
        f"{resolve_output_dir(spark, out_dir)}/transactions",
    )


def quarantine_rejected_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each rejected record with the validation rules it fails, so that dropped rows can be audited."""
    rejected = sales.rejected_sales(InputTables(spark, data_dir).table("sale_records"))
    stored = write_table(
        rejected, f"{resolve_output_dir(spark, out_dir)}/rejected_sales"
    )
    counts_by_reason = stored.groupBy("first_reason").count().collect()
    log.info("rejected lines by first reason: %s", dict(sorted(counts_by_reason)))
    return stored.select("record_id", "first_reason", "reasons")


def recover_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales with lenient parsing to recover records with multiple price separators or one-letter sections."""
    return sales.recovered_sales(InputTables(spark, data_dir).table("sale_records"))


def sale_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per department how many cleaned sales match a parcel, and why the rest are unmatched."""
    inputs = InputTables(spark, data_dir)
    return sales.count_match_statuses(
        inputs.table("sale_records"), inputs.table("cadastre")
    )


def repeated_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicates in the cleaned sales, which are counted more than once in every price estimate."""
    return sales.repeated_sales(InputTables(spark, data_dir).sales())


def approx_median_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate yearly median prices for the country and each department, commune and section."""
    return approximate_medians(InputTables(spark, data_dir).sales())
