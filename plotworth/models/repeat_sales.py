"""A quarterly repeat-sales price index (Bailey, Muth and Nourse 1963)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plotworth.operators.sales import filter_has_parcel_id
from plotworth.session import ship_package

DWELLING_KEY = ("parcel_id", "premier_lot", "property_type", "built_area_m2")


def aggregate_resale_pairs(sales: DataFrame) -> DataFrame:
    """Count resales and sum their log price ratios for each pair of `earlier` and `later` quarters.

    Only a dwelling's first sale in each quarter is kept, which bounds its window partition to one row per quarter.
    """
    first_price = F.min(F.struct("transaction_date", "record_id", "price_eur"))[
        "price_eur"
    ]
    quarter = F.trunc("transaction_date", "quarter").alias("later")
    quarterly_sales = (
        filter_has_parcel_id(sales)
        .groupBy(*DWELLING_KEY, quarter)
        .agg(first_price.alias("price"))
    )
    dwelling_window = Window.partitionBy(*DWELLING_KEY).orderBy("later")
    resales = quarterly_sales.select(
        F.lag("later").over(dwelling_window).alias("earlier"),
        "later",
        F.ln(F.col("price") / F.lag("price").over(dwelling_window)).alias("change"),
    )
    by_quarter_pair = resales.filter(F.col("earlier").isNotNull()).groupBy(
        "earlier", "later"
    )
    return by_quarter_pair.agg(F.count("*").alias("n"), F.sum("change").alias("change"))


def _solve_index(sums: pa.Table) -> pa.Table:
    quarters, indices = np.unique(
        [sums[name].to_numpy() for name in ("earlier", "later")], return_inverse=True
    )
    (earlier, later), n_quarters = indices.reshape(2, -1), len(quarters)
    pair_counts = np.zeros((n_quarters, n_quarters), np.int64)
    pair_counts[earlier, later] = pair_counts[later, earlier] = sums["n"].to_numpy()
    log_ratio_sums = sums["change"].to_numpy()
    rhs = np.bincount(later, log_ratio_sums, n_quarters) - np.bincount(
        earlier, log_ratio_sums, n_quarters
    )

    connected = np.arange(n_quarters) == 0
    while (frontier := pair_counts[connected].any(axis=0) & ~connected).any():
        connected |= frontier
    free_indices = np.flatnonzero(connected)[1:]
    normal_matrix = np.diag(pair_counts.sum(axis=0)) - pair_counts
    log_index = np.zeros(n_quarters)
    log_index[free_indices] = np.linalg.solve(
        normal_matrix[np.ix_(free_indices, free_indices)], rhs[free_indices]
    )
    price_index = pa.array(100 * np.exp(log_index), mask=~connected)
    return pa.table(
        {
            "quarter_start": quarters,
            "n_pairs": pair_counts.sum(axis=0),
            "price_index": price_index,
        }
    )


def fit_repeat_sales_index(sales: DataFrame) -> DataFrame:
    """Fit the quarterly index by least squares, with the first quarter as base 100.

    The index is null for quarters that no chain of resales connects to the base quarter.
    The solver task receives one row per pair of quarters, regardless of the number of sales.
    """
    ship_package(sales.sparkSession)
    output_schema = "quarter_start date, n_pairs bigint, price_index double"
    return (
        aggregate_resale_pairs(sales)
        .groupBy()
        .applyInArrow(_solve_index, output_schema)
    )
