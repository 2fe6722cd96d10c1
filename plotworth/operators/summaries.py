"""Sales summaries that complement the price surface: adaptive cells and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotworth.functions import hexgrid, parsing
from plotworth.operators.areas import COUNTRY_ID
from plotworth.operators.cells import (
    ANCESTOR_KEY,
    CELL_KEY,
    explode_cell_ancestors,
    index_points,
    project_points,
)
from plotworth.operators.quantiles import (
    Quantile,
    compute_median_price,
    count_sales_by_price,
    compute_price_quantiles,
)
from plotworth.operators.sales import filter_has_parcel_id
from plotworth.operators.surface import BOUND_PERCENTILES
from plotworth.staging import checkpointed, prepare_lookup

MAX_SALES_PER_CELL = 200
# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500
# Sketches with different weights are merged by sampling this many evenly spaced quantiles from each.
SKETCH_POINTS = 200
# 2 ** 13 HyperLogLog registers have a standard error of 1.1%; small counts are nearly exact.
DISTINCT_SKETCH_BITS = 13


def adaptive_cells(
    located_sales: DataFrame, max_sales: int = MAX_SALES_PER_CELL
) -> DataFrame:
    """Compute median prices in mixed-resolution cells, splitting cells with over `max_sales` into their children.

    Counts never increase from parent to child, so no iteration is needed: each finest-resolution cell
    is assigned to its coarsest ancestor within the limit, or to itself if there is none.
    """
    counts = checkpointed(
        count_sales_by_price(index_points(located_sales, [hexgrid.MAX_RES]), CELL_KEY)
    )
    cell_ancestors = checkpointed(
        explode_cell_ancestors(counts.groupBy(*CELL_KEY).agg(F.sum("n").alias("n")))
    )
    ancestor_counts = cell_ancestors.groupBy(*ANCESTOR_KEY).agg(
        F.sum("n").alias("size")
    )
    eligible_ancestors = ancestor_counts.filter(
        (F.col("size") <= max_sales) | (F.col("ancestor_res") == hexgrid.MAX_RES)
    )
    coarsest_ancestor = [
        F.min_by(name, "ancestor_res").alias(name) for name in ANCESTOR_KEY
    ]
    cell_mapping = (
        cell_ancestors.join(prepare_lookup(eligible_ancestors), ANCESTOR_KEY)
        .groupBy(*CELL_KEY)
        .agg(*coarsest_ancestor)
    )
    medians = compute_median_price(
        counts.join(prepare_lookup(cell_mapping), CELL_KEY), ANCESTOR_KEY
    )
    return medians.withColumnsRenamed(dict(zip(ANCESTOR_KEY, CELL_KEY)))


def approximate_bounds(located_sales: DataFrame) -> DataFrame:
    """Compute exact `n_sales` and approximate `p5` and `p95` per cell, in one pass over rows weighted by `n`.

    Sketches do not support weights, so one is built per cell and `n`, then sampled into price counts for merging.
    """
    probabilities = [(i + 0.5) / SKETCH_POINTS for i in range(SKETCH_POINTS)]
    sketches = (
        index_points(located_sales)
        .groupBy(*CELL_KEY, "n")
        .agg(
            F.count("*").alias("n_rows"),
            F.least(F.count("*"), F.lit(SKETCH_POINTS)).alias("n_points"),
            F.percentile_approx("price_m2", probabilities, QUANTILE_ACCURACY).alias(
                "prices"
            ),
        )
    )
    sample_sql = f"""struct(
        prices[int((i + 0.5D) * {SKETCH_POINTS} / n_points)] AS price_m2,
        n * ((i + 1) * n_rows div n_points - i * n_rows div n_points) AS n)"""
    counts = sketches.selectExpr(
        *CELL_KEY, f"inline(transform(sequence(0, n_points - 1), i -> {sample_sql}))"
    )
    low, high = map(Quantile, BOUND_PERCENTILES)
    return compute_price_quantiles(counts, CELL_KEY, p5=low, p95=high)


def approximate_medians(sales: DataFrame) -> DataFrame:
    """Approximate yearly medians by property type for the country and each department, commune and section."""
    codes_by_level = {
        "country": F.lit(COUNTRY_ID),
        "department": F.substring("parcel_id", 1, 2),
        "commune": parsing.extract_commune_code("parcel_id"),
        "section": parsing.extract_section_id("parcel_id"),
    }
    stack_args = (
        arg for level, code in codes_by_level.items() for arg in (F.lit(level), code)
    )
    stacked = filter_has_parcel_id(sales).select(
        "*", F.stack(F.lit(len(codes_by_level)), *stack_args).alias("level", "code")
    )
    median = F.percentile_approx("price_m2", 0.5, QUANTILE_ACCURACY).cast("double")
    groups = stacked.groupBy(
        "level", "code", F.year("transaction_date").alias("sale_year"), "property_type"
    )
    return groups.agg(F.count("*").alias("n_sales"), median.alias("median_price_m2"))


def approximate_parcel_counts(sales: DataFrame, points: DataFrame) -> DataFrame:
    """Compute exact `n_sales` and the approximate distinct count of sold parcels per cell."""
    sale_counts = prepare_lookup(sales.groupBy("parcel_id").count())
    parcels = points.filter(F.col("lon").isNotNull()).join(sale_counts, "parcel_id")
    distinct_count = F.hll_sketch_estimate(
        F.hll_sketch_agg("parcel_id", DISTINCT_SKETCH_BITS)
    )
    cells = index_points(project_points(parcels)).groupBy(*CELL_KEY)
    return cells.agg(F.sum("count").alias("n_sales"), distinct_count.alias("n_parcels"))
