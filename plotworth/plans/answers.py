"""Read-only queries against a finished build. The build's original inputs are not required."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotworth.functions.prices import ESTIMATE_COLUMNS, RUN_DATE
from plotworth.operators import cities, estimates, map_lookup
from plotworth.operators.sales import filter_trailing_days
from plotworth.plans.build import CITY_PARCELS, STAGES, Build, read_finished_stages
from plotworth.plans.steps import PRICED_AREA_COLUMNS, InputTables, resolve_output_dir
from plotworth.session import run_concurrently
from plotworth.sources.tables import SCHEMAS, is_table_written, load

NEXT_REPORT_DATE = datetime.date(2026, 4, 1)


class FinishedBuild:
    """Read-only access to the output tables of a finished build."""

    def __init__(self, spark: SparkSession, build_dir: str):
        self.spark, self.build_dir = spark, build_dir
        finished = read_finished_stages(spark, build_dir)
        missing = [name for name in STAGES if name not in finished]
        missing = missing or [
            name
            for name in (*STAGES, CITY_PARCELS)
            if not is_table_written(spark, f"{build_dir}/{name}")
        ]
        if missing:
            raise FileNotFoundError(
                f"there is no finished build in {build_dir}: it lacks {', '.join(missing)}"
            )

    def price_shapes(self, shapes: DataFrame, fallback: bool = False) -> DataFrame:
        """Add house and apartment estimates and cell counts to shapes (shape_id, res, geom, ...), dropping `geom`."""
        return estimates.estimate_areas(
            shapes, self._table("cell_values"), ["shape_id"], fallback
        ).drop("geom")

    def price_points(self, probes: DataFrame) -> DataFrame:
        """Return the area and prices shown on the map for each distinct probe (probe_id, lon, lat, zoom)."""
        priced_areas = self._table("estimates").select(*PRICED_AREA_COLUMNS, "geom")
        matches = map_lookup.find_containing_areas(
            probes, map_lookup.index_visible_areas(priced_areas)
        )
        return map_lookup.with_area_details(matches, priced_areas)

    def report_cities(self, run_date: datetime.date) -> DataFrame:
        """Return sale counts and median prices per city from one year before `run_date`, with no end date."""
        recent_sales = filter_trailing_days(self._table("transactions"), run_date)
        return cities.compute_zone_medians(recent_sales, self._table(CITY_PARCELS))

    def _table(self, name: str) -> DataFrame:
        return load(self.spark, f"{self.build_dir}/{name}")


def price_shapes_from_build(
    spark: SparkSession, build_dir: str, shapes: str, fallback: bool = False
) -> DataFrame:
    """Estimate prices for the shapes in a Parquet table using a finished build's price surface."""
    shapes_df = (
        spark.read.schema(SCHEMAS["query_shapes"])
        .parquet(shapes)
        .withColumnRenamed("geometry", "geom")
    )
    return FinishedBuild(spark, build_dir).price_shapes(shapes_df, fallback)


def price_points_from_build(
    spark: SparkSession, build_dir: str, probes: str
) -> DataFrame:
    """Look up prices for the map probes in a Parquet table using a finished build's estimates."""
    return FinishedBuild(spark, build_dir).price_points(
        spark.read.schema(SCHEMAS["map_probes"]).parquet(probes)
    )


def report_cities_from_build(
    spark: SparkSession, build_dir: str, run_date: datetime.date = RUN_DATE
) -> DataFrame:
    """Recompute the city report for another date using a finished build's sales."""
    return FinishedBuild(spark, build_dir).report_cities(run_date)


def run_queries_from_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    report_date: datetime.date = NEXT_REPORT_DATE,
) -> DataFrame:
    """Finish the build if needed, then union its shape prices, probe prices and city report for `report_date`."""
    inputs = InputTables(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    Build(spark, data_dir, out_dir).run(resume=True)
    build = FinishedBuild(spark, out_dir)
    shapes, probes, report = run_concurrently(
        spark,
        lambda: build.price_shapes(inputs.shapes()).withColumnRenamed("title", "name"),
        lambda: build.price_points(inputs.table("map_probes")),
        lambda: build.report_cities(report_date),
    )
    price_aliases = {
        column: f"price_{property_type.lower()}"
        for property_type, column in ESTIMATE_COLUMNS.items()
    }

    def align_schema(df: DataFrame, kind: str, id_col: str) -> DataFrame:
        overall_price = (
            F.col("price_all")
            if "price_all" in df.columns
            else F.lit(None).cast("double")
        )
        request_cols = F.lit(kind).alias("kind"), F.col(id_col).cast("string").alias(
            "request_id"
        )
        return df.withColumnsRenamed(price_aliases).select(
            *request_cols,
            "name",
            overall_price.alias("price_all"),
            *price_aliases.values(),
        )

    results = (
        (shapes, "shape", "shape_id"),
        (probes, "probe", "probe_id"),
        (report, "city", "place_id"),
    )
    return reduce(DataFrame.union, (align_schema(*result) for result in results))
