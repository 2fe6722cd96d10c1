"""The full build pipeline, from raw sales and boundaries to price layers, map tiles and the city report."""

from __future__ import annotations

import datetime
import hashlib
import json
import logging
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotworth import files
from plotworth.functions.prices import ESTIMATE_COLUMNS, RUN_DATE
from plotworth.geometry.projections import DEGREES
from plotworth.operators import cities, estimates, surface
from plotworth.operators.areas import AREA_KEY
from plotworth.operators.sales import filter_trailing_days
from plotworth.plans.cities import store_cities
from plotworth.plans.land import build_parcels, store_areas
from plotworth.plans.maps import store_tile_pieces
from plotworth.plans.sales import build_transactions
from plotworth.plans.steps import PRICED_AREA_COLUMNS, InputTables, resolve_output_dir
from plotworth.sources.layers import write_layer
from plotworth.sources.tables import is_table_written, load, write_table

# Stages in execution order, mapped to their input tables. Each stage writes to a directory of the same name.
STAGES = {
    "transactions": ("sale_records",),
    "parcels": ("cadastre",),
    "areas": ("admin_outlines", "cadastre", "postcode_areas"),
    "cell_values": ("cadastre",),
    "estimates": (),
    "tiles": (),
    "cities": ("admin_outlines", "places"),
    "city_report": ("cadastre",),
}
# Written alongside the city report so the report can be recomputed for a later date without the cadastre.
CITY_PARCELS = "city_parcels"
PROGRESS_FILE = "_progress.json"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Build:
    """A build that writes to `out_dir`. Each stage is a `store_STAGE` method that reads upstream stage outputs."""

    spark: SparkSession
    data_dir: str
    out_dir: str
    run_date: datetime.date = RUN_DATE

    @property
    def inputs(self) -> InputTables:
        """The build's input tables."""
        return InputTables(self.spark, self.data_dir)

    def run(self, until: str = "city_report", resume: bool = False) -> list[str]:
        """Run the stages through `until`, stopping on failure, and return the names of those that ran.

        A stage is marked finished only after its output is written. With `resume`, the leading stages
        that already finished with the same inputs and run date are skipped.
        """
        stages = list(STAGES)[: list(STAGES).index(until) + 1]
        self.inputs.require(
            sorted({table for name in stages for table in STAGES[name]})
        )
        fingerprints = {name: self._stamp(name) for name in stages}
        finished = read_finished_stages(self.spark, self.out_dir) if resume else {}
        up_to_date = [
            finished.get(name) == fingerprints[name]
            and is_table_written(self.spark, self.path(name))
            for name in stages
        ]
        start_index = [*up_to_date, False].index(False)

        for index in range(start_index, len(stages)):
            self._record_progress({name: fingerprints[name] for name in stages[:index]})
            log.info("stage %d of %d: %s", index + 1, len(stages), stages[index])
            getattr(self, f"store_{stages[index]}")()
        if start_index < len(stages):
            self._record_progress(fingerprints)
        return stages[start_index:]

    def path(self, stage: str) -> str:
        """Return a stage's output path."""
        return f"{self.out_dir}/{stage}"

    def stored(self, stage: str) -> DataFrame:
        """Read a stage's output table."""
        return load(self.spark, self.path(stage))

    def row_counts(self) -> DataFrame:
        """Return the output row count of each stage."""
        counts = [
            self.stored(name).selectExpr(
                f"{stage_no} AS stage_no", f"'{name}' AS stage", "count(*) AS row_count"
            )
            for stage_no, name in enumerate(STAGES, 1)
        ]
        return reduce(DataFrame.union, counts)

    def store_transactions(self) -> None:
        build_transactions(self.spark, self.data_dir, self.out_dir)

    def store_parcels(self) -> None:
        build_parcels(self.spark, self.data_dir, self.out_dir)

    def store_areas(self) -> None:
        store_areas(self.inputs, self.out_dir)

    def store_cell_values(self) -> None:
        # Locate sales using the original cadastre geometries, not the simplified ones.
        located_sales = surface.join_sales_distinct_points(
            self.stored("transactions"), self.inputs.parcel_points()
        )
        write_table(
            surface.compute_price_surface(
                surface.materialise_located_sales(located_sales)
            ),
            self.path("cell_values"),
            ["res"],
        )

    def priced_areas(self) -> DataFrame:
        """Estimate prices for the stored areas from the stored price surface."""
        areas = estimates.with_level_resolution(self.stored("areas"))
        priced = estimates.estimate_areas(areas, self.stored("cell_values"), AREA_KEY)
        return priced.select(*PRICED_AREA_COLUMNS, "geom")

    def store_estimates(self) -> None:
        write_layer(self.priced_areas(), self.path("estimates"), DEGREES, ["level"])

    def store_tiles(self) -> None:
        store_tile_pieces(
            self.stored("estimates").select(*PRICED_AREA_COLUMNS, "geom"),
            self.path("tiles"),
        )

    def store_cities(self) -> None:
        store_cities(self.inputs, self.out_dir)

    def store_city_report(self) -> None:
        recent_sales = filter_trailing_days(self.stored("transactions"), self.run_date)
        city_parcels = write_table(
            cities.count_parcels_in_zones(self.inputs.parcels(), self.stored("cities")),
            self.path(CITY_PARCELS),
        )
        report = write_table(
            cities.city_medians(recent_sales, city_parcels), self.path("city_report")
        )
        rows = report.orderBy(F.desc_nulls_last("population"), "name").take(
            cities.N_CITIES
        )
        lines = [report.columns, ["---"] * len(report.columns), *rows]
        log.info(
            "city prices:\n%s",
            "\n".join(f"| {' | '.join(map(str, line))} |" for line in lines),
        )

    def _stamp(self, stage: str) -> str:
        """Return a fingerprint of the run date and the paths, sizes and timestamps of a stage's input tables."""
        file_info = [
            files.get_file_info(self.spark, self.inputs.path(table))
            for table in STAGES[stage]
        ]
        return hashlib.sha256(repr((self.run_date, file_info)).encode()).hexdigest()

    def _record_progress(self, fingerprints: dict[str, str]) -> None:
        files.write(
            self.spark, self.path(PROGRESS_FILE), json.dumps(fingerprints, indent=2)
        )


def read_finished_stages(spark: SparkSession, out_dir: str) -> dict[str, str]:
    """Read the finished stages and their input fingerprints from the progress file in `out_dir`."""
    path = f"{out_dir}/{PROGRESS_FILE}"
    try:
        return (
            json.loads(files.read_text(spark, path))
            if files.exists(spark, path)
            else {}
        )
    except (json.JSONDecodeError, Py4JJavaError):
        log.warning("%s cannot be read; no stage counts as finished", path)
        return {}


def run_full_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: datetime.date = RUN_DATE,
    resume: bool = False,
) -> DataFrame:
    """Run all eight stages, write their outputs and return the row count of each."""
    build = Build(spark, data_dir, resolve_output_dir(spark, out_dir), run_date)
    build.run(resume=resume)
    return build.row_counts()


def resume_stopped_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: datetime.date = RUN_DATE,
) -> DataFrame:
    """Resume a build through the estimates stage, skipping finished stages, and summarise the estimates by level."""
    build = Build(spark, data_dir, resolve_output_dir(spark, out_dir), run_date)
    build.run(until="estimates", resume=True)
    agg_exprs = [
        agg_func(column).alias(f"{prefix}_{property_type.lower()}")
        for prefix, agg_func in (("n", F.count), ("mean", F.avg))
        for property_type, column in ESTIMATE_COLUMNS.items()
    ]
    return (
        build.stored("estimates")
        .groupBy("level")
        .agg(F.count("*").alias("n_areas"), *agg_exprs)
    )
