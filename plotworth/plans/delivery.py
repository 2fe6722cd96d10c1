"""Run the full build directly from raw source files in their published formats."""

from __future__ import annotations

import datetime
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotworth import files
from plotworth.functions.prices import RUN_DATE
from plotworth.operators.areas import ADMIN_LAYERS, AREA_KEY
from plotworth.operators.cities import COUNTRY_CODE, get_first_feature
from plotworth.plans.build import Build
from plotworth.plans.imports import POSTCODE_LAYER, clean_sales_from_files
from plotworth.plans.steps import PRICED_AREA_COLUMNS, InputTables, resolve_output_dir
from plotworth.sources.gazetteer import scan_gazetteer
from plotworth.sources.geojson import scan_geojson
from plotworth.sources.geopackage import scan_sqlite
from plotworth.sources.sale_files import FILE_PATTERN
from plotworth.sources.tables import SCHEMAS
from plotworth.staging import with_merge_hint

# Input paths relative to the delivery directory.
DELIVERY_PATHS = {
    "sale_records": "sales",
    "admin_outlines": "outlines",
    "postcode_areas": "postcodes.gpkg",
    "cadastre": "cadastre.parquet",
    "places": "places",
}
PLACES_PARTITION_PATH = "theme=divisions/type=division"


class DeliveryInputs(InputTables):
    """Input tables read from delimited sale files, GeoJSON, a GeoPackage, the cadastre and a partitioned gazetteer."""

    def path(self, name: str) -> str:
        return f"{self.folder}/{DELIVERY_PATHS[name]}"

    def table(self, name: str) -> DataFrame:
        if name == "postcode_areas":
            return scan_sqlite(
                self.spark, self.path(name), POSTCODE_LAYER, SCHEMAS[name]
            )
        if name == "places":
            return scan_gazetteer(
                self.spark, self.path(name), COUNTRY_CODE, PLACES_PARTITION_PATH
            )
        return super().table(name)

    def admin_features(self) -> DataFrame:
        return scan_geojson(
            self.spark,
            f"{self.path('admin_outlines')}/{{{','.join(ADMIN_LAYERS)}}}.geojson",
        )

    def mainland(self) -> DataFrame:
        return get_first_feature(
            scan_geojson(self.spark, f"{self.path('admin_outlines')}/country.geojson")
        )

    def require(self, names: Collection[str]) -> None:
        glob_suffixes = {
            "sale_records": [f"/{FILE_PATTERN}"],
            "admin_outlines": [f"/{layer}.geojson" for layer in ADMIN_LAYERS],
            "places": [f"/{PLACES_PARTITION_PATH}"],
        }
        for pattern in (
            self.path(name) + suffix
            for name in names
            for suffix in glob_suffixes.get(name, [""])
        ):
            if not files.glob_files(self.spark, pattern):
                raise FileNotFoundError(f"the delivery lacks {pattern}")
        super().require({"cadastre"} & {*names})
        if "postcode_areas" in names:
            self.table("postcode_areas")


class DeliveryBuild(Build):
    """A build whose `data_dir` is a delivery directory of raw source files."""

    @property
    def inputs(self) -> DeliveryInputs:
        return DeliveryInputs(self.spark, self.data_dir)

    def store_transactions(self) -> None:
        clean_sales_from_files(
            self.spark, self.inputs.path("sale_records"), self.out_dir
        )


def build_from_delivered_files(
    spark: SparkSession,
    delivery_dir: str,
    out_dir: str | None = None,
    run_date: datetime.date = RUN_DATE,
    resume: bool = False,
) -> DataFrame:
    """Run and write all eight stages from raw source files, and return the priced areas with their tile counts."""
    build = DeliveryBuild(
        spark, delivery_dir, resolve_output_dir(spark, out_dir), run_date
    )
    build.run(resume=resume)
    tile_counts = (
        build.stored("tiles").groupBy(AREA_KEY).agg(F.count("*").alias("n_tiles"))
    )
    areas = build.stored("estimates").select(*PRICED_AREA_COLUMNS)
    return areas.join(with_merge_hint(tile_counts), AREA_KEY, "left").fillna(
        0, ["n_tiles"]
    )
