"""Jobs that incrementally update stored results with new data, avoiding a full rebuild."""

from __future__ import annotations

import datetime
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotworth import files
from plotworth.operators import changes, surface, tiles
from plotworth.operators.areas import LEVEL_RESOLUTIONS
from plotworth.operators.parcels import get_versions_to_upsert
from plotworth.operators.sales import clean_sales
from plotworth.plans.steps import InputTables, resolve_output_dir
from plotworth.session import run_concurrently
from plotworth.sources.versioned import VersionedTable
from plotworth.staging import checkpointed, prepare_lookup, staged

PARCEL_VERSION_SCHEMA = (
    "parcel_id string, fid bigint, updated date, land_area_sqm bigint, geometry binary"
)

# Relative tolerance for floating-point error due to summation order; cells within it are not rewritten.
_SUMMATION_TOLERANCE = 1e-13


class IncrementalPriceSurface:
    """A price surface that is updated incrementally with each sales release.

    New sales shift the outlier bounds, which can include or exclude earlier sales in any cell. Each release is
    therefore stored alongside the surface as counts and weights aggregated by cell and price. Earlier sales are
    never parsed, geolocated or indexed again, and only changed cells are written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.tallies_path = f"{path}/tallies"
        self.releases_path = f"{path}/releases.txt"
        self.table = VersionedTable(
            spark, f"{path}/cells", changes.SURFACE_SCHEMA, changes.SURFACE_KEY
        )

    def releases(self) -> set[datetime.date]:
        """Return the dates of the releases that have been fully merged."""
        text = (
            files.read_text(self.spark, self.releases_path)
            if files.exists(self.spark, self.releases_path)
            else ""
        )
        return set(map(datetime.date.fromisoformat, text.split("\n")[:-1]))

    def merge(
        self,
        raw_sales: DataFrame,
        releases: Collection[datetime.date],
        points: DataFrame,
    ) -> DataFrame:
        """Merge the raw records of the given releases and return a change report covering every cell.

        Reprocessing a release overwrites its partition. The surface is updated in a single commit.
        """
        sales = clean_sales(
            raw_sales.filter(F.col("release_date").isin(list(releases))),
            ["release_date"],
        )
        indexed = surface.index_sales(
            surface.with_recency_weight(
                surface.join_sales_distinct_points(sales, points)
            )
        )
        new_aggregates = surface.aggregate_price_sums(indexed, ["release_date"])
        writer = new_aggregates.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("release_date").parquet(self.tallies_path)

        aggregates = self.spark.read.schema(new_aggregates.schema).parquet(
            self.tallies_path
        )
        merged = surface.compute_cell_geomean(
            surface.trim_outliers(aggregates, surface.build_bounds_lookup(aggregates))
        )
        report = checkpointed(
            changes.surface_changes(self.table.read(), surface.unpack_cells(merged))
        )
        is_changed = f"action != 'keep' OR abs(price_m2 / old_price_m2 - 1) > {_SUMMATION_TOLERANCE}"
        self.table.upsert(
            report.filter(is_changed).withColumn("deleted", F.col("action") == "delete")
        )
        manifest = "".join(
            f"{release}\n" for release in sorted({*self.releases(), *releases})
        )
        files.write(self.spark, self.releases_path, manifest)
        return report


class CurrentParcels:
    """A table of the latest version of each parcel. Cadastre batches may arrive out of order."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, PARCEL_VERSION_SCHEMA, ["parcel_id"])

    def upsert(self, batch: DataFrame) -> None:
        """Upsert cadastre rows in a single commit, ignoring stale and duplicate versions."""
        self.table.upsert(get_versions_to_upsert(batch, self.table.read()))


def _is_latest_release(raw_sales: DataFrame) -> Column:
    (latest_release,) = raw_sales.agg(F.max("release_date")).first()
    return F.col("release_date") >= F.lit(latest_release).cast("date")


def refresh_cell_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the latest release and any missing ones into the stored surface; report each cell's old and new value.

    If the surface does not exist yet, it is first backfilled from the earlier releases.
    """
    inputs = InputTables(spark, data_dir)
    raw_sales = inputs.table("sale_records")
    release_rows, points = run_concurrently(
        spark,
        raw_sales.select("release_date").dropna().distinct().collect,
        lambda: staged(inputs.parcel_points()),
    )
    releases = sorted(row.release_date for row in release_rows)
    price_surface = IncrementalPriceSurface(
        spark, f"{resolve_output_dir(spark, out_dir)}/current_surface"
    )
    if not price_surface.table.exists():
        price_surface.merge(raw_sales, releases[:-1], points)
    return price_surface.merge(
        raw_sales, {*releases} - price_surface.releases() | {*releases[-1:]}, points
    )


def upsert_parcel_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a cadastre batch into the current parcels table and return the updated table."""
    current_parcels = CurrentParcels(
        spark, f"{resolve_output_dir(spark, out_dir)}/current_parcels"
    )
    current_parcels.upsert(InputTables(spark, data_dir).table("cadastre"))
    return current_parcels.table.read()


def find_tiles_to_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tiles whose displayed prices change with the latest release, so that only those are rebuilt."""
    inputs = InputTables(spark, data_dir)

    def build_snapshot_surfaces() -> DataFrame:
        projected_sales = inputs.placed_sales("release_date")
        snapshots = changes.build_sales_snapshots(
            projected_sales, _is_latest_release(inputs.table("sale_records"))
        )
        return prepare_lookup(
            surface.compute_price_surface(
                snapshots, resolutions=LEVEL_RESOLUTIONS, by=["is_after"]
            )
        )

    (areas, cover), surfaces = run_concurrently(
        spark, inputs.covered_areas, build_snapshot_surfaces
    )
    return tiles.find_changed_tiles(changes.flag_repriced_areas(areas, cover, surfaces))
