"""Input loading and preparation steps shared across jobs."""

from __future__ import annotations

import datetime
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotworth.functions.hexgrid import RESOLUTIONS
from plotworth.functions.prices import ESTIMATE_COLUMNS
from plotworth.operators import areas, cities, estimates, parcels, sales, surface
from plotworth.operators.areas import AREA_KEY, LEVEL_RESOLUTIONS
from plotworth.operators.cover import cover_polygons
from plotworth.session import run_concurrently
from plotworth.sources.geojson import parse_features
from plotworth.sources.geopackage import decode_geometry
from plotworth.sources.tables import input_path, read_input, validate_inputs
from plotworth.staging import checkpointed, prepare_lookup, new_staging_path, staged

PRICED_AREA_COLUMNS = (*AREA_KEY, "id", "name", *ESTIMATE_COLUMNS.values())


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir`, defaulting to a new path under the shared staging directory."""
    return out_dir or new_staging_path(spark, "output")


@dataclass(frozen=True)
class InputTables:
    """Loader for a directory of input tables and their derived datasets. Nothing is cached between calls."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_input(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        """Return the file or directory path of an input."""
        return input_path(self.folder, name)

    def require(self, names: Collection[str]) -> None:
        """Fail fast with a clear error if any of the named inputs is missing or incomplete."""
        validate_inputs(self.spark, self.folder, names)

    def admin_features(self) -> DataFrame:
        """Return the parsed features of the administrative layers."""
        return parse_features(self.table("admin_outlines"))

    def mainland(self) -> DataFrame:
        """Parse and return the first feature of the country layer."""
        return parse_features(
            cities.get_first_feature(
                self.table("admin_outlines").filter(F.col("layer") == "country")
            )
        )

    def sales(self, *extra_columns: str) -> DataFrame:
        """Return the cleaned sales, with `record_id` and the raw columns in `extra_columns`."""
        return sales.clean_sales(
            self.table("sale_records"), ["record_id", *extra_columns]
        )

    def recent_sales(self, run_date: datetime.date) -> DataFrame:
        """Return the cleaned sales from one year before `run_date` onward, with no upper date bound."""
        return sales.filter_trailing_days(self.sales(), run_date)

    def parcels(self) -> DataFrame:
        """Return the parcels as recorded in the cadastre."""
        return parcels.extract_parcels(self.table("cadastre"))

    def parcel_points(self) -> DataFrame:
        """Return an interior point for each parcel."""
        return parcels.parcel_points(self.table("cadastre"))

    def located_sales(self) -> DataFrame:
        """Join each cleaned sale to every cadastre row of its parcel, adding the `fid` and interior point."""
        return surface.join_sales_parcels(self.sales(), self.parcel_points())

    def counted_sales(self, *extra_columns: str) -> DataFrame:
        """Return located sales for aggregation-only jobs, collapsing duplicate cadastre rows into one with count `n`."""
        return surface.join_sales_distinct_points(
            self.sales(*extra_columns), self.parcel_points()
        )

    def placed_sales(self, *extra_columns: str) -> DataFrame:
        """Materialize `counted_sales` in the grid's projected coordinates."""
        return surface.materialise_located_sales(
            self.counted_sales(*extra_columns), *extra_columns
        )

    def surface(self, resolutions: Sequence[int] = RESOLUTIONS) -> DataFrame:
        """Compute the hex grid price surface."""
        return surface.compute_price_surface(self.placed_sales(), resolutions)

    def area_cells(
        self,
        layer: DataFrame,
        keys: Sequence[str],
        resolutions: Sequence[int] = RESOLUTIONS,
    ) -> DataFrame:
        """Return the priced cells covering each geometry. The cell cover and the surface are computed concurrently."""
        cover, cells = run_concurrently(
            self.spark,
            lambda: checkpointed(cover_polygons(layer, keys)),
            lambda: prepare_lookup(self.surface(resolutions=resolutions)),
        )
        return estimates.lookup_cell_values(cover, cells)

    def shapes(self) -> DataFrame:
        """Return the user-supplied geometries to be priced."""
        return self.table("query_shapes").withColumnRenamed("geometry", "geom")

    def _decoded_areas(self) -> tuple[DataFrame, DataFrame]:
        """Decode and checkpoint the administrative and postcode areas, since several steps reuse their geometries."""
        admin = areas.extract_admin_areas(self.admin_features())
        combined = checkpointed(
            admin.union(
                areas.postcode_areas(decode_geometry(self.table("postcode_areas")))
            )
        )
        return combined.filter("level != 'postcode'"), combined.filter(
            "level = 'postcode'"
        )

    def areas(self) -> DataFrame:
        """Return the areas of all six levels: level, fid, id, name and `geom` in lon/lat coordinates."""
        admin, postcodes = self._decoded_areas()
        return areas.union_metropolitan_areas(
            admin, areas.extract_cadastre_areas(self.table("cadastre")), postcodes
        )

    def covered_areas(self) -> list[DataFrame]:
        """Compute the areas and the cells covering each one at its level's resolution.

        The cell cover is computed concurrently with the overseas filter, so it still includes the few overseas areas.
        """
        (admin, postcodes), cadastre_areas = run_concurrently(
            self.spark,
            self._decoded_areas,
            lambda: checkpointed(areas.extract_cadastre_areas(self.table("cadastre"))),
        )
        candidates = estimates.with_level_resolution(
            reduce(DataFrame.union, (admin, cadastre_areas, postcodes))
        )
        return run_concurrently(
            self.spark,
            lambda: areas.union_metropolitan_areas(admin, cadastre_areas, postcodes),
            lambda: checkpointed(cover_polygons(candidates, AREA_KEY)),
        )

    def priced_areas(self) -> DataFrame:
        """Return the areas of all six levels with both price estimates and `geom`."""
        (layer, cover), cells = run_concurrently(
            self.spark,
            self.covered_areas,
            lambda: prepare_lookup(self.surface(LEVEL_RESOLUTIONS)),
        )
        priced_areas = estimates.with_estimates(
            layer, estimates.lookup_cell_values(cover, cells), AREA_KEY
        )
        return priced_areas.select(*PRICED_AREA_COLUMNS, "geom")

    def inland_places(self, classes: Sequence[str] = ("city",)) -> DataFrame:
        """Return the mainland gazetteer localities of the given classes."""
        return cities.inland_places(self.table("places"), self.mainland(), classes)

    def cities(self) -> DataFrame:
        """Select and checkpoint the ten largest cities."""
        return checkpointed(cities.get_top_cities(self.inland_places()))

    def city_parcels(self) -> DataFrame:
        """Materialize the parcels in the zones of the ten largest cities."""
        return staged(cities.count_parcels_in_zones(self.parcels(), self.cities()))
