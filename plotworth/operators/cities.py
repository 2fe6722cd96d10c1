"""Cities from the gazetteer, their buffer zones, and sales statistics for those zones."""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotworth.functions import outlines, predicates
from plotworth.geometry.projections import DEGREES, LAMBERT_93, degrees_to_lambert
from plotworth.operators.cells import project_points
from plotworth.operators.columns import with_computed_columns, with_struct_fields
from plotworth.operators.layers import with_bbox
from plotworth.operators.quantiles import (
    compute_medians_by_type,
    compute_median_price,
    compute_medians_over_units,
    count_sales_by_price,
    aggregate_price_counts_by_unit,
)
from plotworth.operators.spatial_join import (
    index_outlines,
    join_within_radius,
    points_within,
)
from plotworth.staging import (
    checkpointed,
    with_join_hint,
    prepare_lookup,
    materialize_with_metrics,
    prefilter_by_keys,
    row_size_bytes,
)

COUNTRY_CODE = "FR"
N_CITIES = 10
CITY_COLUMNS = "place_id", "name", "population"
# A zone is a regular polygon in EPSG:2154 with one vertex due east of the city's point.
ZONE_METRES, ZONE_CORNERS = 5000.0, 32
GRADIENT_RADIUS_METRES = 10_000.0
# Side lengths of the square blocks used to assign parcels to zones in bulk; each divides the previous one.
BLOCK_METRES = 2048, 512, 128

_CORNER_ANGLE = 2 * math.pi / ZONE_CORNERS
# Prevents floating-point error from excluding a vertex that lies on a zone's boundary.
_BORDER_TOLERANCE_METRES = 1e-7
_MIN_MAX = "min", "max"


def flatten_places(places: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten gazetteer records to `place_id`, `name`, `population`, any `extra_cols`, `lon` and `lat`."""
    with_coords = with_struct_fields(
        places, outlines.point_coordinates("geometry"), "lon", "lat"
    )
    id_cols = F.col("id").alias("place_id"), F.col("names.primary").alias("name")
    return with_coords.select(*id_cols, "population", *extra_cols, "lon", "lat")


def get_first_feature(layer: DataFrame) -> DataFrame:
    """Return the feature with the smallest fid. In a country layer, this is the mainland."""
    return (
        layer.agg(F.min_by(F.struct("*"), "fid").alias("first"))
        .dropna()
        .select("first.*")
    )


def inland_places(
    places: DataFrame,
    mask: DataFrame,
    classes: Sequence[str] = ("city",),
    country: str = COUNTRY_CODE,
) -> DataFrame:
    """Return the localities of the given country and classes that lie strictly inside the single geometry of `mask`.

    Filtering on the gazetteer's country code alone would include overseas and mislabelled places.
    """
    localities = places.filter(
        (F.col("country") == country)
        & (F.col("subtype") == "locality")
        & F.col("class").isin(*classes)
    )
    mask_index = index_outlines(
        with_bbox(mask.select("geom")).withColumnRenamed("box", "mask_box")
    )
    within_mask = points_within(flatten_places(localities, "bbox"), mask_index)
    return within_mask.filter(predicates.boxes_intersect("bbox", "mask_box")).drop(
        "bbox", "mask_box"
    )


def get_top_cities(places: DataFrame, top_n: int = N_CITIES) -> DataFrame:
    """Return the most populous places, breaking ties by name and then by id."""
    sort_order = F.desc_nulls_last("population"), F.asc_nulls_last("name"), "place_id"
    return places.orderBy(*sort_order).limit(top_n)


def buffer_points(places: DataFrame, radius_m: float = ZONE_METRES) -> DataFrame:
    """Add `geom`, the buffer zone around each place, in degrees."""
    angle_sql = f"(corner % {ZONE_CORNERS}) * {_CORNER_ANGLE!r}D"
    vertex_sql = (
        f"array(x + {radius_m}D * cos({angle_sql}), y + {radius_m}D * sin({angle_sql}))"
    )
    ring = F.expr(f"transform(sequence(0, {ZONE_CORNERS}), corner -> {vertex_sql})")
    zone = outlines.reproject(outlines.from_ring(ring), LAMBERT_93, DEGREES)
    return (
        project_points(places, degrees_to_lambert)
        .withColumn("geom", zone)
        .drop("x", "y")
    )


def _project_centres(places: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return project_points(places, degrees_to_lambert).selectExpr(
        *group_cols, "x AS centre_x", "y AS centre_y"
    )


def _with_vertices(parcels: DataFrame) -> DataFrame:
    """Return `parcel_id`, all vertices as `corners`, and the first vertex as `x` and `y`."""
    decoded = with_computed_columns(parcels, corners=outlines.extract_vertices("geom"))
    return decoded.selectExpr(
        "parcel_id", "corners", *(f"get(corners, 0).{axis} AS {axis}" for axis in "xy")
    )


def _all_vertices_in_zone(radius_m: float) -> Column:
    """Test whether all `corners` lie in the zone. Zones are convex, so this implies the whole geometry does."""
    dx = "(v.x - centre_x)"
    dy = "(v.y - centre_y)"
    angle = f"{_CORNER_ANGLE!r}D"
    distance = f"sqrt({dx} * {dx} + {dy} * {dy})"
    cos_to_normal = f"cos(pmod(atan2({dy}, {dx}), {angle}) - {angle} / 2)"
    apothem = f"{radius_m * math.cos(_CORNER_ANGLE / 2) + _BORDER_TOLERANCE_METRES!r}D"
    return F.expr(
        f"forall(corners, v -> {distance} <= {apothem} OR {distance} * {cos_to_normal} <= {apothem})"
    )


def count_parcels_in_zones(
    parcels: DataFrame,
    places: DataFrame,
    group_cols: Sequence[str] = CITY_COLUMNS,
    radius_m: float = ZONE_METRES,
) -> DataFrame:
    """Count the parcel rows fully contained in each place's zone as `n`, per parcel id and the place's `group_cols`.

    Parcels are in EPSG:2154. An envelope test resolves nearly all; vertices are extracted only at a zone's boundary.
    Only the ids are passed on to the join with sales, which avoids shuffling geometries.
    Intended for a few places; for many places with overlapping zones, see `town_medians`.
    """
    # A convex zone that contains a geometry also contains the centre of its envelope.
    bbox_centre = (f"(box.{axis}min + box.{axis}max) / 2 AS {axis}" for axis in "xy")
    parcel_boxes = with_bbox(parcels.select("parcel_id", "geom")).selectExpr(
        "*", *bbox_centre
    )
    envelope = ", ".join(
        f"struct(box.x{x_bound} AS x, box.y{y_bound} AS y)"
        for x_bound in _MIN_MAX
        for y_bound in _MIN_MAX
    )
    candidates = join_within_radius(
        parcel_boxes, _project_centres(places, group_cols), radius_m + 1
    ).selectExpr("*", f"array({envelope}) AS corners")
    envelope_checked = candidates.withColumn(
        "geom", F.when(~_all_vertices_in_zone(radius_m), F.col("geom"))
    ).drop("corners")
    decoded = with_computed_columns(
        envelope_checked, corners=outlines.extract_vertices("geom")
    )
    return (
        decoded.filter(_all_vertices_in_zone(radius_m))
        .groupBy("parcel_id", *group_cols)
        .agg(F.count("*").alias("n"))
    )


def compute_zone_medians(
    sales: DataFrame, zone_parcels: DataFrame, group_cols: Sequence[str] = CITY_COLUMNS
) -> DataFrame:
    """Compute sale counts and median prices per zone, given the output of `count_parcels_in_zones`.

    A sale counts towards every zone that contains it.
    """
    return compute_medians_by_type(
        sales.join(prepare_lookup(zone_parcels), "parcel_id"), group_cols
    )


def city_medians(sales: DataFrame, zone_parcels: DataFrame) -> DataFrame:
    """Compute median prices per name and population, largest city first. Cities without sales are omitted."""
    report = compute_zone_medians(sales, zone_parcels, ["name", "population"]).drop(
        "n_sales"
    )
    return report.orderBy(F.desc_nulls_last("population"), F.asc_nulls_last("name"))


def town_medians(
    sales: DataFrame,
    parcels: DataFrame,
    places: DataFrame,
    radius_m: float = ZONE_METRES,
) -> DataFrame:
    """Compute the same statistics as `compute_zone_medians`, per `place_id`.

    Scales to any number of places because it avoids joining each place to every nearby parcel.
    """
    counts = checkpointed(count_sales_by_price(sales, ["parcel_id", "property_type"]))
    sold_parcels = parcels.join(
        prepare_lookup(counts.select("parcel_id").distinct()), "parcel_id", "left_semi"
    )
    blocks = assign_parcel_blocks(sold_parcels)
    zone_units = checkpointed(find_units_in_zones(blocks, places, radius_m))
    parcel_units = blocks.select("parcel_id", F.explode("units").alias("unit"))
    matched_units = checkpointed(
        parcel_units.join(
            prepare_lookup(zone_units.select("unit").distinct()), "unit", "left_semi"
        )
    )
    return compute_medians_over_units(
        zone_units, aggregate_price_counts_by_unit(counts, matched_units), "place_id"
    )


def assign_parcel_blocks(parcels: DataFrame) -> DataFrame:
    """Materialize each parcel's `units`: the `BLOCK_METRES` blocks containing its first vertex, and a geometry hash."""
    block_ids = (
        F.expr(f"concat_ws(' ', {size}, floor(x / {size}), floor(y / {size}))")
        for size in BLOCK_METRES
    )
    units = F.array(*block_ids, F.md5(F.to_json("corners")))
    return checkpointed(
        _with_vertices(parcels).filter("x IS NOT NULL").withColumn("units", units)
    )


def find_units_in_zones(
    blocks: DataFrame, places: DataFrame, radius_m: float = ZONE_METRES
) -> DataFrame:
    """Return (place_id, unit) for the largest units from `assign_parcel_blocks` that each zone fully contains.

    Only blocks at the zone's boundary are subdivided, into smaller blocks and finally individual geometries.
    """
    root_blocks = checkpointed(_get_units_at_level(blocks, 0))
    candidates = join_within_radius(
        root_blocks,
        _project_centres(places, ["place_id"]),
        radius_m + 2 * BLOCK_METRES[0],
    )
    matches, boundary_parcels = [], blocks
    for level, size in enumerate(BLOCK_METRES, 1):
        nearby = candidates.filter(
            f"hypot(x - centre_x, y - centre_y) <= {radius_m + 1.5 * size}"
        )
        classified = nearby.select(
            "place_id",
            "centre_x",
            "centre_y",
            "unit",
            _all_vertices_in_zone(radius_m).alias("whole"),
        )
        classified, metrics = materialize_with_metrics(
            classified, n_bytes=F.sum(row_size_bytes(classified))
        )
        matches.append(classified.filter("whole").select("place_id", "unit"))
        to_subdivide = classified.filter("NOT whole").withColumnRenamed(
            "unit", "parent"
        )
        boundary_parcels = prefilter_by_keys(
            boundary_parcels, F.col("units")[level - 1], to_subdivide.select("parent")
        )
        candidates = _get_units_at_level(boundary_parcels, level).join(
            with_join_hint(to_subdivide, metrics["n_bytes"] or 0), "parent"
        )
    return reduce(
        DataFrame.union,
        matches,
        candidates.filter(_all_vertices_in_zone(radius_m)).select("place_id", "unit"),
    )


def _get_units_at_level(blocks: DataFrame, level: int) -> DataFrame:
    """Return each `unit` at `level` with its `parent` and the `corners` of its parcels' envelope or single geometry."""
    low, high = (
        {axis: f"{bound}(array_{bound}(corners.{axis}))" for axis in "xy"}
        for bound in _MIN_MAX
    )
    envelope = ", ".join(
        f"struct({x_bound['x']} AS x, {y_bound['y']} AS y)"
        for x_bound in (low, high)
        for y_bound in (low, high)
    )
    corners = (
        F.expr(f"array({envelope})")
        if level < len(BLOCK_METRES)
        else F.first("corners")
    )
    by_unit = blocks.groupBy(
        F.get("units", level).alias("unit"), F.get("units", level - 1).alias("parent")
    )
    return by_unit.agg(
        corners.alias("corners"), F.min("x").alias("x"), F.min("y").alias("y")
    )


def compute_monthly_trailing_medians(
    sales: DataFrame,
    group_cols: Sequence[str],
    start_date: datetime.date,
    end_date: datetime.date,
    window_days: int = 365,
) -> DataFrame:
    """Compute median prices per group and month start (`as_of`) over the `window_days` days ending on that date."""
    sale_date = F.col("transaction_date")
    first_as_of = F.greatest(
        F.date_add(F.last_day(F.date_sub(sale_date, 1)), 1), F.lit(start_date)
    )
    last_as_of = F.least(
        F.trunc(F.date_add(sale_date, window_days - 1), "month"), F.lit(end_date)
    )
    counts = count_sales_by_price(
        sales,
        [
            *group_cols,
            "property_type",
            first_as_of.alias("since"),
            last_as_of.alias("until"),
        ],
    )
    months = F.explode(F.sequence("since", "until", F.expr("INTERVAL 1 MONTH")))
    return compute_medians_by_type(
        counts.filter("since <= until").withColumn("as_of", months),
        [*group_cols, "as_of"],
    )


def medians_by_distance(
    sales: DataFrame,
    points: DataFrame,
    places: DataFrame,
    group_cols: Sequence[str],
    radius_m: float = GRADIENT_RADIUS_METRES,
) -> DataFrame:
    """Compute median prices per place, property type and 1 km band of distance from the place to the parcel."""
    nearby = join_within_radius(
        project_points(points, degrees_to_lambert),
        _project_centres(places, group_cols),
        radius_m,
    )
    ring_km = F.floor(F.col("distance") / 1000).cast("int").alias("ring_km")
    by_ring = nearby.filter(F.col("distance") < radius_m).groupBy(
        "parcel_id", *group_cols, ring_km
    )
    ring_sales = sales.join(
        prepare_lookup(by_ring.agg(F.count("*").alias("n"))), "parcel_id"
    )
    return compute_median_price(ring_sales, [*group_cols, "ring_km", "property_type"])
