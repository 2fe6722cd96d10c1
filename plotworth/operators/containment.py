"""Compute totals and medians over the parcels fully contained in each of many shapes.

A shape may contain a whole city, and many shapes may contain the same one, so joining every shape to
each of its parcels would not scale. Parcels are grouped into spatial blocks instead. A block matches
as a single unit if its bounding box is inside the shape. Only blocks on the shape's boundary are
expanded: into finer blocks where they are dense, and finally into individual parcels. Identical shape
and parcel geometries are tested once and use numeric IDs, as a hash would dominate the shuffled row size.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotworth.functions import outlines, predicates
from plotworth.operators.columns import with_computed_columns
from plotworth.operators.layers import explode_parts, with_bbox
from plotworth.operators.quantiles import (
    compute_medians_over_units,
    count_sales_by_price,
    aggregate_price_counts_by_unit,
)
from plotworth.operators.spatial_join import (
    BoxIndex,
    bbox_join,
    index_boxes,
    index_outlines,
)
from plotworth.session import run_concurrently
from plotworth.staging import (
    checkpointed,
    with_join_hint,
    prepare_lookup,
    materialize_with_metrics,
    row_size_bytes,
)

# Block sizes in degrees, starting at about 400 m. A finer level is built only if some block exceeds the row limit.
BLOCK_DEGREES = (1 / 256, 1 / 1024, 1 / 8192)
OUTLINES_PER_BLOCK = 256


def _block_key(degrees: float) -> Column:
    """Build a feature's block key. It includes a size bucket so oversized features do not inflate block bounds."""
    extent = f"greatest(box.xmax - box.xmin, box.ymax - box.ymin) / {BLOCK_DEGREES[0]}D"
    key_parts = (
        f"floor(box.xmin / {degrees}D), floor(box.ymin / {degrees}D), floor({extent})"
    )
    return F.expr(f"binary(concat_ws(' ', {round(1 / degrees)}, {key_parts}))")


def _checkpoint_with_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique row ID and checkpoint the result, so that IDs are stable across task retries."""
    return checkpointed(df.withColumn(id_col, F.monotonically_increasing_id()))


def _with_outline_no(df: DataFrame) -> DataFrame:
    """Add `outline_no`, the minimum `row_no` per `digest`. Only duplicate geometries need a lookup."""
    digest_stats = df.groupBy("digest").agg(
        F.min("row_no").alias("outline_no"), F.count("*").alias("n")
    )
    duplicates = prepare_lookup(digest_stats.filter("n > 1").drop("n"))
    return df.join(duplicates, "digest", "left").withColumn(
        "outline_no", F.coalesce("outline_no", "row_no")
    )


class BlockIndex:
    """Hierarchical spatial index of features in degrees. Queries return units: whole blocks or single geometries.

    Each entry of `levels` holds the units of one size, with their `box` and their `parent` block.
    """

    def __init__(
        self, features: DataFrame, outlines_per_block: int = OUTLINES_PER_BLOCK
    ):
        rows = _checkpoint_with_ids(
            with_bbox(features).withColumn("digest", outlines.hash_geometry("geom")),
            "row_no",
        )
        self.rows = _with_outline_no(rows)
        bbox = F.expr(
            "struct(min(box.xmin) xmin, min(box.ymin) ymin, max(box.xmax) xmax, max(box.ymax) ymax)"
        )
        self.keys = []
        self.levels = []
        parent = F.lit(b"")
        for key in map(_block_key, BLOCK_DEGREES):
            grouped = rows.groupBy(parent.alias("parent"), key.alias("unit"))
            blocks, metrics = materialize_with_metrics(
                grouped.agg(bbox.alias("box"), F.count("*").alias("n")), most=F.max("n")
            )
            self.keys.append(key)
            self.levels.append(blocks.drop("n"))
            parent = key
            if (metrics["most"] or 0) <= outlines_per_block:
                break
        leaf_key = F.expr("binary(string(outline_no))")
        unique_geoms = self.rows.filter("row_no = outline_no")
        self.keys.append(leaf_key)
        self.levels.append(
            unique_geoms.select(
                parent.alias("parent"), leaf_key.alias("unit"), "box", "geom"
            )
        )
        self.index = index_boxes(self.levels[0].drop("parent"))

    def by_unit(self, *columns: str) -> DataFrame:
        """Return one row per feature and `unit` that it belongs to."""
        return self.rows.select(F.explode(F.array(*self.keys)).alias("unit"), *columns)

    def near(self, bbox_index: BoxIndex) -> DataFrame:
        """Return (shape, unit) for features whose bounding box intersects a shape's `box`, each in one unit."""
        is_contained = predicates.box_within("box", "area_box")
        contained, boundary = self._descend(
            bbox_index, lambda pairs: pairs.withColumn("whole", is_contained)
        )
        return contained.unionByName(boundary.select("shape", "unit"))

    def within(self, polygon_index: BoxIndex) -> DataFrame:
        """Return (shape, unit) for features fully contained in one polygon of a shape, each in one unit."""
        # If a shape's polygons can overlap, a block contained in one of them could also intersect another.
        is_contained = F.expr("in_one_patch AND covered IS TRUE AND polygons_apart")
        contained, boundary = self._descend(
            polygon_index,
            lambda pairs: _classify_box_coverage(pairs)
            .withColumn("whole", is_contained)
            .drop("covered", "in_one_patch"),
        )
        boundary = _classify_box_coverage(
            boundary.filter(predicates.box_within("box", "polygon_box"))
        )
        # A geometry may be contained even if its bounding box is not; only undecided ones are sent to Python.
        geom, edges = (
            F.expr(f"if(covered, NULL, {name})") for name in ("geom", "area_edges")
        )
        is_inside = ~outlines.extends_outside_polygon(geom, F.col("area_box"), edges)
        patch_results = boundary.select(
            "shape", "unit", "polygon_no", is_inside.alias("stays")
        ).repartition("shape", "unit")
        polygon_results = patch_results.withColumn(
            "stays",
            F.bool_and("stays").over(Window.partitionBy("shape", "unit", "polygon_no")),
        )
        return contained.unionByName(
            polygon_results.filter("stays").select("shape", "unit").distinct()
        )

    def _descend(
        self, area_index: BoxIndex, classify: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the blocks that `classify` marks `whole` per area, and area-geometry candidates from the rest."""
        pairs = bbox_join(self.index, area_index)
        contained_blocks = []
        for child_level in self.levels[1:]:
            pairs = classify(pairs).drop("box")
            pairs, metrics = materialize_with_metrics(
                pairs, n_bytes=F.sum(F.when(~F.col("whole"), row_size_bytes(pairs)))
            )
            contained_blocks.append(pairs.filter("whole").select("shape", "unit"))
            boundary = with_join_hint(
                pairs.filter("NOT whole").withColumnRenamed("unit", "parent"),
                metrics["n_bytes"] or 0,
            )
            pairs = (
                child_level.join(boundary, "parent")
                .filter(predicates.boxes_intersect("box", "area_box"))
                .drop("parent")
            )
        return reduce(DataFrame.union, contained_blocks), pairs


def _classify_box_coverage(pairs: DataFrame) -> DataFrame:
    """Flag whether each `box` is `covered` by its patch, and drop pairs that cannot match."""
    with_edges = with_computed_columns(
        pairs, edges=predicates.filter_edges_for_box("area_edges", "box")
    )
    classified = with_computed_columns(
        with_edges.drop("area_edges").withColumnRenamed("edges", "area_edges"),
        covered=predicates.patch_covers_box("area_box", "area_edges", "box"),
        in_one_patch=predicates.box_within("box", "area_box", strictly=True),
    )
    return classified.filter("NOT in_one_patch OR covered IS NOT FALSE")


def _deduplicate_shapes(shapes: DataFrame) -> DataFrame:
    return _checkpoint_with_ids(shapes.select("geom").distinct(), "shape")


def _index_usable_polygons(unique_shapes: DataFrame) -> BoxIndex:
    flagged = unique_shapes.withColumn(
        "polygons_apart", outlines.check_validity("geom")["is_valid"]
    )
    polygons = (
        explode_parts(flagged)
        .filter("usable")
        .select("shape", "polygons_apart", "polygon_no", "geom")
    )
    # Each Python UDF step in a stage has its own worker; this checkpoint reduces them from four to two per task.
    return index_outlines(
        with_bbox(checkpointed(polygons)).withColumnRenamed("box", "polygon_box")
    )


def _replace_geom_with_shape_key(
    shapes: DataFrame, unique_shapes: DataFrame
) -> DataFrame:
    """Replace `geom` with the surrogate key assigned by `_deduplicate_shapes`."""
    shapes, shape_keys = (
        df.withColumn("geom", outlines.hash_geometry("geom"))
        for df in (shapes, unique_shapes)
    )
    return shapes.join(prepare_lookup(shape_keys), "geom", "left").drop("geom")


def _join_results_to_shapes(
    shapes: DataFrame, unique_shapes: DataFrame, results: DataFrame
) -> DataFrame:
    return (
        _replace_geom_with_shape_key(shapes, unique_shapes)
        .join(prepare_lookup(results), "shape", "left")
        .drop("shape")
    )


def contains_join(
    shapes: DataFrame, features: DataFrame, outlines_per_block: int = OUTLINES_PER_BLOCK
) -> DataFrame:
    """Join each shape to the features fully contained in one of its usable polygons, boundary included."""
    block_index = BlockIndex(features, outlines_per_block)
    unique_shapes = _deduplicate_shapes(shapes)
    unit_features = block_index.by_unit(
        *(name for name in features.columns if name != "geom")
    )
    contained = unit_features.join(
        prepare_lookup(block_index.within(_index_usable_polygons(unique_shapes))),
        "unit",
    )
    return contained.join(
        prepare_lookup(_replace_geom_with_shape_key(shapes, unique_shapes)), "shape"
    ).drop("shape", "unit")


def count_parcels(shapes: DataFrame, parcels: DataFrame) -> DataFrame:
    """Count each shape's parcels by bounding box intersection and by containment, and sum the contained land area."""
    spark = shapes.sparkSession
    unique_shapes = _deduplicate_shapes(shapes)
    block_index, polygon_index, bbox_index = run_concurrently(
        spark,
        lambda: BlockIndex(parcels.select("land_area_sqm", "geom")),
        lambda: _index_usable_polygons(unique_shapes),
        lambda: index_boxes(with_bbox(unique_shapes).drop("geom")),
    )
    by_unit = block_index.by_unit("land_area_sqm").groupBy("unit")
    near, within, unit_totals = run_concurrently(
        spark,
        lambda: block_index.near(bbox_index).withColumn("is_within", F.lit(False)),
        lambda: block_index.within(polygon_index).withColumn("is_within", F.lit(True)),
        lambda: prepare_lookup(
            by_unit.agg(F.count("*").alias("n"), F.sum("land_area_sqm").alias("land"))
        ),
    )
    agg_exprs = {
        "n_near": "sum(n) FILTER (WHERE NOT is_within)",
        "n_within": "sum(n) FILTER (WHERE is_within)",
        "land_area_sqm": "sum(land) FILTER (WHERE is_within)",
    }
    by_shape = near.unionByName(within).join(unit_totals, "unit").groupBy("shape")
    results = by_shape.agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )
    return _join_results_to_shapes(shapes, unique_shapes, results).fillna(
        0, list(agg_exprs)
    )


def compute_median_prices_within(
    shapes: DataFrame, parcels: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute the sale count and median prices for the parcels fully contained in each shape."""
    spark = shapes.sparkSession
    unique_shapes = _deduplicate_shapes(shapes)
    price_counts, polygon_index = run_concurrently(
        spark,
        lambda: checkpointed(
            count_sales_by_price(sales, ["parcel_id", "property_type"])
        ),
        lambda: _index_usable_polygons(unique_shapes),
    )
    sold_parcel_ids = prepare_lookup(price_counts.select("parcel_id").distinct())
    block_index = BlockIndex(
        parcels.select("parcel_id", "geom").join(sold_parcel_ids, "parcel_id")
    )
    within, unit_prices = run_concurrently(
        spark,
        lambda: block_index.within(polygon_index),
        lambda: aggregate_price_counts_by_unit(
            price_counts, block_index.by_unit("parcel_id")
        ),
    )
    return _join_results_to_shapes(
        shapes, unique_shapes, compute_medians_over_units(within, unit_prices, "shape")
    ).fillna(0, ["n_sales"])
