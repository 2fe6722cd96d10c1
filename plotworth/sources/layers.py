"""Read and write map layers as Parquet: WKB geometries with their SRID and bounding boxes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotworth.functions.outlines import BOX_FIELDS
from plotworth.operators.layers import with_measures
from plotworth.sources.tables import load, write_table


class Window(NamedTuple):
    """An axis-aligned bounding box in the layer's coordinate system."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float


def write_layer(
    layer: DataFrame, path: str, srid: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write features with `srid` and bounding box columns, partitioned by `partition_by`.

    Returns the layer's original columns, read back from the written table.
    """
    bbox_df = with_measures(
        layer, *(name for name in BOX_FIELDS if name not in layer.columns)
    )
    return write_table(
        bbox_df.withColumn("srid", F.lit(srid)), path, partition_by
    ).select(layer.columns)


def read_layer(
    spark: SparkSession, path: str, bbox: Window | None = None, **partition: str | int
) -> DataFrame:
    """Read a layer, optionally filtered to one partition and to features whose bounding box intersects `bbox`.

    The filter uses the stored bounding box columns, so it is pushed down to the scan.
    """
    layer = load(spark, path, **partition)
    if bbox is None:
        return layer
    return layer.filter(
        (layer.xmin <= bbox.xmax)
        & (layer.xmax >= bbox.xmin)
        & (layer.ymin <= bbox.ymax)
        & (layer.ymax >= bbox.ymin)
    )
