"""Hexagon adjacency operations: filling gaps in the price surface and finding connected zones."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotworth.functions import hexgrid
from plotworth.functions.parsing import round_to_euros
from plotworth.functions.prices import geometric_mean
from plotworth.session import ship_package
from plotworth.staging import (
    checkpointed,
    prepare_lookup,
    materialize_with_metrics,
    with_merge_hint,
    staged,
)

FILL_RES, FILL_STEPS = 7, 5
ZONE_RES = 8
# The price at which the map turns yellow.
EXPENSIVE_EUR_M2 = 3500

# The initial block width in cells for merging zones, and its growth factor per iteration.
FIRST_BLOCK_CELLS, BLOCK_GROWTH = 512, 16
# Keeps the grid origin away from block boundaries at every size, so one block eventually contains all cells.
_BLOCK_OFFSET = 0x5555_5555


def _explode_offsets(steps: Sequence[tuple[int, int]]) -> Column:
    return F.expr(f"inline(array({', '.join(map(str, steps))})) AS (dq, dr)")


def fill_gaps(
    surface: DataFrame, res: int = FILL_RES, steps: int = FILL_STEPS
) -> DataFrame:
    """Iteratively fill unpriced cells with the geometric mean of their priced neighbours.

    `fill_round` is the step at which a cell got its price. Only the most recently filled cells can have
    unpriced neighbours, so only they propagate prices, and each step is one aggregation without a join.
    """
    cells = surface.filter(F.col("res") == res).selectExpr(
        "q", "r", "property_type", "0 AS fill_round", "price_m2"
    )
    all_offsets = ", ".join(map(str, ((0, 0), *hexgrid.NEIGHBOUR_OFFSETS)))
    for step in range(1, steps + 1):
        offsets_expr = (
            f"if(fill_round = {step - 1}, array({all_offsets}), array((0, 0)))"
        )
        candidates = cells.selectExpr("*", f"inline({offsets_expr}) AS (dq, dr)")
        is_self = (F.col("dq") == 0) & (F.col("dr") == 0)
        cells = candidates.groupBy(
            F.expr("q + dq AS q"), F.expr("r + dr AS r"), "property_type"
        ).agg(
            F.min(F.when(is_self, F.col("fill_round")).otherwise(step)).alias(
                "fill_round"
            ),
            F.coalesce(
                F.max(F.when(is_self, F.col("price_m2"))), geometric_mean("price_m2")
            ).alias("price_m2"),
        )
    return cells


def _find_connected_components(links: pa.Table) -> pa.Table:
    """Map each label in an edge list (a, b) to the smallest label in its connected component."""
    labels, endpoints = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(labels))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        low, high = np.sort(root[endpoints], axis=0)
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    property_types = pa.repeat(links["property_type"][0], len(labels))
    return pa.table(
        {"property_type": property_types, "label": labels, "merged": labels[root]}
    )


def _block_key(q: str, r: str, block_cells: int) -> Column:
    return F.expr(
        f"struct(({q} + {_BLOCK_OFFSET}L) div {block_cells}, ({r} + {_BLOCK_OFFSET}L) div {block_cells})"
    )


def _relabel(df: DataFrame, label_col: str, label_mapping: DataFrame) -> DataFrame:
    joined = df.join(
        label_mapping.withColumnRenamed("label", label_col),
        ["property_type", label_col],
        "left",
    )
    return joined.withColumn(label_col, F.coalesce("merged", label_col)).drop("merged")


def label_zones(cells: DataFrame, block_cells: int = FIRST_BLOCK_CELLS) -> DataFrame:
    """Add `zone`, the smallest cell ID in each connected component of cells with the same property type.

    Links are resolved per grid block, each in one task. Links that cross block boundaries are deferred
    to the next iteration's larger blocks. The links per block are bounded by its geometry, and the
    number of iterations by the grid size, regardless of path lengths within a zone.
    """
    ship_package(cells.sparkSession)
    res, q, r = F.col("res"), F.col("q"), F.col("r")
    cells = checkpointed(cells.withColumn("zone", hexgrid.cell_id(res, q, r)))
    neighbours = cells.select(
        "res",
        "q",
        "r",
        "property_type",
        "zone",
        _explode_offsets(hexgrid.NEIGHBOUR_OFFSETS[:3]),
    )
    links = neighbours.withColumn(
        "b", hexgrid.cell_id(res, q + F.col("dq"), r + F.col("dr"))
    )
    existing_cells = cells.select("property_type", F.col("zone").alias("b"))
    links = links.withColumnRenamed("zone", "a").join(
        with_merge_hint(existing_cells), ["property_type", "b"], "left_semi"
    )

    while True:
        src_block = _block_key("q", "r", block_cells)
        dst_block = _block_key("q + dq", "r + dr", block_cells)
        links = links.withColumns(
            {"block": src_block, "is_local": src_block == dst_block}
        )
        links, metrics = materialize_with_metrics(
            links, staged, crossing=F.count_if(~F.col("is_local"))
        )
        local_links = links.filter("is_local").select(
            "property_type", "block", "a", "b"
        )
        output_schema = "property_type string, label bigint, merged bigint"
        label_mapping = prepare_lookup(
            local_links.groupBy("property_type", "block").applyInArrow(
                _find_connected_components, output_schema
            )
        )
        cells = _relabel(cells, "zone", label_mapping)
        if not metrics["crossing"]:
            return cells
        links = _relabel(
            _relabel(links.filter("NOT is_local"), "a", label_mapping),
            "b",
            label_mapping,
        )
        block_cells *= BLOCK_GROWTH


def find_expensive_zones(
    surface: DataFrame, res: int = ZONE_RES, threshold: int = EXPENSIVE_EUR_M2
) -> DataFrame:
    """Return one row per connected component of cells priced at or above `threshold`, keyed by its lowest-ID cell."""
    expensive_cells = surface.filter(
        (F.col("res") == res) & (round_to_euros("price_m2") >= threshold)
    )
    zones = (
        label_zones(expensive_cells)
        .groupBy("property_type", "zone")
        .agg(
            F.count("*").alias("n_cells"),
            F.sum("tx_count").alias("tx_count"),
            geometric_mean("price_m2", F.sqrt("tx_count")).alias("price_m2"),
        )
    )
    _, q, r = hexgrid.unpack_cell_id("zone")
    return zones.select(
        "property_type",
        q.alias("zone_q"),
        r.alias("zone_r"),
        "n_cells",
        "tx_count",
        "price_m2",
    )
