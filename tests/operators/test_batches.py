"""Tests that Arrow UDFs process size-limited slices of each batch and that slicing does not affect results."""

import math

import pyarrow as pa

from plotworth.functions import outlines
from plotworth.functions.batches import apply_arrow_udf, to_struct_array
from tests.support.rows import make_df
from tests.support.shapes import box, polygon, ring


def make_circle(center_x, n_vertices):
    angles = (2 * math.pi * n / n_vertices for n in range(n_vertices))
    return polygon(
        ring(*((center_x + math.cos(angle), 46 + math.sin(angle)) for angle in angles))
    )


def test_arrow_udf_limits_slice_bytes_and_isolates_oversized_row(spark):
    def get_slice_stats(ids: pa.Array, values: pa.Array) -> pa.Array:
        return to_struct_array(
            id=ids,
            n_rows=[len(values)] * len(values),
            n_bytes=[values.nbytes] * len(values),
        )

    value_expr = "binary(repeat('x', if(id = 7, 2000000, 20000))) AS value"
    df = spark.range(300, numPartitions=1).selectExpr("id", value_expr)
    actual = df.select(
        "id",
        apply_arrow_udf(
            get_slice_stats, "id bigint, n_rows int, n_bytes bigint", "id", "value"
        ),
    ).collect()
    assert [(row_id, stats.id) for row_id, stats in actual] == [
        (n, n) for n in range(300)
    ]
    assert [
        (stats.id, stats.n_rows) for _, stats in actual if stats.n_bytes > 1 << 20
    ] == [(7, 1)]


def test_large_outline_results_are_independent_of_batch_size(spark, configure):
    small_geometries = None, polygon(box(2, 45, 3, 46)), polygon()
    rows = enumerate(
        wkb for x in range(24) for wkb in (make_circle(x / 8, 3000), *small_geometries)
    )
    geometries_df = make_df(spark, "id int, geom binary", rows).repartition(1)

    def collect_results():
        return sorted(
            geometries_df.select(
                "id", outlines.parts("geom"), outlines.build_patches("geom")
            ).collect()
        )

    batched_results = collect_results()
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    assert batched_results == collect_results()
