import math

import numpy as np
import pyarrow as pa
import pytest

from plotworth.geometry.arrays import index_pairs
from plotworth.geometry.wkb import read_outlines, read_points, write_outlines
from tests.support.shapes import box, multipolygon, point, polygon

POLYGON_WITH_HOLES = [box(0, 0, 9, 9), box(1, 1, 2, 2), box(3, 3, 4, 4)]


def make_wkb_samples(order):
    return [
        None,
        polygon(*POLYGON_WITH_HOLES, order=order),
        polygon(order=order),
        multipolygon([box(-1.5, 2, 3, 4)], [], POLYGON_WITH_HOLES, order=order),
        None,
        multipolygon(order=order),
        polygon([], order=order),
    ]


@pytest.mark.parametrize("order", "<>")
@pytest.mark.parametrize(("start", "stop"), [(0, 7), (2, 6), (0, 1), (3, 3)])
def test_slices_in_either_byte_order_round_trip_as_little_endian(order, start, stop):
    column = pa.array(make_wkb_samples(order), pa.binary())[start:stop]
    assert (
        write_outlines(read_outlines(column)).to_pylist()
        == make_wkb_samples("<")[start:stop]
    )


def test_reads_multipolygon_with_mixed_byte_order():
    mixed = (
        multipolygon(POLYGON_WITH_HOLES, POLYGON_WITH_HOLES)[:9]
        + polygon(*POLYGON_WITH_HOLES, order=">")
        + polygon(*POLYGON_WITH_HOLES)
    )
    assert write_outlines(read_outlines(pa.array([mixed])))[0].as_py() == multipolygon(
        POLYGON_WITH_HOLES, POLYGON_WITH_HOLES
    )


@pytest.mark.parametrize(
    ("value", "message"),
    [
        (point(1, 2), "type 1"),
        (polygon(*POLYGON_WITH_HOLES)[:-1], "truncated"),
        (b"\x01", "truncated"),
    ],
)
def test_rejects_non_polygon_or_truncated_wkb(value, message):
    with pytest.raises(ValueError, match=message):
        read_outlines(pa.array([value, polygon(*POLYGON_WITH_HOLES)]))


def test_null_and_empty_points_read_as_nan():
    points = read_points(pa.array([point(2.5, -47), None, point(math.nan, math.nan)]))
    assert points[0] == 2.5 - 47j and np.isnan(points[1:]).all()


def test_index_pairs_yields_all_pairs_in_bounded_chunks():
    chunks = list(index_pairs(np.arange(1, 2001), np.full(2000, 2000)))
    assert len(chunks) == 2
    assert np.array_equal(np.concatenate(chunks, axis=1), np.triu_indices(2000, 1))
