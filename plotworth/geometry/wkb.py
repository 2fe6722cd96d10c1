"""Vectorised conversion between Arrow columns of 2D well-known binary (WKB) and flat arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from plotworth.geometry.arrays import sizes_to_offsets
from plotworth.geometry.outlines import MULTIPOLYGON, NULL, POINT, POLYGON, Outlines

# Sizes in bytes: tag (byte order and geometry type), header (tag and count), count field, vertex.
TAG, HEADER, COUNT, VERTEX = 5, 9, 4, 16


def _unaligned_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view of `data` where index i is the value starting at byte i."""
    length = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(length, dtype, data, strides=(1,))


class _BinaryColumn:
    """Reader over the data buffer and row offsets of a WKB column."""

    def __init__(self, column: pa.Array, allowed_types: tuple[int, ...]):
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        self.data = np.frombuffer(data or b"", np.uint8)
        self.starts, self.ends = offsets[:-1], offsets[1:]
        self.rows = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))

        row_starts = self.starts[self.rows]
        self.require(self.rows, row_starts + HEADER)
        self.kinds = np.full(len(column), NULL)
        self.kinds[self.rows] = self.read("<u4", row_starts + 1, tag=row_starts)
        unexpected_types = np.setdiff1d(self.kinds[self.rows], allowed_types)
        if len(unexpected_types):
            raise ValueError(
                f"WKB geometry type {unexpected_types[0]} found where {allowed_types} is expected"
            )

    def require(self, rows: np.ndarray, end_offsets: np.ndarray) -> None:
        if (end_offsets > self.ends[rows]).any():
            raise ValueError("WKB value is truncated")

    def read(self, dtype: str, offsets: np.ndarray, tag: np.ndarray) -> np.ndarray:
        """Read values at the given byte offsets, using the byte order flags located at `tag`."""
        values = _unaligned_view(self.data, dtype)[offsets]
        big_endian = self.data[tag] == 0
        values[big_endian] = values[big_endian].byteswap()
        return values

    def count(
        self, rows: np.ndarray, offsets: np.ndarray, tag: np.ndarray
    ) -> np.ndarray:
        self.require(rows, offsets + COUNT)
        return self.read("<u4", offsets, tag).astype(np.int64)


def read_points(column: pa.Array) -> np.ndarray:
    """Decode WKB points, returning NaN for null and empty points."""
    wkb = _BinaryColumn(column, (POINT,))
    row_starts = wkb.starts[wkb.rows]
    wkb.require(wkb.rows, row_starts + TAG + VERTEX)
    points = np.full(len(column), complex(np.nan, np.nan))
    points[wkb.rows] = wkb.read("<c16", row_starts + TAG, tag=row_starts)
    return points


def read_outlines(column: pa.Array) -> Outlines:
    """Decode WKB polygons and multipolygons. Each iteration reads the next ring of every row."""
    wkb = _BinaryColumn(column, (POLYGON, MULTIPOLYGON))
    cursor = wkb.starts.copy()
    multi_rows = np.flatnonzero(wkb.kinds == MULTIPOLYGON)
    n_polygons = (wkb.kinds == POLYGON).astype(np.int64)
    n_polygons[multi_rows] = wkb.count(
        multi_rows, cursor[multi_rows] + TAG, tag=cursor[multi_rows]
    )
    cursor[multi_rows] += HEADER
    first_polygon = sizes_to_offsets(n_polygons)

    rings = [np.empty((4, 0), np.int64)]
    pending_rows = wkb.rows
    for polygon_idx in range(n_polygons.max(initial=0)):
        rows = pending_rows = pending_rows[n_polygons[pending_rows] > polygon_idx]
        tag = cursor[rows]
        n_rings = wkb.count(rows, tag + TAG, tag)
        cursor[rows] += HEADER
        for ring_idx in range(n_rings.max()):
            has_ring = n_rings > ring_idx
            rows = rows[has_ring]
            tag = tag[has_ring]
            n_rings = n_rings[has_ring]
            size = wkb.count(rows, cursor[rows], tag)
            rings.append(
                [first_polygon[rows] + polygon_idx, tag, cursor[rows] + COUNT, size]
            )
            cursor[rows] += COUNT + VERTEX * size
    wkb.require(wkb.rows, cursor[wkb.rows])

    rings = np.concatenate(rings, axis=1)
    ring_polygon, tag, start, size = rings[:, np.argsort(rings[2], kind="stable")]
    ring = np.repeat(np.arange(len(size)), size)
    point_starts = (start - VERTEX * sizes_to_offsets(size)[:-1])[
        ring
    ] + VERTEX * np.arange(len(ring))
    polygon_row = np.repeat(np.arange(len(column)), n_polygons)
    return Outlines(
        wkb.kinds,
        polygon_row,
        ring_polygon,
        ring,
        wkb.read("<c16", point_starts, tag[ring]),
    )


def write_outlines(outlines: Outlines) -> pa.Array:
    """Encode outlines as little-endian WKB."""
    is_multi = outlines.kinds == MULTIPOLYGON
    n_polygons = np.bincount(outlines.polygon_row, minlength=outlines.n_rows)
    n_rings = np.bincount(outlines.ring_polygon, minlength=outlines.n_polygons)

    # An element's byte offset is the size of all earlier elements at its level plus the higher-level headers.
    ring_offsets = sizes_to_offsets(COUNT + VERTEX * outlines.ring_sizes)
    polygon_offsets = ring_offsets[sizes_to_offsets(n_rings)] + HEADER * np.arange(
        len(n_rings) + 1
    )
    row_header_bytes = sizes_to_offsets(HEADER * is_multi)
    row_starts = polygon_offsets[sizes_to_offsets(n_polygons)] + row_header_bytes
    polygon_starts = polygon_offsets[:-1] + row_header_bytes[outlines.polygon_row + 1]
    ring_starts = ring_offsets[:-1] + HEADER * (outlines.ring_polygon + 1)
    ring_starts += row_header_bytes[outlines.ring_row + 1]
    position = np.arange(len(outlines.points)) - outlines.ring_origin
    point_starts = ring_starts[outlines.point_ring] + COUNT + VERTEX * position

    data = np.zeros(row_starts[-1], np.uint8)
    uint32_view = _unaligned_view(data, "<u4")
    headers = (row_starts[:-1][is_multi], MULTIPOLYGON, n_polygons[is_multi]), (
        polygon_starts,
        POLYGON,
        n_rings,
    )
    for offsets, geometry_type, count in headers:
        data[offsets], uint32_view[offsets + 1], uint32_view[offsets + TAG] = (
            1,
            geometry_type,
            count,
        )
    uint32_view[ring_starts] = outlines.ring_sizes
    _unaligned_view(data, "<c16")[point_starts] = outlines.points

    validity_bitmap = np.packbits(outlines.kinds != NULL, bitorder="little")
    buffers = [pa.py_buffer(buffer) for buffer in (validity_bitmap, row_starts, data)]
    return pa.Array.from_buffers(pa.large_binary(), outlines.n_rows, buffers).cast(
        pa.binary()
    )
