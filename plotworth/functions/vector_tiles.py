"""Encode tiles in the Mapbox Vector Tile format, version 2."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from plotworth.functions.batches import apply_arrow_udf, unnest
from plotworth.functions.outlines import repair_batch
from plotworth.functions.varints import concatenate, concatenate_by_group, write_varints
from plotworth.geometry.arrays import group_any, sizes_to_offsets, run_starts
from plotworth.geometry.outlines import Outlines
from plotworth.geometry.wkb import read_outlines, write_outlines

EXTENT = 4096

# MVT geometry command IDs, the polygon geometry type, and protobuf field numbers and wire types.
_MOVE_TO, _LINE_TO, _CLOSE_PATH = 1, 2, 7
_POLYGON = 3
_TILE_LAYER = 3
_LAYER_NAME = 1
_LAYER_FEATURE = 2
_LAYER_KEY = 3
_LAYER_VALUE = 4
_LAYER_EXTENT = 5
_LAYER_VERSION = 15
_FEATURE_ID = 1
_FEATURE_TAGS = 2
_FEATURE_TYPE = 3
_FEATURE_GEOMETRY = 4
_VALUE_STRING, _VALUE_DOUBLE = 1, 3
_NUMBER, _DOUBLE, _BYTES = 0, 1, 2

_PASSES_PER_GRID = 4


def encode_geometry(
    geom: Column | str, west: Column, north: Column, tile_size: Column
) -> Column:
    """Encode a clipped geometry as MVT commands in tile coordinates; empty if it is too small to render."""

    def encode_geometry_batch(
        wkb: pa.Array, left: pa.Array, top: pa.Array, size: pa.Array
    ) -> pa.Array:
        outlines = read_outlines(wkb)
        x0, y0, size_m = (
            np.asarray(column)[outlines.point_row] for column in (left, top, size)
        )
        projected = outlines.project(
            lambda x, y: ((x - x0) / size_m * EXTENT, (y0 - y) / size_m * EXTENT)
        )
        return _encode_commands(_snap_to_grid(projected))

    return apply_arrow_udf(
        encode_geometry_batch, "binary", geom, west, north, tile_size
    )


def _snap_to_grid(outlines: Outlines) -> Outlines:
    """Snap vertices to the integer grid and repair invalid results, repeating until all are valid.

    A geometry that stays invalid is snapped to progressively coarser grids, where it eventually becomes empty.
    """
    grid_size = np.ones(outlines.n_rows)
    for iteration in count(1):
        grid = grid_size[outlines.point_row]
        outlines = outlines.project(
            lambda x, y, grid=grid: (np.rint(x / grid) * grid, np.rint(y / grid) * grid)
        )
        repair_result = repair_batch(write_outlines(outlines), outlines)
        if not repair_result["repaired"].any():
            return outlines
        outlines = read_outlines(repair_result["geom"])
        grid_size[repair_result["repaired"]] = 2 ** (iteration // _PASSES_PER_GRID)


def _encode_commands(outlines: Outlines) -> pa.Array:
    area = outlines.ring_areas()
    has_shell = group_any(
        outlines.ring_polygon, outlines.is_shell & (area != 0), outlines.n_polygons
    )
    rings = outlines.keep_points(
        ((area != 0) & has_shell[outlines.ring_polygon])[outlines.point_ring]
    ).corners()

    # MVT distinguishes shells from holes by winding order (the sign of the ring area).
    size = rings.ring_sizes[rings.point_ring]
    position = np.arange(len(rings.points)) - rings.ring_origin
    keep_winding = ((area > 0) == rings.is_shell)[rings.point_ring]
    points = rings.points[
        rings.ring_origin + np.where(keep_winding, position, size - 1 - position)
    ]
    deltas = np.where(run_starts(rings.point_row), points, points - np.roll(points, 1))
    dx, dy = (
        np.where(d < 0, -2 * d - 1, 2 * d).astype(np.int64)
        for d in (deltas.real, deltas.imag)
    )

    command = np.where(position == 0, _MOVE_TO | 1 << 3, _LINE_TO | (size - 1) << 3)
    words = np.stack([command, dx, dy, np.full_like(dx, _CLOSE_PATH | 1 << 3)], axis=1)
    point, slot = np.nonzero(
        np.stack(
            [position < 2, position >= 0, position >= 0, position == size - 1], axis=1
        )
    )
    return concatenate_by_group(
        rings.point_row[point], write_varints(words[point, slot]), rings.n_rows
    )


def encode_tile(features: Column | str, layer: str) -> Column:
    """Encode a single-layer tile from an array of structs with `fid`, `drawing`, and string or double properties."""

    def encode_tile_batch(tiles: pa.Array) -> pa.Array:
        tile_idx, rows = unnest(tiles)
        keys = [
            field.name for field in rows.type if field.name not in ("fid", "drawing")
        ]
        tags, values = _encode_properties(
            tile_idx, [rows.field(key) for key in keys], len(tiles)
        )
        features = concatenate(
            _encode_varint_field(_FEATURE_ID, rows.field("fid")),
            _encode_bytes_field(_FEATURE_TAGS, tags),
            _encode_varint_field(_FEATURE_TYPE, [_POLYGON])[0],
            _encode_bytes_field(_FEATURE_GEOMETRY, rows.field("drawing")),
        )
        layers = concatenate(
            _encode_varint_field(_LAYER_VERSION, [2])[0],
            _encode_bytes_field(_LAYER_NAME, pa.array([layer]))[0],
            _encode_varint_field(_LAYER_EXTENT, [EXTENT])[0],
            concatenate_by_group(
                tile_idx, _encode_bytes_field(_LAYER_FEATURE, features), len(tiles)
            ),
            *_encode_bytes_field(_LAYER_KEY, pa.array(keys)),
            values,
        )
        return _encode_bytes_field(_TILE_LAYER, layers)

    return apply_arrow_udf(encode_tile_batch, "binary", features)


def feature_count(tile: Column | str) -> Column:
    """Return the number of features in a single-layer tile."""

    def count_features(tiles: pa.Array) -> pa.Array:
        data = np.frombuffer(b"".join(tiles.to_numpy(zero_copy_only=False)), np.uint8)
        tile_offsets = sizes_to_offsets(pc.binary_length(tiles).to_numpy())
        # Scan the layer fields of all tiles in lockstep. Each field has a one-byte key, then a varint value or length.
        n_features = np.zeros(len(tiles), np.int64)
        tile_idx = np.arange(len(tiles))
        _, offsets = _read_varint_at(data, tile_offsets[:-1] + 1)
        while len(tile_idx):
            key, (value, next_offsets) = data[offsets], _read_varint_at(
                data, offsets + 1
            )
            n_features[tile_idx] += key >> 3 == _LAYER_FEATURE
            offsets = next_offsets + value * (key & 7 == _BYTES)
            has_more = offsets < tile_offsets[tile_idx + 1]
            tile_idx = tile_idx[has_more]
            offsets = offsets[has_more]
        return pa.array(n_features)

    return apply_arrow_udf(count_features, "bigint", tile)


def _read_varint_at(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    values, offsets, active, shift = (
        np.zeros(len(offsets), np.int64),
        offsets.copy(),
        np.arange(len(offsets)),
        0,
    )
    while len(active):
        byte = data[offsets[active]].astype(np.int64)
        values[active] |= (byte & 127) << shift
        offsets[active] += 1
        active, shift = active[byte > 127], shift + 7
    return values, offsets


def _encode_varint_field(field_number: int, values: np.ndarray) -> pa.Array:
    return concatenate(bytes([field_number << 3 | _NUMBER]), write_varints(values))


def _encode_bytes_field(field_number: int, payloads: pa.Array) -> pa.Array:
    lengths = write_varints(pc.binary_length(payloads).fill_null(0))
    return concatenate(
        bytes([field_number << 3 | _BYTES]), lengths, payloads.cast(pa.binary())
    )


def _encode_value(column: pa.Array) -> pa.Array:
    if not pa.types.is_floating(column.type):
        return _encode_bytes_field(_VALUE_STRING, column)
    doubles = np.asarray(column, "<f8").view("S8")
    doubles = pa.array(doubles, pa.binary(8), mask=np.asarray(column.is_null())).cast(
        pa.binary()
    )
    return concatenate(bytes([_VALUE_DOUBLE << 3 | _DOUBLE]), doubles)


def _encode_properties(
    tile_idx: np.ndarray, columns: list[pa.Array], n_tiles: int
) -> tuple[pa.Array, pa.Array]:
    """Encode each feature's tags (key and value index pairs) and each tile's deduplicated value table."""
    encoded = pa.concat_arrays(
        [_encode_value(column) for column in columns]
    ).dictionary_encode()
    codes = (
        np.asarray(encoded.indices.fill_null(-1)).reshape(len(columns), len(tile_idx)).T
    )
    feature, key_idx = np.nonzero(codes >= 0)
    entries, entry_idx = np.unique(
        tile_idx[feature] << 32 | codes[feature, key_idx], return_inverse=True
    )
    value_idx = entry_idx - np.searchsorted(entries >> 32, tile_idx[feature])
    tags = concatenate_by_group(
        feature,
        concatenate(write_varints(key_idx), write_varints(value_idx)),
        len(tile_idx),
    )
    values = _encode_bytes_field(
        _LAYER_VALUE, encoded.dictionary.take(entries & 0xFFFFFFFF)
    )
    return tags, concatenate_by_group(entries >> 32, values, n_tiles)
