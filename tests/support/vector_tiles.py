"""Minimal Mapbox Vector Tile (MVT) decoder for tests."""

import struct
from collections import defaultdict
from itertools import islice


def _read_varint(stream, byte):
    value, shift = byte & 127, 7
    while byte > 127:
        byte = next(stream)
        value = value | (byte & 127) << shift
        shift = shift + 7
    return value


def decode_varints(data):
    stream = iter(data)
    return [_read_varint(stream, first_byte) for first_byte in stream]


def _decode_fields(data):
    stream, fields = iter(data), defaultdict(list)
    for first_byte in stream:
        field_number, wire_type = divmod(_read_varint(stream, first_byte), 8)
        value = 8 if wire_type == 1 else _read_varint(stream, next(stream))
        fields[field_number].append(
            bytes(islice(stream, value)) if wire_type else value
        )
    return fields


def _decode_rings(commands):
    integers, rings, cursor = iter(decode_varints(commands)), [], (0, 0)
    for command_integer in integers:
        count, command_id = divmod(command_integer, 8)
        if command_id == 7:
            rings[-1].append(rings[-1][0])
            continue
        if command_id == 1:
            rings.append([])
        for _ in range(count):
            cursor = tuple(
                coord + (delta >> 1 ^ -(delta & 1))
                for coord, delta in zip(cursor, islice(integers, 2))
            )
            rings[-1].append(cursor)
    return rings


def decode_tile(data):
    """Decode a single-layer tile into the layer's (name, version, extent) and its features keyed by id."""
    (layer,) = map(_decode_fields, _decode_fields(data)[3])
    keys = [key.decode() for key in layer[3]]
    values = [
        v[1][0].decode() if 1 in v else struct.unpack("<d", v[3][0])[0]
        for v in map(_decode_fields, layer[4])
    ]
    features = {}
    for feature in map(_decode_fields, layer[2]):
        tags = decode_varints(feature[2][0])
        properties = {
            keys[key_index]: values[value_index]
            for key_index, value_index in zip(tags[::2], tags[1::2])
        }
        features[feature[1][0]] = {
            "type": feature[3][0],
            "properties": properties,
            "rings": _decode_rings(feature[4][0]),
        }
    return (layer[1][0].decode(), layer[15][0], layer[5][0]), features
