"""Tests for the PMTiles archive, read as a web map client would read it. Tile payloads are synthetic."""

import gzip
import json
import struct
from bisect import bisect
from itertools import accumulate, pairwise, product

import pytest

from plotworth.sources.tile_archive import (
    read_tile_archive,
    tile_id,
    with_tile_coordinates,
    write_tile_archive,
)
from tests.support.rows import make_df
from tests.support.vector_tiles import decode_varints

REFERENCE_TILE_IDS = {
    (0, 0, 0): 0,
    (1, 0, 0): 1,
    (1, 0, 1): 2,
    (1, 1, 1): 3,
    (1, 1, 0): 4,
    (12, 3423, 1763): 19078479,
}
TILES = [*REFERENCE_TILE_IDS, *product([5], range(32), range(32)), (14, 16383, 0)]
SCHEMA = "z int, x int, y int, tile binary"


def lookup_tile(archive, target_id):
    offset, length, _, _, leaf_dirs_offset, _, tile_data_offset = struct.unpack_from(
        "<7Q", archive, 8
    )
    assert offset + length <= 16_384
    while True:
        n_entries, *values = decode_varints(
            gzip.decompress(archive[offset : offset + length])
        )
        id_deltas, run_lengths, lengths, offsets = (
            values[i * n_entries : (i + 1) * n_entries] for i in range(4)
        )
        index = bisect(list(accumulate(id_deltas)), target_id) - 1
        offset = (
            offsets[0]
            - 1
            + sum(lengths[:index])
            + (tile_data_offset if run_lengths[index] else leaf_dirs_offset)
        )
        length = lengths[index]
        if run_lengths[index]:
            return gzip.decompress(archive[offset : offset + length])


def test_tile_ids_follow_hilbert_curve_and_round_trip(spark):
    tiles_df = make_df(spark, "z int, x int, y int", TILES).withColumn(
        "tile_id", tile_id()
    )
    ids = {row[:3]: row.tile_id for row in tiles_df.collect()}
    assert REFERENCE_TILE_IDS.items() <= ids.items()
    curve = sorted((tile for tile in ids if tile[0] == 5), key=ids.get)
    assert all(
        abs(a[1] - b[1]) + abs(a[2] - b[2]) == 1 and ids[b] == ids[a] + 1
        for a, b in pairwise(curve)
    )
    assert {
        row[1:]: row.tile_id
        for row in with_tile_coordinates(tiles_df.select("tile_id")).collect()
    } == ids


@pytest.mark.parametrize("mounted", [True, False], ids=["mounted", "object store"])
def test_write_overwrites_archive_and_round_trips_all_tiles(
    spark, tmp_path, monkeypatch, configure, mounted
):
    monkeypatch.setattr("plotworth.files.is_mounted", lambda path: mounted)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    path = tmp_path / "map" / "tiles.pmtiles"
    for tiles in [], [(*tile, repr(tile).encode()) for tile in TILES]:
        write_tile_archive(
            make_df(spark, SCHEMA, tiles),
            str(path),
            "prices",
            {"id": "String"},
            bytes_per_leaf=5000,
        )
        rows = read_tile_archive(spark, str(path)).collect()
        assert sorted((*row[:3], row.tile) for row in rows) == sorted(tiles)

    archive = path.read_bytes()
    assert list(path.parent.iterdir()) == [path] and all(
        lookup_tile(archive, row.tile_id) == row.tile for row in rows
    )
    assert archive[:8] == b"PMTiles\3" and list(archive[96:102]) == [1, 2, 2, 1, 0, 14]
    assert struct.unpack_from("<4i", archive, 102) == (
        -1_800_000_000,
        -850_511_288,
        1_800_000_000,
        850_511_288,
    )
    metadata_offset, metadata_length = struct.unpack_from("<2Q", archive, 24)
    assert metadata_offset + metadata_length == len(archive)
    assert json.loads(gzip.decompress(archive[metadata_offset:]))["vector_layers"][0][
        "fields"
    ] == {"id": "String"}
