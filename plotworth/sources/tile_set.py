"""Publish vector tiles as static z/x/y.pbf files, with the TileJSON document that a web map loads."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotworth import files
from plotworth.session import ship_package

INDEX_FILE = "tiles.json"


def write_tile_set(
    tiles: DataFrame, path: str, layer: str, fields: Mapping[str, str]
) -> int:
    """Write (z, x, y, tile) rows from the executors and return the tile count.

    Each call writes to a new subdirectory and only then points the index file at it, so a map never
    mixes tile set versions and task retries are idempotent.
    """
    version_id = uuid.uuid4().hex
    version_dir = files.qualify_path(tiles.sparkSession, f"{path}/{version_id}")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = files.in_task(version_dir)
        for batch in batches:
            zs, xs, ys, contents = (column.to_pylist() for column in batch.columns)
            for z, x in set(zip(zs, xs)):
                fs.create_dir(f"{root}/{z}/{x}")
            for z, x, y, content in zip(zs, xs, ys, contents):
                with fs.open_output_stream(f"{root}/{z}/{x}/{y}.pbf") as stream:
                    stream.write(content)
            yield batch.select(["z"])

    ship_package(tiles.sparkSession)
    written_tiles = tiles.select("z", "x", "y", "tile").mapInArrow(write_files, "z int")
    n_tiles, min_zoom, max_zoom = written_tiles.agg(
        F.count("*"), F.min("z"), F.max("z")
    ).first()
    tilejson = {
        "tilejson": "3.0.0",
        "tiles": [version_id + "/{z}/{x}/{y}.pbf"],
        "minzoom": min_zoom or 0,
        "maxzoom": max_zoom or 0,
        "vector_layers": [{"id": layer, "fields": dict(fields)}],
    }
    files.write(
        tiles.sparkSession, f"{path}/{INDEX_FILE}", json.dumps(tilejson, indent=2)
    )
    return n_tiles
