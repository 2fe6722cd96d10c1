"""Read and write a tile set as a PMTiles v3 archive, which a web map reads by range requests without a tile server.

Spark sorts the tiles, computes offsets as a running total of their sizes and builds the leaf directories. The
executors then write each chunk at its offset. Only the header and the root directory are built on the driver.
"""

from __future__ import annotations

import gzip
import json
import math
import struct
import uuid
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotworth import files
from plotworth.functions.batches import apply_arrow_udf
from plotworth.functions.varints import read_varints, write_varints
from plotworth.operators.columns import with_struct_fields
from plotworth.operators.numbering import with_running_total
from plotworth.session import ship_package
from plotworth.staging import checkpointed, materialize_with_metrics, with_merge_hint

# Header layout: magic and version; offset and length of the root, the metadata, the leaves and the tiles; three
# tile counts; clustered flag, two compression types, tile type and zoom range; bounds; center zoom and position.
_HEADER = struct.Struct("<8s 8Q 3Q 6B 4i B 2i")
_MAGIC, _GZIP, _VECTOR_TILE = b"PMTiles\x03", 2, 1
# The header and the root directory must fit in HEAD_BYTES, which the MAX_LEAVES limit guarantees.
HEAD_BYTES, MAX_LEAVES = 16_384, 512
# Target bytes of tile data per leaf directory, increased if there would be too many leaves.
BYTES_PER_LEAF = 1 << 20

_ENTRY_SCHEMA = "tile_id bigint, run_length bigint, length bigint, offset bigint"
_compress = partial(gzip.compress, compresslevel=6, mtime=0)


def tile_id() -> Column:
    """Return the ID of tile (z, x, y): the number of tiles at lower zooms plus its Hilbert curve index."""
    return F.expr("""(shiftleft(1L, 2 * z) - 1) div 3 + aggregate(
            transform(array_repeat(z, z), (_, level) -> shiftleft(1, z - 1 - level)),
            named_struct('u', x, 'v', y, 'place', 0L),
            (at, half) -> CASE
                WHEN at.v & half > 0 THEN (at.u, at.v, 4 * at.place + if(at.u & half > 0, 2, 1) AS place)
                WHEN at.u & half > 0 THEN (~at.v AS u, ~at.u AS v, 4 * at.place + 3 AS place)
                ELSE (at.v AS u, at.u AS v, 4 * at.place AS place) END
        ).place""")


def with_tile_coordinates(tiles: DataFrame) -> DataFrame:
    """Add `z`, `x` and `y` columns decoded from `tile_id`."""
    xy_expr = """aggregate(
        transform(array_repeat(z, z), (_, level) -> shiftleft(1, level)),
        named_struct('x', 0, 'y', 0, 'rest', tile_id - (shiftleft(1L, 2 * z) - 1) div 3),
        (at, half) -> named_struct(
            'x', array(at.y, at.x, at.x + half, 2 * half - 1 - at.y)[int(at.rest % 4)],
            'y', array(at.x, at.y + half, at.y + half, half - 1 - at.x)[int(at.rest % 4)],
            'rest', at.rest div 4))"""
    tiles_with_zoom = tiles.withColumn(
        "z", F.expr("int((length(bin(3 * tile_id + 1)) - 1) div 2)")
    )
    return with_struct_fields(tiles_with_zoom, F.expr(xy_expr)).drop("rest")


def write_tile_archive(
    tiles: DataFrame,
    path: str,
    layer: str,
    fields: Mapping[str, str],
    bytes_per_leaf: int = BYTES_PER_LEAF,
) -> None:
    """Write vector tiles (z, x, y, tile) as one archive, replacing an existing one only once the write completes."""
    spark = tiles.sparkSession
    compressed = apply_arrow_udf(
        lambda batch: pa.array(map(_compress, batch.to_pylist()), pa.binary()),
        "binary",
        "tile",
    )
    tile_width = F.pow(F.lit(0.5), "z")
    tiles, metrics = materialize_with_metrics(
        tiles.select(
            "z", "x", "y", tile_id().alias("tile_id"), compressed.alias("content")
        ),
        n_tiles=F.count("*"),
        n_bytes=F.sum(F.octet_length("content")),
        min_zoom=F.min("z"),
        max_zoom=F.max("z"),
        **{f"{axis}_min": F.min(F.col(axis) * tile_width) for axis in "xy"},
        **{f"{axis}_max": F.max((F.col(axis) + 1) * tile_width) for axis in "xy"},
    )
    metrics = {name: value or 0 for name, value in metrics.items()}

    entries = tiles.select("tile_id", F.octet_length("content").alias("length"))
    entries = with_running_total(entries, "tile_id", F.col("length"), "end")
    entries = checkpointed(
        entries.selectExpr("tile_id", "length", "end - length AS offset")
    )
    leaf_index = F.expr(
        f"offset div {max(bytes_per_leaf, math.ceil(metrics['n_bytes'] / MAX_LEAVES))}"
    )
    leaves = (
        entries.withColumn("leaf", leaf_index)
        .groupBy("leaf")
        .applyInArrow(_build_leaf_directory, "tile_id bigint, content binary")
    )
    leaves = checkpointed(leaves)

    root_entries = sorted(leaves.select("tile_id", F.octet_length("content")).collect())
    first_ids, lengths = np.array(root_entries, np.int64).reshape(-1, 2).T
    offsets = np.cumsum(lengths) - lengths
    leaves_offset = HEAD_BYTES + metrics["n_bytes"]
    root = _encode_directory(first_ids, 0, lengths, offsets)
    layer_metadata = {
        "id": layer,
        "fields": dict(fields),
        "minzoom": metrics["min_zoom"],
        "maxzoom": metrics["max_zoom"],
    }
    metadata = _compress(json.dumps({"vector_layers": [layer_metadata]}).encode())
    metadata_offset = leaves_offset + lengths.sum()
    sections = (
        _HEADER.size,
        len(root),
        metadata_offset,
        len(metadata),
        leaves_offset,
        lengths.sum(),
    )
    header_and_root = (
        _encode_header((*sections, HEAD_BYTES, metrics["n_bytes"]), metrics) + root
    ).ljust(HEAD_BYTES, b"\0")

    leaf_positions = pa.table(
        {"tile_id": first_ids, "position": leaves_offset + offsets}
    )
    chunks = (
        tiles.join(with_merge_hint(entries), "tile_id")
        .select((F.col("offset") + HEAD_BYTES).alias("position"), "content")
        .unionByName(
            leaves.join(
                F.broadcast(spark.createDataFrame(leaf_positions)), "tile_id"
            ).drop("tile_id")
        )
        .unionByName(
            spark.createDataFrame(
                pa.table(
                    {
                        "position": [0, metadata_offset],
                        "content": [header_and_root, metadata],
                    }
                )
            )
        )
    )
    _write_chunks(chunks, files.qualify_path(spark, path))


def read_tile_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read every tile listed in an archive's directories as (z, x, y, tile_id, byte_offset, byte_length, tile)."""
    path = files.qualify_path(spark, path)
    with _open_input_file(path) as file:
        magic, root_offset, root_length, _, _, leaves_offset, _, tiles_offset, *rest = (
            _HEADER.unpack(file.read(_HEADER.size))
        )
        if magic != _MAGIC or rest[5:7] != [_GZIP, _GZIP]:
            raise ValueError(
                f"{path} is not a gzip-compressed PMTiles archive of version 3"
            )
        root = _decode_directory(file.read_at(root_length, root_offset))

    def walk_directory(
        file: pa.NativeFile, entries: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        is_leaf = entries["run_length"].to_numpy() == 0
        yield entries.filter(~is_leaf)
        for leaf in entries.filter(is_leaf).to_pylist():
            yield from walk_directory(
                file,
                _decode_directory(
                    file.read_at(leaf["length"], leaves_offset + leaf["offset"])
                ),
            )

    def read_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _open_input_file(path) as file:
            for directory in (
                tile_entries
                for batch in batches
                for tile_entries in walk_directory(file, batch)
            ):
                for entries in pa.table(directory).to_batches(max_chunksize=1000):
                    byte_ranges = (
                        entries["length"].to_pylist(),
                        (entries["offset"].to_numpy() + tiles_offset).tolist(),
                    )
                    contents = map(gzip.decompress, map(file.read_at, *byte_ranges))
                    yield entries.append_column("tile", pa.array(contents, pa.binary()))

    ship_package(spark)
    tiles = spark.createDataFrame(pa.table(root)).repartition(
        max(1, min(len(root), MAX_LEAVES))
    )
    tiles = tiles.mapInArrow(read_tiles, f"{_ENTRY_SCHEMA}, tile binary").selectExpr(
        "explode(sequence(tile_id, tile_id + run_length - 1)) AS tile_id",
        f"offset + {tiles_offset} AS byte_offset",
        "length AS byte_length",
        "tile",
    )
    return with_tile_coordinates(tiles).select("z", "x", "y", *tiles.columns)


def _open_input_file(path: str) -> pa.NativeFile:
    fs, fs_path = files.in_task(path)
    return fs.open_input_file(fs_path)


def _encode_header(sections: tuple[int, ...], metrics: Mapping[str, float]) -> bytes:
    west, east = (
        round((metrics[name] * 360 - 180) * 1e7) for name in ("x_min", "x_max")
    )
    south, north = (
        round(
            math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * metrics[name])))) * 1e7
        )
        for name in ("y_max", "y_min")
    )
    format_fields = (
        True,
        _GZIP,
        _GZIP,
        _VECTOR_TILE,
        metrics["min_zoom"],
        metrics["max_zoom"],
    )
    center = metrics["min_zoom"], (west + east) // 2, (south + north) // 2
    return _HEADER.pack(
        _MAGIC,
        *sections,
        *[metrics["n_tiles"]] * 3,
        *format_fields,
        west,
        south,
        east,
        north,
        *center,
    )


def _encode_directory(
    ids: np.ndarray, run_length: int, lengths: np.ndarray, offsets: np.ndarray
) -> bytes:
    """Encode entries with contiguous byte ranges, storing only the first offset. Run length 0 marks a leaf pointer."""
    columns = (
        np.diff(ids, prepend=0),
        np.full(len(ids), run_length),
        lengths,
        offsets[:1] + 1,
        0 * offsets[1:],
    )
    return _compress(
        b"".join(write_varints(np.concatenate([[len(ids)], *columns])).to_pylist())
    )


def _build_leaf_directory(entries: pa.Table) -> pa.Table:
    ids, lengths, offsets = (
        entries.sort_by("tile_id")[name].to_numpy()
        for name in ("tile_id", "length", "offset")
    )
    return pa.table(
        {"tile_id": ids[:1], "content": [_encode_directory(ids, 1, lengths, offsets)]}
    )


def _decode_directory(directory: bytes) -> pa.RecordBatch:
    values = read_varints(gzip.decompress(directory))
    id_deltas, run_length, length, raw_offsets = values[1:].reshape(4, values[0])
    # An entry without an explicit offset starts where the previous entry ends.
    bytes_before = np.cumsum(length) - length
    last_explicit_idx = np.maximum.accumulate(
        np.arange(len(raw_offsets)) * (raw_offsets > 0)
    )
    offset = (
        raw_offsets[last_explicit_idx]
        - 1
        + bytes_before
        - bytes_before[last_explicit_idx]
    )
    return pa.record_batch(
        {
            "tile_id": np.cumsum(id_deltas),
            "run_length": run_length,
            "length": length,
            "offset": offset,
        }
    )


def _write_chunks(chunks: DataFrame, path: str) -> None:
    """Write (position, content) rows to a temporary file, then move it to `path`. Task retries are idempotent.

    Tasks write to a mounted file in parallel. An object store only accepts a single stream, so one task writes it.
    """
    temp_path = f"{path}.{uuid.uuid4().hex}.part"
    is_mounted = files.is_mounted(path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, fs_path = files.in_task(temp_path)
        with (
            open(fs_path, "r+b")
            if is_mounted
            else fs.open_output_stream(fs_path, compression=None)
        ) as file:
            for batch in batches:
                if is_mounted:
                    file.seek(batch["position"][0].as_py())
                file.write(b"".join(batch["content"].to_numpy(zero_copy_only=False)))
        yield from ()

    fs, fs_path = files.in_task(temp_path)
    fs.create_dir(fs_path.rpartition("/")[0])
    fs.open_output_stream(fs_path).close()
    partitioned_df = (
        chunks.repartitionByRange("position") if is_mounted else chunks.repartition(1)
    )
    write_df = partitioned_df.sortWithinPartitions("position").mapInArrow(
        write_partition, "nothing int"
    )
    write_df.write.format("noop").mode("overwrite").save()
    fs.move(fs_path, files.in_task(path)[1])
