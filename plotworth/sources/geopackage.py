"""Read GeoPackage files in parallel by rowid range. Files are opened read-only, and only on the executors."""

from __future__ import annotations

import math
import sqlite3
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plotworth import files
from plotworth.session import ship_package
from plotworth.sources import remote_sqlite

BYTES_PER_TASK = 64 << 20
ROWS_PER_BATCH = 10_000
# A geometry header is 8 bytes followed by an envelope, whose size is determined by bits 1 to 3 of the flags.
HEADER_BYTES = 8
ENVELOPE_BYTES = [0, 32, 48, 48, 64]


def decode_geometry(features: DataFrame, column: str = "geom") -> DataFrame:
    """Convert GeoPackage geometry to plain WKB and add the `srid` from its header."""
    blob = F.col(column)

    def read_uint(*positions: int):
        hex_digits = F.hex(
            F.concat(*(blob.substr(position, 1) for position in positions))
        )
        return F.conv(hex_digits, 16, 10).cast("long")

    flags = read_uint(4).cast("int")
    srid = F.when(flags % 2 == 1, read_uint(8, 7, 6, 5)).otherwise(
        read_uint(5, 6, 7, 8)
    )
    envelope_size = F.get(F.lit(ENVELOPE_BYTES), F.shiftright(flags, 1) % 8)
    return features.withColumns(
        {
            "srid": F.shiftright(F.shiftleft(srid, 32), 32).cast("int"),
            column: F.substr(blob, envelope_size + HEADER_BYTES + 1),
        }
    )


@contextmanager
def _open_database(path: str, mounted: bool) -> Iterator[sqlite3.Connection]:
    """Open a read-only SQLite connection. Mounted files are read in place, and others through byte-range reads."""
    fs, fs_path = files.in_task(path)
    if mounted:
        with closing(
            sqlite3.connect(f"file:{quote(fs_path)}?mode=ro&immutable=1", uri=True)
        ) as conn:
            yield conn
    else:
        with fs.open_input_file(fs_path) as file, remote_sqlite.connect(file) as conn:
            yield conn


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _list_tables(conn: sqlite3.Connection) -> set[str]:
    return {
        name
        for (name,) in conn.execute(
            "SELECT name FROM sqlite_master WHERE type = 'table'"
        )
    }


def _read_in_parallel(
    spark: SparkSession,
    read_fn: Callable[..., Iterator],
    task_args: Sequence[tuple],
    schema: str,
) -> DataFrame:
    """Run `read_fn` in one task per argument tuple and return the batches it yields as a DataFrame."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task_index in batch["id"].to_pylist():
                yield from read_fn(*task_args[task_index])

    ship_package(spark)
    return spark.range(len(task_args), numPartitions=len(task_args)).mapInArrow(
        read_partition, schema
    )


def _read_catalog(path: str, mounted: bool) -> Iterator[pa.RecordBatch]:
    with _open_database(path, mounted) as conn:
        yield pa.record_batch(
            {
                "path": [path],
                "tables": pa.array([_list_tables(conn)], pa.list_(pa.string())),
            }
        )


def _read_rowid_range(
    path: str, mounted: bool, part: int, n_parts: int, table: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    with _open_database(path, mounted) as conn:
        min_rowid, max_rowid = (
            conn.execute(
                f"SELECT {agg}(rowid) FROM {_quote_identifier(table)}"
            ).fetchone()[0]
            or 0
            for agg in ("min", "max")
        )
        start, stop = (
            min_rowid + (max_rowid - min_rowid + 1) * i // n_parts
            for i in (part, part + 1)
        )
        columns = ", ".join(map(_quote_identifier, schema.names))
        query = f"SELECT {columns} FROM {_quote_identifier(table)} WHERE rowid BETWEEN ? AND ?"
        cursor = conn.execute(query, (start, stop - 1))
        while rows := cursor.fetchmany(ROWS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)


def scan_sqlite(
    spark: SparkSession,
    pattern: str,
    table: str,
    schema: str,
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Read the columns in `schema` from `table` in every matching file that contains it.

    Spark cannot estimate the result's size, so join it using `staging.prepare_lookup` or `staging.with_merge_hint`.
    """
    matched_files = files.glob_files(spark, pattern)
    if not matched_files:
        raise FileNotFoundError(f"no GeoPackage file matches {pattern}")
    sources = [(file.path, files.is_mounted(file.path)) for file in matched_files]
    tables_by_path = dict(
        _read_in_parallel(
            spark, _read_catalog, sources, "path string, tables array<string>"
        ).collect()
    )
    table_names = set().union(*tables_by_path.values())
    if table not in table_names:
        layers = sorted(
            name
            for name in table_names
            if not name.startswith(("gpkg_", "rtree_", "sqlite_"))
        )
        raise ValueError(
            f"no layer or table {table!r} in {pattern}; found: {', '.join(layers) or 'none'}"
        )

    splits = []
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    for file, (path, mounted) in zip(matched_files, sources):
        n_parts = (
            math.ceil(file.size / bytes_per_task)
            if table in tables_by_path[path]
            else 0
        )
        splits += [
            (path, mounted, part, n_parts, table, arrow_schema)
            for part in range(n_parts)
        ]
    return _read_in_parallel(spark, _read_rowid_range, splits, schema)


def scan_geopackage(
    spark: SparkSession, pattern: str, layer: str, schema: str, geometry: str = "geom"
) -> DataFrame:
    """Read a feature layer by name, with its geometry as plain WKB and an `srid` column."""
    return decode_geometry(scan_sqlite(spark, pattern, layer, schema), geometry)
