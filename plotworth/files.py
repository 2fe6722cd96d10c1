"""Small-file I/O and directory listings on any file system that Spark supports."""

from __future__ import annotations

from typing import NamedTuple

import pyarrow.fs
from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """A fully qualified path, its size in bytes and its modification time in milliseconds."""

    path: str
    size: int
    modified: int


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_files(spark: SparkSession, pattern: str) -> list[FileInfo]:
    """List the files and directories that match a glob pattern, sorted by path."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return sorted(
        FileInfo(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        for status in fs.globStatus(hadoop_path) or ()
    )


def get_file_info(spark: SparkSession, path: str) -> FileInfo:
    """Return metadata for a file or directory. Directory sizes are computed recursively."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    size = fs.getContentSummary(hadoop_path).getLength()
    return FileInfo(status.getPath().toString(), size, status.getModificationTime())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Create or overwrite a small file, creating parent directories as needed."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its file system scheme, so it resolves the same way on every node."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_mounted(path: str) -> bool:
    """Check whether a path from `qualify_path` can be opened as a local file on every node."""
    return path.startswith("file:")


def in_task(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a path from `qualify_path` to a PyArrow file system and path for use in executor tasks."""
    return pyarrow.fs.FileSystem.from_uri(
        path.removeprefix("file:").replace("s3a://", "s3://", 1)
    )
