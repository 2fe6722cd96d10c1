"""Read a SQLite database from an object store with byte-range reads, without downloading the whole file.

SQLite performs all I/O through a table of callbacks, its virtual file system (VFS). Python's sqlite3 module can
select a VFS but not define one, so this module registers a read-only VFS through SQLite's C API.
"""

from __future__ import annotations

import _sqlite3
import ctypes
import sqlite3
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from ctypes import CFUNCTYPE, POINTER, c_char_p, c_int, c_int64, c_void_p
from functools import lru_cache

import pyarrow as pa

# Pages are fetched in aligned ranges of this size, so no page spans two. Recent ranges are kept in an LRU cache.
RANGE_BYTES, KEPT_RANGES = 1 << 20, 16

# SQLite result codes.
_OK = 0
_IO_ERROR = 10
_NOT_FOUND = 12
_SHORT_READ = 522
_FileCallback = CFUNCTYPE(c_int, c_void_p)
_ReadCallback = CFUNCTYPE(c_int, c_void_p, c_void_p, c_int, c_int64)
_FileSizeCallback = CFUNCTYPE(c_int, c_void_p, POINTER(c_int64))
_FileControlCallback = CFUNCTYPE(c_int, c_void_p, c_int, c_void_p)
_OpenCallback = CFUNCTYPE(c_int, c_void_p, c_char_p, POINTER(c_void_p), c_int, c_void_p)


class _SqliteIoMethods(ctypes.Structure):
    """Version 1 of `sqlite3_io_methods`. An immutable database is never written or locked."""

    _fields_ = (
        ("version", c_int),
        ("close", _FileCallback),
        ("read", _ReadCallback),
        ("writing", c_void_p * 3),
        ("file_size", _FileSizeCallback),
        ("locking", c_void_p * 3),
        ("control", _FileControlCallback),
        ("sector_size", _FileCallback),
        ("characteristics", _FileCallback),
    )


class _SqliteVfs(ctypes.Structure):
    """Version 1 of `sqlite3_vfs`."""

    _fields_ = (
        ("version", c_int),
        ("file_bytes", c_int),
        ("max_path", c_int),
        ("next", c_void_p),
        ("name", c_char_p),
        ("data", c_void_p),
        ("open", _OpenCallback),
        ("others", c_void_p * 11),
    )


@contextmanager
def connect(file: pa.NativeFile) -> Iterator[sqlite3.Connection]:
    """Yield a read-only connection to the database in an open file. Queries must not need temporary tables."""
    size, errors = file.size(), []
    fetch_range = lru_cache(KEPT_RANGES)(
        lambda start: file.read_at(RANGE_BYTES, start) if start < size else b""
    )

    def read(_: int, buffer: int, n_bytes: int, offset: int) -> int:
        offset_in_range = offset % RANGE_BYTES
        try:
            content = fetch_range(offset - offset_in_range)[
                offset_in_range : offset_in_range + n_bytes
            ]
        except Exception as exc:
            # Exceptions cannot propagate through C, so save this one and re-raise it after SQLite fails.
            errors.append(exc)
            return _IO_ERROR
        ctypes.memmove(buffer, content.ljust(n_bytes, b"\0"), n_bytes)
        return _OK if len(content) == n_bytes else _SHORT_READ

    def get_file_size(_: int, size_ptr: ctypes.Array) -> int:
        size_ptr[0] = size
        return _OK

    def open_file(_vfs: int, _name: bytes, handle: ctypes.Array, *_flags: int) -> int:
        handle[0] = ctypes.addressof(methods)
        return _OK

    methods = _SqliteIoMethods(
        1,
        read=_ReadCallback(read),
        file_size=_FileSizeCallback(get_file_size),
        control=_FileControlCallback(lambda *_: _NOT_FOUND),
    )
    methods.close = methods.sector_size = methods.characteristics = _FileCallback(
        lambda _: 0
    )

    library = ctypes.CDLL(getattr(_sqlite3, "__file__", None))
    library.sqlite3_vfs_find.restype = POINTER(_SqliteVfs)
    vfs = _SqliteVfs.from_buffer_copy(library.sqlite3_vfs_find(None).contents)
    name = uuid.uuid4().hex
    vfs.version, vfs.name, vfs.open = 1, name.encode(), _OpenCallback(open_file)
    library.sqlite3_vfs_register(ctypes.byref(vfs), False)
    try:
        with closing(
            sqlite3.connect(f"file:/{name}?vfs={name}&mode=ro&immutable=1", uri=True)
        ) as conn:
            yield conn
    finally:
        library.sqlite3_vfs_unregister(ctypes.byref(vfs))
        if errors:
            raise errors[0]
