"""Vectorized varint encoding and byte string operations on Arrow arrays, used for tiles and tile archives."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plotworth.functions.batches import nest
from plotworth.geometry.arrays import sizes_to_offsets


def write_varints(numbers: np.ndarray) -> pa.Array:
    """Encode each number as an unsigned LEB128 varint: seven bits per byte, least significant first."""
    numbers = np.asarray(numbers).astype(np.uint64)
    shifts = np.arange(
        0, max(int(numbers.max(initial=0)).bit_length(), 1), 7, np.uint64
    )
    shifted = numbers[:, None] >> shifts
    byte_mask = (shifted > 0) | (shifts == 0)
    data = np.where(shifted > 127, shifted & 127 | 128, shifted)[byte_mask].astype(
        np.uint8
    )
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(byte_mask.sum(1)).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(numbers), buffers)


def read_varints(content: bytes) -> np.ndarray:
    """Decode a byte string that contains only varints."""
    data = np.frombuffer(content, np.uint8)
    offsets = np.append(0, np.flatnonzero(data < 128) + 1)
    byte_index = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    return np.add.reduceat(
        (data & 127).astype(np.int64) << 7 * byte_index, offsets[:-1]
    )


def concatenate(*parts: pa.Array | bytes) -> pa.Array:
    """Concatenate byte strings element-wise."""
    return pc.binary_join_element_wise(*parts, b"")


def concatenate_by_group(
    group_ids: np.ndarray, parts: pa.Array, n_groups: int
) -> pa.Array:
    """Concatenate the byte strings in each group. `parts` must be sorted by group id."""
    return pc.binary_join(nest(group_ids, parts, n_groups), b"")
