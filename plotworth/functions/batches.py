"""Apply functions to Arrow batches and convert between flat NumPy arrays and nested Arrow arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from plotworth.geometry.arrays import sizes_to_offsets
from plotworth.session import ship_package

# Geometry operations use dozens of times their input size in memory, so batches are sliced to about this size.
MAX_SLICE_BYTES = 1 << 19


def apply_arrow_udf(func: Callable, return_type: str, *columns: Column | str) -> Column:
    """Apply `func` to columns as an Arrow UDF, in size-limited row slices regardless of Spark's batch size."""
    ship_package(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @wraps(func)
    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*batch_slice).cast(arrow_type)
                for batch_slice in _iter_slices(arrays)
            ]
        )

    return F.arrow_udf(apply_in_slices, return_type)(*columns)


def _iter_slices(arrays: Sequence[pa.Array]) -> Iterator[Sequence[pa.Array]]:
    """Recursively halve a batch until each slice fits in `MAX_SLICE_BYTES` or has one row, preserving order."""
    midpoint = len(arrays[0]) // 2
    if midpoint == 0 or sum(array.nbytes for array in arrays) <= MAX_SLICE_BYTES:
        yield arrays
    else:
        yield from _iter_slices([array[:midpoint] for array in arrays])
        yield from _iter_slices([array[midpoint:] for array in arrays])


def to_struct_array(mask: pa.Array | None = None, **fields) -> pa.StructArray:
    """Build a struct array, converting NaN to null. Rows where `mask` is true become null structs."""
    arrays = [pa.array(values, from_pandas=True) for values in fields.values()]
    return pa.StructArray.from_arrays(arrays, list(fields), mask=mask)


def count_per_group(group_ids: np.ndarray, n_groups: int) -> np.ndarray:
    """Count the items in each group, as int32 to match Spark's int type."""
    return np.bincount(group_ids, minlength=n_groups).astype(np.int32)


def nest(group_ids: np.ndarray, items: pa.Array, n_groups: int) -> pa.ListArray:
    """Collect items into one list per group. Items must be sorted by group id."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(count_per_group(group_ids, n_groups)), pa.int32()),
        items,
    )


def unnest(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list array into group ids and items; the inverse of `nest`."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten()
