"""Number rows 1 to N without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plotworth.staging import with_join_hint, materialize_with_metrics, row_size_bytes

BLOCK_BITS = 17


def assign_row_ids(
    df: DataFrame,
    order_by: str,
    output_col: str,
    partition_by: Sequence[str] = (),
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add consecutive IDs from 1 as `output_col`, by ascending `order_by`, a bigint that is unique per partition.

    Rows are numbered within key-range blocks, and block counts are accumulated recursively in the same way.
    Unique keys bound the size of each block. The IDs are deterministic, including across task retries.
    """
    return _compute_running_total(
        df, F.col(order_by), F.lit(1), output_col, list(partition_by), block_bits
    )


def with_running_total(
    df: DataFrame, order_by: str, value: Column, output_col: str
) -> DataFrame:
    """Add the inclusive running total of `value` as `output_col`, ordered by a unique bigint; see `assign_row_ids`."""
    return _compute_running_total(
        df, F.col(order_by), value, output_col, [], BLOCK_BITS
    )


def _compute_running_total(
    df: DataFrame,
    sort_key: Column,
    value: Column,
    output_col: str,
    partition_by: list[str],
    bits: int,
    single_block: bool = False,
) -> DataFrame:
    block_col, count_col, total_col = (
        f"{output_col}_{suffix}" for suffix in ("block", "count", "total")
    )
    bucketed = df.withColumn(block_col, F.shiftright(sort_key, bits))
    running_window = (
        Window.partitionBy(*partition_by, block_col)
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = bucketed.withColumn(output_col, F.sum(value).over(running_window))
    if single_block:
        return local_totals.drop(block_col)

    blocks = bucketed.groupBy(*partition_by, block_col).agg(
        F.sum(value).alias(count_col)
    )
    blocks, metrics = materialize_with_metrics(
        blocks,
        first=F.min(block_col),
        last=F.max(block_col),
        n_bytes=F.sum(row_size_bytes(blocks) + 8),
    )
    first, last, n_bytes = (
        metrics[metric] or 0 for metric in ("first", "last", "n_bytes")
    )
    blocks = _compute_running_total(
        blocks,
        F.col(block_col) - first,
        F.col(count_col),
        total_col,
        partition_by,
        bits,
        last - first < 1 << bits,
    )
    running_total = F.col(total_col) - F.col(count_col) + F.col(output_col)
    return local_totals.join(
        with_join_hint(blocks, n_bytes), [*partition_by, block_col]
    ).select(running_total.alias(output_col), *df.columns)
