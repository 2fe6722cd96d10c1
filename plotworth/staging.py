"""Materialize intermediate results in the cluster's shared checkpoint directory, where they survive executor loss.

For a join on a potentially skewed key, pass the derived side through `prepare_lookup` or `with_join_hint`. That
side is computed once and its size measured. If it fits under the session's broadcast threshold it is broadcast;
otherwise both sides get a plain shuffle, the only plan in which adaptive query execution splits skewed partitions.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from plotworth import files

_WORD_BYTES = 8
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_staging_dir_lock = threading.Lock()
_conf_lock = threading.RLock()
# Paths written so far within this thread's innermost `stage_with_cleanup` call.
_intermediates: ContextVar[list[str] | None] = ContextVar("intermediates", default=None)


def get_staging_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only local runs may leave that unset."""
    sc = spark.sparkContext
    with _staging_dir_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if configured_dir is None and not sc.master.startswith("local"):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="plotworth-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the staging directory."""
    return f"{get_staging_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, just long enough for a query plan or stream to capture them."""
    with _conf_lock:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` and truncate its lineage. Spark then cleans up the upstream shuffle files."""
    get_staging_dir(df.sparkSession)
    with with_settings(df.sparkSession, {_SHUFFLE_CLEANUP_KEY: "true"}):
        df = df.select("*")
    df = df.checkpoint()
    if (intermediate_paths := _intermediates.get()) is not None:
        intermediate_paths.append(df._jdf.logicalPlan().rdd().getCheckpointFile().get())
    return df


def materialize_with_metrics(
    df: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = checkpointed,
    /,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df`, as a checkpoint by default, and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_cols)), observation.get


def staged(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet. Prefer this to `checkpointed` in loops, and for column pruning on fact-sized data.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. With iterative self-joins, the
    estimate's digit count grows exponentially until planning takes hours. Parquet scans use actual file sizes.
    """
    spark = df.sparkSession
    path = new_staging_path(spark, "staged")
    df.write.parquet(path)
    fs, fs_path = files.get_fs_and_path(spark, path)
    fs.deleteOnExit(fs_path)
    if (intermediate_paths := _intermediates.get()) is not None:
        intermediate_paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `compute`, then delete the intermediates it `checkpointed` or `staged` in this thread.

    Spark only cleans up a checkpoint when the JVM garbage-collects it, so they would accumulate across steps.
    Only the result may be used outside `compute`. Data materialized before the call is not affected.
    """
    intermediate_paths: list[str] = []
    token = _intermediates.set(intermediate_paths)
    try:
        result = compute()
    finally:
        _intermediates.reset(token)
    result = staged(result)
    for path in intermediate_paths:
        fs, fs_path = files.get_fs_and_path(result.sparkSession, path)
        fs.delete(fs_path, True)
    return result


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and add a join hint based on its size; see the module docstring."""
    materialized_df, metrics = materialize_with_metrics(
        df, n_bytes=F.sum(row_size_bytes(df))
    )
    return with_join_hint(materialized_df, metrics["n_bytes"] or 0)


def with_join_hint(df: DataFrame, n_bytes: int) -> DataFrame:
    """Hint a broadcast join if `n_bytes`, an upper bound on the size of `df`, allows it, or else a sort-merge join."""
    return (
        F.broadcast(df)
        if fits_broadcast(df.sparkSession, n_bytes)
        else with_merge_hint(df)
    )


def prefilter_by_keys(df: DataFrame, key: Column, filter_keys: DataFrame) -> DataFrame:
    """Before a shuffle, drop rows whose `key` is not in the single-column `filter_keys`, if it can be broadcast.

    Otherwise filtering would need its own shuffle, so all rows are kept: a downstream join must enforce the filter.
    """
    keys = filter_keys.toDF("wanted").distinct()
    keys, metrics = materialize_with_metrics(keys, n_bytes=F.sum(row_size_bytes(keys)))
    if not fits_broadcast(df.sparkSession, metrics["n_bytes"] or 0):
        return df
    return df.join(F.broadcast(keys), key == keys.wanted, "left_semi")


def with_merge_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint, for joins where both sides grow with the data and neither size is measured.

    Without the hint, Spark may broadcast one side based on an estimate that ignores rows added by generators.
    """
    return df.hint("merge")


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    """Whether this size is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return n_bytes <= int(number) * 1024 ** " kmgtp".index(unit)


def row_size_bytes(df: DataFrame) -> Column:
    """Estimate each row's size in Spark's row format. All elements of an array must be the same size."""
    return F.expr(
        " + ".join(_size_expr(f"`{field.name}`", field.dataType) for field in df.schema)
    )


def _size_expr(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        field_sizes = (
            _size_expr(f"{expr}.`{field.name}`", field.dataType) for field in data_type
        )
        return f"({2 * _WORD_BYTES} + {' + '.join(field_sizes)})"
    if isinstance(data_type, ArrayType):
        element_size = _size_expr(f"get({expr}, 0)", data_type.elementType)
        return (
            f"({3 * _WORD_BYTES} + coalesce(array_size({expr}), 0L) * {element_size})"
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return f"({2 * _WORD_BYTES} + coalesce(octet_length({expr}), 0L))"
    return f"{_WORD_BYTES}L"
