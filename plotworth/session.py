"""Helpers to create a Spark session and prepare any session to run this package."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from plotworth import files
from plotworth.staging import new_staging_path

SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}
# In local mode, start-up overhead dominates small tasks: large memory pages are slow to zero,
# and a build generates more classes than Spark's codegen cache holds by default.
LOCAL_SPARK_CONF = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}

_contexts_with_package = weakref.WeakSet()
_shipping_lock = threading.Lock()


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration. The jobs also run in any other session."""
    local_conf = LOCAL_SPARK_CONF if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("plotworth").config(
        map={**SPARK_CONF, **local_conf, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parent
    context = spark.sparkContext
    with _shipping_lock:
        if context in _contexts_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_staging_path(spark, 'code')}/{package_dir.name}.zip"
        files.write(spark, path, buffer.getvalue())
        context.addPyFile(path)
        _contexts_with_package.add(context)


def run_concurrently(spark: SparkSession, *branches: Callable) -> list:
    """Run independent branches of a job in parallel threads to avoid leaving the cluster idle."""
    with ThreadPoolExecutor(len(branches)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(branch)) for branch in branches
        ]
        return [future.result() for future in futures]
