"""Handle data skew that adaptive query execution (AQE) misses: in streams and in CPU-bound joins on few bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotworth.session import ship_package
from plotworth.staging import (
    checkpointed,
    fits_broadcast,
    with_join_hint,
    prepare_lookup,
    materialize_with_metrics,
    row_size_bytes,
)

PARTS_PER_PARTITION = 8


class HotKeys:
    """The hot keys of a DataFrame, each with enough salt values to split its rows into small buckets.

    The target bucket size is one eighth of an average shuffle partition, so the number of hot keys
    and salt values is bounded by the partition count rather than the data volume.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        counts, metrics = materialize_with_metrics(
            rows.groupBy(*keys).count(), total=F.sum("count")
        )
        n_buckets = PARTS_PER_PARTITION * int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_salts = F.ceil(
            F.col("count") / max(1, (metrics["total"] or 0) / n_buckets)
        ).alias("n_salts")
        self.salts = F.broadcast(
            checkpointed(counts.select(*keys, n_salts).filter("n_salts > 1"))
        )

    def spread(self, facts: DataFrame) -> DataFrame:
        """Assign each row a `salt` for its key. Hashing the row keeps it deterministic across task retries."""
        return self._with_salt(
            facts, F.pmod(F.xxhash64(*facts.columns), F.coalesce("n_salts", F.lit(1)))
        )

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per `salt` value of its key."""
        return self._with_salt(
            table, F.expr("explode(sequence(0, coalesce(n_salts - 1, 0)))")
        )

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        return (
            rows.join(self.salts, self.keys, "left")
            .withColumn("salt", salt)
            .drop("n_salts")
        )


class SaltedLookup:
    """A lookup table that is broadcast if its measured size allows, otherwise salted for the hot keys in `typical`."""

    def __init__(self, table: DataFrame, keys: Sequence[str], typical: DataFrame):
        table, metrics = materialize_with_metrics(
            table, n_bytes=F.sum(row_size_bytes(table))
        )
        n_bytes = metrics["n_bytes"] or 0
        self.keys = list(keys)
        self.hot = (
            None
            if fits_broadcast(table.sparkSession, n_bytes)
            else HotKeys(typical, keys)
        )
        self.table = with_join_hint(
            self.hot.replicate(table) if self.hot else table, n_bytes
        )

    def join(self, facts: DataFrame) -> DataFrame:
        """Inner join `facts` with the lookup table."""
        if self.hot is None:
            return facts.join(self.table, self.keys)
        return (
            self.hot.spread(facts).join(self.table, [*self.keys, "salt"]).drop("salt")
        )


def join_micro_batch(batch: DataFrame, table: DataFrame, join_key: str) -> DataFrame:
    """Join a micro-batch with a large table, which is scanned but not shuffled when the batch is small.

    The table is first filtered to the batch's join keys, and hot keys are detected from the batch itself.
    """
    matching_rows = table.join(
        prepare_lookup(batch.select(join_key).distinct()), join_key, "left_semi"
    )
    return SaltedLookup(matching_rows, [join_key], batch).join(batch)


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.to_batches()


def deduplicate_skewed_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply `dropDuplicates` to a stream that may be dominated by duplicates of a single row.

    Spark shuffles all duplicates to the task holding their state, so each Arrow batch is deduplicated first.
    """
    ship_package(stream.sparkSession)
    return stream.mapInArrow(_deduplicate_per_batch, stream.schema).dropDuplicates(
        list(keys)
    )
