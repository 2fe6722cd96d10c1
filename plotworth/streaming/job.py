"""Base classes for streaming jobs: file source, checkpointing and sink types.

No job sets a watermark. Sales are released up to two years late and duplicates can arrive at any time,
so late data must never be dropped. The resulting unbounded state is kept off-heap in RocksDB.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from plotworth import files
from plotworth.sources.tables import SCHEMAS
from plotworth.sources.versioned import VersionedTable
from plotworth.staging import checkpointed, with_settings

FILES_PER_BATCH = 1000
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A resumable streaming job that stores its output table and checkpoint under `out_dir`.

    `source` names the input table whose schema incoming files follow, and `schema` is the output schema.
    """

    source = "sale_records"
    schema: str

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.table_path = f"{out_dir}/table"
        self.progress_path = f"{out_dir}/progress"

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream into the rows passed to the sink."""

    @abstractmethod
    def sink(self, df: DataFrame) -> DataStreamWriter:
        """Return the stream writer for the output table."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, input_dir: str, files_per_batch: int = FILES_PER_BATCH, **trigger
    ) -> StreamingQuery:
        """Stream Parquet files from `input_dir` with the given Spark trigger, resuming from the checkpoint."""
        reader = self.spark.readStream.schema(SCHEMAS[self.source]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        writer = self.sink(self.transform(reader.parquet(input_dir))).option(
            "checkpointLocation", self.progress_path
        )
        with with_settings(self.spark, STATE_STORE_CONF):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, input_dir: str, files_per_batch: int = FILES_PER_BATCH) -> bool:
        """Process all files added since the last run in micro-batches and return whether any rows were read."""
        query = self.start(input_dir, files_per_batch, availableNow=True)
        query.awaitTermination()
        return any(progress.numInputRows for progress in query.recentProgress)

    def _read_files(self) -> DataFrame:
        if not files.exists(self.spark, self.table_path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.table_path)


class AppendJob(StreamJob):
    """Append rows to the output table. Spark's file sink logs each batch's files, so replays are idempotent."""

    def sink(self, df: DataFrame) -> DataStreamWriter:
        output_df = df.select(StructType.fromDDL(self.schema).names)
        return output_df.writeStream.format("parquet").option("path", self.table_path)

    def result(self) -> DataFrame:
        return self._read_files()


class ForeachBatchJob(StreamJob):
    """Process each micro-batch as a static DataFrame and write it to its own partition, overwritten on replay."""

    @abstractmethod
    def process(self, batch_df: DataFrame) -> DataFrame:
        """Return the output rows for one micro-batch of the transformed stream."""

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process and write one micro-batch."""
        output_df = self.process(checkpointed(batch_df)).select(
            StructType.fromDDL(self.schema).names
        )
        output_df.write.mode("overwrite").parquet(f"{self.table_path}/batch={batch_id}")

    def sink(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.foreachBatch(self.store_batch)

    def result(self) -> DataFrame:
        return self._read_files().drop("batch")


class UpsertJob(StreamJob):
    """Upsert the aggregates updated by each micro-batch. Rows hold running totals, so replays are idempotent."""

    key: tuple[str, ...]

    @property
    def table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.table_path, self.schema, self.key)

    def sink(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self.table.upsert(batch_df)
        )

    def result(self) -> DataFrame:
        return self.table.read()
