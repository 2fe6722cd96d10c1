"""A keyed, versioned Parquet table with atomic commits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plotworth import files
from plotworth.staging import prepare_lookup

_FULL = "full"
_CHANGES = "changes"
_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table whose numbered directories under `path` each hold a full snapshot or a change set.

    A version is visible only once its commit marker exists, so an interrupted write leaves the table unchanged.
    An upsert writes only the changed rows. Once there are more than `max_change_sets` change sets, they are
    compacted into a snapshot. Keys must not be null, and concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    max_change_sets: int = 8

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._committed_folders())

    def read(self) -> DataFrame:
        """Read the latest committed version of the table."""
        snapshot_dirs, change_dirs = self._current_folders()
        snapshot_df = self._scan(self.schema, snapshot_dirs)
        if not change_dirs:
            return snapshot_df
        changelog_df = self._scan(
            f"{self.schema}, deleted boolean, version int", change_dirs
        )
        latest_record = F.max_by(
            F.struct(*snapshot_df.columns, "deleted"), "version"
        ).alias("newest")
        upserted_df = (
            changelog_df.groupBy(*self.key)
            .agg(latest_record)
            .select("newest.*")
            .filter("NOT deleted")
            .drop("deleted")
        )
        unchanged_df = snapshot_df.join(
            prepare_lookup(changelog_df.select(*self.key)), list(self.key), "left_anti"
        )
        return upserted_df.unionByName(unchanged_df)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table by committing `rows` as a full snapshot."""
        self._commit(rows.select(self._columns()), _FULL)

    def upsert(self, changes: DataFrame) -> None:
        """Insert or update rows by key, and delete those whose `deleted` column is true."""
        is_deleted = F.col("deleted") if "deleted" in changes.columns else F.lit(False)
        changes = changes.select(*self._columns(), is_deleted.alias("deleted"))
        snapshot_dirs, change_dirs = self._current_folders()
        if not snapshot_dirs:
            self.replace(changes.filter("NOT deleted"))
        else:
            self._commit(changes, _CHANGES)
            if len(change_dirs) >= self.max_change_sets:
                self.replace(self.read())

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _scan(self, schema: str, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _committed_folders(self) -> list[str]:
        markers = files.glob_files(self.spark, f"{self.path}/*/{_MARKER}")
        return [marker.path.removesuffix(f"/{_MARKER}") for marker in markers]

    def _current_folders(self) -> tuple[list[str], list[str]]:
        """Return the directories of the latest snapshot, if any, and of the change sets committed after it."""
        paths = self._committed_folders()
        snapshot_idx = max(
            (i for i, path in enumerate(paths) if path.endswith(_FULL)), default=0
        )
        return paths[snapshot_idx : snapshot_idx + 1], paths[snapshot_idx + 1 :]

    def _commit(self, rows: DataFrame, commit_type: str) -> None:
        dir_names = [path.rpartition("/")[2] for path in self._committed_folders()]
        version = int(dir_names[-1].partition("-")[0]) + 1 if dir_names else 1
        if commit_type == _CHANGES:
            rows = rows.withColumn("version", F.lit(version))
        version_dir = f"{self.path}/{version:09}-{commit_type}"
        rows.write.mode("overwrite").parquet(version_dir)
        files.write(self.spark, f"{version_dir}/{_MARKER}", "")
