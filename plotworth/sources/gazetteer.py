"""Reader for the worldwide gazetteer: nested Parquet partitioned by theme, type and optionally country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plotworth import files
from plotworth.sources.tables import SCHEMAS


def scan_gazetteer(
    spark: SparkSession, root: str, country: str, partition_glob: str = "theme=*/type=*"
) -> DataFrame:
    """Read one country's places from the partitions matching `partition_glob`, including the partition columns.

    Where data is partitioned by country, other countries are pruned before file listing; otherwise rows are filtered.
    """
    if not country.isalnum():
        raise ValueError(f"{country!r} is not a country code")
    partition_dirs = [
        entry.path for entry in files.glob_files(spark, f"{root}/{partition_glob}")
    ]
    if not partition_dirs:
        raise FileNotFoundError(f"there is no gazetteer at {root}/{partition_glob}")
    input_dirs = []
    for partition_dir in partition_dirs:
        country_dirs = [
            entry.path
            for entry in files.glob_files(spark, f"{partition_dir}/country=*")
        ]
        input_dirs += (
            [path for path in country_dirs if path.endswith(f"={country}")]
            if country_dirs
            else [partition_dir]
        )
    schema = f"{SCHEMAS['places']}, theme string, type string"
    if not input_dirs:
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", root)
        .parquet(*input_dirs)
        .filter(F.col("country") == country)
    )
