"""Read the yearly sale files: unquoted delimited text whose headers differ from file to file."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotworth.sources.tables import SALE_FIELDS, source_file_name
from plotworth.staging import prepare_lookup, staged

FILE_PATTERN = "Valeurs*.txt"
FILE_FIELDS = ("no_disposition", *SALE_FIELDS)
# Headers whose column name cannot be derived by replacing spaces with underscores.
IRREGULAR_HEADERS = {"1er lot": "premier_lot", "2eme lot": "deuxieme_lot"}


class SaleScanResult(NamedTuple):
    """Parsed records with string columns, and malformed lines whose field count differs from their header's."""

    records: DataFrame
    malformed: DataFrame


def _normalize_header(header: Column) -> Column:
    overrides = F.create_map(
        *(F.lit(item) for pair in IRREGULAR_HEADERS.items() for item in pair)
    )
    return F.coalesce(
        F.try_element_at(overrides, header), F.translate(header, " ", "_")
    )


def scan_sale_files(
    spark: SparkSession, input_dir: str, pattern: str = FILE_PATTERN, sep: str = "|"
) -> SaleScanResult:
    """Union the files in a directory by column name, filling missing columns with nulls.

    Spark's CSV reader matches columns by position. Instead, all files are read as splittable
    text, and each line is joined to the column positions from its own file's header.
    Every line gets a unique `record_id`.
    """
    raw_df = spark.read.text(input_dir, pathGlobFilter=pattern, lineSep="\n")
    lines = staged(
        raw_df.select(
            F.monotonically_increasing_id().alias("record_id"),
            F.col("_metadata.file_path").alias("file_path"),
            source_file_name().alias("file_name"),
            (F.col("_metadata.file_block_start") == 0).alias("in_first_split"),
            F.rtrim("value", F.lit("\r")).alias("line"),
        )
    )
    sep_regex = rf"\Q{sep}\E"

    first_line = F.min(F.struct("record_id", "line")).alias("first")
    header = F.lower(F.ltrim("first.line", F.lit("\N{BYTE ORDER MARK}")))
    column_names = F.transform(F.split(header, sep_regex), _normalize_header)
    headers = (
        lines.filter("in_first_split")
        .groupBy("file_path")
        .agg(first_line)
        .select(
            "file_path",
            F.col("first.record_id").alias("header_id"),
            F.size(column_names).alias("expected_fields"),
            F.transform(
                F.lit(list(FILE_FIELDS)),
                lambda name: F.array_position(column_names, name) - 1,
            )
            .cast("array<int>")
            .alias("positions"),
        )
    )

    data_lines = (
        lines.join(prepare_lookup(headers), "file_path")
        .filter((F.col("record_id") != F.col("header_id")) & (F.col("line") != ""))
        .withColumn("n_fields", _count_fields(F.col("line"), sep))
    )
    is_well_formed = F.col("n_fields") == F.col("expected_fields")
    field_exprs = [
        f"nullif(get(fields, positions[{i}]), '') AS {name}"
        for i, name in enumerate(FILE_FIELDS)
    ]
    records = data_lines.filter(is_well_formed).withColumn(
        "fields", F.split("line", sep_regex)
    )
    return SaleScanResult(
        records.selectExpr("record_id", "file_name", *field_exprs),
        data_lines.filter(~is_well_formed).select(
            "file_name", "line", "n_fields", "expected_fields"
        ),
    )


def _count_fields(line: Column, sep: str) -> Column:
    separator_bytes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(sep)))
    return (separator_bytes / len(sep.encode())).cast("int") + 1
