"""Small helpers for adding columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_column_values(column: str, mapping: Mapping) -> Column:
    """Map a column's values through a small static mapping; unmapped values become null."""
    return F.coalesce(
        *(F.when(F.col(column) == key, value) for key, value in mapping.items())
    )


def with_struct_fields(df: DataFrame, struct: Column, *aliases: str) -> DataFrame:
    """Add the fields of a struct as columns, optionally renamed to `aliases`.

    Spark pushes a filter through a projection by inlining the projected expressions, which would repeat
    string parsing or a Python UDF call for every reference. A generator, here a single-row one, blocks
    predicate pushdown unless the filter references only the other columns.
    """
    fields = F.inline(F.array(struct))
    return df.select("*", fields.alias(*aliases) if aliases else fields)


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns like `withColumns`, using `with_struct_fields` to block predicate pushdown on them."""
    return with_struct_fields(
        df, F.struct(*(column.alias(name) for name, column in columns.items()))
    )
