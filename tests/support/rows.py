"""Helpers for building small DataFrames and comparing results row by row."""

import datetime
import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plotworth.sources.tables import SCHEMAS

# A synthetic sale record that passes every validation rule; its parcel id is 01053000AB0007.
VALID_SALE_RECORD = {
    "release_date": datetime.date(2024, 4, 1),
    "date_mutation": "05/01/2024",
    "nature_mutation": "Vente",
    "valeur_fonciere": "200000,00",
    "code_postal": "1000",
    "commune": "VILLENEUVE",
    "code_departement": "1",
    "code_commune": "53",
    "section": "ab",
    "no_plan": "7",
    "premier_lot": "12",
    "type_local": "Maison",
    "surface_reelle_bati": "100",
    "nombre_pieces_principales": "3",
}


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Missing columns are null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_sale_records_df(spark, *overrides, first_id=0):
    """Create one raw sale record per dict of overrides to `VALID_SALE_RECORD`, with sequential record ids."""
    records = [
        {**VALID_SALE_RECORD, "record_id": record_id, **override}
        for record_id, override in enumerate(overrides, first_id)
    ]
    return make_df(spark, SCHEMAS["sale_records"], records)


def collect_dicts(result):
    """Collect the rows of a DataFrame as dicts. Any other iterable is returned as a list."""
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def index_by_key(result, *key_cols):
    """Index rows by the given key columns, asserting that the key is unique."""
    rows = collect_dicts(result)
    rows_by_key = {
        (
            tuple(row[name] for name in key_cols)
            if len(key_cols) > 1
            else row[key_cols[0]]
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def to_multiset(result):
    """Count the occurrences of each distinct row."""
    return Counter(tuple(sorted(row.items())) for row in collect_dicts(result))


def assert_rows_match(actual, expected, key, rel=1e-9, near=1e-9):
    """Assert that both results have the same keys and matching values in every column of the expected rows."""
    actual = index_by_key(actual, *key.split())
    expected = index_by_key(expected, *key.split())
    assert expected, "nothing to compare"
    assert actual.keys() == expected.keys(), (
        list(actual.keys() - expected)[:5],
        list(expected.keys() - actual)[:5],
    )
    for row_key, expected_row in expected.items():
        for column, expected_value in expected_row.items():
            actual_value = actual[row_key][column]
            if isinstance(expected_value, float) and actual_value is not None:
                assert math.isclose(
                    actual_value, expected_value, rel_tol=rel, abs_tol=near
                ), (row_key, column, actual_value, expected_value)
            else:
                assert actual_value == expected_value, (
                    row_key,
                    column,
                    actual_value,
                    expected_value,
                )
