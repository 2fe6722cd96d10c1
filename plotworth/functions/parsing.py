"""Parse the free-text fields of a deed record into typed values. Unparseable values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_int(text: Column, strip_all: bool = False) -> Column:
    """Parse a number with a decimal comma as an int, rounding half up.

    The first character that is not a digit or comma, such as a thousands separator, is stripped;
    with `strip_all`, all are. This includes points and signs, so '45.0' parses as 450 and '-5' as 5.
    A remaining point is treated as a decimal point, so '150 000.00' parses as 150000.
    """
    if strip_all:
        cleaned = F.regexp_replace(text, "[^0-9,]", "")
    else:
        cleaned = F.regexp_replace(text, "^([0-9,]*+)[^0-9,]", "$1")
    is_numeric = cleaned.rlike(r"^([0-9]++([,.][0-9]*+)?|[,.][0-9]++)\z")
    rounded = F.translate(cleaned, ",", ".").try_cast("decimal(10,0)").try_cast("int")
    # Fast path: nearly all values are already integers, and skip the cleanup and decimal arithmetic.
    is_integer = text.rlike(r"^[0-9]{1,9}+(,00)?\z")
    return F.when(is_integer, F.substring_index(text, ",", 1).cast("int")).when(
        is_numeric, rounded
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date formatted exactly as dd/MM/yyyy or yyyy-MM-dd."""
    day = text.substr(1, 2)
    month = text.substr(4, 2)
    year = text.substr(7, 4)
    iso = F.when(
        text.rlike(r"^\d\d/\d\d/(?!0000)\d{4}\z"), F.concat_ws("-", year, month, day)
    )
    return iso.when(text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), text).try_cast("date")


def normalize_department_code(code: Column) -> Column:
    """Zero-pad or truncate a department code to the two characters that start a parcel id."""
    return F.lpad(code, 2, "0")


def build_parcel_id(
    department: Column,
    commune: Column,
    prefix: Column,
    section: Column,
    plan_number: Column,
    pad_section: bool = False,
) -> Column:
    """Build a parcel id from a deed's location fields; null if any field other than the prefix is null.

    The land register zero-pads one-letter sections and deeds do not, so those sales only match
    their parcel when `pad_section` is set.
    """
    section_code = F.upper(F.trim(section))
    if pad_section:
        section_code = F.when(
            F.length(section_code) == 1, F.lpad(section_code, 2, "0")
        ).otherwise(section_code)
    return F.concat(
        normalize_department_code(department),
        F.lpad(commune, 3, "0"),
        F.lpad(F.coalesce(prefix, F.lit("000")), 3, "0"),
        section_code,
        F.lpad(F.trim(plan_number), 4, "0"),
    )


def extract_commune_code(parcel_id: Column | str) -> Column:
    """Extract the commune code from the start of a parcel id."""
    return F.substring(parcel_id, 1, 5)


def extract_section_id(parcel_id: Column | str) -> Column:
    """Return the parcel id without its trailing plan number."""
    return F.left(parcel_id, F.length(parcel_id) - 4)


def round_to_euros(price: Column | str) -> Column:
    """Round a price to an int using half-even rounding."""
    return F.rint(price).cast("int")


def price_per_m2(price: Column | str, area: Column | str) -> Column:
    """Return the price per square metre in whole euros; null if the area is zero."""
    return round_to_euros(F.try_divide(price, area))
