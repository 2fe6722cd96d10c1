"""Parse and validate raw deed records into clean sales, and audit the records that are dropped."""

from __future__ import annotations

import datetime
import operator
from collections.abc import Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plotworth.functions import parsing
from plotworth.functions.prices import PROPERTY_TYPES
from plotworth.geometry.projections import LAMBERT_93
from plotworth.operators.columns import with_computed_columns
from plotworth.staging import with_merge_hint

SALE_COLUMNS = (
    "parcel_id",
    "transaction_date",
    "price_eur",
    "price_m2",
    "built_area_m2",
    "land_area_m2",
    "main_rooms",
    "property_type",
)
# Sales that match on all of these columns are treated as duplicates.
SALE_DEDUP_KEY = (
    "parcel_id",
    "transaction_date",
    "price_eur",
    "built_area_m2",
    "main_rooms",
    "property_type",
)
# Inclusive ranges of plausible values for a residential sale.
PLAUSIBLE_RANGES = {
    "price_eur": (10_000, 10_000_000),
    "price_m2": (100, 50_000),
    "main_rooms": (1, 10),
}
PARCEL_ID_LENGTH = 14

_LOCATION_FIELDS = (
    "code_departement",
    "code_commune",
    "prefixe_de_section",
    "section",
    "no_plan",
)


@cache
def _parse_integer(field: str, strip_all: bool) -> Column:
    return parsing.parse_int(F.col(field), strip_all)


def parse_sales(
    raw: DataFrame, strip_all: bool = False, pad_section: bool = False
) -> DataFrame:
    """Add the typed `SALE_COLUMNS` to raw deed records.

    `strip_all` is passed to `parsing.parse_int` and `pad_section` to `parsing.build_parcel_id`.
    """
    parsed = with_computed_columns(
        raw,
        parcel_id=parsing.build_parcel_id(*map(F.col, _LOCATION_FIELDS), pad_section),
        transaction_date=parsing.parse_date(F.col("date_mutation")),
        price_eur=_parse_integer("valeur_fonciere", strip_all),
        built_area_m2=_parse_integer("surface_reelle_bati", strip_all),
        main_rooms=_parse_integer("nombre_pieces_principales", strip_all),
    )
    return parsed.withColumns(
        {
            "price_m2": parsing.price_per_m2("price_eur", "built_area_m2"),
            "land_area_m2": _parse_integer("surface_terrain", strip_all),
            "property_type": F.col("type_local"),
        }
    )


def build_validation_rules(
    plausible_ranges: Mapping[str, tuple[int, int]] = PLAUSIBLE_RANGES,
) -> dict[str, Column]:
    """Return the conditions a parsed record must satisfy to be a clean sale, keyed by rejection reason."""
    location_checks = (
        F.col(field).isNotNull()
        for field in ("code_departement", "commune", "code_postal")
    )
    return {
        "nature": F.col("nature_mutation") == "Vente",
        "date": F.col("transaction_date").isNotNull(),
        "location": reduce(operator.and_, location_checks),
        "price": F.col("price_eur").between(*plausible_ranges["price_eur"]),
        "unit_price": F.col("price_m2").between(*plausible_ranges["price_m2"]),
        "type": F.col("type_local").isin(*PROPERTY_TYPES),
        "rooms": F.col("main_rooms").between(*plausible_ranges["main_rooms"]),
        "no_lot": F.col("premier_lot").isNotNull(),
        "several_lots": F.col("deuxieme_lot").isNull(),
    }


def _is_clean(
    plausible_ranges: Mapping[str, tuple[int, int]] = PLAUSIBLE_RANGES,
) -> Column:
    return reduce(operator.and_, build_validation_rules(plausible_ranges).values())


def clean_sales(
    raw: DataFrame,
    passthrough_columns: Sequence[str] = ("record_id",),
    strip_all: bool = False,
    pad_section: bool = False,
    plausible_ranges: Mapping[str, tuple[int, int]] = PLAUSIBLE_RANGES,
) -> DataFrame:
    """Return valid single-lot residential sales, with the raw `passthrough_columns` followed by `SALE_COLUMNS`.

    Does not deduplicate. Also supports streaming DataFrames.
    """
    parsed = parse_sales(raw, strip_all, pad_section)
    return parsed.filter(_is_clean(plausible_ranges)).select(
        *passthrough_columns, *SALE_COLUMNS
    )


def rejected_sales(raw: DataFrame) -> DataFrame:
    """Return the raw records that `clean_sales` drops, with `first_reason` and all `reasons`."""
    failure_reasons = [
        F.when(condition, None).otherwise(name)
        for name, condition in build_validation_rules().items()
    ]
    with_reasons = with_computed_columns(
        parse_sales(raw), reasons=F.concat_ws(",", *failure_reasons)
    )
    first_reason = F.substring_index("reasons", ",", 1).alias("first_reason")
    return with_reasons.filter(F.col("reasons") != "").select(
        *raw.columns, first_reason, "reasons"
    )


def recovered_sales(raw: DataFrame) -> DataFrame:
    """Clean sales with `strip_all` and `pad_section` enabled, adding the `outcome` relative to strict parsing."""
    strict = parse_sales(raw).select(
        *raw.columns,
        _is_clean().alias("was_clean"),
        F.col("parcel_id").alias("strict_id"),
    )
    outcome = (
        F.when(~F.col("was_clean").eqNullSafe(True), "recovered")
        .when(~F.col("strict_id").eqNullSafe(F.col("parcel_id")), "rekeyed")
        .otherwise("same")
    )
    lenient = clean_sales(strict, ["record_id", "was_clean", "strict_id"], True, True)
    return lenient.select("record_id", *SALE_COLUMNS, outcome.alias("outcome"))


def filter_trailing_days(
    sales: DataFrame, run_date: datetime.date, days: int = 365
) -> DataFrame:
    """Keep sales less than `days` days old on the run date, including any dated after it."""
    return sales.filter(F.col("transaction_date") > run_date - datetime.timedelta(days))


def filter_has_parcel_id(sales: DataFrame) -> DataFrame:
    """Keep sales with a non-null `parcel_id`, i.e. those whose location fields were complete."""
    return sales.filter(F.col("parcel_id").isNotNull())


def repeated_sales(sales: DataFrame) -> DataFrame:
    """Return one row per duplicated sale, with its number of occurrences."""
    groups = filter_has_parcel_id(sales).groupBy(*SALE_DEDUP_KEY)
    counts = groups.agg(
        F.min("record_id").alias("first_record_id"),
        F.max("record_id").alias("last_record_id"),
        F.count("*").alias("n_copies"),
    )
    duplicates = counts.filter(F.col("n_copies") > 1)
    return duplicates.select(
        "first_record_id", "last_record_id", *SALE_DEDUP_KEY, "n_copies"
    )


def count_match_statuses(raw: DataFrame, cadastre: DataFrame) -> DataFrame:
    """Count clean sales by department and cadastre match status (matched, or the reason for the mismatch).

    Both sides are pre-aggregated to one row per parcel id, so the join has no hot keys.
    """
    department = parsing.normalize_department_code(F.col("code_departement")).alias(
        "departement"
    )
    sale_counts = (
        clean_sales(raw, ["code_departement"]).groupBy(department, "parcel_id").count()
    )
    cadastre_parcels = (
        cadastre.filter(F.col("type_objet") == "parcelles")
        .groupBy(F.col("id").alias("parcel_id"))
        .agg(F.count_if(F.col("geom_srid") == LAMBERT_93).alias("n_usable"))
    )
    status = (
        F.when(F.col("parcel_id").isNull(), "no_key")
        .when(F.col("n_usable") == 1, "matched")
        .when(F.col("n_usable") > 1, "several")
        .when(F.col("n_usable") == 0, "other_srid")
        .when(F.length("parcel_id") < PARCEL_ID_LENGTH, "short_key")
        .otherwise("unknown")
    )
    return (
        sale_counts.join(with_merge_hint(cadastre_parcels), "parcel_id", "left")
        .groupBy("departement", status.alias("status"))
        .agg(F.sum("count").alias("n_sales"), F.count("parcel_id").alias("n_parcels"))
    )
