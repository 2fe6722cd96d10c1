"""Tests for parsing and cleaning sales. All sale records, including the malformed ones, are synthetic."""

import datetime

import pytest

from plotworth.operators import sales
from plotworth.plans.sales import build_transactions
from tests.support.rows import make_sale_records_df, make_df, index_by_key

NUMBER_CASES = {
    "185000,50": (185001, 185001),
    "185000,49999999999999999999999999999999999999999": (185000, 185000),
    "1 234,00": (1234, 1234),
    "1\N{NO-BREAK SPACE}234\N{NO-BREAK SPACE}567,00": (None, 1234567),
    "45.0": (450, 450),
    "-5": (5, 5),
    "150 000.00": (150000, 15000000),
    "1 234.50": (1235, 123450),
    "1.234.567": (1235, 1234567),
    "-5.5": (6, 55),
    "1 2.3,4": (None, 123),
    "12\n": (12, 12),
    "12 \n": (None, 12),
    ",5": (1, 1),
    "7,": (7, 7),
    "0" * 60 + "8": (8, 8),
    "2147483647,4": (2147483647, 2147483647),
    "2147483647,5": (None, None),
    "9" * 60: (None, None),
    "1,2,3": (None, None),
    "\N{ARABIC-INDIC DIGIT THREE}": (None, None),
    ",": (None, None),
    "": (None, None),
    None: (None, None),
}
DATE_CASES = {
    "29/02/2024": datetime.date(2024, 2, 29),
    "2031-12-31": datetime.date(2031, 12, 31),
    **dict.fromkeys(
        [
            "29/02/2023",
            "5/1/2024",
            "2024-1-5",
            " 05/01/2024",
            "05/01/2024\n",
            "01/01/0000",
            "2024",
            None,
        ]
    ),
}


def parse_column_values(spark, overrides, column, **options):
    rows = index_by_key(
        sales.parse_sales(make_sale_records_df(spark, *overrides), **options),
        "record_id",
    )
    return [rows[record_id][column] for record_id in range(len(rows))]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("strip_all", [False, True])
def test_parses_numbers(spark, configure, strip_all, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    actual = parse_column_values(
        spark,
        [{"valeur_fonciere": text} for text in NUMBER_CASES],
        "price_eur",
        strip_all=strip_all,
    )
    assert actual == [expected[strip_all] for expected in NUMBER_CASES.values()]


def test_parses_dates(spark):
    assert parse_column_values(
        spark, [{"date_mutation": text} for text in DATE_CASES], "transaction_date"
    ) == list(DATE_CASES.values())


def test_builds_parcel_ids(spark):
    overrides = [
        {},
        {"section": " a "},
        {"code_departement": "971", "no_plan": " 12345"},
        {"no_plan": None},
    ]
    assert parse_column_values(spark, overrides, "parcel_id") == [
        "01053000AB0007",
        "01053000A0007",
        "97053000AB1234",
        None,
    ]
    assert parse_column_values(spark, overrides, "parcel_id", pad_section=True)[:2] == [
        "01053000AB0007",
        "010530000A0007",
    ]


def test_price_per_m2_rounds_half_to_even(spark):
    price_area_pairs = (
        ("100020", "40"),
        ("100060", "40"),
        ("100000", "0"),
        ("100000", None),
    )
    overrides = [
        {"valeur_fonciere": price, "surface_reelle_bati": area}
        for price, area in price_area_pairs
    ]
    assert parse_column_values(spark, overrides, "price_m2") == [2500, 2502, None, None]


def test_each_record_is_valid_or_rejected_with_all_reasons(spark):
    cases = [
        ({"valeur_fonciere": "10000"}, None),
        ({"valeur_fonciere": "10000000", "surface_reelle_bati": "200"}, None),
        ({"section": None, "commune": "", "date_mutation": "01/01/2040"}, None),
        ({"valeur_fonciere": "9999"}, "price"),
        ({"valeur_fonciere": "n.c."}, "price,unit_price"),
        ({"nature_mutation": "vente", "type_local": None}, "nature,type"),
        ({"date_mutation": "31/04/2024", "code_postal": None}, "date,location"),
        (
            {
                "nombre_pieces_principales": "11",
                "premier_lot": None,
                "deuxieme_lot": "",
            },
            "rooms,no_lot,several_lots",
        ),
    ]
    raw_df = make_sale_records_df(spark, *(overrides for overrides, _ in cases))
    rejection_reasons = {
        record_id: row["reasons"]
        for record_id, row in index_by_key(
            sales.rejected_sales(raw_df), "record_id"
        ).items()
    }
    assert rejection_reasons == {
        record_id: reasons for record_id, (_, reasons) in enumerate(cases) if reasons
    }
    assert index_by_key(sales.clean_sales(raw_df), "record_id").keys() == {0, 1, 2}


def test_trailing_window_excludes_day_365_and_keeps_future_sales(spark):
    as_of = datetime.date(2026, 1, 1)
    sales_df = make_df(
        spark,
        "age int, transaction_date date",
        [(age, as_of - datetime.timedelta(age)) for age in (-1, 364, 365)],
    )
    assert index_by_key(sales.filter_trailing_days(sales_df, as_of), "age").keys() == {
        -1,
        364,
    }


def test_build_transactions_accepts_price_with_space_and_decimal_point(spark, tmp_path):
    make_sale_records_df(spark, {"valeur_fonciere": "150 000.00"}).write.parquet(
        f"{tmp_path}/sale_records.parquet"
    )
    assert [
        sale.price_eur for sale in build_transactions(spark, str(tmp_path)).collect()
    ] == [150_000]
