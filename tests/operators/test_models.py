"""Tests for model guarantees other than accuracy: no data leakage, and nulls for undefined results."""

import datetime

import pytest

from plotworth.models.energy_scores import predict_energy_scores
from plotworth.models.least_squares import fit_least_squares
from plotworth.models.price_classes import classify_prices
from plotworth.models.repeat_sales import fit_repeat_sales_index
from plotworth.models.sale_prices import SalePriceModel, prepare_sales
from plotworth.operators.sales import clean_sales
from plotworth.sources.tables import SCHEMAS
from tests.support.rows import make_sale_records_df, make_df, index_by_key


def test_least_squares_returns_null_when_fit_is_not_unique(spark):
    designs = {
        "exact": [(0, 0), (1, 0), (0, 1), (5, 7)],
        "constant": [(i, 9.87) for i in range(9)],
        "collinear": [(i / 3, 0.7 * i + 1) for i in range(9)],
        "too few": [(1, 2), (3, 5)],
    }
    rows = [
        (name, float(a), float(b), 1 + 2.0 * a - 3 * b)
        for name, points in designs.items()
        for a, b in points
    ]
    df = make_df(spark, "name string, a double, b double, y double", rows).repartition(
        3
    )
    coefficients = {
        row.name: row.coefficients
        for row in fit_least_squares(df, ["name"], "y", ["a", "b"]).collect()
    }
    assert coefficients == {
        "exact": pytest.approx([1, 2, -3]),
        "constant": None,
        "collinear": None,
        "too few": None,
    }


def test_energy_score_predictions_have_no_target_leakage(spark):
    def predict_scores(rating):
        rows = [{"batiment_groupe_id": str(i)} for i in range(30)]
        rows[0]["dpe_mix_arrete_classe_bilan_dpe"] = rating
        predictions = index_by_key(
            predict_energy_scores(make_df(spark, SCHEMAS["building_groups"], rows)),
            "building_id",
        )
        return [predictions[str(i)]["predicted_score"] for i in range(30)]

    labelled_score, *unlabelled_scores = predict_scores("A")
    assert labelled_score == 3 and 6 in unlabelled_scores
    assert set(predict_scores(None)) == {3}


def test_repeat_sales_index_is_null_for_quarters_disconnected_from_base_quarter(spark):
    sales = [
        ("1", "01/02/2021", "100000"),
        ("1", "02/02/2021", "900000"),
        ("1", "01/05/2021", "110000"),
        ("1", "01/11/2021", "121000"),
        ("2", "01/08/2021", "100000"),
        ("2", "01/02/2022", "150000"),
        ("3", "01/02/2020", "100000"),
    ]
    raw_df = make_sale_records_df(
        spark,
        *(
            dict(zip(("premier_lot", "date_mutation", "valeur_fonciere"), sale))
            for sale in sales
        ),
    )
    index_rows = sorted(
        fit_repeat_sales_index(
            clean_sales(raw_df, ["record_id", "premier_lot"])
        ).collect()
    )
    actual = [
        (str(quarter)[:7], n, value and round(value, 6))
        for quarter, n, value in index_rows
    ]
    assert [quarter for quarter, _, _ in actual] == [
        "2021-01",
        "2021-04",
        "2021-07",
        "2021-10",
        "2022-01",
    ]
    assert [row[1:] for row in actual] == [
        (1, 100),
        (2, 110),
        (1, None),
        (1, 121),
        (1, None),
    ]


def test_classify_prices_assigns_one_class_per_distinct_price_in_small_groups(spark):
    rows = [("region", 900), ("region", 400), ("region", 900), ("country", 7)]
    prices_df = make_df(spark, "level string, price_m2 int", rows)
    classes = {
        (row.level, row.price_m2, row.price_class)
        for row in classify_prices(prices_df).collect()
    }
    assert classes == {("region", 400, 1), ("region", 900, 2), ("country", 7, 1)}


def test_saved_price_model_predicts_for_unseen_locations_but_not_unseen_types(
    spark, tmp_path
):
    cutoff_date, train_date, test_date = (
        datetime.date(year, 1, 1) for year in (2025, 2024, 9000)
    )
    train_rows = [
        (-1, "01001A1", train_date, "Maison", 1000, 90),
        (-1, "75001A1", train_date, "Maison", 9000, 90),
    ] * 30
    test_rows = [
        (1, "01001A1", "Maison"),
        (2, "75001A1", "Maison"),
        (3, "99999Z9", "Maison"),
    ]
    test_rows += [(4, "01001A1", "Appartement")]
    schema = """record_id bigint, parcel_id string, transaction_date date, property_type string, price_m2 int,
        built_area_m2 int, energy_score int, median_income double"""
    enriched_df = make_df(
        spark,
        schema,
        train_rows
        + [
            (record_id, parcel_id, test_date, kind, 50_000, 90)
            for record_id, parcel_id, kind in test_rows
        ],
    )
    points_df = make_df(
        spark,
        "fid bigint, parcel_id string, lon double, lat double",
        [(1, "01001A1", 5.0, 46.0)],
    )
    sales_df = prepare_sales(enriched_df, points_df, cutoff_date)
    SalePriceModel.fit(sales_df.filter("record_id < 0")).save(str(tmp_path))
    predictions = index_by_key(
        SalePriceModel.load(spark, str(tmp_path)).predict(
            sales_df.filter("record_id > 0")
        ),
        "record_id",
    )
    low_price, high_price, unseen_location_price, unseen_type_price = (
        predictions[record_id]["predicted_price_m2"] for record_id in (1, 2, 3, 4)
    )
    assert (low_price, high_price) == pytest.approx((1000, 9000), rel=0.01)
    assert 999 < unseen_location_price < 9001 and unseen_type_price is None
    assert [predictions[record_id]["baseline_price_m2"] for record_id in (3, 4)] == [
        5000,
        None,
    ]
