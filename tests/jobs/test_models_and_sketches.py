"""Tests for fitted models and sketches, using holdout accuracy, dense solvers and error bounds."""

import math
import statistics
from collections import Counter

import numpy as np
import pytest

from plotworth.plans import models, sales, surface
from tests.support.rows import assert_rows_match, index_by_key, collect_dicts


def assert_approx_quantile(value, sorted_prices, quantile):
    last_index = len(sorted_prices) - 1
    low = math.floor((quantile - 0.01) * last_index)
    high = min(last_index, math.ceil((quantile + 0.01) * len(sorted_prices)))
    assert sorted_prices[low] <= value <= sorted_prices[high]


@pytest.fixture(scope="module")
def cells(sql):
    query = """SELECT res, q, r, list(price_m2 ORDER BY price_m2) AS prices, count(DISTINCT parcel_id) AS n_parcels
        FROM sale_cells GROUP BY ALL"""
    return index_by_key(sql(query), "res", "q", "r")


def test_approx_cell_bounds(spark, data_dir, cells):
    rows = index_by_key(surface.approx_cell_bounds(spark, data_dir), "res", "q", "r")
    assert rows.keys() == cells.keys()
    for cell, row in rows.items():
        assert row["n_sales"] == len(cells[cell]["prices"])
        assert_approx_quantile(row["p5"], cells[cell]["prices"], 0.05)
        assert_approx_quantile(row["p95"], cells[cell]["prices"], 0.95)


def test_approx_parcel_counts(spark, data_dir, cells):
    rows = index_by_key(surface.approx_parcels_sold(spark, data_dir), "res", "q", "r")
    assert rows.keys() == cells.keys()
    for cell, row in rows.items():
        assert row["n_sales"] == len(cells[cell]["prices"])
        assert row["n_parcels"] == pytest.approx(cells[cell]["n_parcels"], rel=0.05)


def test_approx_median_prices(spark, data_dir, sql):
    key_columns = "level", "code", "sale_year", "property_type"
    query = """SELECT level, code, year(transaction_date) AS sale_year, property_type,
            list(price_m2 ORDER BY price_m2) AS prices
        FROM (
            SELECT *, unnest(['country', 'department', 'commune', 'section']) AS level,
                unnest(['1', parcel_id[:2], parcel_id[:5], parcel_id[:-5]]) AS code
            FROM clean_sales WHERE parcel_id IS NOT NULL
        ) GROUP BY ALL"""
    rows = index_by_key(sales.approx_median_prices(spark, data_dir), *key_columns)
    groups = index_by_key(sql(query), *key_columns)
    assert rows.keys() == groups.keys()
    for group, row in rows.items():
        assert row["n_sales"] == len(groups[group]["prices"])
        assert_approx_quantile(row["median_price_m2"], groups[group]["prices"], 0.5)


def test_sale_price_model_outperforms_median_baseline_on_holdout(spark, data_dir, sql):
    rows = collect_dicts(models.train_sale_price_model(spark, data_dir))
    holdout_query = """SELECT record_id, property_type, price_m2,
            median(if(year(transaction_date) < 2025, price_m2, NULL)) OVER (PARTITION BY property_type)
                AS baseline_price_m2
        FROM clean_sales WHERE parcel_id IS NOT NULL QUALIFY year(transaction_date) >= 2025"""
    assert_rows_match(rows, sql(holdout_query), "record_id")
    model_error, baseline_error = (
        statistics.median(
            abs(math.log(row[prediction_column] / row["price_m2"])) for row in rows
        )
        for prediction_column in ("predicted_price_m2", "baseline_price_m2")
    )
    assert model_error <= 0.75 * baseline_error


def test_energy_model_outperforms_default_score(spark, data_dir, sql):
    rows = collect_dicts(models.learn_energy_scores(spark, data_dir))
    scores = dict(zip("GFEDCBA", range(7)))
    expected = [
        {
            "building_id": row["batiment_groupe_id"],
            "known_score": scores.get(row["dpe_mix_arrete_classe_bilan_dpe"]),
        }
        for row in sql("FROM building_groups")
    ]
    assert_rows_match(rows, expected, "building_id")
    for row in rows:
        assert row["predicted_score"] in range(7)
        assert (
            row["energy_score"]
            == row["predicted_score" if row["known_score"] is None else "known_score"]
        )
    labeled = [
        (row["known_score"], row["predicted_score"])
        for row in rows
        if row["known_score"] is not None
    ]
    assert sum(abs(label - prediction) for label, prediction in labeled) <= 0.8 * sum(
        abs(label - 3) for label, _ in labeled
    )


def test_price_factors_match_least_squares_fit(spark, data_dir, sql):
    expected = []
    for property_type in "Maison", "Appartement":
        rows = sql(
            f"""SELECT 1 AS intercept, ln(built_area_m2) AS ln_area, energy_score, ln(median_income) AS ln_income,
                (transaction_date - DATE '2026-01-01') / 365 AS years, ln(price_m2)
            FROM enriched_sales WHERE property_type = '{property_type}' AND building_id IS NOT NULL AND median_income > 0"""
        )
        matrix = np.array([list(row.values()) for row in rows], float)
        coefficients = np.linalg.lstsq(matrix[:, :-1], matrix[:, -1])[0]
        expected += [
            {
                "property_type": property_type,
                "term": term,
                "coefficient": float(value),
                "n_sales": len(rows),
            }
            for term, value in zip(rows[0], coefficients)
        ]
    assert_rows_match(
        models.learn_price_factors(spark, data_dir), expected, "property_type term"
    )


def test_repeat_sales_index_matches_least_squares_fit(spark, data_dir, sql):
    dwelling_key = "parcel_id, premier_lot, property_type, built_area_m2"
    pairs = sql(
        f"""SELECT lag(quarter) OVER sales AS earlier, quarter AS later, ln(price / lag(price) OVER sales) AS change
        FROM (
            SELECT {dwelling_key}, date_trunc('quarter', transaction_date)::DATE AS quarter,
                first(price_eur ORDER BY transaction_date, record_id) AS price
            FROM clean_sales JOIN sale_records USING (record_id)
            WHERE parcel_id IS NOT NULL AND year(transaction_date) < 2026 GROUP BY ALL
        ) WINDOW sales AS (PARTITION BY {dwelling_key} ORDER BY quarter) QUALIFY earlier IS NOT NULL"""
    )
    counts = Counter(pair[column] for pair in pairs for column in ("earlier", "later"))
    quarters = sorted(counts)
    design_matrix = [
        [(pair["later"] == q) - (pair["earlier"] == q) for q in quarters[1:]]
        for pair in pairs
    ]
    coefficients = [
        0,
        *np.linalg.lstsq(
            np.array(design_matrix, float), [pair["change"] for pair in pairs]
        )[0],
    ]
    expected = [
        {
            "quarter_start": quarter,
            "n_pairs": counts[quarter],
            "price_index": 100 * math.exp(value),
        }
        for quarter, value in zip(quarters, coefficients)
    ]
    assert_rows_match(
        models.learn_repeat_sales_index(spark, data_dir), expected, "quarter_start"
    )


def min_clustering_error(values, n_classes):
    values = np.sort(values)
    cum_sum, cum_sum_sq = (
        np.concatenate([[0], np.cumsum(terms)]) for terms in (values, values**2)
    )
    min_errors = np.array([0, *[np.inf] * len(values)])
    for _ in range(n_classes):
        errors = (
            min_errors[:end]
            + cum_sum_sq[end]
            - cum_sum_sq[:end]
            - (cum_sum[end] - cum_sum[:end]) ** 2 / (end - np.arange(end))
            for end in range(1, len(min_errors))
        )
        min_errors = np.array([0, *map(np.min, errors)])
    return min_errors[-1]


def test_price_classes_are_optimal(spark, data_dir, atlas):
    rows = collect_dicts(models.fit_price_classes(spark, data_dir))
    priced = [row for row in atlas.priced.values() if row["price_estimate"]]
    expected = [
        {
            "level": row["level"],
            "fid": row["fid"],
            "price_m2": round(row["price_estimate"]),
        }
        for row in priced
    ]
    assert_rows_match(rows, expected, "level fid")
    for level in {row["level"] for row in rows}:
        level_rows = [row for row in rows if row["level"] == level]
        assignments = sorted(
            {(row["price_m2"], row["price_class"]) for row in level_rows}
        )
        classes = [price_class for _, price_class in assignments]
        assert len(assignments) == len(dict(assignments)) and classes == sorted(classes)
        assert set(classes) == set(range(1, min(5, len(assignments)) + 1))
        error = sum(
            math.log(row["price_m2"] / row["class_price_m2"]) ** 2 for row in level_rows
        )
        assert error == pytest.approx(
            min_clustering_error(np.log([row["price_m2"] for row in level_rows]), 5),
            abs=1e-8,
        )
