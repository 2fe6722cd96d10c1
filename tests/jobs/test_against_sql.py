"""Tests for jobs whose full output can be checked against a reference SQL query."""

import pytest

from plotworth.plans import (
    buildings,
    cities,
    estimates,
    land,
    maps,
    refresh,
    sales,
    surface,
)
from tests.support.rows import assert_rows_match, to_multiset

CASES = [
    (sales.parse_sale_records, "parsed_sales", "record_id"),
    (sales.build_transactions, "numbered_sales", "record_id"),
    (sales.quarantine_rejected_sales, "rejected_sales", "record_id"),
    (sales.recover_lost_sales, "recovered_sales", "record_id"),
    (sales.sale_match_report, "sale_matches", "departement status"),
    (sales.repeated_sales_report, "repeated_sales", "first_record_id"),
    (buildings.build_buildings, "linked_buildings", "building_id"),
    (buildings.enrich_sales, "enriched_sales", "record_id"),
    (buildings.energy_score_premiums, "energy_premiums", "property_type energy_score"),
    (land.parcel_interior_points, "parcel_points", "fid"),
    (surface.index_parcel_cells, "parcel_cells", "fid res"),
    (surface.cell_ancestors, "cell_ancestry", "res q r ancestor_res"),
    (surface.locate_sales, "located_sales", "record_id fid"),
    (surface.cell_price_bounds, "cell_bounds", "res q r"),
    (surface.trimmed_sales, "outlying_sales", "record_id fid res"),
    (surface.build_cell_values, "surface_values", "res q r property_type"),
    (surface.adaptive_price_cells, "adaptive_cells", "res q r"),
    (surface.backtest_price_surface, "errors_by_mean", "res mean_kind property_type"),
    (surface.compare_decay_rates, "errors_by_decay", "rate_per_100k res property_type"),
    (surface.fill_price_gaps, "filled_cells", "q r property_type"),
    (
        surface.expensive_zones,
        "connected_expensive_cells",
        "property_type zone_q zone_r",
    ),
    (estimates.estimate_parcel_prices, "parcel_prices", "fid"),
    (maps.nearest_comparable_sales, "comparable_sales", "probe_id nearness"),
    (refresh.refresh_cell_values, "surface_changes", "res q r property_type"),
    (refresh.upsert_parcel_versions, "current_parcels", "parcel_id"),
    (cities.city_price_report, "city_medians", "name population"),
    (cities.town_price_report, "town_medians", "place_id"),
    (cities.city_price_history, "monthly_city_medians", "place_id as_of"),
    (
        cities.city_distance_gradient,
        "medians_by_distance",
        "place_id ring_km property_type",
    ),
]


@pytest.mark.parametrize(
    ("job", "statement", "key"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_job_matches_reference_sql(spark, data_dir, sql, job, statement, key):
    result = job(spark, data_dir)
    expected = sql(f"FROM {statement}")
    assert result.columns == list(expected[0])
    # Distances need a looser tolerance: they inherit rounding error from coordinates a million times larger.
    assert_rows_match(
        result, expected, key, near=1e-7 if "distance_m" in result.columns else 1e-9
    )


def test_build_income_preserves_duplicates(spark, data_dir, sql):
    assert to_multiset(buildings.build_income(spark, data_dir)) == to_multiset(
        sql("FROM commune_incomes")
    )
