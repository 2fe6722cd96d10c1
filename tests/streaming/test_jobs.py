"""Tests for the streaming jobs over three batches of synthetic rows, with restarts and a replayed batch."""

import datetime
import math

import pytest

from plotworth.functions.prices import DECAY_RATE
from plotworth.operators.cities import count_parcels_in_zones
from plotworth.operators.parcels import extract_parcels
from plotworth.operators.sales import clean_sales
from plotworth.sources.tables import SCHEMAS
from plotworth.streaming import sales
from plotworth.streaming.probes import PriceLookupsJob
from tests.support.rows import (
    to_multiset,
    make_sale_records_df,
    make_df,
    index_by_key,
    collect_dicts,
)
from tests.support.shapes import box, polygon

NEW_RELEASE_FIELDS = {
    "release_date": datetime.date(2025, 10, 1),
    "date_mutation": "15/06/2025",
}
# Price per square metre is the sale price / 100. The first batch yields frozen outlier bounds of 1,100 and 2,900.
INPUT_BATCHES = [
    [
        {"valeur_fonciere": "100000"},
        {},
        {"valeur_fonciere": "300000"},
        {"nature_mutation": "Echange"},
    ],
    [
        NEW_RELEASE_FIELDS | {"valeur_fonciere": "110000"},
        NEW_RELEASE_FIELDS
        | {"valeur_fonciere": "500000", "date_mutation": "01/01/2040"},
    ],
    [
        NEW_RELEASE_FIELDS | {"valeur_fonciere": "110000"},
        NEW_RELEASE_FIELDS | {"date_mutation": "20/01/2024"},
        NEW_RELEASE_FIELDS | {"no_plan": "8"},
    ],
]


@pytest.fixture
def deliveries(spark):
    return [
        make_sale_records_df(spark, *overrides, first_id=10 * i)
        for i, overrides in enumerate(INPUT_BATCHES)
    ]


@pytest.fixture
def cadastre(spark):
    rows = [
        {
            "fid": plan,
            "id": f"01053000AB000{plan}",
            "geometry": polygon(box(x, 6_600_000, x + 10, 6_600_010)),
        }
        for plan, x in ((7, 700_000), (8, 1_500_000))
    ]
    return make_df(
        spark,
        SCHEMAS["cadastre"],
        [row | {"type_objet": "parcelles", "geom_srid": 2154} for row in rows],
    )


@pytest.fixture
def run(spark, tmp_path):
    """Restart the job for each batch, deleting the second batch's checkpoint commit to simulate a crash."""

    def run_batches(job_class, batches, *job_args):
        for batch_index, batch_df in enumerate(batches):
            batch_df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/inbox")
            job = job_class(spark, str(tmp_path), *job_args)
            job.catch_up(f"{tmp_path}/inbox", files_per_batch=1)
            if batch_index == 1:
                for name in "1", ".1.crc":
                    (tmp_path / "progress" / "commits" / name).unlink()
        return job

    return run_batches


def test_clean_sales_are_appended_exactly_once(run, deliveries):
    result_df = run(sales.CleanSalesJob, deliveries).result()
    assert to_multiset(result_df) == to_multiset(
        clean_sales(deliveries[0].union(deliveries[1]).union(deliveries[2]))
    )


@pytest.mark.parametrize("threshold", ["10MB", "-1"], ids=["broadcast", "salted"])
def test_cell_prices_exclude_sales_outside_snapshot_bounds(
    run, deliveries, cadastre, configure, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    snapshot = sales.MarketSnapshot(deliveries[0].union(deliveries[1]), cadastre)
    cells = index_by_key(run(sales.CellPricesJob, deliveries, snapshot).result(), "res")
    assert cells.keys() == set(range(2, 9))
    decayed_weight = math.exp(-527 * DECAY_RATE) + math.exp(-512 * DECAY_RATE)
    for cell in cells.values():
        assert (cell["tx_count"], cell["price_m2"]) == (
            4,
            pytest.approx(
                1100 * (2000 / 1100) ** (decayed_weight / (decayed_weight + 2))
            ),
        )


def test_only_new_sales_outside_bounds_raise_alerts(run, deliveries, cadastre):
    alerts_df = run(
        sales.OutlierAlertsJob,
        deliveries,
        sales.MarketSnapshot(deliveries[0], cadastre),
    ).result()
    actual = sorted(
        (row.record_id, row.p5, row.p95, row.reason) for row in alerts_df.collect()
    )
    assert actual == [(11, 1100, 2900, "high"), (22, None, None, "no_bounds")]


def test_monthly_sales_deduplicate_and_count_late_data_in_sale_month(
    run, deliveries, tmp_path
):
    months = sorted(run(sales.MonthlySalesJob, deliveries).result().collect())
    actual = [(str(row.sale_month), row.n_sales, row.total_eur) for row in months]
    assert actual == [
        ("2024-01-01", 4, 800_000),
        ("2025-06-01", 2, 310_000),
        ("2040-01-01", 1, 500_000),
    ]
    assert months[0].price_m2 == pytest.approx((1000 * 2000 * 2000 * 3000) ** 0.25)
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "progress" / "offsets" / "0").read_text()
    )


def test_city_medians_span_all_batches_and_window_follows_run_date(
    spark, run, deliveries, cadastre, tmp_path
):
    schema = "place_id string, name string, population bigint, lon double, lat double"
    cities_df = make_df(
        spark,
        schema,
        [("origin", None, None, 3.0, 46.5), ("elsewhere", "Bville", 9, 0.0, 44.0)],
    )
    zone_parcels_df = count_parcels_in_zones(extract_parcels(cadastre), cities_df)
    (row,) = run(sales.CityPricesJob, deliveries, zone_parcels_df).result().collect()
    assert tuple(row) == ("origin", None, None, 3, 1100, 1100, None)

    later_job = sales.CityPricesJob(
        spark, str(tmp_path), zone_parcels_df, datetime.date(2026, 6, 15)
    )
    assert not later_job.catch_up(f"{tmp_path}/inbox")
    reports = sorted(
        (str(row.run_date), row.n_sales, row.price_all)
        for row in later_job.reports.read().collect()
    )
    assert reports == [("2026-01-01", 3, 1100), ("2026-06-15", 1, 5000)]


def test_probes_are_deduplicated_and_counted_by_utc_event_hour(spark, run, configure):
    def make_timestamp(hour, minute=0):
        return datetime.datetime(2026, 1, 5, hour, minute, tzinfo=datetime.timezone.utc)

    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    probe_batches = [
        [(1, make_timestamp(9, 59), 1.0)] * 2,
        [(2, make_timestamp(20), 1.0), (3, None, 1.0)],
        [
            (1, make_timestamp(9, 59), 1.0),
            (4, make_timestamp(9), 1.0),
            (5, make_timestamp(9), 7.0),
        ],
    ]
    probe_dfs = [
        make_df(spark, SCHEMAS["map_probes"], [(*row, 1.0, 3.0) for row in rows])
        for rows in probe_batches
    ]
    schema = """level string, fid bigint, geom binary, name string, price_estimate double,
        price_estimate_appartement double"""
    job = run(
        PriceLookupsJob,
        probe_dfs,
        make_df(spark, schema, [("country", 1, polygon(box(0, 0, 2, 2)))]),
    )
    assert index_by_key(job.answers(), "probe_id").keys() == {1, 2, 3, 4, 5}
    assert {
        row["hour_start"]: row["n_probes"] for row in collect_dicts(job.result())
    } == {make_timestamp(9): 2, make_timestamp(20): 1}
