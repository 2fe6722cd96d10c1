import datetime

import pytest

from plotworth import files
from plotworth.operators import surface
from plotworth.operators.sales import clean_sales
from plotworth.plans.refresh import (
    CurrentParcels,
    IncrementalPriceSurface,
    refresh_cell_values,
)
from plotworth.plans.steps import InputTables
from plotworth.sources.layers import Window, read_layer, write_layer
from plotworth.sources.tables import SCHEMAS
from plotworth.sources.versioned import VersionedTable
from tests.support.rows import (
    VALID_SALE_RECORD,
    assert_rows_match,
    make_sale_records_df,
    make_df,
    index_by_key,
)
from tests.support.shapes import box, polygon


def test_layer_write_overwrites_and_read_filters_by_level_and_bbox(spark, tmp_path):
    path = f"{tmp_path}/layer"
    schema = "level string, fid int, geom binary"
    square = polygon(box(0, 0, 1, 1))
    write_layer(make_df(spark, schema, [("region", 9, square)]), path, 4326, ["level"])
    distant_square = polygon(box(5, 5, 6, 6))
    rows = [
        ("section", 1, square),
        ("section", 2, distant_square),
        ("section", 3, None),
        ("country", 4, square),
    ]
    assert sorted(
        map(
            tuple,
            write_layer(make_df(spark, schema, rows), path, 4326, ["level"]).collect(),
        )
    ) == sorted(rows)
    (row,) = read_layer(spark, path, Window(1, 1, 2, 2), level="section").collect()
    assert (row.fid, row.srid, row.geom) == (1, 4326, square)
    assert read_layer(spark, path, level="region").count() == 0


def test_versioned_table_applies_inserts_updates_and_deletes_across_compaction(
    spark, tmp_path
):
    table, expected = (
        VersionedTable(
            spark, str(tmp_path), "key int, value int", ["key"], max_change_sets=2
        ),
        {},
    )
    assert not table.exists() and table.read().count() == 0
    for changes in (
        {1: 1, 2: 2, 3: None},
        {1: 10, 4: 4},
        {2: None, 1: 11},
        {2: 20},
        {4: None},
    ):
        rows = [(key, value, value is None) for key, value in changes.items()]
        table.upsert(make_df(spark, "key int, value int, deleted boolean", rows))
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())


def test_failure_before_commit_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    def fail_write(*_):
        raise InterruptedError

    table = VersionedTable(spark, str(tmp_path), "key int, value int", ["key"])
    table.replace(make_df(spark, table.schema, [(1, 1)]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write", fail_write)
        table.upsert(make_df(spark, table.schema, [(1, 2), (2, 2)]))
    assert dict(table.read().collect()) == {1: 1}
    table.upsert(make_df(spark, table.schema, [(3, 3)]))
    assert dict(table.read().collect()) == {1: 1, 3: 3}


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0, 1)])
def test_upsert_keeps_latest_parcel_version_regardless_of_batch_order(
    spark, tmp_path, order
):
    old_date = datetime.date(2020, 1, 1)
    new_date = datetime.date(2024, 1, 1)
    batches = [
        [(1, "a", new_date), (2, "b", old_date), (9, "c", None), (7, None, new_date)],
        [(3, "a", old_date), (4, "b", old_date), (5, "c", old_date)],
    ]
    current_parcels = CurrentParcels(spark, str(tmp_path))
    for batch_index in order:
        versions = (
            dict(zip(("fid", "id", "updated"), row)) for row in batches[batch_index]
        )
        rows = [
            version | {"type_objet": "parcelles", "geom_srid": 2154}
            for version in versions
        ]
        current_parcels.upsert(make_df(spark, SCHEMAS["cadastre"], rows))
    assert {
        row.parcel_id: row.fid for row in current_parcels.table.read().collect()
    } == {"a": 1, "b": 4, "c": 5}


def test_release_merge_matches_full_rebuild_and_is_idempotent(spark, tmp_path):
    point_rows = [
        (plan, f"01053000AB000{plan}", 2.35 + 9 * plan, 47.0) for plan in range(3)
    ]
    points_df = make_df(
        spark, "fid bigint, parcel_id string, lon double, lat double", point_rows
    )
    first_df = make_sale_records_df(spark, {"no_plan": "0"}, {"no_plan": "1"})
    next_release = {"release_date": datetime.date(2024, 10, 1)}
    # Adding a second price to the first cell produces outlier bounds that exclude both of its sales.
    second_df = make_sale_records_df(
        spark,
        next_release | {"no_plan": "0", "valeur_fonciere": "300000"},
        next_release | {"no_plan": "2"},
    )

    store = IncrementalPriceSurface(spark, str(tmp_path))
    store.merge(first_df, [VALID_SALE_RECORD["release_date"]], points_df)
    for expected_actions in {"insert", "delete", "keep"}, {"keep"}:
        assert {
            row.action
            for row in store.merge(
                second_df, next_release.values(), points_df
            ).collect()
        } == expected_actions
    located_df = surface.join_sales_distinct_points(
        clean_sales(first_df.union(second_df)), points_df
    )
    assert_rows_match(
        store.table.read(),
        surface.compute_price_surface(surface.materialise_located_sales(located_df)),
        "res q r",
    )
    assert (8, 0, 0) not in index_by_key(store.table.read(), "res", "q", "r")


def test_backfill_of_missing_releases_matches_full_rebuild(
    spark, data_dir, sql, tmp_path
):
    inputs = InputTables(spark, data_dir)
    store = IncrementalPriceSurface(spark, f"{tmp_path}/current_surface")
    releases = [
        row["release_date"]
        for row in sql("SELECT DISTINCT release_date FROM sale_records ORDER BY 1")
    ]
    store.merge(inputs.table("sale_records"), releases[1:-2], inputs.parcel_points())
    existing_files = set(tmp_path.glob("current_surface/tallies/*/*.parquet"))
    refresh_cell_values(spark, data_dir, str(tmp_path))
    assert_rows_match(
        store.table.read(), sql("FROM surface_values"), "res q r property_type"
    )
    assert (
        store.releases() == set(releases)
        and existing_files
        and all(path.exists() for path in existing_files)
    )
