"""Tests for the full build, resuming after interruption, and the CLI."""

import datetime
import inspect
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from plotworth.__main__ import build_parser, discover_jobs, main
from plotworth.plans.answers import FinishedBuild, run_queries_from_build
from plotworth.plans.build import STAGES, Build, resume_stopped_build
from plotworth.sources.tables import SCHEMAS, input_path, write_table
from tests.support.atlas import ESTIMATE_COLUMN_BY_TYPE
from tests.support.rows import assert_rows_match, index_by_key


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def expected_results(sql, atlas):
    def make_result_row(kind, request_id, name, estimates):
        prices = {
            f"price_{property_type.lower()}": estimates.get(column)
            for property_type, column in ESTIMATE_COLUMN_BY_TYPE.items()
        }
        return {
            "kind": kind,
            "request_id": str(request_id),
            "name": name,
            "price_all": None,
            **prices,
        }

    for shape in atlas.shapes:
        yield make_result_row(
            "shape",
            shape.row["shape_id"],
            shape.row["title"],
            shape.estimates(atlas.surface),
        )
    for probe, _, area in atlas.probes:
        yield make_result_row(
            "probe",
            probe["probe_id"],
            area and area.row["name"],
            atlas.priced.get(area, {}),
        )
    yield from sql(
        """SELECT 'city' AS kind, place_id AS request_id, name, median(price_m2) AS price_all,
            median(house) AS price_maison, median(flat) AS price_appartement
        FROM zone_sales WHERE is_top AND DATE '2026-04-01' - transaction_date < 365 GROUP BY ALL"""
    )


def test_interrupted_build_resumes_completes_and_serves_queries(
    spark, data_dir, sql, atlas, tmp_path, monkeypatch, caplog
):
    def fail_after_partial_write(self):
        write_table(
            self.priced_areas().filter("level = 'region'"),
            self.path("estimates"),
            ["level"],
        )
        raise InterruptedError

    out_dir = tmp_path / "out"
    build = Build(spark, data_dir, str(out_dir))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Build, "store_estimates", fail_after_partial_write)
        build.run()
    assert not (out_dir / "tiles").exists()
    with pytest.raises(
        FileNotFoundError, match="no finished build .* lacks estimates, tiles"
    ):
        FinishedBuild(spark, str(out_dir))
    completed_mtimes = {
        name: get_parquet_mtimes(out_dir / name) for name in list(STAGES)[:4]
    }

    summary = index_by_key(resume_stopped_build(spark, data_dir, str(out_dir)), "level")
    assert_rows_match(
        build.stored("estimates"), atlas.priced.values(), "level fid", rel=1e-7
    )
    for level, row in summary.items():
        prices = [
            price
            for area in atlas.level(level)
            if (price := atlas.priced[area]["price_estimate"])
        ]
        assert (row["n_areas"], row["n_maison"]) == (
            len(atlas.level(level)),
            len(prices),
        )
        assert row["mean_maison"] == pytest.approx(sum(prices) / len(prices))

    with caplog.at_level(logging.INFO, "plotworth"):
        main(
            [
                "run_full_build",
                data_dir,
                "--out-dir",
                str(out_dir),
                "--resume",
                "--save",
                f"{tmp_path}/counts",
            ]
        )
    assert {
        name: get_parquet_mtimes(out_dir / name) for name in completed_mtimes
    } == completed_mtimes
    counts = {
        row.stage: row.row_count
        for row in spark.read.parquet(f"{tmp_path}/counts").collect()
    }
    assert counts == {
        name: spark.read.parquet(build.path(name)).count() for name in STAGES
    }
    assert_rows_match(
        build.stored("transactions"), sql("FROM numbered_sales"), "record_id"
    )
    assert_rows_match(
        build.stored("cell_values"), sql("FROM surface_values"), "res q r property_type"
    )
    assert_rows_match(
        build.stored("city_report"), sql("FROM city_medians"), "name population"
    )
    assert "| name | population | price_all |" in caplog.text

    mtimes_before_queries = get_parquet_mtimes(out_dir)
    results_df = run_queries_from_build(spark, data_dir, str(out_dir))
    assert_rows_match(
        results_df, expected_results(sql, atlas), "kind request_id", rel=1e-7
    )
    assert get_parquet_mtimes(out_dir) == mtimes_before_queries
    assert not [
        path
        for path in results_df.inputFiles()
        if "sale_records" in path or "cadastre" in path
    ]


def test_stages_are_skipped_only_when_resuming_with_same_run_date(
    spark, data_dir, tmp_path, monkeypatch
):
    stage_names = list(STAGES)[:2]
    for name in stage_names:
        monkeypatch.setattr(
            Build,
            f"store_{name}",
            lambda self, name=name: write_table(spark.range(1), self.path(name)),
        )
    build = Build(spark, data_dir, str(tmp_path))
    assert build.run("parcels", resume=True) == stage_names
    assert build.run("parcels", resume=True) == []
    assert build.run("parcels") == stage_names
    (tmp_path / "_progress.json").write_text('{"transactions": "cut sho')
    assert build.run("parcels", resume=True) == stage_names
    assert (
        Build(spark, data_dir, str(tmp_path), datetime.date(2025, 1, 1)).run(
            "parcels", resume=True
        )
        == stage_names
    )


def test_missing_table_or_column_fails_build_before_writing(spark, data_dir, tmp_path):
    build = Build(spark, str(tmp_path), f"{tmp_path}/out")
    for table in SCHEMAS.keys() - {"places"}:
        (tmp_path / f"{table}.parquet").symlink_to(input_path(data_dir, table))
    with pytest.raises(FileNotFoundError, match="input table places is missing"):
        build.run()
    pq.write_table(
        pq.read_table(input_path(data_dir, "places")).drop("population"),
        tmp_path / "places.parquet",
    )
    with pytest.raises(ValueError, match="places lacks the column.* population"):
        build.run()
    assert not (tmp_path / "out").exists()


def test_cli_exposes_parameters_of_every_job():
    parser = build_parser()
    for name, job in discover_jobs().items():
        required_params = [
            param.name
            for param in inspect.signature(job).parameters.values()
            if param.default is param.empty
        ]
        assert parser.parse_args([name, *required_params[1:]]).job is job
    assert (
        parser.parse_args(
            ["locate_sales", "inputs", "--run-date", "2024-02-29"]
        ).run_date.day
        == 29
    )
    assert (
        parser.parse_args(
            ["read_exported_layer", "inputs", "--window=-1,2,3,4"]
        ).window.xmin
        == -1
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[2] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
