"""Tests for the source file readers. All file contents, including the malformed lines, are synthetic."""

import json
import sqlite3
import struct
from contextlib import closing
from types import SimpleNamespace

import pytest

from plotworth.plans import buildings, imports
from plotworth.sources import remote_sqlite
from plotworth.sources.geopackage import scan_sqlite
from plotworth.sources.tables import SCHEMAS, load
from tests.support.rows import make_df, index_by_key, collect_dicts
from tests.support.shapes import box, multipolygon, point, polygon

SQUARE = box(1, 2, 3, 4.5)


def write_files(directory, contents):
    directory.mkdir()
    for name, text in contents.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def write_database(path, table, columns, rows):
    with closing(sqlite3.connect(path)) as conn:
        conn.execute(f"CREATE TABLE {table} ({columns})")
        conn.executemany(
            f"INSERT INTO {table} VALUES ({', '.join('?' * len(columns.split(',')))})",
            rows,
        )
        conn.commit()


def test_sale_file_columns_are_resolved_by_name(spark, tmp_path):
    contents = {
        "Valeurs a+b.txt": '\N{BYTE ORDER MARK}Voie|1ER LOT|Remarque\r\n"RUE A |1|x\r\n\r\n||\r\nshort|1\r\n',
        "Valeurs-2.txt": "2eme lot|VOIE\n2|#RUE\rB\n2eme lot|VOIE\n2|#RUE\rB\nlong|1|2",
        "Valeurs-3.txt": "Voie\n",
        "valeurs-4.txt": "Voie\nunseen\n",
    }
    sales_df = imports.import_sale_files(
        spark, write_files(tmp_path / "in", contents), str(tmp_path)
    )
    actual = sorted(
        map(
            tuple,
            sales_df.select(
                "file_name", "voie", "premier_lot", "deuxieme_lot"
            ).collect(),
        ),
        key=str,
    )
    assert actual == [
        ("Valeurs a+b.txt", '"RUE A ', "1", None),
        ("Valeurs a+b.txt", None, None, None),
        ("Valeurs-2.txt", "#RUE\rB", None, "2"),
        ("Valeurs-2.txt", "#RUE\rB", None, "2"),
        ("Valeurs-2.txt", "VOIE", None, "2eme lot"),
    ]
    malformed = sorted(map(tuple, load(spark, f"{tmp_path}/malformed_lines").collect()))
    assert malformed == [
        ("Valeurs a+b.txt", "short|1", 2, 3),
        ("Valeurs-2.txt", "long|1|2", 3, 2),
    ]


def test_multi_split_sale_file_is_cleaned_and_assigned_sequential_ids(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2048"})
    header = (
        "Valeur fonciere|Date mutation|Nature mutation|Code postal|Commune|Code departement|1er lot|Type local"
        "|Surface reelle bati|Nombre pieces principales\n"
    )
    lines = "".join(
        f"{9990 + i},00|05/01/2024|Vente|1000|AVILLE|1|7|Maison|50|2\n"
        for i in range(200)
    )
    input_dir = write_files(tmp_path / "in", {"Valeurs.txt": header + lines})
    rows = index_by_key(imports.clean_sales_from_files(spark, input_dir), "price_eur")
    assert rows.keys() == set(range(10_000, 10_190))
    assert {row["transaction_id"] for row in rows.values()} == set(range(1, 191))


def test_geojson_import_handles_varied_feature_layouts(spark, tmp_path):
    features = [
        {
            "geometry": {"coordinates": [SQUARE, box(2, 3, 2.5, 4)], "type": "Polygon"},
            "id": 1,
            "properties": None,
        },
        {"id": "2", "properties": {"nom": "Île", "code": "01"}, "geometry": None},
        {
            "id": 3,
            "geometry": {
                "type": "MultiPolygon",
                "coordinates": [[[(*vertex, 99) for vertex in SQUARE]], []],
            },
        },
        {"id": 4, "geometry": {"type": "Polygon", "coordinates": []}},
    ]
    text = json.dumps({"features": features, "type": "FeatureCollection"}, indent=3)
    rows = index_by_key(
        imports.import_geojson_outlines(
            spark, write_files(tmp_path / "in", {"regions.v2.json": text})
        ),
        "fid",
    )
    polygon_with_hole = polygon(SQUARE, box(2, 3, 2.5, 4))
    assert list(rows[1].values()) == [
        1,
        "regions.v2",
        None,
        None,
        "Polygon",
        1,
        1,
        10,
        1,
        2,
        3,
        4.5,
        polygon_with_hole,
    ]
    assert list(rows[2].values()) == [2, "regions.v2", "01", "Île", *[None] * 9]
    assert (rows[3]["geom"], rows[3]["n_polygons"]) == (multipolygon([SQUARE], []), 1)
    assert (rows[4]["geom"], rows[4]["n_vertices"], rows[4]["xmin"]) == (
        polygon(),
        0,
        None,
    )


def test_geopackage_headers_with_and_without_envelope(spark, tmp_path):
    blobs = [
        b"GP\0\x01" + struct.pack("<i", 4326) + polygon(SQUARE),
        b"GP\0\x02" + struct.pack(">i4d", -1, 0, 0, 0, 0) + polygon(SQUARE),
        b"GP\0\x11" + struct.pack("<i", 4326) + multipolygon(),
        None,
    ]
    path = tmp_path / "post codes.gpkg"
    columns = (
        "fid INTEGER PRIMARY KEY, code_postal TEXT, nom_de_la_commune TEXT, geom BLOB"
    )
    write_database(
        path,
        "codes_postaux",
        columns,
        [(fid, "01000", None, blob) for fid, blob in enumerate(blobs)],
    )
    original_bytes = path.read_bytes()
    rows = collect_dicts(imports.import_postcode_areas(spark, str(path)))
    assert [row["srid"] for row in rows] == [4326, -1]
    assert {(row["code_postal"], row["ymax"]) for row in rows} == {("01000", 4.5)}
    assert {row["geom"] for row in rows} == {polygon(SQUARE)}
    assert path.read_bytes() == original_bytes and list(tmp_path.iterdir()) == [path]
    with pytest.raises(
        ValueError, match="no layer or table 'roads'.*found: codes_postaux"
    ):
        imports.import_postcode_areas(spark, str(path), "roads")


@pytest.mark.parametrize("mounted", [True, False], ids=["mounted", "object store"])
def test_partitioned_scan_of_multiple_files_reads_each_row_once(
    spark, tmp_path, monkeypatch, mounted
):
    monkeypatch.setattr("plotworth.files.is_mounted", lambda path: mounted)
    # The driver must not open any file. Tasks run in separate processes, so this patch does not affect them.
    monkeypatch.delattr("plotworth.files.in_task")
    ids = [-(2**63), -5, *range(0, 9000, 3), 2**63 - 1]
    for name, row_ids in ("a", ids[:-1]), ("b", ids[-1:]), ("c", []):
        write_database(
            tmp_path / f"{name}.gpkg", "things", "id INTEGER PRIMARY KEY", zip(row_ids)
        )
    write_database(tmp_path / "d.gpkg", "others", "id", [(1,)])
    df = scan_sqlite(
        spark, f"{tmp_path}/*.gpkg", "things", "id bigint", bytes_per_task=8192
    )
    assert df.rdd.getNumPartitions() > 4
    assert sorted(row.id for row in df.collect()) == ids


def test_rowid_range_query_fetches_only_part_of_remote_file(tmp_path):
    path, read_sizes = tmp_path / "large.gpkg", []
    write_database(
        path,
        "things",
        "id INTEGER PRIMARY KEY, text TEXT",
        [(n, f"{n:900}") for n in range(40_000)],
    )

    def read_at(n_bytes, offset):
        if len(read_sizes) == 10:
            raise ConnectionResetError
        read_sizes.append(n_bytes)
        return path.read_bytes()[offset : offset + n_bytes]

    file = SimpleNamespace(size=lambda: path.stat().st_size, read_at=read_at)
    with pytest.raises(ConnectionResetError), remote_sqlite.connect(file) as conn:
        rows = conn.execute(
            "SELECT text FROM things WHERE rowid BETWEEN 20000 AND 21999"
        ).fetchall()
        assert [int(text) for (text,) in rows] == list(range(20_000, 22_000)) and sum(
            read_sizes
        ) < file.size() / 5
        read_sizes += [0] * (10 - len(read_sizes))
        conn.execute("SELECT max(text) FROM things").fetchall()
    assert len(rows) == 2000


def test_building_import_distinguishes_null_blank_and_zero(spark, tmp_path):
    groups = [
        ("a", "", 0.0, 0, None, " ", "Résidentiel"),
        ("b", None, None, None, None, None, None),
    ]
    column_names = ", ".join(
        column.split()[0] for column in SCHEMAS["building_groups"].split(",")
    )
    links = [("a", "p"), ("a", "p"), ("a", None), ("ghost", "p")]
    write_database(tmp_path / "all.gpkg", imports.BUILDING_LAYER, column_names, groups)
    write_database(
        tmp_path / "all.gpkg",
        imports.BUILDING_LINK_TABLE,
        "batiment_groupe_id, parcel_id",
        links,
    )
    actual = sorted(
        map(
            tuple,
            imports.import_geopackage_buildings(
                spark, f"{tmp_path}/all.gpkg"
            ).collect(),
        )
    )
    assert actual == [(*groups[0], 3, 1), (*groups[1], 0, 0)]


def test_places_scan_prunes_country_partitions(spark, tmp_path):
    places = [
        {"id": "a", "country": "FR", "geometry": point(1, 2)},
        {"id": "b", "country": "FR"},
    ]
    places += [{"id": "c", "country": "XF"}, {"id": "d", "country": None}]
    make_df(spark, SCHEMAS["places"], places).write.partitionBy("country").parquet(
        f"{tmp_path}/theme=t/type=u"
    )
    result_df = imports.scan_partitioned_places(spark, str(tmp_path))
    expected = [("a", "t", "u", "FR", None, 2), ("b", "t", "u", "FR", None, None)]
    assert sorted((*row[:5], row.lat) for row in result_df.collect()) == expected
    assert all("country=FR" in path for path in result_df.inputFiles())
    assert imports.scan_partitioned_places(spark, str(tmp_path), "DE").count() == 0


def test_places_scan_filters_by_column_without_country_partitions(spark, tmp_path):
    places_df = make_df(
        spark,
        SCHEMAS["places"],
        [{"id": "a", "country": "FR"}, {"id": "b", "country": "DE"}],
    )
    with pytest.raises(FileNotFoundError, match="no gazetteer"):
        imports.scan_partitioned_places(spark, str(tmp_path))
    places_df.write.parquet(f"{tmp_path}/theme=t/type=u")
    (row,) = imports.scan_partitioned_places(spark, str(tmp_path)).collect()
    assert row[:4] == ("a", "t", "u", "FR")


def test_income_csv_import_preserves_commune_codes(spark, tmp_path):
    lines = [
        '"OBS_VALUE";"GEO";"NOTE";"GEO_OBJECT";"AGE_RF";"UNIT_MEASURE"',
        '21000.5;"01053";"a;b";COM;_T;EUR_YR',
    ]
    lines += [";2A004;;COM;_T;EUR_YR", "9;01053;;BV;_T;EUR_YR"]
    (tmp_path / "income.csv").write_text("\n".join(lines))
    income_df = buildings.build_income(
        spark, "", str(tmp_path), csv=f"{tmp_path}/income.csv"
    )
    assert collect_dicts(income_df) == [{"commune": "01053", "median_income": 21000.5}]
