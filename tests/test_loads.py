import json
from collections import Counter
from datetime import UTC, date, datetime

import pytest

from tests.drawing import box, layer, plain
from tests.shapefiles import dataset, dbf_bytes, shp_bytes, write_files
from tests.town import TABLES
from tractile.plans import area_exports, layer_exports, loads
from tractile.sources import filing_csv
from tractile.sources.layer_store import read_layer, to_wgs84, write_layer
from tractile.sources.table import Table

SHELL = box(0, 0, 9, 9)[::-1]
HOLE = box(1, 1, 8, 8)
ISLAND = box(2, 2, 3, 3)[::-1]
ONE_ROW = [("1", "x", 1)]


@pytest.fixture(scope="module")
def delivery():
    """Return the files of three valid datasets and several intentionally invalid ones."""
    rows = [("007", " Peña ", 12), ("gone", "", 5), ("008", "", "")]
    files = dataset(
        "a b/é",
        [[HOLE, ISLAND, SHELL], None, None],
        rows,
        deleted=[1],
        encoding="latin-1",
    )
    files["a b/é.cpg"] = b"ISO-8859-1\n"
    fields = (("POP", "N", 4, 0), ("GID", "N", 6, 2), ("GEOID", "C", 4, 0))
    files |= dataset(
        "Large",
        [[SHELL]] * 450,
        [(k, k / 4, k) for k in range(450)],
        4326,
        fields=fields,
        deleted=[0, 250],
    )
    files |= dataset("none", [], [])
    files |= dataset("mercator", [[SHELL]], ONE_ROW, 3857) | dataset(
        "unstated", [[SHELL]], ONE_ROW, None
    )
    files |= dataset("uneven", [[SHELL]] * 2, ONE_ROW) | {
        "lonely.shx": b"x",
        "notes.txt": b"x",
        "LOUD.SHP": b"x",
    }
    valid_shp = shp_bytes([[SHELL]])
    for name, content in {
        "cut.shp": valid_shp[:-8],
        "noise.dbf": b"\xff" * 99,
        "short.dbf": dbf_bytes(ONE_ROW)[:-9],
    }.items():
        files |= dataset(name[:-4], [[SHELL]], ONE_ROW) | {name: content}
    return (
        files
        | dataset("lying", [[SHELL]], ONE_ROW)
        | {"lying.shp": valid_shp[:148] + b"\xff\xff\xff\x7f" + valid_shp[152:]}
    )


INVALID_DATASETS = {
    **dict.fromkeys(["cut", "noise", "short", "lying"], "damaged"),
    **dict.fromkeys(["mercator", "unstated"], "bad_srid"),
    "uneven": "count_mismatch",
    "lonely": "missing_file",
}


def test_delivery_audit_reports_status_per_dataset(spark, write_tables, delivery):
    files = delivery | dataset("hollow", [], []) | {"hollow.dbf": None}
    input_dir = write_tables(
        boundary_files=[
            {"path": path, "content": content} for path, content in files.items()
        ]
    )
    audit = {
        row.dataset: row
        for row in loads.shapefile_delivery_audit(spark, input_dir).collect()
    }
    valid_datasets = dict.fromkeys(["a b/é", "Large", "none"], "ok")
    assert {
        name: row.status for name, row in audit.items()
    } == INVALID_DATASETS | valid_datasets | {"hollow": "missing_file"}
    assert audit["a b/é"][2:] == (
        4,
        sum(len(v) for path, v in files.items() if path.startswith("a b/")),
        3,
        1,
        1,
    )
    assert audit["uneven"][4:] == (None, None, None)


def test_shapefile_load_is_idempotent_and_quarantines_invalid_datasets(
    spark, tmp_path, delivery
):
    input_dir = write_files(tmp_path / "in 100%", delivery)
    warehouse = str(tmp_path / "warehouse")
    rows = (
        loads.load_shapefile_layer(spark, input_dir, "areas", warehouse)
        .orderBy("gid")
        .collect()
    )
    assert [row.gid for row in rows] == list(range(1, 451))
    assert [row.record_no for row in rows] == [*range(2, 251), *range(252, 451), 1, 3]
    assert all(
        (row.pop, row.dbf_gid, row.srid) == (row.record_no - 1, row.pop / 4, 4326)
        for row in rows[:448]
    )
    assert [
        (row.dataset, row.geoid, row.namelsad, row.pop, plain(row.geom))
        for row in rows[448:]
    ] == [
        ("a b/é", "007", "Peña", 12, [[ISLAND], [SHELL, HOLE]]),
        ("a b/é", "008", None, None, None),
    ]
    assert (
        dict(Table(spark, f"{warehouse}/areas_quarantine").read().collect())
        == INVALID_DATASETS
    )
    assert (
        loads.load_shapefile_layer(spark, input_dir, "areas", warehouse)
        .orderBy("gid")
        .collect()
        == rows
    )


def test_converts_each_shapefile_to_one_geojson_document(spark, tmp_path, delivery):
    output_dir = tmp_path / "out"
    index = layer_exports.convert_shapefiles(
        spark, write_files(tmp_path / "in", delivery), str(output_dir)
    ).collect()
    assert sorted(index) == [
        ("Large", 448, 0, 448, 448 * 5, sum(range(450)) - 250, 0, 0, 9, 9),
        ("a b/é", 2, 1, 2, 15, 12, 0, 0, 9, 9),
        ("none", 0, 0, 0, 0, 0, None, None, None, None),
    ]
    first, second = json.loads(
        (output_dir / "documents/a+b/%C3%A9.geojson").read_bytes()
    )["features"]
    assert (first["id"], first["properties"]) == (
        "1",
        {"geoid": "007", "namelsad": "Peña", "pop": 12},
    )
    assert (plain(first["geometry"]), second["id"], second["geometry"]) == (
        [[ISLAND], [SHELL, HOLE]],
        "3",
        None,
    )
    assert (
        json.loads((output_dir / "documents/none.geojson").read_bytes())["features"]
        == []
    )
    assert (
        dict(Table(spark, f"{output_dir}/skipped").read().collect()) == INVALID_DATASETS
    )


def test_geojson_load_accepts_any_formatting_and_quarantines_invalid_documents(
    spark, tmp_path
):
    def make_feature(feature_id, geometry_type, coordinates):
        geometry = geometry_type and {"coordinates": coordinates, "type": geometry_type}
        return {
            "type": "Feature",
            "id": feature_id,
            "geometry": geometry,
            "properties": {"city": "Añil", "other": [1]},
        }

    def to_geojson(*features, separator=",\n"):
        return (
            '{"type":"FeatureCollection","features":[\n'
            + separator.join(map(json.dumps, features))
            + "\n]}\n"
        )

    polygon = make_feature("p", "Polygon", [SHELL, HOLE])
    multipolygon = make_feature(7, "MultiPolygon", [[HOLE], [ISLAND]])
    valid_documents = {
        "lines": to_geojson(polygon, make_feature("n", None, None)),
        "sub/pretty": json.dumps(
            {"features": [multipolygon], "type": "FeatureCollection"}, indent=2
        ),
        "blank": '{"type": "FeatureCollection", "features": []}',
    }
    # Intentionally invalid documents, each with its expected rejection reason.
    invalid_documents = {
        "cut": (to_geojson(polygon)[:-3], "not_a_feature_collection"),
        "commas": (
            to_geojson(polygon, multipolygon, separator="\n"),
            "not_a_feature_collection",
        ),
        "prose": ("see attachment", "not_a_feature_collection"),
        "array": ("[1, 2]", "not_a_feature_collection"),
        "stranger": (to_geojson(polygon, {"type": "Polygon"}), "not_a_feature"),
        "point": (
            to_geojson(polygon, make_feature("q", "Point", [1, 2])),
            "unsupported_geometry",
        ),
        "open": (
            to_geojson(make_feature("o", "Polygon", [SHELL[:-1]])),
            "bad_coordinates",
        ),
        "shallow": (
            to_geojson(make_feature("s", "MultiPolygon", [SHELL])),
            "bad_coordinates",
        ),
    }
    documents = valid_documents | {
        name: text for name, (text, _) in invalid_documents.items()
    }
    input_dir = write_files(
        tmp_path / "in", {name: text.encode() for name, text in documents.items()}
    )
    rows = (
        loads.load_geojson_layer(
            spark, input_dir, "districts", "city string", str(tmp_path)
        )
        .orderBy("id")
        .collect()
    )
    assert [
        (row.id, row.city, row.source_type, row.n_reversed, plain(row.geom))
        for row in rows
    ] == [
        ("7", "Añil", "MultiPolygon", 1, [[HOLE], [ISLAND[::-1]]]),
        ("n", "Añil", None, None, None),
        ("p", "Añil", "Polygon", 2, [[SHELL[::-1], HOLE[::-1]]]),
    ]
    rejected_df = Table(spark, f"{tmp_path}/districts_quarantine").read()
    assert dict(rejected_df.collect()) == {
        name: reason for name, (_, reason) in invalid_documents.items()
    }


def test_csv_values_round_trip_and_files_load_only_once(spark, tmp_path):
    # Synthetic edge-case strings for the CSV round trip.
    texts = [
        None,
        "",
        " ",
        '""',
        '"',
        'a,"b"\\',
        "\\",
        " x\r\ny\rz\n",
        "\r",
        "é😀",
        "null",
        "#",
        "a\0b",
        "\t",
        "y" * 9000,
    ]
    received_at = datetime(2021, 3, 1, 23, 59, 59, 123456, tzinfo=UTC)
    rows = [
        (1, text, 0.1 + 0.2, -1e-300, date(2021, 3, 1), "007", text, received_at)
        for text in texts
    ]
    rows += [
        (2, "x", float("inf"), None, day, None, None, received_at)
        for day in (None, date(1900, 1, 1), date(2021, 3, 2))
    ]
    filings_df = spark.createDataFrame(rows, filing_csv.SCHEMA)
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    filing_csv.write_filing_files(filings_df.coalesce(2), str(input_dir))

    summary = sorted(
        loads.load_filing_files(spark, str(input_dir), output_dir).collect()
    )
    assert summary == [
        ("2021", 15, 1, 14, 15, sum(map(len, texts[1:]))),
        ("rejected", 3, 1, 3, 0, 3),
    ]
    stored_df = Table(spark, f"{output_dir}/filings").read().drop("filing_year")
    assert Counter(stored_df.collect()) == Counter(
        filings_df.filter("case_id = 1").collect()
    )
    assert list(tmp_path.glob("out/filings/*/filing_year=2021/*.parquet"))

    (input_dir / "more.csv").write_text(
        ",".join(filings_df.columns)
        + "\nnot a number,x,,,2020-01-01,,,2020-01-02T00:00:00Z\n"
    )
    assert [
        row.n_rows
        for row in sorted(
            loads.load_filing_files(spark, str(input_dir), output_dir).collect()
        )
    ] == [15, 4]
    reasons = [
        row.reason for row in Table(spark, f"{output_dir}/rejected").read().collect()
    ]
    assert sorted(reasons) == ["after_receipt", "no_date", "too_early", "unparsed"]


def test_key_files_are_split_on_whitespace_and_matched_exactly(
    spark, tmp_path, write_tables
):
    tables_dir = write_tables(
        state_areas=[{"gid": 1, "stusps": "WI"}],
        zip_areas=[{"gid": 2, "zcta5ce20": "01234"}],
    )
    files = {
        "state/a/b.txt": b"WI\r\n wi\tWI 'WI',",
        "zip/c.txt": b"1234\n\n01234",
        "zip/d.txt": b" \n",
        "x/e.txt": b"WI",
    }
    assert sorted(
        loads.resolve_key_files(
            spark, tables_dir, write_files(tmp_path, files)
        ).collect()
    ) == [
        ("a/b.txt", "'WI',", "state", 1, None),
        ("a/b.txt", "WI", "state", 2, 1),
        ("a/b.txt", "wi", "state", 1, None),
        ("c.txt", "01234", "zip", 1, 2),
        ("c.txt", "1234", "zip", 1, None),
        ("e.txt", "WI", "x", 1, None),
    ]


def test_bounding_box_read_prunes_distant_partitions(spark, tmp_path):
    boxes = [
        (x, y, x + 5, y + 5)
        for x in (-175, -150, -7, 0, 7, 28, 100)
        for y in (-85, 0, 17, 34)
    ]
    boxes.append((-100, -50, 100, 50))
    write_layer(
        layer(spark, [[[box(*bounds)]] for bounds in boxes] + [None]), str(tmp_path)
    )
    assert (
        read_layer(spark, str(tmp_path)).filter("srid = 4326").count() == len(boxes) + 1
    )

    # Corrupt the files far from the query bounds so the read fails unless their partitions are pruned.
    for path in tmp_path.glob("*/store_region=6*/*.parquet"):
        path.write_bytes(b"rubbish")
    for west, south, east, north in [
        (-2, 5, 0, 5),
        (-1000, -1000, -150, 1000),
        (8.5, 17, 30, 40),
    ]:
        result_df = read_layer(spark, str(tmp_path), (west, south, east, north))
        expected = [
            k
            for k, (w, s, e, n) in enumerate(boxes)
            if w <= east and west <= e and s <= north and south <= n
        ]
        assert sorted(row.gid for row in result_df.collect()) == expected
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_layer(spark, str(tmp_path)).collect()


def test_to_wgs84_rejects_unsupported_srid(spark):
    with pytest.raises(Exception, match="Cannot bring SRID 3857"):
        to_wgs84(spark.range(1).selectExpr("3857 AS srid")).collect()


SPECIAL_FILE_NAMES = ["_mine", ".hidden", "_old/x", "req 10:30", "list.gz", "a[1]*{b}"]


def test_shapefile_load_supports_special_file_names(spark, tmp_path):
    files = {
        path: content
        for name in SPECIAL_FILE_NAMES
        for path, content in dataset(name, [[SHELL]], ONE_ROW).items()
    }
    files |= (
        dataset("hollow", [], [])
        | {"hollow.dbf": b""}
        | dataset("coded", [], [])
        | {"coded.cpg": b"KLINGON"}
    )
    input_dir = write_files(tmp_path / "_incoming", files)
    assert {
        row.dataset
        for row in loads.load_shapefile_layer(
            spark, input_dir, "t", str(tmp_path)
        ).collect()
    } == {*SPECIAL_FILE_NAMES}
    assert dict(Table(spark, f"{tmp_path}/t_quarantine").read().collect()) == {
        "hollow": "damaged",
        "coded": "damaged",
    }
    assert {
        row.dataset
        for row in layer_exports.convert_shapefiles(spark, input_dir).collect()
    } == {*SPECIAL_FILE_NAMES}


def test_key_files_support_special_names_and_empty_file_exports_empty_document(
    spark, write_tables, tmp_path
):
    input_dir = write_files(
        tmp_path / "in",
        {f"state/{name}": b"AA" for name in SPECIAL_FILE_NAMES} | {"state/empty": b""},
    )
    tables_dir = write_tables(**TABLES)
    assert sorted(loads.resolve_key_files(spark, tables_dir, input_dir).collect()) == [
        (name, "AA", "state", 1, 1) for name in sorted(SPECIAL_FILE_NAMES)
    ]
    assert (
        area_exports.state_features(
            spark,
            tables_dir,
            str(tmp_path / "out"),
            key_files=f"{input_dir}/state/empty",
        ).count()
        == 0
    )
    assert json.loads((tmp_path / "out/empty.geojson").read_bytes())["features"] == []


def test_geojson_load_supports_special_file_names_and_skips_drafts(spark, tmp_path):
    document = b'{"type":"FeatureCollection","features":[\n{"type":"Feature","id":"1","geometry":null}\n]}'
    draft_paths = [f"_{'0' * 32}.draft", f"a/_drafts-{'f' * 32}/b"]
    input_dir = write_files(
        tmp_path / "in",
        dict.fromkeys(SPECIAL_FILE_NAMES + draft_paths, document) | {"empty": b""},
    )
    assert loads.load_geojson_layer(
        spark, input_dir, "t", "city string", str(tmp_path)
    ).count() == len(SPECIAL_FILE_NAMES)
    assert Table(spark, f"{tmp_path}/t_quarantine").read().collect() == [
        ("empty", "not_a_feature_collection")
    ]
