import json
from collections import defaultdict
from datetime import date

import pytest

from tests import exact
from tests.compare import run_sql
from tests.drawing import block_group, box, plain, ring
from tests.shape_checks import (
    assert_simplified,
    assert_valid,
    n_vertices,
    round_to_nine_decimals,
    snap_to_grid,
)
from tests.town import TABLES
from tractile import cli
from tractile.plans import area_exports, eviction_maps, layer_exports
from tractile.sources.inputs import BOUNDARY_LAYERS
from tractile.statements import build_statement


def documents(output_dir) -> dict[str, list[dict]]:
    """Return the features of each GeoJSON file under a directory, keyed by relative path without the extension."""
    docs_by_path = {
        path.relative_to(output_dir).with_suffix(""): json.loads(path.read_bytes())
        for path in output_dir.rglob("*.geojson")
    }
    assert all(
        document["type"] == "FeatureCollection" for document in docs_by_path.values()
    )
    return {str(name): document["features"] for name, document in docs_by_path.items()}


def assert_written(output_dir, rows, path_fn, required_paths=()):
    expected = defaultdict(list, {name: [] for name in required_paths})
    for row in sorted(rows, key=lambda row: row.id):
        expected[path_fn(row)].append(json.loads(row.feature))
    assert documents(output_dir) == expected


def assert_feature(row, shape, properties):
    feature = json.loads(row.feature)
    assert (feature["type"], feature["id"], feature["properties"]) == (
        "Feature",
        row.id,
        properties,
    )
    assert plain(feature["geometry"]) == shape
    assert (row.n_vertices, row.area) == (
        (n_vertices(shape), pytest.approx(exact.area(shape))) if shape else (None, None)
    )


def read_requested_keys(read_rows, layer) -> dict[str, list[str]]:
    return {
        row["path"]: (row["content"] or "").split()
        for row in read_rows("key_files")
        if row["layer"] == layer
    }


@pytest.mark.parametrize(
    "job, layer, table, key, properties",
    [
        (
            area_exports.state_features,
            "state",
            "state_areas",
            "stusps",
            {"stusps": "stusps", "name": "name"},
        ),
        (
            area_exports.zip_features,
            "zip",
            "zip_areas",
            "zcta5ce20",
            {"zipcode": "zcta5ce20"},
        ),
    ],
    ids=["states", "zips"],
)
def test_exports_areas_listed_in_key_files(
    spark, data_dir, read_rows, tmp_path, job, layer, table, key, properties
):
    areas = {str(area["gid"]): area for area in read_rows(table)}
    keys_by_path = read_requested_keys(read_rows, layer)
    rows = job(spark, data_dir, str(tmp_path)).collect()
    expected = [
        (path, gid)
        for path, keys in keys_by_path.items()
        for gid, area in areas.items()
        if area[key] in keys
    ]
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        area = areas[row.id]
        assert_feature(
            row,
            round_to_nine_decimals(plain(area["geom"])),
            {name: area[col] for name, col in properties.items()},
        )
    assert_written(tmp_path, rows, lambda row: row.path, keys_by_path)


@pytest.fixture(scope="module")
def block_groups(read_rows):
    return {
        row["gid"]: row | {"geom": plain(row["geom"])}
        for row in read_rows("block_groups")
    }


def test_block_groups_by_zip(spark, data_dir, read_rows, block_groups, tmp_path):
    pairs = run_sql(build_statement("intersects_join"), data_dir).to_pylist()
    keys_by_path = read_requested_keys(read_rows, "zip")
    rows = area_exports.block_groups_by_zip(spark, data_dir, str(tmp_path)).collect()
    expected = {
        (path, pair["bg_gid"])
        for path, keys in keys_by_path.items()
        for pair in pairs
        if pair["zcta5ce20"] in keys
    }
    assert sorted((row.path, int(row.id)) for row in rows) == sorted(expected)
    for gid, row in {int(row.id): row for row in rows}.items():
        assert_feature(
            row,
            snap_to_grid(block_groups[gid]["geom"]),
            {"name": block_groups[gid]["namelsad"]},
        )
    assert_written(tmp_path, rows, lambda row: row.path, keys_by_path)


def test_block_groups_by_district(spark, data_dir, block_groups, tmp_path):
    rows = area_exports.block_groups_by_district(
        spark, data_dir, str(tmp_path), min_pct=35
    ).collect()
    pairs = run_sql(build_statement("district_overlaps"), data_dir).to_pylist()
    assert sorted(row.gid for row in rows) == sorted(
        {pair["gid"] for pair in pairs if pair["share"] > 0.35}
    )
    for row in rows:
        assert row.id == block_groups[row.gid]["geoid"][5:].lstrip("0")
        assert_feature(row, snap_to_grid(block_groups[row.gid]["geom"]), {})
    assert_written(tmp_path, rows, lambda row: f"{row.statefp}/{row.countyfp}")


def test_county_block_groups(spark, data_dir, block_groups, tmp_path):
    rows = area_exports.county_block_groups(spark, data_dir, str(tmp_path)).collect()
    assert {row.gid for row in rows} == {
        gid for gid, area in block_groups.items() if area["countyfp"] == "025"
    }
    output_shapes = {
        row.gid: plain(json.loads(row.feature)["geometry"])
        for row in rows
        if row.n_rings
    }
    assert_valid(list(output_shapes.values()))
    for gid, shape in output_shapes.items():
        assert_simplified(
            round_to_nine_decimals(block_groups[gid]["geom"]), shape, 0.0001 + 2e-9
        )
    rings = [
        ring
        for gid in output_shapes
        for ring in exact.get_rings(block_groups[gid]["geom"])
    ]
    assert sum(row.n_vertices or 0 for row in rows) <= 1.1 * sum(
        len(exact.douglas_peucker(r, 0.0001)) for r in rings
    )
    assert_written(tmp_path, rows, lambda row: row.statefp)


def test_housing_tenure_features(spark, data_dir, read_rows, tmp_path):
    areas = run_sql(
        f"FROM ({build_statement('block_group_census')}) WHERE in_census AND countyfp = '025'",
        data_dir,
    ).to_pylist()
    census = {
        tuple(map(str, list(row.values())[:4])): row
        for row in read_rows("housing_census")
    }
    rows = area_exports.housing_tenure_features(
        spark, data_dir, str(tmp_path)
    ).collect()
    for row, area in zip(
        sorted(rows), sorted(areas, key=lambda area: area["geoid"]), strict=True
    ):
        census_row = census[
            area["statefp"], area["countyfp"], area["tract_name"], area["blkgrpce"]
        ]
        assert row[:-3] == (area["geoid"], *census_row.values())
        assert_feature(row, snap_to_grid(plain(area["geom"])), census_row)
    assert_written(tmp_path, rows, lambda row: row.statefp)


def test_layer_concat_overwrites_previous_output(
    spark, data_dir, read_rows, write_tables, tmp_path
):
    layer_exports.layer_concat(spark, write_tables(**TABLES), str(tmp_path / "out"))
    rows = (
        layer_exports.layer_concat(spark, data_dir, str(tmp_path / "out"))
        .orderBy("feature_no")
        .collect()
    )
    areas = [
        (name, area)
        for name in BOUNDARY_LAYERS
        for area in sorted(read_rows(name), key=lambda row: row["gid"])
    ]
    for feature_no, (row, (name, area)) in enumerate(zip(rows, areas, strict=True), 1):
        gid = area.pop("gid")
        shape = plain(area.pop("geom"))
        feature = json.loads(row.feature)
        assert row[:5] == (
            name,
            str(gid),
            feature_no,
            ",".join(sorted(area)),
            list(area.values()).count(None),
        )
        assert (row.n_vertices, feature["properties"]) == (
            n_vertices(shape or []),
            area,
        )
        assert plain(feature["geometry"]) == round_to_nine_decimals(shape)
    lines = b"".join(
        path.read_bytes() for path in sorted(tmp_path.glob("out/part-*"))
    ).splitlines()
    assert [line.decode() for line in lines] == [row.feature for row in rows]


@pytest.fixture
def small_county(write_tables):
    """Write input tables for a row of four square block groups, the last in another county, with synthetic filings."""
    geoids = ["550250017042", "550250001001", "550259917020", "550210017042"]
    areas = [
        block_group(k + 1, [[box(2 * k, 0, 2 * k + 2, 2)]], geoid)
        for k, geoid in enumerate(geoids)
    ]
    tracts = [
        area | {"name": name}
        for area, name in zip(areas, ["17.04", "1", "9917.02", "17.04"])
    ]
    census = [
        tract
        | {
            "tract": tract["name"],
            "block_group": int(tract["blkgrpce"]),
            "owner_count": o,
            "renter_count": r,
        }
        for tract, (o, r) in zip(tracts, [(56, 8), (0, 3), (0, 0), (4, None)])
    ]
    filings = [
        ("a", 1, 2021),
        (None, 1, 2021),
        ("c", 2, 2021),
        ("d", 3, 2022),
        ("e", 3, 2020),
        ("g", 5, 2021),
        ("", 7, 2022),
    ]
    cases = [
        {
            "defendant_address": address,
            "defendant_address_point": {"x": x, "y": 1},
            "filing_date": date(year, 12, 31),
        }
        for address, x, year in filings
    ]
    districts = [{"gid": 1, "geom": [[box(1, 0, 2.4, 2)]]}]
    return write_tables(
        block_groups=areas,
        tracts=tracts,
        housing_census=census,
        eviction_cases=cases,
        council_districts=districts,
    )


def test_block_group_map_matches_known_values(spark, small_county, tmp_path):
    result_df = eviction_maps.block_group_map(
        spark, small_county, str(tmp_path), years=range(2021, 2023)
    )
    rows = result_df.orderBy("id").collect()
    series_template = '{"2021":{"n_filings":%d,"filing_rate":%d},"2022":{"n_filings":%d,"filing_rate":%d}}'
    assert [row[:-1] for row in rows] == [
        (2, "d_1001", "Block Group", 0, 3, 3, 100, None, None, None),
        (1, "d_17042", "Block Group", 56, 8, 64, 12, None, None, None),
        (
            2,
            "e_1001",
            "Block Group",
            None,
            None,
            None,
            None,
            3,
            1,
            series_template % (0, 0, 1, 33),
        ),
        (
            1,
            "e_17042",
            "Block Group",
            None,
            None,
            None,
            None,
            1,
            1,
            series_template % (1, 13, 0, 0),
        ),
    ]
    features = documents(tmp_path)["55"]
    assert [(feat["id"], feat["geometry"]) for feat in features] == [
        (row.id, json.loads(row.geometry)) for row in rows
    ]
    assert plain(features[1]["geometry"]) == [[box(0, 0, 2, 2)]]
    assert features[3]["geometry"] == {"type": "Point", "coordinates": [1, 1]}
    tenure = {
        "n_households": 64,
        "owner_count": 56,
        "renter_count": 8,
        "renter_rate": 12,
    }
    assert features[1]["properties"] == {
        "id": "d_17042",
        "region": "Block Group",
        **tenure,
    }
    assert features[3]["properties"] == {
        "id": "e_17042",
        "region": "Block Group",
        "evictions": json.loads(rows[3].evictions),
    }


def test_block_group_map(spark, data_dir, block_groups):
    sql = f"""FROM ({build_statement("tenure_rates")}) JOIN ({build_statement("year_metrics_map")}) USING (gid, geoid)
        JOIN ({build_statement("layer_centroids")}) USING (gid) WHERE layer = 'block_groups' AND geoid[3:5] = '025'"""
    expected = {}
    for area in run_sql(sql, data_dir).to_pylist():
        tenure = (
            area[name]
            for name in ("owner_count", "renter_count", "n_households", "renter_rate")
        )
        expected[area["gid"], f"d_{area['short_id']}"] = (*tenure, None, None, None)
        point = (*[None] * 4, area["x"], area["y"], area["evictions"])
        expected[area["gid"], f"e_{area['short_id']}"] = pytest.approx(point, abs=1e-11)
    rows = eviction_maps.block_group_map(spark, data_dir).collect()
    assert {row[:2]: row[3:-1] for row in rows} == expected
    for row in rows:
        if row.id.startswith("d_") and row.geometry:
            input_rings, output_rings = (
                exact.get_rings(shape)
                for shape in (block_groups[row.gid]["geom"], plain(row.geometry))
            )
            assert set(sum(output_rings, [])) <= set(
                sum(exact.get_rings(snap_to_grid(block_groups[row.gid]["geom"])), [])
            )
            assert (
                exact.distances_to_rings(input_rings[0], *output_rings).max()
                <= 0.000101
            )


def test_eviction_points_and_records_use_export_specific_rounding(
    spark, small_county, tmp_path
):
    eviction_maps.eviction_points(
        spark, small_county, str(tmp_path), county="021", years=range(2022, 2023)
    )
    (point,) = documents(tmp_path)["55"]
    assert (point["id"], point["geometry"]["coordinates"]) == ("202217042", [7, 1])
    assert list(point["properties"].values()) == [
        "2022",
        "202217042",
        "Block Group 17042",
        1,
        None,
        4,
        None,
    ]
    eviction_maps.eviction_records(
        spark, small_county, str(tmp_path), years=range(2021, 2022)
    )
    (record,) = json.loads((tmp_path / "55/025.json").read_bytes())
    assert record == dict(
        zip(point["properties"], [2021, "202117042", "17042", 1, 12.5, 56, 8])
    )


def test_county_map_atlas_writes_only_missing_counties_on_resume(
    spark, small_county, tmp_path
):
    existing_path = tmp_path / "maps/55/025.geojson"
    existing_path.parent.mkdir(parents=True)
    existing_path.write_text(
        '{"type": "FeatureCollection", "features": ["from before the stop"]}'
    )
    index_df = eviction_maps.county_map_atlas(spark, small_county, str(tmp_path))
    assert sorted(index_df.collect()) == [
        ("55", "021", 2, 0, 1, 0),
        ("55", "025", 4, 67, 3, 33),
    ]
    features_by_path = documents(tmp_path / "maps")
    assert features_by_path["55/025"] == ["from before the stop"]
    assert [feature["id"] for feature in features_by_path["55/021"]] == [
        "d_17042",
        "e_17042",
    ]
    assert features_by_path["55/021"][1]["properties"]["evictions"]["2022"] == {
        "n_filings": 1,
        "filing_rate": None,
    }


def test_republishing_overwrites_only_selected_county(spark, small_county, tmp_path):
    index = sorted(
        layer_exports.county_feature_collections(
            spark, small_county, str(tmp_path)
        ).collect()
    )
    target_path, other_path = (
        tmp_path / f"documents/55/{county}.geojson" for county in ("025", "021")
    )
    content = target_path.read_bytes()
    mtime_ns = other_path.stat().st_mtime_ns
    target_path.write_text("stale")
    rerun_df = layer_exports.county_feature_collections(
        spark, small_county, str(tmp_path), only_county="55025"
    )
    assert (
        sorted(rerun_df.collect()),
        target_path.read_bytes(),
        other_path.stat().st_mtime_ns,
    ) == (index, content, mtime_ns)


def test_added_census_columns_become_properties(spark, small_county, tmp_path):
    for name in ("block_groups", "tracts", "housing_census"):
        source_df = spark.read.parquet(f"{small_county}/{name}.parquet")
        extra_columns = (
            ["1.5D AS `share 65+`", "7 AS area", "'x' AS id"]
            if name == "housing_census"
            else []
        )
        source_df.selectExpr("*", *extra_columns).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    features_df = area_exports.housing_tenure_features(
        spark, str(tmp_path), county="021"
    )
    feature = json.loads(features_df.select("feature").first()[0])
    assert feature["id"] == "550210017042"
    assert (
        feature["properties"].items()
        >= {"share 65+": 1.5, "area": 7, "id": "x", "renter_count": None}.items()
    )


@pytest.mark.usefixtures("spark")
def test_cli_accepts_keys_from_arguments_or_files(write_tables, tmp_path):
    input_dir = write_tables(
        zip_areas=[
            {"gid": k, "zcta5ce20": f"0000{k}", "geom": [[box(k, 0, k + 1, 1)]]}
            for k in range(3)
        ]
    )
    (tmp_path / "list.txt").write_text("00000\n00002")
    cli.main(
        [
            "zip_features",
            input_dir,
            "--output",
            str(tmp_path / "out"),
            "--keys",
            "00001",
            "1",
        ]
    )
    cli.main(
        [
            "zip_features",
            input_dir,
            "--output",
            str(tmp_path / "out"),
            "--key-files",
            str(tmp_path / "list.txt"),
        ]
    )
    ids = {
        name: [feature["id"] for feature in features]
        for name, features in documents(tmp_path / "out").items()
    }
    assert ids == {"selection": ["1"], "list.txt": ["0", "2"]}
    assert cli.build_parser().parse_args(
        ["block_group_map", input_dir, "--years", "2019-2020"]
    ).years == range(2019, 2021)
    assert "stream_filing_dedup" in cli.build_parser().format_help()


@pytest.mark.parametrize(
    "name",
    [
        "block_groups_by_zip",
        "block_groups_by_district",
        "housing_tenure_features",
        "block_group_map",
    ],
)
def test_keep_valid_splits_polygon_that_self_touches_after_snapping(
    spark, write_tables, tmp_path, name
):
    hourglass = [[ring(0, 0, 2, 0, 1.0000001, 0.5, 2, 1, 0, 1, 0.9999999, 0.5)]]
    key_files = [{"path": "all", "layer": "zip", "content": "00002"}]
    input_dir = write_tables(
        **TABLES
        | {
            "block_groups": [TABLES["block_groups"][0] | {"geom": hourglass}],
            "key_files": key_files,
        }
    )
    cli.discover_jobs()[name](spark, input_dir, str(tmp_path), keep_valid=True)
    output_shape = plain(
        json.loads(next(tmp_path.rglob("*.geojson")).read_bytes())["features"][0][
            "geometry"
        ]
    )
    assert len(output_shape) == 2 and exact.find_topology_error(output_shape) == "valid"
