import json
from collections import Counter, defaultdict
from datetime import UTC, date, datetime
from itertools import pairwise

import numpy as np
import pytest

from tests import exact
from tests.compare import run_sql
from tests.drawing import block_group, box, layer, plain, ring
from tests.shape_checks import assert_valid, round_to_nine_decimals
from tests.shapefiles import dataset
from tractile.operators import shape_join
from tractile.plans import addresses, boundary_upkeep, case_upkeep, filing_rates
from tractile.sources import shapefile
from tractile.sources.inputs import InputTables
from tractile.sources.table import Table
from tractile.statements import build_statement

A, B, C, NEW = (f"55025000100{digit}" for digit in "1234")
SQUARES = [
    block_group(k, [[box(2 * k, 0, 2 * k + 2, 2)]], geoid)
    for k, geoid in enumerate((A, B, C))
]
BOW_TIE = [[ring(0, 0, 2, 2, 2, 0, 0, 2)]]


def edit(edit_id, geoid, kind, geom, day):
    edited_at = datetime(2020, 1, day, 23, tzinfo=UTC)
    return {
        "edit_id": edit_id,
        "geoid": geoid,
        "edit_kind": kind,
        "geom": geom,
        "edited_at": edited_at,
    }


def make_filing(x, day, case_id=0, received_year=2020):
    """Build a synthetic court record."""
    return {
        "case_id": case_id,
        "defendant_address": "1 Test St",
        "defendant_address_point": {"x": x, "y": 0.5},
        "filing_date": day,
        "received_at": datetime(received_year, 1, 1, tzinfo=UTC),
    }


EDITS = [
    edit(2, A, "put", [[box(0, 0, 3, 1)]], 10),
    edit(1, A, "drop", None, 10),
    edit(3, A, "put", BOW_TIE, 20),
    *[edit(4, B, "drop", BOW_TIE, 15)] * 2,
    edit(5, NEW, "put", [[box(6, 0, 7, 1)]], 12),
    edit(6, None, "drop", None, 1),
    edit(7, C, "PUT", [[box(0, 0, 1, 1)]], 1),
    edit(8, "550259999999", "drop", None, 1),
]


def test_boundary_merge_is_idempotent(spark, write_tables, tmp_path):
    input_dir = write_tables(block_groups=SQUARES, boundary_edits=EDITS)
    for _ in range(2):
        merged_df = boundary_upkeep.boundary_merge(spark, input_dir, str(tmp_path))
        assert sorted(merged_df.collect()) == [
            (A, 0, 2, 5, 3),
            (C, 2, None, 5, 4),
            (NEW, None, 5, 5, 1),
        ]
    rejected_df = (
        Table(spark, f"{tmp_path}/quarantine").read().select("edit_id", "reason")
    )
    assert sorted(rejected_df.collect()) == [
        (3, "self_intersection"),
        (6, "no_geoid"),
        (7, "unknown_kind"),
    ]


def test_late_arriving_older_edit_does_not_restore_deleted_area(
    spark, write_tables, tmp_path
):
    boundary_upkeep.boundary_merge(
        spark, write_tables(block_groups=SQUARES, boundary_edits=EDITS), str(tmp_path)
    )
    for day, expected in ((14, []), (16, [(B, 1, 9, 5, 1)])):
        input_dir = write_tables(
            boundary_edits=[edit(9, B, "put", [[box(2, 0, 3, 1)]], day)]
        )
        assert (
            boundary_upkeep.boundary_merge(spark, input_dir, str(tmp_path))
            .filter(f"geoid = '{B}'")
            .collect()
            == expected
        )


def test_filing_counts_use_boundary_as_of_filing_date(spark, write_tables):
    cases = [make_filing(2.5, date(2020, 1, day)) for day in (9, 10, 14, 15, 15)]
    cases += [
        make_filing(6.5, day)
        for day in (
            date(2020, 1, 11),
            date(2020, 1, 12),
            date(2023, 1, 1),
            date(2024, 1, 1),
        )
    ]
    input_dir = write_tables(
        block_groups=SQUARES, boundary_edits=EDITS, eviction_cases=cases
    )
    counts_df = boundary_upkeep.filings_by_boundary_date(spark, input_dir)
    assert sorted(counts_df.collect()) == [
        (A, 2020, 4),
        (B, 2020, 3),
        (NEW, 2020, 1),
        (NEW, 2023, 1),
    ]


def test_validates_and_repairs_sample_edits(spark, data_dir, read_rows, tmp_path):
    input_geoms = {
        row["edit_id"]: row["geom"]
        for row in read_rows("boundary_edits")
        if row["edit_kind"] == "put"
    }
    statuses = {
        row.edit_id: row.status
        for row in boundary_upkeep.geometry_validation(
            spark, data_dir, str(tmp_path)
        ).collect()
    }
    quarantined_df = (
        Table(spark, f"{tmp_path}/quarantine").read().select("edit_id", "status")
    )
    assert dict(quarantined_df.collect()) == {
        edit_id: status for edit_id, status in statuses.items() if status != "valid"
    }

    rows = boundary_upkeep.geometry_repair(spark, data_dir).collect()
    assert (
        sorted(row.edit_id for row in rows) == sorted(input_geoms) == sorted(statuses)
    )
    assert_valid([plain(row.geometry) for row in rows])
    for edit_id, outcome, area, geometry in rows:
        status, expected_area = statuses[edit_id], 0
        if input_geoms[edit_id] and status != "bad_coordinate":
            shape = plain(
                [
                    [vertices or [] for vertices in polygon]
                    for polygon in input_geoms[edit_id]
                    if polygon
                ]
            )
            expected_area = (
                exact.area(shape)
                if status == "valid"
                else float(exact.area_by_coverage(shape)[True,])
            )
            assert status in (
                "valid",
                "empty",
                "short_ring",
                "open_ring",
            ) or status == exact.find_topology_error(shape)
        assert outcome == (
            "unchanged"
            if status == "valid"
            else "repaired" if expected_area else "lost"
        )
        if expected_area:
            assert area == pytest.approx(expected_area, rel=1e-9)
            assert exact.area(plain(geometry)) == pytest.approx(expected_area, rel=1e-5)
            assert round_to_nine_decimals(plain(geometry)) == plain(geometry)


def test_sample_edits_match_sequential_replay(spark, data_dir, read_rows):
    original_shapes = {
        row["geoid"]: plain(row["geom"]) for row in read_rows("block_groups")
    }
    validated_df = boundary_upkeep.validate_edits(
        InputTables(spark, data_dir)["boundary_edits"]
    )
    history = defaultdict(list)
    for row in (
        validated_df.filter("reason IS NULL")
        .orderBy("edited_at", "edit_id")
        .toArrow()
        .to_pylist()
    ):
        shape = plain(row["geom"]) if row["edit_kind"] == "put" else None
        history[row["geoid"]].append(
            (row["edited_at"].astimezone(UTC).date(), row["edit_id"], shape)
        )

    merged = {
        row.geoid: row.edit_id
        for row in boundary_upkeep.boundary_merge(spark, data_dir).collect()
    }
    active_edit_ids = {
        geoid: edits[-1][1] for geoid, edits in history.items() if edits[-1][2]
    }
    assert (
        merged
        == dict.fromkeys(original_shapes.keys() - history.keys()) | active_edit_ids
    )

    matched_sql = f"FROM ({build_statement('placed_filings')}) JOIN block_groups USING (gid) WHERE layer = 'block_groups'"
    baseline_columns = (
        run_sql(f"SELECT geoid, filing_year {matched_sql} AND countable", data_dir)
        .to_pydict()
        .values()
    )
    expected = Counter(
        area_year for area_year in zip(*baseline_columns) if area_year[0] not in history
    )
    filings = run_sql(
        f"SELECT x, y, filing_date FROM ({build_statement('court_records')}) WHERE countable",
        data_dir,
    )
    points = np.c_[filings["x"], filings["y"]]
    filing_dates = filings["filing_date"].to_pylist()
    for geoid, edits in history.items():
        versions = [
            (date.min, None, original_shapes.get(geoid)),
            *edits,
            (date.max, None, None),
        ]
        for (valid_from, _, shape), (valid_to, _, _) in pairwise(versions):
            vertices = (
                np.array(sum(exact.get_rings(shape), []))
                if shape
                else np.full((1, 2), np.nan)
            )
            for k in np.flatnonzero(
                ((vertices.min(0) < points) & (points < vertices.max(0))).all(1)
            ):
                if (
                    valid_from <= filing_dates[k] < valid_to
                    and exact.place(points[k].tolist(), shape) == "inside"
                ):
                    expected[geoid, filing_dates[k].year] += 1
    assert {
        row[:2]: row[2]
        for row in boundary_upkeep.filings_by_boundary_date(spark, data_dir).collect()
    } == expected


def test_sample_edition_changes_are_detected_by_intersection_area(
    spark, data_dir, read_rows, write_tables
):
    files_df = InputTables(spark, data_dir)["boundary_files"]
    records = (
        shapefile.read_records(files_df, shapefile.inspect_datasets(files_df))
        .orderBy("dataset", "record_no")
        .collect()
    )
    new_shapes = {
        geoid: plain(row.geom)
        for row in records
        if (geoid := json.loads(row.attributes)["geoid"])
    }
    old_rows = {row["geoid"]: row for row in read_rows("block_groups")}
    # Load the new shapes as ZIP areas so the shared_areas SQL can compute their intersection areas.
    zip_rows = [
        {"gid": old_rows[geoid]["gid"], "geom": new_shapes[geoid]}
        for geoid in old_rows.keys() & new_shapes.keys()
    ]
    unchanged_sql = f"""SELECT gid_a FROM ({build_statement("shared_areas")}) WHERE layer_a = 'block_groups' AND layer_b = 'zip_areas'
        AND gid_a = gid_b AND area_a + area_b - 2 * shared_area <= 1e-4 * area_a"""
    unchanged_gids = set(
        run_sql(
            unchanged_sql,
            write_tables(block_groups=list(old_rows.values()), zip_areas=zip_rows),
        )["gid_a"].to_pylist()
    )
    expected = dict.fromkeys(new_shapes, "added") | dict.fromkeys(
        old_rows, "not_delivered"
    )
    for geoid in old_rows.keys() & new_shapes.keys():
        expected[geoid] = (
            "same"
            if old_rows[geoid]["gid"] in unchanged_gids
            or not (old_rows[geoid]["geom"] or new_shapes[geoid])
            else "changed"
        )
    report_df = boundary_upkeep.layer_edition_upsert(spark, data_dir)
    assert {row.geoid: row.status for row in report_df.collect()} == expected


def test_panel_counts_use_year_specific_boundaries(spark, write_tables, tmp_path):
    panel_df = layer(spark, [[[box(0, 0, 2, 1)]], [[box(0, 0, 4, 1)]], None])
    Table(spark, str(tmp_path)).overwrite(
        panel_df.selectExpr("'a' AS gid", "int(2019 + gid) AS filing_year", "geom")
    )
    input_dir = write_tables(
        eviction_cases=[
            make_filing(x, date(year, 1, 1))
            for x in (1, 3)
            for year in range(2018, 2022)
        ]
    )
    counts_df = filing_rates.area_year_counts(spark, input_dir, panel=str(tmp_path))
    assert sorted(counts_df.collect()) == [
        ("a", 2019, 1),
        ("a", 2020, 2),
        ("a", 2021, 0),
    ]


def test_missing_points_are_imputed_and_flagged(spark, write_tables, tmp_path):
    missing_point_overrides = [
        {"defendant_address_point": point} for point in (None, {"x": 0, "y": 0})
    ]
    missing_point_overrides += [
        {"defendant_address": address, "defendant_address_point": None}
        for address in (" 1 TEST  st", "2 Test St", None)
    ]
    cases = [make_filing(x, None) for x in (3, 1, 3)] + [
        make_filing(0, None) | override for override in missing_point_overrides
    ]
    input_dir = write_tables(
        eviction_cases=[case | {"case_id": k} for k, case in enumerate(cases)]
    )
    addresses.address_point_fill(spark, input_dir, str(tmp_path))
    stored_df = (
        Table(spark, str(tmp_path))
        .read()
        .orderBy("case_id")
        .select("x", "point_recovered")
    )
    assert stored_df.collect() == [
        (3, False),
        (1, False),
        (3, False),
        *[(3, True)] * 3,
        *[(None, False)] * 2,
    ]


def test_edition_upsert_replaces_only_changed_geometries(spark, write_tables, tmp_path):
    first_dataset = dataset(
        "1",
        [[box(0, 0, 1, 1)[::-1]], [box(2, 0, 4.001, 2)[::-1]]],
        [(A, "", 1), (B, "", 1)],
    )
    shapes = [[box(0, 0, 2.0001, 2)[::-1]], None, [box(0, 0, 1, 1)[::-1]], None]
    second_dataset = dataset(
        "2", shapes, [(A, "", 1), (NEW, "", 1), (C, "", 1), ("", "", 1)], deleted=[2]
    )
    files = (
        first_dataset | second_dataset | dataset("3", [None], [(C, "", 1)], srid=3857)
    )
    input_dir = write_tables(
        block_groups=SQUARES,
        boundary_files=[{"path": k, "content": v} for k, v in files.items()],
    )

    report_df = boundary_upkeep.layer_edition_upsert(spark, input_dir, str(tmp_path))
    assert sorted(report_df.collect()) == [
        (A, "same", 4, pytest.approx(4.0002)),
        (B, "changed", 4, pytest.approx(4.002)),
        (C, "not_delivered", 4, None),
        (NEW, "added", None, None),
    ]
    stored_rows = Table(spark, str(tmp_path)).read().orderBy("geoid").collect()
    assert [row.geom and exact.area(plain(row.geom)) for row in stored_rows] == [
        4,
        pytest.approx(4.002),
        4,
        None,
    ]
    boundary_upkeep.layer_edition_upsert(spark, input_dir, str(tmp_path))
    assert Table(spark, str(tmp_path)).read().orderBy("geoid").collect() == stored_rows


def test_area_counts_refresh_applies_corrections_idempotently(
    spark, write_tables, tmp_path
):
    day = date(2019, 5, 1)
    cases = [
        make_filing(1, day, 1),
        make_filing(3, day, 1, 2023),
        make_filing(1, day, 2),
        make_filing(1, None, 2, 2024),
        make_filing(3, day, 3),
    ]
    input_dir = write_tables(block_groups=SQUARES, eviction_cases=cases * 2)
    for _ in range(2):
        refreshed_df = case_upkeep.area_counts_refresh(spark, input_dir, str(tmp_path))
        assert sorted(refreshed_df.collect()) == [(0, 2019, 2, 0), (1, 2019, 1, 2)]


def test_conflation_snaps_to_boundaries_and_preserves_real_splits(spark, write_tables):
    block_groups = [
        block_group(1, [[ring(0, 0, 1, 0.03, 2, 0, 2, 2, 0, 2)]]),
        block_group(2, [[box(2, 0, 4, 2)]]),
    ]
    shapes = [
        [[ring(0.02, -0.01, 1.97, 0.02, 3, 0.04, 3, 1.95, -0.03, 2.01)]],
        [[box(3.99, 1, 4.01, 1.5)]],
        None,
    ]
    input_dir = write_tables(
        block_groups=block_groups,
        council_districts=[{"gid": k, "geom": s} for k, s in enumerate(shapes)],
    )
    snapped, thin, missing = (
        boundary_upkeep.district_conflation(spark, input_dir, tolerance=0.1)
        .orderBy("gid")
        .collect()
    )
    assert plain(snapped.geometry) == [
        [ring(0, 0, 1, 0.03, 2, 0, 3, 0, 3, 2, 2, 2, 0, 2)]
    ]
    assert (snapped.n_inserted, plain(thin.geometry), missing.geometry) == (
        2,
        shapes[1],
        None,
    )


def test_conflation_removes_most_slivers(spark, data_dir):
    rows = (
        boundary_upkeep.district_conflation(spark, data_dir)
        .filter("geometry IS NOT NULL")
        .collect()
    )
    shapes = [plain(row.geometry) for row in rows]
    assert_valid(shapes)
    assert all(
        row.max_shift <= 0.0001 and row.area == pytest.approx(row.area_before, rel=0.02)
        for row in rows
    )
    n_slivers_before = run_sql(
        f"FROM ({build_statement('district_overlaps')}) WHERE share < 0.002", data_dir
    ).num_rows
    shares_df = shape_join.compute_area_shares(
        InputTables(spark, data_dir)["block_groups"],
        layer(spark, shapes, "k"),
        ["gid"],
        ["k"],
    )
    assert shares_df.filter("share < 0.002").count() <= n_slivers_before / 4
