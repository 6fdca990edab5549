"""Tests for panel jobs and for jobs that read the stored output of upstream jobs."""

import json
from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.shapefiles import dataset, write_files
from tests.town import TABLES, make_filing, strip
from tractile.plans import (
    area_exports,
    case_upkeep,
    crosswalks,
    eviction_maps,
    filing_rates,
    loads,
    panels,
)
from tractile.plans.deliveries import publish_deliveries
from tractile.sources.table import Table

PANELS = [
    dict(zip(("panel", "gid", "filing_year", "block_group_name", "geom"), row))
    for row in [
        ("county", 1, 2015, "old", strip(0, 5)),
        ("county", 1, 2019, "1001", strip(0, 1.5)),
        ("county", 1, 2020, "1001", strip(1.5, 5.5)),
        ("county", 2, 2020, None, None),
        ("county", 5, 2020, "0", strip(30, 35)),
        ("county", 77, 2019, "retired", strip(20, 25)),
        ("city", 1, 2020, "1001", strip(0, 5)),
        ("city", 2, 2016, "1002", strip(5, 10)),
        ("city", 2, 2017, "1002", [[strip(5, 10)[0][0][::-1]]]),
        ("City", 4, 2020, "17102", strip(20, 25)),
    ]
]
CODES = ("statefp", "countyfp", "tractce", "blkgrpce", "geoid")


def make_shapefiles(name: str, areas: list[dict], **options) -> dict[str, bytes]:
    shapes = [area["geom"] and [area["geom"][0][0][::-1]] for area in areas]
    rows = [tuple(area[code] for code in CODES) for area in areas]
    fields = [(code.upper(), "C", 12, 0) for code in CODES]
    return dataset(name, shapes, rows, fields=fields, **options)


def test_panel_exports_use_panel_geometries(spark, write_tables, tmp_path):
    tables_dir = write_tables(**TABLES, area_panels=PANELS)
    assert sorted(
        panels.panel_eviction_exports(spark, tables_dir, str(tmp_path)).collect()
    ) == [
        (
            "city",
            1,
            2020,
            "20201001",
            "1001",
            23,
            Decimal("14.38"),
            10,
            160,
            None,
            None,
        ),
        ("city", 2, 2016, "20161002", "1002", 2, 8, 30, 25, None, None),
        ("city", 2, 2017, "20171002", "1002", 5, 20, 30, 25, None, None),
        ("county", 1, 2015, "2015old", "Block Group old", 1, 1, 10, 160, 2.5, 0.5),
        ("county", 1, 2019, "20191001", "Block Group 1001", 0, 0, 10, 160, 0.75, 0.5),
        ("county", 1, 2020, "20201001", "Block Group 1001", 4, 3, 10, 160, 3.5, 0.5),
        ("county", 2, 2020, None, None, 0, 0, 30, 25, None, None),
    ]
    unnamed_feature, old_feature, *_ = json.loads(
        (tmp_path / "county/55.geojson").read_bytes()
    )["features"]
    counts = {"n_filings": 0, "filing_rate": 0, "owner_count": 30, "renter_count": 25}
    assert unnamed_feature["properties"] == {
        "filing_year": "2020",
        "id": None,
        "geog_name": None,
        **counts,
    }
    assert (
        unnamed_feature["geometry"],
        old_feature["id"],
        old_feature["geometry"]["coordinates"],
    ) == (None, "2015old", [2.5, 0.5])
    assert [
        record["filing_year"]
        for record in json.loads((tmp_path / "city/55/025.json").read_bytes())
    ] == [2016, 2017, 2020]
    assert (
        panels.panel_eviction_exports(
            spark, tables_dir, state="56", county="025"
        ).collect()
        == []
    )


def test_change_breakdown_separates_filing_changes_from_boundary_changes(
    spark, write_tables
):
    assert sorted(
        panels.panel_change_breakdown(
            spark, write_tables(**TABLES, area_panels=PANELS)
        ).collect()
    ) == [
        ("city", 2, 2017, "stayed", 2, 5, 0, 0, 3),
        ("county", 1, 2020, "stayed", 0, 4, 4, 20, 20),
        ("county", 5, 2020, "joined", 0, 2, 2, 0, 0),
        ("county", 77, 2020, "left", 0, 0, 0, 6, 6),
    ]


def test_change_breakdown_handles_duplicates_nulls_and_shared_or_empty_geometries(
    spark, write_tables
):
    wide = strip(0, 10)
    narrow = strip(0, 1.5)
    shifted = strip(1.5, 10)
    geometries_by_area = {
        ("city", 1): (wide, wide),
        ("city", 2): (narrow, shifted),
        ("city", 3): (narrow, shifted),
        ("city", 4): (wide, narrow),
        ("city", 5): (None, wide),
        ("city", 6): (wide, None),
        ("city", 7): (None, None),
        ("city", 8): ([], narrow),
        ("city", None): (shifted, wide),
        (None, 1): (wide, narrow),
    }
    rows = [
        {"panel": panel, "gid": gid, "filing_year": year, "geom": geom}
        for (panel, gid), geometries in geometries_by_area.items()
        for year, geom in [*zip((2019, 2020), geometries), (None, wide)]
    ]
    cases = [
        make_filing(1, 1, day=date(2019, 1, 1)),
        *[make_filing(2, 2, day=date(2019, 12, 31))] * 2,
    ]
    cases += [
        *[make_filing(3, 1)] * 4,
        *[make_filing(4, 2)] * 8,
        make_filing(5, 1.5),
        make_filing(6, 1, defendant_address=None),
    ]
    result_df = panels.panel_change_breakdown(
        spark, write_tables(area_panels=rows * 2, eviction_cases=cases)
    )
    assert Counter(result_df.collect()) == Counter(
        [
            ("city", 1, 2020, "stayed", 3, 13, 0, 0, 10),
            ("city", 2, 2020, "stayed", 1, 8, 8, 4, 3),
            ("city", 3, 2020, "stayed", 1, 8, 8, 4, 3),
            ("city", 4, 2020, "stayed", 3, 4, 0, 9, 10),
            ("city", 5, 2020, "joined", 0, 13, 13, 0, 0),
            ("city", 6, 2020, "left", 3, 0, 0, 13, 10),
            ("city", 8, 2020, "stayed", 0, 4, 4, 0, 0),
            ("city", None, 2020, "stayed", 2, 13, 5, 0, 6),
        ]
    )
    assert (
        panels.panel_change_breakdown(
            spark, write_tables(eviction_cases=cases)
        ).collect()
        == []
    )


def test_change_breakdown_joins_points_only_for_changed_boundaries(
    spark, write_tables, monkeypatch
):
    joined_x_values = set()

    def salted_join_spy(*args, original_join=panels.salted_join):
        joined_df = original_join(*args)
        if "x" in joined_df.columns:
            joined_x_values.update(row.x for row in joined_df.collect())
        return joined_df

    monkeypatch.setattr(panels, "salted_join", salted_join_spy)
    unchanged = [
        {"panel": "county", "gid": 9, "filing_year": year, "geom": strip(20, 25)}
        for year in (2019, 2020)
    ]
    panels.panel_change_breakdown(
        spark, write_tables(**TABLES, area_panels=PANELS + unchanged)
    )
    assert joined_x_values == {1, 2, 5, 6}


def test_exports_from_stored_panels_match_direct_exports(spark, data_dir, tmp_path):
    crosswalks.area_year_panel(spark, data_dir, str(tmp_path))
    n_rows = 0
    for name, job in {
        "county": eviction_maps.eviction_points,
        "city": eviction_maps.eviction_records,
    }.items():
        from_panel = sorted(job(spark, data_dir, panel=str(tmp_path / name)).collect())
        assert from_panel == sorted(job(spark, data_dir).collect())
        n_rows += len(from_panel)
    assert (
        panels.panel_eviction_exports(spark, data_dir, panels=str(tmp_path)).count()
        == n_rows
        > 0
    )


@pytest.mark.parametrize("state, gids", [(None, [1, 2, 5, 6]), ("55", [1, 2, 6])])
def test_county_block_groups_applies_optional_state_filter(
    spark, write_tables, state, gids
):
    assert (
        sorted(
            row.gid
            for row in area_exports.county_block_groups(
                spark, write_tables(**TABLES), state=state
            ).collect()
        )
        == gids
    )


def test_jobs_read_only_current_table_versions(spark, write_tables, tmp_path):
    tables_dir = write_tables(**TABLES)
    warehouse = tmp_path / "stored"
    input_dir = write_files(
        tmp_path / "in", make_shapefiles("all", TABLES["block_groups"])
    )
    for _ in range(2):
        loads.load_shapefile_layer(
            spark, input_dir, "block_groups.parquet", str(warehouse)
        )
    assert sorted(
        row.gid
        for row in area_exports.county_block_groups(spark, str(warehouse)).collect()
    ) == [1, 2, 5, 6]
    assert len(Table(spark, f"{warehouse}/block_groups.parquet").superseded()) == 1

    case_upkeep.filing_upsert(
        spark, tables_dir, str(warehouse), table="eviction_cases.parquet"
    )
    for name in ("tracts.parquet", "housing_census.parquet"):
        (warehouse / name).symlink_to(Path(tables_dir, name))
    counts_df = (
        filing_rates.area_year_rates(spark, str(warehouse))
        .filter("n_filings > 0")
        .select("gid", "filing_year", "n_filings")
    )
    assert {
        (1, 2020, 2),
        (2, 2016, 1),
        (2, 2017, 1),
        (3, 2023, 1),
        (4, 2020, 1),
    } == set(counts_df.filter("gid < 5").collect())


def test_publish_deliveries_writes_maps_idempotently(spark, write_tables, tmp_path):
    updated_filing = make_filing(
        3, 2, day=date(2020, 1, 1), received_at=datetime(2024, 2, 1, tzinfo=UTC)
    )
    tables_dir = write_tables(
        **TABLES | {"eviction_cases": [*TABLES["eviction_cases"], updated_filing]}
    )
    areas = TABLES["block_groups"]
    updated_areas = [areas[0] | {"geom": strip(1.5, 5.5)}, areas[1] | {"geoid": ""}]
    input_dir = write_files(
        tmp_path / "in",
        make_shapefiles("a", areas)
        | make_shapefiles("b", updated_areas)
        | make_shapefiles("c", areas, srid=3857),
    )
    runs = []
    for _ in range(2):
        rows = sorted(
            publish_deliveries(
                spark, tables_dir, input_dir, str(tmp_path / "out")
            ).collect()
        )
        runs.append(
            (
                rows,
                {
                    str(path.relative_to(tmp_path)): path.read_text()
                    for path in tmp_path.rglob("*.geojson")
                },
            )
        )
    (rows, documents), second_run = runs
    assert second_run == (rows, documents) and sorted(documents) == [
        "out/maps/17/031.geojson",
        "out/maps/55/025.geojson",
    ]
    assert len(rows) == 4 * 8 and [row for row in rows if row.n_filings] == [
        ("170310017101", 2023, None, 25, 1, 4, 12.5, 1.5),
        ("170310017102", 2020, 0, 25, 1, 4, 22.5, 0.5),
        ("550250001001", 2020, 10, 160, 3, 2, 3.5, 0.5),
        ("550250001002", 2017, 30, 25, 1, 4, 7.5, 0.5),
    ]
    features = json.loads(documents["out/maps/55/025.geojson"])["features"]
    assert [feature["id"] for feature in features] == [
        "d_1001",
        "d_1002",
        "e_1001",
        "e_1002",
    ]
    assert Table(spark, f"{tmp_path}/out/block_groups_quarantine").read().collect() == [
        ("c", "bad_srid")
    ]
