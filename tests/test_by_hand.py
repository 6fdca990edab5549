"""Compare job output on the ``tests.town`` tables with hand-computed results."""

import math
from datetime import date

import numpy as np
import pytest

from tests.shapefiles import xml_bytes
from tests.town import TABLES, make_filing
from tractile.cli import discover_jobs

JOBS, YEARS = discover_jobs(), range(2016, 2024)


def yearly(
    key: tuple, fixed_values: tuple, renters: float, **filings: int
) -> list[tuple]:
    """Build one row per year: key, year, fixed values, filing count and rate (rounded half up to two decimals)."""
    counts = {year: filings.get(f"in_{year}", 0) for year in YEARS}
    return [
        (*key, year, *fixed_values, n, math.floor(10_000 * n / renters + 0.5) / 100)
        for year, n in counts.items()
    ]


def expected_zip_year_rows(zip_code: str, renters: float, counts: dict) -> list[tuple]:
    return [
        (
            zip_code,
            year,
            counts.get(year, 0),
            renters,
            renters and 100 * counts.get(year, 0) / renters,
        )
        for year in YEARS
    ]


def expected_hot_spot_row(gid: int, *neighbours: int) -> tuple:
    rates = {1: 2300 / 1280, 2: 3.5, 3: 4.0, 4: 3.0}
    log_rates = np.log1p(list(rates.values()))
    k = len(neighbours)
    excess = (
        sum(math.log1p(rates[neighbour]) for neighbour in neighbours)
        - k * log_rates.mean()
    )
    return (
        gid,
        rates[gid],
        k,
        excess / (log_rates.std() * math.sqrt(k * (4 - k) / 3)),
        "none",
    )


def expected_shrinkage_row(gid: int, n: int, exposure: int) -> tuple:
    mean = 30 / 1480
    variance = (
        1280 * (23 / 1280 - mean) ** 2 + 200 * (7 / 200 - mean) ** 2
    ) / 1480 - mean / 740
    weight = variance / (variance + mean / exposure)
    return (
        gid,
        n,
        100 * n / exposure,
        100 * mean,
        weight,
        100 * (weight * n / exposure + (1 - weight) * mean),
    )


WEST = {"in_2016": 2, "in_2017": 5, "in_2020": 23}
EAST = {"in_2020": 6, "in_2023": 8}
EXPECTED = {
    # Two counties tie with two shapes each, and 17031 sorts first. Block group 2 touches that county's window.
    "layer_window_scan": [
        (2, "550250001002", 5, 0, 10, 1, 5),
        (3, "170310017101", 10, 1, 15, 2, 5),
        (4, "170310017102", 20, 0, 25, 1, 5),
    ],
    # District 1 covers exactly 20% of block group 1, and district 5 only touches block group 3.
    "intersection_area": [
        (1, 1, 1, 20, 100, False),
        *[(gid, district, 2, 40, 50, True) for gid in (1, 2) for district in (2, 3)],
        (1, 4, 2, 40, 100, True),
        (2, 5, 4, 80, 50, True),
    ],
    "overlap_join": [
        *[
            (gid, f"55025000100{gid}", *district, 40)
            for gid in (1, 2)
            for district in ((2, "Aville", 2), (3, None, 2))
        ],
        (1, "550250001001", 4, "Aville", 4, 40),
        (2, "550250001002", 5, "Beeton", 1, 80),
    ],
    "area_year_panel": [
        (panel, gid, year, name, n_vertices)
        for panel, n_members in (("county", 4), ("city", 2))
        for gid, name, n_vertices in [
            ("1", "1001", 5),
            ("2", "1002", 5),
            ("5", "0", 10),
            ("6", "9001", None),
        ][:n_members]
        for year in YEARS
    ],
    "census_join_audit": [
        ("no_tract", "55", "025", "000900", "1"),
        ("no_census_row", "56", "025", "000000", "0"),
        ("no_block_group", "17", "031", "17.1", "2"),
        ("no_block_group", "56", "025", "0 ", "0"),
    ],
    "filing_loss_audit": [
        *[
            ("55025", outcome, n, n / 48)
            for outcome, n in {
                "counted": 44,
                "no_census_row": 1,
                "on_border": 1,
                "outside": 2,
            }.items()
        ],
        *[
            ("unknown", outcome, 1, 0.25)
            for outcome in ("no_date", "other_year", "no_address", "no_point")
        ],
    ],
    "district_overlap_audit": [
        (1, 4, 1, 100, "contained"),
        (2, 3, 4, 100, "duplicate"),
        (2, 5, 1, 25, "overlap"),
        (3, 5, 1, 25, "overlap"),
    ],
    "filings_by_state_month": [
        ("AA", date(2020, 6, 1), 29, 3),
        ("BB", date(2016, 1, 1), 2, 1),
        ("BB", date(2017, 3, 1), 5, 1),
        ("BB", date(2023, 12, 1), 8, 1),
    ],
    "zip_filing_rates": [
        *expected_zip_year_rows("00002", 80, {2020: 23}),
        *expected_zip_year_rows("00001", 105, {2016: 2, 2017: 5, 2020: 1}),
        *expected_zip_year_rows("00004", 0, {2020: 2}),
    ],
    "district_households": [
        (1, 1, 2, 32, 32 / 34, 500),
        *[(gid, 2, 16, 74, 74 / 90, (64 * 500 + 10 * 1000) / 74) for gid in (2, 3)],
        (4, 1, 4, 64, 64 / 68, 500),
        (5, 1, 24, 20, 20 / 44, 1000),
        (6, 0, 0, 0, None, None),
    ],
    # 23 of 160 is exactly 14.375%, which must round up to 14.38.
    "district_filing_rates": [
        *yearly((2,), (2, 185), 185, **WEST),
        *yearly((3,), (2, 185), 185, **WEST),
        *yearly((4,), (1, 160), 160, in_2020=23),
        *yearly((5,), (1, 25), 25, in_2016=2, in_2017=5),
    ],
    "filing_rate_rollup": [
        *(
            row
            for unit in (("tract", "55025000100"), ("county", "55025"), ("state", "55"))
            for row in yearly(unit, (2, 185), 185, **WEST)
        ),
        *(
            row
            for unit in (("tract", "17031001710"), ("county", "17031"), ("state", "17"))
            for row in yearly(unit, (2, 50), 50, **EAST)
        ),
        *yearly(("all", "all"), (4, 235), 235, **WEST | EAST | {"in_2020": 29}),
    ],
    "filing_concentration": [
        (1, 23, 2, 20 / 23, 2, "a firm", 10 / 23),
        *[(gid, n, 1, 1, 0, None, None) for gid, n in {2: 7, 3: 8, 4: 6, 5: 1}.items()],
    ],
    "choropleth_classes": [
        (gid, year, *nonzero_rates.get((gid, year), (0, 0, 1)))
        for nonzero_rates in [
            {
                (2, 2016): (8, 3, 4),
                (2, 2017): (20, 3, 4),
                (1, 2020): (14.375, 2, 3),
                (4, 2020): (24, 3, 4),
                (3, 2023): (32, 3, 4),
            }
        ]
        for gid in (1, 2, 3, 4)
        for year in YEARS
    ],
    "primary_zip": [
        (1, "00001", 0.5, 2),
        (2, "00001", 1, 1),
        (5, "00004", 1, 1),
        *[(gid, None, None, 0) for gid in (3, 4, 6)],
    ],
    "nearest_block_group": [
        (5, 0.5, 2, 1, 0),
        (25.03125, 0.5, 1, 4, 0.03125),
        (31.5, 0.5, 1, None, None),
    ],
    "filing_hot_spots": [
        expected_hot_spot_row(1, 1, 2),
        expected_hot_spot_row(2, 1, 2, 3),
        expected_hot_spot_row(3, 2, 3),
        expected_hot_spot_row(4, 4),
    ],
    # Block groups 2 and 3 share one vertex across a state line, and block group 4 has a rate of exactly 3.
    "high_rate_regions": [(2, 3.5, 2, 2, 15, 50), (3, 4, 2, 2, 15, 50)],
    "shrunken_filing_rates": [
        expected_shrinkage_row(1, 23, 1280),
        expected_shrinkage_row(2, 7, 200),
        (3, 8, 4, 3.5, 0, 3.5),
        (4, 6, 3, 3.5, 0, 3.5),
    ],
}


def assert_rows_equal(actual: list, expected: list[tuple]) -> None:
    def normalise_row(row: tuple) -> str:
        return str(
            [
                round(float(value), 9) + 0.0 if hasattr(value, "__float__") else value
                for value in row
            ]
        )

    assert sorted(map(normalise_row, actual)) == sorted(map(normalise_row, expected))


@pytest.fixture
def run(spark, write_tables):
    """Return a function that runs a job on the ``tests.town`` tables, with optional table overrides."""
    return lambda name, **overrides: JOBS[name](
        spark, write_tables(**TABLES | overrides)
    ).collect()


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(run, name):
    assert_rows_equal(run(name), EXPECTED[name])


def test_srid_discovery(run):
    contents = {
        "a": xml_bytes(4326),
        "b/c": xml_bytes(4269),
        "d": xml_bytes(3071),
        "e": xml_bytes(None),
        "f": None,
    }
    files = [
        {"path": f"{name}.shp.iso.xml", "content": content}
        for name, content in contents.items()
    ]
    results = run(
        "srid_discovery",
        boundary_files=[*files, {"path": "g.SHP.ISO.XML", "content": xml_bytes(4326)}],
    )
    expected_with_srid = [
        ("a", 4326, "keep"),
        ("b/c", 4269, "reproject"),
        ("d", 3071, "unsupported"),
    ]
    assert_rows_equal(
        results, [*expected_with_srid, ("e", None, "unknown"), ("f", None, "unknown")]
    )


def test_layer_area(run):
    def box_area_km2(width: float, south: float, north: float) -> float:
        return (
            6371.0088**2
            * math.radians(width)
            * (math.sin(math.radians(north)) - math.sin(math.radians(south)))
        )

    results = {row[:2]: row[2:] for row in run("layer_area")}
    assert results["block_groups", 5] == pytest.approx(
        (4.5, 15, box_area_km2(5, 0, 1) - box_area_km2(1, 0.25, 0.75), 1, 1, 10)
    )
    assert results["state_areas", 1] == pytest.approx(
        (10, 24, box_area_km2(10, 0, 1), 2, 0, 10)
    )
    assert results["council_districts", 3] == pytest.approx(
        (4, 10, box_area_km2(4, 0, 1), 1, 0, 5)
    )
    assert results["zip_areas", 3] == (None,) * 6 and len(results) == 18


def test_geocode_zip_check(run):
    geocodes = [("x 00002\t", x) for x in (1, 2.5, 3, 10, 11, 200)] + [
        ("a0003", 1),
        ("x 99999", 50),
    ]
    geocodes += [
        (address, 1) for address in ("x00002", "00002 x", "0002", "É0002", None)
    ]
    results = run(
        "geocode_zip_check",
        eviction_cases=[
            make_filing(1, x, defendant_address=address) for address, x in geocodes
        ],
    )
    assert_rows_equal(
        results,
        [
            ("00002", True, 6, 1, 2, 2, 1),
            ("A0003", True, 1, 0, 0, 1, 0),
            ("99999", False, 1, 0, 0, 0, 1),
        ],
    )


def test_filing_year_change(run):
    results = run("filing_year_change")
    expected_metrics = [
        (2, None, None, None, 2),
        (5, 3, 150, None, 7),
        (0, -5, -100, 7 / 3, 7),
        (0, 0, None, 5 / 3, 7),
        *[(0, 0, None, 0, 7)] * 4,
    ]
    assert_rows_equal(
        [row for row in results if row.gid == 2],
        [(2, year, *metrics) for year, metrics in zip(YEARS, expected_metrics)],
    )
    assert len(results) == 5 * len(YEARS)


def test_serial_filings(run):
    # The gaps between consecutive filings are 0, exactly 365, and 366 days.
    filing_dates = {
        9: date(2015, 1, 1),
        8: date(2015, 1, 1),
        7: date(2016, 1, 1),
        6: date(2017, 1, 1),
        5: date(2014, 12, 31),
    }
    cases = [
        make_filing(case_id, 1, day=day, defendant_address=" 1  ÉLM\tSt")
        for case_id, day in filing_dates.items()
    ]
    cases += [
        make_filing(7, 1, defendant_address="1 élm st"),
        make_filing(7, 1, defendant_address="1 elm st"),
        make_filing(4, 1, defendant_address=" "),
    ]
    expected_gaps = [
        (8, 1, None, False),
        (9, 2, 0, True),
        (7, 3, 365, True),
        (6, 4, 366, False),
    ]
    expected = [
        ("1 élm st", case_id, filing_dates[case_id], *rest)
        for case_id, *rest in expected_gaps
    ]
    assert_rows_equal(
        run("serial_filings", eviction_cases=cases),
        [*expected, ("1 elm st", 7, date(2020, 6, 15), 1, None, False)],
    )


def test_filing_tile_counts(run):
    results = run(
        "filing_tile_counts",
        eviction_cases=[
            make_filing(1, 0, 0),
            make_filing(1, 0, 0),
            make_filing(2, 180, 0.001),
            make_filing(3, 0, 85.01),
        ],
    )
    midpoint_by_zoom = {zoom: 2 ** (zoom - 1) for zoom in range(4, 15)}
    assert_rows_equal(
        results,
        [
            row
            for zoom, m in midpoint_by_zoom.items()
            for row in ((zoom, m, m, 2020, 2), (zoom, 2 * m - 1, m - 1, 2020, 1))
        ],
    )
