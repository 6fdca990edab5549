"""A synthetic dataset small enough to verify by hand, covering ties, boundary points and exact thresholds.

              +--3--+
+--1--+--2--+-+-----+     +--4--+     +--5--+     Block group 5 has a hole, and 6 has a null geometry.
0     5     10      15    20    25    30    35
"""

from datetime import UTC, date, datetime

from tests.drawing import block_group, box


def strip(west: float, east: float) -> list:
    return [[box(west, 0, east, 1)]]


def make_filing(
    case_id: int,
    x: float,
    y: float = 0.5,
    day: date | None = date(2020, 6, 15),
    **overrides
) -> dict:
    defaults = {
        "defendant_address": "1 Test St",
        "court_county": "55025",
        "received_at": datetime(2024, 1, 1, tzinfo=UTC),
    }
    return (
        defaults
        | {
            "case_id": case_id,
            "defendant_address_point": {"x": x, "y": y},
            "filing_date": day,
        }
        | overrides
    )


def _rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


TABLES = {
    "block_groups": [
        block_group(1, strip(0, 5), "550250001001"),
        block_group(2, strip(5, 10), "550250001002"),
        block_group(3, [[box(10, 1, 15, 2)]], "170310017101"),
        block_group(4, strip(20, 25), "170310017102"),
        block_group(5, [[box(30, 0, 35, 1), box(31, 0.25, 32, 0.75)]], "560250000000"),
        block_group(6, None, "550250009001"),
    ],
    "tracts": _rows(
        "gid statefp countyfp tractce name",
        (1, "55", "025", "000100", "1"),
        (2, "17", "031", "001710", "17.10"),
        (3, "56", "025", "000000", "0"),
    ),
    "housing_census": _rows(
        "statefp countyfp tract block_group owner_count renter_count median_rent",
        ("55", "025", "1", 1, 10, 160, 500),
        ("55", "025", "1", 2, 30, 25, 1000),
        ("17", "031", "17.10", 1, None, 25, None),
        ("17", "031", "17.10", 2, 0, 25, 700),
        ("17", "031", "17.1", 2, 1, 1, 1),
        ("56", "025", "0 ", 0, 1, 1, 1),
    ),
    "council_districts": _rows(
        "gid city district_no geom",
        (1, "Aville", 1, strip(0, 1)),
        (2, "Aville", 2, strip(3, 7)),
        (3, None, 2, [[box(3, 0, 7, 1)[::-1]]]),
        (4, "Aville", 4, strip(0, 2)),
        (5, "Beeton", 1, [[box(6, 0, 10, 2)]]),
        (6, "Beeton", 2, None),
    ),
    "zip_areas": _rows(
        "gid zcta5ce20 geom",
        (1, "00002", strip(0, 2.5)),
        (2, "00001", strip(2.5, 10)),
        (3, "A0003", None),
        (4, "00004", strip(30, 35)),
    ),
    "state_areas": _rows(
        "gid statefp stusps name geom",
        (1, "55", "AA", "A", strip(0, 5) + strip(20, 25)),
        (2, "17", "BB", "B", [[box(5, 0, 15, 2)]]),
    ),
    "eviction_cases": [
        *[
            make_filing(1, 1, plaintiff="B\t Firm"),
            make_filing(1, 1, plaintiff=" a firm"),
        ]
        * 10,
        *[make_filing(2, 2, defendant_address="", plaintiff=" ")] * 3,
        *[make_filing(3, 6, day=date(2016, 1, 1))] * 2,
        *[make_filing(4, 6, day=date(2017, 3, 31))] * 5,
        *[make_filing(5, 11, 1.5, date(2023, 12, 31))] * 8,
        *[make_filing(6, 21)] * 6,
        make_filing(7, 33),
        make_filing(8, 5),
        make_filing(9, 31.5),
        make_filing(10, 25.03125),
        make_filing(11, 1, day=None, defendant_address=None, court_county=None),
        make_filing(12, 1, day=date(2015, 12, 31), court_county=None),
        make_filing(13, 5, defendant_address=None, court_county=None),
        make_filing(14, -999, -999, court_county=None),
    ],
}
