import os
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tractile.sources.inputs import SCHEMAS
from tractile.workspace import get_session

# The tests run thousands of tiny query plans, for which JIT compilation and heap growth cost more than they save.
TEST_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn768m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"
)


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder of TEST_DATA_DIR that whole jobs run on",
    )


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC to expose jobs that depend on the session time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": TEST_JVM_OPTIONS,
        "spark.buffer.pageSize": "2m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def given_dir(request) -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--scale")


def make_edge_case_records(base_record: dict) -> list[dict]:
    """Build synthetic court records, each covering one edge case."""
    nan, inf = float("nan"), float("inf")
    points = [
        (nan, 23.0),
        (-123.0, inf),
        (None, 23.0),
        (180.0, 0.0),
        (-180.0, 0.0),
        (10.0, 90.0),
        (181.0, 0.0),
    ]
    overrides = [{"defendant_address_point": {"x": x, "y": y}} for x, y in points]
    overrides += [
        {"defendant_address": text}
        for text in ("", " \t\v", 'a "b",\r\nc\\ x1234 \f', "12345", "1 ÉLM\tST")
    ]
    overrides += [
        {"filing_date": day}
        for day in (None, date(2015, 12, 31), date(2016, 1, 1), date(2023, 12, 31))
    ]
    overrides += [
        {"received_at": datetime(*ts, tzinfo=UTC)}
        for ts in ((2023, 1, 1), (2022, 12, 31, 23, 59, 59, 999999))
    ]
    overrides += [{"court_county": None, "plaintiff": " "}]
    records = [
        base_record | override | {"case_id": -i}
        for i, override in enumerate(overrides, 1)
    ]
    return (
        records
        + records[7:]
        + [base_record | override | {"case_id": 0} for override in overrides[7:16]]
    )


@pytest.fixture(scope="session")
def data_dir(given_dir, tmp_path_factory) -> str:
    """Copy the input tables to a temporary directory, appending edge-case court records."""
    output_dir = tmp_path_factory.mktemp("tables")
    for name in SCHEMAS:
        table = pq.read_table(given_dir / f"{name}.parquet")
        if name == "eviction_cases":
            base_record = next(
                row
                for row in table.to_pylist()
                if all(row.values()) and row["filing_date"].year == 2020
            )
            table = pa.concat_tables(
                [
                    table,
                    pa.Table.from_pylist(
                        make_edge_case_records(base_record), table.schema
                    ),
                ]
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def read_rows(data_dir):
    """Return a function that reads a table from ``data_dir`` as a list of dicts."""
    return lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.fixture
def write_tables(given_dir, tmp_path_factory):
    """Return a function that writes rows to a data directory. Omitted tables are empty and omitted columns are null."""

    def write(**tables: list[dict]) -> str:
        output_dir = tmp_path_factory.mktemp("tables")
        for name in SCHEMAS:
            schema = pq.read_schema(given_dir / f"{name}.parquet")
            pq.write_table(
                pa.Table.from_pylist(tables.get(name, []), schema),
                output_dir / f"{name}.parquet",
            )
        return str(output_dir)

    return write
