"""Check that every job with an equivalent SQL statement returns the same rows as that statement."""

from pathlib import Path

import pytest

import tractile
from tests.compare import assert_same_rows, run_sql
from tractile.cli import discover_jobs
from tractile.statements import build_statement

JOBS = discover_jobs()
SQL_JOB_NAMES = sorted(
    path.stem
    for path in Path(tractile.__file__).parent.glob("*/sql/*.sql")
    if path.stem in JOBS
)


@pytest.mark.parametrize("name", SQL_JOB_NAMES)
def test_job_matches_reference_sql(spark, data_dir, name):
    result = JOBS[name](spark, data_dir).toArrow()
    assert result.num_rows > 0
    assert_same_rows(result, run_sql(build_statement(name), data_dir))
