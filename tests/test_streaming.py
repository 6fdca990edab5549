"""Check that streaming jobs restarted after a mid-batch failure produce the same result as an uninterrupted run."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, run_sql
from tractile.cli import discover_jobs
from tractile.operators import merging, point_join
from tractile.sources.table import Table
from tractile.statements import build_statement

SOURCE_TABLE_BY_JOB = {
    "filing_upsert": "eviction_cases",
    "stream_area_year_rates": "eviction_cases",
    "stream_filing_dedup": "eviction_cases",
    "stream_filing_surges": "eviction_cases",
    "stream_district_windows": "eviction_cases",
    "stream_building_episodes": "eviction_cases",
    "stream_shapefile_arrivals": "boundary_files",
}


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_JOB)
def test_failed_job_resumes_without_losing_or_duplicating_rows(
    spark, data_dir, tmp_path, monkeypatch, name
):
    table = pq.read_table(f"{data_dir}/{SOURCE_TABLE_BY_JOB[name]}.parquet")
    feed_dir = tmp_path / "feed"
    first_indices, second_indices = np.array_split(
        np.random.default_rng(0).permutation(len(table)), 2
    )
    feed_dir.mkdir()
    original_commit = Table._commit
    # Set the size thresholds to zero so the code paths for large tables and indexes are also covered.
    monkeypatch.setattr(merging, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(point_join, "MAX_BROADCAST_BYTES", 0)

    def run_job():
        return discover_jobs()[name](
            spark, data_dir, str(tmp_path / "out"), str(feed_dir)
        )

    def commit_and_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("stopped before the stream knew")

    pq.write_table(table.take(first_indices), feed_dir / "1.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(Table, "_commit", commit_and_fail)
        run_job()
    pq.write_table(table.take(second_indices), feed_dir / "2.parquet")
    assert_same_rows(run_job().toArrow(), run_sql(build_statement(name), data_dir))
