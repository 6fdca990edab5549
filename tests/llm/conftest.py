import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(given_dir) -> str:
    return str(given_dir)


@pytest.fixture(scope="session")
def corpus_rows(given_dir):
    """Return a function that reads a table from the sample corpus as a list of dicts."""
    return lambda name: pq.read_table(given_dir / f"{name}.parquet").to_pylist()


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test twice: once with broadcast joins, and once as if every lookup table were too large to broadcast."""
    if request.param == "shuffled":
        monkeypatch.setattr("tractile.operators.skew.MAX_BROADCAST_BYTES", -1)
