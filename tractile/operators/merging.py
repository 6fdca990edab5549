"""Idempotent, order-independent merges of row batches into stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tractile.sources.table import Table
from tractile.workspace import materialize_with_metrics

# Tables up to SMALL_TABLE_BYTES are joined in full. Larger ones are prefiltered with a broadcast
# semi-join when the batch has at most MAX_BROADCAST_KEYS keys.
SMALL_TABLE_BYTES = 2**28
MAX_BROADCAST_KEYS = 1_000_000


def prefilter_existing_rows(
    table: Table, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the changes and a superset of the existing rows that match their keys.

    For a small batch against a large table, unmatched rows are filtered at the scan to avoid shuffling them.
    """
    existing = table.read()
    if table.n_bytes() > SMALL_TABLE_BYTES:
        changes, metrics = materialize_with_metrics(changes, n=expr("count(*)"))
        if metrics["n"] <= MAX_BROADCAST_KEYS:
            existing = existing.join(
                broadcast(changes.select(*table.key)), table.key, "left_semi"
            )
    return changes, existing


def with_existing_row(
    table: Table, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``stored``, a struct of ``columns`` from the existing row with the same key, or null if there is none."""
    changes, existing = prefilter_existing_rows(table, changes)
    existing = existing.selectExpr(
        *table.key, f"struct({', '.join(columns)}) AS stored"
    )
    # Force a sort-merge join: counts compress so well that Spark would underestimate the size and broadcast millions of rows.
    return changes.join(existing.hint("merge"), table.key, "left")


def upsert_by_precedence(
    table: Table, rows: DataFrame, precedence: Sequence[str], batch: int | None = None
) -> None:
    """Insert new keys, and update existing ones when the incoming row ranks higher by ``precedence``.

    ``precedence`` lists all non-key columns; nulls rank lowest. Only rows that change the table
    are written.
    """
    top_rows = rows.groupBy(*table.key).agg(
        expr(f"max(struct({', '.join(precedence)})) AS winner")
    )
    if table.exists():
        top_rows = with_existing_row(table, top_rows, precedence).filter(
            "stored IS NULL OR winner > stored"
        )
    table.upsert(
        top_rows.selectExpr(*table.key, "winner.*").selectExpr(*rows.columns), batch
    )


def compute_running_totals(
    table: Table, changes: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Return a batch's counts (one row per key) with the table's existing ``count_cols`` values added."""
    if not table.exists():
        return changes
    totals = {name: expr(f"{name} + coalesce(stored.{name}, 0)") for name in count_cols}
    return (
        with_existing_row(table, changes, count_cols).withColumns(totals).drop("stored")
    )


def increment_counts(table: Table, changes: DataFrame, batch: int | None) -> None:
    """Add a batch's counts (one row per key) to those in the table. Idempotent when a batch ID is given."""
    table.upsert(
        compute_running_totals(
            table, changes, [name for name in changes.columns if name not in table.key]
        ),
        batch,
    )
