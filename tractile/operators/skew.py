"""Joins for skewed data, where one key, such as a placeholder address, holds a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr

from tractile.workspace import materialize_with_metrics, spread

MAX_HOT_KEYS = 500
# A key with fewer rows than this fits in one task, regardless of its share of the data.
MIN_HOT_ROWS = 50_000
MAX_BROADCAST_BYTES = 32 * 2**20


def estimate_frequent_hashes(
    rows: DataFrame, key_hash_sql: str, top: int
) -> tuple[dict[int, int], int]:
    """Return estimated counts of the ``top`` most frequent values of a bigint expression, and the total row count.

    Uses a mergeable sketch in a single pass, without shuffling rows. The error of each count is at most
    1 / (4 * top) of the total.
    """
    sketch_sql = f"approx_top_k({key_hash_sql}, {top}, {12 * top})"
    top_counts, total_rows = rows.selectExpr(sketch_sql, "count(*)").first()
    return dict(top_counts or []), total_rows


def salt_hot_keys(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    min_hot_rows: int = MIN_HOT_ROWS,
    tally: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of a join and the join keys, with a salt column added if ``rows`` has hot keys.

    A key is hot if it would fill more than half of an average shuffle partition. Its rows are split
    across several salts, and matching rows in ``other`` are replicated for each. The salt is derived from
    the input partition ID, so it also splits exact duplicates and is stable across task retries.
    Passing ``tally``, a precomputed ``count`` per key, avoids scanning ``rows`` to detect hot keys.
    """
    key_hash_sql = f"xxhash64({', '.join(on)})"
    if tally is None:
        counts, total_rows = estimate_frequent_hashes(rows, key_hash_sql, MAX_HOT_KEYS)
    else:
        frequent_keys = (
            tally.filter(f"count > {min_hot_rows}")
            .orderBy(desc("count"))
            .limit(MAX_HOT_KEYS)
        )
        counts = dict(frequent_keys.selectExpr(key_hash_sql, "count").collect())
        total_rows = tally.agg(F.sum("count")).first()[0] if counts else 0
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = max(total_rows / n_partitions / 2, min_hot_rows)
    hot_key_entries = [
        f"{key}L, {math.ceil(n / rows_per_salt)}"
        for key, n in counts.items()
        if n > rows_per_salt
    ]
    if not hot_key_entries:
        return rows, other, list(on)
    n_salts_sql = f"coalesce(try_element_at(map({', '.join(hot_key_entries)}), {key_hash_sql}), 1)"
    return (
        rows.selectExpr("*", f"pmod(spark_partition_id(), {n_salts_sql}) AS _salt"),
        other.selectExpr("*", f"explode(sequence(0, {n_salts_sql} - 1)) AS _salt"),
        [*on, "_salt"],
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that splits the hot keys of ``rows`` over several tasks."""
    rows, other, join_keys = salt_hot_keys(rows, other, on, min_hot_rows)
    return rows.join(other, join_keys, how).drop("_salt")


def fanout_join(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform an inner join whose output is far larger than its inputs, so even 100 rows can make a key hot.

    Spark sizes tasks by their input and would otherwise give such a join too little parallelism.
    """
    rows, other, join_keys = salt_hot_keys(rows, other, on, min_hot_rows=100)
    return spread(rows, *join_keys).join(other.hint("merge"), join_keys).drop("_salt")


class LookupTable:
    """A table that is materialized and sized once, then joined to much larger DataFrames by the join keys ``on``.

    Tables up to ``MAX_BROADCAST_BYTES`` are broadcast to avoid shuffling the large side. Larger
    tables use a salted shuffle join. Both strategies return the same rows.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]):
        row_bytes_sql = (
            f"{8 * (len(table.columns) + 2)} + octet_length(string(struct(*)))"
        )
        self.table, metrics = materialize_with_metrics(
            table, n_bytes=expr(f"coalesce(sum({row_bytes_sql}), 0)")
        )
        self.on = list(on)
        self.n_bytes = metrics["n_bytes"]

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup table with an inner, left, semi or anti join."""
        if self.n_bytes <= MAX_BROADCAST_BYTES:
            return rows.join(broadcast(self.table), self.on, how)
        return salted_join(rows, self.table, self.on, how)
