"""Row numbers, running sums and lagged values over groups that are too large for one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tractile.workspace import materialize

# Number of low bits in which monotonically_increasing_id() stores a row's position within its partition.
_POSITION_BITS = 33


def with_row_number(sorted_df: DataFrame, column_name: str) -> DataFrame:
    """Add a 1-based row number to a sorted DataFrame as ``column_name``, preserving row order."""
    indexed_df = materialize(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _id")
    )
    partition_id_sql = f"int(shiftright(_id, {_POSITION_BITS}))"
    partition_sizes = dict(indexed_df.groupBy(expr(partition_id_sql)).count().collect())
    offsets = accumulate(
        (partition_sizes.get(k, 0) for k in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}]"
    )
    return indexed_df.selectExpr(
        "* EXCEPT (_id)",
        f"{offset_sql} + (_id & {2**_POSITION_BITS - 1}) AS {column_name}",
    )


def with_preceding_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    weight: str = "1L",
    carry: str | None = None,
    skip_nulls: bool = False,
) -> DataFrame:
    """Add ``preceding``, the running sum of ``weight`` in each group, excluding the current row.

    If ``carry`` is set, also add ``previous``: that column's value in the previous row, or its last
    preceding non-null value with ``skip_nulls``. ``order_by`` must be unique within each group.

    A plain window would send each group to a single task. Instead, rows are range-partitioned evenly
    across group boundaries, and only the last group of each partition carries a total into the next.
    """
    group_sql = f"struct({', '.join(group_by) or '0'})"
    order_sql = ", ".join(order_by)
    carry_sql = (
        f"IF({skip_nulls} AND {carry} IS NULL, NULL, struct({carry} AS value))"
        if carry
        else "0"
    )
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).selectExpr(
            "*", "spark_partition_id() AS _range"
        )
    )
    partitioned = partitioned.selectExpr("*", f"{group_sql} AS _group")

    # Both broadcast DataFrames have at most two rows per range partition.
    boundary_groups = partitioned.groupBy("_range").agg(
        expr("array(min(_group), max(_group)) AS _ends")
    )
    boundary_groups = boundary_groups.selectExpr("_range", "explode(_ends) AS _group")
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    global_window = "PARTITION BY _group ORDER BY _range"
    last_value_sql = f"max_by({carry_sql}, struct({order_sql})) FILTER (WHERE {carry_sql} IS NOT NULL)"
    partition_offsets = (
        partitioned.join(broadcast(boundary_groups), ["_range", "_group"], "left_semi")
        .groupBy("_range", "_group")
        .agg(expr(f"sum({weight}) AS _total"), expr(f"{last_value_sql} AS _last"))
        .selectExpr(
            "_range",
            "_group",
            f"sum(_total) OVER ({global_window} {preceding_frame}) AS _offset",
            f"last(_last, true) OVER ({global_window} {preceding_frame}) AS _before",
        )
    )
    local_window = (
        f"PARTITION BY {', '.join(['_range', *group_by])} ORDER BY {order_sql}"
    )
    new_columns = [
        f"coalesce(_offset, 0) + coalesce(sum({weight}) OVER ({local_window} {preceding_frame}), 0) AS preceding"
    ]
    if carry:
        new_columns.append(
            f"coalesce(last({carry_sql}, true) OVER ({local_window} {preceding_frame}), _before).value AS previous"
        )
    joined = partitioned.join(
        broadcast(partition_offsets), ["_range", "_group"], "left"
    )
    return joined.selectExpr("*", *new_columns).drop(
        "_range", "_group", "_offset", "_before"
    )
