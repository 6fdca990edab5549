"""Jobs that incrementally update stored cases and counts when courts resend or correct records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tractile.operators import counts, merging
from tractile.operators.counts import REPORTING_YEARS
from tractile.operators.point_join import ShapeIndex
from tractile.sources.inputs import InputTables
from tractile.sources.table import Table
from tractile.streaming.feed import process_available_batches, open_input_stream
from tractile.workspace import new_scratch_path

# Ordering used to select a case's current record: latest received_at, with the other columns as tiebreakers.
PRECEDENCE_COLUMNS = (
    "received_at",
    "filing_date",
    "x",
    "y",
    "defendant_address",
    "court_county",
    "plaintiff",
)


def filing_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: str | None = None,
    table: str = "cases",
) -> DataFrame:
    """Upsert the court feed into ``output/<table>`` in micro-batches, keeping the latest record per case."""
    output = output or new_scratch_path(spark, "filing_upsert")
    cases = Table(spark, f"{output}/{table}", key=["case_id"])
    records = counts.with_coordinates(
        open_input_stream(InputTables(spark, data_dir), "eviction_cases", output, feed)
    )
    process_available_batches(
        records,
        lambda batch_df, batch_id: merging.upsert_by_precedence(
            cases, batch_df, PRECEDENCE_COLUMNS, batch_id
        ),
        output,
    )
    return cases.read()


def area_counts_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: range = REPORTING_YEARS,
    cutoff: str = "2023-01-01T00:00:00Z",
) -> DataFrame:
    """Store case counts per block group and year as of ``cutoff``, then apply later records incrementally.

    Only cases with a later record are reprocessed. Each is subtracted from its previous block group
    and year and added to its current one. Reruns with the same ``output`` are idempotent.
    """
    inputs = InputTables(spark, data_dir)
    table = Table(
        spark,
        output or new_scratch_path(spark, "area_counts_refresh"),
        key=["gid", "filing_year"],
    )
    index = ShapeIndex.build(inputs["block_groups"]).stored()
    # For records tied on the preceding fields, only the presence of an address affects counts, so omit its text.
    record_sql = """struct(received_at, filing_date, defendant_address_point.x, defendant_address_point.y,
        defendant_address IS NOT NULL AS has_address) AS record"""
    is_before_cutoff = col("received_at") < lit(cutoff).cast("timestamp")
    records = inputs["eviction_cases"].select(
        "case_id", expr(record_sql), is_before_cutoff.alias("is_early")
    )

    def count_by_area_and_year(signed_records: DataFrame) -> DataFrame:
        points = (
            signed_records.selectExpr(
                "record.*", "year(record.filing_date) AS filing_year", "sign"
            )
            .filter(f"has_address AND filing_year BETWEEN {years[0]} AND {years[-1]}")
            .groupBy("x", "y", "filing_year")
            .agg(expr("sum(sign) AS n"))
        )
        return (
            index.containing(points)
            .groupBy("gid", "filing_year")
            .agg(expr("sum(n) AS n"))
            .filter("n != 0")
        )

    cutoff_snapshot = (
        records.filter("is_early")
        .groupBy("case_id")
        .agg(expr("max(record) AS record"), expr("1 AS sign"))
    )
    merging.increment_counts(
        table,
        count_by_area_and_year(cutoff_snapshot).selectExpr(
            *table.key, "n AS n_before", "n AS n_after"
        ),
        batch=0,
    )

    deltas = (
        records.join(
            records.filter("NOT is_early").select("case_id").distinct(),
            "case_id",
            "left_semi",
        )
        .groupBy("case_id")
        .agg(expr("max(IF(is_early, record, NULL)) AS old"), expr("max(record) AS new"))
        .selectExpr("stack(2, old, -1, new, 1) AS (record, sign)")
    )
    merging.increment_counts(
        table,
        count_by_area_and_year(deltas).selectExpr(
            *table.key, "0L AS n_before", "n AS n_after"
        ),
        batch=1,
    )
    return table.read()
