"""Streaming filing counts per block group or council district.

Court records can arrive years late and must not be dropped, so no watermark could safely evict state.
Counts are persisted in tables instead: each micro-batch is aggregated per point, joined to a spatial
index that is built once, and committed with its batch ID so that replays are not double-counted.

Every job reads the Parquet files that arrive in ``feed``, or replays ``eviction_cases`` if none is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tractile.functions import rates, text
from tractile.operators import counts
from tractile.operators.counts import REPORTING_YEARS
from tractile.operators.merging import (
    increment_counts,
    compute_running_totals,
    with_existing_row,
)
from tractile.operators.point_join import ShapeIndex, build_point_join_grid
from tractile.plans.common import with_census
from tractile.sources.inputs import InputTables
from tractile.sources.table import Table
from tractile.streaming.feed import process_available_batches, open_input_stream
from tractile.workspace import materialize, new_scratch_path


def stream_area_year_rates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: str | None = None,
    years: range = REPORTING_YEARS,
) -> DataFrame:
    """Incrementally update filing counts and rates per block group and year in ``output/rates``."""
    inputs = InputTables(spark, data_dir)
    output = output or new_scratch_path(spark, "stream_area_year_rates")
    areas = inputs["block_groups"]
    index = ShapeIndex.build(
        with_census(inputs, areas),
        ["gid", "renter_count"],
        build_point_join_grid(areas),
    ).stored()
    table = Table(spark, f"{output}/rates", key=["gid", "filing_year"])

    def write_batch(filings: DataFrame, batch_id: int | None) -> None:
        point_counts = filings.groupBy("x", "y", "filing_year").count()
        area_counts = (
            index.containing(point_counts)
            .groupBy(*table.key, "renter_count")
            .agg(expr("sum(count) AS n_filings"))
        )
        area_counts = compute_running_totals(table, area_counts, ["n_filings"])
        table.upsert(
            area_counts.select(
                *table.key, "n_filings", rates.filing_rate().alias("filing_rate")
            ),
            batch_id,
        )

    filings = counts.filter_geocoded_filings(
        open_input_stream(inputs, "eviction_cases", output, feed), years
    )
    process_available_batches(
        filings.selectExpr("x", "y", "year(filing_date) AS filing_year"),
        write_batch,
        output,
    )
    return table.read()


def stream_filing_surges(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: str | None = None,
    years: range = REPORTING_YEARS,
    min_filings: int = 5,
    factor: int = 3,
) -> DataFrame:
    """Maintain alerts for monthly filing surges per block group in ``output/alerts``.

    A month is flagged if its count is at least ``min_filings`` and exceeds ``factor`` times the mean of
    the previous twelve months. Late-arriving records can trigger or retract an alert.
    """
    inputs, output = InputTables(spark, data_dir), output or new_scratch_path(
        spark, "stream_filing_surges"
    )
    index = ShapeIndex.build(inputs["block_groups"]).stored()
    monthly_table, alerts_table = (
        Table(spark, f"{output}/{name}", key=["gid"]) for name in ("monthly", "alerts")
    )
    counts_by_month = expr(
        "map_from_entries(collect_list(struct(month, n))) AS monthly"
    )
    merged_counts_sql = "map_zip_with(monthly, stored.monthly, (month, new, old) -> coalesce(new, 0) + coalesce(old, 0))"
    trailing_total_sql = " + ".join(
        f"coalesce(try_element_at(monthly, month - {lag}), 0)" for lag in range(1, 13)
    )

    def write_batch(filings: DataFrame, batch_id: int | None) -> None:
        point_counts = filings.groupBy("x", "y", "month").count()
        monthly_counts = (
            index.containing(point_counts)
            .groupBy("gid", "month")
            .agg(expr("sum(count) AS n"))
        )
        updated_areas = monthly_counts.groupBy("gid").agg(counts_by_month)
        if monthly_table.exists():
            updated_areas = with_existing_row(monthly_table, updated_areas, ["monthly"])
            updated_areas = updated_areas.selectExpr(
                "gid", f"coalesce({merged_counts_sql}, monthly) AS monthly"
            )
        updated_areas = materialize(updated_areas)
        active_alerts = (
            updated_areas.selectExpr("*", "explode(monthly) AS (month, n_filings)")
            .filter(f"month >= {12 * years[0]} AND n_filings >= {min_filings}")
            .selectExpr(
                "gid",
                "make_date(month DIV 12, month % 12 + 1, 1) AS month_start",
                "n_filings",
                f"{trailing_total_sql} AS n_prior",
                "false AS _deleted",
            )
            .filter(f"12 * n_filings > {factor} * n_prior")
        )
        # Commit the monthly counts last, so that a retried batch sees their previous state.
        tombstones = updated_areas.selectExpr("gid", "true AS _deleted")
        alerts_table.upsert(
            active_alerts.unionByName(tombstones, allowMissingColumns=True), batch_id
        )
        monthly_table.upsert(updated_areas, batch_id)

    records = open_input_stream(inputs, "eviction_cases", output, feed)
    filings = counts.filter_geocoded_filings(records, range(years[0] - 1, years.stop))
    process_available_batches(
        filings.selectExpr(
            "x", "y", "12 * year(filing_date) + month(filing_date) - 1 AS month"
        ),
        write_batch,
        output,
    )
    return alerts_table.read()


def stream_district_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: str | None = None,
    weeks: int = 4,
    late_after_days: int = 30,
) -> DataFrame:
    """Maintain sliding window counts of received and late filings per council district in ``output/windows``.

    A window starts every Monday at 00:00 UTC and lasts ``weeks`` weeks.
    """
    inputs = InputTables(spark, data_dir)
    output = output or new_scratch_path(spark, "stream_district_windows")
    districts = inputs["council_districts"].withColumnRenamed("gid", "district_gid")
    index = ShapeIndex.build(districts, ["district_gid"]).stored()
    table = Table(spark, f"{output}/windows", key=["district_gid", "window_start"])

    def write_batch(filings: DataFrame, batch_id: int | None) -> None:
        point_counts = filings.groupBy("x", "y", "monday").agg(
            expr("count(*) AS n"), expr("count_if(is_late) AS late")
        )
        window_counts = (
            index.containing(point_counts)
            .selectExpr("*", f"explode(sequence(0, {weeks - 1})) AS weeks_back")
            .groupBy(
                "district_gid", expr("date_sub(monday, 7 * weeks_back) AS window_start")
            )
            .agg(expr("sum(n) AS n_filings"), expr("sum(late) AS n_late"))
        )
        increment_counts(table, window_counts, batch_id)

    filings = (
        open_input_stream(inputs, "eviction_cases", output, feed)
        .filter("defendant_address IS NOT NULL")
        .withColumn("day", text.utc_date("received_at"))
        .selectExpr(
            "defendant_address_point.*",
            "date_sub(day, weekday(day)) AS monday",
            f"datediff(day, filing_date) > {late_after_days} AS is_late",
        )
    )
    process_available_batches(filings, write_batch, output)
    return table.read()
