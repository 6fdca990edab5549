"""Streaming jobs that deduplicate court records and sessionize each building's filings.

Both jobs read the Parquet files that arrive in ``feed``, or replay ``eviction_cases`` if none is given.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tractile.functions import geometry, text
from tractile.operators import counts
from tractile.operators.counts import RECORDED_YEARS
from tractile.operators.merging import prefilter_existing_rows
from tractile.sources.inputs import InputTables
from tractile.sources.table import Table
from tractile.streaming.feed import process_available_batches, open_input_stream
from tractile.workspace import new_scratch_path


def stream_filing_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Append court records to ``output/records``, dropping exact duplicates but keeping corrections.

    Duplicates can arrive arbitrarily late, so batches are deduplicated against the table itself; streaming
    state would grow just as large. Duplicates have the same ``received_at``, so each batch is compared
    only with the existing records in its own date range.
    """
    output = output or new_scratch_path(spark, "stream_filing_dedup")
    table = Table(spark, f"{output}/records")

    def write_batch(records: DataFrame, batch_id: int | None) -> None:
        # Parquet keeps statistics for dates but not for Spark's timestamps, so add a date column for data skipping.
        records_with_date = records.withColumn(
            "received_on", text.utc_date("received_at")
        )
        new_records = records_with_date.distinct()
        if table.exists():
            min_date, max_date = records_with_date.selectExpr(
                "min(received_on)", "max(received_on)"
            ).first()
            existing_records = table.read().filter(
                col("received_on").between(min_date, max_date)
            )
            is_duplicate = expr(
                " AND ".join(
                    f"new.{name} <=> stored.{name}" for name in records.columns
                )
            )
            new_records = new_records.alias("new").join(
                existing_records.alias("stored"), is_duplicate, "left_anti"
            )
        table.append(new_records, batch_id)

    process_available_batches(
        counts.with_coordinates(
            open_input_stream(
                InputTables(spark, data_dir), "eviction_cases", output, feed
            )
        ),
        write_batch,
        output,
    )
    return table.read().drop("received_on")


def stream_building_episodes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: str | None = None,
    years: range = RECORDED_YEARS,
    max_gap_days: int = 90,
) -> DataFrame:
    """Sessionize each point's filings into ``output/episodes``, splitting on gaps longer than ``max_gap_days``.

    Episodes store their daily counts, so a late record can extend an episode or merge two. Each batch
    recomputes only the buildings it contains, and a building has at most one entry per day.
    """
    output = output or new_scratch_path(spark, "stream_building_episodes")
    table = Table(spark, f"{output}/episodes", key=["x", "y"])
    window_spec = "PARTITION BY x, y ORDER BY day"

    def write_batch(filings: DataFrame, batch_id: int | None) -> None:
        daily_counts = filings.groupBy("x", "y", "day").agg(expr("count(*) AS n"))
        if table.exists():
            batch_keys, existing_episodes = prefilter_existing_rows(
                table, filings.select(*table.key).distinct()
            )
            affected_episodes = existing_episodes.join(
                batch_keys, table.key, "left_semi"
            )
            daily_counts = daily_counts.union(
                affected_episodes.selectExpr("x", "y", "inline(days)")
            )
        episodes = (
            daily_counts.selectExpr(
                "*",
                f"datediff(day, lag(day) OVER ({window_spec})) > {max_gap_days} AS after_gap",
            )
            .selectExpr("*", f"count_if(after_gap) OVER ({window_spec}) AS episode")
            .groupBy("x", "y", "episode", "day")
            .agg(expr("sum(n) AS n"))
            .groupBy("x", "y", "episode")
            .agg(
                expr("min(day) AS first_date"),
                expr("max(day) AS last_date"),
                expr("int(count(*)) AS n_days"),
                expr("sum(n) AS n_filings"),
                expr("collect_list(struct(day, n)) AS days"),
            )
        )
        table.upsert(episodes.drop("episode"), batch_id)

    records = counts.with_coordinates(
        open_input_stream(InputTables(spark, data_dir), "eviction_cases", output, feed)
    )
    filings = records.filter(text.in_years("filing_date", years)).filter(
        geometry.is_valid_point()
    )
    process_available_batches(
        filings.selectExpr("x", "y", "filing_date AS day"), write_batch, output
    )
    return table.read().drop("days")
