"""Jobs that analyze eviction filings by address, building and landlord."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tractile.functions import geometry, text
from tractile.operators import counts, skew
from tractile.operators.counts import RECORDED_YEARS, REPORTING_YEARS
from tractile.operators.point_join import ShapeIndex
from tractile.operators.ranking import with_preceding_total
from tractile.sources.inputs import InputTables
from tractile.sources.table import Table
from tractile.workspace import materialize, new_scratch_path

# 2**14 registers give a standard error of 0.8% on distinct counts.
SKETCH_BITS = 14


def _load_normalized_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load court records with ``x``, ``y`` and an ``address`` normalized for matching."""
    cases = counts.with_coordinates(InputTables(spark, data_dir)["eviction_cases"])
    return cases.withColumn("address", text.normalize_text("defendant_address"))


def address_point_fill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing or invalid coordinates from the most common point for the same address.

    Returns one row per affected address. All records are written to the table ``output``, with imputed
    points filled in and flagged by ``point_recovered``. The geocoder's fallback (0, 0) counts as invalid.
    """
    records = _load_normalized_records(spark, data_dir).withColumn(
        "good", geometry.is_valid_point() & expr("x != 0 OR y != 0")
    )
    address_summary = materialize(
        records.groupBy(
            "address", expr("IF(good, x, NULL) AS x"), expr("IF(good, y, NULL) AS y")
        )
        .agg(expr("count(*) AS n"))
        .groupBy("address")
        .agg(
            expr("sum(IF(x IS NULL AND address IS NOT NULL, n, 0)) AS n_missing"),
            expr("min(IF(x IS NULL, NULL, struct(-n AS fewer, x, y))) AS best"),
            expr("count(x) AS n_candidates"),
        )
        .filter("n_missing > 0")
        .selectExpr(
            "address",
            "n_missing",
            "best.x",
            "best.y",
            "coalesce(-best.fewer, 0) AS n_support",
            "n_candidates",
        )
    )

    # Only the few records that need a point are shuffled; the rest bypass the join.
    imputed_points = address_summary.filter("x IS NOT NULL").selectExpr(
        "address", "x AS new_x", "y AS new_y"
    )
    filled = skew.salted_join(
        records.filter("NOT good"), imputed_points, ["address"], "left"
    )
    filled = records.filter("good").unionByName(filled, allowMissingColumns=True)
    output_df = filled.withColumns(
        {axis: expr(f"coalesce(new_{axis}, {axis})") for axis in "xy"}
    ).selectExpr(
        "* EXCEPT (address, good, new_x, new_y)", "new_x IS NOT NULL AS point_recovered"
    )
    Table(spark, output or new_scratch_path(spark, "address_point_fill")).overwrite(
        output_df
    )
    return address_summary


def serial_filings(
    spark: SparkSession,
    data_dir: str,
    years: range = RECORDED_YEARS,
    within_days: int = 365,
) -> DataFrame:
    """Number the cases at each address and flag those filed within ``within_days`` of the previous case."""
    cases = (
        _load_normalized_records(spark, data_dir)
        .filter(text.in_years("filing_date", years))
        .filter(r"defendant_address RLIKE r'\S'")
        .groupBy("address", "case_id")
        .agg(expr("min(filing_date) AS filing_date"))
    )
    return with_preceding_total(
        cases, ["address"], ["filing_date", "case_id"], carry="filing_date"
    ).selectExpr(
        "address",
        "case_id",
        "filing_date",
        "preceding + 1 AS case_no",
        "datediff(filing_date, previous) AS days_since_previous",
        f"coalesce(days_since_previous <= {within_days}, false) AS is_serial",
    )


def filing_concentration(
    spark: SparkSession, data_dir: str, years: range = REPORTING_YEARS
) -> DataFrame:
    """Compute the share of each block group's filings that comes from its top building and its top plaintiff."""
    inputs = InputTables(spark, data_dir)
    filings = counts.filter_geocoded_filings(inputs["eviction_cases"], years)
    filing_counts = materialize(
        filings.groupBy("x", "y", "plaintiff").agg(expr("count(*) AS n"))
    )
    counts_with_gid = ShapeIndex.build(inputs["block_groups"]).tag(
        filing_counts, "inner"
    )
    return (
        counts_with_gid.withColumn("plaintiff", text.normalize_text("plaintiff"))
        .groupingSets(
            [["gid", "x", "y"], ["gid", "plaintiff"]], "gid", "x", "y", "plaintiff"
        )
        .agg(expr("sum(n) AS n"))
        .groupBy("gid")
        .agg(
            expr("sum(IF(x IS NULL, 0, n)) AS n_filings"),
            expr("count(x) AS n_points"),
            expr("max(IF(x IS NULL, 0, n)) AS at_top_point"),
            expr("count(plaintiff) AS n_plaintiffs"),
            expr(
                "min(IF(plaintiff IS NULL, NULL, struct(-n AS fewer, plaintiff))) AS top"
            ),
        )
        .selectExpr(
            "gid",
            "n_filings",
            "n_points",
            "at_top_point / n_filings AS top_point_share",
            "n_plaintiffs",
            "top.plaintiff AS top_plaintiff",
            "-top.fewer / n_filings AS top_plaintiff_share",
        )
    )


def approx_distinct_addresses(
    spark: SparkSession, data_dir: str, years: range = REPORTING_YEARS
) -> DataFrame:
    """Estimate the number of distinct addresses with filings, per court and year and in total.

    One HyperLogLog sketch is built per court and year, and the totals merge those sketches.
    """
    sketches = (
        _load_normalized_records(spark, data_dir)
        .filter(text.in_years("filing_date", years))
        .groupBy(
            expr("coalesce(court_county, 'unknown') AS court"),
            expr("string(year(filing_date)) AS year"),
        )
        .agg(
            expr("count(address) AS n"),
            expr(f"hll_sketch_agg(address, {SKETCH_BITS}) AS sketch"),
        )
        .filter("n > 0")
    )
    cube_keys_sql = "stack(4, court, year, court, 'all', 'all', year, 'all', 'all') AS (court_county, filing_year)"
    return (
        sketches.selectExpr("n", "sketch", cube_keys_sql)
        .groupBy("court_county", "filing_year")
        .agg(
            expr("sum(n) AS n_filings"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_addresses"),
        )
    )


def approx_heavy_points(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find points that account for at least ``min_share`` of all records, such as geocoder fallbacks and placeholders.

    A sketch selects a bounded set of heavy-hitter candidates, and only those are then counted, so the
    millions of other points are never shuffled.
    """
    # Adding zero turns -0.0 into 0.0, so that equal points have equal hashes.
    points = _load_normalized_records(spark, data_dir).selectExpr(
        "x + 0D AS x", "y + 0D AS y"
    )
    points = points.filter("abs(x) < double('inf') AND abs(y) < double('inf')")
    hash_counts, total_rows = skew.estimate_frequent_hashes(
        points, "xxhash64(x, y)", top=round(2 / min_share)
    )
    candidate_hashes = [
        f"{key}L" for key, n in hash_counts.items() if n >= total_rows * min_share / 2
    ]
    return (
        points.filter(f"xxhash64(x, y) IN ({', '.join(candidate_hashes) or 'NULL'})")
        .groupBy("x", "y")
        .agg(expr("count(*) AS est_rows"), expr(f"{total_rows}L AS n_total"))
        .filter(f"try_divide(est_rows, n_total) >= {min_share!r}D")
    )
