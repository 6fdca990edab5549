"""Data quality audits that explain which records the published figures drop or double-count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tractile.functions import geometry, text
from tractile.operators import census, counts, shape_join
from tractile.operators.counts import REPORTING_YEARS
from tractile.operators.point_join import ShapeIndex, build_point_join_grid
from tractile.plans.common import with_census
from tractile.sources.inputs import InputTables
from tractile.workspace import materialize

# Minimum coverage percentage for a district to count as fully contained in another.
FULL_COVERAGE_PCT = 99.99


def census_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unmatched block groups and census rows that the tract crosswalk join silently drops."""
    inputs = InputTables(spark, data_dir)
    tract_names = inputs["tracts"].selectExpr(*census.TRACT_KEY, "name")
    block_groups = (
        inputs["block_groups"]
        .select(*census.BLOCK_GROUP_KEY)
        .join(tract_names, list(census.TRACT_KEY), "left")
    )
    census_rows = inputs["housing_census"].selectExpr(
        *census.COUNTY_KEY,
        "tract AS name",
        "string(block_group) AS blkgrpce",
        "true AS in_census",
    )
    problem_sql = """CASE WHEN tractce IS NULL THEN 'no_block_group' WHEN name IS NULL THEN 'no_tract'
        WHEN in_census IS NULL THEN 'no_census_row' END AS problem"""
    return (
        block_groups.join(census_rows, [*census.COUNTY_KEY, "name", "blkgrpce"], "full")
        .selectExpr(
            problem_sql,
            *census.COUNTY_KEY,
            "coalesce(tractce, name) AS tract",
            "blkgrpce AS block_group",
        )
        .filter("problem IS NOT NULL")
    )


def filing_loss_audit(
    spark: SparkSession, data_dir: str, years: range = REPORTING_YEARS
) -> DataFrame:
    """Count each court's records by outcome: included in the published rates, or the first exclusion reason."""
    inputs = InputTables(spark, data_dir)
    checks = {
        "in_years": text.in_years("filing_date", years),
        "usable": geometry.is_valid_point(),
    }
    initial_outcome_sql = """CASE WHEN filing_date IS NULL THEN 'no_date' WHEN NOT in_years THEN 'other_year'
        WHEN defendant_address IS NULL THEN 'no_address' WHEN NOT usable THEN 'no_point' ELSE 'outside' END"""
    record_counts = materialize(
        counts.with_coordinates(inputs["eviction_cases"])
        .withColumns(checks)
        .selectExpr(
            "coalesce(court_county, 'unknown') AS court_county",
            f"{initial_outcome_sql} AS outcome",
            *(f"IF(outcome = 'outside', {axis}, NULL) AS {axis}" for axis in "xy"),
        )
        .groupBy("court_county", "outcome", "x", "y")
        .agg(expr("count(*) AS n"))
    )

    # Records that pass the checks default to 'outside', then take the best outcome among matching block groups.
    block_groups = inputs["block_groups"]
    areas = with_census(inputs, block_groups, ["true AS in_census"], "left")
    best_outcome_sql = """CASE WHEN any(NOT on_border AND in_census) THEN 'counted'
        WHEN any(NOT on_border) THEN 'no_census_row' ELSE 'on_border' END AS outcome"""
    count_deltas = (
        ShapeIndex.build(areas, ["in_census"], build_point_join_grid(block_groups))
        .covering(record_counts)
        .groupBy("court_county", "x", "y", "n")
        .agg(expr(best_outcome_sql))
        .selectExpr(
            "court_county", "stack(2, outcome, n, 'outside', -n) AS (outcome, n)"
        )
    )
    return (
        count_deltas.union(record_counts.selectExpr("court_county", "outcome", "n"))
        .groupBy("court_county", "outcome")
        .agg(expr("sum(n) AS n_rows"))
        .filter("n_rows > 0")
        .selectExpr(
            "*", "n_rows / sum(n_rows) OVER (PARTITION BY court_county) AS share"
        )
    )


def geocode_zip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate geocoded points against the ZIP code in their address. Boundary points count as inside."""
    inputs = InputTables(spark, data_dir)
    zips = inputs["zip_areas"]
    points = materialize(
        counts.with_coordinates(inputs["eviction_cases"])
        .groupBy(text.extract_zip_code("defendant_address").alias("zipcode"), "x", "y")
        .agg(expr("count(*) AS n"))
    ).filter("zipcode IS NOT NULL")
    match_counts = (
        ShapeIndex.build(zips, ["zcta5ce20"])
        .covering(points)
        .groupBy("zipcode", "x", "y", "n")
        .agg(expr("any(zcta5ce20 = zipcode) AS agrees"))
        .selectExpr(
            "zipcode", "IF(agrees, n, 0) AS n_agree", "IF(agrees, 0, n) AS n_other_zip"
        )
    )
    record_counts = points.withColumn("usable", geometry.is_valid_point())
    record_counts = record_counts.selectExpr(
        "zipcode", "n AS n_rows", "IF(usable, 0, n) AS n_no_point"
    )
    count_columns = ("n_rows", "n_no_point", "n_agree", "n_other_zip")
    return (
        record_counts.unionByName(match_counts, allowMissingColumns=True)
        .groupBy("zipcode")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns))
        .join(zips.selectExpr("zcta5ce20 AS zipcode", "gid"), "zipcode", "left")
        .selectExpr(
            "zipcode",
            "gid IS NOT NULL AS known",
            *count_columns,
            f"{' - '.join(count_columns)} AS n_outside",
        )
    )


def district_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping or duplicate council districts, which cause filings to be double-counted."""
    overlap_kind_sql = f"""CASE WHEN 100 * shared_area >= {FULL_COVERAGE_PCT}D * larger_area THEN 'duplicate'
        WHEN 100 * shared_area >= {FULL_COVERAGE_PCT}D * smaller_area THEN 'contained' ELSE 'overlap' END AS kind"""
    return (
        shape_join.find_overlaps_with_duplicates(
            InputTables(spark, data_dir)["council_districts"]
        )
        .filter(f"shared_area > {shape_join.SLIVER_SHARE} * smaller_area")
        .selectExpr(
            "gid_a",
            "gid_b",
            "shared_area",
            "100 * (shared_area / smaller_area) AS pct_of_smaller",
            overlap_kind_sql,
        )
    )
