"""Spatial join and crosswalk jobs that map areas to other areas and filings to areas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tractile.functions import geometry, text
from tractile.operators import counts, proximity, shape_join
from tractile.operators.counts import REPORTING_YEARS
from tractile.operators.point_join import ShapeIndex
from tractile.plans.common import (
    CITY_MIN_PCT,
    HOUSING_COLUMNS,
    METRO_COUNTY,
    load_city_block_groups,
    load_county_block_groups,
    with_census,
)
from tractile.sources.inputs import InputTables
from tractile.sources.table import Table
from tractile.workspace import materialize, new_scratch_path

# Block group area shares that differ by at most this tolerance are treated as tied.
SHARE_TIE_TOLERANCE = 0.000000001


def contains_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each court record to every block group that strictly contains its point."""
    inputs = InputTables(spark, data_dir)
    records = inputs["eviction_cases"].selectExpr(
        "case_id", "filing_date", "defendant_address_point.*"
    )
    return ShapeIndex.build(inputs["block_groups"], ["gid", "geoid"]).tag(records)


def nearest_block_group(
    spark: SparkSession, data_dir: str, radius: float = 0.05
) -> DataFrame:
    """Assign points on a boundary, in a hole or outside the layer to the nearest block group within ``radius`` degrees."""
    inputs = InputTables(spark, data_dir)
    block_groups = inputs["block_groups"]
    index = ShapeIndex.build(block_groups)
    points = (
        inputs["eviction_cases"]
        .selectExpr("defendant_address_point.*")
        .filter(geometry.is_valid_point())
    )
    points = materialize(points.groupBy("x", "y").agg(expr("count(*) AS n_rows")))
    unmatched_points = points.join(
        index.containing(points.select("x", "y")), ["x", "y"], "left_anti"
    )
    return proximity.with_nearest_boundary(
        unmatched_points, block_groups, radius, index.grid
    )


def intersects_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all intersecting block group and ZIP area pairs, including those that only touch at a corner."""
    inputs = InputTables(spark, data_dir)
    block_groups = inputs["block_groups"].selectExpr("gid AS bg_gid", "geoid", "geom")
    zips = inputs["zip_areas"].selectExpr("gid AS zip_gid", "zcta5ce20", "geom")
    pairs = shape_join.find_intersecting_pairs(
        block_groups,
        zips,
        ["bg_gid", "geoid"],
        ["zip_gid", "zcta5ce20"],
        measured=False,
    )
    return pairs.selectExpr("bg_gid", "zip_gid", "geoid", "zcta5ce20")


def compute_district_shares(inputs: InputTables) -> DataFrame:
    """Compute the overlap of each block group (``gid``) with each council district (``district_gid``)."""
    districts = inputs["council_districts"].selectExpr("gid AS district_gid", "geom")
    return shape_join.compute_area_shares(
        inputs["block_groups"], districts, ["gid"], ["district_gid"]
    )


def compute_zip_shares(inputs: InputTables) -> DataFrame:
    """Compute the overlap of each block group (``gid``) with each ZIP area (``zcta5ce20``)."""
    return shape_join.compute_area_shares(
        inputs["block_groups"], inputs["zip_areas"], ["gid"], ["zcta5ce20"]
    )


def intersection_area(
    spark: SparkSession, data_dir: str, min_pct: float = CITY_MIN_PCT
) -> DataFrame:
    """Compute each block group's intersection area with each council district and flag coverage above ``min_pct``."""
    return compute_district_shares(InputTables(spark, data_dir)).selectExpr(
        "gid AS bg_gid",
        "district_gid",
        "shared_area",
        "least(100 * shared_area / left_area, 100D) AS bg_pct",
        "least(100 * shared_area / right_area, 100D) AS district_pct",
        f"{shape_join.coverage_exceeds_sql(min_pct)} AS qualifies",
    )


def overlap_join(
    spark: SparkSession, data_dir: str, min_pct: float = CITY_MIN_PCT
) -> DataFrame:
    """Join each block group to the council districts that cover more than ``min_pct`` percent of its area."""
    inputs = InputTables(spark, data_dir)
    district_columns = ["district_gid", "city", "district_no"]
    districts = inputs["council_districts"].withColumnRenamed("gid", "district_gid")
    pairs = shape_join.find_overlapping_pairs(
        inputs["block_groups"], districts, ["gid", "geoid"], district_columns, min_pct
    )
    return pairs.selectExpr(
        "gid AS bg_gid",
        "geoid",
        *district_columns,
        "100 * (shared_area / left_area) AS bg_pct",
    )


def primary_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each block group to the ZIP area with the largest overlap, breaking ties by lowest ZIP code."""
    inputs = InputTables(spark, data_dir)
    shares = compute_zip_shares(inputs).selectExpr(
        "gid",
        f"IF(share >= max(share) OVER (PARTITION BY gid) - {SHARE_TIE_TOLERANCE}, struct(zcta5ce20, share), NULL) AS leader",
    )
    best_matches = shares.groupBy("gid").agg(
        expr("min(leader) AS leader"), expr("count(*) AS n_zips")
    )
    areas = inputs["block_groups"].select("gid").join(best_matches, "gid", "left")
    return areas.selectExpr("gid", "leader.*", "int(coalesce(n_zips, 0)) AS n_zips")


def district_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each council district's owners, renters and rent by areal interpolation from block groups."""
    inputs = InputTables(spark, data_dir)
    households = with_census(
        inputs, inputs["block_groups"], HOUSING_COLUMNS
    ).selectExpr("gid", *HOUSING_COLUMNS)
    rent_weight_sql = "IF(median_rent IS NULL, NULL, share * renter_count)"
    estimates = (
        compute_district_shares(inputs)
        .join(households, "gid")
        .groupBy(expr("district_gid AS gid"))
        .agg(
            expr("count(*) AS n_areas"),
            expr("sum(share * owner_count) AS est_owners"),
            expr("sum(share * renter_count) AS est_renters"),
            expr(
                f"try_divide(sum({rent_weight_sql} * median_rent), sum({rent_weight_sql})) AS est_rent"
            ),
        )
    )
    count_columns = ["n_areas", "est_owners", "est_renters"]
    districts = (
        inputs["council_districts"]
        .select("gid")
        .join(estimates, "gid", "left")
        .fillna(0, count_columns)
    )
    return districts.selectExpr(
        "gid",
        *count_columns,
        "try_divide(est_renters, est_owners + est_renters) AS renter_share",
        "est_rent",
    )


def block_group_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adjacent block group pairs with their contact type (corner, edge or overlap) and shared length."""
    contact_sql = "CASE WHEN interiors_meet THEN 'overlap' WHEN shared_length > 0 THEN 'edge' ELSE 'corner' END"
    pairs = shape_join.find_neighbouring_pairs(
        InputTables(spark, data_dir)["block_groups"]
    )
    return pairs.selectExpr(
        "gid_a", "gid_b", f"{contact_sql} AS contact", "shared_length"
    )


def area_year_panel(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    county: str = METRO_COUNTY,
    years: range = REPORTING_YEARS,
    min_pct: float = CITY_MIN_PCT,
    state: str | None = None,
) -> DataFrame:
    """Write county and city panels, one row per block group and year, to ``output/county`` and ``output/city``."""
    inputs, output = InputTables(spark, data_dir), output or new_scratch_path(
        spark, "area_year_panel"
    )

    def write_panel(panel_name: str, block_groups: DataFrame) -> DataFrame:
        name_column = text.block_group_name().alias("block_group_name")
        block_groups = block_groups.select(
            expr("string(gid) AS gid"), name_column, "geom"
        )
        table = Table(spark, f"{output}/{panel_name}")
        table.overwrite(counts.build_year_panel(block_groups, years))
        return table.read().select(
            lit(panel_name).alias("panel"),
            "gid",
            "filing_year",
            "block_group_name",
            geometry.n_vertices().alias("n_vertices"),
        )

    county_panel = write_panel(
        "county", load_county_block_groups(inputs, county, state)
    )
    return county_panel.union(
        write_panel("city", load_city_block_groups(inputs, min_pct))
    )
