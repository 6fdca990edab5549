"""Filing counts and rates for block groups and for the larger areas built from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tractile.functions import geojson, rates, text
from tractile.operators import counts, shape_join
from tractile.operators.census import COUNTY_KEY, TENURE_COLUMNS
from tractile.operators.counts import REPORTING_YEARS
from tractile.operators.grid import Grid
from tractile.operators.point_join import ShapeIndex
from tractile.operators.skew import salted_join
from tractile.plans.common import (
    CITY_MIN_PCT,
    load_areas_with_renters,
    with_census,
    with_census_and_filings,
)
from tractile.plans.crosswalks import compute_district_shares, compute_zip_shares
from tractile.sources.inputs import InputTables, read_table_or_parquet
from tractile.workspace import materialize

_UNIT_COLUMNS = ("filing_year", "n_areas", "renter_count", "n_filings", "filing_rate")


def tenure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join household counts to all inhabited block groups, and derive the percentage of renters."""
    inputs = InputTables(spark, data_dir)
    return (
        with_census(inputs, inputs["block_groups"])
        .filter(rates.is_inhabited())
        .select(
            "gid",
            "geoid",
            text.block_group_name().alias("short_id"),
            *TENURE_COLUMNS,
            rates.n_households().alias("n_households"),
            rates.renter_rate().alias("renter_rate"),
        )
    )


def area_year_rates(
    spark: SparkSession, data_dir: str, years: range = REPORTING_YEARS
) -> DataFrame:
    """Count filings and derive rates for every block group and year, including zero counts."""
    inputs = InputTables(spark, data_dir)
    panel = counts.explode_yearly_counts(
        with_census_and_filings(inputs, inputs["block_groups"], years, how="left"),
        years,
    )
    panel = panel.selectExpr("gid", "filing_year", "geoid", "n_filings", "renter_count")
    return panel.withColumn("filing_rate", rates.filing_rate())


def area_year_counts(
    spark: SparkSession,
    data_dir: str,
    panel: str | None = None,
    years: range = REPORTING_YEARS,
) -> DataFrame:
    """Count filings for each row of a stored area-year ``panel``, including zero counts.

    The table requires ``gid``, ``filing_year`` and ``geom``, as written by ``area_year_panel``. The default
    panel is every council district in ``years``, with filings counted within the district's own geometry.
    """
    inputs = InputTables(spark, data_dir)
    panel_df = (
        read_table_or_parquet(spark, panel)
        if panel
        else counts.build_year_panel(inputs["council_districts"], years)
    )
    return counts.count_panel_filings(
        panel_df.selectExpr("gid", "filing_year", "* EXCEPT (gid, filing_year)"),
        inputs["eviction_cases"],
    )


def year_metrics_map(
    spark: SparkSession, data_dir: str, years: range = REPORTING_YEARS
) -> DataFrame:
    """Return each block group's filings and whole-number rates as a JSON object keyed by year, for map pop-ups."""
    inputs = InputTables(spark, data_dir)
    areas = with_census_and_filings(inputs, inputs["block_groups"], years, how="left")
    series = areas.withColumn("evictions", rates.yearly_metrics(years))
    return series.select(
        "gid", "geoid", geojson.record_to_json("evictions").alias("evictions")
    )


def filing_year_change(
    spark: SparkSession, data_dir: str, years: range = REPORTING_YEARS
) -> DataFrame:
    """Compute the year-over-year change, three-year moving average and running total of filings per block group."""
    inputs = InputTables(spark, data_dir)
    areas = inputs["block_groups"].filter("geom IS NOT NULL")
    yearly_counts = counts.count_filings_by_year(areas, inputs["eviction_cases"], years)
    series = counts.join_yearly_counts(areas.select("gid"), yearly_counts, years)
    # Each row holds the full series, so prior years are array lookups and need no window function.
    return series.selectExpr("*", "posexplode(yearly) AS (i, n_filings)").selectExpr(
        "gid",
        f"i + {years[0]} AS filing_year",
        "n_filings",
        "n_filings - get(yearly, i - 1) AS change",
        "try_divide(100 * change, get(yearly, i - 1)) AS pct_change",
        "(n_filings + get(yearly, i - 1) + get(yearly, i - 2)) / 3 AS mean_3y",
        "aggregate(slice(yearly, 1, i + 1), 0L, (total, n) -> total + n) AS running_total",
    )


def _unit_aggregates(years: range) -> list[Column]:
    return [
        expr("count(*) AS n_areas"),
        expr("sum(renter_count) AS renter_count"),
        counts.sum_yearly(years),
    ]


def _compute_unit_rates(
    units: DataFrame, keys: Sequence[str], years: range
) -> DataFrame:
    return (
        counts.explode_yearly_counts(units, years)
        .withColumn("filing_rate", rates.filing_rate())
        .selectExpr(*keys, *_UNIT_COLUMNS)
    )


def _load_areas_with_renter_counts(inputs: InputTables, years: range) -> DataFrame:
    areas_with_geom = inputs["block_groups"].filter("geom IS NOT NULL")
    return with_census_and_filings(inputs, areas_with_geom, years).filter(
        "renter_count IS NOT NULL"
    )


def filing_rate_rollup(
    spark: SparkSession, data_dir: str, years: range = REPORTING_YEARS
) -> DataFrame:
    """Roll filings and renters up to tracts, counties, states and the country. Rates are never averaged."""
    areas = _load_areas_with_renter_counts(
        InputTables(spark, data_dir), years
    ).selectExpr(
        "left(geoid, 2) AS state",
        "left(geoid, 5) AS county",
        "left(geoid, 11) AS tract",
        "renter_count",
        "yearly",
    )
    level = expr(
        "array('tract', 'county', 'state', 'all')[bit_count(grouping_id())] AS level"
    )
    units = areas.rollup("state", "county", "tract").agg(
        level, *_unit_aggregates(years)
    )
    return _compute_unit_rates(
        units, ["level", "coalesce(tract, county, state, 'all') AS code"], years
    )


def district_filing_rates(
    spark: SparkSession,
    data_dir: str,
    years: range = REPORTING_YEARS,
    min_pct: float = CITY_MIN_PCT,
) -> DataFrame:
    """Compute yearly filings and rates per council district, counting each member block group in full."""
    inputs = InputTables(spark, data_dir)
    members = compute_district_shares(inputs).filter(
        shape_join.coverage_exceeds_sql(min_pct)
    )
    districts = members.join(
        _load_areas_with_renter_counts(inputs, years), "gid"
    ).groupBy("district_gid")
    return _compute_unit_rates(
        districts.agg(*_unit_aggregates(years)), ["district_gid"], years
    )


def zip_filing_rates(
    spark: SparkSession, data_dir: str, years: range = REPORTING_YEARS
) -> DataFrame:
    """Compute yearly filing rates for ZIP areas, estimating renters by areal interpolation from block groups."""
    inputs = InputTables(spark, data_dir)
    join_key = "zcta5ce20"
    zips = inputs["zip_areas"].filter("geom IS NOT NULL")
    renters = with_census(inputs, inputs["block_groups"]).selectExpr(
        "gid", "renter_count"
    )
    estimates = (
        compute_zip_shares(inputs)
        .join(renters, "gid")
        .groupBy(join_key)
        .agg(expr("sum(share * renter_count) AS renters"))
    )
    yearly_counts = counts.count_filings_by_year(
        zips, inputs["eviction_cases"], years, join_key
    )
    series = counts.join_yearly_counts(
        zips.select(join_key).join(estimates, join_key, "left"),
        yearly_counts,
        years,
        join_key,
    )
    return counts.explode_yearly_counts(series, years).selectExpr(
        join_key,
        "filing_year",
        "n_filings",
        "coalesce(renters, 0D) AS est_renters",
        "coalesce(try_divide(100 * n_filings, renters), 0D) AS filing_rate",
    )


def filings_by_state_month(
    spark: SparkSession, data_dir: str, years: range = REPORTING_YEARS
) -> DataFrame:
    """Count filings and distinct cases per state and month, assigning states with a point-in-polygon join."""
    inputs = InputTables(spark, data_dir)
    filings = counts.filter_geocoded_filings(inputs["eviction_cases"], years)
    filings = filings.selectExpr(
        "x", "y", "case_id", "trunc(filing_date, 'month') AS month_start"
    )
    # States are few and have long boundaries, so a fine grid is cheap and leaves most cells without edges.
    states = inputs["state_areas"]
    index = ShapeIndex.build(
        states, ["stusps"], Grid.fit(states, edges_per_cell=2)
    ).stored()
    return (
        index.containing(filings, salted=True)
        .groupBy("stusps", "month_start")
        .agg(expr("count(*) AS n_filings"), expr("count(DISTINCT case_id) AS n_cases"))
    )


def top_filing_areas(
    spark: SparkSession, data_dir: str, years: range = REPORTING_YEARS, top: int = 10
) -> DataFrame:
    """Rank the block groups with the highest filing rates in every county and year.

    Ties are broken by higher filing count, then lower geoid. Spark keeps only the top rows of each
    partition before the shuffle, so a large county does not end up in a single task.
    """
    rank_sql = """row_number() OVER (PARTITION BY statefp, countyfp, filing_year
        ORDER BY n_filings / renter_count DESC, n_filings DESC, geoid) AS place"""
    return (
        counts.explode_yearly_counts(
            load_areas_with_renters(InputTables(spark, data_dir), years), years
        )
        .filter("n_filings > 0")
        .selectExpr(
            *COUNTY_KEY, "filing_year", rank_sql, "geoid", "n_filings", "renter_count"
        )
        .filter(f"place <= {top}")
        .selectExpr("*", "100 * n_filings / renter_count AS filing_rate")
    )


def shrunken_filing_rates(
    spark: SparkSession, data_dir: str, years: range = REPORTING_YEARS
) -> DataFrame:
    """Smooth the rates of block groups with few renters by shrinking them toward their county's rate.

    The weights are the empirical Bayes moment estimates of Marshall (1991).
    """
    areas = load_areas_with_renters(InputTables(spark, data_dir), years)
    areas = materialize(
        areas.selectExpr(
            "gid", *COUNTY_KEY, "n", f"{len(years)}D * renter_count AS exposure"
        )
    )
    county_stats = (
        areas.groupBy(*COUNTY_KEY)
        .agg(
            expr("sum(n) / sum(exposure) AS mean"),
            expr("sum(n / exposure * n) / sum(exposure) AS mean_square"),
            expr("avg(exposure) AS mean_exposure"),
        )
        .selectExpr(
            *COUNTY_KEY,
            "mean",
            "greatest(0D, mean_square - mean * mean - mean / mean_exposure) AS variance",
        )
    )
    return salted_join(areas, county_stats, COUNTY_KEY).selectExpr(
        "gid",
        "n",
        "100 * (n / exposure) AS raw_rate",
        "100 * mean AS county_rate",
        "IF(variance = 0, 0D, variance / (variance + mean / exposure)) AS weight",
        "county_rate + weight * (raw_rate - county_rate) AS shrunken_rate",
    )
