"""Colour classes and legend values for choropleth maps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tractile.functions import rates
from tractile.operators import counts
from tractile.operators.breaks import compute_class_breaks
from tractile.operators.counts import REPORTING_YEARS
from tractile.operators.ranking import with_preceding_total
from tractile.operators.skew import salted_join
from tractile.plans.common import load_areas_with_renters, with_census
from tractile.sources.inputs import InputTables
from tractile.workspace import materialize, materialize_with_metrics

LEGEND_PERCENTILES = (20, 40, 60, 80, 95)


def choropleth_classes(
    spark: SparkSession,
    data_dir: str,
    years: range = REPORTING_YEARS,
    n_classes: int = 5,
) -> DataFrame:
    """Classify block groups by national filing rate quantile for each year. Equal rates share a class."""
    areas = load_areas_with_renters(InputTables(spark, data_dir), years).selectExpr(
        "gid", "renter_count", "yearly"
    )
    areas, metrics = materialize_with_metrics(areas, n=expr("count(*)"))
    # For counts of this size, a single correctly rounded division preserves the order of the exact fractions.
    yearly_rates = counts.explode_yearly_counts(areas, years).withColumn(
        "filing_rate", expr("100 * n_filings / renter_count")
    )
    keys = ["filing_year", "filing_rate"]
    ranked = with_preceding_total(
        yearly_rates.groupBy(*keys).agg(expr("count(*) AS n")),
        keys[:1],
        keys[1:],
        weight="n",
    )
    return salted_join(yearly_rates, ranked, keys).selectExpr(
        "gid",
        *keys,
        "preceding AS n_below",
        f"int(1 + {n_classes} * preceding DIV {metrics['n'] or 1}) AS rate_class",
    )


def approx_rate_quantiles(
    spark: SparkSession,
    data_dir: str,
    years: range = REPORTING_YEARS,
    percentiles: Sequence[int] = LEGEND_PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of block group filing rates per state and year, with a rank error of at most 0.1%."""
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles_sql = f"percentile_approx(100 * n_filings / renter_count, array({fractions_sql}), 2000)"
    quantile_map_sql = f"map_from_arrays(array({', '.join(map(str, percentiles))}), {quantiles_sql}) AS rates"
    return (
        counts.explode_yearly_counts(
            load_areas_with_renters(InputTables(spark, data_dir), years), years
        )
        .groupBy("statefp", "filing_year")
        .agg(expr("count(*) AS n_areas"), expr(quantile_map_sql))
        .selectExpr("*", "explode(rates) AS (percentile, rate)")
        .selectExpr("statefp", "filing_year", "percentile", "n_areas", "rate")
    )


def natural_breaks(spark: SparkSession, data_dir: str, n_classes: int = 5) -> DataFrame:
    """Classify each state's block groups by natural breaks in renter share."""
    inputs = InputTables(spark, data_dir)
    areas = with_census(inputs, inputs["block_groups"]).withColumn(
        "renter_share", rates.renter_share()
    )
    areas = materialize(
        areas.filter("renter_share IS NOT NULL").selectExpr(
            "gid", "statefp", "renter_share"
        )
    )
    return (
        salted_join(
            areas,
            compute_class_breaks(areas, "statefp", "renter_share", n_classes),
            ["statefp"],
        )
        .selectExpr("*", "posexplode(classes) AS (position, class)")
        .filter("renter_share >= class.low AND renter_share <= class.high")
        .selectExpr(
            *areas.columns,
            "position + 1 AS share_class",
            "class.low AS class_min",
            "class.high AS class_max",
        )
    )
