"""Jobs on the block group adjacency graph. Neighbours share a point and may cross county and state lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tractile.functions import geometry, rates
from tractile.operators import graph
from tractile.operators.counts import REPORTING_YEARS
from tractile.operators.interpolation import interpolate_from_neighbours
from tractile.operators.skew import salted_join
from tractile.operators.zoning import build_zones
from tractile.plans.common import (
    CITY_MIN_PCT,
    load_city_block_groups,
    build_adjacency_edges,
    load_areas_with_renters,
    with_census,
)
from tractile.sources.inputs import InputTables
from tractile.workspace import materialize, materialize_with_metrics

# Two-tailed critical z-score at the 5% significance level.
CRITICAL_Z = 1.96


def _with_node_columns(areas: DataFrame) -> DataFrame:
    """Add the ``node`` ID and ``place``, a Z-order index that preserves spatial locality."""
    first_vertex = (f"get(get(get(geom, 0), 0), 0).{axis}" for axis in "xy")
    return areas.withColumns(
        {"node": expr("gid"), "place": geometry.z_order(*first_vertex)}
    )


def filing_hot_spots(
    spark: SparkSession, data_dir: str, years: range = REPORTING_YEARS
) -> DataFrame:
    """Find statistically significant hot and cold spots in log filing rates (Getis-Ord Gi*)."""
    areas, global_stats = materialize_with_metrics(
        load_areas_with_renters(InputTables(spark, data_dir), years).selectExpr(
            "gid", "rate", "log1p(rate) AS value", "geom"
        ),
        n=expr("count(*)"),
        mean=expr("coalesce(avg(value), 0D)"),
        spread=expr("IF(min(value) < max(value), stddev_pop(value), 0D)"),
    )
    n, mean, stddev = (f"{value!r}D" for value in global_stats.values())

    neighbour_values = graph.symmetrize_edges(build_adjacency_edges(areas)).join(
        areas.selectExpr("gid AS neighbour", "value"), "neighbour"
    )
    return (
        areas.drop("geom")
        .union(neighbour_values.selectExpr("node", "double(NULL)", "value"))
        .groupBy("gid")
        .agg(
            expr("max(rate) AS rate"),
            expr("int(count(*)) AS k"),
            expr("sum(value) AS total"),
        )
        .selectExpr(
            "gid",
            "rate",
            "k",
            f"try_divide(total - k * {mean}, {stddev} * sqrt(try_divide(k * ({n} - k), {n} - 1))) AS z",
            f"CASE WHEN z > {CRITICAL_Z} THEN 'hot' WHEN z < -{CRITICAL_Z} THEN 'cold' ELSE 'none' END AS spot",
        )
    )


def high_rate_regions(
    spark: SparkSession, data_dir: str, years: range = REPORTING_YEARS
) -> DataFrame:
    """Group adjacent block groups with high filing rates into regions, each identified by its smallest gid."""
    high_rate_areas = load_areas_with_renters(
        InputTables(spark, data_dir), years
    ).filter("is_high")
    high_rate_areas = materialize(
        high_rate_areas.selectExpr("gid", "rate", "n", "renter_count", "geom")
    )
    components = graph.connected_components(
        build_adjacency_edges(high_rate_areas)
    ).withColumnRenamed("node", "gid")
    members = high_rate_areas.drop("geom").join(components, "gid", "left")
    members = materialize(
        members.selectExpr("*", "coalesce(component, gid) AS region_id")
    )
    regions = members.groupBy("region_id").agg(
        expr("count(*) AS region_areas"),
        expr("sum(n) AS region_filings"),
        expr("sum(renter_count) AS region_renters"),
    )
    return salted_join(members, regions, ["region_id"]).selectExpr(
        "gid", "rate", *regions.columns
    )


def hops_from_city(
    spark: SparkSession, data_dir: str, min_pct: float = CITY_MIN_PCT
) -> DataFrame:
    """Compute the hop distance from each block group to the nearest city block group."""
    inputs = InputTables(spark, data_dir)
    areas = _with_node_columns(inputs["block_groups"])
    nearest_sources = graph.find_nearest_sources(
        build_adjacency_edges(areas),
        _with_node_columns(load_city_block_groups(inputs, min_pct)),
        areas,
    )
    return areas.join(nearest_sources, "node", "left").selectExpr(
        "gid", "int(hops) AS hops", "source AS city_gid"
    )


def tenure_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing renter shares as the mean of neighbouring block groups, including imputed neighbours."""
    inputs = InputTables(spark, data_dir)
    areas = inputs["block_groups"].filter("geom IS NOT NULL")
    nodes = with_census(inputs, _with_node_columns(areas), how="left")
    nodes = materialize(
        nodes.select("node", "place", rates.renter_share().alias("value"))
    )
    imputed = interpolate_from_neighbours(
        nodes, build_adjacency_edges(areas)
    ).withColumnRenamed("value", "filled")
    return nodes.join(imputed, "node", "left").selectExpr(
        "node AS gid",
        "CASE WHEN value IS NOT NULL THEN 'census' WHEN filled IS NOT NULL THEN 'filled' ELSE 'none' END AS source",
        "coalesce(value, filled) AS renter_share",
    )


def reporting_zones(
    spark: SparkSession, data_dir: str, min_renters: int = 1000
) -> DataFrame:
    """Merge adjacent block groups within a county into small zones with enough renters for stable rates."""
    inputs = InputTables(spark, data_dir)
    areas = inputs["block_groups"].filter("geom IS NOT NULL")
    nodes = with_census(inputs, _with_node_columns(areas), how="left").selectExpr(
        "node",
        "coalesce(renter_count, 0) AS weight",
        "concat(statefp, '/', countyfp) AS region",
        "place",
    )
    return build_zones(nodes, build_adjacency_edges(areas), min_renters).toDF(
        "gid", "renters", "zone_id", "zone_renters"
    )
