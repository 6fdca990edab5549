"""Jobs on panel data: area-by-year tables whose membership and boundaries may change between years."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, md5, unhex

from tractile.operators import counts
from tractile.operators.census import TENURE_COLUMNS
from tractile.operators.skew import LookupTable, salted_join
from tractile.plans.eviction_maps import (
    export_points,
    export_records,
    build_panel_records,
)
from tractile.sources.inputs import InputTables, read_table_or_parquet
from tractile.workspace import materialize, new_scratch_path

EXPORTS = {"county": export_points, "city": export_records}


def panel_eviction_exports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    panels: str | None = None,
    state: str | None = None,
    county: str | None = None,
) -> DataFrame:
    """Export the county panel as eviction points and the city panel as records, under ``output/<panel>``.

    Panels are read from the ``area_panels`` input table, or from the two tables that ``area_year_panel``
    wrote to the ``panels`` folder. Filings are counted within each row's own geometry. Census counts come
    from the block group with the same gid, and rows without census counts are dropped.
    """
    inputs, output = InputTables(spark, data_dir), output or new_scratch_path(
        spark, "panel_eviction_exports"
    )
    panel_rows = (
        inputs["area_panels"] if panels is None else _read_panels(spark, panels)
    )
    records = materialize(
        build_panel_records(
            inputs, panel_rows.filter(col("panel").isin(*EXPORTS)), state, county
        )
    )

    def export_panel(panel: str) -> DataFrame:
        exported = EXPORTS[panel](
            records.filter(col("panel") == panel), f"{output}/{panel}"
        )
        casts = {
            "filing_year": expr("int(filing_year)"),
            "filing_rate": expr("CAST(filing_rate AS decimal(18, 2))"),
        }
        return exported.withColumns({"panel": lit(panel), **casts})

    combined = export_panel("county").unionByName(
        export_panel("city"), allowMissingColumns=True
    )
    return combined.select(
        "panel",
        "gid",
        "filing_year",
        "id",
        "geog_name",
        "n_filings",
        "filing_rate",
        *TENURE_COLUMNS,
        "x",
        "y",
    )


def _read_panels(spark: SparkSession, folder: str) -> DataFrame:
    panel_tables = (
        read_table_or_parquet(spark, f"{folder}/{panel}").withColumn(
            "panel", lit(panel)
        )
        for panel in EXPORTS
    )
    return reduce(DataFrame.unionByName, panel_tables)


def _pair_consecutive_years(rows: DataFrame) -> DataFrame:
    """Return each area's ``before`` and ``after`` geometry keys for every pair of consecutive years in its panel."""
    stacked = rows.selectExpr(
        "panel",
        "gid",
        "outline",
        "stack(2, bigint(filing_year), true, filing_year + 1L, false) AS (year, is_after)",
    )
    comparable_years = (
        stacked.groupBy("panel", "year")
        .agg(expr("any(is_after) AND any(NOT is_after) AS both"))
        .filter("both")
    )
    pairs = stacked.filter("outline IS NOT NULL").groupBy("panel", "gid", "year")
    pairs = pairs.agg(
        expr("max(IF(is_after, NULL, outline)) AS before"),
        expr("max(IF(is_after, outline, NULL)) AS after"),
    )
    return LookupTable(comparable_years, ["panel", "year"]).join(pairs, "left_semi")


def _hash_geometry_keys(*key_columns: str) -> dict[str, Column]:
    """Hash geometry keys to 16-byte digests. Full-length keys would dominate the size of each shuffled row."""
    return {name: unhex(md5(name)) for name in key_columns}


def _with_reassigned_filings(
    changed_areas: DataFrame, matched_filings: DataFrame
) -> DataFrame:
    """Add ``gained`` and ``lost``: the year's filings in only the ``after`` or only the ``before`` geometry."""
    change_keys = ["year", "before", "after"]
    signed_geometries = (
        changed_areas.select(change_keys)
        .distinct()
        .selectExpr("*", "stack(2, before, -1, after, 1) AS (outline, sign)")
    )
    signed_filings = salted_join(
        matched_filings.withColumnRenamed("filing_year", "year"),
        signed_geometries,
        ["outline", "year"],
    )
    point_deltas = (
        signed_filings.groupBy(*change_keys, "x", "y")
        .agg(expr("sum(sign * n) AS net"))
        .filter("net != 0")
    )
    reassigned_counts = point_deltas.groupBy(change_keys).agg(
        expr("sum(greatest(net, 0)) AS gained"), expr("sum(greatest(-net, 0)) AS lost")
    )
    return salted_join(changed_areas, reassigned_counts, change_keys, "left")


def _sum_filings_by_geometry(matched_filings: DataFrame) -> DataFrame:
    """Sum filings per ``outline`` and ``year``, for that year (``later``) and the previous year (``earlier``)."""
    stack_sql = "stack(2, bigint(filing_year), 0L, n, filing_year + 1L, n, 0L) AS (year, earlier, later)"
    grouped = matched_filings.selectExpr("outline", stack_sql).groupBy(
        "outline", "year"
    )
    return grouped.agg(expr("sum(earlier) AS earlier"), expr("sum(later) AS later"))


def panel_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate each area's real year-over-year change in filings from panel membership and boundary effects.

    ``n_gained`` and ``n_lost`` count the year's filings in only the new or only the old geometry, so
    ``real_change`` is the change within the old geometry.
    """
    inputs = InputTables(spark, data_dir)
    panel_rows = counts.with_geometry_key(inputs["area_panels"])
    pairs = materialize(
        _pair_consecutive_years(materialize(panel_rows.drop("geom"))).withColumns(
            _hash_geometry_keys("before", "after")
        )
    )

    # Each geometry is also needed for the following year, where it serves as the old boundary.
    geometry_years = panel_rows.selectExpr(
        "outline",
        "geom",
        "explode(array(bigint(filing_year), filing_year + 1L)) AS filing_year",
    )
    geometry_years = geometry_years.withColumns(_hash_geometry_keys("outline"))
    matched_filings = materialize(
        counts.join_filings_to_geometries(geometry_years, inputs["eviction_cases"])
    )

    # Only areas with boundary changes need a point-level comparison. The rest use per-geometry totals.
    has_boundary_change = expr("coalesce(before != after, false)")
    changed_areas = materialize(
        _with_reassigned_filings(pairs.filter(has_boundary_change), matched_filings)
    )
    areas = (
        pairs.filter(~has_boundary_change)
        .unionByName(changed_areas, allowMissingColumns=True)
        .selectExpr(
            "* EXCEPT (before, after)",
            "coalesce(before, after) AS outline",
            "CASE WHEN before IS NULL THEN 'joined' WHEN after IS NULL THEN 'left' ELSE 'stayed' END AS status",
        )
    )
    area_counts = salted_join(
        areas, _sum_filings_by_geometry(matched_filings), ["outline", "year"], "left"
    )
    return area_counts.fillna(0, ["earlier", "later", "gained", "lost"]).selectExpr(
        "panel",
        "gid",
        "int(year) AS filing_year",
        "status",
        "IF(status = 'joined', 0, earlier) AS n_before",
        "IF(status = 'left', 0, later + gained - lost) AS n_after",
        "IF(status = 'joined', later, gained) AS n_gained",
        "IF(status = 'left', later, lost) AS n_lost",
        "IF(status = 'joined', 0, later - earlier) AS real_change",
    )
