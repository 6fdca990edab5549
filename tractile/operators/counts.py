"""Count filings by area and year.

A filing is a row with a non-null (possibly blank) address, and it counts toward every area that strictly
contains its point. Rows are not deduplicated. They are pre-aggregated by point before the spatial join, so
each building is looked up once and a placeholder point with millions of rows does not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tractile.functions import geometry, text
from tractile.operators.point_join import ShapeIndex
from tractile.operators.skew import salted_join
from tractile.workspace import materialize, materialize_with_metrics

# Years with published rates, and years with available court records.
REPORTING_YEARS = range(2016, 2024)
RECORDED_YEARS = range(2015, 2024)


def with_coordinates(cases: DataFrame) -> DataFrame:
    """Flatten the address point of court records into ``x`` and ``y``, preserving column order."""
    point_col = "defendant_address_point"
    return cases.selectExpr(
        *(f"{point_col}.*" if name == point_col else name for name in cases.columns)
    )


def filter_geocoded_filings(
    cases: DataFrame, years: range = REPORTING_YEARS
) -> DataFrame:
    """Return records with a non-null address, valid ``x`` and ``y``, and a filing date in ``years``."""
    filings = cases.filter("defendant_address IS NOT NULL").filter(
        text.in_years("filing_date", years)
    )
    return with_coordinates(filings).filter(geometry.is_valid_point())


def count_filings_per_point(
    cases: DataFrame, years: range = REPORTING_YEARS
) -> DataFrame:
    """Return ``x``, ``y`` and ``n_filings`` for each distinct point."""
    return (
        filter_geocoded_filings(cases, years)
        .groupBy("x", "y")
        .agg(expr("count(*) AS n_filings"))
    )


def count_filings_by_year(
    areas: DataFrame, cases: DataFrame, years: range = REPORTING_YEARS, key: str = "gid"
) -> DataFrame:
    """Return ``key`` and ``yearly``, an array with one count per year, for each area that has filings."""
    filings = filter_geocoded_filings(cases, years).selectExpr(
        "x", "y", "year(filing_date) AS year"
    )
    yearly_counts_sql = ", ".join(
        f"count(IF(year = {year}, 1, NULL))" for year in years
    )
    points = filings.groupBy("x", "y").agg(
        expr(f"array({yearly_counts_sql}) AS yearly")
    )
    return (
        ShapeIndex.build(areas, [key])
        .containing(points)
        .groupBy(key)
        .agg(sum_yearly(years))
    )


def sum_yearly(years: range = REPORTING_YEARS) -> Column:
    """Return an aggregate expression that sums ``yearly`` arrays element-wise."""
    return expr(
        f"array({', '.join(f'sum(yearly[{i}])' for i in range(len(years)))}) AS yearly"
    )


def join_yearly_counts(
    areas: DataFrame,
    counts: DataFrame,
    years: range = REPORTING_YEARS,
    key: str = "gid",
) -> DataFrame:
    """Left join ``yearly`` from :func:`count_filings_by_year` to the areas, zero-filling those without filings."""
    zero_filled = expr(f"coalesce(yearly, array_repeat(0L, {len(years)}))")
    return areas.join(counts, key, "left").withColumn("yearly", zero_filled)


def explode_yearly_counts(
    areas: DataFrame, years: range = REPORTING_YEARS
) -> DataFrame:
    """Explode ``yearly`` into one row per ``filing_year`` with its ``n_filings``."""
    exploded = areas.selectExpr(
        "* EXCEPT (yearly)", "posexplode(yearly) AS (filing_year, n_filings)"
    )
    return exploded.withColumn("filing_year", expr(f"filing_year + {years[0]}"))


def build_year_panel(areas: DataFrame, years: range = REPORTING_YEARS) -> DataFrame:
    """Return one row per area and ``filing_year``."""
    return areas.selectExpr(
        "*", f"explode(sequence({years[0]}, {years[-1]})) AS filing_year"
    )


def with_geometry_key(panel: DataFrame) -> DataFrame:
    """Add ``outline``, a hash key shared by identical geometries, or null if ``geom`` is null."""
    return panel.selectExpr(
        "*",
        "IF(geom IS NULL, NULL, concat(xxhash64(1, geom), ':', xxhash64(2, geom))) AS outline",
    )


def join_filings_to_geometries(panel: DataFrame, cases: DataFrame) -> DataFrame:
    """Return ``outline``, ``filing_year``, ``x``, ``y`` and filing count ``n`` for points in the panel's geometries.

    ``panel`` must come from :func:`with_geometry_key`. Geometries are deduplicated so each is indexed once,
    and cases are filtered to the panel's year range.
    """
    geometries, year_bounds = materialize_with_metrics(
        panel.filter("geom IS NOT NULL")
        .groupBy("outline")
        .agg(expr("first(geom) geom"), expr("collect_set(filing_year) years")),
        first=expr("least(greatest(min(array_min(years)), 1), 9999)"),
        last=expr("least(greatest(max(array_max(years)), 1), 9999)"),
    )
    filings = filter_geocoded_filings(
        cases, range(year_bounds["first"], year_bounds["last"] + 1)
    )
    points = filings.groupBy("x", "y", expr("year(filing_date) AS filing_year")).agg(
        expr("count(*) AS n")
    )
    index = ShapeIndex.build(geometries, ["outline", "years"])
    return index.containing(points, where="array_contains(years, filing_year)").drop(
        "years"
    )


def count_panel_filings(panel: DataFrame, cases: DataFrame) -> DataFrame:
    """Replace each panel row's ``geom`` with ``n_filings``, the number of filings inside it in that ``filing_year``.

    Unlike :func:`count_filings_by_year`, this supports panels whose areas or geometries change between years.
    """
    keyed_panel = with_geometry_key(panel)
    join_keys = ["outline", "filing_year"]
    totals = (
        join_filings_to_geometries(keyed_panel, cases)
        .groupBy(*join_keys)
        .agg(expr("sum(n) AS n_filings"))
    )
    joined = salted_join(
        materialize(keyed_panel.drop("geom")), totals, join_keys, "left"
    )
    return joined.select(
        *panel.drop("geom").columns, expr("coalesce(n_filings, 0) AS n_filings")
    )
