"""Jobs that prepare data for zoomable web maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tractile.functions import rates
from tractile.operators import counts, tiles
from tractile.operators.census import TENURE_COLUMNS
from tractile.operators.counts import REPORTING_YEARS
from tractile.plans.common import with_census_and_filings
from tractile.sources.files import write_binary_files
from tractile.sources.inputs import InputTables
from tractile.sources.table import Table
from tractile.workspace import materialize, new_scratch_path


def filing_tile_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: range = REPORTING_YEARS,
    zooms: range = range(4, 15),
) -> DataFrame:
    """Write filing counts per web map tile, zoom level and year to the ``output`` table, partitioned by zoom.

    Records are counted only at the maximum zoom level; lower levels are rolled up from those counts.
    """
    max_zoom = max(zooms)
    tile_x = expr(
        f"int(least(floor({2**max_zoom} * {tiles.mercator_x_sql('x')}), {2**max_zoom - 1})) AS tile_x"
    )
    tile_y = expr(f"int(floor({2**max_zoom} * {tiles.mercator_y_sql('y')})) AS tile_y")
    parent_tile_columns = (
        expr(f"shiftright(tile_{axis}, {max_zoom} - zoom) AS tile_{axis}")
        for axis in "xy"
    )
    table = Table(
        spark,
        output or new_scratch_path(spark, "filing_tile_counts"),
        partition_by=["zoom"],
    )
    table.overwrite(
        counts.filter_geocoded_filings(
            InputTables(spark, data_dir)["eviction_cases"], years
        )
        .filter(f"abs(y) <= {tiles.MAX_LATITUDE}")
        .groupBy(tile_x, tile_y, expr("year(filing_date) AS filing_year"))
        .count()
        .selectExpr("*", f"explode(array({', '.join(map(str, zooms))})) AS zoom")
        .groupBy("zoom", *parent_tile_columns, "filing_year")
        .agg(expr("sum(count) AS n_filings"))
    )
    return table.read()


def map_vector_tiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: range = REPORTING_YEARS,
    zooms: range = range(4, 13),
) -> DataFrame:
    """Export the nationwide tenure and eviction map as vector tiles to ``output/<zoom>/<x>/<y>.mvt``.

    Each inhabited block group includes its household counts, renter rate, and yearly filing counts and rates.
    Block groups smaller than a pixel are aggregated per pixel. Returns one row per tile, including its bytes.
    """
    inputs = InputTables(spark, data_dir)
    filing_columns = [f"n_filings_{year}" for year in years]
    areas = with_census_and_filings(inputs, inputs["block_groups"], years).filter(
        rates.is_inhabited()
    )
    areas = areas.selectExpr(
        "gid",
        "geom",
        *TENURE_COLUMNS,
        *(f"yearly[{i}] AS {name}" for i, name in enumerate(filing_columns)),
    )
    derived_columns = {"renter_rate": rates.renter_rate_sql()} | {
        f"filing_rate_{year}": rates.filing_rate_sql(name, places=0)
        for year, name in zip(years, filing_columns)
    }
    vector_tiles = materialize(
        tiles.build_vector_tiles(
            areas, zooms, [*TENURE_COLUMNS, *filing_columns], derived_columns
        )
    )
    files = vector_tiles.selectExpr(
        "concat(zoom, '/', tile_x, '/', tile_y, '.mvt') AS path", "tile AS content"
    )
    write_binary_files(files, output or new_scratch_path(spark, "map_vector_tiles"))
    return vector_tiles.selectExpr("* EXCEPT (tile)", "length(tile) AS n_bytes", "tile")
