"""Boundary layer storage optimized for bounding box queries.

Rows are partitioned by geographic region and sorted along a Z-order curve, with their bounding boxes
as plain columns. Queries can then prune partitions and skip row groups using min/max statistics.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, when

from tractile.functions import geometry
from tractile.sources.table import Table

WGS84, NAD83 = 4326, 4269
# Columns added to a layer on write.
STORE_COLUMNS = ("store_region", "srid", *geometry.BOUNDS)

_REGION_SIZE_DEGREES = 8
# Partition for shapes that are null or larger than a region. Every query scans it.
_CATCH_ALL_REGION = -1


def to_wgs84(layer: DataFrame) -> DataFrame:
    """Convert a layer with an ``srid`` column to WGS 84, failing on any SRID other than WGS 84 or NAD83.

    The two differ by about a metre, and the standard transformation leaves coordinates unchanged.
    """
    error_sql = "raise_error(concat('Cannot bring SRID ', coalesce(string(srid), 'null'), ' to WGS 84'))"
    return layer.withColumn(
        "srid", expr(f"IF(srid IN ({WGS84}, {NAD83}), {WGS84}, {error_sql})")
    )


def _open_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, partition_by=["store_region"])


def write_layer(layer: DataFrame, path: str) -> None:
    """Write a layer with ``srid`` and bounding box columns, overwriting any existing layer.

    A layer without ``srid`` is assumed to be in WGS 84. Range partitioning reads the input twice,
    first to sample it, so materialize a layer that is expensive to compute.
    """
    layer = (
        to_wgs84(layer)
        if "srid" in layer.columns
        else layer.withColumn("srid", lit(WGS84))
    )
    fits_region = f"greatest(xmax - xmin, ymax - ymin) <= {_REGION_SIZE_DEGREES} AND abs(xmin) <= 180 AND abs(ymin) <= 90"
    region_id = _region_id(
        *(
            expr(f"int(floor({bound} / {_REGION_SIZE_DEGREES}))")
            for bound in ("xmin", "ymin")
        )
    )
    with_region = layer.withColumns(geometry.bounds()).withColumns(
        {
            "store_region": when(expr(fits_region), region_id).otherwise(
                _CATCH_ALL_REGION
            ),
            "_z": geometry.z_order("xmin", "ymin"),
        }
    )
    clustered = (
        with_region.repartitionByRange("store_region", "_z")
        .sortWithinPartitions("store_region", "_z")
        .drop("_z")
    )
    _open_table(layer.sparkSession, path).overwrite(clustered)


def read_layer(
    spark: SparkSession,
    path: str,
    bbox: tuple[float, float, float, float] | None = None,
) -> DataFrame:
    """Read a layer, optionally filtered to rows whose bounding box intersects ``bbox`` (xmin, ymin, xmax, ymax)."""
    layer = _open_table(spark, path).read()
    if bbox is not None:
        west, south, east, north = bbox
        grid_columns = _candidate_region_range(west, east, 180)
        grid_rows = _candidate_region_range(south, north, 90)
        region_ids = [
            _region_id(column, row) for column in grid_columns for row in grid_rows
        ]
        layer = layer.filter(
            f"store_region IN ({', '.join(map(str, [_CATCH_ALL_REGION, *region_ids]))})"
        ).filter(
            (layer.xmin <= east)
            & (layer.xmax >= west)
            & (layer.ymin <= north)
            & (layer.ymax >= south)
        )
    return layer.drop("store_region")


def _region_id(column, row):
    return (column + 50) * 100 + row + 50


def _candidate_region_range(low: float, high: float, limit: int) -> range:
    """Return the region indices along one axis where a shape that overlaps [low, high] can start."""
    first, last = (
        math.floor(min(max(bound, -limit), limit) / _REGION_SIZE_DEGREES)
        for bound in (low, high)
    )
    return range(first - 1, last + 1)
