"""Jobs that measure, generalise or store the geometries of whole layers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from tractile.functions import geojson, geometry
from tractile.operators import overlay, repair
from tractile.operators.census import COUNTY_KEY
from tractile.operators.labels import with_label_point
from tractile.operators.shape_join import SLIVER_SHARE
from tractile.operators.simplify import MAP_TOLERANCE, simplify, simplify_coverage
from tractile.plans.common import load_boundary_layers
from tractile.sources.inputs import InputTables
from tractile.sources.layer_store import read_layer, write_layer
from tractile.sources.table import Table
from tractile.workspace import new_scratch_path, spread

# Simplification tolerance in degrees for each map level.
MAP_LEVELS = {"detail": MAP_TOLERANCE, "overview": 0.01}
# Grid size in degrees for each snapping level.
GRID_LEVELS = {"export": geometry.EXPORT_GRID, "coarse": 0.0001}
# Length of the geoid prefix that identifies each parent geography of a block group, smallest geography first.
GEOID_LENGTHS = {"tract": 11, "county": 5}


def layer_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every geometry in the boundary layers, in degrees and in square kilometres."""
    metrics = {
        "area": geometry.area(),
        "perimeter": geometry.perimeter(),
        "area_km2": geometry.area_km2(),
        "n_polygons": geometry.n_polygons(),
        "n_holes": geometry.n_holes(),
        "n_vertices": geometry.n_vertices(),
    }
    return (
        load_boundary_layers(InputTables(spark, data_dir))
        .withColumns(metrics)
        .drop("geom")
    )


def layer_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid of every geometry in the boundary layers. A centroid may lie outside its geometry."""
    centroids = load_boundary_layers(InputTables(spark, data_dir)).withColumn(
        "centre", geometry.centroid()
    )
    return centroids.selectExpr("layer", "gid", "centre.*")


def layer_reduce_precision(
    spark: SparkSession, data_dir: str, grid: float = geometry.EXPORT_GRID
) -> DataFrame:
    """Snap every boundary layer to a grid, and report how many rings and vertices are dropped."""
    layers = spread(load_boundary_layers(InputTables(spark, data_dir)), "layer", "gid")
    output_cols = {
        "n_polygons": geometry.n_polygons("snapped"),
        "n_rings": geometry.n_rings("snapped"),
        "n_vertices": geometry.n_vertices("snapped"),
        "area": geometry.area("snapped"),
        "n_rings_dropped": geometry.n_rings() - geometry.n_rings("snapped"),
        "n_vertices_dropped": geometry.n_vertices() - geometry.n_vertices("snapped"),
        "geometry": geojson.shape_to_geojson("snapped"),
    }
    return (
        layers.withColumn("snapped", geometry.snapped(grid=grid))
        .withColumns(output_cols)
        .drop("geom", "snapped")
    )


def layer_snap_valid(
    spark: SparkSession, data_dir: str, grid: float | None = None
) -> DataFrame:
    """Snap every boundary layer to the export and coarse grids, or to ``grid``, keeping all geometries valid.

    The outcome is 'snapped' if snapping alone is enough, and 'mended' if the geometry needed repair.
    """
    layers = spread(load_boundary_layers(InputTables(spark, data_dir)), "layer", "gid")

    def snap_at_level(level: str, grid_size: float) -> DataFrame:
        return repair.snap_and_repair(layers, grid_size).select(
            "layer",
            "gid",
            lit(level).alias("level"),
            expr(
                "CASE WHEN mended THEN 'mended' WHEN geom IS NOT NULL THEN 'snapped' END AS outcome"
            ),
            geometry.area().alias("area"),
            geojson.shape_to_geojson().alias("geometry"),
        )

    levels = GRID_LEVELS if grid is None else {"custom": grid}
    return reduce(DataFrame.union, (snap_at_level(*level) for level in levels.items()))


def _summarize_simplified(simplified: DataFrame, keys: Sequence[str]) -> DataFrame:
    return simplified.select(
        *keys,
        geometry.n_rings().alias("n_rings"),
        "n_vertices_before",
        geometry.n_vertices().alias("n_vertices_after"),
        geojson.shape_to_geojson().alias("geometry"),
    )


def layer_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each state and ZIP area geometry independently, for detail and overview maps."""
    levels_sql = ", ".join(
        f"'{level}', {tolerance}D" for level, tolerance in MAP_LEVELS.items()
    )
    shapes = load_boundary_layers(
        InputTables(spark, data_dir), ["state_areas", "zip_areas"]
    )
    shapes = spread(shapes, "layer", "gid").withColumn(
        "n_vertices_before", geometry.n_vertices()
    )
    shapes = shapes.selectExpr(
        "*", f"stack({len(MAP_LEVELS)}, {levels_sql}) AS (level, tolerance)"
    )
    return _summarize_simplified(
        simplify(shapes, col("tolerance")), ["layer", "gid", "level"]
    )


def shared_border_simplify(
    spark: SparkSession, data_dir: str, tolerance: float = MAP_TOLERANCE
) -> DataFrame:
    """Simplify the block group layer as a coverage, keeping shared borders aligned."""
    layer = InputTables(spark, data_dir)["block_groups"].filter("geom IS NOT NULL")
    layer = layer.select(
        "gid", "geom", geometry.n_vertices().alias("n_vertices_before")
    )
    return _summarize_simplified(simplify_coverage(layer, tolerance), ["gid"])


def label_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a label point well inside each block group, since a centroid may fall outside."""
    layer = InputTables(spark, data_dir)["block_groups"].selectExpr(
        "gid", "geoid", "geom"
    )
    return with_label_point(spread(layer, "gid")).drop("geom")


def layer_dissolve(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Dissolve block groups into tracts and counties, and write them to the table ``output``, partitioned by level."""
    unit_exprs = (
        f"left(geoid, {length}) AS {level}" for level, length in GEOID_LENGTHS.items()
    )
    block_groups = (
        InputTables(spark, data_dir)["block_groups"]
        .filter("geom IS NOT NULL")
        .selectExpr("geom", *unit_exprs)
    )
    levels = list(GEOID_LENGTHS)
    dissolved = overlay.dissolve(block_groups, levels, nested=True, count="n_areas")
    # Block groups without a geoid are counted, but their dissolved geometry is set to null.
    updated_cols = {
        "level": lit(levels)[col("level")],
        "geom": expr("IF(code IS NULL, NULL, geom)"),
    }
    table = Table(
        spark,
        output or new_scratch_path(spark, "layer_dissolve"),
        partition_by=["level"],
    )
    table.overwrite(dissolved.withColumns(updated_cols))
    output_cols = {
        "n_polygons": geometry.n_polygons(),
        "area": geometry.area(),
        "perimeter": geometry.perimeter(),
        "geometry": geojson.shape_to_geojson(),
    }
    return table.read().withColumns(output_cols).drop("geom")


def city_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip block groups to the city limits, defined as the union of the council districts."""
    inputs = InputTables(spark, data_dir)
    block_groups = inputs["block_groups"]
    clipped = overlay.clip(block_groups, inputs["council_districts"]).select(
        "gid",
        geometry.area().alias("city_area"),
        geojson.shape_to_geojson().alias("geometry"),
    )
    return (
        clipped.join(
            block_groups.select("gid", geometry.area().alias("area")).hint("merge"),
            "gid",
        )
        .filter(f"coalesce(city_area > {SLIVER_SHARE} * area, false)")
        .selectExpr(
            "gid",
            "city_area",
            "least(100 * city_area / area, 100D) AS city_pct",
            "geometry",
        )
    )


def layer_window_scan(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: Sequence[float] | None = None,
) -> DataFrame:
    """Store the block groups for spatial lookups, then query them by bounding box.

    ``window`` is (xmin, ymin, xmax, ymax). It defaults to the bounds of the county with the most geometries.
    """
    layer = InputTables(spark, data_dir)["block_groups"]
    path = output or new_scratch_path(spark, "block_group_layer")
    write_layer(layer, path)
    if window is None:
        counties = (
            read_layer(spark, path)
            .groupBy(*COUNTY_KEY)
            .agg(expr("count(xmin) AS n"), *geometry.aggregate_bounds())
        )
        top_county_bounds = (
            counties.filter("n > 0")
            .orderBy(desc("n"), *COUNTY_KEY)
            .select(*geometry.BOUNDS)
            .first()
        )
        window = top_county_bounds or (0, 0, 0, 0)
    matches = read_layer(spark, path, tuple(window))
    return matches.select(
        "gid", "geoid", *geometry.BOUNDS, geometry.n_vertices().alias("n_vertices")
    )
