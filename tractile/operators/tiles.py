"""Web Mercator tile coordinates and vector tile generation."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from tractile.functions import geometry
from tractile.kernels import mvt, ragged
from tractile.kernels.shapes import Shapes
from tractile.operators.batches import apply_arrow_udf
from tractile.workspace import materialize, spread

# Latitude limit of web maps, and the rendered width of a tile.
MAX_LATITUDE = 85
TILE_SIZE_PIXELS = 256
# Each step splits a piece into at most 4**MAX_ZOOM_STEP child pieces.
MAX_ZOOM_STEP = 3

TILE_KEY = ("zoom", "tile_x", "tile_y")
# Layer name and first property name for each geometry type.
_LAYERS = {mvt.POLYGON: ("areas", "gid"), mvt.POINT: ("small_areas", "n_areas")}
_IS_VISIBLE_SQL = f"area * pow(4, zoom) * {TILE_SIZE_PIXELS**2} >= 1"


def mercator_x_sql(x: str) -> str:
    """Return SQL that projects a longitude to Web Mercator, normalized from 0 (west) to 1 (east)."""
    return f"(({x} + 180) / 360)"


def mercator_y_sql(y: str) -> str:
    """Return SQL that projects a latitude to Web Mercator, normalized from 0 (north) to 1 (south)."""
    return f"((1 - asinh(tan(radians(greatest(least({y}, {MAX_LATITUDE}), -{MAX_LATITUDE})))) / pi()) / 2)"


def build_vector_tiles(
    areas: DataFrame,
    zooms: Sequence[int],
    amounts: Sequence[str],
    rates: Mapping[str, str],
) -> DataFrame:
    """Return ``zoom``, ``tile_x``, ``tile_y``, ``n_polygons``, ``n_dots`` and the encoded ``tile`` for non-empty tiles.

    ``areas`` has ``gid``, ``geom`` and the integer columns ``amounts``; ``rates`` maps names to SQL expressions
    over those. An area is written to the 'areas' layer of every tile it intersects. At zoom levels where it
    is smaller than a pixel, it is instead aggregated into that pixel's point in the 'small_areas' layer,
    which preserves totals and keeps tiles from holding much more than they can display.
    """
    non_empty = spread(areas.filter("size(geom) > 0"), "gid")
    projected = non_empty.withColumn(
        "geom",
        geometry.map_vertices("geom", mercator_x_sql("v.x"), mercator_y_sql("v.y")),
    )
    projected = materialize(
        projected.withColumns({**geometry.bounds(), "area": geometry.area()})
    )
    areas_by_zoom = projected.selectExpr(
        "*", f"explode(array({', '.join(map(str, zooms))})) AS zoom"
    )
    properties_sql = ", ".join([*amounts, *rates.values()])
    point_features = _build_point_features(
        areas_by_zoom.selectExpr("*", "shiftleft(1L, zoom) AS n_tiles").filter(
            f"NOT ({_IS_VISIBLE_SQL})"
        ),
        amounts,
        properties_sql,
    )
    pieces = _build_tile_pieces(
        projected.select("gid", "area", *amounts, "geom"), zooms
    )
    features = _build_polygon_features(
        pieces.filter(_IS_VISIBLE_SQL), properties_sql
    ).union(point_features)

    def encode_tile(features: list[dict]) -> bytes:
        encoded = b""
        for geom_type, (layer_name, first_property) in _LAYERS.items():
            if layer_features := [
                (feature["commands"], feature["figures"])
                for feature in features
                if feature["kind"] == geom_type
            ]:
                encoded += mvt.encode_layer(
                    layer_name,
                    geom_type,
                    [first_property, *amounts, *rates],
                    layer_features,
                )
        return encoded

    def encode_batch(tiles: pa.Array) -> pa.Array:
        return pa.array([encode_tile(tile.as_py()) for tile in tiles], pa.binary())

    return (
        spread(features, *TILE_KEY)
        .groupBy(*TILE_KEY)
        .agg(
            expr(f"count_if(kind = {mvt.POLYGON}) AS n_polygons"),
            expr(f"count_if(kind = {mvt.POINT}) AS n_dots"),
            expr("sort_array(collect_list(struct(kind, figures, commands))) AS tile"),
        )
        .withColumn("tile", apply_arrow_udf(encode_batch, "binary", "tile"))
    )


def _clipped(geom: pa.Array, factor: pa.Array, corner: pa.Array) -> pa.Array:
    shapes = Shapes.from_arrow(geom)
    row_ids = ragged.owners(shapes.vertex_offsets())
    tile_points = (
        shapes.points * ragged.numbers(factor)[row_ids]
        - ragged.struct_to_points(corner)[row_ids] * mvt.EXTENT
    )
    return mvt.clip_to_tile(shapes._replace(points=tile_points)).to_arrow()


def _split_into_child_tiles(pieces: DataFrame, zoom_step: int) -> DataFrame:
    """Split each piece across its child tiles, ``zoom_step`` zoom levels deeper."""
    factor = 2**zoom_step
    children = spread(pieces, "gid", *TILE_KEY).withColumns(geometry.bounds())
    for axis in "xy":
        min_tile_sql = f"floor(({axis}min * {factor} - {mvt.BUFFER}) / {mvt.EXTENT})"
        max_tile_sql = f"floor(({axis}max * {factor} + {mvt.BUFFER}) / {mvt.EXTENT})"
        children = children.selectExpr(
            "*", f"explode(sequence(0, {factor - 1})) AS {axis}"
        )
        children = children.filter(f"{axis} BETWEEN {min_tile_sql} AND {max_tile_sql}")
    clipped = apply_arrow_udf(
        _clipped,
        geometry.SHAPE_TYPE,
        "geom",
        lit(factor),
        struct("x", "y"),
        filtered=True,
    )
    child_columns = {
        "zoom": col("zoom") + zoom_step,
        "tile_x": expr(f"tile_x * {factor} + x"),
        "tile_y": expr(f"tile_y * {factor} + y"),
        "geom": expr(
            "transform(filter(clipped, p -> size(p[0]) > 2), p -> filter(p, ring -> size(ring) > 2))"
        ),
    }
    return (
        children.withColumn("clipped", clipped)
        .withColumns(child_columns)
        .select(*pieces.columns)
        .filter("size(geom) > 0")
    )


def _build_tile_pieces(projected: DataFrame, zooms: Sequence[int]) -> DataFrame:
    """Return one row per shape and tile at ``zooms``, with the clipped ``geom`` as open rings in tile coordinates.

    Pieces are clipped from those of a coarser zoom level, so a full geometry is never replicated to all its tiles.
    """
    open_rings_sql = "transform(geom, polygon -> transform(polygon, ring -> slice(ring, 2, size(ring))))"
    root_tile_geom = geometry.map_vertices(
        open_rings_sql, f"v.x * {mvt.EXTENT}", f"v.y * {mvt.EXTENT}"
    )
    pieces_by_zoom = {
        0: projected.withColumns(
            {"geom": root_tile_geom} | dict.fromkeys(TILE_KEY, lit(0))
        )
    }
    for parent_zoom, zoom in pairwise(
        sorted({*zooms, *range(0, max(zooms), MAX_ZOOM_STEP)})
    ):
        pieces_by_zoom[zoom] = materialize(
            _split_into_child_tiles(pieces_by_zoom[parent_zoom], zoom - parent_zoom)
        )
    return reduce(DataFrame.union, (pieces_by_zoom[zoom] for zoom in zooms))


def _polygon_commands(geom: pa.Array) -> pa.Array:
    return mvt.encode_polygon_commands(Shapes.from_arrow(geom))


def _build_polygon_features(pieces: DataFrame, properties_sql: str) -> DataFrame:
    return (
        pieces.withColumn(
            "commands",
            apply_arrow_udf(_polygon_commands, "binary", "geom", filtered=True),
        )
        .filter("length(commands) > 0")
        .selectExpr(
            *TILE_KEY,
            f"{mvt.POLYGON} AS kind",
            f"array(gid, {properties_sql}) AS figures",
            "commands",
        )
    )


def _point_commands(x: pa.Array, y: pa.Array) -> pa.Array:
    return pa.array(map(mvt.point_commands, x.to_pylist(), y.to_pylist()), pa.binary())


def _build_point_features(
    areas_by_zoom: DataFrame, amounts: Sequence[str], properties_sql: str
) -> DataFrame:
    pixel_coords = (
        expr(
            f"floor(({axis}min + {axis}max) / 2 * n_tiles * {TILE_SIZE_PIXELS}) AS pixel_{axis}"
        )
        for axis in "xy"
    )
    pixel_centre = (
        expr(
            f"int((pixel_{axis} % {TILE_SIZE_PIXELS} + 0.5) * {mvt.EXTENT // TILE_SIZE_PIXELS})"
        )
        for axis in "xy"
    )
    tile_coords = (
        f"int(pixel_{axis} DIV {TILE_SIZE_PIXELS}) AS tile_{axis}" for axis in "xy"
    )
    return (
        areas_by_zoom.groupBy("zoom", *pixel_coords)
        .agg(
            expr("count(*) AS n_areas"),
            *(expr(f"sum({name}) AS {name}") for name in amounts),
        )
        .withColumn(
            "commands", apply_arrow_udf(_point_commands, "binary", *pixel_centre)
        )
        .selectExpr(
            "zoom",
            *tile_coords,
            f"{mvt.POINT} AS kind",
            f"array(n_areas, {properties_sql}) AS figures",
            "commands",
        )
    )
