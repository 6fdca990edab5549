"""Serialize geometries, points and features to GeoJSON strings (RFC 7946)."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tractile.functions.text import quoted


def _coordinates_sql(polygon: str) -> str:
    return f"transform({polygon}, ring -> transform(ring, v -> array(v.x, v.y)))"


def _geometry(geometry_type: str, coordinates: str) -> str:
    return f"""concat('{{"type":"{geometry_type}","coordinates":', to_json({coordinates}), '}}')"""


def shape_to_geojson(geom: str = "geom", unwrap_single: bool = False) -> Column:
    """Serialize a MultiPolygon with unchanged coordinates. With ``unwrap_single``, emit a Polygon if it has one part."""
    multipolygon_sql = _geometry(
        "MultiPolygon", f"transform({geom}, polygon -> {_coordinates_sql('polygon')})"
    )
    if not unwrap_single:
        return expr(multipolygon_sql)
    polygon_sql = _geometry("Polygon", _coordinates_sql(f"{geom}[0]"))
    return expr(f"IF(size({geom}) = 1, {polygon_sql}, {multipolygon_sql})")


def point_to_geojson(x: str = "x", y: str = "y") -> Column:
    """Serialize a Point rounded to nine decimal places, or return null if either coordinate is null."""
    point_sql = _geometry(
        "Point", f"array(rint({x} * 1e9) / 1e9, rint({y} * 1e9) / 1e9)"
    )
    return expr(f"IF({x} + {y} IS NULL, NULL, {point_sql})")


def record_to_json(fields: Sequence[str] | str) -> Column:
    """Serialize a list of columns, or one struct or map column, to a JSON object, preserving null fields."""
    record_sql = (
        quoted(fields)
        if isinstance(fields, str)
        else f"struct({', '.join(map(quoted, fields))})"
    )
    return expr(f"to_json({record_sql}, map('ignoreNullFields', 'false'))")


def feature_to_geojson(
    feature_id: str, geometry: str, properties: str = "'{}'"
) -> Column:
    """Build a Feature from an ID and JSON strings for its geometry and properties. The geometry may be null."""
    header_sql = f"to_json(named_struct('type', 'Feature', 'id', string({feature_id})))"
    return expr(
        f"""concat(trim(TRAILING '}}' FROM {header_sql}), ',"geometry":', coalesce({geometry}, 'null'),
        ',"properties":', {properties}, '}}')"""
    )
