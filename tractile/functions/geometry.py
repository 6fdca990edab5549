"""Measurements and simple transformations of points and shapes.

A point is ``struct<x, y>`` in degrees. A shape is an array of polygons, each an array of closed
rings with the shell first. Rings may have either orientation, and a null shape returns null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

POINT_TYPE = "struct<x:double,y:double>"
SHAPE_TYPE = f"array<array<array<{POINT_TYPE}>>>"
BOUNDS = ("xmin", "ymin", "xmax", "ymax")

EARTH_RADIUS_M = 6371008.8
# Grid size in degrees for snapping exported geometries, about ten centimetres.
EXPORT_GRID = 0.000001


def is_valid_point(point: str | None = None) -> Column:
    """Check that a point column (default: columns ``x`` and ``y``) is a valid lon/lat. Never returns null."""
    prefix = f"{point}." if point else ""
    return expr(f"coalesce(abs({prefix}x) <= 180 AND abs({prefix}y) <= 90, false)")


def n_polygons(geom: str = "geom") -> Column:
    return expr(f"array_size({geom})")


def n_rings(geom: str = "geom") -> Column:
    return expr(f"aggregate({geom}, 0, (n, polygon) -> n + size(polygon))")


def n_holes(geom: str = "geom") -> Column:
    return expr(f"aggregate({geom}, 0, (n, polygon) -> n + size(polygon) - 1)")


def n_vertices(geom: str = "geom") -> Column:
    """Count vertices, including the closing vertex of each ring."""
    return expr(f"aggregate(flatten({geom}), 0, (n, ring) -> n + size(ring))")


def bounds(geom: str = "geom") -> dict[str, Column]:
    """Return a shape's bounding box as the columns ``xmin``, ``ymin``, ``xmax`` and ``ymax``."""
    return {
        name: expr(f"array_{name[1:]}(flatten(flatten({geom})).{name[0]})")
        for name in BOUNDS
    }


def aggregate_bounds() -> list[Column]:
    """Return aggregate expressions that merge the :func:`bounds` columns into one bounding box per group."""
    return [expr(f"{name[1:]}({name}) AS {name}") for name in BOUNDS]


def _twice_ring_area_sql(ring: str, zero: str = "0D") -> str:
    """Build the shoelace sum relative to the first vertex, to keep precision for small shapes far from the origin."""
    return f"""IF(size({ring}) < 4, {zero}, aggregate(sequence(1, size({ring}) - 2), {zero},
        (total, i) -> total + ({ring}[i].x - {ring}[0].x) * ({ring}[i + 1].y - {ring}[i - 1].y)))"""


def _area_sql(geom: str) -> str:
    ring_areas = f"transform(polygon, (ring, k) -> IF(k = 0, 0.5D, -0.5D) * abs({_twice_ring_area_sql('ring')}))"
    return f"aggregate(flatten(transform({geom}, polygon -> {ring_areas})), 0D, (total, part) -> total + part)"


def _map_vertices_sql(geom: str, x: str, y: str) -> str:
    vertices = f"transform(ring, v -> named_struct('x', {x}, 'y', {y}))"
    return f"transform({geom}, polygon -> transform(polygon, ring -> {vertices}))"


def map_vertices(geom: str, x: str, y: str) -> Column:
    """Transform every vertex using the SQL expressions ``x`` and ``y``, which refer to the vertex as ``v``."""
    return expr(_map_vertices_sql(geom, x, y))


def area(geom: str = "geom") -> Column:
    """Compute the total planar area in square degrees, excluding holes."""
    return expr(_area_sql(geom))


def area_km2(geom: str = "geom") -> Column:
    """Compute the area in square kilometres, using the cylindrical equal-area projection."""
    projected = _map_vertices_sql(geom, "radians(v.x - ring[0].x)", "sin(radians(v.y))")
    return expr(f"{(EARTH_RADIUS_M / 1000) ** 2!r}D * {_area_sql(projected)}")


def perimeter(geom: str = "geom") -> Column:
    """Compute the total planar length of all rings, in degrees."""
    edge_length = "hypot(ring[i].x - ring[i - 1].x, ring[i].y - ring[i - 1].y)"
    running_length = f"aggregate(sequence(1, size(ring) - 1), before, (total, i) -> total + {edge_length})"
    return expr(f"aggregate(flatten({geom}), 0D, (before, ring) -> {running_length})")


def centroid(geom: str = "geom") -> Column:
    """Compute the planar centroid as a point. It may lie outside the shape."""
    # Fan-triangulate each ring from its first vertex; (px, py) is the previous vertex.
    cross_product = "(s.px * v.y - s.py * v.x)"
    moments = f"""aggregate(
        transform(ring, v -> named_struct('x', v.x - ring[0].x, 'y', v.y - ring[0].y)),
        named_struct('a', 0D, 'x', 0D, 'y', 0D, 'px', 0D, 'py', 0D),
        (s, v) -> named_struct(
            'a', s.a + {cross_product}, 'x', s.x + {cross_product} * (s.px + v.x), 'y', s.y + {cross_product} * (s.py + v.y),
            'px', v.x, 'py', v.y),
        s -> named_struct(
            'sign', signum(s.a) * IF(k = 0, 1D, -1D), 'a', s.a,
            'x', s.x / 3 + s.a * (ring[0].x - {geom}[0][0][0].x),
            'y', s.y / 3 + s.a * (ring[0].y - {geom}[0][0][0].y)))"""
    return expr(
        f"""aggregate(
        flatten(transform({geom}, polygon -> transform(polygon, (ring, k) -> {moments}))),
        named_struct('a', 0D, 'x', 0D, 'y', 0D),
        (s, m) -> named_struct('a', s.a + m.sign * m.a, 'x', s.x + m.sign * m.x, 'y', s.y + m.sign * m.y),
        s -> IF(s.a = 0, NULL,
            named_struct('x', {geom}[0][0][0].x + s.x / s.a, 'y', {geom}[0][0][0].y + s.y / s.a)))"""
    )


def round_coordinates(geom: str = "geom", decimals: int = 9) -> Column:
    """Round every coordinate without dropping any vertices."""
    return map_vertices(
        geom, *(f"rint(v.{axis} * 1e{decimals}) / 1e{decimals}" for axis in "xy")
    )


def snapped(geom: str = "geom", grid: float = EXPORT_GRID) -> Column:
    """Snap a shape to a grid and drop degenerate rings.

    Ties round toward positive infinity. Consecutive duplicate vertices and zero-area rings are removed;
    dropping a shell also drops its holes. The area check is exact because it uses integer grid units.
    """
    scale = f"{1 / grid:.15g}D"
    quantized = _map_vertices_sql(
        geom, *(f"floor(v.{axis} * {scale} + 0.5D)" for axis in "xy")
    )
    deduplicated = (
        "filter(ring, (v, i) -> i = 0 OR v.x != ring[i - 1].x OR v.y != ring[i - 1].y)"
    )
    rescaled = f"transform({deduplicated}, v -> named_struct('x', v.x / {scale}, 'y', v.y / {scale}))"
    rings = f"transform(polygon, ring -> IF({_twice_ring_area_sql('ring', '0L')} = 0, NULL, {rescaled}))"
    polygons = f"filter(transform({quantized}, polygon -> {rings}), polygon -> polygon[0] IS NOT NULL)"
    return expr(
        f"transform({polygons}, polygon -> filter(polygon, ring -> ring IS NOT NULL))"
    )


_IS_MISORIENTED_SQL = f"{_twice_ring_area_sql('ring')} * IF(k = 0, 1, -1) < 0"


def orient_rings(geom: str = "geom") -> Column:
    """Orient shells counter-clockwise and holes clockwise, as required by RFC 7946."""
    rings = f"transform(polygon, (ring, k) -> IF({_IS_MISORIENTED_SQL}, reverse(ring), ring))"
    return expr(f"transform({geom}, polygon -> {rings})")


def count_misoriented_rings(geom: str = "geom") -> Column:
    """Count the rings that :func:`orient_rings` would reverse."""
    misoriented_rings = f"filter(polygon, (ring, k) -> {_IS_MISORIENTED_SQL})"
    return expr(f"aggregate({geom}, 0, (n, polygon) -> n + size({misoriented_rings}))")


def z_order(x: str, y: str) -> Column:
    """Compute a global Z-order (Morton) code, a sort key that preserves spatial locality."""
    # Parsing the binary digits as base four inserts a zero between bits, so x and y can be interleaved.
    x_bits, y_bits = (
        f"bigint(conv(bin(floor(({value} + 256) * 1048576)), 4, 10))"
        for value in (x, y)
    )
    return expr(f"IF(abs({x}) <= 180 AND abs({y}) <= 90, {x_bits} * 2 + {y_bits}, -1)")
