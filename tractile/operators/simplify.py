"""Polygon simplification for display, either per shape or across a coverage with shared boundaries.

Every ring keeps at least three of its original vertices in order, valid shapes stay valid, and
each dropped vertex lies within the tolerance of its simplified ring.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, inline, lit

from tractile.functions import geometry
from tractile.kernels import ragged, thinning
from tractile.kernels.edges import find_intersecting_boxes, point_boxes
from tractile.kernels.shapes import Shapes
from tractile.operators.batches import apply_arrow_udf
from tractile.operators.proximity import (
    DISTANCE_TIE_TOLERANCE,
    join_edges_within_radius,
)

# Degrees; about ten metres.
MAP_TOLERANCE = 0.0001


def _thin_each(geom: pa.Array, tolerance: pa.Array) -> pa.Array:
    shapes = Shapes.from_arrow(geom).without_repeats()
    return thinning.simplify_shapes(
        shapes, ragged.numbers(tolerance), thinning.find_anchor_vertices(shapes)
    ).to_arrow()


def simplify(layer: DataFrame, tolerance: float | Column = MAP_TOLERANCE) -> DataFrame:
    """Simplify each ``geom`` independently. This needs no shuffle, but may leave gaps between neighbours."""
    return layer.withColumn(
        "geom",
        apply_arrow_udf(
            _thin_each, geometry.SHAPE_TYPE, "geom", lit(tolerance).cast("double")
        ),
    )


def simplify_coverage(
    layer: DataFrame, tolerance: float = MAP_TOLERANCE, key: str = "gid"
) -> DataFrame:
    """Simplify all shapes in a layer, preserving shared boundaries and introducing no gaps or overlaps.

    Each shape is joined with its junction vertices and with the vertices of other shapes near its
    boundary. Neighbours then have the same constraints on a shared boundary and simplify it identically.
    """
    if tolerance <= 0:
        raise ValueError(f"tolerance must be positive, got {tolerance}")
    nearby_edges = join_edges_within_radius(
        _extract_vertices(layer, tolerance), layer, [key], tolerance * 1.001
    )
    is_endpoint_sql = "(x = e.x1 AND y = e.y1 OR x = e.x2 AND y = e.y2)"
    constraints = (
        nearby_edges.groupBy("x", "y", key)
        .agg(
            expr(f"any({is_endpoint_sql}) AS own"),
            expr(
                f"any(pinned OR distance < {DISTANCE_TIE_TOLERANCE} AND NOT {is_endpoint_sql}) AS pinned"
            ),
        )
        .selectExpr(
            key, "x", "y", "own", "any(pinned) OVER (PARTITION BY x, y) AS pinned"
        )
        .filter("pinned OR NOT own")
        .groupBy(key)
        .agg(
            expr("collect_list(IF(own, struct(x, y), NULL)) AS pins"),
            expr("collect_list(IF(own, NULL, struct(x, y))) AS obstacles"),
        )
    )
    simplified_geom = apply_arrow_udf(
        _thin_between_pins,
        geometry.SHAPE_TYPE,
        "geom",
        lit(tolerance),
        "pins",
        "obstacles",
    )
    return (
        layer.join(constraints.hint("merge"), key, "left")
        .withColumn("geom", simplified_geom)
        .drop("pins", "obstacles")
    )


def _thin_between_pins(
    geom: pa.Array, tolerance: pa.Array, pins: pa.Array, obstacles: pa.Array
) -> pa.Array:
    shapes = Shapes.from_arrow(geom).without_repeats()
    vertices = ragged.owners(shapes.vertex_offsets()), shapes.points
    is_pinned = np.zeros(len(shapes.points), bool)
    is_pinned[
        find_intersecting_boxes(
            point_boxes(*vertices), point_boxes(*_flatten_point_lists(pins))
        )[0]
    ] = True
    # An island and its surrounding hole have no junction, so pin the easternmost vertex, which they share.
    is_unpinned_ring = np.diff(shapes.keep(is_pinned).rings) == 0
    is_pinned[ragged.argmax(shapes.points, shapes.rings)[is_unpinned_ring]] = True
    return thinning.simplify_shapes(
        shapes, ragged.numbers(tolerance), is_pinned, _flatten_point_lists(obstacles)
    ).to_arrow()


def _thin_ring_anchors(geom: pa.Array, tolerance: pa.Array) -> pa.Array:
    shapes = Shapes.from_arrow(geom)
    edges, ring_ids = shapes.edges()
    perimeter = np.bincount(
        ring_ids, np.abs(edges.end - edges.start), len(shapes.rings) - 1
    )
    is_thin = (
        np.abs(shapes.ring_areas())
        <= ragged.numbers(tolerance)[shapes.shape_of_ring()] * perimeter
    )
    anchors = shapes.keep(thinning.find_anchor_vertices(shapes, is_thin))
    return ragged.nest(
        ragged.struct(x=anchors.points.real, y=anchors.points.imag),
        anchors.vertex_offsets(),
    )


def _extract_vertices(layer: DataFrame, tolerance: float) -> DataFrame:
    """Return the layer's distinct vertices, flagging junctions and thin-ring anchors as ``pinned``."""
    anchors = apply_arrow_udf(
        _thin_ring_anchors, f"array<{geometry.POINT_TYPE}>", "geom", lit(tolerance)
    )
    prev_vertex = "ring[pmod(i - 1, size(ring))]"
    next_vertex = "ring[(i + 1) % size(ring)]"
    neighbour_hash = f"xxhash64(least({prev_vertex}, {next_vertex}), greatest({prev_vertex}, {next_vertex}))"
    ring_vertices = (
        layer.selectExpr("explode(flatten(geom)) AS ring")
        .selectExpr("filter(ring, (v, i) -> i > 0 AND v != ring[i - 1]) AS ring")
        .selectExpr(
            f"inline(transform(ring, (v, i) -> named_struct('x', v.x, 'y', v.y, 'route', {neighbour_hash})))"
        )
    )
    return (
        ring_vertices.unionByName(
            layer.select(inline(anchors)), allowMissingColumns=True
        )
        .groupBy("x", "y")
        .agg(expr("any(route IS NULL) OR min(route) != max(route) AS pinned"))
    )


def _flatten_point_lists(point_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    points, offsets = ragged.unnest(point_lists)
    return ragged.owners(offsets), ragged.struct_to_points(points)
