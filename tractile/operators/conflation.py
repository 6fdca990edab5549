"""Snap the geometries of one layer to the nearby borders of another."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tractile.operators import overlay, proximity, shape_join
from tractile.operators.grid import Grid
from tractile.operators.proximity import EDGE_FRACTION_SQL, join_edges_within_radius
from tractile.workspace import materialize

_RING_KEY = ("gid", "polygon_no", "ring_no")
_SNAP_AGGREGATES = (
    "sum(n_moved) AS n_moved",
    "sum(n_inserted) AS n_inserted",
    "max(max_shift) AS max_shift",
)


def snap_to_borders(
    layer: DataFrame, borders: DataFrame, tolerance: float
) -> DataFrame:
    """Return ``gid`` and the snapped ``geom`` of each shape, with ``n_moved``, ``n_inserted`` and ``max_shift``.

    Each vertex snaps to the nearest vertex of ``borders`` within ``tolerance`` degrees, falling back to the
    nearest point on an edge. Border vertices within tolerance of an edge with a snapped endpoint are inserted
    into it, so the lines coincide along their length. Snapping can make a ring self-intersect, so validate the result.
    """
    grid = Grid.fit(
        layer, borders, edges_per_cell=proximity.EDGES_PER_CELL, uniform=True
    )
    vertices = (
        layer.selectExpr("gid", "posexplode(geom) AS (polygon_no, polygon)")
        .selectExpr("gid", "polygon_no", "posexplode(polygon) AS (ring_no, ring)")
        .selectExpr(*_RING_KEY, "posexplode(ring) AS (position, vertex)")
        .selectExpr(*_RING_KEY, "double(position) AS position", "vertex.*")
    )
    targets = _find_snap_targets(
        vertices.select("x", "y").distinct(), borders, tolerance, grid
    )
    snapped = materialize(
        vertices.join(targets, ["x", "y"], "left").selectExpr(
            *_RING_KEY,
            "position",
            "coalesce(target, struct(x, y)) AS vertex",
            "coalesce(hypot(target.x - x, target.y - y), 0D) AS max_shift",
            "target IS NOT NULL AS on_border",
        )
    )
    all_vertices = snapped.unionByName(
        _find_vertices_to_insert(snapped, borders, tolerance, grid),
        allowMissingColumns=True,
    )
    aggregates = [expr(sql) for sql in _SNAP_AGGREGATES]
    return (
        all_vertices.selectExpr(
            "*", "int(max_shift > 0) AS n_moved", "int(max_shift IS NULL) AS n_inserted"
        )
        .repartition("gid")
        .groupBy(*_RING_KEY)
        .agg(
            expr("sort_array(collect_list(struct(position, vertex))).vertex AS ring"),
            *aggregates,
        )
        .groupBy("gid", "polygon_no")
        .agg(
            expr("sort_array(collect_list(struct(ring_no, ring))).ring AS polygon"),
            *aggregates,
        )
        .groupBy("gid")
        .agg(
            expr(
                "sort_array(collect_list(struct(polygon_no, polygon))).polygon AS geom"
            ),
            *aggregates,
        )
    )


def resolve_slivers(layer: DataFrame, areas: DataFrame, width: float) -> DataFrame:
    """Return ``gid`` and ``geom`` of valid shapes after removing sliver overlaps with ``areas`` and filling sliver gaps.

    The sliver threshold is a tenth of the area of a strip ``width`` degrees wide along the shared border,
    plus ten squares of that width. Anything larger is treated as a real partial overlap and left unchanged.
    """
    areas = areas.selectExpr("gid AS area_gid", "geom")
    threshold_sql = f"least({width!r}D * shared_length + {100 * width**2!r}D, left_area, right_area) / 10"
    weight_sql = f"CASE WHEN shared_area <= {threshold_sql} THEN -2 WHEN right_area - shared_area <= {threshold_sql} THEN 1 END"
    adjustments = (
        shape_join.find_intersecting_pairs(layer, areas, ["gid"], ["area_gid"])
        .filter("interiors_meet AND shared_area < right_area")
        .selectExpr("gid", "area_gid", f"{weight_sql} AS weight")
        .filter("weight IS NOT NULL")
    )
    adjustments = materialize(
        adjustments.join(areas.hint("merge"), "area_gid").select(
            "gid", "geom", "weight"
        )
    )
    affected = layer.join(adjustments, "gid", "left_semi").selectExpr(
        "gid", "geom", "1 AS weight"
    )
    dissolved = overlay.dissolve(affected.union(adjustments), ["gid"], "weight")
    return (
        layer.join(adjustments, "gid", "left_anti")
        .select("gid", "geom")
        .union(dissolved)
    )


def _find_snap_targets(
    points: DataFrame, borders: DataFrame, tolerance: float, grid: Grid
) -> DataFrame:
    """Return the snap ``target`` for each point within ``tolerance`` of a border."""
    endpoint_exprs = (
        f"named_struct('gap', hypot(x - e.x{n}, y - e.y{n}), 'x', e.x{n}, 'y', e.y{n})"
        for n in (1, 2)
    )
    # Add the tolerance so that any vertex within tolerance takes priority over a projection onto an edge.
    projection_sql = f"""named_struct('gap', distance + {tolerance!r}D,
        'x', e.x1 + {EDGE_FRACTION_SQL} * (e.x2 - e.x1), 'y', e.y1 + {EDGE_FRACTION_SQL} * (e.y2 - e.y1))"""
    return (
        join_edges_within_radius(points, borders, [], tolerance, grid)
        .selectExpr("*", f"least({', '.join(endpoint_exprs)}) AS corner")
        .groupBy("x", "y")
        .agg(
            expr(
                f"min(IF(corner.gap < {tolerance!r}D, corner, {projection_sql})) AS best"
            )
        )
        .selectExpr("x", "y", "struct(best.x, best.y) AS target")
    )


def _find_vertices_to_insert(
    snapped: DataFrame, borders: DataFrame, tolerance: float, grid: Grid
) -> DataFrame:
    """Return border vertices within ``tolerance`` of a snapped edge, with their fractional position in its ring."""
    ring_window = f"OVER (PARTITION BY {', '.join(_RING_KEY)} ORDER BY position)"
    # Represent each edge as a degenerate ring so it can be searched as a separate shape.
    edges = (
        snapped.selectExpr(
            "*",
            f"lead(vertex) {ring_window} AS next",
            f"lead(on_border) {ring_window} AS next_on_border",
        )
        .filter("vertex != next AND (on_border OR next_on_border)")
        .selectExpr(
            *_RING_KEY,
            "position",
            "vertex",
            "array(array(array(vertex, next, vertex))) AS geom",
        )
    )
    border_vertices = borders.selectExpr("inline(flatten(flatten(geom)))").distinct()
    offset_sql = f"IF(e.x1 = vertex.x AND e.y1 = vertex.y, {EDGE_FRACTION_SQL}, 1 - {EDGE_FRACTION_SQL})"
    return (
        join_edges_within_radius(
            border_vertices, edges, [*_RING_KEY, "position", "vertex"], tolerance, grid
        )
        .groupBy("gid", "x", "y")
        .agg(
            expr(
                f"min(struct(distance, polygon_no, ring_no, position + {offset_sql} AS position)) AS nearest"
            )
        )
        .filter("nearest.position != floor(nearest.position)")
        .selectExpr(
            "gid",
            "nearest.polygon_no",
            "nearest.ring_no",
            "nearest.position",
            "struct(x, y) AS vertex",
        )
    )
