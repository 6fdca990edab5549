"""Polygon union, clipping and repair, implemented as joins, aggregations and windows over edges.

All three operations follow the same stages:

1. Split the geometries on a grid. In each cell, compute the *winding deltas*: the changes along each
   edge in the number of geometries covering its left or right side.
2. Take a running sum of the deltas along each edge. Segments with interior on only one side are boundary.
3. Group the boundary segments by output row and stitch them into rings.

Only the last stage collects an output geometry's edges in one place, and only those on its boundary.
Intersections are computed exactly and rounded once, so rings always close.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tractile.functions import geometry
from tractile.kernels import pieces, ragged, stitching
from tractile.kernels.edges import Edges
from tractile.operators.batches import (
    SMALL_SLICE_BYTES,
    Expansion,
    apply_arrow_udf,
    expand_rows,
)
from tractile.operators.grid import Grid
from tractile.workspace import materialize, spread

EDGES_PER_CELL = 64

_EDGE_COLUMNS = ("x1", "y1", "x2", "y2")
_STEP_SCHEMA = "x1 double, y1 double, x2 double, y2 double, w int, x double, y double, on_left bigint, on_right bigint"
# Packs two layers' counts into one sum: the clipped geometry's deltas are scaled by this factor, the mask's by 1.
_SHAPE_STEP = 2**32


def dissolve(
    layer: DataFrame,
    group_cols: Sequence[str],
    weight: str = "1",
    nested: bool = False,
    count: str | None = None,
) -> DataFrame:
    """Return the union of each group's valid geometries as ``geom``. Parts that touch only at points stay separate.

    With an integer ``weight`` per geometry, the result is the area where the weights of the covering
    geometries sum to more than zero, so negative weights subtract area.

    If ``nested``, ``group_cols`` is a hierarchy from smallest to largest unit, such as tract and county, and each
    unit is a group. The result replaces these columns with ``level`` (the column's index) and ``code`` (its value).

    ``count`` names an extra column for the number of geometries per group. If set, groups with no area are retained.
    """
    grid = Grid.fit(layer, edges_per_cell=EDGES_PER_CELL, uniform=True)
    cell_pieces = grid.cut(
        layer.selectExpr(*group_cols, f"{weight} AS weight", "geom"),
        [*group_cols, "weight"],
        "packed",
    )
    if nested:
        # Shuffle each piece once for all levels, since the smaller units are nested within the largest.
        parent_cols = [group_cols[-1]]
        units_sql = f"posexplode(array({', '.join(group_cols)})) AS (level, code)"
        distinct_pieces = _deduplicate_pieces(
            spread(cell_pieces, *parent_cols, "cell"), group_cols, "weight"
        ).selectExpr("*", units_sql)
        layer = layer.selectExpr(units_sql)
        group_cols = ["level", "code"]
    else:
        parent_cols = []
        distinct_pieces = _deduplicate_pieces(cell_pieces, group_cols, "weight")
    deltas = _compute_winding_deltas(
        _merge_cell_pieces(distinct_pieces, [*parent_cols, *group_cols]).selectExpr(
            "*", "edges AS lines"
        ),
        group_cols,
    )
    # Co-locate edges that start in the same cell, so boundaries are shuffled in chunks rather than edge by edge.
    deltas = spread(deltas.withColumn("cell", grid.cell_of_edge()), *group_cols, "cell")
    boundary = _extract_boundary_edges(deltas, [*group_cols, "cell"], "{} > 0")
    if count is None:
        return _build_polygons(boundary, group_cols)
    # Aggregate the counts together with the edges, because a join would reshuffle the finished geometries.
    edges_and_counts = boundary.unionByName(
        layer.selectExpr(*group_cols, "1 AS n"), allowMissingColumns=True
    )
    return _with_stitched_geometry(
        edges_and_counts, group_cols, F.sum("n").alias(count)
    )


def clip(layer: DataFrame, mask: DataFrame, key: str = "gid") -> DataFrame:
    """Clip each geometry to the union of ``mask``, returning ``key`` and ``geom`` for non-empty results.

    The mask is never dissolved into one geometry: its edge weights are summed per cell.
    """
    grid = Grid.fit(layer, mask, edges_per_cell=EDGES_PER_CELL, uniform=True)
    mask_cells = materialize(
        _merge_cell_pieces(_deduplicate_pieces(grid.cut(mask, [], "packed"), []), [])
    )
    aliased_mask = mask_cells.selectExpr(
        "cell", "edges AS mask_edges", "winding AS mask_winding"
    )
    # A multi-ring geometry is also traced against itself, solely to split its edges where rings touch.
    pairings_sql = f"""inline(array(
        struct(true AS own, 1L AS worth, edges AS lines, mask_edges AS edges, mask_winding AS winding),
        struct(true AS own, 0L AS worth, IF(n_rings > 1, edges, NULL) AS lines, edges, winding),
        struct(false AS own, {_SHAPE_STEP}L AS worth, mask_edges AS lines, edges, winding)))"""
    cell_pieces = grid.cut(
        layer.withColumn("n_rings", geometry.n_rings()), [key, "n_rings"], "packed"
    )
    trace_inputs = cell_pieces.join(aliased_mask.hint("merge"), "cell").selectExpr(
        key, "cell", pairings_sql
    )
    deltas = materialize(
        _compute_winding_deltas(trace_inputs, [key, "own", "worth"])
        .filter("worth > 0 OR x != x1 OR y != y1")
        .selectExpr(
            key,
            "own",
            *_EDGE_COLUMNS,
            "x",
            "y",
            "IF(own AND w < 0, 0, on_left * worth) AS on_left",
            "IF(own AND w > 0, 0, on_right * worth) AS on_right",
        )
    )
    mask_self_deltas = _compute_winding_deltas(
        mask_cells.selectExpr("*", "edges AS lines"), []
    ).drop("w")
    matched_mask_edges = (
        deltas.filter("NOT own").selectExpr(key, "own", *_EDGE_COLUMNS).distinct()
    )
    deltas = deltas.unionByName(
        matched_mask_edges.join(mask_self_deltas.hint("merge"), list(_EDGE_COLUMNS))
    )
    return _build_polygons(
        _extract_boundary_edges(
            deltas, [key, "own"], f"{{}} > IF(own, 0, {_SHAPE_STEP})"
        ),
        [key],
    )


def rebuild_polygons(layer: DataFrame, key: str) -> DataFrame:
    """Repair possibly invalid geometries, returning ``key`` and a valid ``geom`` for those that enclose any area.

    Open rings are closed. A ring's interior follows the even-odd rule, a polygon is its shell minus
    its holes, and a geometry is the union of its polygons. Vertices must have valid coordinates.
    """
    single_rings = (
        layer.selectExpr(key, "posexplode(geom) AS (polygon_no, polygon)")
        .selectExpr(key, "polygon_no", "posexplode(polygon) AS (ring_no, ring)")
        .filter("size(ring) > 2")
        .selectExpr(
            key,
            "polygon_no",
            "ring_no",
            "array(array(array_append(ring, ring[0]))) AS geom",
        )
    )
    ring_keys = [key, "polygon_no", "ring_no"]
    cell_pieces = Grid.fit(
        single_rings, edges_per_cell=EDGES_PER_CELL, uniform=True
    ).cut(single_rings, ring_keys, "packed")
    cell_edges = expr(f"collect_list(edges) OVER (PARTITION BY {key}, cell)")
    distinct_edges = apply_arrow_udf(
        _distinct_lines, "binary", "in_cell", filtered=True
    )
    trace_inputs = cell_pieces.withColumn("in_cell", cell_edges).withColumn(
        "lines", distinct_edges
    )
    deltas = _compute_winding_deltas(trace_inputs, ring_keys).repartition(
        key, *_EDGE_COLUMNS
    )
    deltas = _apply_count_rule(
        deltas, ring_keys, "pmod({}, 2) * IF(ring_no = 0, 1, -1)"
    )
    deltas = _apply_count_rule(deltas, [key, "polygon_no"], "int({} > 0)")
    return _build_polygons(_extract_boundary_edges(deltas, [key], "{} > 0"), [key])


def _distinct_lines(parts: pa.Array) -> pa.Array:
    items, offsets = ragged.unnest(parts)
    row, start, end, weight = Edges.from_arrow(items)
    return (
        Edges(ragged.owners(offsets)[row], start, end, abs(weight))
        .netted()
        .packed(len(parts))
    )


def _net(parts: pa.Array) -> pa.Array:
    items, offsets = ragged.unnest(parts)
    edges = Edges.from_arrow(items.field("edges"))
    weight = edges.weight * ragged.numbers(items.field("weight"))[edges.row]
    return (
        edges._replace(row=ragged.owners(offsets)[edges.row], weight=weight)
        .netted()
        .packed(len(parts))
    )


def _deduplicate_pieces(
    cut: DataFrame, group_cols: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Deduplicate identical pieces, summing their ``weight``, before each cell's pieces are collected."""
    return cut.groupBy(*group_cols, "cell", "edges", "winding").agg(
        expr(f"sum({weight}) AS weight")
    )


def _merge_cell_pieces(
    distinct_pieces: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge to one piece per group and cell, whose winding number is the weighted sum over the group's geometries.

    An edge shared by two adjacent geometries appears once in each direction and cancels out.
    """
    return (
        distinct_pieces.groupBy(*group_cols, "cell")
        .agg(
            expr("collect_list(struct(edges, weight)) AS edges"),
            expr("int(sum(winding * weight)) AS winding"),
        )
        .withColumn("edges", apply_arrow_udf(_net, "binary", "edges", filtered=True))
    )


def _trace(batch: pa.RecordBatch) -> Iterator[Expansion]:
    line, point, left, right = pieces.trace_winding_changes(
        Edges.from_arrow(batch["lines"]), pieces.Pieces.from_arrow(batch)
    )
    edge_cols = dict(zip((*_EDGE_COLUMNS, "w"), line.to_arrow().flatten()))
    # Adding zero normalizes -0.0 to 0.0, so that equal segments are byte-identical.
    yield line.row, edge_cols | {
        "x": point.real + 0.0,
        "y": point.imag + 0.0,
        "on_left": left,
        "on_right": right,
    }


def _compute_winding_deltas(trace_inputs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Compute the winding deltas along the edges in ``lines`` for the piece given by ``edges`` and ``winding``."""
    trace_inputs = trace_inputs.selectExpr(
        *keep, "cell", "lines", "edges", "winding"
    ).filter("length(lines) > 0")
    return expand_rows(trace_inputs, _trace, keep, _STEP_SCHEMA)


def _edge_window_sql(group_cols: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join([*group_cols, *_EDGE_COLUMNS])} ORDER BY y, x * signum(x2 - x1)"


def _running_count_exprs(group_cols: Sequence[str]) -> list[str]:
    window = f"{_edge_window_sql(group_cols)} ROWS UNBOUNDED PRECEDING"
    return [
        f"sum(on_{side}) OVER ({window}) AS {side}_count" for side in ("left", "right")
    ]


def _apply_count_rule(
    deltas: DataFrame, group_cols: Sequence[str], rule: str
) -> DataFrame:
    """Convert deltas of each group's running count into deltas of ``rule``, a SQL template applied to that count."""
    rule_deltas = {
        f"on_{side}": expr(
            f"{rule.format(f'{side}_count')} - {rule.format(f'{side}_count - on_{side}')}"
        )
        for side in ("left", "right")
    }
    return (
        deltas.selectExpr("*", *_running_count_exprs(group_cols))
        .withColumns(rule_deltas)
        .drop("left_count", "right_count")
    )


def _extract_boundary_edges(
    deltas: DataFrame, group_cols: Sequence[str], fill_rule: str
) -> DataFrame:
    """Return the segments with interior on only one side, each as an ``edge`` oriented with the interior on its left."""
    end_exprs = [
        f"coalesce(lead({axis}) OVER ({_edge_window_sql(group_cols)}), {axis}2) AS to_{axis}"
        for axis in "xy"
    ]
    left_inside, right_inside = (
        f"({fill_rule.format(f'{side}_count')})" for side in ("left", "right")
    )
    forward = "named_struct('x1', x, 'y1', y, 'x2', to_x, 'y2', to_y, 'w', 1)"
    backward = "named_struct('x1', to_x, 'y1', to_y, 'x2', x, 'y2', y, 'w', 1)"
    return (
        deltas.selectExpr(
            *group_cols, "x", "y", *_running_count_exprs(group_cols), *end_exprs
        )
        .filter(f"{left_inside} != {right_inside} AND (x != to_x OR y != to_y)")
        .selectExpr(*group_cols, f"IF({left_inside}, {forward}, {backward}) AS edge")
    )


def _stitch(outlines: pa.Array) -> pa.Array:
    return stitching.polygonize(Edges.from_arrow(outlines), len(outlines)).to_arrow()


def _with_stitched_geometry(
    boundary: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    aggregated = boundary.groupBy(*group_cols).agg(
        expr("collect_set(edge) AS outline"), *extra_aggs
    )
    geom = apply_arrow_udf(
        _stitch,
        geometry.SHAPE_TYPE,
        "outline",
        filtered=True,
        slice_bytes=SMALL_SLICE_BYTES,
    )
    return aggregated.withColumn("geom", geom).drop("outline")


def _build_polygons(boundary: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return _with_stitched_geometry(boundary, group_cols).filter("geom IS NOT NULL")
