"""Polygonization and snap rounding of unordered boundary edges."""

from fractions import Fraction

import numpy as np

from tractile.kernels import ragged
from tractile.kernels.edges import (
    Edges,
    PerturbedPoints,
    find_edge_intersections,
    cross,
    intersection_point,
    distance,
    find_intersecting_boxes,
    point_boxes,
    orientation,
)
from tractile.kernels.rings import find_topology_errors
from tractile.kernels.shapes import Shapes

# Distances in degrees, from a few double-precision ULPs to a hundredth of a millimetre.
SNAP_TOLERANCES = (1e-13, 1e-12, 1e-11, 1e-10)


def polygonize(boundary: Edges, n_rows: int) -> Shapes:
    """Build one shape per row from edges directed from ``start`` to ``end`` with the interior on the left.

    Where edges are closer than double precision can resolve, rounded intersections may make a boundary invalid.
    Only those boundaries have their nearly coincident edges snapped, using the smallest tolerance that works.
    """
    origin = boundary.start[np.searchsorted(boundary.row, boundary.row)]
    triangle_areas = cross(boundary.start - origin, boundary.end - origin) / 2
    area, scale = (
        np.bincount(boundary.row, terms, n_rows)
        for terms in (triangle_areas, np.abs(triangle_areas))
    )
    shapes = _assemble_shapes(boundary, n_rows)
    for tolerance in SNAP_TOLERANCES:
        invalid = (find_topology_errors(shapes) != "valid") | (
            np.abs(shapes.areas() - area) > 1e-9 * scale
        )
        if not invalid[boundary.row].any():
            break
        parts = boundary.take(~invalid[boundary.row]), _snap_edges(
            boundary.take(invalid[boundary.row]), tolerance
        )
        boundary = Edges(*(np.concatenate(arrays) for arrays in zip(*parts)))
        shapes = _assemble_shapes(boundary, n_rows)
    return shapes


def _snap_edges(boundary: Edges, tolerance: float) -> Edges:
    """Merge vertices and snap edges to vertices within ``tolerance``, then cancel opposite edges."""
    row = np.tile(boundary.row, 2)
    points = np.r_[boundary.start, boundary.end]
    close_pairs = find_intersecting_boxes(
        point_boxes(row, points, tolerance), point_boxes(row, points)
    )
    points = points[ragged.label_connected_components(len(points), *close_pairs)]
    start, end = np.split(points, 2)

    edge, vertex = find_intersecting_boxes(
        Edges.between(boundary.row, start, end).boxes(),
        point_boxes(row, points, tolerance),
    )
    is_near = distance(points[vertex], start[edge], end[edge]) <= tolerance
    noded = _split_edges_at_nodes(
        boundary._replace(start=start, end=end), edge[is_near], points[vertex[is_near]]
    )
    return _orient_edges(
        noded.take(np.repeat(np.arange(len(noded.row)), np.abs(noded.weight)))
    )


def _split_edges_at_nodes(
    boundary: Edges, edge: np.ndarray, nodes: np.ndarray
) -> Edges:
    """Split edges at their nodes and sum the weights of coincident segments. Nodes must include both endpoints."""
    order = np.lexsort(
        (nodes, np.abs(nodes - boundary.start[edge]), nodes == boundary.end[edge], edge)
    )
    edge, nodes = edge[order], nodes[order]
    start_idx = np.flatnonzero((edge[1:] == edge[:-1]) & (nodes[1:] != nodes[:-1]))
    return Edges.between(
        boundary.row[edge[start_idx]], nodes[start_idx], nodes[start_idx + 1]
    ).netted()


def _orient_edges(edges: Edges) -> Edges:
    """Orient each edge so that the greater winding number is on its left."""
    row, start, end, weight = edges
    return Edges(
        row,
        np.where(weight > 0, start, end),
        np.where(weight > 0, end, start),
        np.ones_like(weight),
    )


def snap_round(boundary: Edges, n_rows: int, grid_size: float) -> Shapes:
    """Build valid shapes for the regions with a positive winding number, given closed boundaries on the grid.

    Uses snap rounding (Hobby, 1999). The grid cell around each vertex and crossing is a hot pixel, and
    every edge is routed through the centres of the hot pixels it intersects. No edges cross afterwards.
    """
    edges = Edges.between(
        *_orient_edges(boundary.take(boundary.start != boundary.end))[:3]
    )
    pairs = find_edge_intersections(edges)
    edges_a = pairs.a.take(pairs.crossing())
    edges_b = pairs.b.take(pairs.crossing())
    crossings = (
        np.floor(
            intersection_point(edges_a, edges_b).view(float) / grid_size + 0.5
        ).view(complex)
        * grid_size
    )
    row = np.r_[edges.row, edges.row, edges_a.row]
    centres = np.r_[edges.start, edges.end, crossings]
    edge, hot_pixel = find_intersecting_boxes(edges.boxes(), point_boxes(row, centres))
    # Pixels are half-open: only the first (lower-left) corner is included.
    corners = (
        centres[hot_pixel] + grid_size / 2 * corner
        for corner in (-1 - 1j, 1 - 1j, 1 + 1j, -1 + 1j)
    )
    sides = np.array(
        [orientation(edges.start[edge], edges.end[edge], corner) for corner in corners]
    )
    intersects = (sides[0] == 0) | (sides > 0).any(axis=0) & (sides < 0).any(axis=0)

    noded = _split_edges_at_nodes(
        _orient_edges(edges), edge[intersects], centres[hot_pixel[intersects]]
    )
    left_winding = PerturbedPoints(noded.row, noded.start, noded.end).winding(noded)
    return _assemble_shapes(
        _orient_edges(
            noded.take((left_winding > 0) != (left_winding - noded.weight > 0))
        ),
        n_rows,
    )


def _assemble_shapes(boundary: Edges, n_rows: int) -> Shapes:
    row, start, end, _ = boundary.take(
        np.lexsort((boundary.end, boundary.start, boundary.row))
    )
    # In-degree equals out-degree at every node, so the two sort orders pair incoming with outgoing edges.
    incoming = np.lexsort((end, row))
    next_edge = np.argsort(incoming)
    is_new_node = np.r_[True, (start[1:] != start[:-1]) | (row[1:] != row[:-1])]
    start_node = np.cumsum(is_new_node) - 1
    offsets = np.append(np.flatnonzero(is_new_node), len(row))
    # With several outgoing edges, take the sharpest left turn to stay on the same face.
    for node in np.flatnonzero(np.diff(offsets) > 1):
        outgoing = list(range(offsets[node], offsets[node + 1]))
        for edge in incoming[outgoing]:
            next_edge[edge] = max(
                outgoing,
                key=lambda out: _turn_pseudo_angle(start[edge], end[edge], end[out]),
            )
            outgoing.remove(next_edge[edge])

    loops = _extract_simple_loops(next_edge.tolist(), start_node.tolist())
    vertices = start[[edge for loop in loops for edge in (*loop, loop[0])]]
    ring_offsets = ragged.counts_to_offsets([len(loop) + 1 for loop in loops])
    return Shapes.from_rings(
        vertices, ring_offsets, row[[loop[0] for loop in loops]], n_rows, shell_sign=1
    )


def _turn_pseudo_angle(before: complex, vertex: complex, after: complex) -> Fraction:
    """Return an exact pseudo-angle that increases with the left turn angle at ``vertex``."""
    (ax, ay), (bx, by), (cx, cy) = (
        (Fraction(p.real), Fraction(p.imag)) for p in (before, vertex, after)
    )
    dot = (bx - ax) * (cx - bx) + (by - ay) * (cy - by)
    det = (bx - ax) * (cy - by) - (by - ay) * (cx - bx)
    return (1 - dot / (abs(dot) + abs(det))) * (1 if det >= 0 else -1)


def _extract_simple_loops(
    next_edge: list[int], start_node: list[int]
) -> list[list[int]]:
    """Traverse the edges and extract a loop whenever the current path revisits a node."""
    loops, visited = [], [False] * len(next_edge)
    for edge in range(len(next_edge)):
        path, position = [], {}
        while not visited[edge]:
            visited[edge] = True
            position[start_node[edge]] = len(path)
            path.append(edge)
            edge = next_edge[edge]
            if (loop_start := position.get(start_node[edge])) is not None:
                loops.append(path[loop_start:])
                del path[loop_start:]
                for loop_edge in loops[-1]:
                    del position[start_node[loop_edge]]
    return [loop for loop in loops if len(loop) > 2]
