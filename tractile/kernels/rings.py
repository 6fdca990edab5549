"""Topology validation for the rings of a multipolygon."""

import numpy as np

from tractile.kernels import ragged
from tractile.kernels.edges import (
    EdgeIntersections,
    PerturbedPoints,
    find_edge_intersections,
)
from tractile.kernels.shapes import Shapes


def find_topology_errors(shapes: Shapes) -> np.ndarray:
    """Return the name of each shape's first topology error, or 'valid'. Rings must be closed."""
    edges, ring = shapes.edges(interior_left=True)
    shape_of_ring = shapes.shape_of_ring()
    polygon_of_ring = ragged.owners(shapes.polygons)
    n_edges = np.bincount(ring, minlength=len(shape_of_ring))
    pairs = find_edge_intersections(edges)
    ring_a, ring_b = ring[pairs.i], ring[pairs.j]
    same_ring = ring_a == ring_b
    same_polygon = polygon_of_ring[ring_a] == polygon_of_ring[ring_b]
    consecutive = (pairs.j - pairs.i == 1) | (pairs.j - pairs.i == n_edges[ring_a] - 1)
    crosses_or_overlaps = pairs.crossing() | (pairs.shared_length() > 0)
    touches = ~same_ring & ~crosses_or_overlaps
    touch_points = _touch_points(pairs)

    # Rings that only touch can change sides only at a touch point, so it is enough to test one edge per ring
    # and both directions from each touch point. Beside a valid edge the winding number is 1 inside, 0 outside.
    multi_ring_edges = np.flatnonzero(
        np.bincount(shape_of_ring, minlength=len(shapes.null))[edges.row] > 1
    )
    first_edges = multi_ring_edges[np.diff(ring[multi_ring_edges], prepend=-1) != 0]
    edge = np.concatenate([first_edges, pairs.i[touches], pairs.j[touches]])
    point = np.concatenate(
        [edges.start[first_edges], touch_points[touches], touch_points[touches]]
    )
    toward = np.r_[edges.end[edge], edges.start[edge]]
    expected_winding = np.r_[edges.weight[edge] > 0, edges.weight[edge] < 0]
    edge, point = np.tile(edge, 2), np.tile(point, 2)

    def find_misplaced_rings(group: np.ndarray) -> np.ndarray:
        winding = PerturbedPoints(group[edge], point, toward).winding(
            edges._replace(row=group).take(multi_ring_edges)
        )
        return ring[edge[(winding != expected_winding) & (point != toward)]]

    inner_touch = touches & same_polygon
    rings_by_error = {
        "self_intersection": [
            np.flatnonzero(n_edges < 3),
            ring_a[same_ring & (crosses_or_overlaps | ~consecutive)],
        ],
        "bad_hole": [
            ring_a[same_polygon & crosses_or_overlaps],
            find_misplaced_rings(polygon_of_ring[ring]),
            _rings_on_cycles(
                ring_a[inner_touch],
                ring_b[inner_touch],
                touch_points[inner_touch],
                polygon_of_ring,
            ),
        ],
        "polygons_overlap": [
            ring_a[crosses_or_overlaps],
            find_misplaced_rings(edges.row),
        ],
    }
    shape_ids = np.arange(len(shapes.null))
    error_masks = [
        np.isin(shape_ids, shape_of_ring[np.concatenate(rings)])
        for rings in rings_by_error.values()
    ]
    return np.select(error_masks, list(rings_by_error), "valid")


def _touch_points(pairs: EdgeIntersections) -> np.ndarray:
    """Return the single point shared by each pair of touching edges."""
    collinear = (pairs.a_start == 0) & (pairs.a_end == 0)
    cases = [
        collinear & (pairs.a.end == pairs.b.start),
        pairs.a_start == 0,
        pairs.a_end == 0,
        pairs.b_start == 0,
    ]
    return np.select(
        cases, [pairs.a.end, pairs.a.start, pairs.a.end, pairs.b.start], pairs.b.end
    )


def _rings_on_cycles(
    ring_a: np.ndarray, ring_b: np.ndarray, points: np.ndarray, polygon: np.ndarray
) -> np.ndarray:
    """Return one ring per group of touching rings with a cycle, which disconnects the polygon's interior."""
    n_rings = len(polygon)
    node = (
        np.unique(
            np.c_[polygon[ring_a], points.real, points.imag],
            axis=0,
            return_inverse=True,
        )[1].ravel()
        + n_rings
    )
    ring, node = np.unique(np.c_[np.r_[ring_a, ring_b], np.r_[node, node]], axis=0).T
    component = ragged.label_connected_components(n_rings + len(points), ring, node)
    n_links, n_nodes = (
        np.bincount(labels, minlength=len(component))
        for labels in (component[ring], component)
    )
    return np.flatnonzero((n_links >= n_nodes) & (n_nodes > 0))
