"""Douglas-Peucker simplification (1973) with topology preservation (Saalfeld, 1999).

A chord is rejected if any other vertex of the original geometry lies between it and the vertex chain
it replaces. Accepted chords therefore cannot cross, so each is evaluated independently, with the same
result in either direction. Adjacent shapes thus simplify a shared boundary identically.
"""

import numpy as np

from tractile.kernels import ragged
from tractile.kernels.edges import (
    OUTSIDE,
    Edges,
    find_edge_intersections,
    distance,
    find_intersecting_boxes,
    place,
    point_boxes,
)
from tractile.kernels.shapes import Shapes


def find_anchor_vertices(
    shapes: Shapes, selected_rings: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Mark three widely spaced vertices per selected ring, and the endpoints of edges where polygons touch.

    Retaining these prevents rings from collapsing to a line and polygons from gaining a shared edge.
    """
    points = shapes.points
    ring = ragged.owners(shapes.rings)
    first = shapes.rings[:-1]
    second = ragged.argmax(np.abs(points - points[first][ring]), shapes.rings)
    third = ragged.argmax(
        distance(points, points[first][ring], points[second][ring]), shapes.rings
    )
    is_anchor = np.zeros(len(points), bool)
    is_anchor[np.c_[first, second, third][selected_rings]] = True

    edges, edge_ring = shapes.edges()
    multipart_edges = np.flatnonzero(np.diff(shapes.shapes)[edges.row] > 1)
    pairs = find_edge_intersections(edges.take(multipart_edges))
    polygon = ragged.owners(shapes.polygons)[edge_ring[multipart_edges]]
    touching_edges = multipart_edges[
        np.c_[pairs.i, pairs.j][polygon[pairs.i] != polygon[pairs.j]]
    ]
    start = np.flatnonzero(shapes.steps())[touching_edges]
    is_anchor[start] = is_anchor[start + 1] = True
    return is_anchor


def simplify_shapes(
    shapes: Shapes,
    tolerance: np.ndarray,
    pinned: np.ndarray,
    external: tuple | None = None,
) -> Shapes:
    """Simplify each shape within its own tolerance. Shapes must have no repeated vertices.

    ``pinned`` marks the vertices to retain, at least one per ring. ``external`` gives the rows
    and coordinates of other shapes' vertices, which the boundary must not move across either.
    """
    # Rotate each ring to start and end at its first pinned vertex.
    ring = ragged.owners(shapes.rings)
    start = shapes.rings[:-1]
    rotation = ragged.argmax(pinned, shapes.rings) - start
    source_idx = (
        start[ring]
        + (np.arange(len(ring)) + (rotation - start)[ring])
        % (np.diff(shapes.rings) - 1)[ring]
    )
    points = shapes.points[source_idx]
    keep = pinned[source_idx]
    row = shapes.shape_of_ring()[ring]
    obstacles = (
        (row, points)
        if external is None
        else (np.r_[row, external[0]], np.r_[points, external[1]])
    )

    pinned_idx = np.flatnonzero(keep)
    low, high = pinned_idx[:-1], pinned_idx[1:]
    while len(low):
        within_tolerance = []
        while len(low):
            low, high = low[high - low > 1], high[high - low > 1]
            farthest, max_dist = _find_farthest_vertices(points, low, high)
            split = (max_dist > tolerance[row[low]]) | (points[low] == points[high])
            within_tolerance.append(
                [field[~split] for field in (low, farthest, high, max_dist)]
            )
            keep[farthest[split]] = True
            low, high = (
                np.r_[low[split], farthest[split]],
                np.r_[farthest[split], high[split]],
            )
        low, farthest, high, max_dist = (
            np.concatenate(parts) for parts in zip(*within_tolerance)
        )
        split = _find_blocked_chords(points, row[low], low, high, max_dist, *obstacles)
        keep[farthest[split]] = True
        low, high = (
            np.r_[low[split], farthest[split]],
            np.r_[farthest[split], high[split]],
        )

    vertex_mask = shapes.is_ring_end()
    vertex_mask[source_idx[keep]] = True
    simplified = shapes.keep(vertex_mask)
    simplified.points[simplified.rings[1:] - 1] = simplified.points[
        simplified.rings[:-1]
    ]
    return simplified


def _chord_endpoints(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.minimum(points[low], points[high]), np.maximum(points[low], points[high])


def _find_farthest_vertices(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chain's farthest vertex from its chord, and the distance. Ties go to the easternmost vertex."""
    chain, vertex = ragged.expand_ranges(low + 1, high - low - 1)
    dist = distance(
        points[vertex], *(end[chain] for end in _chord_endpoints(points, low, high))
    )
    max_dist = dist[ragged.argmax(dist, ragged.counts_to_offsets(high - low - 1))]
    is_max = dist == max_dist[chain]
    vertex = vertex[is_max]
    return (
        vertex[
            ragged.argmax(
                points[vertex], ragged.owners_to_offsets(chain[is_max], len(low))
            )
        ],
        max_dist,
    )


def _find_blocked_chords(
    points, row, low, high, max_dist, obstacle_row, obstacles
) -> np.ndarray:
    """Return a mask of the chains with another vertex inside or on the loop they form with their chord."""
    a, b = _chord_endpoints(points, low, high)
    radius = max_dist * 1.000001 + 1e-13
    _, west, south, east, north = Edges.between(row, a, b).boxes()
    candidates = np.flatnonzero(np.isin(obstacle_row, row))
    padded = (row, west - radius, south - radius, east + radius, north + radius)
    chain, obstacle_idx = find_intersecting_boxes(
        padded, point_boxes(obstacle_row[candidates], obstacles[candidates])
    )
    obstacle_idx = candidates[obstacle_idx]
    outside_chain = (obstacle_idx < low[chain]) | (obstacle_idx > high[chain])
    chain = chain[outside_chain]
    point = obstacles[obstacle_idx[outside_chain]]
    is_near = (
        (point != a[chain])
        & (point != b[chain])
        & (distance(point, a[chain], b[chain]) <= radius[chain])
    )
    chain, point = chain[is_near], point[is_near]

    blocked = np.zeros(len(low), bool)
    for batch in ragged.batch_slices((high - low)[chain], 1_000_000):
        first = low[chain[batch]]
        last = high[chain[batch]]
        pair, vertex = ragged.expand_ranges(first, last - first + 1)
        loop = Edges.between(
            pair,
            points[vertex],
            points[np.where(vertex == last[pair], first[pair], vertex + 1)],
        )
        blocked[chain[batch][place(point[batch], loop) != OUTSIDE]] = True
    return blocked
