"""Brute-force reference geometry using exact rational arithmetic, implemented independently of the library."""

import math
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, product

import numpy as np


def segments(*rings: list) -> list[tuple]:
    return [
        (a, b) for ring in rings for a, b in zip(ring, ring[1:] + ring[:1]) if a != b
    ]


def get_rings(shape: list) -> list:
    return [ring for polygon in shape for ring in polygon]


def cross(a, b, c) -> Fraction:
    ax, ay, bx, by, cx, cy = map(Fraction, (*a, *b, *c))
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def on_segment(p, a, b) -> bool:
    return (
        all(min(a[k], b[k]) <= p[k] <= max(a[k], b[k]) for k in (0, 1))
        and cross(a, b, p) == 0
    )


def segment_intersection(segment_a, segment_b) -> set:
    """Return the intersection of two segments: an empty set, a single point, or the endpoints of their overlap."""
    (a, b), (c, d) = segment_a, segment_b
    if any(
        max(a[k], b[k]) < min(c[k], d[k]) or max(c[k], d[k]) < min(a[k], b[k])
        for k in (0, 1)
    ):
        return set()
    cross_a, cross_b = cross(c, d, a), cross(c, d, b)
    if cross_a * cross_b < 0 and cross(a, b, c) * cross(a, b, d) < 0:
        return {
            tuple(
                (Fraction(b[k]) * cross_a - Fraction(a[k]) * cross_b)
                / (cross_a - cross_b)
                for k in (0, 1)
            )
        }
    return {p for p in (a, b, c, d) if on_segment(p, a, b) and on_segment(p, c, d)}


def place(point, shape: list) -> str:
    """Classify a point as 'inside', 'border' or 'outside' using a ray-casting point-in-polygon test."""
    edges = segments(*get_rings(shape))
    if any(on_segment(point, *edge) for edge in edges):
        return "border"
    n_crossings = sum(
        (a[1] > point[1]) != (b[1] > point[1])
        and (cross(a, b, point) > 0) == (b[1] > a[1])
        for a, b in edges
    )
    return "inside" if n_crossings % 2 else "outside"


def area_by_enclosing_rings(rings: list) -> Counter:
    """Compute areas keyed by the set of enclosing ring indices, using vertical slab decomposition."""
    edges = [
        (sorted(edge), ring_idx)
        for ring_idx, ring in enumerate(rings)
        for edge in segments(ring)
    ]
    slab_bounds = {
        Fraction(p[0])
        for (e, _), (f, _) in combinations(edges, 2)
        for p in segment_intersection(e, f)
    }
    areas = Counter()
    for west, east in pairwise(sorted(slab_bounds)):
        mid_x, enclosing = (west + east) / 2, frozenset()
        crossings = sorted(
            (-cross(a, b, (mid_x, 0)) / (Fraction(b[0]) - Fraction(a[0])), ring_idx)
            for (a, b), ring_idx in edges
            if a[0] < mid_x < b[0]
        )
        for (y_low, ring_idx), (y_high, _) in pairwise(crossings):
            enclosing ^= {ring_idx}
            areas[enclosing] += (y_high - y_low) * (east - west)
    return +areas


def area_by_coverage(*shapes: list) -> Counter:
    """Compute areas keyed by a tuple of per-shape coverage flags. Ring interiors follow the even-odd rule."""
    ring_counter = iter(range(10**9))
    ring_indices = [
        [[next(ring_counter) for _ in polygon] for polygon in shape] for shape in shapes
    ]
    areas = Counter()
    for enclosing, area in area_by_enclosing_rings(
        [ring for shape in shapes for ring in get_rings(shape)]
    ).items():
        areas[
            tuple(
                any(p[0] in enclosing and enclosing.isdisjoint(p[1:]) for p in shape)
                for shape in ring_indices
            )
        ] += area
    return areas


def area(shape: list) -> float:
    """Return the area of a valid shape."""
    signed_rings = (
        (-1 if k else 1, ring) for polygon in shape for k, ring in enumerate(polygon)
    )
    return float(
        sum(
            sign * abs(sum(cross(ring[0], *edge) for edge in segments(ring)))
            for sign, ring in signed_rings
        )
        / 2
    )


def find_ring_intersections(rings_a: list, rings_b: list) -> list[set]:
    return [
        points
        for e, f in product(segments(*rings_a), segments(*rings_b))
        if (points := segment_intersection(e, f))
    ]


def shared_length(shape_a: list, shape_b: list) -> float:
    return sum(
        math.dist(*points)
        for points in find_ring_intersections(get_rings(shape_a), get_rings(shape_b))
        if len(points) == 2
    )


def find_topology_error(shape: list) -> str:
    """Return the first topology error in a shape with closed rings, or 'valid' if there is none."""
    for ring in get_rings(shape):
        edges = segments(ring)
        pairs = combinations(enumerate(edges), 2)
        if len(edges) < 3 or any(
            len(segment_intersection(e, f)) > (j - i in (1, len(edges) - 1))
            for (i, e), (j, f) in pairs
        ):
            return "self_intersection"
    if any(len(polygon) > 1 and _has_bad_hole(polygon) for polygon in shape):
        return "bad_hole"
    if any(
        shared_length([a], [b]) or area_by_coverage([a], [b])[True, True]
        for a, b in combinations(shape, 2)
    ):
        return "polygons_overlap"
    return "valid"


def _has_bad_hole(polygon: list) -> bool:
    touch_edges = set()
    for (i, a), (j, b) in combinations(enumerate(polygon), 2):
        for points in find_ring_intersections([a], [b]):
            if len(points) == 2:
                return True
            touch_edges |= {(i, *points), (j, *points)}
    components = connected_components(touch_edges)
    has_cycle = len(touch_edges) > len(components) - len(
        set(map(id, components.values()))
    )
    return has_cycle or any(
        enclosing and (0 not in enclosing or len(enclosing) > 2)
        for enclosing in area_by_enclosing_rings(polygon)
    )


def connected_components(edges) -> dict:
    """Map each node in an edge list to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        smaller, larger = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    return components


def distances_to_rings(points: list, *rings: list) -> np.ndarray:
    """Return the minimum distance from each point to the rings, computed in double precision."""
    a, b = np.array([edge for ring in rings for edge in pairwise(ring)]).transpose(
        1, 0, 2
    )
    offsets = np.array(points)[:, None] - a
    edge_vectors = b - a
    t = np.clip(
        (offsets * edge_vectors).sum(2) / np.maximum((edge_vectors**2).sum(1), 1e-300),
        0,
        1,
    )
    return np.linalg.norm(offsets - t[..., None] * edge_vectors, axis=2).min(1)


def douglas_peucker(line: list, tolerance: float) -> list:
    """Simplify a line with the standard Douglas-Peucker algorithm, without preserving topology."""
    if len(line) < 3:
        return line
    distances = distances_to_rings(line, [line[0], line[-1]])
    if distances.max() <= tolerance:
        return [line[0], line[-1]]
    split_idx = int(distances.argmax())
    return douglas_peucker(line[: split_idx + 1], tolerance)[:-1] + douglas_peucker(
        line[split_idx:], tolerance
    )


def great_circle_m(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    (x1, y1), (x2, y2) = np.moveaxis(np.radians(a), -1, 0), np.moveaxis(
        np.radians(b), -1, 0
    )
    haversine = (
        np.sin((y2 - y1) / 2) ** 2
        + np.cos(y1) * np.cos(y2) * np.sin((x2 - x1) / 2) ** 2
    )
    return 2 * 6371008.8 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
