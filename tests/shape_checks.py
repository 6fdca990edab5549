"""Shared test assertions and helpers for generalised geometries."""

import math
from itertools import groupby, pairwise

from tests import exact
from tests.drawing import batch
from tractile.kernels.rings import find_topology_errors


def n_vertices(shape: list) -> int:
    return sum(map(len, exact.get_rings(shape)))


def assert_valid(shapes: list) -> None:
    assert set(find_topology_errors(batch(shapes))) == {"valid"}


def round_to_nine_decimals(shape: list | None) -> list | None:
    return shape and [
        [[(round(x, 9), round(y, 9)) for x, y in ring] for ring in polygon]
        for polygon in shape
    ]


def snap_to_grid(shape: list | None, scale: float = 1e6) -> list | None:
    """Snap a shape to a grid of ``scale`` steps per degree (the export grid by default)."""

    def snap_ring(ring):
        grid_points = [
            point
            for point, _ in groupby(
                tuple(math.floor(v * scale + 0.5) for v in point) for point in ring
            )
        ]
        twice_signed_area = sum(
            a[0] * b[1] - a[1] * b[0] for a, b in pairwise(grid_points)
        )
        return (
            [(x / scale, y / scale) for x, y in grid_points]
            if twice_signed_area
            else None
        )

    polygons = ([snap_ring(ring) for ring in polygon] for polygon in shape or [])
    return shape and [list(filter(None, polygon)) for polygon in polygons if polygon[0]]


def assert_simplified(original: list, simplified: list, tolerance: float) -> None:
    """Assert that each ring retains at least three vertices in order and dropped vertices are within ``tolerance``."""
    assert list(map(len, original)) == list(map(len, simplified))
    for old_ring, new_ring in zip(
        exact.get_rings(original), exact.get_rings(simplified)
    ):
        remaining = iter(old_ring)
        assert (
            new_ring[0] == new_ring[-1]
            and len(set(new_ring)) >= 3
            and all(vertex in remaining for vertex in new_ring[:-1])
        )
        start = old_ring.index(new_ring[0])
        old_ring = old_ring[start:] + old_ring[1 : start + 1]
        position = 0
        for edge in pairwise(new_ring):
            end = old_ring.index(edge[1], position + 1)
            assert (
                end == position + 1
                or exact.distances_to_rings(old_ring[position:end], edge).max()
                <= tolerance
            )
            position = end
