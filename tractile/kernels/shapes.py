"""A batch of multipolygons stored as flat arrays, with conversion to and from Arrow."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tractile.kernels import ragged
from tractile.kernels.edges import Edges, PerturbedPoints, cross, orientation


class Shapes(NamedTuple):
    """A flat vertex array, with the offsets that divide it into rings, polygons and shapes."""

    points: np.ndarray
    rings: np.ndarray
    polygons: np.ndarray
    shapes: np.ndarray
    null: np.ndarray

    @classmethod
    def from_arrow(cls, geom: pa.Array) -> "Shapes":
        polygons, shape_offsets = ragged.unnest(geom)
        rings, polygon_offsets = ragged.unnest(polygons)
        vertices, ring_offsets = ragged.unnest(rings)
        is_null = ragged.numbers(geom.is_null())
        return cls(
            ragged.struct_to_points(vertices),
            ring_offsets,
            polygon_offsets,
            shape_offsets,
            is_null,
        )

    @classmethod
    def from_rings(
        cls,
        points: np.ndarray,
        rings: np.ndarray,
        row: np.ndarray,
        n_rows: int,
        shell_sign: int,
    ):
        """Assemble polygons from closed rings that are sorted by ``row``.

        Rings whose signed area matches ``shell_sign`` are shells. Any other ring is a hole of the smallest
        enclosing shell, or a shell itself if there is none. A row without rings is null.
        """
        indices = np.arange(len(rings))
        ungrouped = cls(
            points,
            rings,
            indices,
            ragged.owners_to_offsets(row, n_rows),
            np.zeros(n_rows, bool),
        )
        area = ungrouped.ring_areas() * shell_sign
        edges, ring = ungrouped.edges()
        holes = np.flatnonzero(area <= 0)
        hole_starts = points[rings[holes]]
        toward = hole_starts + 1
        edge_starts = np.flatnonzero(ungrouped.steps())
        has_edges = np.bincount(ring, minlength=len(area))[holes] > 0
        toward[has_edges] = points[
            edge_starts[np.searchsorted(edge_starts, rings[holes[has_edges]])] + 1
        ]
        is_shell_edge = area[ring] > 0
        hole, edge = PerturbedPoints(
            row[holes], hole_starts, toward, -shell_sign
        ).ray_hits(edges.take(is_shell_edge))
        pairs, n_crossings = np.unique(
            holes[hole] * len(indices) + ring[is_shell_edge][edge], return_counts=True
        )
        hole, shell = np.divmod(pairs[n_crossings % 2 == 1], len(indices))
        area_order = np.argsort(area[shell], kind="stable")
        hole, smallest_idx = np.unique(hole[area_order], return_index=True)
        parent = indices[:-1].copy()
        parent[hole] = shell[area_order][smallest_idx]

        is_shell = parent == indices[:-1]
        order = np.lexsort((~is_shell, parent))
        sizes = np.diff(rings)[order]
        polygons = np.append(np.flatnonzero(is_shell[order]), len(order))
        shapes = ragged.owners_to_offsets(row[is_shell], n_rows)
        vertex = ragged.expand_ranges(rings[order], sizes)[1]
        return cls(
            points[vertex],
            ragged.counts_to_offsets(sizes),
            polygons,
            shapes,
            np.diff(shapes) == 0,
        )

    def to_arrow(self) -> pa.Array:
        rings = ragged.nest(
            ragged.struct(x=self.points.real, y=self.points.imag), self.rings
        )
        return ragged.nest(ragged.nest(rings, self.polygons), self.shapes, self.null)

    def vertex_offsets(self) -> np.ndarray:
        """Return the offsets of each shape's vertices."""
        return self.rings[self.polygons[self.shapes]]

    def shape_of_ring(self) -> np.ndarray:
        return ragged.owners(self.polygons[self.shapes])

    def is_shell(self) -> np.ndarray:
        return np.isin(np.arange(len(self.rings) - 1), self.polygons)

    def is_ring_end(self) -> np.ndarray:
        ends = np.zeros(len(self.points) + 1, bool)
        ends[self.rings] = True
        return ends[1:]

    def steps(self) -> np.ndarray:
        """Return a mask of the vertices that differ from the next vertex in their ring."""
        return (self.points != np.roll(self.points, -1)) & ~self.is_ring_end()

    def keep(self, mask: np.ndarray) -> "Shapes":
        """Return the same rings with only the vertices selected by ``mask``."""
        return self._replace(
            points=self.points[mask], rings=ragged.counts_to_offsets(mask)[self.rings]
        )

    def without_repeats(self) -> "Shapes":
        return self.keep(self.steps() | self.is_ring_end())

    def ring_areas(self) -> np.ndarray:
        """Return the signed area of each closed ring, positive if it is counter-clockwise."""
        ring = ragged.owners(self.rings)
        local_points = self.points - self.points[self.rings[ring]]
        return (
            np.bincount(
                ring,
                cross(local_points, np.roll(local_points, -1)),
                len(self.rings) - 1,
            )
            / 2
        )

    def areas(self) -> np.ndarray:
        signed_areas = np.abs(self.ring_areas()) * np.where(self.is_shell(), 1, -1)
        return np.bincount(self.shape_of_ring(), signed_areas, len(self.null))

    def ring_directions(self) -> np.ndarray:
        """Return -1 for clockwise rings, else 1, using an exact orientation test at the easternmost vertex."""
        deduped = self.keep(self.steps())
        has_edges = np.diff(deduped.rings) > 0
        offsets = np.unique(deduped.rings)
        easternmost = ragged.argmax(deduped.points, offsets)
        start, size = offsets[:-1], np.diff(offsets)
        before, vertex, after = (
            deduped.points[start + (easternmost - start + step) % size]
            for step in (-1, 0, 1)
        )
        direction = np.ones(len(has_edges), np.int64)
        direction[has_edges] = np.where(orientation(before, vertex, after) < 0, -1, 1)
        return direction

    def edges(self, interior_left: bool = False) -> tuple[Edges, np.ndarray]:
        """Return the edges of positive length in ring order, grouped by shape, and the ring index of each.

        With ``interior_left`` they are weighted as if shells ran counter-clockwise and holes
        clockwise, so the interior of a valid shape has winding number 1.
        """
        start_idx = np.flatnonzero(self.steps())
        ring = ragged.owners(self.rings)[start_idx]
        edges = Edges.between(
            self.shape_of_ring()[ring],
            self.points[start_idx],
            self.points[start_idx + 1],
        )
        if interior_left:
            ring_sign = self.ring_directions() * np.where(self.is_shell(), 1, -1)
            edges = edges._replace(weight=edges.weight * ring_sign[ring])
        return edges, ring

    def bounds(self) -> tuple[np.ndarray, ...]:
        """Return each shape's bounding box as (west, south, east, north). Every shape must have vertices."""
        starts = self.vertex_offsets()[:-1]
        axes = self.points.real, self.points.imag
        return tuple(
            ufunc.reduceat(axis, starts)
            for ufunc in (np.minimum, np.maximum)
            for axis in axes
        )
