"""Exact geometric predicates and spatial search for line segments."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tractile.kernels import ragged

# Bound on the relative rounding error of a 2 x 2 determinant of differences (Shewchuk, 1997).
DETERMINANT_ERROR = 3.4e-16

OUTSIDE, INSIDE, ON_BORDER = 0, 1, 2

_EDGE_DTYPE = np.dtype([("start", "<c16"), ("end", "<c16"), ("weight", "<i8")])


class Edges(NamedTuple):
    """Edges grouped by ``row`` and normalized to point north, or east if horizontal.

    ``weight`` is 1 if the edge follows its ring's direction and -1 if it was reversed. It equals
    the winding number on the edge's left minus the winding number on its right.
    """

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    weight: np.ndarray

    @classmethod
    def between(cls, row: np.ndarray, start: np.ndarray, end: np.ndarray) -> "Edges":
        is_reversed = np.where(
            start.imag == end.imag, start.real > end.real, start.imag > end.imag
        )
        return cls(
            row,
            np.where(is_reversed, end, start),
            np.where(is_reversed, start, end),
            1 - 2 * is_reversed,
        )

    @classmethod
    def from_arrow(cls, array: pa.Array) -> "Edges":
        """Deserialize edges from one list of structs, or one :meth:`packed` binary value, per row."""
        if pa.types.is_binary(array.type) or pa.types.is_large_binary(array.type):
            array = array.cast(pa.large_binary())
            offsets = np.frombuffer(
                array.buffers()[1], np.int64, len(array) + 1, 8 * array.offset
            )
            items = np.frombuffer(
                (array.buffers()[2] or b"")[offsets[0] : offsets[-1]], _EDGE_DTYPE
            )
            return cls(
                ragged.owners((offsets - offsets[0]) // _EDGE_DTYPE.itemsize),
                *(items[f] for f in _EDGE_DTYPE.names)
            )
        items, offsets = ragged.unnest(array)
        start = ragged.struct_to_points(items, "x1", "y1")
        end = ragged.struct_to_points(items, "x2", "y2")
        return cls(ragged.owners(offsets), start, end, ragged.numbers(items.field("w")))

    def packed(self, n_rows: int) -> pa.Array:
        """Serialize to one binary value per row, which Spark transfers much faster than structs. Rows must be sorted."""
        items = np.rec.fromarrays(self[1:], _EDGE_DTYPE)
        offsets = ragged.owners_to_offsets(self.row, n_rows) * _EDGE_DTYPE.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(items.view(np.uint8))]
        return pa.Array.from_buffers(pa.large_binary(), n_rows, buffers).cast(
            pa.binary()
        )

    def to_arrow(self) -> pa.StructArray:
        start = self.start
        end = self.end
        weight = self.weight.astype(np.int32)
        return ragged.struct(
            x1=start.real, y1=start.imag, x2=end.real, y2=end.imag, w=weight
        )

    def take(self, index: np.ndarray) -> "Edges":
        return Edges(*(field[index] for field in self))

    def netted(self) -> "Edges":
        """Merge duplicate edges per row by summing their weights, and drop zero totals. Output is sorted by row."""
        row, start, end, weight = sorted_edges = self.take(
            np.lexsort((self.end, self.start, self.row))
        )
        is_group_start = np.ones(len(row), bool)
        is_group_start[1:] = (
            (row[1:] != row[:-1]) | (start[1:] != start[:-1]) | (end[1:] != end[:-1])
        )
        net_weight = np.bincount(np.cumsum(is_group_start) - 1, weight).astype(np.int64)
        return (
            sorted_edges.take(is_group_start)
            ._replace(weight=net_weight)
            .take(net_weight != 0)
        )

    def boxes(self) -> tuple[np.ndarray, ...]:
        """Return each edge's bounding box as (row, west, south, east, north)."""
        x1, x2 = self.start.real, self.end.real
        return (
            self.row,
            np.minimum(x1, x2),
            self.start.imag,
            np.maximum(x1, x2),
            self.end.imag,
        )


def point_boxes(
    row: np.ndarray, points: np.ndarray, padding: float = 0.0
) -> tuple[np.ndarray, ...]:
    """Return each point's bounding box, expanded by ``padding``, as (row, west, south, east, north)."""
    return (
        row,
        points.real - padding,
        points.imag - padding,
        points.real + padding,
        points.imag + padding,
    )


def cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the 2D cross product: twice the signed area of the triangle spanned by two vectors."""
    return a.real * b.imag - a.imag * b.real


def _to_scaled_integers(*points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the coordinates scaled to Python integers, and the base-2 exponent of the scale factor."""
    mantissa, exponent = np.frexp(
        [coord for point in points for coord in (point.real, point.imag)]
    )
    min_exponent = exponent.min(axis=0)
    int_mantissa = (mantissa * 2.0**53).astype(np.int64).astype(object)
    return int_mantissa << (exponent - min_exponent).astype(object), 53 - min_exponent


def orientation(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return 1 if ``c`` is left of the line from ``a`` to ``b``, -1 if right, and 0 if exactly collinear."""
    ab, ac = b - a, c - a
    left, right = ab.real * ac.imag, ab.imag * ac.real
    determinant = left - right
    side = (determinant > 0).view(np.int8) - (determinant < 0).view(np.int8)
    uncertain_idx = np.flatnonzero(
        np.abs(determinant) < 2 * DETERMINANT_ERROR * np.abs(left)
    )
    uncertain_idx = uncertain_idx[b[uncertain_idx] != c[uncertain_idx]]
    if len(uncertain_idx):
        (ax, ay, bx, by, cx, cy), _ = _to_scaled_integers(
            a[uncertain_idx], b[uncertain_idx], c[uncertain_idx]
        )
        side[uncertain_idx] = np.sign((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))
    return side


def place(points: np.ndarray, edges: Edges) -> np.ndarray:
    """Run a ray-casting point-in-polygon test per row, returning ``OUTSIDE``, ``INSIDE`` or ``ON_BORDER``."""
    y = points.imag[edges.row]
    edges = edges.take(np.flatnonzero((edges.start.imag <= y) & (y <= edges.end.imag)))
    (row, west, _, east, north), point = edges.boxes(), points[edges.row]
    side = orientation(edges.start, edges.end, point)
    crossings = edges.weight * ((side > 0) & (point.imag < north))
    location = np.where(
        np.bincount(row, crossings, len(points)) % 2, INSIDE, OUTSIDE
    ).astype(np.int8)
    location[row[(side == 0) & (west <= point.real) & (point.real <= east)]] = ON_BORDER
    return location


def intersection_point(first: Edges, second: Edges) -> np.ndarray:
    """Compute the correctly rounded intersection point of each pair of non-parallel edges.

    If three edges pass through the same point, any two of them therefore give the same result.
    """
    (ax, ay, bx, by, cx, cy, dx, dy), exponent = _to_scaled_integers(
        first.start, first.end, second.start, second.end
    )
    numerator = (cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)
    determinant = (bx - ax) * (dy - cy) - (by - ay) * (dx - cx)
    divisor = determinant << exponent.astype(object)
    x = (ax * determinant + (bx - ax) * numerator) / divisor
    y = (ay * determinant + (by - ay) * numerator) / divisor
    return x.astype(float) + 1j * y.astype(float)


def distance(point: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Compute the shortest distance from each point to its segment."""
    direction, offset = end - start, point - start
    squared_length = np.maximum(
        direction.real**2 + direction.imag**2, np.finfo(float).tiny
    )
    fraction = np.clip(
        (offset.real * direction.real + offset.imag * direction.imag) / squared_length,
        0,
        1,
    )
    return np.abs(offset - fraction * direction)


def _range_join(
    keys: np.ndarray, low: np.ndarray, high: np.ndarray, side: str = "left"
):
    """Return (range, key) index pairs for the keys in each inclusive range; ``side="right"`` excludes ``low``."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.searchsorted(keys, low, side)
    range_idx, key_idx = ragged.expand_ranges(
        starts, np.searchsorted(keys, high, "right") - starts
    )
    return range_idx, order[key_idx]


def find_intersecting_boxes(
    first: tuple, second: tuple
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of boxes (row, west, south, east, north) that intersect within the same row.

    Each row is partitioned into strips about twice its mean box height, and each strip is swept from
    west to east, so the cost is roughly linear in the number of boxes rather than quadratic.
    """
    n_first = len(first[0])
    if not n_first or not len(second[0]):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    row, west, south, east, north = (
        np.concatenate(pair) for pair in zip(first, second)
    )
    count = np.bincount(row)
    ymin, xmin, y_extent = (
        np.full(len(count), np.inf),
        np.full(len(count), np.inf),
        np.zeros(len(count)),
    )
    np.minimum.at(ymin, row, south)
    np.minimum.at(xmin, row, west)
    ymin, xmin = ymin[row], xmin[row]
    np.maximum.at(y_extent, row, north - ymin)
    strip_height = (
        np.maximum(2 * np.bincount(row, north - south), y_extent) / np.maximum(count, 1)
        + 1e-300
    )[row]
    strip_offset = ragged.counts_to_offsets(count + 1)[row]
    min_strip, max_strip = (
        strip_offset + ((y - ymin) / strip_height).astype(np.int64)
        for y in (south, north)
    )

    box_idx, strip = ragged.expand_ranges(min_strip, max_strip - min_strip + 1)
    width = 2 * (east - xmin).max() + 1e-300
    start_keys, end_keys = (strip + ((x - xmin) / width)[box_idx] for x in (west, east))
    n = np.searchsorted(box_idx, n_first)
    a1, b1 = _range_join(start_keys[n:], start_keys[:n], end_keys[:n])
    b2, a2 = _range_join(start_keys[:n], start_keys[n:], end_keys[n:], side="right")
    entry_idx = np.concatenate([a1, a2])
    a = box_idx[entry_idx]
    b = box_idx[np.concatenate([b1, b2]) + n]
    mask = (
        (strip[entry_idx] == np.maximum(min_strip[a], min_strip[b]))
        & (south[a] <= north[b])
        & (south[b] <= north[a])
    )
    a, b = a[mask], b[mask]
    mask = (west[a] <= east[b]) & (west[b] <= east[a])
    return a[mask], b[mask] - n_first


class EdgeIntersections(NamedTuple):
    """Pairs of intersecting edges ``a`` and ``b``.

    ``i`` and ``j`` are their indices in the inputs. The last four fields hold the orientation of
    each endpoint relative to the other edge.
    """

    i: np.ndarray
    j: np.ndarray
    a: Edges
    b: Edges
    a_start: np.ndarray
    a_end: np.ndarray
    b_start: np.ndarray
    b_end: np.ndarray

    def crossing(self) -> np.ndarray:
        """Return a mask of proper intersections, where the edges cross at a point interior to both."""
        return (self.a_start * self.a_end < 0) & (self.b_start * self.b_end < 0)

    def common_box(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the south-west and north-east corners of the intersection of the edges' bounding boxes."""
        (_, w1, s1, e1, n1), (_, w2, s2, e2, n2) = self.a.boxes(), self.b.boxes()
        return np.maximum(w1, w2) + 1j * np.maximum(s1, s2), np.minimum(
            e1, e2
        ) + 1j * np.minimum(n1, n2)

    def shared_length(self) -> np.ndarray:
        """Return the length of each pair's collinear overlap."""
        low, high = self.common_box()
        return np.where(
            (self.a_start == 0) & (self.a_end == 0), np.abs(high - low), 0.0
        )


def find_edge_intersections(
    first: Edges, second: Edges | None = None
) -> EdgeIntersections:
    """Find intersecting edges within each row. Without ``second``, self-join ``first`` and return each pair once."""
    if second is None:
        i, j = find_intersecting_boxes(first.boxes(), first.boxes())
        i, j, second = i[i < j], j[i < j], first
    else:
        i, j = find_intersecting_boxes(first.boxes(), second.boxes())
    p = first.start[i]
    q = first.end[i]
    r = second.start[j]
    s = second.end[j]
    sides = (
        orientation(r, s, p),
        orientation(r, s, q),
        orientation(p, q, r),
        orientation(p, q, s),
    )
    intersects = (sides[0] * sides[1] <= 0) & (sides[2] * sides[3] <= 0)
    i, j = i[intersects], j[intersects]
    return EdgeIntersections(
        i, j, first.take(i), second.take(j), *(side[intersects] for side in sides)
    )


class PerturbedPoints(NamedTuple):
    """Points symbolically perturbed by an infinitesimal step toward a target, then a far smaller one sideways.

    A perturbed point never lies on an edge, so its winding number is well defined even at a
    vertex (Edelsbrunner and Muecke, 1990). ``side`` is 1 for left and -1 for right.
    """

    row: np.ndarray
    point: np.ndarray
    toward: np.ndarray
    side: int = 1

    def is_below(self, point_idx: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Check whether the perturbed points at ``point_idx`` lie south of the latitudes ``y``."""
        direction = self.toward - self.point
        shifts_south = np.where(
            direction.imag == 0, direction.real * self.side < 0, direction.imag < 0
        )
        point_y = self.point.imag[point_idx]
        return (point_y < y) | ((point_y == y) & shifts_south[point_idx])

    def ray_hits(self, edges: Edges) -> tuple[np.ndarray, np.ndarray]:
        """Cast a ray east from each point and return (point, edge) index pairs for crossings in the same row."""
        # Offset rows by more than the latitude range so that a single range join handles all of them.
        point_keys = self.row * 512.0 + self.point.imag
        row_offset = edges.row * 512.0
        edge_idx, point_idx = _range_join(
            point_keys, row_offset + edges.start.imag, row_offset + edges.end.imag
        )
        spans_ray = self.is_below(point_idx, edges.end.imag[edge_idx]) & ~self.is_below(
            point_idx, edges.start.imag[edge_idx]
        )
        spans_ray &= self.row[point_idx] == edges.row[edge_idx]
        point_idx = point_idx[spans_ray]
        edge_idx = edge_idx[spans_ray]
        start = edges.start[edge_idx]
        end = edges.end[edge_idx]
        side = orientation(start, end, self.point[point_idx])
        on_edge_idx = np.flatnonzero(side == 0)
        side[on_edge_idx] = orientation(
            start[on_edge_idx], end[on_edge_idx], self.toward[point_idx[on_edge_idx]]
        )
        collinear_idx = np.flatnonzero(side == 0)
        side[collinear_idx] = self.side * np.sign(
            (self.toward - self.point).imag[point_idx[collinear_idx]]
        )
        return point_idx[side > 0], edge_idx[side > 0]

    def winding(self, edges: Edges) -> np.ndarray:
        """Compute each point's winding number against the edges in its row. Counter-clockwise is positive."""
        point_idx, edge_idx = self.ray_hits(edges)
        return np.bincount(point_idx, edges.weight[edge_idx], len(self.row)).astype(
            np.int64
        )
