"""Grid partitioning of shapes into pieces, one per shape and grid cell.

A piece stores the unclipped edges whose bounding boxes intersect the cell, plus a ``winding`` number
that summarizes the shape's other edges. This is enough for exact point-in-polygon tests within the
cell, so a spatial join keyed on cell never needs the full geometry.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tractile.kernels import ragged
from tractile.kernels.edges import (
    Edges,
    PerturbedPoints,
    find_edge_intersections,
    cross,
    intersection_point,
)
from tractile.kernels.shapes import Shapes

# A cell that is 2**level degrees wide has the ID level * LEVEL_STRIDE + column * COLUMN_STRIDE + row.
LEVEL_STRIDE, COLUMN_STRIDE = 2**57, 2**28

# Sentinel coordinate outside the valid longitude and latitude ranges.
_FAR_COORDINATE = 200.0
_EDGES_PER_BAND = 8


class Cells(NamedTuple):
    """One grid cell per row. Cells are half-open (west and south inclusive), so each point is in exactly one."""

    west: np.ndarray
    south: np.ndarray
    size: np.ndarray

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch) -> "Cells":
        cell_id = ragged.numbers(batch["cell"])
        level = (cell_id + LEVEL_STRIDE // 2) // LEVEL_STRIDE
        column, row = np.divmod(
            cell_id - level * LEVEL_STRIDE + COLUMN_STRIDE // 2, COLUMN_STRIDE
        )
        size = 2.0**level
        return cls(column * size, (row - COLUMN_STRIDE // 2) * size, size)

    def hold(self, row: np.ndarray, point: np.ndarray) -> np.ndarray:
        west, south, size = (field[row] for field in self)
        x, y = point.real, point.imag
        return (west <= x) & (x < west + size) & (south <= y) & (y < south + size)


class Pieces(NamedTuple):
    """A batch of shape pieces, one per row."""

    cells: Cells
    edges: Edges
    winding: np.ndarray

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch, prefix: str = "") -> "Pieces":
        edges = batch[f"{prefix}edges"]
        winding = batch[f"{prefix}winding"]
        return cls(
            Cells.from_arrow(batch), Edges.from_arrow(edges), ragged.numbers(winding)
        )

    def closed(self) -> Edges:
        """Return the edges plus synthetic edges far to the east, so that ray casting from the cell is correct.

        The edges omitted from a piece contribute ``winding`` at the top of the cell. Further south, their
        contribution changes only where one of the piece's edges exits the cell to the east.
        """
        (row, start, end, weight), all_rows = self.edges, np.arange(len(self.winding))
        east = (self.cells.west + self.cells.size)[row]
        exit_sign = (end.real >= east).astype(np.int64) - (start.real >= east)
        exit_idx = np.flatnonzero(exit_sign)
        delta = (exit_sign * weight)[exit_idx]
        bottom_winding = self.winding - np.bincount(
            row[exit_idx], delta, len(all_rows)
        ).astype(np.int64)
        event_y = np.r_[
            np.where(exit_sign > 0, end.imag, start.imag)[exit_idx],
            np.repeat([-_FAR_COORDINATE, _FAR_COORDINATE], len(all_rows)),
        ]
        event_row = np.r_[row[exit_idx], all_rows, all_rows]
        order = np.lexsort((event_y, event_row))
        winding = np.cumsum(np.r_[delta, bottom_winding, -self.winding][order])
        vertices = _FAR_COORDINATE + 1j * event_y[order]
        nonzero_idx = np.flatnonzero(winding)
        synthetic_edges = (
            event_row[order][nonzero_idx],
            vertices[nonzero_idx],
            vertices[nonzero_idx + 1],
            winding[nonzero_idx],
        )
        return Edges(
            *(np.concatenate(pair) for pair in zip(self.edges, synthetic_edges))
        )

    def in_bands(self) -> pa.Array:
        """Bucket each closed piece into equal-height horizontal bands of packed edges.

        The band count is a power of two. Each band holds only a few edges, even for highly detailed boundaries.
        """
        row, start, end, _ = edges = self.closed()
        south = self.cells.south[row]
        size = self.cells.size[row]
        height_fraction = (
            np.maximum(
                np.minimum(end.imag, south + size) - np.maximum(start.imag, south), 0
            )
            / size
        )
        n_edges, mean_crossings = (
            np.bincount(row, weights, len(self.winding))
            for weights in (None, height_fraction)
        )
        n_bands = 2 ** np.log2(
            np.maximum(n_edges / np.maximum(mean_crossings, _EDGES_PER_BAND), 1)
        ).astype(np.int64)
        offsets = ragged.counts_to_offsets(n_bands)
        n = n_bands[row]
        min_band, max_band = (
            (np.floor(y * n / size) - south * n / size).astype(np.int64)
            for y in (start.imag, end.imag)
        )
        min_band = np.maximum(min_band, 0)
        max_band = np.minimum(max_band, n - 1)
        edge_idx, band_idx = ragged.expand_ranges(
            offsets[row] + min_band, np.maximum(max_band - min_band + 1, 0)
        )
        order = np.argsort(band_idx, kind="stable")
        return ragged.nest(
            edges.take(edge_idx[order])
            ._replace(row=band_idx[order])
            .packed(offsets[-1]),
            offsets,
        )


def cut(
    shapes: Shapes, cell_size: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray, Pieces]:
    """Partition shapes by grid cell and return (shape index, cell column, cell row, pieces).

    ``cell_size`` is the cell width, a power of two. ``winding`` is the signed count of edges north
    of the cell that cross the meridian of its east side.
    """
    west, south, east, north = (
        np.floor(bound / cell_size).astype(np.int64) for bound in shapes.bounds()
    )
    height = north - south + 1
    cell_offsets = ragged.counts_to_offsets((east - west + 1) * height)
    edges, _ = shapes.edges(interior_left=True)
    edge_to_shape, *box = edges.boxes()
    x1, y1, x2, y2 = (np.floor(bound / cell_size).astype(np.int64) for bound in box)

    # Cells are indexed in column-major order, from south to north within each column.
    edge_idx, column = ragged.expand_ranges(x1, x2 - x1 + 1)
    shape_idx = edge_to_shape[edge_idx]
    bottom_cell = (
        cell_offsets[shape_idx]
        + (column - west[shape_idx]) * height[shape_idx]
        + y1[edge_idx]
        - south[shape_idx]
    )
    eastward_weight = np.where(
        edges.end.real > edges.start.real, edges.weight, -edges.weight
    )[edge_idx]
    # Closed rings cross a meridian equally often in each direction, so one cumulative sum works for all columns.
    winding = np.cumsum(
        np.bincount(
            bottom_cell, eastward_weight * (column < x2[edge_idx]), cell_offsets[-1]
        )
    ).astype(np.int32)

    entry_idx, cell_idx = ragged.expand_ranges(bottom_cell, (y2 - y1 + 1)[edge_idx])
    n_edges = np.bincount(cell_idx, minlength=cell_offsets[-1])
    occupied_cells = np.flatnonzero((n_edges > 0) | (winding != 0))
    cell_edges = edges.take(edge_idx[entry_idx[np.argsort(cell_idx, kind="stable")]])
    shape_idx = np.searchsorted(cell_offsets, occupied_cells, "right") - 1
    column_offset, row_offset = np.divmod(
        occupied_cells - cell_offsets[shape_idx], height[shape_idx]
    )
    column = west[shape_idx] + column_offset
    row = south[shape_idx] + row_offset
    cells = Cells(
        column * cell_size, row * cell_size, np.full(len(occupied_cells), cell_size)
    )
    cell_edges = cell_edges._replace(
        row=ragged.owners(ragged.counts_to_offsets(n_edges[occupied_cells]))
    )
    return shape_idx, column, row, Pieces(cells, cell_edges, winding[occupied_cells])


def relate(
    first: Pieces, second: Pieces, window: list[np.ndarray]
) -> dict[str, np.ndarray]:
    """Compute each cell's contribution to the spatial relation of two shapes whose bounding boxes overlap in ``window``.

    By Green's theorem, the intersection area is an integral along the parts of each boundary inside
    the other shape. It decomposes into one term per vertex inside the other shape and one per crossing,
    each assigned to one cell. Perturbing the first shape east and, by far less, north breaks ties on shared
    borders without changing the area. ``area_scale`` is the terms' magnitude, which bounds their rounding error.
    """
    n_rows = len(first.winding)
    origin = window[0] + 1j * window[1]
    candidates = [
        _filter_edges_in_window(pieces.edges, window) for pieces in (first, second)
    ]
    pairs = find_edge_intersections(*candidates)
    row, (low, high) = pairs.a.row, pairs.common_box()
    in_cell = first.cells.hold(row, low)

    a_tiebreak = np.where(pairs.b.end.imag > pairs.b.start.imag, -1, 1)
    b_tiebreak = np.where(pairs.a.end.imag > pairs.a.start.imag, 1, -1)
    a_start, a_end = (
        np.where(side == 0, a_tiebreak, side) for side in (pairs.a_start, pairs.a_end)
    )
    b_start, b_end = (
        np.where(side == 0, b_tiebreak, side) for side in (pairs.b_start, pairs.b_end)
    )
    crossing_idx = np.flatnonzero(in_cell & (a_start != a_end) & (b_start != b_end))
    *endpoints, low, high = (
        point[crossing_idx] - origin[row[crossing_idx]]
        for point in (pairs.a.start, pairs.a.end, pairs.b.start, pairs.b.end, low, high)
    )
    on_other_edge = [
        side[crossing_idx] == 0
        for side in (pairs.a_start, pairs.a_end, pairs.b_start, pairs.b_end)
    ]
    crossing_point = np.select(
        on_other_edge, endpoints, _clamped_intersection(*endpoints, low, high)
    )
    terms = [
        (
            row[crossing_idx],
            (a_end * pairs.a.weight * pairs.b.weight)[crossing_idx],
            endpoints[2] - endpoints[0],
            crossing_point,
        )
    ]

    intersects = np.bincount(row, minlength=n_rows) > 0
    for edges, other, perturbation in (
        (candidates[0], second, 1),
        (candidates[1], first, -1),
    ):
        edges = _filter_edges_ending_inside(edges, other, perturbation)
        terms.append(
            (
                edges.row,
                edges.weight,
                edges.start - origin[edges.row],
                edges.end - origin[edges.row],
            )
        )
        intersects[edges.row] = True
    term_row, sign, a, b = (np.concatenate(parts) for parts in zip(*terms))
    return {
        "meets": intersects,
        "crosses": np.bincount(row[pairs.crossing()], minlength=n_rows) > 0,
        "shared_length": np.bincount(
            row, pairs.shared_length() * in_cell, n_rows
        ).astype(float),
        "shared_area": np.bincount(term_row, sign * cross(a, b), n_rows) / 2,
        "area_scale": np.bincount(term_row, np.abs(a) * np.abs(b), n_rows) / 2,
    }


def meet(
    first: Pieces, second: Pieces, window: list[np.ndarray]
) -> dict[str, np.ndarray]:
    """Compute only the ``meets`` flag of :func:`relate`. Containment is tested only where no edges intersect."""
    candidates = [
        _filter_edges_in_window(pieces.edges, window) for pieces in (first, second)
    ]
    intersects = (
        np.bincount(
            find_edge_intersections(*candidates).a.row, minlength=len(first.winding)
        )
        > 0
    )
    for edges, other in zip(candidates, (second, first)):
        intersects[
            _filter_edges_ending_inside(
                edges.take(~intersects[edges.row]), other, 1
            ).row
        ] = True
    return {"meets": intersects}


def _filter_edges_ending_inside(
    edges: Edges, other: Pieces, perturbation: int
) -> Edges:
    edges = edges.take(other.cells.hold(edges.row, edges.end))
    return edges.take(
        PerturbedPoints(edges.row, edges.end, edges.end + perturbation).winding(
            other.closed()
        )
        != 0
    )


def _filter_edges_in_window(edges: Edges, window: list[np.ndarray]) -> Edges:
    row, west, south, east, north = edges.boxes()
    xmin, ymin, xmax, ymax = (bound[row] for bound in window)
    return edges.take(
        (west <= xmax) & (xmin <= east) & (south <= ymax) & (ymin <= north)
    )


def _clamped_intersection(p, q, r, s, low, high) -> np.ndarray:
    """Intersect pq with rs and clamp the result to a box, making it exact for horizontal and vertical edges."""
    determinant = cross(q - p, s - r)
    point = p + (q - p) * np.clip(
        cross(r - p, s - r) / np.where(determinant == 0, 1, determinant), 0, 1
    )
    return np.clip(point.real, low.real, high.real) + 1j * np.clip(
        point.imag, low.imag, high.imag
    )


def trace_winding_changes(
    lines: Edges, region: Pieces
) -> tuple[Edges, np.ndarray, np.ndarray, np.ndarray]:
    """Return changes in the region's winding number along each line as (line, point, left delta, right delta).

    A line emits an event at its start, relative to zero, and wherever the region's boundary intersects
    its interior. Each cell reports only the points that it contains.
    """
    starting_lines = lines.take(region.cells.hold(lines.row, lines.start))
    boundary = region.closed()
    left, right = (
        PerturbedPoints(*starting_lines[:3], side).winding(boundary) for side in (1, -1)
    )
    events = [
        [
            field[(left != 0) | (right != 0)]
            for field in (*starting_lines, starting_lines.start, left, right)
        ]
    ]

    pairs = find_edge_intersections(lines, region.edges)
    split_point = np.where(pairs.b_start == 0, pairs.b.start, pairs.b.end)
    is_crossing = pairs.crossing()
    split_point[is_crossing] = intersection_point(
        pairs.a.take(is_crossing), pairs.b.take(is_crossing)
    )
    emit_mask = (pairs.a_start * pairs.a_end < 0) & region.cells.hold(
        pairs.a.row, split_point
    )
    delta = pairs.a_end * pairs.b.weight
    left, right = delta * (np.maximum(pairs.b_start, pairs.b_end) > 0), delta * (
        np.minimum(pairs.b_start, pairs.b_end) < 0
    )
    events.append([field[emit_mask] for field in (*pairs.a, split_point, left, right)])

    # Overlapping collinear edges get zero-delta events at each other's endpoints, so both split at the same points.
    overlaps = pairs.shared_length() > 0
    for split_point in (pairs.b.start, pairs.b.end):
        is_interior = (np.minimum(pairs.a.start, pairs.a.end) < split_point) & (
            split_point < np.maximum(pairs.a.start, pairs.a.end)
        )
        emit_mask = overlaps & is_interior & region.cells.hold(pairs.a.row, split_point)
        events.append(
            [field[emit_mask] for field in (*pairs.a, split_point, left, right)]
        )
    *line_fields, point, left, right = (np.concatenate(parts) for parts in zip(*events))
    return Edges(*line_fields), point, left, right
