"""Label placement at each geometry's pole of inaccessibility, approximated by quadtree search."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tractile.kernels import ragged
from tractile.kernels.edges import PerturbedPoints, distance
from tractile.kernels.shapes import Shapes
from tractile.operators.batches import apply_arrow_udf

_QUADRANT_OFFSETS = np.array([-1 - 1j, 1 - 1j, -1 + 1j, 1 + 1j])


def with_label_point(layer: DataFrame, min_clearance_ratio: float = 0.905) -> DataFrame:
    """Add a label point ``x``, ``y`` and its ``clearance`` (distance to the nearest ring) to valid geometries.

    The point is strictly inside ``geom``, with at least ``min_clearance_ratio`` times the maximum clearance.
    Rows with a null or empty geometry are dropped.
    """

    def compute_label_points(geom: pa.Array) -> pa.Array:
        point, clearance = _find_poles_of_inaccessibility(
            Shapes.from_arrow(geom), min_clearance_ratio
        )
        return ragged.struct(x=point.real, y=point.imag, clearance=clearance)

    label_col = apply_arrow_udf(
        compute_label_points,
        "x double, y double, clearance double",
        "geom",
        slice_bytes=2**17,
    )
    return (
        layer.filter("size(geom) > 0")
        .withColumn("label", label_col)
        .selectExpr("* EXCEPT (label)", "label.*")
    )


def _find_poles_of_inaccessibility(
    shapes: Shapes, min_clearance_ratio: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each geometry's best point and clearance, subdividing cells that could still improve on it significantly."""
    edges, _ = shapes.edges(interior_left=True)
    west, south, east, north = shapes.bounds()
    shape_idx = np.arange(len(west))
    centre = (west + east + 1j * (south + north)) / 2
    half_size = np.maximum(east - west, north - south) / 2
    best_point = centre.copy()
    best_clearance = np.full(len(shape_idx), -np.inf)
    # Each quadtree cell tracks only the edges that could be nearest to a point inside it.
    edge_idx = np.arange(len(edges.row))
    offsets = ragged.owners_to_offsets(edges.row, len(shape_idx))
    while len(shape_idx):
        cell_idx = ragged.owners(offsets)
        edge_dist = distance(
            centre[cell_idx], edges.start[edge_idx], edges.end[edge_idx]
        )
        min_dist = np.minimum.reduceat(edge_dist, offsets[:-1])
        signed_dist = np.where(
            PerturbedPoints(shape_idx, centre, centre + 1).winding(edges) != 0,
            min_dist,
            -min_dist,
        )
        best_cells = ragged.argmax(
            signed_dist, np.unique(ragged.owners_to_offsets(shape_idx, 0))
        )
        improved = best_cells[
            signed_dist[best_cells] > best_clearance[shape_idx[best_cells]]
        ]
        best_clearance[shape_idx[improved]], best_point[shape_idx[improved]] = (
            signed_dist[improved],
            centre[improved],
        )

        radius = half_size * np.sqrt(2)
        should_split = (
            min_clearance_ratio * (signed_dist + radius)
            > np.maximum(best_clearance[shape_idx], 0)
        ) & (centre + half_size != centre)
        is_candidate = should_split[cell_idx] & (
            edge_dist <= (min_dist + 2 * radius)[cell_idx]
        )
        candidate_offsets = ragged.owners_to_offsets(
            cell_idx[is_candidate], len(shape_idx)
        )
        parent = np.repeat(np.flatnonzero(should_split), 4)
        n_edges = np.diff(candidate_offsets)[parent]
        edge_idx = edge_idx[is_candidate][
            ragged.expand_ranges(candidate_offsets[parent], n_edges)[1]
        ]
        offsets = ragged.counts_to_offsets(n_edges)
        shape_idx = shape_idx[parent]
        half_size = half_size[parent] / 2
        centre = centre[parent] + half_size * np.resize(_QUADRANT_OFFSETS, len(parent))
    return best_point, best_clearance
