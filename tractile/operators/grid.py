"""Grid partitioning that turns spatial joins into equi-joins (after Patel and DeWitt, 1996).

Geometries are split into one row per cell, a *piece*, containing only the edges near that cell. A state
boundary with 20,000 vertices thus becomes many small rows distributed across the cluster, and no join
replicates a whole geometry for each match. The choice of grid never affects results.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

from tractile.functions import geometry
from tractile.kernels import pieces, ragged
from tractile.kernels.pieces import COLUMN_STRIDE, LEVEL_STRIDE
from tractile.kernels.shapes import Shapes
from tractile.operators.batches import Expansion, expand_rows

# Columns of a piece in addition to its cell ID and its geometry's bounding box, by format: an edge array
# that Spark can query, binary-packed edges, or bands of packed edges for point-in-polygon tests.
PIECE_SCHEMAS = {
    "listed": "edges array<struct<x1:double,y1:double,x2:double,y2:double,w:int>>",
    "packed": "winding int, edges binary, native boolean, area double",
    "banded": "cell_size double, bands array<binary>",
}
_CELL_BOUNDS_SCHEMA = "cell bigint, xmin double, ymin double, xmax double, ymax double"

# A cell at level k is 2**k degrees wide. These limits keep cell IDs within 64 bits.
FINEST_LEVEL, COARSEST_LEVEL = -19, 9
# A level is assigned geometries between 2**-4 and 2**6 cells wide. This bounds the number of pieces per
# geometry and, unless they overlap, the number of that level's geometries per cell. There is no such
# bound on the smaller geometries that are replicated to a coarse cell.
MIN_SPLITS, MAX_SPLITS = -4, 6
# On a single-level grid, the largest geometry may span up to 2**10 cells per side.
MAX_UNIFORM_SPLITS = 10
# A layer's coverage is tracked as a set of square regions, about 250,000 of which tile the globe.
REGIONS_PER_DEGREE = 2


def _cell_sql(level: int, x: str, y: str) -> str:
    cell_size = f"{2.0**level}D"
    return f"{level * LEVEL_STRIDE}L + floor(({x}) / {cell_size}) * {COLUMN_STRIDE}L + floor(({y}) / {cell_size})"


def _region_index_sql(degrees: str, limit: int) -> str:
    return f"int(floor((greatest(least({degrees}, {limit}), -{limit}) + {limit}) * {REGIONS_PER_DEGREE}))"


def _bbox_regions_sql(xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """Return SQL for the array of region IDs that a bounding box intersects."""
    columns = f"sequence({_region_index_sql(xmin, 180)} * 1000, {_region_index_sql(xmax, 180)} * 1000, 1000)"
    return f"flatten(transform({columns}, c -> sequence(c + {_region_index_sql(ymin, 90)}, c + {_region_index_sql(ymax, 90)})))"


def _scale_histogram(layers: Sequence[DataFrame]) -> list[Row]:
    """Collect the geometry count, vertex count, bounding box and regions per scale, sorted by scale."""
    longer_side = f"greatest(xmax - xmin, ymax - ymin, {2.0**FINEST_LEVEL})"
    indexed_layers = (
        layer.selectExpr(f"{k} AS layer", "flatten(flatten(geom)) AS v")
        for k, layer in enumerate(layers)
    )
    regions = ", ".join(
        f"collect_set(IF(layer = {k}, region, NULL))" for k in range(len(layers))
    )
    histogram = (
        reduce(DataFrame.union, indexed_layers)
        .selectExpr("layer", "v.x AS x", "v.y AS y")
        .selectExpr(
            "layer",
            "size(x) AS n",
            *(f"array_{side[1:]}({side[0]}) AS {side}" for side in geometry.BOUNDS),
        )
        .selectExpr(
            "*",
            f"posexplode_outer({_bbox_regions_sql(*geometry.BOUNDS)}) AS (position, region)",
        )
        .groupBy(expr(f"IF(n > 0, int(ceil(log2({longer_side}))), NULL) AS scale"))
        .agg(
            expr("count_if(position = 0)"),
            expr("sum(IF(position = 0, n, 0))"),
            *geometry.aggregate_bounds(),
            expr(f"array({regions}) AS regions"),
        )
    )
    return sorted(row for row in histogram.collect() if row.scale is not None)


@dataclass(frozen=True)
class Grid:
    """A grid of square cells with as few levels as the geometry sizes allow, usually one.

    A geometry has scale s if its bounding box's longer side is at most 2**s, and is split at ``level_of_scale[s]``.
    ``extent`` is the bounding box of all geometries, and ``regions`` holds the regions covered by each fitted layer.
    """

    level_of_scale: dict[int, int]
    extent: tuple[float, float, float, float] = (-180, -90, 180, 90)
    regions: tuple[frozenset[int], ...] = ()

    @classmethod
    def uniform(cls, level: int) -> "Grid":
        """Create a grid that assigns all geometries to one level."""
        return cls({0: min(max(level, FINEST_LEVEL), COARSEST_LEVEL)})

    @classmethod
    def fit(
        cls, *layers: DataFrame, edges_per_cell: int, uniform: bool = False
    ) -> "Grid":
        """Choose cell sizes that give a typical geometry about one piece per ``edges_per_cell`` vertices.

        Scans each layer's ``geom`` column once and collects a histogram of fewer than 30 rows.
        """
        histogram = _scale_histogram(layers)
        if not histogram:
            return cls.uniform(0)
        scales, n_shapes, n_vertices, west, south, east, north = map(
            np.array, zip(*(row[:-1] for row in histogram))
        )
        regions = tuple(
            frozenset().union(*parts)
            for parts in zip(*(row.regions for row in histogram))
        )
        target_levels = (
            scales - 0.5 - np.log2(n_vertices / n_shapes / edges_per_cell) / 2
        )
        target_levels = np.clip(target_levels, scales - MAX_SPLITS + 1, scales + 1)
        level_of_scale = {}
        unassigned = np.argsort(target_levels)
        while len(unassigned):
            cum_counts = np.cumsum(n_shapes[unassigned])
            level = max(
                round(
                    target_levels[
                        unassigned[np.searchsorted(cum_counts, cum_counts[-1] / 2)]
                    ]
                ),
                FINEST_LEVEL,
            )
            if uniform:
                cell_per_vertex_level = round(
                    np.log2((n_shapes * 4.0**scales).sum() / n_vertices.sum()) / 2
                )
                return cls.uniform(
                    max(
                        level,
                        cell_per_vertex_level,
                        int(scales[-1]) - MAX_UNIFORM_SPLITS,
                    )
                )
            in_range = (scales[unassigned] >= level + MIN_SPLITS) & (
                scales[unassigned] <= level + MAX_SPLITS
            )
            level_of_scale |= dict.fromkeys(
                scales[unassigned[in_range]].tolist(), min(level, COARSEST_LEVEL)
            )
            unassigned = unassigned[~in_range]
        return cls(
            level_of_scale,
            tuple(map(float, (west.min(), south.min(), east.max(), north.max()))),
            regions,
        )

    def for_radius(self, radius: float) -> "Grid":
        """Return a grid coarse enough that a circle of the given radius overlaps at most 2 x 2 cells."""
        min_level = min(math.floor(math.log2(radius)) + 2, COARSEST_LEVEL)
        return Grid(
            {
                scale: max(level, min_level)
                for scale, level in self.level_of_scale.items()
            },
            self.extent,
        )

    @property
    def levels(self) -> list[int]:
        return sorted(set(self.level_of_scale.values()))

    def _is_common_region(self, region: str) -> str:
        return f"{region} IN ({', '.join(map(str, [-1, *sorted(frozenset.intersection(*self.regions))]))})"

    def near_points(self, points: DataFrame) -> DataFrame:
        """Filter to valid points that could lie in a fitted geometry. Spark pushes this filter down to the scan."""
        in_extent = points.filter(
            "x >= {!r}D AND y >= {!r}D AND x <= {!r}D AND y <= {!r}D".format(
                *self.extent
            )
        )
        region = f"{_region_index_sql('x', 180)} * 1000 + {_region_index_sql('y', 90)}"
        return (
            in_extent.filter(self._is_common_region(region))
            if self.regions
            else in_extent
        )

    def near_shapes(self, layer: DataFrame, layer_index: int) -> DataFrame:
        """Filter the layer fitted at ``layer_index`` to geometries whose bounds overlap a region common to all layers."""
        if layer_index >= len(self.regions) or self.regions[
            layer_index
        ] == frozenset.intersection(*self.regions):
            return layer
        bbox = ", ".join(
            f"array_{side[1:]}(v.{side[0]}) AS {side}" for side in geometry.BOUNDS
        )
        regions = _bbox_regions_sql(*(f"box.{side}" for side in geometry.BOUNDS))
        overlaps = f"exists({regions}, region -> {self._is_common_region('region')})"
        return layer.filter(
            f"exists(transform(array(flatten(flatten(geom))), v -> struct({bbox})), box -> {overlaps})"
        )

    def cell_of_point(self) -> Column:
        """Return the cell ID of the valid point ``x``, ``y``, exploded to one row per level on a multi-level grid."""
        cells = [_cell_sql(level, "x", "y") for level in self.levels]
        return expr(
            cells[0] if len(cells) == 1 else f"explode(array({', '.join(cells)}))"
        )

    def cell_of_edge(self) -> Column:
        """Return the ID of the coarsest-level cell containing an edge's start point, ``x1``, ``y1``."""
        return expr(_cell_sql(self.levels[-1], "x1", "y1"))

    def cells_near_point(self, radius: float) -> Column:
        """Explode to one row per cell within ``radius`` of ``x``, ``y``. Requires a grid from :meth:`for_radius`."""
        offsets = (f"- {radius!r}D", f"+ {radius!r}D")
        cells = [
            _cell_sql(level, f"x {dx}", f"y {dy}")
            for level in self.levels
            for dx in offsets
            for dy in offsets
        ]
        return expr(f"explode(array_distinct(array({', '.join(cells)})))")

    def cut(
        self, layer: DataFrame, keep: Sequence[str], piece_format: str
    ) -> DataFrame:
        """Split geometries into one row per intersected cell, with the ``keep`` columns and one of ``PIECE_SCHEMAS``.

        Packed pieces are used to join geometries to each other, so each geometry is also split at every
        coarser level in use, where it can match larger ones. Those pieces have ``native`` set to false.
        """
        levels, (scales, scale_levels) = (
            self.levels,
            np.array(list(self.level_of_scale.items())).T,
        )

        def split_batch(batch: pa.RecordBatch) -> Iterator[Expansion]:
            shapes = Shapes.from_arrow(batch["geom"])
            west, south, east, north = shapes.bounds()
            longer_side = np.maximum(
                np.maximum(east - west, north - south), 2.0**FINEST_LEVEL
            )
            # Spark's and NumPy's logarithms may differ in the last digit, so use the nearest scale.
            native_level = scale_levels[
                np.abs(np.ceil(np.log2(longer_side))[:, None] - scales).argmin(axis=1)
            ]
            for level in levels:
                selected = np.flatnonzero(
                    native_level <= level
                    if piece_format == "packed"
                    else native_level == level
                )
                cost = (
                    np.diff(shapes.vertex_offsets())[selected]
                    + (longer_side[selected] / 2.0**level + 1) ** 2
                )
                for rows in (
                    selected[chunk]
                    for chunk in ragged.batch_slices(cost.astype(np.int64))
                ):
                    shape_idx, columns = _split_into_cells(
                        batch["geom"].take(rows),
                        level,
                        native_level[rows] == level,
                        piece_format,
                    )
                    yield rows[shape_idx], columns

        non_empty = layer.selectExpr(*keep, "geom").filter("size(geom) > 0")
        return expand_rows(
            non_empty,
            split_batch,
            keep,
            f"{_CELL_BOUNDS_SCHEMA}, {PIECE_SCHEMAS[piece_format]}",
        )


def _split_into_cells(
    geom: pa.Array, level: int, is_native: np.ndarray, piece_format: str
) -> Expansion:
    shapes = Shapes.from_arrow(geom)
    shape_idx, grid_col, grid_row, cell_pieces = pieces.cut(shapes, 2.0**level)
    columns = {"cell": level * LEVEL_STRIDE + grid_col * COLUMN_STRIDE + grid_row}
    columns |= {
        name: side[shape_idx] for name, side in zip(geometry.BOUNDS, shapes.bounds())
    }
    if piece_format == "banded":
        columns |= {
            "cell_size": cell_pieces.cells.size,
            "bands": cell_pieces.in_bands(),
        }
    elif piece_format == "packed":
        edges = cell_pieces.edges.packed(len(shape_idx))
        columns |= {
            "winding": cell_pieces.winding,
            "edges": edges,
            "native": is_native[shape_idx],
            "area": shapes.areas()[shape_idx],
        }
    else:
        columns["edges"] = ragged.nest(
            cell_pieces.edges.to_arrow(),
            ragged.owners_to_offsets(cell_pieces.edges.row, len(shape_idx)),
        )
    return shape_idx, columns
