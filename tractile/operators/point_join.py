"""Point-in-polygon joins: an equi-join on grid cells, a bounding box filter, then an exact test on a few edges."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tractile.functions import geometry
from tractile.kernels import edges, ragged
from tractile.operators import skew
from tractile.operators.batches import apply_arrow_udf
from tractile.operators.grid import Grid
from tractile.workspace import materialize, materialize_with_metrics

EDGES_PER_CELL = 48
MAX_BROADCAST_BYTES = 64 * 2**20

_PIECE_COLUMNS = ("cell", "cell_size", "bands", *geometry.BOUNDS)


def build_point_join_grid(layer: DataFrame) -> Grid:
    """Fit a grid sized for point-in-polygon tests against a layer."""
    return Grid.fit(layer, edges_per_cell=EDGES_PER_CELL)


def _place(x: pa.Array, y: pa.Array, band: pa.Array) -> pa.Array:
    return pa.array(
        edges.place(
            ragged.numbers(x) + 1j * ragged.numbers(y), edges.Edges.from_arrow(band)
        )
    )


@dataclass(frozen=True)
class ShapeIndex:
    """A grid index over a layer of valid geometries for exact (zero-tolerance) point-in-polygon joins.

    Points are rows with ``x`` and ``y`` columns; those with invalid coordinates match nothing. A point inside
    several geometries matches each of them. The layer's ``keep`` columns are added to every match.
    """

    grid: Grid
    pieces: DataFrame
    keep: tuple[str, ...]
    n_bytes: int | None = None

    @classmethod
    def build(
        cls, layer: DataFrame, keep: Sequence[str] = ("gid",), grid: Grid | None = None
    ) -> "ShapeIndex":
        grid = grid or build_point_join_grid(layer)
        return cls(grid, grid.cut(layer, keep, "banded"), tuple(keep))

    def stored(self) -> "ShapeIndex":
        """Materialize the index to shared storage and record its size. Only an index of known size can be broadcast."""
        keep_bytes_sql = "".join(
            f" + coalesce(octet_length(string({name})), 0) + 16" for name in self.keep
        )
        band_bytes_sql = (
            "aggregate(bands, 128L, (total, band) -> total + 8 + length(band))"
        )
        pieces, metrics = materialize_with_metrics(
            self.pieces, n_bytes=expr(f"sum({band_bytes_sql}{keep_bytes_sql})")
        )
        return replace(self, pieces=pieces, n_bytes=metrics["n_bytes"] or 0)

    def covering(
        self, points: DataFrame, salted: bool = False, where: str = "true"
    ) -> DataFrame:
        """Return one row per point and geometry that covers it; ``on_border`` flags points on the boundary.

        To avoid skew, either deduplicate the points by coordinates first or pass ``salted`` to salt hot cells.
        ``where`` is an additional SQL predicate over both sides of the join, applied before the exact test.
        """
        points = self.grid.near_points(points).withColumn(
            "cell", self.grid.cell_of_point()
        )
        pieces, join_keys = self.pieces, ["cell"]
        can_broadcast = self.n_bytes is not None and self.n_bytes <= MAX_BROADCAST_BYTES
        if self.n_bytes is not None and not can_broadcast:
            # Prune unused cells: a materialized index is reused across batches, and a small batch needs only a few.
            pieces = pieces.join(points.select("cell").distinct(), "cell", "left_semi")
        if salted and not can_broadcast:
            points, pieces, join_keys = skew.salt_hot_keys(points, pieces, join_keys)
        # Using a generator keeps band selection next to the join in the plan, so the other bands are never copied.
        band = expr(
            "explode(array(bands[int(pmod(floor(y * size(bands) / cell_size), size(bands)))]))"
        )
        # Hint the join strategy, because Spark underestimates the pieces' size from that of the compressed layer.
        candidates = (
            points.join(
                pieces.hint("broadcast" if can_broadcast else "merge"), join_keys
            )
            .filter(
                f"xmin <= x AND x <= xmax AND ymin <= y AND y <= ymax AND ({where})"
            )
            .withColumn("_band", band)
            .drop(*join_keys, *_PIECE_COLUMNS)
        )
        location = apply_arrow_udf(_place, "tinyint", "x", "y", "_band", filtered=True)
        matches = candidates.withColumn("_place", location).filter(
            f"_place != {edges.OUTSIDE}"
        )
        return matches.selectExpr(
            "* EXCEPT (_band, _place)", f"_place = {edges.ON_BORDER} AS on_border"
        )

    def containing(
        self, points: DataFrame, salted: bool = False, where: str = "true"
    ) -> DataFrame:
        """Like :meth:`covering`, but exclude matches where the point is on the boundary."""
        return (
            self.covering(points, salted, where)
            .filter("NOT on_border")
            .drop("on_border")
        )

    def tag(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join rows to the geometries that strictly contain their point, testing each distinct point once.

        ``how`` is 'left' to keep unmatched rows with nulls, or 'inner' to drop them.
        """
        point_counts = materialize(rows.groupBy("x", "y").count())
        salted_rows, matches, join_keys = skew.salt_hot_keys(
            rows,
            self.containing(point_counts.drop("count")),
            ["x", "y"],
            tally=point_counts,
        )
        return salted_rows.join(matches, join_keys, how).selectExpr(
            *rows.columns, *self.keep
        )
