"""Spatial joins between layers of valid shapes: intersecting pairs, overlap area and shared boundary length.

Both layers are split on the same grid and joined by cell. Each pair of pieces yields partial results
for its cell, which are then summed per shape pair, so a pair of huge shapes is spread over many tasks.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tractile.functions.geometry import BOUNDS
from tractile.kernels import pieces, ragged
from tractile.operators.batches import Expansion, expand_rows
from tractile.operators.grid import Grid
from tractile.operators.skew import LookupTable, fanout_join, salt_hot_keys
from tractile.workspace import materialize

EDGES_PER_CELL = 64
# A coarse cell with fewer small shapes than this fits in one task and needs no salting.
MIN_HOT_CELL_ROWS = 1000
# Area shares up to this threshold are slivers from digitizing the same boundary twice, not real overlap.
SLIVER_SHARE = 0.000001
# A sum this small relative to its terms is floating-point error from shapes that only touch.
_ROUNDING_TOLERANCE = 4e-15

_INTERSECTION_TERMS_SCHEMA = (
    "crosses boolean, shared_length double, shared_area double, area_scale double"
)
_SIDE_COLUMNS = ("winding", "edges", "native", "area", *BOUNDS)


def find_intersecting_pairs(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    grid: Grid | None = None,
    measured: bool = True,
) -> DataFrame:
    """Return one row per intersecting left and right shape. Touching shapes match; null shapes never do.

    The keys must be unique within their layer and have different names on the two sides. If ``measured``,
    the result also has ``left_area``, ``right_area``, ``shared_area``, ``shared_length`` (the length
    of the shared boundary) and ``interiors_meet``.
    """
    grid = grid or Grid.fit(left, right, edges_per_cell=EDGES_PER_CELL)
    left_pieces = _prefix_side_columns(
        grid.cut(grid.near_shapes(left, 0), left_keys, "packed"), "left", left_keys
    )
    right_pieces = _prefix_side_columns(
        grid.cut(grid.near_shapes(right, 1), right_keys, "packed"), "right", right_keys
    )
    return _compute_intersections(
        grid, left_pieces, right_pieces, [*left_keys, *right_keys], "true", measured
    )


def find_neighbouring_pairs(
    layer: DataFrame, key: str = "gid", grid: Grid | None = None, measured: bool = True
) -> DataFrame:
    """Self-join a layer like :func:`find_intersecting_pairs`, returning each pair once with ``<key>_a < <key>_b``."""
    grid = grid or Grid.fit(layer, edges_per_cell=EDGES_PER_CELL)
    pieces_df = grid.cut(layer, [key], "packed")
    key_a, key_b = f"{key}_a", f"{key}_b"
    sides = _prefix_side_columns(
        pieces_df, "left", [f"{key} AS {key_a}"]
    ), _prefix_side_columns(pieces_df, "right", [f"{key} AS {key_b}"])
    return _compute_intersections(
        grid, *sides, [key_a, key_b], f"{key_a} < {key_b}", measured
    )


def find_overlaps_with_duplicates(layer: DataFrame, key: str = "gid") -> DataFrame:
    """Return ``<key>_a < <key>_b``, ``shared_area`` and both areas for overlapping pairs in a layer with duplicates.

    Shapes are deduplicated before measuring, and the results are then joined back to every duplicate.
    """
    hashed = layer.selectExpr(
        key, "geom", "concat(xxhash64(1, geom), ':', xxhash64(2, geom)) AS shape"
    )
    distinct_shapes = materialize(hashed.dropDuplicates(["shape"]))
    grid = Grid.fit(distinct_shapes, edges_per_cell=EDGES_PER_CELL)
    pieces_df = grid.cut(distinct_shapes, ["shape"], "packed")
    sides = _prefix_side_columns(
        pieces_df, "left", ["shape AS a"]
    ), _prefix_side_columns(pieces_df, "right", ["shape AS b"])
    pairs = _compute_intersections(grid, *sides, ["a", "b"], "a <= b").filter(
        "interiors_meet"
    )
    pairs = materialize(
        pairs.join(hashed.selectExpr("shape AS a", f"{key} AS left_key"), "a")
    )
    return (
        fanout_join(
            pairs, hashed.selectExpr("shape AS b", f"{key} AS right_key"), ["b"]
        )
        .filter("a < b OR left_key < right_key")
        .selectExpr(
            f"least(left_key, right_key) AS {key}_a",
            f"greatest(left_key, right_key) AS {key}_b",
            "shared_area",
            "least(left_area, right_area) AS smaller_area",
            "greatest(left_area, right_area) AS larger_area",
        )
    )


def intersect_versions(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Like :func:`find_intersecting_pairs`, but only for old and new shapes with the same ``key``."""
    grid = Grid.fit(old, new, edges_per_cell=EDGES_PER_CELL)
    left = _prefix_side_columns(grid.cut(old, [key], "packed"), "left", [key])
    right = _prefix_side_columns(
        grid.cut(new, [key], "packed"), "right", [f"{key} AS new_key"]
    )
    return _compute_intersections(grid, left, right, [key], f"{key} = new_key")


def compute_area_shares(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
) -> DataFrame:
    """Return overlapping pairs, excluding slivers, with the covered fraction of the left shape as ``share``."""
    pairs = find_intersecting_pairs(left, right, left_keys, right_keys)
    return pairs.selectExpr("*", "try_divide(shared_area, left_area) AS share").filter(
        f"share > {SLIVER_SHARE}"
    )


def coverage_exceeds_sql(min_pct: float) -> str:
    """Return a SQL predicate for whether the right shape covers strictly more than ``min_pct`` percent of the left."""
    if min_pct < 0:
        raise ValueError(f"min_pct must not be negative, got {min_pct}")
    return f"100 * shared_area > {float(min_pct)!r}D * left_area"


def find_overlapping_pairs(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    min_pct: float,
) -> DataFrame:
    """Return the pairs in which the right shape covers strictly more than ``min_pct`` percent of the left."""
    return find_intersecting_pairs(left, right, left_keys, right_keys).filter(
        coverage_exceeds_sql(min_pct)
    )


def filter_areas_by_overlap(
    areas: DataFrame, zones: DataFrame, min_pct: float
) -> DataFrame:
    """Return each area once if any single zone covers strictly more than ``min_pct`` percent of it."""
    pairs = find_overlapping_pairs(
        areas, zones.selectExpr("gid AS zone", "geom"), ["gid"], ["zone"], min_pct
    )
    return areas.join(pairs.select("gid"), "gid", "left_semi")


def _prefix_side_columns(
    pieces_df: DataFrame, side: str, keys: Sequence[str]
) -> DataFrame:
    return pieces_df.selectExpr(
        *keys, "cell", *(f"{name} AS {side}_{name}" for name in _SIDE_COLUMNS)
    )


def _plan_cell_joins(
    grid: Grid, left: DataFrame, right: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame, list[str]]]:
    """Yield both sides and the join keys of each join needed to cover all pairs of pieces.

    Two shapes are joined at the coarser of their native grid levels, where one piece is native and the other
    is native or promoted from a finer level. Promoted pieces never join each other and are salted in hot cells.
    """
    if len(grid.levels) == 1:
        yield left, right, ["cell"]
        return
    left = materialize(left)
    right = materialize(right)
    left_native = left.filter("left_native")
    right_native = right.filter("right_native")
    yield left_native, right_native, ["cell"]
    for promoted, native in (
        (left.filter("NOT left_native"), right_native),
        (right.filter("NOT right_native"), left_native),
    ):
        native_cells = LookupTable(native.select("cell").distinct(), ["cell"])
        if native_cells.n_bytes:
            yield salt_hot_keys(
                native_cells.join(promoted, "left_semi"),
                native,
                ["cell"],
                min_hot_rows=MIN_HOT_CELL_ROWS,
            )


def _compute_intersections(
    grid: Grid,
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    pair_filter: str,
    measured: bool = True,
) -> DataFrame:
    compare = pieces.relate if measured else pieces.meet

    def compute_cell_terms(batch: pa.RecordBatch) -> Iterator[Expansion]:
        left_pieces, right_pieces = (
            pieces.Pieces.from_arrow(batch, prefix) for prefix in ("left_", "right_")
        )
        terms = compare(
            left_pieces, right_pieces, [ragged.numbers(batch[name]) for name in BOUNDS]
        )
        intersecting_rows = np.flatnonzero(terms.pop("meets"))
        yield intersecting_rows, {
            name: values[intersecting_rows] for name, values in terms.items()
        }

    condition = f"""{pair_filter} AND left_xmin <= right_xmax AND right_xmin <= left_xmax
        AND left_ymin <= right_ymax AND right_ymin <= left_ymax
        AND length(left_edges) + length(right_edges) > 0"""
    passthrough_columns = [*keys, "left_area", "right_area"]
    joins = (
        first.join(second.hint("merge"), on).drop("_salt")
        for first, second, on in _plan_cell_joins(grid, left, right)
    )
    candidates = (
        reduce(DataFrame.unionByName, joins)
        .filter(condition)
        .selectExpr(
            *passthrough_columns,
            "cell",
            *(
                f"{side}_{name}"
                for side in ("left", "right")
                for name in ("winding", "edges")
            ),
            *(
                f"{'greatest' if 'min' in name else 'least'}(left_{name}, right_{name}) AS {name}"
                for name in BOUNDS
            ),
        )
    )
    if not measured:
        return expand_rows(candidates, compute_cell_terms, keys).distinct()
    return (
        expand_rows(
            candidates,
            compute_cell_terms,
            passthrough_columns,
            _INTERSECTION_TERMS_SCHEMA,
        )
        .groupBy(*passthrough_columns)
        .agg(
            expr("sum(shared_area) AS total"),
            expr("sum(shared_length) AS shared_length"),
            expr(
                f"any(crosses) OR sum(shared_area) > {_ROUNDING_TOLERANCE} * sum(area_scale) AS interiors_meet"
            ),
        )
        .selectExpr(
            *passthrough_columns,
            "IF(interiors_meet, greatest(least(total, left_area, right_area), 0D), 0D) AS shared_area",
            "shared_length",
            "interiors_meet",
        )
    )
