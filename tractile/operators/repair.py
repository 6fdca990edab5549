"""Repair invalid shapes and preserve validity when snapping to a coordinate grid."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, explode_outer, expr, isnotnull

from tractile.functions import geometry
from tractile.kernels import ragged
from tractile.kernels.edges import Edges
from tractile.kernels.rings import find_topology_errors
from tractile.kernels.shapes import Shapes
from tractile.kernels.stitching import snap_round
from tractile.operators.batches import apply_arrow_udf
from tractile.operators.overlay import rebuild_polygons
from tractile.operators.validity import HAS_INVALID_VERTEX_SQL, with_validity
from tractile.workspace import materialize, materialize_with_metrics


def make_valid(shapes: DataFrame, key: str) -> DataFrame:
    """Add the validity ``status`` of each ``geom`` and rebuild invalid shapes from the region they enclose.

    ``geom`` becomes null if that region has zero area or the shape has an invalid vertex.
    """
    is_invalid_sql = "status != 'valid' AND geom IS NOT NULL"
    validated, metrics = materialize_with_metrics(
        with_validity(shapes), n=expr(f"count_if({is_invalid_sql})")
    )
    if not metrics["n"]:
        return validated
    invalid = validated.filter(is_invalid_sql)
    rebuilt = rebuild_polygons(invalid.filter(f"NOT {HAS_INVALID_VERTEX_SQL}"), key)
    repaired = invalid.drop("geom").join(rebuilt.hint("merge"), key, "left")
    return materialize(
        validated.filter(f"NOT ({is_invalid_sql})").unionByName(repaired)
    )


def snap_and_repair(
    shapes: DataFrame, grid_size: float = geometry.EXPORT_GRID
) -> DataFrame:
    """Snap each valid ``geom`` to a grid, repair any that become invalid and flag them as ``mended``.

    A repaired shape differs from the input only within 1.5 grid steps of its rings, and has
    no polygons if it collapses to zero area. Validity is checked exactly, in grid steps.
    """
    return _repair_snapped_shapes(
        shapes, geometry.snapped(grid=grid_size), grid_size, also_in_degrees=False
    )


def round_and_repair(shapes: DataFrame, decimals: int = 9) -> DataFrame:
    """Like :func:`snap_and_repair`, but round and keep every vertex. The result is also valid as doubles."""
    return _repair_snapped_shapes(
        shapes,
        geometry.round_coordinates(decimals=decimals),
        10.0**-decimals,
        also_in_degrees=True,
    )


def prepare_for_snapping(shapes: DataFrame, keep_valid: bool) -> DataFrame:
    """If ``keep_valid``, return shapes that stay valid when an export snaps them; otherwise return them unchanged."""
    return snap_and_repair(shapes).drop("mended") if keep_valid else shapes


def _repair_snapped_shapes(
    shapes: DataFrame, snapped_geom: Column, grid_size: float, also_in_degrees: bool
) -> DataFrame:
    # Rescale the grid step to a power of two so that every multiple is exactly representable as a double.
    scale = float(f"{1 / grid_size:.15g}")
    step = 2.0 ** math.floor(math.log2(grid_size))

    def quantize(points: np.ndarray) -> np.ndarray:
        return np.floor(points.view(float) * scale + 0.5).view(complex) * step

    def repair_batch(original: pa.Array, snapped: pa.Array) -> pa.Array:
        snapped_shapes = Shapes.from_arrow(snapped)
        is_invalid = (
            find_topology_errors(
                snapped_shapes._replace(points=quantize(snapped_shapes.points))
            )
            != "valid"
        )
        if also_in_degrees:
            is_invalid |= find_topology_errors(snapped_shapes) != "valid"
        row, start, end, weight = Shapes.from_arrow(original.filter(is_invalid)).edges(
            interior_left=True
        )[0]
        repaired = snap_round(
            Edges(row, quantize(start), quantize(end), weight),
            int(is_invalid.sum()),
            step,
        )
        repaired = repaired._replace(
            points=(repaired.points.view(float) / step / scale).view(complex), null=None
        )
        return repaired.to_arrow().take(
            pa.array(ragged.counts_to_offsets(is_invalid)[:-1], mask=~is_invalid)
        )

    repaired_geom = apply_arrow_udf(
        repair_batch, geometry.SHAPE_TYPE, "geom", "_on_grid", filtered=True
    )
    output_columns = {
        "geom": coalesce("_substitute", "_on_grid"),
        "mended": isnotnull("_substitute"),
    }
    # Wrap the expression in a generator so it is not inlined into the UDF arguments, where Spark cannot evaluate it.
    candidates = shapes.withColumn(
        "_on_grid", explode_outer(array(snapped_geom))
    ).withColumn("_substitute", repaired_geom)
    return candidates.withColumns(output_columns).drop("_on_grid", "_substitute")
