"""Geometry validation following OGC Simple Features, with zero tolerance."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tractile.kernels import rings
from tractile.kernels.shapes import Shapes
from tractile.operators.batches import SMALL_SLICE_BYTES, apply_arrow_udf


def _any_ring_sql(predicate: str) -> str:
    return f"coalesce(exists(geom, polygon -> exists(polygon, ring -> {predicate})), false)"


HAS_INVALID_VERTEX_SQL = _any_ring_sql(
    "exists(ring, v -> NOT coalesce(abs(v.x) <= 180 AND abs(v.y) <= 90, false))"
)

STRUCTURAL_ERROR_SQL = f"""CASE
    WHEN geom IS NULL OR size(geom) = 0 OR exists(geom, p -> p IS NULL OR size(p) = 0) THEN 'empty'
    WHEN {HAS_INVALID_VERTEX_SQL} THEN 'bad_coordinate'
    WHEN {_any_ring_sql("ring IS NULL OR size(ring) < 4")} THEN 'short_ring'
    WHEN {_any_ring_sql("ring[0] != element_at(ring, -1)")} THEN 'open_ring' END"""


def _topological_fault(geom: pa.Array) -> pa.Array:
    return pa.array(rings.find_topology_errors(Shapes.from_arrow(geom)), pa.string())


def with_validity(shapes: DataFrame) -> DataFrame:
    """Add ``status``: 'valid', or the first validation error found in ``geom``.

    In order of precedence, the errors are 'empty', 'bad_coordinate', 'short_ring', 'open_ring',
    'self_intersection', 'bad_hole' (outside its shell, overlapping or sharing a segment with another ring, or
    disconnecting the interior) and 'polygons_overlap'. Winding order and repeated vertices are not errors.
    """
    well_formed_geom = expr("IF(status IS NULL, geom, NULL)")
    topology_status = apply_arrow_udf(
        _topological_fault,
        "string",
        well_formed_geom,
        filtered=True,
        slice_bytes=SMALL_SLICE_BYTES,
    )
    validated = shapes.withColumn("status", expr(STRUCTURAL_ERROR_SQL))
    return validated.withColumn("status", coalesce("status", topology_status))
