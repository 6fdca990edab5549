"""Distance joins: points to boundaries in the plane, and points to points on the sphere.

Both are equi-joins on grid cells. Hot cells are salted to spread their points across several tasks.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tractile.functions.geometry import EARTH_RADIUS_M
from tractile.operators.grid import Grid
from tractile.operators.skew import MIN_HOT_ROWS, salted_join
from tractile.workspace import materialize

EDGES_PER_CELL = 6
# Distances (in degrees) that differ by at most this much are tied; distances below it are treated as zero.
DISTANCE_TIE_TOLERANCE = 1e-12
_RADIUS_GROWTH_FACTOR = 32

# The fractional position (0 to 1) along edge ``e`` of the point nearest to (x, y), and the distance to that point.
EDGE_FRACTION_SQL = """greatest(0D, least(1D, try_divide((x - e.x1) * (e.x2 - e.x1) + (y - e.y1) * (e.y2 - e.y1),
    (e.x2 - e.x1) * (e.x2 - e.x1) + (e.y2 - e.y1) * (e.y2 - e.y1))))"""
EDGE_DISTANCE_SQL = f"hypot(x - e.x1 - {EDGE_FRACTION_SQL} * (e.x2 - e.x1), y - e.y1 - {EDGE_FRACTION_SQL} * (e.y2 - e.y1))"


def join_edges_within_radius(
    points: DataFrame,
    layer: DataFrame,
    keep: Sequence[str],
    radius: float,
    grid: Grid | None = None,
) -> DataFrame:
    """Return one row per valid point and layer edge ``e`` within ``radius`` degrees, with their ``distance``.

    An edge that crosses several cells near the point is returned once per cell.
    """
    grid = (grid or Grid.fit(layer, edges_per_cell=EDGES_PER_CELL)).for_radius(radius)
    radius_sql = f"{radius!r}D"
    pieces = grid.cut(layer, keep, "listed").filter("size(edges) > 0")
    return (
        salted_join(
            points.withColumn("cell", grid.cells_near_point(radius)),
            pieces.hint("merge"),
            ["cell"],
        )
        .filter(f"greatest(xmin - x, x - xmax, ymin - y, y - ymax) <= {radius_sql}")
        .selectExpr(*points.columns, *keep, "explode(edges) AS e")
        .filter(
            f"greatest(e.y1 - y, y - e.y2, least(e.x1, e.x2) - x, x - greatest(e.x1, e.x2)) <= {radius_sql}"
        )
        .selectExpr("*", f"{EDGE_DISTANCE_SQL} AS distance")
        .filter(f"distance <= {radius_sql}")
    )


def with_nearest_boundary(
    points: DataFrame, layer: DataFrame, radius: float, grid: Grid
) -> DataFrame:
    """Add the ``gid`` and ``distance`` of the nearest boundary within ``radius`` degrees to distinct points.

    Ties are broken by smallest gid, and both columns are null if no boundary is in range. The search radius
    starts small and grows only for unmatched points, which avoids large-radius searches in dense areas.
    """
    matched_dfs, unmatched = [], materialize(points)
    search_radius = 2.0 ** grid.levels[0] / 16
    while True:
        candidates = join_edges_within_radius(
            unmatched.select("x", "y"),
            layer,
            ["gid"],
            min(search_radius + DISTANCE_TIE_TOLERANCE, radius),
            grid,
        )
        nearest = (
            candidates.groupBy("x", "y", "gid")
            .agg(
                expr(
                    f"IF(min(distance) < {DISTANCE_TIE_TOLERANCE}, 0D, min(distance)) AS distance"
                )
            )
            .selectExpr("*", "min(distance) OVER (PARTITION BY x, y) AS least")
            .filter(
                f"least <= {search_radius!r}D AND distance <= least + {DISTANCE_TIE_TOLERANCE}"
            )
            .groupBy("x", "y")
            .agg(expr("min(gid) AS gid"), expr("min_by(distance, gid) AS distance"))
        )
        joined = unmatched.join(nearest, ["x", "y"], "left")
        if search_radius >= radius:
            return reduce(DataFrame.unionByName, matched_dfs, joined)
        joined = materialize(joined)
        matched_dfs.append(joined.filter("gid IS NOT NULL"))
        unmatched = joined.filter("gid IS NULL").drop("gid", "distance")
        search_radius *= _RADIUS_GROWTH_FACTOR


def with_ecef_coordinates(points: DataFrame, prefix: str = "p") -> DataFrame:
    """Add three columns with the Earth-centred (ECEF) coordinates of ``x``, ``y`` in metres, on a spherical Earth."""
    radius_sql = f"{EARTH_RADIUS_M}D"
    return points.selectExpr(
        "*",
        f"{radius_sql} * cos(radians(y)) * cos(radians(x)) AS {prefix}0",
        f"{radius_sql} * cos(radians(y)) * sin(radians(x)) AS {prefix}1",
        f"{radius_sql} * sin(radians(y)) AS {prefix}2",
    )


def arc_to_chord_length(arc_length_m: float) -> float:
    """Convert a great-circle distance to its chord length, both in metres."""
    return (
        2
        * EARTH_RADIUS_M
        * math.sin(min(arc_length_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    )


def chord_distance_sql(prefix_a: str, prefix_b: str) -> str:
    """Return SQL for the chord distance between two points, given their :func:`with_ecef_coordinates` prefixes."""
    return f"sqrt({' + '.join(f'({prefix_a}{k} - {prefix_b}{k}) * ({prefix_a}{k} - {prefix_b}{k})' for k in range(3))})"


def join_points_within_radius(
    centres: DataFrame,
    points: DataFrame,
    radius_m: float,
    min_hot_rows: int = MIN_HOT_ROWS,
) -> DataFrame:
    """Return one row per centre and point at most ``radius_m`` metres apart on the sphere, with their ``distance_m``.

    Both DataFrames must have valid ``x`` and ``y`` and no other column in common; the result keeps the
    centre's coordinates. Points are binned into cells about one radius wide, with fewer per latitude band
    toward the poles and wrapping at the antimeridian. Each centre probes its 3 x 3 cell neighbourhood.
    ``points`` is scanned twice, first to find the hot cells to salt: those with more than ``min_hot_rows`` rows.
    """
    band_height = f"{math.degrees(radius_m / EARTH_RADIUS_M) * 1.000001!r}D"
    max_sectors = f"floor(360 * cos(radians((abs(band + 0.5D) + 0.5D) * {band_height})) / (1.05D * {band_height}))"
    n_sectors = f"IF({max_sectors} < 12, 1, {max_sectors})"
    sector = "floor((x + 180) / 360 * n_sectors)"
    extra_cols = [name for name in points.columns if name not in ("x", "y")]
    targets = (
        with_ecef_coordinates(points, "_q")
        .selectExpr("*", f"floor(y / {band_height}) AS band")
        .selectExpr("*", f"{n_sectors} AS n_sectors")
        .selectExpr(
            *extra_cols,
            "_q0",
            "_q1",
            "_q2",
            f"shiftleft(band, 32) + pmod({sector}, n_sectors) AS _cell",
        )
    )
    probes = (
        with_ecef_coordinates(centres, "_p")
        .selectExpr("*", "explode(sequence(0, 8)) AS around")
        .selectExpr(
            "*",
            f"floor(y / {band_height}) + around DIV 3 - 1 AS band",
            "around % 3 - 1 AS aside",
        )
        .selectExpr("*", f"{n_sectors} AS n_sectors")
        .filter("n_sectors > 1 OR aside = 0")
        .selectExpr(
            "*", f"shiftleft(band, 32) + pmod({sector} + aside, n_sectors) AS _cell"
        )
    )
    chord = chord_distance_sql("_p", "_q")
    diameter = f"{2 * EARTH_RADIUS_M}D"
    return (
        salted_join(targets, probes, ["_cell"], min_hot_rows=min_hot_rows)
        .filter(f"{chord} <= {arc_to_chord_length(radius_m)!r}D")
        .selectExpr(
            *centres.columns,
            *extra_cols,
            f"{diameter} * asin(least({chord} / {diameter}, 1D)) AS distance_m",
        )
    )
