"""Exact grid-based density clustering (DBSCAN) of weighted geographic points (Gan and Tao, 2015).

Points are bucketed into cubes small enough that all points in a cube are neighbours. If a cube meets
the minimum weight, its points are core points without any pairwise comparison. Clusters are connected
components of cubes rather than points, so the cost stays linear regardless of density.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tractile.operators import proximity
from tractile.operators.graph import connected_components
from tractile.operators.skew import salt_hot_keys, salted_join
from tractile.workspace import materialize, materialize_with_metrics, spread

# Two cubes with at most this many point pairs are compared by brute force.
MAX_DIRECT_PAIRS = 1000

_AXES = range(3)


def with_density_clusters(
    points: DataFrame,
    weight_col: str,
    metres: float,
    min_weight: int,
    max_direct_pairs: int = MAX_DIRECT_PAIRS,
) -> DataFrame:
    """Add ``role``, ``cluster_x`` and ``cluster_y`` to distinct, valid points with positive integer weights.

    A point is 'core' if the total weight within ``metres`` is at least ``min_weight``, 'border' if a core
    point is within that radius, and 'noise' otherwise. Each cluster is labelled with its smallest core point,
    and a border point takes the smallest label among its neighbouring core points.
    """
    if metres < 12:
        raise ValueError(
            "metres must be at least 12, or the cubes cannot be numbered in 64 bits"
        )
    cube_size_sql = (
        f"{proximity.arc_to_chord_length(metres) / math.sqrt(3) * 0.999999!r}D"
    )
    cube_id_sql = " + ".join(
        f"shiftleft(floor(p{k} / {cube_size_sql}), {21 * k})" for k in _AXES
    )
    bucketed = proximity.with_ecef_coordinates(
        points.selectExpr("x", "y", f"{weight_col} AS weight")
    )
    bucketed = materialize(
        bucketed.selectExpr("x", "y", "weight", f"{cube_id_sql} AS cube")
    )
    dense_cubes = (
        bucketed.groupBy("cube")
        .agg(expr(f"sum(weight) >= {min_weight} AS core"))
        .filter("core")
    )
    flagged = salted_join(bucketed, dense_cubes, ["cube"], "left")

    # Only points in sparse cubes need a neighbour search, and each such cube has fewer than ``min_weight`` points.
    candidates = bucketed.selectExpr("x", "y", "weight AS near_weight")
    neighbours = proximity.join_points_within_radius(
        flagged.filter("core IS NULL"), candidates, metres
    )
    sparse_points = neighbours.groupBy(*bucketed.columns).agg(
        expr(f"sum(near_weight) >= {min_weight} AS core")
    )
    classified = materialize(sparse_points.unionByName(flagged.filter("core")))
    cores = classified.filter("core")
    non_cores = classified.filter("NOT core")
    cores = materialize(
        salted_join(cores, _label_clusters(cores, metres, max_direct_pairs), ["cube"])
    )

    core_neighbours = proximity.join_points_within_radius(
        non_cores.select("x", "y"), cores.select("x", "y", "name"), metres
    )
    non_cores = non_cores.join(
        core_neighbours.groupBy("x", "y").agg(expr("min(name) AS name")),
        ["x", "y"],
        "left",
    )
    return (
        cores.selectExpr("x", "y", "weight", "'core' AS role", "name")
        .union(
            non_cores.selectExpr(
                "x", "y", "weight", "IF(name IS NULL, 'noise', 'border')", "name"
            )
        )
        .selectExpr(
            "x",
            "y",
            f"weight AS {weight_col}",
            "role",
            "name.x AS cluster_x",
            "name.y AS cluster_y",
        )
    )


def _label_clusters(
    cores: DataFrame, metres: float, max_direct_pairs: int
) -> DataFrame:
    """Return the cluster label, ``name``, for each ``cube`` that contains core points."""
    cores, radius_sql = (
        proximity.with_ecef_coordinates(cores),
        f"{proximity.arc_to_chord_length(metres)!r}D",
    )
    bounds_sql = ", ".join(f"min(p{k}) AS low{k}, max(p{k}) AS high{k}" for k in _AXES)
    bbox = expr(f"struct(count(*) AS n, {bounds_sql}) AS box")
    cubes = materialize(
        cores.groupBy("cube").agg(expr("min(struct(x, y)) AS first"), bbox)
    )

    join_sides = (
        cubes.selectExpr("first.*", f"cube AS {side}", f"box AS {side}_box")
        for side in "ab"
    )
    pairs, metrics = materialize_with_metrics(
        proximity.join_points_within_radius(*join_sides, 3.001 * metres)
        .filter(
            f"a < b AND {_box_distance_sql('a_box.low', 'a_box.high', 'b_box')} <= {radius_sql}"
        )
        .selectExpr(
            "a",
            "b",
            "b_box",
            f"distance_m <= {metres} AS sure",
            f"NOT sure AND a_box.n * b_box.n > {max_direct_pairs} AS costly",
        ),
        costly=expr("any(costly)"),
    )

    def filter_connected_pairs(candidate_pairs: DataFrame) -> DataFrame:
        a_points = salted_join(
            cores.withColumnRenamed("cube", "a"),
            candidate_pairs,
            ["a"],
            min_hot_rows=max_direct_pairs,
        )
        probe_points = materialize(
            spread(
                a_points.filter(
                    f"{_box_distance_sql('p', 'p', 'b_box')} <= {radius_sql}"
                ),
                "x",
                "y",
            )
        )
        b_points = cores.selectExpr("cube AS b", *(f"p{k} AS q{k}" for k in _AXES))
        # Salt dense cubes to distribute their probe points across tasks; the semi join stops at each point's first match.
        probe_points, b_points, join_keys = salt_hot_keys(
            probe_points, b_points, ["b"], min_hot_rows=100
        )
        conditions = [
            *(f"facing.{key} = other.{key}" for key in join_keys),
            f"{proximity.chord_distance_sql('p', 'q')} <= {radius_sql}",
        ]
        matched = (
            spread(probe_points, *join_keys)
            .alias("facing")
            .join(b_points.alias("other"), expr(" AND ".join(conditions)), "left_semi")
        )
        return matched.select("a", "b").distinct()

    edges = (
        pairs.filter("sure")
        .select("a", "b")
        .union(filter_connected_pairs(pairs.filter("NOT sure AND NOT costly")))
    )
    components = materialize(connected_components(edges))
    if metrics["costly"]:
        # Nearly all pairs of dense cubes are already in the same component and can skip the comparison.
        costly_pairs = pairs.filter("costly")
        for side in "ab":
            costly_pairs = costly_pairs.join(
                components.toDF(side, f"{side}_component"), side, "left"
            )
        disconnected_pairs = costly_pairs.filter(
            "coalesce(a_component, a) != coalesce(b_component, b)"
        )
        components = materialize(
            connected_components(
                filter_connected_pairs(disconnected_pairs).union(components)
            )
        )

    members = cubes.join(components.toDF("cube", "component"), "cube", "left")
    members = members.selectExpr(
        "cube", "first", "coalesce(component, cube) AS component"
    )
    labels = members.groupBy("component").agg(expr("min(first) AS name"))
    return salted_join(members, labels, ["component"]).select("cube", "name")


def _box_distance_sql(low_prefix: str, high_prefix: str, box_col: str) -> str:
    """Return SQL for the distance from the box with corners ``low_prefix`` and ``high_prefix`` to the struct ``box_col``."""
    gaps = (
        f"greatest(0D, {low_prefix}{k} - {box_col}.high{k}, {box_col}.low{k} - {high_prefix}{k})"
        for k in _AXES
    )
    return f"sqrt({' + '.join(f'{gap} * {gap}' for gap in gaps)})"
