import math
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest

from tests import exact
from tests.drawing import (
    box,
    layer,
    scale_and_translate,
    ring,
    make_random_valid_shapes,
)
from tractile.operators import proximity, shape_join
from tractile.operators.grid import Grid
from tractile.operators.point_join import ShapeIndex

GRIDS = {
    "fitted": None,
    "fine": Grid.uniform(-1),
    "coarse": Grid.uniform(4),
    "mixed": Grid({0: -2, 1: -1, 2: 0, 3: 2}),
}


def create_points_df(spark, points):
    return spark.createDataFrame(points, "x double, y double").coalesce(2)


@pytest.fixture(scope="module")
def placements():
    star = [
        (math.cos(k * math.pi / 150), math.sin(k * math.pi / 150), 2 + k % 2)
        for k in range(300)
    ]
    shapes = [
        scale_and_translate(shape, -3, -3) for shape in make_random_valid_shapes(2, 40)
    ]
    shapes += [[[ring(*(value for x, y, r in star for value in (x * r, y * r)))]], None]
    points = [(i / 2, j / 2) for i in range(-8, 9) for j in range(-8, 9)]
    locations = {
        (*point, gid): exact.place(point, shape)
        for point in points
        for gid, shape in enumerate(shapes[:-1])
    }
    return shapes, points, locations


@pytest.mark.parametrize("grid", GRIDS.values(), ids=GRIDS)
def test_point_in_polygon_join_is_exact_on_any_grid(spark, placements, grid):
    shapes, points, locations = placements
    actual = (
        ShapeIndex.build(layer(spark, shapes), grid=grid)
        .covering(create_points_df(spark, points))
        .collect()
    )
    assert sorted(actual) == sorted(
        (*key, location == "border")
        for key, location in locations.items()
        if location != "outside"
    )


@pytest.mark.parametrize(
    "grid, stored", [("fitted", False), ("fitted", True), ("mixed", False)]
)
def test_tag_preserves_duplicate_unmatched_and_invalid_points(
    spark, placements, grid, stored
):
    shapes, points, locations = placements
    rows = (
        points
        + points[100:140]
        + [(None, 1.0), (None, None), (math.inf, 0.0), (-999.0, -999.0)]
    )
    index = ShapeIndex.build(layer(spark, shapes), grid=GRIDS[grid])
    actual = (
        (index.stored() if stored else index)
        .tag(create_points_df(spark, rows))
        .collect()
    )
    gids_by_point = {
        point: [
            gid
            for gid in range(len(shapes))
            if locations.get((*point, gid)) == "inside"
        ]
        for point in rows
    }
    assert Counter(map(tuple, actual)) == Counter(
        (*point, gid) for point in rows for gid in gids_by_point[point] or [None]
    )


@pytest.mark.parametrize("origin", [(-89.4, 43.1), (0.0, 0.0)])
def test_point_in_polygon_join_is_exact_within_rounding_error_of_slanted_edges(
    spark, origin
):
    shape = scale_and_translate([[ring(-0.3, -0.1, 0.41, 0.13, 0.07, 0.53)]], *origin)
    edges = exact.segments(shape[0][0])
    points = [
        tuple(p + (q - p) * k / 500 for p, q in zip(a, b))
        for a, b in edges
        for k in range(500)
    ]
    actual = (
        ShapeIndex.build(layer(spark, [shape]))
        .covering(create_points_df(spark, points))
        .collect()
    )
    expected = {point: exact.place(point, shape) for point in points}
    assert {
        (x, y): "border" if on_border else "inside" for x, y, _, on_border in actual
    } == {
        point: location for point, location in expected.items() if location != "outside"
    }


def test_shapes_of_very_different_sizes_use_separate_grid_levels(spark):
    shapes = [[[box(k / 1000, 0, (k + 1) / 1000, 0.001)]] for k in range(50)] + [
        [[box(-170, -80, 170, 80)]]
    ]
    index = ShapeIndex.build(layer(spark, shapes))
    assert len(index.grid.levels) == 2 and index.pieces.count() < 500
    assert sorted(
        row.gid
        for row in index.containing(
            create_points_df(spark, [(0.0105, 0.0005)])
        ).collect()
    ) == [10, 50]


@pytest.fixture(scope="module")
def relations():
    rng = random.Random(3)
    shapes = [
        scale_and_translate(shape, rng.randint(-6, 0), rng.randint(-6, 0))
        for shape in make_random_valid_shapes(3, 50)
    ]
    expected = {}
    for (i, a), (j, b) in combinations(enumerate(shapes), 2):
        shared_area = exact.area_by_coverage(a, b)[True, True]
        if shared_area or exact.find_ring_intersections(
            exact.get_rings(a), exact.get_rings(b)
        ):
            expected[i, j] = pytest.approx(
                (float(shared_area), exact.shared_length(a, b), shared_area > 0),
                abs=1e-12,
            )
    return shapes, expected


def collect_overlap_metrics(pairs_df):
    return {
        tuple(row[:2]): (row.shared_area, row.shared_length, row.interiors_meet)
        for row in pairs_df.collect()
    }


@pytest.mark.parametrize("grid", GRIDS.values(), ids=GRIDS)
def test_self_join_matches_brute_force_on_any_grid(spark, relations, grid):
    shapes, expected = relations
    assert (
        collect_overlap_metrics(
            shape_join.find_neighbouring_pairs(layer(spark, [*shapes, None]), grid=grid)
        )
        == expected
    )


def test_intersection_join_is_symmetric(spark, relations):
    shapes, expected = relations
    actual = collect_overlap_metrics(
        shape_join.find_intersecting_pairs(
            layer(spark, shapes, "a"), layer(spark, shapes, "b"), ["a"], ["b"]
        )
    )
    assert {(b, a): metrics for (a, b), metrics in actual.items() if a > b} == expected
    assert [actual[k, k][0] for k in range(len(shapes))] == pytest.approx(
        [exact.area(shape) for shape in shapes]
    )


def test_overlap_threshold_is_exclusive_and_applied_per_zone(spark):
    areas = [[[box(x, 0, x + 10, 10)]] for x in (0, 20, 40)]
    zones = [
        [[box(west, -1, east, 11)]]
        for west, east in ((-1, 2), (20, 21.5), (28.5, 30), (40, 43), (47, 50))
    ]
    assert [
        row.gid
        for row in shape_join.filter_areas_by_overlap(
            layer(spark, areas), layer(spark, zones), 20
        ).collect()
    ] == [2]


def test_nearest_boundary_search_expands_to_max_radius(spark):
    shapes = [
        scale_and_translate(shape, 7 * k, 0, 0.125)
        for k, shape in enumerate(make_random_valid_shapes(4, 3))
    ]
    shapes.append(shapes[0])
    points = [(i / 2, j / 2) for i in range(-8, 36) for j in range(-6, 6)]
    actual = proximity.with_nearest_boundary(
        create_points_df(spark, points), layer(spark, shapes), 2.6, Grid.uniform(-4)
    ).collect()
    distance_matrix = np.array(
        [exact.distances_to_rings(points, *exact.get_rings(shape)) for shape in shapes]
    ).T
    assert {(row.x, row.y): (row.gid, row.distance) for row in actual} == {
        point: (
            (distances.argmin(), pytest.approx(distances.min(), abs=1e-12))
            if distances.min() <= 2.6
            else (None, None)
        )
        for point, distances in zip(points, distance_matrix)
    }


def test_radius_join_wraps_at_antimeridian_and_poles(spark):
    rng = random.Random(5)
    clusters = [
        (0, 0, 0.03),
        (180, 10, 0.03),
        (30, 80, 0.2),
        (0, 89.99, 180),
        (0, -89.97, 60),
    ]
    points = [
        (
            (x + rng.uniform(-width, width) + 180) % 360 - 180,
            max(min(y + rng.uniform(-0.02, 0.02), 90.0), -90.0),
        )
        for (x, y, width), _ in product(clusters, range(80))
    ]
    rows = [(k, *point) for k, point in enumerate(points)]
    point_dfs = (
        spark.createDataFrame(rows, f"{id_col} long, x double, y double").coalesce(2)
        for id_col in "ab"
    )
    actual = sorted(
        (row.a, row.b, row.distance_m)
        for row in proximity.join_points_within_radius(*point_dfs, 1000).collect()
    )
    distances_m = exact.great_circle_m(np.array(points)[:, None], np.array(points))
    assert [list(row[:2]) for row in actual] == np.argwhere(
        distances_m <= 1000
    ).tolist()
    assert [row[2] for row in actual] == pytest.approx(
        distances_m[distances_m <= 1000], abs=1e-6
    )


@pytest.mark.parametrize(
    "west, n_with_large", [(40, 0), (-1, 3600)], ids=["far away", "covering"]
)
def test_one_large_shape_does_not_cause_join_skew(spark, west, n_with_large):
    small_shapes = [
        [[box(i / 4096, j / 4096, (i + 1) / 4096, (j + 1) / 4096)]]
        for i in range(1, 61)
        for j in range(1, 61)
    ]
    shapes_df = layer(
        spark, [*small_shapes, [[box(west, -1, west + 3, 2)]]]
    ).repartition(8)
    assert (
        shape_join.find_neighbouring_pairs(shapes_df).count()
        == 2 * 59 * (60 + 59) + n_with_large
    )

    grid = Grid.fit(shapes_df, edges_per_cell=shape_join.EDGES_PER_CELL)
    sides = (
        shape_join._prefix_side_columns(grid.cut(shapes_df, [], "packed"), side, [])
        for side in ("left", "right")
    )
    for left_df, right_df, join_keys in shape_join._plan_cell_joins(grid, *sides):
        key_counts = (
            left_df.groupBy(join_keys)
            .count()
            .join(right_df.groupBy(join_keys).count(), join_keys)
            .collect()
        )
        assert all(
            row[-2] * row[-1] <= shape_join.MIN_HOT_CELL_ROWS for row in key_counts
        )


def test_grid_prefilter_keeps_only_shapes_and_points_near_all_fitted_layers(spark):
    areas_df = layer(
        spark, [[[box(x, 0.1, x + 0.1, 0.2)]] for x in range(-50, 50)] + [None]
    )
    zones_df = layer(spark, [[[box(-50, 0, -49, 1)]], [[box(49.05, 0, 49.2, 1)]]])
    grid = Grid.fit(areas_df, zones_df, edges_per_cell=64)
    assert sorted(row.gid for row in grid.near_shapes(areas_df, 0).collect()) == [
        0,
        1,
        99,
    ]
    assert grid.near_points(
        create_points_df(spark, [(0.05, 0.15), (49.07, 0.15)])
    ).collect() == [(49.07, 0.15)]
