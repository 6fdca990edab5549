import math
import random

import pytest
from pyspark.sql.functions import expr, lit

from tests import exact
from tests.drawing import (
    box,
    layer,
    scale_and_translate,
    plain,
    ring,
    make_random_shape,
    make_random_valid_shapes,
)
from tests.shape_checks import assert_valid
from tractile.functions import geometry
from tractile.operators import overlay, repair
from tractile.operators.validity import with_validity


def assert_covers(result, operands, should_cover):
    """Assert that the result is valid and matches the region selected by `should_cover`, up to rounding error."""
    assert result is None or exact.find_topology_error(result) == "valid"
    face_areas = exact.area_by_coverage(result or [], *operands)
    assert (
        sum(
            area
            for (in_result, *flags), area in face_areas.items()
            if in_result != should_cover(flags)
        )
        < 1e-12
    )


@pytest.fixture(params=[1, 64], ids=["many cells", "few cells"])
def any_cell_size(request, monkeypatch):
    monkeypatch.setattr(overlay, "EDGES_PER_CELL", request.param)


@pytest.mark.usefixtures("any_cell_size")
def test_dissolve_matches_brute_force(spark):
    shapes = [
        scale_and_translate(shape, k % 3 - 4, -3)
        for k, shape in enumerate(make_random_valid_shapes(6, 180))
    ]
    dissolved = overlay.dissolve(
        layer(spark, shapes).withColumn("unit", expr("gid DIV 3")), ["unit"]
    ).collect()
    assert len(dissolved) == 60
    for unit, geom in dissolved:
        assert_covers(plain(geom), shapes[3 * unit : 3 * unit + 3], any)


@pytest.mark.usefixtures("any_cell_size")
def test_nested_dissolve_matches_dissolving_each_level_separately(spark):
    shapes = [
        scale_and_translate(shape, k % 3 - 4, -3)
        for k, shape in enumerate(make_random_valid_shapes(6, 60))
    ]
    units_df = layer(spark, shapes).selectExpr(
        "geom", "gid DIV 2 AS small", "gid DIV 6 AS large"
    )
    dissolved = overlay.dissolve(
        units_df, ["small", "large"], nested=True, count="n"
    ).collect()
    for level, (unit, size) in enumerate([("small", 2), ("large", 6)]):
        expected = {
            code: (size, geom)
            for code, geom in overlay.dissolve(units_df, [unit]).collect()
        }
        assert {
            row.code: (row.n, row.geom) for row in dissolved if row.level == level
        } == expected


def test_dissolve_keeps_thin_holes_and_parts_that_touch_at_corners(spark):
    sliver_xmax = 1 + 2.0**-40
    boxes = [
        box(0, 0, 3, 1),
        box(0, 1, 1, 2),
        box(sliver_xmax, 1, 3, 2),
        box(0, 2, 3, 3),
        box(3, 3, 4, 4),
    ]
    shapes = [[[shell]] for shell in boxes + boxes[:1] * 50]
    ((_, geom),) = overlay.dissolve(
        layer(spark, shapes).withColumn("unit", lit("all")), ["unit"]
    ).collect()
    assert sorted(map(len, geom)) == [1, 2]
    assert exact.area(plain(geom)) == 10 - 2.0**-40


def test_dissolve_merges_coincident_boundaries_with_different_vertices(spark):
    shapes = [[[box(0, 0, 4, 4)]], [[ring(0, 0, 1, 0, 4, 0, 4, 3, 4, 4, 0, 4)]]]
    ((_, geom),) = overlay.dissolve(
        layer(spark, shapes).withColumn("unit", lit("all")), ["unit"]
    ).collect()
    assert_covers(plain(geom), shapes, any)


@pytest.mark.usefixtures("any_cell_size")
def test_clip_matches_brute_force(spark):
    def make_spaced_shapes(seed, count, group_size):
        return [
            scale_and_translate(shape, 8 * (k // group_size) - 160, k % 2)
            for k, shape in enumerate(make_random_valid_shapes(seed, count))
        ]

    shapes = make_spaced_shapes(7, 80, 2)
    masks = make_spaced_shapes(8, 80, 2)
    clipped = dict(
        overlay.clip(
            layer(spark, shapes), layer(spark, masks + masks[:9] + [None])
        ).collect()
    )
    for gid, shape in enumerate(shapes):
        operands = [shape, *masks[gid // 2 * 2 : gid // 2 * 2 + 2]]
        assert_covers(
            plain(clipped.get(gid)), operands, lambda flags: flags[0] and any(flags[1:])
        )


@pytest.mark.usefixtures("any_cell_size")
def test_repair_matches_brute_force(spark):
    rng = random.Random(9)
    shapes = [scale_and_translate(make_random_shape(rng), -90, 40) for _ in range(150)]
    shapes += [
        [[vertices[:-1] for vertices in polygon] for polygon in shape]
        for shape in shapes[:20]
    ]
    for row in repair.make_valid(layer(spark, shapes), "gid").collect():
        assert_covers(plain(row.geom), [shapes[row.gid]], all)


@pytest.mark.parametrize("origin", [(-89.3, 43.1), (-0.3, -0.2)])
def test_rebuilt_polygons_are_valid_despite_floating_point_near_misses(spark, origin):
    rng = random.Random(5)
    shapes = [make_random_shape(rng) for _ in range(1500)]
    rebuilt_df = overlay.rebuild_polygons(
        layer(spark, [scale_and_translate(shape, *origin, 0.1) for shape in shapes]),
        "gid",
    )
    actual = {gid: plain(geom) for gid, geom in rebuilt_df.collect()}
    assert_valid(list(actual.values()))
    expected = [float(exact.area_by_coverage(shape)[True,]) / 100 for shape in shapes]
    assert [
        exact.area(actual.get(gid, [])) for gid in range(len(shapes))
    ] == pytest.approx(expected, abs=1e-10)


def test_round_and_repair_fixes_geometries_invalidated_by_rounding(spark):
    hole_on_slope = [[ring(0, 0, 3, 1, 0, 4), ring(0.75, 0.25, 1, 2, 0.5, 2)]]
    shapes_df = layer(spark, [hole_on_slope, [[box(0, 0, 0.01, 1)]], None])
    rounded = dict(repair.round_and_repair(shapes_df, 1).drop("mended").collect())
    shape = plain(rounded[0])
    assert (
        rounded[1] == []
        and rounded[2] is None
        and exact.find_topology_error(shape) == "valid"
    )
    assert exact.area(shape) == pytest.approx(exact.area(hole_on_slope), abs=0.2)


def test_snap_and_repair_changes_coverage_only_near_boundaries(spark):
    rng = random.Random(3)
    shapes = [
        scale_and_translate(
            shape, rng.randrange(-64, 0) / 16, rng.randrange(64) / 16, scale
        )
        for shape in make_random_valid_shapes(4, 120)
        for scale in (0.375, 0.75, 2.625)
    ]
    for _ in range(100):
        radii = [rng.uniform(1, 12) for _ in range(60)]
        shapes.append(
            [
                [
                    ring(
                        *(
                            r * f(k * math.pi / 30)
                            for k, r in enumerate(radii)
                            for f in (math.cos, math.sin)
                        )
                    )
                ]
            ]
        )
    first_pass_df = repair.snap_and_repair(
        layer(spark, shapes).withColumn("plain", geometry.snapped(grid=1)), 1
    )
    n_repaired = 0
    for gid, *results in (
        repair.snap_and_repair(
            first_pass_df.selectExpr("gid", "plain", "geom AS once", "geom"), 1
        )
        .drop("mended")
        .collect()
    ):
        (snapped, repaired, repaired_twice), shape = map(plain, results), shapes[gid]
        assert repaired_twice == repaired and (
            not repaired or exact.find_topology_error(repaired) == "valid"
        )
        assert (repaired == snapped) == (
            not snapped or exact.find_topology_error(snapped) == "valid"
        )
        n_repaired += repaired != snapped
        sample_points = [
            (rng.uniform(-12, 16), rng.uniform(-12, 20))
            for _ in range(20 * (repaired != snapped))
        ]
        changed_points = [
            point
            for point in sample_points
            if exact.place(point, repaired) != exact.place(point, shape)
        ]
        assert (
            not changed_points
            or exact.distances_to_rings(changed_points, *exact.get_rings(shape)).max()
            <= 1.5
        )
    assert n_repaired > 80


def test_validity_reports_structural_errors_first_in_priority_order(spark):
    square = box(0, 0, 1, 1)
    bowtie = ring(0, 0, 1, 1, 1, 0, 0, 1)
    cases = {
        "empty": [None, [], [[]], [[[(999, 0)]], None]],
        "bad_coordinate": [
            [[[(0, 91)]]],
            [[None, [None]]],
            [[[(float("nan"), 0)]]],
            [[[(None, 0), *square]]],
        ],
        "short_ring": [[[None]], [[square[:-1], square[:3]]], [[square, []]]],
        "open_ring": [[[bowtie[:-1]]]],
        "self_intersection": [[[bowtie]], [[[(0, 0)] * 4]]],
        "valid": [[[[square[0], *square, square[0]]]], [[square[::-1]]]],
    }
    actual = with_validity(
        layer(spark, [shape for shapes in cases.values() for shape in shapes])
    ).collect()
    assert [row.status for row in actual] == [
        status for status, shapes in cases.items() for _ in shapes
    ]
