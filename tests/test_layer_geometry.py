import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests import exact
from tests.compare import run_sql
from tests.drawing import (
    batch,
    block_group,
    box,
    layer,
    plain,
    ring,
    make_random_valid_shapes,
)
from tests.shape_checks import assert_simplified, assert_valid, n_vertices, snap_to_grid
from tractile.operators import shape_join
from tractile.operators.labels import with_label_point
from tractile.operators.simplify import simplify, simplify_coverage
from tractile.plans import layer_geometry
from tractile.sources.inputs import BOUNDARY_LAYERS
from tractile.statements import build_statement


@pytest.fixture(scope="module")
def shapes(read_rows):
    return {
        (name, row["gid"]): plain(row["geom"])
        for name in BOUNDARY_LAYERS
        for row in read_rows(name)
    }


def test_simplify_preserves_validity_with_closely_spaced_rings(spark):
    input_shapes = make_random_valid_shapes(10, 600)
    bulge_over_hole = [
        [ring(0, 0, 50, 0, 50, 20, 25, 22, 0, 20), box(24, 20.5, 26, 21)]
    ]
    input_shapes.append(bulge_over_hole)
    for row in simplify(layer(spark, input_shapes), 3).collect():
        assert_simplified(input_shapes[row.gid], plain(row.geom), 3)
        assert exact.find_topology_error(plain(row.geom)) == "valid"


def test_layer_simplify(spark, data_dir, shapes):
    rows = layer_geometry.layer_simplify(spark, data_dir).collect()
    assert len(rows) == 2 * sum(
        name in ("state_areas", "zip_areas") for name, _ in shapes
    )
    assert_valid([plain(row.geometry) for row in rows])
    for level, tolerance in layer_geometry.MAP_LEVELS.items():
        vertex_count = baseline_count = 0
        for row in rows:
            if row.level == level and (before := shapes[row.layer, row.gid]):
                assert_simplified(before, after := plain(row.geometry), tolerance)
                assert (row.n_vertices_before, row.n_vertices_after) == (
                    n_vertices(before),
                    n_vertices(after),
                )
                vertex_count += row.n_vertices_after
                baseline_count += sum(
                    max(4, len(exact.douglas_peucker(coords, tolerance)))
                    for coords in exact.get_rings(before)
                )
        assert vertex_count <= 1.1 * baseline_count


def collect_spatial_relations(spark, input_shapes):
    pairs = shape_join.find_neighbouring_pairs(layer(spark, input_shapes)).collect()
    return {
        (row.gid_a, row.gid_b): (row.interiors_meet, row.shared_length > 0)
        for row in pairs
    }


def test_shared_border_simplify(spark, data_dir, shapes):
    rows = layer_geometry.shared_border_simplify(spark, data_dir).collect()
    before = [shapes["block_groups", row.gid] for row in rows]
    after = [plain(row.geometry) for row in rows]
    assert len(rows) == sum(
        name == "block_groups" and shape is not None
        for (name, _), shape in shapes.items()
    )
    assert_valid(after)
    assert collect_spatial_relations(spark, after) == collect_spatial_relations(
        spark, before
    )

    owners_before = defaultdict(set)
    owners_after = defaultdict(set)
    for shape_index, (original, simplified) in enumerate(zip(before, after)):
        assert_simplified(original, simplified, 0.0001)
        for owners_by_vertex, shape in (
            (owners_before, original),
            (owners_after, simplified),
        ):
            for vertex in sum(exact.get_rings(shape), []):
                owners_by_vertex[vertex].add(shape_index)
    assert all(
        owners_before[vertex] == shape_indices
        for vertex, shape_indices in owners_after.items()
    )

    baseline_count = 0
    for coords in (coords for shape in before for coords in exact.get_rings(shape)):
        interior_indices = range(1, len(coords) - 1)
        arc_ends = [
            0,
            *(
                i
                for i in interior_indices
                if owners_before[coords[i]]
                - (owners_before[coords[i - 1]] & owners_before[coords[i + 1]])
            ),
            len(coords) - 1,
        ]
        baseline_count += 1 + sum(
            len(exact.douglas_peucker(coords[i : j + 1], 0.0001)) - 1
            for i, j in pairwise(arc_ends)
        )
    assert sum(row.n_vertices_after for row in rows) <= 1.1 * baseline_count


def test_simplify_coverage_preserves_islands_slivers_and_t_junctions(spark):
    island = ring(4, 4, 6, 4.1, 8, 4, 8, 8, 4, 8)
    input_shapes = [
        [
            [
                ring(
                    0, 0, 10, -0.4, 20, 0, 20.2, 5, 20, 10, 15, 10.25, 5, 10.25, 0, 10
                ),
                island[::-1],
            ]
        ],
        [[island[2:] + island[1:3]]],
        [[ring(20, 0, 20.4, 5, 20, 10, 20.2, 5)]],
        [[ring(20, 0, 25, 0.4, 30, 0, 30, 10, 20, 10, 20.4, 5)]],
        [[box(24.9, 0.1, 25.1, 0.2)]],
        [[ring(8, 10.25, 12, 10.25, 16, 10.5, 12, 14, 4, 10.5)]],
    ]
    after = [
        plain(row.geom)
        for row in simplify_coverage(layer(spark, input_shapes), 0.5)
        .orderBy("gid")
        .collect()
    ]
    assert_valid(after)
    assert collect_spatial_relations(spark, after) == collect_spatial_relations(
        spark, input_shapes
    )
    assert (10, -0.4) not in after[0][0][0] and set(after[0][0][1]) == set(
        after[1][0][0]
    ) == set(island) - {(6, 4.1)}


def test_layer_reduce_precision(spark, data_dir, shapes):
    rows = layer_geometry.layer_reduce_precision(spark, data_dir).collect()
    assert len(rows) == len(shapes)
    for row in rows:
        before = shapes[row.layer, row.gid]
        assert plain(row.geometry) == (after := snap_to_grid(before))
        if before:
            assert row.n_vertices_dropped == n_vertices(before) - n_vertices(after)
            assert row.n_rings_dropped == len(exact.get_rings(before)) - row.n_rings


def test_label_points_have_near_maximum_clearance(spark):
    input_shapes = [*make_random_valid_shapes(11, 25), [[ring(0, 0, 6, 6, 6, 5.999)]]]
    rng = random.Random(0)
    for row in with_label_point(layer(spark, [*input_shapes, None])).collect():
        shape, samples = input_shapes[row.gid], [
            (rng.uniform(0, 6), rng.uniform(0, 6)) for _ in range(500)
        ]
        interior_points = [
            (row.x, row.y),
            *(point for point in samples if exact.place(point, shape) == "inside"),
        ]
        clearances = exact.distances_to_rings(interior_points, *exact.get_rings(shape))
        assert exact.place((row.x, row.y), shape) == "inside"
        assert (
            row.clearance == pytest.approx(clearances[0])
            and row.clearance >= 0.9 * clearances.max()
        )


def test_label_points(spark, data_dir, shapes):
    rows = layer_geometry.label_points(spark, data_dir).collect()
    assert {row.gid for row in rows} == {
        gid for (name, gid), shape in shapes.items() if name == "block_groups" and shape
    }
    assert all(
        exact.place((row.x, row.y), shapes["block_groups", row.gid]) == "inside"
        for row in rows
    )


def test_layer_dissolve(spark, data_dir, read_rows):
    gids_by_code = defaultdict(set)
    for row in filter(lambda row: row["geom"], read_rows("block_groups")):
        for length in layer_geometry.GEOID_LENGTHS.values():
            gids_by_code[row["geoid"][:length]].add(row["gid"])
    predicate = "layer_a = 'block_groups' AND layer_b = 'block_groups' AND gid_a <= gid_b AND share > 1e-9"
    overlaps = run_sql(
        f"FROM ({build_statement('shared_areas')}) WHERE {predicate}", data_dir
    ).to_pylist()

    rows = layer_geometry.layer_dissolve(spark, data_dir).collect()
    assert {row.code: row.n_areas for row in rows} == {
        code: len(gids) for code, gids in gids_by_code.items()
    }
    assert_valid([plain(row.geometry) for row in rows])
    for row in rows:
        group_overlaps = (
            pair
            for pair in overlaps
            if {pair["gid_a"], pair["gid_b"]} <= gids_by_code[row.code]
        )
        expected = sum(
            pair["shared_area"] * (1 if pair["gid_a"] == pair["gid_b"] else -1)
            for pair in group_overlaps
        )
        assert row.area == pytest.approx(expected, rel=1e-8)


def test_layer_dissolve_counts_duplicates_empty_geometries_and_null_geoids(
    spark, write_tables
):
    def run_dissolve(*areas: tuple) -> Counter:
        input_dir = write_tables(
            block_groups=[
                block_group(1, geom) | {"geoid": geoid} for geoid, geom in areas
            ]
        )
        rows = layer_geometry.layer_dissolve(spark, input_dir).collect()
        return Counter(
            (row.level, row.code, row.n_areas, row.geometry and row.area)
            for row in rows
        )

    west, east, overlapping = ([[box(x, 0, x + 2, 1)]] for x in (0, 2, 3))
    areas = [("550250001001", west)] * 2 + [
        ("550250001002", east),
        ("550250002001", overlapping),
    ]
    empty_areas = [("550250003001", []), ("170310001001", None)]
    assert run_dissolve(
        *areas, *empty_areas, ("55", west), (None, west), (None, east)
    ) == Counter(
        [
            ("tract", "55025000100", 3, 4),
            ("tract", "55025000200", 1, 2),
            ("tract", "55025000300", 1, None),
            ("county", "55025", 5, 5),
            *(
                (level, *rest)
                for level in ("tract", "county")
                for rest in [("55", 1, 2), (None, 2, None)]
            ),
        ]
    )
    assert run_dissolve(*empty_areas) == Counter(
        [("tract", "55025000300", 1, None), ("county", "55025", 1, None)]
    )
    assert not run_dissolve()


def test_city_clip(spark, data_dir):
    overlap_pcts = defaultdict(list)
    for pair in run_sql(build_statement("district_overlaps"), data_dir).to_pylist():
        overlap_pcts[pair["gid"]].append(100 * pair["share"])
    rows = layer_geometry.city_clip(spark, data_dir).collect()
    clipped = [plain(row.geometry) for row in rows]
    assert_valid(clipped)
    assert {row.gid for row in rows} >= set(overlap_pcts)
    np.testing.assert_allclose(
        batch(clipped).areas(), [row.city_area for row in rows], rtol=1e-9
    )
    for row in rows:
        assert (
            max(overlap_pcts[row.gid], default=0) - 1e-7
            <= row.city_pct
            <= min(sum(overlap_pcts[row.gid]) + 1e-3, 100)
        )


def test_snapped_layers_are_valid_in_grid_coordinates(spark, data_dir, shapes):
    rows = layer_geometry.layer_snap_valid(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, level) for key in shapes for level in ("export", "coarse")
    )
    grid_shapes = []
    for name, gid, level, outcome, area, geometry in rows:
        input_shape, output_shape, scale = (
            shapes[name, gid],
            plain(geometry),
            1e6 if level == "export" else 1e4,
        )
        assert outcome == (
            input_shape
            and (
                "snapped"
                if output_shape == snap_to_grid(input_shape, scale)
                else "mended"
            )
        )
        if output_shape:
            assert snap_to_grid(
                output_shape, scale
            ) == output_shape and area == pytest.approx(exact.area(output_shape))
            grid_shapes.append(
                [
                    [
                        (np.rint(np.array(coords) * scale) / 2**20).tolist()
                        for coords in polygon
                    ]
                    for polygon in output_shape
                ]
            )
    assert_valid([plain(shape) for shape in grid_shapes])
