import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import exact
from tests.drawing import batch, box, plain, ring, make_random_shape
from tractile.kernels import edges, ragged, rings
from tractile.kernels.shapes import Shapes

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=200
)
degrees = st.integers(-180_000_000, 180_000_000).map(lambda n: n / 1e6)
points = st.tuples(degrees, degrees)
boxes = st.lists(
    st.tuples(st.integers(0, 2), *[st.integers(0, 9)] * 2, *[st.integers(0, 4)] * 2),
    max_size=25,
)


def as_array(*coordinates):
    return [np.array([complex(*point)]) for point in coordinates]


@deterministic_settings
@given(points, points, st.integers(-20, 20))
def test_orientation_is_exact_for_nearly_collinear_points(a, b, tenths):
    c = tuple(p + (q - p) * tenths / 10 for p, q in zip(a, b))
    assert edges.orientation(*as_array(a, b, c))[0] == np.sign(exact.cross(a, b, c))


@deterministic_settings
@given(points, points, points, points)
def test_intersection_points_are_correctly_rounded(a, b, c, d):
    first, second = (
        edges.Edges.between(np.zeros(1, int), *as_array(*endpoints))
        for endpoints in ((a, b), (c, d))
    )
    intersections = edges.find_edge_intersections(first, second)
    if intersections.crossing().any():
        ((x, y),) = exact.segment_intersection((a, b), (c, d))
        assert edges.intersection_point(first, second)[0] == complex(float(x), float(y))


@deterministic_settings
@given(boxes, boxes)
def test_find_intersecting_boxes_returns_each_pair_once(first, second):
    def to_bbox_columns(rows):
        row, x, y, width, height = np.array(rows, int).reshape(-1, 5).T
        return row, x / 10, y / 10, (x + width) / 10, (y + height) / 10

    expected = [
        (i, j)
        for i, (r, x, y, w, h) in enumerate(first)
        for j, (s, u, v, k, m) in enumerate(second)
        if r == s and x <= u + k and u <= x + w and y <= v + m and v <= y + h
    ]
    assert (
        sorted(
            zip(
                *edges.find_intersecting_boxes(
                    to_bbox_columns(first), to_bbox_columns(second)
                )
            )
        )
        == expected
    )


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_connected_components_are_labelled_by_lowest_node_id(edge_list):
    components = exact.connected_components(edge_list)
    labels = ragged.label_connected_components(
        30, *np.array(edge_list, int).reshape(-1, 2).T
    )
    assert labels.tolist() == [min(components.get(node, {node})) for node in range(30)]


def test_topology_errors_match_brute_force():
    rng = random.Random(1)
    shapes = [make_random_shape(rng) for _ in range(4000)]
    expected = [exact.find_topology_error(shape) for shape in shapes]
    assert min(Counter(expected).values()) > 100
    assert rings.find_topology_errors(batch(shapes)).tolist() == expected


def test_holes_are_assigned_to_smallest_enclosing_shell():
    outer_shell = box(0, 0, 9, 9)
    outer_hole = box(1, 1, 8, 8)[::-1]
    inner_shell = box(2, 2, 7, 7)
    inner_hole = box(3, 3, 4, 4)[::-1]
    touching_hole = ring(2, 5, 4, 6, 4, 5)
    orphan_hole = box(20, 0, 21, 1)[::-1]
    ring_batch = batch(
        [
            [
                [
                    inner_hole,
                    inner_shell,
                    touching_hole,
                    outer_hole,
                    orphan_hole,
                    outer_shell,
                ]
            ]
        ]
    )
    assembled = (
        Shapes.from_rings(
            ring_batch.points, ring_batch.rings, np.ones(6, int), 3, shell_sign=1
        )
        .to_arrow()
        .to_pylist()
    )
    assert [plain(shape) for shape in assembled] == [
        None,
        [
            [inner_shell, inner_hole, touching_hole],
            [orphan_hole],
            [outer_shell, outer_hole],
        ],
        None,
    ]
