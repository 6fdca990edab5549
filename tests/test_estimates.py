"""Check error bounds and invariants for jobs with approximate or non-unique results."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import numpy as np
import pytest

from tests import exact
from tests.compare import run_sql
from tractile.operators.breaks import compute_class_breaks
from tractile.operators.clustering import with_density_clusters
from tractile.plans import addresses, legends
from tractile.statements import build_statement


@pytest.fixture(scope="module")
def records(data_dir):
    return run_sql(build_statement("court_records"), data_dir).to_pylist()


def brute_force_clusters(
    weight_by_point: dict, radius_m: float, min_weight: int
) -> dict:
    points = sorted(weight_by_point)
    coordinates = np.array(points)
    weights = np.array([weight_by_point[point] for point in points])
    neighbours = [
        np.flatnonzero(exact.great_circle_m(point, coordinates) <= radius_m)
        for point in coordinates
    ]
    is_core = [weights[indices].sum() >= min_weight for indices in neighbours]
    components = exact.connected_components(
        (i, j)
        for i, indices in enumerate(neighbours)
        for j in indices
        if is_core[i] and is_core[j]
    )
    assignments = {}
    for i, point in enumerate(points):
        cluster_id = min(
            (points[min(components[j])] for j in neighbours[i] if is_core[j]),
            default=None,
        )
        assignments[point] = (
            (weights[i], "core" if is_core[i] else "border", *cluster_id)
            if cluster_id
            else (weights[i], "noise", None, None)
        )
    return assignments


def test_density_clusters_in_dense_cells_and_across_antimeridian(spark):
    rng, weights = random.Random(13), {}
    for x, y in [(0, 0), (180, 40), (-90, 89.999)] * 150:
        point = (x + rng.gauss(0, 0.003) + 180) % 360 - 180, min(
            y + rng.gauss(0, 0.003), 90.0
        )
        weights[point] = rng.choice((1, 1, 1, 2, 9))
    points_df = spark.createDataFrame(
        [(*point, n) for point, n in weights.items()], "x double, y double, n long"
    )
    results = with_density_clusters(
        points_df.coalesce(1), "n", 100, 9, max_direct_pairs=1
    ).collect()
    assert {row[:2]: row[2:] for row in results} == brute_force_clusters(
        weights, 100, 9
    )


def assert_geometric_median(
    points: np.ndarray, x: float, y: float, mean_distance: float
):
    """Assert that no sampled step size or direction from (x, y) reduces the mean distance, a convex objective."""
    steps = np.outer(
        10.0 ** np.arange(-9, 1), np.exp(2j * np.pi * np.arange(32) / 32)
    ).ravel()
    candidates = np.r_[complex(x, y), complex(x, y) + steps, np.unique(points)[:300]]
    means = np.abs(candidates[:, None] - points).mean(axis=1)
    assert mean_distance == pytest.approx(means[0], abs=1e-12) and means[
        0
    ] <= means.min() * (1 + 1e-8)


def within_class_sse(classes) -> float:
    return sum(np.var(values) * len(values) for values in classes)


def min_within_class_sse(values: list[float], n_classes: int) -> float:
    """Compute the minimum within-class sum of squared errors by dynamic programming over all values."""
    values = np.sort(values)
    cum_sum = np.r_[0, values.cumsum()]
    cum_sum_sq = np.r_[0, (values**2).cumsum()]
    n = np.arange(len(values) + 1)
    size = n - n[:, None]
    cost = np.where(
        size < 0,
        np.inf,
        cum_sum_sq
        - cum_sum_sq[:, None]
        - (cum_sum - cum_sum[:, None]) ** 2 / np.maximum(size, 1),
    )
    min_cost = cost[0]
    for _ in range(n_classes - 1):
        min_cost = (min_cost[:, None] + cost).min(axis=0)
    return min_cost[-1]


@pytest.mark.parametrize("n_bins", [128, 50_000])
def test_class_breaks_are_near_optimal_regardless_of_initial_bin_count(spark, n_bins):
    rng = np.random.default_rng(15)
    groups = {
        "even": rng.random(900),
        "huddled": [*rng.normal(0.5, 1e-4, 900), 0, 1],
        "few": [0.2, 0.2, 0.7],
    }
    groups["one"] = [0.3, 0.3]
    df = spark.createDataFrame(
        [(name, float(v)) for name, values in groups.items() for v in values],
        "g string, v double",
    )
    for name, bounds in compute_class_breaks(
        df.coalesce(1), "g", "v", 5, n_bins
    ).collect():
        classes = [
            [v for v in groups[name] if low <= v <= high] for low, high in bounds
        ]
        assert len(classes) == min(5, len(set(groups[name]))) and sum(
            map(len, classes)
        ) == len(groups[name])
        assert (
            within_class_sse(classes)
            <= 1.01 * min_within_class_sse(groups[name], 5) + 1e-12
        )


def test_natural_breaks(spark, data_dir):
    classes_by_state = defaultdict(lambda: defaultdict(list))
    for row in legends.natural_breaks(spark, data_dir).collect():
        classes_by_state[row.statefp][row[3:]].append(row.renter_share)
    for classes in classes_by_state.values():
        bounds = sorted(classes)
        assert bounds == [
            (k, min(classes[key]), max(classes[key]))
            for k, key in zip(range(1, 6), bounds, strict=True)
        ]
        assert all(lower[2] < upper[1] for lower, upper in pairwise(bounds))
        assert within_class_sse(classes.values()) == pytest.approx(
            min_within_class_sse(sum(classes.values(), []), 5)
        )


def test_approx_rate_quantiles(spark, data_dir):
    rates = defaultdict(list)
    for row in run_sql(build_statement("block_group_years"), data_dir).to_pylist():
        if row["has_shape"] and row["renter_count"]:
            rates[row["statefp"], row["filing_year"]].append(
                100 * row["n_filings"] / row["renter_count"]
            )
    results = legends.approx_rate_quantiles(spark, data_dir).collect()
    assert len(results) == 5 * len(rates)
    for state, year, p, n, rate in results:
        group_rates = np.array(rates[state, year])
        assert n == len(group_rates) and rate in group_rates
        assert (group_rates < rate).sum() <= math.ceil((p + 1) * n / 100) and (
            group_rates <= rate
        ).sum() >= (p - 1) * n // 100


def test_approx_distinct_addresses(spark, data_dir, records):
    addresses_by_court_year = defaultdict(list)
    for row in records:
        if row["address"] and row["filing_year"] in range(2016, 2024):
            for court in (row["court_county"] or "unknown", "all"):
                for year in (str(row["filing_year"]), "all"):
                    addresses_by_court_year[court, year].append(row["address"])
    assert {
        row[:2]: row[2:]
        for row in addresses.approx_distinct_addresses(spark, data_dir).collect()
    } == {
        key: (len(values), pytest.approx(len(set(values)), rel=0.05, abs=2))
        for key, values in addresses_by_court_year.items()
    }


def test_approx_heavy_points(spark, data_dir, records):
    points = ((row["x"], row["y"]) for row in records)
    counts = Counter(
        point
        for point in points
        if None not in point and all(map(math.isfinite, point))
    )
    expected = [
        (*point, n, counts.total())
        for point, n in counts.items()
        if 1000 * n >= counts.total()
    ]
    assert sorted(addresses.approx_heavy_points(spark, data_dir).collect()) == sorted(
        expected
    )
