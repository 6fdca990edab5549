import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import exact
from tests.compare import run_sql
from tractile.operators import graph
from tractile.operators.interpolation import interpolate_from_neighbours
from tractile.operators.zoning import build_zones
from tractile.plans import neighbourhoods
from tractile.statements import build_statement


def create_df(spark, rows, schema):
    return spark.createDataFrame(rows, schema).coalesce(1)


def make_grid_edges(width, height):
    n = width * height
    return [(k, k + 1) for k in range(n) if (k + 1) % width] + [
        (k, k + width) for k in range(n - width)
    ]


def build_adjacency(edges):
    adjacency = defaultdict(list)
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    return adjacency


def breadth_first_search(edges, sources):
    adjacency = build_adjacency(edges)
    visited = {source: (0, source) for source in sources}
    queue = sorted(sources)
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in visited:
                visited[neighbour] = (visited[node][0] + 1, visited[node][1])
                queue.append(neighbour)
    return visited


def assert_harmonic(edges, known, filled):
    adjacency = build_adjacency(edges)
    components = exact.connected_components(edges)
    assert set(filled) == {
        node
        for node in components
        if node not in known and not components[node].isdisjoint(known)
    }
    values = known | filled
    assert filled == pytest.approx(
        {node: np.mean([values[n] for n in adjacency[node]]) for node in filled},
        abs=1e-9,
    )


def assert_valid_zones(edges, rows, min_weight):
    zone_by_node = {row[0]: row[2] for row in rows}
    members = defaultdict(set)
    components = exact.connected_components(edges)
    zone_components = exact.connected_components(
        (a, b) for a, b in edges if zone_by_node[a] == zone_by_node[b]
    )
    totals = Counter()
    for node, weight, zone, _ in rows:
        members[zone].add(node)
        totals[zone] += weight
    for node, _, zone, zone_weight in rows:
        assert (zone, zone_weight) == (
            min(members[zone]),
            totals[zone],
        ) and zone_components.get(node, {node}) == members[zone]
        assert (
            zone_weight >= min_weight or components.get(node, {node}) == members[zone]
        )
    assert len(members) >= sum(min(row[1], min_weight) for row in rows) / (
        2 * min_weight
    )


@pytest.mark.parametrize("links_per_block", [60, 1000])
def test_connected_components_on_path_and_star_graphs(spark, links_per_block):
    edges = (
        [(k + 1, k) for k in range(150) if k != 90]
        + [(-5, k) for k in range(200, 250)]
        + [(7, 7), (300, 301)] * 2
    )
    actual = graph.connected_components(
        create_df(spark, edges, "a long, b long"), links_per_block
    ).collect()
    assert sorted(actual) == sorted(
        (node, min(component))
        for node, component in exact.connected_components(edges).items()
    )


@pytest.mark.parametrize("links_per_block", [70, 1000])
def test_find_nearest_sources_breaks_ties_by_lowest_id(spark, links_per_block):
    edges = make_grid_edges(3, 40) + [(500, 501)]
    sources = [2, 0, 30, 900]
    nodes_df = spark.range(1000).selectExpr("id AS node", "id AS place")
    result_df = graph.find_nearest_sources(
        create_df(spark, edges, "a long, b long"),
        nodes_df[nodes_df.node.isin(sources)],
        nodes_df,
        links_per_block,
    )
    assert {row.node: row[1:] for row in result_df.collect()} == breadth_first_search(
        edges, sources
    )


def test_shorter_cross_block_path_updates_existing_labels(spark):
    edges = [*make_grid_edges(1, 200), (0, 199), (199, 20)]
    nodes_df = spark.range(200).selectExpr("id AS node", "id AS place")
    result_df = graph.find_nearest_sources(
        create_df(spark, edges, "a long, b long"),
        nodes_df.filter("node = 0"),
        nodes_df,
        25,
    )
    assert sorted(result_df.collect()) == sorted(
        (node, *label) for node, label in breadth_first_search(edges, [0]).items()
    )


@pytest.mark.parametrize("nodes_per_block", [20, 1000])
def test_interpolation_fills_missing_values_with_neighbour_mean(spark, nodes_per_block):
    edges = make_grid_edges(2, 20) + [(50, 51), (60, 61), (61, 62)]
    known = {0: 0.9, 25: 0.0, 39: 0.4, 60: 0.0}
    nodes_df = create_df(
        spark,
        [(node, known.get(node), node) for node in range(70)],
        "node long, value double, place long",
    )
    filled_df = interpolate_from_neighbours(
        nodes_df, create_df(spark, edges, "a long, b long"), nodes_per_block
    )
    assert_harmonic(edges, known, dict(filled_df.collect()))


@pytest.mark.parametrize("nodes_per_block", [7, 1000])
def test_zones_satisfy_connectivity_weight_and_count_constraints(
    spark, nodes_per_block
):
    rng = random.Random(12)
    edges = make_grid_edges(10, 20)
    nodes = [
        (k, rng.choice((0, 5, 20, 45, 130)) if k < 150 else 1, str(k // 170), k)
        for k in range(202)
    ]
    rows = build_zones(
        create_df(spark, nodes, "node long, weight long, region string, place long"),
        create_df(spark, edges, "a long, b long"),
        100,
        nodes_per_block,
    ).collect()
    assert sorted(row[:2] for row in rows) == [node[:2] for node in nodes]
    assert_valid_zones([(a, b) for a, b in edges if a // 170 == b // 170], rows, 100)


@pytest.fixture(scope="module")
def links(data_dir):
    return [
        (row["gid_a"], row["gid_b"])
        for row in run_sql(
            build_statement("block_group_neighbours"), data_dir
        ).to_pylist()
    ]


@pytest.fixture(scope="module")
def areas(data_dir):
    table = run_sql(
        f"FROM ({build_statement('block_group_census')}) WHERE geom IS NOT NULL",
        data_dir,
    ).drop_columns("geom")
    return {row["gid"]: row for row in table.to_pylist()}


def test_hops_from_city(spark, data_dir, links):
    city_gids = {
        row["gid"]
        for row in run_sql(build_statement("district_overlaps"), data_dir).to_pylist()
        if row["share"] > 0.2
    }
    rows = neighbourhoods.hops_from_city(spark, data_dir).collect()
    assert {
        row.gid: row[1:] for row in rows if row[1:] != (None, None)
    } == breadth_first_search(links, city_gids)


def test_tenure_gap_fill(spark, data_dir, links, areas):
    tenure = {
        gid: (area["owner_count"], area["renter_count"]) for gid, area in areas.items()
    }
    known = {
        gid: counts[1] / sum(counts)
        for gid, counts in tenure.items()
        if None not in counts and sum(counts)
    }
    by_source = defaultdict(dict)
    for gid, source, share in neighbourhoods.tenure_gap_fill(spark, data_dir).collect():
        by_source[source][gid] = share
    assert by_source["census"] == known and sum(map(len, by_source.values())) == len(
        areas
    )
    assert_harmonic(links, known, by_source["filled"])


def test_reporting_zones(spark, data_dir, links, areas):
    rows = neighbourhoods.reporting_zones(spark, data_dir).collect()
    assert {row.gid: row.renters for row in rows} == {
        gid: area["renter_count"] or 0 for gid, area in areas.items()
    }
    assert_valid_zones(
        [(a, b) for a, b in links if areas[a]["geoid"][:5] == areas[b]["geoid"][:5]],
        rows,
        1000,
    )


def test_zones_are_unchanged_when_nodes_are_added_to_another_region(spark):
    def collect_zones(n_other_nodes: int) -> list:
        nodes = [
            (k, 30 + k % 4 * 10, "b" if k >= 100 else "a", k)
            for k in (*range(n_other_nodes), *range(100, 124))
        ]
        nodes = create_df(
            spark, nodes, "node long, weight long, region string, place long"
        )
        edges = make_grid_edges(1, 124)
        return sorted(
            build_zones(nodes, create_df(spark, edges, "a long, b long"), 100, 10)
            .filter("node >= 100")
            .collect()
        )

    assert collect_zones(10) == collect_zones(17)
