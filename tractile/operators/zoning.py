"""Cluster graph nodes into many small, connected zones that each reach a minimum weight."""

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tractile.operators.graph import symmetrize_edges, connected_components
from tractile.operators.ranking import with_preceding_total
from tractile.operators.skew import salted_join
from tractile.workspace import materialize, materialize_with_metrics

NODES_PER_BLOCK = 50_000


def build_zones(
    nodes: DataFrame,
    edges: DataFrame,
    min_weight: int,
    nodes_per_block: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Return ``node``, ``weight``, ``zone`` (the zone's smallest node ID) and ``zone_weight`` for every node.

    ``nodes`` has ``node``, a ``weight``, a ``region`` that zones cannot cross and a locality-preserving
    sort key ``place``. A zone is below ``min_weight`` only if it is an entire connected component
    of its region. Each region is partitioned into blocks that are zoned separately, and undersized zones
    are then merged across block boundaries. A region's zones are independent of all other regions.
    """
    nodes = materialize(nodes)
    adjacency = symmetrize_edges(edges).join(nodes.select("node", "region"), "node")
    adjacency = adjacency.join(
        nodes.selectExpr("node AS neighbour", "region"), ["neighbour", "region"]
    ).drop("region")
    adjacency = materialize(adjacency)
    ranked = with_preceding_total(nodes, ["region"], ["place", "node"])
    blocks = ranked.selectExpr(
        "node", "weight", "region", f"preceding DIV {nodes_per_block} AS block"
    )
    return _merge_undersized_zones(
        materialize(_build_block_zones(blocks, adjacency, min_weight)),
        adjacency,
        min_weight,
    )


def _build_block_zones(
    blocks: DataFrame, adjacency: DataFrame, min_weight: int
) -> DataFrame:
    def assign_zones(block: pa.Table) -> pa.Table:
        nodes, weights, neighbours = (
            block[name].to_pylist() for name in ("node", "weight", "around")
        )
        zones, zone_weights = _merge_lightest_first(
            dict(zip(nodes, weights)), dict(zip(nodes, neighbours)), min_weight
        )
        return pa.table(
            {
                "node": nodes,
                "weight": weights,
                "zone": zones,
                "zone_weight": zone_weights,
            }
        )

    return (
        blocks.join(
            adjacency.groupBy("node").agg(expr("collect_list(neighbour) AS around")),
            "node",
            "left",
        )
        .groupBy("region", "block")
        .applyInArrow(
            assign_zones, "node bigint, weight bigint, zone bigint, zone_weight bigint"
        )
    )


def _merge_lightest_first(
    weights: dict[int, int], neighbours: dict[int, list | None], min_weight: int
) -> tuple[list, list]:
    """Repeatedly merge the lightest undersized zone with the neighbour that brings it closest to ``min_weight``.

    Undersized neighbours are preferred, which yields more and smaller zones. Stops when no merge is possible.
    """
    members = {node: [node] for node in weights}
    adjacency = {
        node: {other for other in neighbours[node] or () if other in weights}
        for node in weights
    }
    undersized_heap = sorted(
        (weight, node) for node, weight in weights.items() if weight < min_weight
    )
    while undersized_heap:
        weight, zone = heapq.heappop(undersized_heap)
        if weights.get(zone) != weight or not adjacency[zone]:
            continue
        best_neighbour = min(
            adjacency[zone],
            key=lambda z: (
                weights[z] >= min_weight,
                abs(weight + weights[z] - min_weight),
                z,
            ),
        )
        source, target = sorted(
            (zone, best_neighbour),
            key=lambda z: (len(members[z]) + len(adjacency[z]), z),
        )
        members[target] += members.pop(source)
        weights[target] += weights.pop(source)
        for other in adjacency.pop(source):
            adjacency[other].discard(source)
            if other != target:
                adjacency[other].add(target)
                adjacency[target].add(other)
        if weights[target] < min_weight:
            heapq.heappush(undersized_heap, (weights[target], target))
    zone_ids = {zone: min(nodes) for zone, nodes in members.items()}
    zone_by_node = {node: zone for zone, nodes in members.items() for node in nodes}
    return [zone_ids[zone_by_node[node]] for node in neighbours], [
        weights[zone_by_node[node]] for node in neighbours
    ]


def _merge_undersized_zones(
    zones: DataFrame, adjacency: DataFrame, min_weight: int
) -> DataFrame:
    """Merge adjacent undersized zones across blocks; any still undersized join a neighbour that meets ``min_weight``."""
    undersized = zones.filter(f"zone_weight < {min_weight}")
    zone_edges, metrics = materialize_with_metrics(
        adjacency.join(
            undersized.selectExpr("node", "zone AS a", "zone_weight AS a_weight"),
            "node",
        )
        .join(
            zones.selectExpr(
                "node AS neighbour",
                "zone AS b",
                f"zone_weight >= {min_weight} AS b_full",
            ),
            "neighbour",
        )
        .filter("a != b")
        .select("a", "a_weight", "b", "b_full")
        .distinct(),
        n=expr("count(*)"),
    )
    if not metrics["n"]:
        return zones
    merge_candidates = materialize(
        zone_edges.groupBy("a", "a_weight")
        .agg(expr("min(IF(b_full, b, NULL)) AS host"))
        .join(
            connected_components(zone_edges.filter("NOT b_full")).toDF("a", "united"),
            "a",
            "left",
        )
        .selectExpr("a AS zone", "a_weight", "host", "coalesce(united, a) AS united")
    )
    target_zone = expr(
        f"coalesce(IF(sum(a_weight) < {min_weight}, min(host), NULL), united) AS target"
    )
    zone_mapping = salted_join(
        merge_candidates,
        merge_candidates.groupBy("united").agg(target_zone),
        ["united"],
    )
    reassigned = zones.join(zone_mapping, "zone", "left").selectExpr(
        "node", "weight", "coalesce(target, zone) AS target"
    )
    reassigned = materialize(reassigned)
    zone_totals = reassigned.groupBy("target").agg(
        expr("min(node) AS zone"), expr("sum(weight) AS zone_weight")
    )
    return salted_join(reassigned, zone_totals, ["target"]).drop("target")
