"""Connected components and shortest paths on graphs of any size and depth.

Edges are undirected and stored as two bigint node IDs, ``a`` and ``b``. Each iteration processes bounded
blocks of edges in memory and exchanges only cross-block updates, so the number of iterations depends
on the number of blocks rather than the graph's diameter.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tractile.kernels import ragged
from tractile.operators.ranking import with_preceding_total
from tractile.operators.skew import salted_join
from tractile.workspace import (
    IncrementalAppender,
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
    spread,
)

EDGES_PER_BLOCK = 1_000_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, as ``node`` and ``neighbour``."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")


def compute_block_size(df: DataFrame, n_rows: int, max_rows: int) -> int:
    """Return the number of rows per block that gives each core one block, capped at ``max_rows``."""
    return max(
        1,
        min(
            max_rows,
            math.ceil(n_rows / df.sparkSession.sparkContext.defaultParallelism),
        ),
    )


def _concat_endpoints(block: pa.Table, suffix: str = "") -> np.ndarray:
    return np.concatenate([block[f"{side}{suffix}"].to_numpy() for side in "ab"])


def _contract_block(block: pa.Table) -> pa.Table:
    """Map each node to the lowest-ranked node of its connected component within the block."""
    nodes, first_seen, node_idx = np.unique(
        _concat_endpoints(block), return_index=True, return_inverse=True
    )
    rank_order = np.argsort(
        _concat_endpoints(block, "_rank")[first_seen], kind="stable"
    )
    nodes = nodes[rank_order]
    node_idx = np.argsort(rank_order)[node_idx]
    return pa.table(
        {
            "node": nodes,
            "root": nodes[
                ragged.label_connected_components(len(nodes), *np.split(node_idx, 2))
            ],
        }
    )


def _contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if block := list(batches):
        yield from _contract_block(pa.Table.from_batches(block)).to_batches()


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each ``node`` that has an edge and its ``component``, the smallest node ID connected to it.

    Edges are range-partitioned into even blocks, so high-degree nodes are split across blocks too. Each
    iteration contracts nodes using new pseudorandom ranks, which shrinks the graph by a constant factor
    regardless of partitioning (Lacki, Mirrokni and Wlodarczyk, 2018). Block size is capped at one core's
    share of the input edges, and iteration continues until the remaining graph fits in a single block.
    """
    edges, metrics = materialize_with_metrics(
        edges.select("a", "b"), n=expr("count(*)")
    )
    block_size = compute_block_size(edges, metrics["n"], edges_per_block)
    contractions = []
    checkpointer = IterationCheckpointer()
    for iteration in itertools.count():
        n_blocks = max(1, math.ceil(metrics["n"] / block_size))
        blocks = (
            edges.repartitionByRange(n_blocks, "a", "b")
            if n_blocks > 1
            else edges.coalesce(1)
        )
        ranked = blocks.selectExpr(
            "a",
            "b",
            *(f"xxhash64({side}, {iteration}) AS {side}_rank" for side in "ab"),
        )
        roots = ranked.mapInArrow(_contract_blocks, "node bigint, root bigint")
        if n_blocks > 1:
            roots = roots.groupBy("node").agg(
                expr(f"min_by(root, xxhash64(root, {iteration})) AS root")
            )
        roots = materialize(roots)
        if n_blocks == 1:
            break
        contractions.append(roots)
        for side in "ab":
            edges = salted_join(
                edges,
                roots.selectExpr(f"node AS {side}", f"root AS {side}_root"),
                [side],
            )
        edges = edges.selectExpr(
            "least(a_root, b_root) AS a", "greatest(a_root, b_root) AS b"
        )
        edges, metrics = checkpointer.advance(
            edges.filter("a != b").distinct(), n=expr("count(*)")
        )

    for contraction in reversed(contractions):
        final_roots = roots.selectExpr("node AS root", "root AS last_root")
        roots = salted_join(contraction, final_roots, ["root"], "left").selectExpr(
            "node", "coalesce(last_root, root) AS root"
        )
        roots = materialize(roots)
    component_ids = roots.groupBy("root").agg(expr("min(node) AS component"))
    return salted_join(roots, component_ids, ["root"]).drop("root")


def _propagate_block_labels(block: pa.Table) -> pa.Table:
    """Propagate nearest-source labels along a block's edges until convergence and return those that improved."""
    nodes, node_idx = np.unique(_concat_endpoints(block), return_inverse=True)
    sources, source_rank = np.unique(
        _concat_endpoints(block, "_source"), return_inverse=True
    )
    hops = _concat_endpoints(block, "_hops")
    unreached = np.iinfo(np.int64).max
    initial_labels = np.full(len(nodes), unreached)
    initial_labels[node_idx[hops >= 0]] = (hops * len(sources) + source_rank)[hops >= 0]

    neighbours = np.roll(node_idx, block.num_rows)[np.argsort(node_idx)]
    offsets = ragged.owners_to_offsets(node_idx, len(nodes))
    labels = initial_labels.copy()
    frontier = np.flatnonzero(initial_labels < unreached)
    while len(frontier):
        frontier_idx, edge_idx = ragged.expand_ranges(
            offsets[frontier], offsets[frontier + 1] - offsets[frontier]
        )
        targets = neighbours[edge_idx]
        candidates = labels[frontier][frontier_idx] + len(sources)
        improved = candidates < labels[targets]
        np.minimum.at(labels, targets[improved], candidates[improved])
        frontier = np.unique(targets[improved])
    hops, source_rank = np.divmod(labels[labels < initial_labels], len(sources))
    block_ids = np.full(len(hops), block["block"][0].as_py())
    return pa.table(
        {
            "node": nodes[labels < initial_labels],
            "hops": hops,
            "source": sources[source_rank],
            "block": block_ids,
        }
    )


def find_nearest_sources(
    edges: DataFrame,
    sources: DataFrame,
    locality_keys: DataFrame,
    edges_per_block: int = EDGES_PER_BLOCK,
) -> DataFrame:
    """Return ``node``, ``hops`` and the nearest ``source`` (smallest ID on ties) for each node that reaches a source.

    ``sources`` has a ``node`` column. ``locality_keys`` maps each ``node`` to a sort key, ``place``, that is
    similar for nearby nodes, so each block holds a compact subgraph. Each iteration searches only blocks
    containing a node that another block has just updated, and writes only the updated labels.
    """
    edges, metrics = materialize_with_metrics(
        edges.select("a", "b"), n=expr("count(*)")
    )
    ranked = with_preceding_total(
        edges.join(locality_keys.selectExpr("node AS a", "place"), "a", "left"),
        [],
        ["place", "a", "b"],
    )
    block_id_sql = f"preceding DIV {compute_block_size(edges, metrics['n'], edges_per_block)} AS block"
    edges = materialize(ranked.selectExpr("a", "b", block_id_sql))

    node_blocks = edges.selectExpr("explode(array(a, b)) AS node", "block").groupBy(
        "node"
    )
    node_blocks = materialize(node_blocks.agg(expr("collect_set(block) AS blocks")))
    # Each label tracks the ``blocks`` containing its node and, in ``unaware``, those that have not received it yet.
    initial_labels = sources.selectExpr(
        "bigint(node) AS node", "0L AS hops", "bigint(node) AS source"
    ).distinct()
    updates = initial_labels.join(node_blocks, "node", "left").selectExpr(
        "*", "blocks AS unaware"
    )
    appender = IncrementalAppender(edges.sparkSession)
    while True:
        updates, labels = appender.add(updates)
        if updates.filter("size(unaware) > 0").isEmpty():
            return _select_nearest_labels(labels, "node")
        # Safe to broadcast: there is at most one row per block.
        active_blocks = broadcast(
            updates.selectExpr("explode(unaware) AS block").distinct()
        )
        active_edges = edges.join(active_blocks, "block", "left_semi")
        current_labels = _select_nearest_labels(
            _explode_to_blocks(labels, active_blocks), "block", "node"
        ).hint("merge")
        for side in "ab":
            active_edges = active_edges.join(
                current_labels.toDF("block", side, f"{side}_hops", f"{side}_source"),
                ["block", side],
                "left",
            )
        candidates = spread(active_edges.fillna(-1), "block").groupBy("block")
        candidates = candidates.applyInArrow(
            _propagate_block_labels, "node long, hops long, source long, block long"
        )
        best_labels = (
            candidates.groupBy("node")
            .agg(expr("min(struct(hops, source, block)) AS best"))
            .select("node", "best.*")
        )
        updates = best_labels.join(
            _explode_to_blocks(node_blocks, active_blocks), ["block", "node"]
        ).selectExpr(
            "node", "hops", "source", "blocks", "array_remove(blocks, block) AS unaware"
        )


def _explode_to_blocks(nodes: DataFrame, active_blocks: DataFrame) -> DataFrame:
    """Explode ``blocks`` into one row per ``block``, keeping only those in ``active_blocks``."""
    return nodes.selectExpr("*", "explode(blocks) AS block").join(
        active_blocks, "block", "left_semi"
    )


def _select_nearest_labels(labels: DataFrame, *group_cols: str) -> DataFrame:
    return (
        labels.groupBy(*group_cols)
        .agg(expr("min(struct(hops, source)) AS best"))
        .select(*group_cols, "best.*")
    )
