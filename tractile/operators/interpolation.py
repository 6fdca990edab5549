"""Harmonic interpolation on a graph: fill each unknown value with the mean of its neighbours' values.

Each *gap*, a connected component of unknown nodes, is solved by conjugate gradients implemented as joins,
with a two-level preconditioner (deflation; Tang, Nabben, Vuik and Erlangga, 2009). The fine level solves
blocks of nearby nodes. The coarse level, with one node per aggregate (the ``clump`` column), then corrects
the residual left at block boundaries. Both kinds of subproblem have bounded size. A gap that fits in a
single block converges in one iteration.
"""

import itertools
import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tractile.kernels import ragged
from tractile.operators.graph import (
    compute_block_size,
    symmetrize_edges,
    connected_components,
)
from tractile.operators.ranking import with_preceding_total
from tractile.operators.skew import salted_join
from tractile.workspace import (
    IterationCheckpointer,
    Materializer,
    materialize,
    materialize_with_metrics,
    scratch,
    spread,
)

NODES_PER_BLOCK = 20_000
# Converged when no node's correction exceeds this fraction of the largest absolute known value adjacent to its gap.
TOLERANCE = 1e-10
# Strict tolerance, relaxed tolerance, and the iteration count after which the relaxed one applies.
# Block solves only serve as a preconditioner, so an approximate solution is sufficient.
_EXACT, _CLOSE, _PATIENCE = 1e-14, 1e-4, 100


def interpolate_from_neighbours(
    nodes: DataFrame, edges: DataFrame, nodes_per_block: int = NODES_PER_BLOCK
) -> DataFrame:
    """Return ``node`` and the interpolated ``value`` for every unknown node reachable from a known one.

    ``nodes`` has ``node``, a ``value`` that is null if unknown, and ``place``, a locality-preserving
    sort key. ``edges`` lists each undirected edge ``a``, ``b`` once.
    """
    directed_edges = materialize(
        symmetrize_edges(edges)
        .join(nodes.filter("value IS NULL").select("node", "place"), "node")
        .join(nodes.selectExpr("node AS neighbour", "value"), "neighbour")
    )
    interior_edges = directed_edges.filter(
        "value IS NULL AND node < neighbour"
    ).selectExpr("node AS a", "neighbour AS b")
    # One equation per unknown node: degree * value - sum of unknown neighbours' values = pull,
    # where the right-hand side, pull, is the sum of the known neighbours' values.
    equations = materialize(
        directed_edges.groupBy("node", "place")
        .agg(
            expr("count(*) AS degree"),
            expr("coalesce(sum(value), 0D) AS pull"),
            expr("collect_list(IF(value IS NULL, neighbour, NULL)) AS unknowns"),
            expr("min(value) AS low"),
            expr("max(value) AS high"),
        )
        .join(connected_components(interior_edges), "node", "left")
        .withColumn("gap", expr("coalesce(component, node)"))
    )
    gaps = equations.groupBy("gap").agg(
        *map(expr, ("count(*) AS size", "min(low) AS low", "max(high) AS high"))
    )
    gaps, metrics = materialize_with_metrics(
        gaps.filter("low IS NOT NULL"), total=expr("coalesce(sum(size), 0)")
    )
    n_buckets = max(
        1,
        math.ceil(
            metrics["total"]
            / compute_block_size(gaps, metrics["total"], nodes_per_block)
        ),
    )
    ranked = with_preceding_total(
        salted_join(equations.drop("low", "high"), gaps, ["gap"]),
        ["gap"],
        ["place", "node"],
    )
    system = ranked.selectExpr(
        *("node", "degree", "pull", "unknowns", "low", "high"),
        f"xxhash64(gap, preceding DIV ceil(size / {nodes_per_block})) AS clump",
        # Bucket the blocks so that small ones share a task.
        f"pmod(hash(gap) + preceding DIV {nodes_per_block}, {n_buckets}) AS bucket",
        f"pmod(hash(gap), {n_buckets}L) + {n_buckets} AS coarse_bucket",
    )
    system = materialize(_with_neighbour_aggregates(materialize(system)))
    return _solve(system).selectExpr(
        "node", "greatest(low, least(high, value)) AS value"
    )


def _with_neighbour_aggregates(system: DataFrame) -> DataFrame:
    """Add ``around``, an array with the aggregate ID of each unknown neighbour."""
    by_neighbour = system.selectExpr("clump", "explode(unknowns) AS node").groupBy(
        "node"
    )
    joined = system.join(
        by_neighbour.agg(expr("collect_list(clump) AS around")), "node", "left"
    )
    return joined.withColumn("around", expr("coalesce(around, array())"))


def _solve(system: DataFrame) -> DataFrame:
    """Solve for each node's ``value`` using single-reduction conjugate gradients (Chronopoulos and Gear, 1989)."""
    coarse_system = materialize(_build_coarse_system(system))
    checkpointer = IterationCheckpointer()
    state = system.selectExpr(
        "* EXCEPT (pull, coarse_bucket)",
        "0D AS value",
        "pull AS residual",
        "0D AS direction",
        "0D AS response",
    )
    # The first iteration takes a full step. This zeroes each aggregate's total residual, which later iterations rely on.
    gamma, beta, alpha = math.inf, 0.0, 1.0
    for iteration in itertools.count():
        with scratch(system.sparkSession) as materializer:
            state, metrics = checkpointer.advance(
                _apply_preconditioner(state, coarse_system, materializer),
                energy=expr("sum(residual * correction)"),
                curvature=expr("sum(effect * correction)"),
                unsettled=expr(
                    f"count_if(abs(correction) > {TOLERANCE} * greatest(abs(low), abs(high)))"
                ),
            )
        logging.getLogger(__name__).info(
            "Step %d leaves %d nodes unsettled", iteration, metrics["unsettled"]
        )
        if not metrics["unsettled"]:
            return state
        if iteration:
            beta = metrics["energy"] / gamma
            gamma = metrics["energy"]
            alpha = gamma / (metrics["curvature"] - beta * gamma / alpha)
        direction = col("correction") + beta * state.direction
        matvec = col("effect") + beta * state.response
        updates = {
            "value": state.value + alpha * direction,
            "residual": state.residual - alpha * matvec,
        }
        state = state.withColumns(
            {"direction": direction, "response": matvec, **updates}
        ).drop("correction", "effect")


def _build_coarse_system(system: DataFrame) -> DataFrame:
    """Sum each aggregate's equations into one coarse ``node``, treating its members as having the same value."""
    couplings = (
        system.selectExpr("clump", "explode(around) AS other")
        .groupBy("clump", "other")
        .count()
    )
    couplings = couplings.groupBy("clump").agg(
        expr("sort_array(collect_list(struct(other, count))) AS around")
    )
    degrees = system.groupBy("clump", "coarse_bucket").agg(
        expr("sum(degree) AS degree")
    )
    return degrees.join(couplings, "clump", "left").selectExpr(
        "coarse_bucket AS bucket",
        "clump AS node",
        "degree",
        "around.other AS unknowns",
        "around.count AS weights",
    )


def _apply_preconditioner(
    state: DataFrame, coarse_system: DataFrame, materializer: Materializer
) -> DataFrame:
    """Add ``correction``, the preconditioned residual, and ``effect``, its product with the system matrix."""
    fine_system = state.withColumn("weights", expr("array_repeat(1L, size(unknowns))"))
    fine_solution = materializer(
        _solve_buckets(
            fine_system, "node", "degree", "unknowns", "clump", "around", "residual"
        )
    )
    contributions = fine_solution.selectExpr(
        "*", "posexplode(array_prepend(around, clump)) AS (position, target)"
    )
    coarse_residuals = contributions.groupBy(col("target").alias("node")).agg(
        expr(
            "sum(IF(position = 0, residual - degree * solution, solution)) AS residual"
        )
    )
    solved = fine_solution.join(
        _solve_buckets(coarse_system.join(coarse_residuals, "node"), "node").toDF(
            "clump", "coarse"
        ),
        "clump",
    )
    messages = solved.selectExpr(
        "degree",
        "solution + coarse AS change",
        "posexplode(array_prepend(unknowns, node)) AS (position, node)",
    )
    corrections = messages.groupBy("node").agg(
        expr("sum(IF(position = 0, change, 0D)) AS correction"),
        expr("sum(IF(position = 0, degree, -1) * change) AS effect"),
    )
    return state.join(corrections.hint("shuffle_hash"), "node")


def _solve_buckets(equations: DataFrame, *keep: str) -> DataFrame:
    """Solve each bucket's residual equations independently, returning the ``keep`` columns and ``solution``."""

    def solve(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("node")
        return bucket.select(keep).append_column(
            "solution", pa.array(_solve_bucket(bucket))
        )

    rows = equations.select(
        *dict.fromkeys(
            ("bucket", "node", "degree", "unknowns", "weights", "residual", *keep)
        )
    )
    schema = rows.selectExpr(*keep, "double(NULL) AS solution").schema
    return spread(rows, "bucket").groupBy("bucket").applyInArrow(solve, schema)


def _solve_bucket(bucket: pa.Table) -> np.ndarray:
    """Run conjugate gradients on equations sorted by node, treating nodes in other buckets as zero."""
    node, degree, residual = (
        bucket[name].to_numpy() for name in ("node", "degree", "residual")
    )
    unknowns, offsets = ragged.unnest(bucket["unknowns"].combine_chunks())
    in_bucket = np.isin(ragged.numbers(unknowns), node)
    row = ragged.owners(offsets)[in_bucket]
    column = np.searchsorted(node, ragged.numbers(unknowns)[in_bucket])
    weight = ragged.numbers(bucket["weights"].combine_chunks().flatten())[
        in_bucket
    ].astype(float)

    solution = np.zeros(len(node))
    direction = residual / degree
    gamma = initial_gamma = (residual * direction).sum()
    iterations = itertools.count()
    while (
        gamma
        > initial_gamma * (_EXACT if next(iterations) < _PATIENCE else _CLOSE) ** 2
    ):
        matvec = degree * direction - np.bincount(
            row, weight * direction[column], len(node)
        )
        alpha = gamma / (direction * matvec).sum()
        solution = solution + alpha * direction
        residual = residual - alpha * matvec
        gamma, previous_gamma = (residual**2 / degree).sum(), gamma
        direction = residual / degree + gamma / previous_gamma * direction
    return solution
