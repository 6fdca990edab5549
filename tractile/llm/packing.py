"""Bin packing of document pieces into training sequences using best two fit (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so packing is planned on a length histogram. Its size
depends on the sequence length rather than the corpus size, and the plan is identical to one computed from
all pieces on a single machine. Spark then ranks the pieces within each length and joins them to the plan.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, when

from tractile.operators.ranking import with_preceding_total
from tractile.workspace import materialize


def _fill_greedily(counts: np.ndarray, capacity: int) -> list[int]:
    """Repeatedly take the longest piece that fits and return the lengths. Decrements ``counts`` in place."""
    lengths, free_space = [], capacity
    while len(candidates := np.flatnonzero(counts[: free_space + 1])):
        length = int(candidates[-1])
        n_pieces = min(int(counts[length]), free_space // length)
        counts[length] -= n_pieces
        lengths += [length] * n_pieces
        free_space -= length * n_pieces
    return lengths


def _find_best_fit_pair(counts: np.ndarray, free_space: int) -> list[int]:
    """Return the lengths of the two pieces that best fill ``free_space``, or an empty list if no pair fits.

    Ties are broken to save short pieces, which are easier to place later.
    """
    available = np.flatnonzero(counts[:free_space])
    shorter = available[2 * available <= free_space]
    longer = available[
        np.searchsorted(available, free_space - shorter, side="right") - 1
    ]
    is_feasible = (longer > shorter) | (counts[shorter] > 1)
    shorter = shorter[is_feasible]
    longer = longer[is_feasible]
    if not len(shorter):
        return []
    best_idx = np.lexsort((shorter, shorter + longer))[-1]
    return [int(longer[best_idx]), int(shorter[best_idx])]


def best_two_fit(
    histogram: dict[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield packing patterns as (piece lengths, number of consecutive sequences) until all pieces are packed.

    Each sequence is filled greedily. Its shortest piece, unless it is the only one, is then replaced by two
    unpacked pieces if they leave less free space.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    while counts.any():
        remaining = counts.copy()
        greedy_lengths = lengths = _fill_greedily(remaining, capacity)
        if len(greedy_lengths) > 1:
            pair = _find_best_fit_pair(remaining, capacity - sum(greedy_lengths[:-1]))
            if sum(pair) > greedy_lengths[-1]:
                lengths = greedy_lengths[:-1] + pair
                np.subtract.at(remaining, pair, 1)
        # The pattern repeats as long as every piece tried for this sequence is still available.
        pattern_counts = Counter(lengths)
        n_repeats = 1 + min(
            int(remaining[length]) // count for length, count in pattern_counts.items()
        )
        for length, count in pattern_counts.items():
            counts[length] -= n_repeats * count
        yield lengths, n_repeats


def _build_packing_plan(histogram: dict[int, int], capacity: int) -> pa.Table:
    """Map rank ranges within each length to consecutive sequences, with ``per_sequence`` pieces in each."""
    plan_rows = []
    n_placed = Counter()
    n_sequences = 0
    for lengths, n_repeats in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in Counter(lengths).items():
            plan_rows.append(
                (
                    length,
                    n_placed[length],
                    count * n_repeats,
                    count,
                    n_sequences,
                    offset,
                )
            )
            n_placed[length] += count * n_repeats
            offset += count * length
        n_sequences += n_repeats
    column_names = [
        "length",
        "first_rank",
        "n_ranks",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(plan_rows, np.int64).reshape(-1, len(column_names)).T),
        column_names,
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack pieces contiguously into sequences of at most ``capacity``, adding 0-based ``sequence_id`` and ``offset``.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises
    ``ValueError``. Other columns pass through, but existing ``sequence_id`` and ``offset`` columns are replaced.
    Pieces of equal length are assigned in order of ``doc_id`` (nulls first) and ``piece``, and duplicate
    rows are placed separately. Empty input returns no rows.
    """
    indexed_rows = pieces.drop("sequence_id", "offset").selectExpr(
        "struct(*) AS row", "monotonically_increasing_id() AS number"
    )
    indexed_rows = materialize(indexed_rows)
    # Rank only these narrow columns, so the token ids, which are a thousand times larger, are shuffled once.
    pieces = materialize(
        indexed_rows.select("row.length", "row.doc_id", "row.piece", "number")
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Safe to broadcast: each step leaves less than one sequence's worth of some length,
    # so the plan size is bounded by the capacity alone.
    plan = broadcast(
        pieces.sparkSession.createDataFrame(_build_packing_plan(histogram, capacity))
    )
    ranked = with_preceding_total(pieces, ["length"], ["doc_id", "piece", "number"])
    candidates = ranked.join(plan, "length").withColumn(
        "rank", expr("preceding - first_rank")
    )
    assignments = candidates.filter("rank >= 0 AND rank < n_ranks").selectExpr(
        "number",
        "first_sequence + rank DIV per_sequence AS sequence_id",
        "first_offset + rank % per_sequence * length AS offset",
    )
    return indexed_rows.join(assignments.hint("shuffle_hash"), "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces that have ``ids`` into one row per sequence, with ``length``, ``ids`` and ``pieces``.

    ``pieces`` lists ``offset``, ``length``, ``doc_id`` and ``piece`` in order, for attention masks and provenance.
    """
    parts = expr(
        "sort_array(collect_list(struct(offset, length, doc_id, piece, ids))) AS parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(expr("sum(length) AS length"), parts)
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids",
            "transform(parts, part -> struct(part.offset, part.length, part.doc_id, part.piece)) AS pieces",
        )
    )
