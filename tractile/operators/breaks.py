"""Natural breaks classification using optimal one-dimensional k-means (Fisher, 1958)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tractile.kernels import ragged
from tractile.operators.skew import salted_join
from tractile.workspace import materialize, materialize_with_metrics

BINS_PER_PASS = 50_000
# Maximum fraction by which the within-class sum of squared errors (SSE) may exceed the optimum.
MAX_RELATIVE_ERROR = 0.01


def compute_class_breaks(
    df: DataFrame,
    group_col: str,
    value_col: str,
    n_classes: int,
    n_bins: int = BINS_PER_PASS,
) -> DataFrame:
    """Return ``classes`` for each group: the ``low`` and ``high`` value of each class, in ascending order.

    Values are aggregated into ``n_bins`` equal-width bins, which are then classified optimally. Bins that
    are too coarse are split until the sum of squared errors (SSE) around the class means is guaranteed
    to be within ``MAX_RELATIVE_ERROR`` of the optimum for the unbinned values.
    """
    values = df.selectExpr(group_col, f"{value_col} AS value", "'' AS bin")
    bounds = expr("min(value) AS low"), expr("max(value) AS high")
    moments = (
        "count(*) AS n",
        "avg(value) AS mean",
        "var_pop(value) * count(*) AS spread",
    )
    bins = values.groupBy(group_col, "bin").agg(*bounds, lit(n_bins).alias("n_parts"))

    def classify_bins(group: pa.Table) -> pa.Table:
        group = group.sort_by("low")
        low, high, mean, n, sse = (
            group[name].to_numpy() for name in ("low", "high", "mean", "n", "spread")
        )
        classes = ragged.owners(
            np.array(_find_optimal_breaks(mean, n, min(n_classes, len(group))))
        )
        needs_split = _find_bins_to_split(classes, mean, n, sse * (low < high))
        n_parts = np.where(needs_split, max(2, n_bins // max(needs_split.sum(), 1)), 1)
        return pa.table(
            {name: group[name] for name in (group_col, "bin", "low", "high")}
            | {"class": classes, "n_parts": n_parts}
        )

    schema = f"{group_col} {dict(df.dtypes)[group_col]}, bin string, low double, high double, class long, n_parts long"
    sub_bin_sql = "coalesce(least(floor(try_divide(value - low, high - low) * n_parts), n_parts - 1), 0)"
    while True:
        values = salted_join(values, bins, [group_col, "bin"]).selectExpr(
            group_col, "value", f"concat(low, '/', {sub_bin_sql}) AS bin"
        )
        values = materialize(values)
        bin_stats = values.groupBy(group_col, "bin").agg(*bounds, *map(expr, moments))
        classified_bins = bin_stats.groupBy(group_col).applyInArrow(
            classify_bins, schema
        )
        bins, metrics = materialize_with_metrics(
            classified_bins, coarse=expr("any(n_parts > 1)")
        )
        if not metrics["coarse"]:
            classes = (
                bins.groupBy(group_col, "class")
                .agg(expr("min(low) AS low"), expr("max(high) AS high"))
                .groupBy(group_col)
            )
            return classes.agg(
                expr("sort_array(collect_list(struct(low, high))) AS classes")
            )


def _find_bins_to_split(
    classes: np.ndarray, mean: np.ndarray, n: np.ndarray, sse: np.ndarray
) -> np.ndarray:
    """Return a mask of the bins to split, all false if their optimal ``classes`` already meet the error bound.

    Replacing each value with its bin's mean changes the square root of any classification's SSE by at most
    the square root of the total within-bin ``sse``. This gives a lower bound on the optimum for the unbinned values.
    """
    class_mean = np.bincount(classes, n * mean) / np.bincount(classes, n)
    between_sse = (n * (mean - class_mean[classes]) ** 2).sum()
    within_sse = sse.sum()
    lower_bound = max(between_sse**0.5 - within_sse**0.5, 0) ** 2
    return (
        (between_sse + within_sse > (1 + MAX_RELATIVE_ERROR) * lower_bound)
        & (sse > 0)
        & (sse >= sse.mean() / 2)
    )


def _find_optimal_breaks(
    mean: np.ndarray, weight: np.ndarray, n_classes: int
) -> list[int]:
    """Return the start index of each class in the sorted bins, followed by the number of bins."""
    cum_count = np.r_[0, np.cumsum(weight)]
    cum_sum = np.r_[0, np.cumsum(weight * (mean - np.average(mean, weights=weight)))]
    # Minimizing within-class variance maximizes between-class variance; gain[j] is the best score for the first j bins.
    gain = cum_sum**2 / np.maximum(cum_count, 1)
    backpointers = []
    for k in range(2, n_classes + 1):
        gain, last_start = _solve_next_class(gain, cum_count, cum_sum, k)
        backpointers.append(last_start)
    starts = [len(mean)]
    for last_start in reversed(backpointers):
        starts.insert(0, int(last_start[starts[0]]))
    return [0, *starts]


def _solve_next_class(
    gain: np.ndarray, cum_count: np.ndarray, cum_sum: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each prefix of the bins, return the maximum gain with ``k`` classes and the last class's start index.

    Uses divide and conquer: the start index never decreases, so solving a range's midpoint narrows both halves.
    """
    best_gain = np.zeros(len(gain))
    best_start = np.zeros(len(gain), np.int64)
    n_bins = len(gain) - 1
    ranges = np.array([[k], [n_bins], [k - 1], [n_bins - 1]])
    while ranges.size:
        min_stop, max_stop, min_start, max_start = ranges
        stop = (min_stop + max_stop) // 2
        n_candidates = np.minimum(max_start, stop - 1) - min_start + 1
        range_idx, start = ragged.expand_ranges(min_start, n_candidates)
        candidate_gains = gain[start] + (
            cum_sum[stop[range_idx]] - cum_sum[start]
        ) ** 2 / (cum_count[stop[range_idx]] - cum_count[start])
        best_idx = ragged.argmax(
            candidate_gains, ragged.counts_to_offsets(n_candidates)
        )
        best_gain[stop], best_start[stop] = candidate_gains[best_idx], start[best_idx]
        lower = [min_stop, stop - 1, min_start, start[best_idx]]
        upper = [stop + 1, max_stop, start[best_idx], max_start]
        ranges = np.hstack([lower, upper])
        ranges = ranges[:, ranges[0] <= ranges[1]]
    return best_gain, best_start
