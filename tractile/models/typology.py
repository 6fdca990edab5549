"""Cluster block groups into housing types with deterministic k-means."""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import avg, expr, from_json, lit, posexplode

from tractile.functions import geometry
from tractile.models.traits import with_area_features
from tractile.plans.common import HOUSING_COLUMNS, with_census
from tractile.sources.files import Folder
from tractile.sources.inputs import InputTables
from tractile.workspace import materialize_with_metrics, new_scratch_path, spread

CLUSTERING_FEATURES = ("renter_share", "vacancy_share", "log_rent", "log_density")
# Initial centroids come from k-means restarts on rows aggregated into grid cells about a third of a standard
# deviation wide (wider in the tails). The restart with the lowest cost on the full dataset is then refined
# on all rows, until the fraction of rows changing cluster is at most SETTLED_SHARE.
CELLS_PER_DEVIATION = 3
TRIES = 16
SETTLED_SHARE = 0.002

Centroids = list[list[float]]


def area_typology(
    spark: SparkSession, data_dir: str, output: str | None = None, n_types: int = 6
) -> DataFrame:
    """Cluster block groups into housing types by their standardised renter share, vacancy, rent and density.

    Types are numbered in order of their smallest gid. Cluster means and scaling are written to ``output/model.json``.
    """
    inputs = InputTables(spark, data_dir)
    areas = with_census(
        inputs,
        inputs["block_groups"].withColumn("area", geometry.area()),
        HOUSING_COLUMNS,
    )
    areas = (
        with_area_features(areas, CLUSTERING_FEATURES)
        .selectExpr("gid", "geoid", *CLUSTERING_FEATURES)
        .dropna()
    )
    moments = {
        name: expr(
            f"array(coalesce(avg({name}), 0D), IF(min({name}) < max({name}), stddev_pop({name}), 0D))"
        )
        for name in CLUSTERING_FEATURES
    }
    areas, scaling = materialize_with_metrics(areas, **moments)
    z_scores = (
        f"coalesce(try_divide({name} - ({m!r}D), {s!r}D), 0D) AS {name}"
        for name, (m, s) in scaling.items()
    )
    scaled_df = areas.selectExpr("gid", "geoid", *z_scores)

    centroids, clusters = _refine_centroids(
        scaled_df, _init_centroids(scaled_df, n_types), n_types
    )
    clusters.sort(key=lambda cluster: cluster.first_gid)
    model = {
        "scaling": {
            name: {"mean": mean, "deviation": stddev}
            for name, (mean, stddev) in scaling.items()
        },
        "type_means": [
            dict(zip(CLUSTERING_FEATURES, cluster.mean)) for cluster in clusters
        ],
    }
    Folder(spark, output or new_scratch_path(spark, "area_typology")).write_json(
        "model.json", model
    )

    when_clauses = " ".join(
        f"WHEN {cluster.centre} THEN struct({type_id} AS area_type, sqrt({_squared_distance_sql(cluster.mean)}) AS distance)"
        for type_id, cluster in enumerate(clusters, 1)
    )
    assignment_sql = (
        f"CASE centre {when_clauses} END"
        if clusters
        else "struct(0 AS area_type, 0D AS distance)"
    )
    assignments = scaled_df.selectExpr(
        "*", f"{_nearest_centroid_sql(centroids)}.i AS centre"
    ).selectExpr("gid", "geoid", f"{assignment_sql} AS chosen")
    return assignments.selectExpr("gid", "geoid", "chosen.*")


def _squared_distance_sql(centroid: list[float]) -> str:
    return " + ".join(
        f"({name} - ({coord!r}D)) * ({name} - ({coord!r}D))"
        for name, coord in zip(CLUSTERING_FEATURES, centroid)
    )


def _nearest_centroid_sql(centroids: Centroids) -> str:
    """Return SQL for a struct of the nearest centroid's squared distance ``d`` and index ``i``."""
    candidates = [
        f"struct({_squared_distance_sql(centroid)} AS d, {i} AS i)"
        for i, centroid in enumerate(centroids)
    ]
    return f"array_min(array({', '.join(candidates) or 'struct(0D AS d, 0 AS i)'}))"


def _refine_centroids(
    df: DataFrame, centroids: Centroids, n_clusters: int
) -> tuple[Centroids, list[Row]]:
    """Run Lloyd's algorithm. Return the centroids used for assignment, and each cluster's mean and smallest gid.

    While there are too few clusters, the farthest point of a cluster with distinct points seeds a new one.
    """
    vector_sql = f"array({', '.join(CLUSTERING_FEATURES)})"
    prev_centroids, prev_clusters = centroids, None
    while True:
        clusters = (
            df.selectExpr(
                "*",
                f"{_nearest_centroid_sql(centroids)} AS nearest",
                f"{_nearest_centroid_sql(prev_centroids)}.i AS earlier",
            )
            .groupBy(expr("nearest.i AS centre"))
            .agg(
                expr(
                    f"array({', '.join(f'avg({name})' for name in CLUSTERING_FEATURES)}) AS mean"
                ),
                expr("min(gid) AS first_gid"),
                expr("count(*) AS n"),
                expr("count_if(nearest.i != earlier) AS n_moved"),
                expr(
                    f"IF(min({vector_sql}) < max({vector_sql}), max(struct(nearest.d, {vector_sql} AS at)), NULL) AS outermost"
                ),
            )
            .collect()
        )
        n_rows = sum(cluster.n for cluster in clusters)
        n_moved = sum(cluster.n_moved for cluster in clusters)
        if prev_clusters is not None and n_moved <= SETTLED_SHARE * n_rows:
            return prev_centroids, prev_clusters
        seeds = sorted(
            filter(None, (cluster.outermost for cluster in clusters)), reverse=True
        )[: n_clusters - len(clusters)]
        prev_centroids = centroids
        prev_clusters = None if seeds else clusters
        centroids = [cluster.mean for cluster in sorted(clusters)] + [
            seed.at for seed in seeds
        ]


def _init_centroids(df: DataFrame, n_clusters: int) -> Centroids:
    cells = df.groupBy(
        *(
            expr(f"floor(asinh({name}) * {CELLS_PER_DEVIATION})")
            for name in CLUSTERING_FEATURES
        )
    )
    cell_stats = cells.agg(
        *(avg(name).alias(name) for name in CLUSTERING_FEATURES),
        expr("count(*) n"),
        expr("min(gid) gid"),
    )

    def run_restart(table: pa.Table) -> pa.Table:
        table, attempt = table.sort_by("gid"), table["attempt"][0].as_py()
        points = np.column_stack(
            [table[name].to_numpy() for name in CLUSTERING_FEATURES]
        )
        centroids = _fit_local_kmeans(
            points, table["n"].to_numpy(), n_clusters, np.random.default_rng(attempt)
        )
        return pa.table({"attempt": [attempt], "means": [centroids.tolist()]})

    replicated = cell_stats.selectExpr(
        *CLUSTERING_FEATURES, "n", "gid", f"explode(sequence(1, {TRIES})) AS attempt"
    )
    restart_results = (
        spread(replicated, "attempt")
        .groupBy("attempt")
        .applyInArrow(run_restart, "attempt long, means array<array<double>>")
    )
    sq_dist_sql = " + ".join(
        f"({name} - mean[{k}]) * ({name} - mean[{k}])"
        for k, name in enumerate(CLUSTERING_FEATURES)
    )
    candidates = [row.means for row in sorted(restart_results.collect())]
    costs = (
        df.select(
            "*",
            posexplode(
                from_json(lit(json.dumps(candidates)), "array<array<array<double>>>")
            ),
        )
        .groupBy("pos")
        .agg(
            expr(
                f"round(avg(array_min(transform(col, mean -> {sq_dist_sql}))), 9) AS cost"
            )
        )
    )
    return candidates[costs.orderBy("cost", "pos").first().pos] if candidates else []


def _fit_local_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit centroids using weighted Lloyd's algorithm with k-means++ seeding (Arthur and Vassilvitskii, 2007)."""
    seeds, min_sq_dist = [], np.ones(len(points))
    while len(seeds) < k and min_sq_dist.any():
        seeds.append(
            points[
                rng.choice(
                    len(points), p=weights * min_sq_dist / (weights * min_sq_dist).sum()
                )
            ]
        )
        min_sq_dist = ((points[:, None] - np.array(seeds)) ** 2).sum(axis=2).min(axis=1)
    centroids, cost = np.array(seeds), np.inf
    while True:
        sq_dists = ((points[:, None] - centroids) ** 2).sum(axis=2)
        cost, prev_cost = float(np.average(sq_dists.min(axis=1), weights=weights)), cost
        if cost >= prev_cost * (1 - 1e-5):
            return centroids
        assignments = sq_dists.argmin(axis=1)
        for i in np.unique(assignments):
            centroids[i] = np.average(
                points[assignments == i], axis=0, weights=weights[assignments == i]
            )
