"""Models of filing counts and rates per block group."""

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tractile.functions import geometry
from tractile.kernels import ragged
from tractile.models.traits import (
    FEATURE_EXPRESSIONS,
    imputed_feature_exprs,
    with_area_features,
)
from tractile.operators.batches import apply_arrow_udf
from tractile.operators.counts import RECORDED_YEARS, REPORTING_YEARS
from tractile.plans.common import (
    HOUSING_COLUMNS,
    load_areas_with_renters,
    with_census_and_filings,
)
from tractile.sources.files import Folder
from tractile.sources.inputs import InputTables
from tractile.workspace import materialize_with_metrics, new_scratch_path

# Round predictions so that results do not depend on floating-point summation order across tasks.
DECIMALS = 6
# One in this many block groups is held out of training for evaluation.
HOLDOUT_MODULUS = 5
# Number of most recent historical years used as training targets for the forecast.
TRAINING_YEARS = 3
# Forecast features derived from ``past``, an area's yearly counts before the target year.
HISTORY_FEATURES = {
    "last_year": "log1p(element_at(past, -1))",
    "fading_mean": "log1p(aggregate(past, past[0], (mean, n) -> 0.6D * mean + 0.4D * n))",
    "log_of_mean": "log1p(aggregate(past, 0D, (so_far, n) -> so_far + n) / size(past))",
    "mean_of_logs": "aggregate(past, 0D, (so_far, n) -> so_far + log1p(n)) / size(past)",
}

REGRESSION_FEATURES = ("renter_share", "vacancy_share", "log_rent")
# With the normal equations scaled to a unit diagonal, eigenvalues below this are rounding error and count as zero.
_SINGULARITY_TOLERANCE = 1e-11


def _fit_pipeline(
    estimator: Estimator, train_df: DataFrame, feature_cols: list[str], path: str
) -> PipelineModel:
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            estimator,
        ]
    ).fit(train_df)
    with Folder(train_df.sparkSession, path).new_edition() as staging_path:
        model.save(staging_path)
    return model


def _to_select_exprs(features: dict[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in features.items()]


def _normalized_history_exprs(levels: dict[str, float]) -> list[str]:
    """Return SQL for the counts of years with filings, scaled to the latest such year's level.

    The result is left-padded to at least three expressions by repeating the first.
    """
    nonzero_years = [(count_sql, level) for count_sql, level in levels.items() if level]
    history = [
        f"{count_sql} * {nonzero_years[-1][1] / level!r}D"
        for count_sql, level in nonzero_years
    ] or ["0D"]
    return history[:1] * (3 - len(history)) + history


def filing_count_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: range = RECORDED_YEARS,
) -> DataFrame:
    """Forecast each block group's filings in the last of ``years`` from its filing history and housing features.

    Overall shifts in filing volume, such as a moratorium, carry no information about an individual
    area. Years without any filings are therefore dropped, and the rest are scaled to the level of the latest
    remaining year. A linear model of the log count is trained on the last few of these years, each with features
    from its preceding years. The forecast year is excluded from training. The model is saved to ``output``.
    """
    if len(years) < 4:
        raise ValueError("The forecast needs at least four years")
    inputs, target_idx = InputTables(spark, data_dir), len(years) - 1
    areas = with_census_and_filings(
        inputs,
        inputs["block_groups"].filter("geom IS NOT NULL"),
        years,
        HOUSING_COLUMNS,
        "left",
    )
    past_counts = [f"yearly[{i}]" for i in range(target_idx)]
    # Down-weight high-volume areas so that a placeholder address cannot dominate the yearly level.
    levels = expr(
        f"array({', '.join(f'sum({n} / sqrt(1 + total))' for n in past_counts)})"
    )
    areas = areas.selectExpr(
        "gid", "yearly", *HOUSING_COLUMNS, f"{' + '.join(past_counts)} AS total"
    )
    areas, metrics = materialize_with_metrics(areas, levels=levels, n=expr("count(*)"))
    output_exprs = [
        "gid",
        *(f"yearly[{i}] AS n_{years[i]}" for i in (target_idx - 1, target_idx)),
    ]
    if not metrics["n"]:
        return areas.selectExpr(*output_exprs, "0D AS forecast")

    history = _normalized_history_exprs(dict(zip(past_counts, metrics["levels"])))
    features, target_idx = HISTORY_FEATURES | imputed_feature_exprs(
        ["log_renters", *REGRESSION_FEATURES]
    ), len(history)
    examples = (
        areas.selectExpr(
            "*",
            f"explode(sequence({max(2, target_idx - TRAINING_YEARS)}, {target_idx})) AS target",
        )
        .selectExpr(
            "*",
            f"array({', '.join(history)}) AS levelled",
            "slice(levelled, 1, target) AS past",
        )
        .selectExpr(
            "gid",
            "yearly",
            "target",
            "log1p(get(levelled, target)) AS label",
            *_to_select_exprs(features),
        )
    )
    estimator = LinearRegression(solver="normal", regParam=0.001)
    path = output or new_scratch_path(spark, "filing_forecast")
    predictions = _fit_pipeline(
        estimator, examples.filter(f"target < {target_idx}"), list(features), path
    ).transform(examples)
    forecast_sql = f"round(greatest(expm1(prediction), 0D), {DECIMALS}) AS forecast"
    return predictions.filter(f"target = {target_idx}").selectExpr(
        *output_exprs, forecast_sql
    )


def high_rate_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    years: range = REPORTING_YEARS,
) -> DataFrame:
    """Predict the probability that a block group has a high filing rate, using only housing data.

    A logistic regression is trained on the rows that are not ``held_out`` and saved to
    ``output``, for use in areas without court records.
    """
    features = imputed_feature_exprs(list(FEATURE_EXPRESSIONS))
    areas = load_areas_with_renters(InputTables(spark, data_dir), years).withColumn(
        "area", geometry.area()
    )
    areas = areas.selectExpr(
        "gid",
        "is_high",
        f"gid % {HOLDOUT_MODULUS} = 0 AS held_out",
        *_to_select_exprs(features),
    )
    areas, train_metrics = materialize_with_metrics(
        areas, has_rows=expr("any(NOT held_out)")
    )
    if not train_metrics["has_rows"]:
        return areas.selectExpr("gid", "is_high", "held_out", "0.5D AS score")
    train_df = areas.filter("NOT held_out").selectExpr("*", "double(is_high) AS label")
    estimator = LogisticRegression(regParam=0.0001, tol=1e-4)
    model = _fit_pipeline(
        estimator,
        train_df,
        list(features),
        output or new_scratch_path(spark, "high_rate_classifier"),
    )
    score = F.round(vector_to_array("probability")[1], DECIMALS)
    return model.transform(areas).select(
        "gid", "is_high", "held_out", score.alias("score")
    )


def _least_squares(moments: pa.Array) -> pa.Array:
    """Solve each row's normal equations, given as flattened ``[X'WX | X'Wy]``. Return null for singular systems."""
    n_terms = len(REGRESSION_FEATURES) + 1
    augmented = ragged.numbers(moments.flatten()).reshape(-1, n_terms, n_terms + 1)
    scale = np.sqrt(
        np.maximum(np.diagonal(augmented, axis1=1, axis2=2), np.finfo(float).tiny)
    )
    gram = augmented[:, :, :n_terms] / scale[:, :, None] / scale[:, None, :]
    is_singular = np.linalg.eigvalsh(gram)[:, 0] < _SINGULARITY_TOLERANCE
    gram[is_singular] = np.eye(n_terms)
    coefficients = (
        np.linalg.solve(gram, augmented[:, :, n_terms:] / scale[:, :, None])[:, :, 0]
        / scale
    )
    return ragged.nest(
        pa.array(coefficients.ravel()),
        np.arange(len(augmented) + 1) * n_terms,
        is_singular,
    )


def filing_rate_regression(
    spark: SparkSession, data_dir: str, years: range = REPORTING_YEARS
) -> DataFrame:
    """Regress the log filing rate on renter share, vacancy and rent for each state, weighted by renter count.

    Each state is aggregated to the twenty sums of its normal equations, regardless of its row count.
    """
    terms = ["1D", *REGRESSION_FEATURES]
    moments_sql = ", ".join(
        f"sum(renter_count * {a} * {b})" for a in terms for b in [*terms, "log1p(rate)"]
    )
    term_names_sql = ", ".join(map(repr, ["intercept", *REGRESSION_FEATURES]))
    return (
        with_area_features(
            load_areas_with_renters(InputTables(spark, data_dir), years),
            REGRESSION_FEATURES,
        )
        .dropna(subset=REGRESSION_FEATURES)
        .groupBy("statefp")
        .agg(expr("count(*) AS n_areas"), expr(f"array({moments_sql}) AS moments"))
        .withColumn(
            "fitted", apply_arrow_udf(_least_squares, "array<double>", "moments")
        )
        .selectExpr("*", f"posexplode(array({term_names_sql})) AS (position, term)")
        .selectExpr("statefp", "term", "fitted[position] AS coefficient", "n_areas")
    )
