import json
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.compare import run_sql
from tests.drawing import block_group, box
from tractile.models import address_tracts, filing_models, typology
from tractile.sources.table import Table
from tractile.statements import build_statement


@pytest.fixture(scope="module")
def areas(data_dir):
    """Return census counts, area and total filings in the reporting years for each block group with a geometry."""
    sql = f"""SELECT gid, statefp, owner_count, renter_count, vacant_count, median_rent, area, sum(n_filings)::INT AS n
        FROM ({build_statement("block_group_years")}) JOIN ({build_statement("shape_measures")}) USING (gid)
        WHERE layer = 'block_groups' GROUP BY ALL ORDER BY gid"""
    return run_sql(sql, data_dir).to_pandas().set_index("gid")


@pytest.fixture
def with_changed(read_rows, write_tables):
    """Return a function that writes a copy of the model input tables with the given overrides."""
    table_names = ("block_groups", "tracts", "housing_census", "eviction_cases")
    return lambda **overrides: write_tables(
        **{name: read_rows(name) for name in table_names} | overrides
    )


def test_forecast_beats_prior_year_baseline_without_target_leakage(
    spark, data_dir, read_rows, with_changed, tmp_path
):
    result = (
        filing_models.filing_count_forecast(spark, data_dir, str(tmp_path / "model"))
        .orderBy("gid")
        .toPandas()
    )

    def rmsle(predicted):
        return np.sqrt(((np.log1p(predicted) - np.log1p(result.n_2023)) ** 2).mean())

    assert (result.forecast >= 0).all() and rmsle(result.forecast) <= 0.95 * rmsle(
        result.n_2022
    )
    assert len(PipelineModel.load(str(tmp_path / "model")).stages) == 2
    train_cases = [
        row
        for row in read_rows("eviction_cases")
        if (row["filing_date"] or date.max).year < 2023
    ]
    train_only = (
        filing_models.filing_count_forecast(
            spark, with_changed(eviction_cases=train_cases)
        )
        .orderBy("gid")
        .toPandas()
    )
    assert (
        train_only.forecast.tolist() == result.forecast.tolist()
        and train_only.n_2023.sum() == 0
    )


def test_classifier_ranks_held_out_areas_without_label_leakage(
    spark, data_dir, areas, with_changed, tmp_path
):
    result = (
        filing_models.high_rate_classifier(spark, data_dir, str(tmp_path))
        .orderBy("gid")
        .toPandas()
    )
    renter_areas = areas[areas.renter_count > 0]
    assert (
        result.is_high.tolist()
        == (100 * renter_areas.n > 24 * renter_areas.renter_count).tolist()
    )
    positive_scores, negative_scores = (
        result.score[result.held_out & (result.is_high == label)].to_numpy()
        for label in (True, False)
    )
    assert (
        result.score.between(0, 1).all()
        and (positive_scores[:, None] > negative_scores).mean() >= 0.7
    )

    train_points_sql = f"SELECT x, y FROM ({build_statement('point_placements')}) WHERE layer = 'block_groups' AND gid % 5 != 0"
    train_cases = run_sql(
        f"FROM ({build_statement('court_records')}) SEMI JOIN ({train_points_sql}) USING (x, y)",
        data_dir,
    ).to_pylist()
    train_only = filing_models.high_rate_classifier(
        spark, with_changed(eviction_cases=train_cases), str(tmp_path)
    )
    train_only = train_only.orderBy("gid").toPandas()
    assert (
        train_only.score.tolist() == result.score.tolist()
        and train_only.is_high.sum() < result.is_high.sum()
    )


def test_regression_matches_weighted_least_squares(spark, data_dir, areas):
    actual = filing_models.filing_rate_regression(spark, data_dir).collect()
    expected = {}
    for state, rows in (
        areas.dropna().query("renter_count > 0 and median_rent > 0").groupby("statefp")
    ):
        households = rows.owner_count + rows.renter_count
        sqrt_weights = np.sqrt(rows.renter_count.to_numpy())
        shares = rows.renter_count / households, rows.vacant_count / (
            households + rows.vacant_count
        )
        design_matrix = np.column_stack(
            [np.ones(len(rows)), *shares, np.log(rows.median_rent)]
        )
        coefficients = np.linalg.lstsq(
            design_matrix * sqrt_weights[:, None],
            np.log1p(100 * rows.n / (8 * rows.renter_count)) * sqrt_weights,
        )[0]
        for term, coefficient in zip(
            ("intercept", "renter_share", "vacancy_share", "log_rent"), coefficients
        ):
            expected[state, term] = (pytest.approx(coefficient, rel=1e-8), len(rows))
    assert {row[:2]: row[2:] for row in actual} == expected


def test_models_handle_near_constant_features(spark, read_rows, with_changed):
    constant_fields = {"owner_count": 30, "vacant_count": 0, "median_rent": 777}
    census = [
        row | constant_fields | {"renter_count": 10 + row["block_group"] % 2}
        for row in read_rows("housing_census")
    ]
    shape = next(row["geom"] for row in read_rows("block_groups") if row["geom"])
    tables_dir = with_changed(
        housing_census=census,
        block_groups=[row | {"geom": shape} for row in read_rows("block_groups")],
    )
    assert {
        row.coefficient
        for row in filing_models.filing_rate_regression(spark, tables_dir).collect()
    } == {None}
    assignments = typology.area_typology(spark, tables_dir).collect()
    assert {(row.area_type, round(row.distance, 9)) for row in assignments} == {
        (1, 0),
        (2, 0),
    }


def test_typology_is_deterministic_and_comparable_to_reference_kmeans(
    spark, data_dir, areas, read_rows, with_changed, tmp_path
):
    result = (
        typology.area_typology(spark, data_dir, str(tmp_path)).orderBy("gid").toPandas()
    )
    rows = areas.dropna().query("owner_count + renter_count > 0 and median_rent > 0")
    households = rows.owner_count + rows.renter_count
    shares = rows.renter_count / households, rows.vacant_count / (
        households + rows.vacant_count
    )
    features = np.column_stack(
        [*shares, np.log(rows.median_rent), np.log(households / rows.area)]
    )
    features = (features - features.mean(0)) / features.std(0)

    def get_centroid_distances(labels):
        return np.linalg.norm(
            features[:, None]
            - [features[labels == k].mean(0) for k in np.unique(labels)],
            axis=2,
        )

    labels = result.area_type.to_numpy() - 1
    assert (
        result.gid.tolist() == rows.index.tolist()
        and result.area_type.unique().tolist() == [1, 2, 3, 4, 5, 6]
    )
    assert result.distance.to_numpy() == pytest.approx(
        get_centroid_distances(labels)[np.arange(len(labels)), labels]
    )
    assert (get_centroid_distances(labels).argmin(1) == labels).mean() >= 0.98
    for seed in range(20):
        reference_labels = np.random.default_rng(seed).integers(6, size=len(features))
        for _ in range(40):
            reference_labels = get_centroid_distances(reference_labels).argmin(1)
        assert (result.distance**2).mean() <= 1.05 * (
            get_centroid_distances(reference_labels).min(1) ** 2
        ).mean()
    assert len(json.loads((tmp_path / "model.json").read_text())["type_means"]) == 6

    rerun_df = typology.area_typology(
        spark, with_changed(block_groups=read_rows("block_groups")[::-1])
    ).orderBy("gid")
    assert rerun_df.toPandas().area_type.tolist() == result.area_type.tolist()


def test_tracts_are_predicted_for_held_out_addresses(spark, data_dir, tmp_path):
    tracts_by_point = defaultdict(set)
    tract_votes = defaultdict(Counter)
    min_case_ids = {}
    for row in run_sql(build_statement("contains_join"), data_dir).to_pylist():
        tracts_by_point[row["x"], row["y"]] |= (
            {row["geoid"][:11]} if row["geoid"] else set()
        )
    for row in run_sql(
        f"FROM ({build_statement('court_records')}) WHERE address IS NOT NULL", data_dir
    ).to_pylist():
        tract_votes[row["address"]].update(tracts_by_point[row["x"], row["y"]])
        min_case_ids[row["address"]] = min(
            row["case_id"], min_case_ids.get(row["address"], row["case_id"])
        )

    predictions = address_tracts.address_tract_model(
        spark, data_dir, str(tmp_path)
    ).collect()
    assert {row.address: (row.true_tract, row.held_out) for row in predictions} == {
        address: (
            max(sorted(counts), key=counts.get, default=None),
            min_case_ids[address] % 5 == 0,
        )
        for address, counts in tract_votes.items()
    }
    assert {row.predicted_tract for row in predictions} <= {
        row.true_tract for row in predictions if not row.held_out
    } - {None}
    assert (
        np.mean(
            [
                row.predicted_tract == row.true_tract
                for row in predictions
                if row.held_out and row.true_tract
            ]
        )
        >= 0.8
    )
    unseen_df = address_tracts.with_address_components(
        spark.sql("SELECT 'nowhere' AS address")
    )
    assert (
        address_tracts.predict_tracts(unseen_df, Table(spark, str(tmp_path)).read())
        .first()
        .predicted_tract
    )


def test_forecast_beats_prior_year_baseline_in_backtest(spark, data_dir):
    log_counts = np.log1p(
        filing_models.filing_count_forecast(
            spark, data_dir, years=range(2015, 2020)
        ).toPandas()
    )
    assert np.linalg.norm(
        log_counts.forecast - log_counts.n_2019
    ) <= 0.95 * np.linalg.norm(log_counts.n_2018 - log_counts.n_2019)


def test_forecast_skips_missing_year_and_overwrites_saved_model(
    spark, read_rows, with_changed, tmp_path
):
    cases_without_2022 = [
        row
        for row in read_rows("eviction_cases")
        if (row["filing_date"] or date.max).year != 2022
    ]
    for cases in ([], cases_without_2022):
        log_counts = np.log1p(
            filing_models.filing_count_forecast(
                spark, with_changed(eviction_cases=cases), str(tmp_path)
            ).toPandas()
        )
        assert (
            PipelineModel.load(str(tmp_path)).stages[1].coefficients.norm(1) > 0
            or not cases
        )
    assert np.linalg.norm(
        log_counts.forecast - log_counts.n_2023
    ) <= 0.7 * np.linalg.norm(log_counts.n_2023)


def test_typology_finds_small_clusters_in_imbalanced_data(spark, write_tables):
    rents = [400, 800, 1600, 3200] * 2000 + [25, 50_000] * 3
    fips_codes = {"statefp": "55", "countyfp": "025"}
    constant_fields = {
        "block_group": 1,
        "owner_count": 5,
        "renter_count": 5,
        "vacant_count": 1,
    }
    tables_dir = write_tables(
        block_groups=[block_group(k, [[box(0, 0, 1, 1)]]) for k in range(len(rents))],
        tracts=[
            fips_codes | {"tractce": f"{k:04d}00", "name": str(k)}
            for k in range(len(rents))
        ],
        housing_census=[
            fips_codes
            | constant_fields
            | {"tract": str(k), "median_rent": rent + k % 7}
            for k, rent in enumerate(rents)
        ],
    )
    assignments = typology.area_typology(spark, tables_dir).orderBy("gid").collect()
    assert [row.area_type for row in assignments] == [1, 2, 3, 4] * 2000 + [5, 6] * 3


def test_tract_prediction_uses_nearest_house_number_at_any_distance(spark):
    train_df = spark.sql(
        "VALUES ('1 a st, b', 'low'), ('10001 a st, b', 'high') AS known(address, tract)"
    )
    model = address_tracts.fit_tract_model(
        address_tracts.with_address_components(train_df)
    )
    query_df = address_tracts.with_address_components(
        spark.sql("VALUES ('9999 a st, b'), ('4000 a st, b') AS asked(address)")
    )
    predictions_df = address_tracts.predict_tracts(query_df, model).select(
        "number", "predicted_tract"
    )
    assert dict(predictions_df.collect()) == {9999: "high", 4000: "low"}
