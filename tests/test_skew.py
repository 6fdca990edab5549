"""Tests for operators that handle data skew by splitting hot keys."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tractile.operators import skew
from tractile.operators.proximity import join_points_within_radius
from tractile.operators.ranking import with_preceding_total


@pytest.fixture
def lopsided(spark):
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 50 WHEN id % 9 = 0 THEN NULL ELSE id % 101 END AS k"
    )
    return spark.range(0, 6000, 1, 8).selectExpr(
        "id", key_expr, "id % 7 AS w", "nullif(id % 5, 0) AS v"
    )


@pytest.mark.parametrize("by", [["k"], []])
def test_running_sums_and_previous_values_match_window_functions(lopsided, by):
    window = f"OVER (PARTITION BY {', '.join(by) or '0'} ORDER BY id)"
    expected_df = lopsided.selectExpr("*", f"sum(w) {window} - w", f"lag(v) {window}")
    assert sorted(
        with_preceding_total(lopsided, by, ["id"], "w", carry="v").collect()
    ) == sorted(expected_df.collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, how):
    right_df = spark.range(160).selectExpr("id DIV 2 AS k", "id AS partner")
    salted_df = skew.salted_join(lopsided, right_df, ["k"], how, min_hot_rows=1)
    unsalted_df = lopsided.join(right_df, "k", how)
    assert (
        salted_df.sort(salted_df.columns).collect()
        == unsalted_df.sort(unsalted_df.columns).collect()
    )


@pytest.mark.parametrize("tallied", [False, True])
def test_salting_splits_only_hot_keys(spark, lopsided, tallied):
    key_counts_df = lopsided.groupBy("k").count() if tallied else None
    left_df, right_df, join_keys = skew.salt_hot_keys(
        lopsided, spark.range(101).selectExpr("id AS k"), ["k"], 1, key_counts_df
    )
    assert left_df.groupBy(join_keys).count().agg(F.max("count")).first()[0] < 6000 / 8
    assert right_df.filter("k != 50").count() == 100


def test_previous_value_skips_nulls_across_range_partitions(lopsided):
    sparse_df = lopsided.withColumn("v", expr("IF(id % 2500 = 10, id, NULL)"))
    window = "OVER (PARTITION BY k ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    result_df = with_preceding_total(
        sparse_df, ["k"], ["id"], carry="v", skip_nulls=True
    ).select("id", "previous")
    assert sorted(result_df.collect()) == sorted(
        sparse_df.selectExpr("id", f"last(v, true) {window}").collect()
    )


@pytest.mark.parametrize("limit", [0, 2**20])
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, lopsided, monkeypatch, capsys, limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    lookup_df = spark.range(60).selectExpr("id AS k", "-id AS partner")
    joined_df = skew.LookupTable(lookup_df, ["k"]).join(lopsided, "left")
    joined_df.explain("extended")
    assert ("strategy=broadcast" in capsys.readouterr().out) == bool(limit)
    assert (
        joined_df.sort("id").collect()
        == lopsided.join(lookup_df, "k", "left").sort("id").collect()
    )


def test_distance_join_salts_hot_cells(spark, capsys):
    points_df = spark.range(0, 3000, 1, 8).selectExpr(
        "id", "IF(id % 2 = 0, id * 1e-7, id * 1e-2) AS x", "0.001D AS y"
    )
    centres_df = spark.range(5).selectExpr(
        "id AS centre", "id * 3e-3 AS x", "0.001D AS y"
    )
    salted_df = join_points_within_radius(centres_df, points_df, 1000, min_hot_rows=1)
    unsalted_df = join_points_within_radius(centres_df, points_df, 1000)
    salted_df.explain()
    assert "_salt" in capsys.readouterr().out
    assert len(actual := sorted(salted_df.collect())) > 4500 and actual == sorted(
        unsalted_df.collect()
    )
