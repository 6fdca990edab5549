"""Tests that spatial joins produce scalable physical plans."""

import re

import pytest

from tractile.cli import discover_jobs
from tractile.sources.table import Table


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name: str) -> str:
        discover_jobs()[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffled_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"\) Exchange\nInput .*?: (.*)", plan)
    ]


@pytest.mark.parametrize(
    "name", ["contains_join", "intersects_join", "block_group_neighbours"]
)
def test_spatial_joins_are_equi_joins_with_at_most_one_arrow_udf(plan_of, name):
    plan = plan_of(name)
    assert not any(
        node in plan
        for node in (
            "CartesianProduct",
            "NestedLoop",
            "BatchEvalPython",
            "SinglePartition",
        )
    )
    assert plan.count(") ArrowEvalPython") <= 1


def test_filings_are_pruned_at_scan_and_aggregated_before_join(plan_of):
    plan = plan_of("area_year_rates")
    assert (
        "GreaterThanOrEqual(filing_date,2016-01-01)" in plan
        and "LessThanOrEqual(defendant_address_point.x" in plan
    )
    assert "plaintiff" not in plan and "partial_count" in plan


@pytest.mark.parametrize("name", ["top_filing_areas"])
def test_rankings_apply_partial_top_n_before_shuffle(plan_of, name):
    assert "row_number(), 10, Partial" in plan_of(name)


def test_distant_filings_are_filtered_before_aggregation(plan_of):
    plan = plan_of("area_year_rates")
    assert (
        -1
        < plan.find("FLOOR(((greatest(least(defendant_address_point")
        < plan.find("partial_count")
    )


def test_panel_year_filter_is_pushed_down(plan_of):
    plan = plan_of("area_year_counts")
    assert (
        "GreaterThanOrEqual(filing_date,2016-01-01)" in plan
        and "LessThanOrEqual(filing_date,2023-12-31)" in plan
    )


def test_dissolve_shuffles_fragments_once_for_all_levels_and_never_full_geometries(
    plan_of, monkeypatch
):
    def explain_and_write_empty(table, rows, original_overwrite=Table.overwrite):
        rows.explain("formatted")
        original_overwrite(table, rows.limit(0))

    monkeypatch.setattr(Table, "overwrite", explain_and_write_empty)
    shuffles = shuffled_columns(plan_of("layer_dissolve"))
    (fragment_columns,) = (columns for columns in shuffles if "winding" in columns)
    assert "level" not in fragment_columns and not any(
        "geom" in columns for columns in shuffles
    )
