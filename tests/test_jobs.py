"""Tests common to all jobs: the CLI, empty input handling and query plan structure."""

import pytest
from tickerloom import cli
from tickerloom.plans import prices
from tickerloom.plans.inputs import read_features
from tickerloom.sources.tables import Table

DATABASE_JOBS = ["forecast_database_prices", "database_features"]
EMPTY_INPUT_ROW_COUNTS = {"feature_correlation": 169, "approx_load_coverage": 1}


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name", [name for name in cli.JOBS if name not in DATABASE_JOBS]
)
def test_jobs_handle_empty_input_and_avoid_cross_joins_and_python_udfs(
    job_result, empty_dir, name
):
    plan, rows = job_result(name, empty_dir)
    assert not any(
        operator in plan
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
    )
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    ("name", "step"), [("risk_report", "Groups"), ("stream_indicators", "CoGroups")]
)
def test_recorded_plans_include_materialized_stages(job_result, empty_dir, name, step):
    assert f"FlatMap{step}InArrow" in job_result(name, empty_dir)[0]


def test_features_use_two_shuffles_with_map_side_deduplication(
    spark, sample_dir, capsys
):
    plan = get_query_plan(read_features(spark, sample_dir), capsys)
    assert plan.count(") Exchange") == 2 and plan.count(") FlatMapGroupsInArrow") == 1
    assert plan.index("Partial") < plan.index(") Exchange") and "loaded_at" not in plan


def test_symbol_filter_is_pushed_down_to_scan(spark, sample_dir, capsys):
    assert "PushedFilters: [In(symbol" in get_query_plan(
        prices.scan_prices(spark, sample_dir), capsys
    )
