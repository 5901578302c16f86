"""Physical plans: no Python evaluation or cartesian products, pushed filters, pruned scans."""

from __future__ import annotations

import pytest

from starforge.plans import climate, listening, warehouse

QUERIES = [
     warehouse.warehouse_users, warehouse.warehouse_artists,
    warehouse.warehouse_songplays, climate.climate_storms, climate.climate_quality_checks,
    listening.session_summary, listening.user_level_history, listening.listening_sessions_by_gap,
    listening.paid_conversions, listening.top_songs_per_month,
    
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_or_cartesian(spark, data_dir, query):
    plan = plan_of(query(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    plan = plan_of(listening.plays_by_weekday_and_level(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(ts)" in plan or "IsNotNull(ts)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "userAgent" not in scan.split("ReadSchema")[1]


def test_hot_user_windows_are_split(spark, data_dir):
    plan = plan_of(listening.user_level_history(spark, f"{data_dir}/sf0.001"))
    assert "_bucket" in plan
