"""Plan shapes: built-in expressions in the hot path, partial aggregation."""

from __future__ import annotations

from stationlab import jobs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_and_statistics_run_without_python(spark):
    tables = data_dir("sf0.001")
    for df in (
        jobs.monthly_stats(spark, tables),
        jobs.all_station_monthly_stats(spark, tables),
        jobs.hour_snapshot_points(spark, tables),
        jobs.period_rows(spark, tables),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_upsert_combines_before_the_shuffle(spark):
    plan = _plan(jobs.upsert_minute(spark, data_dir("sf0.001")))
    assert "partial_max_by" in plan


def test_label_reports_join_is_salted(spark):
    from stationlab.operators import periods
    from stationlab.sources.feed import read_table

    tables = data_dir("sf0.001")
    runs = read_table(spark, tables, "cluster_runs").select("run_id", *periods.START, *periods.END)
    obs = periods.period_observations(runs, jobs.station_minute_rows(spark, tables), salt=8)
    assert "_salt" in _plan(obs)


def test_requests_prune_the_feed_before_the_upsert(spark):
    tables = data_dir("sf0.001")
    for df in (
        jobs.monthly_stats(spark, tables),
        jobs.hour_snapshot_points(spark, tables),
        jobs.period_rows(spark, tables),
    ):
        plan = _plan(df)
        assert "metar" not in plan
        assert "LeftSemi" in plan
        assert plan.rindex("LeftSemi") > plan.rindex("partial_max_by")
