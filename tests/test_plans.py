"""The physical plans keep their intended shape: one shuffle of the panel
by symbol, broadcast joins to calendar-bounded tables, no Python rows."""

import os

from trendscan import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_factor_history_shuffles_the_panel_once(spark, data_dir):
    plan = _plan(catalog.factor_history(spark, os.path.join(data_dir, "sf0.001")))
    stock_exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(code" in line]
    # one for the stock panel, one for the benchmark series
    assert len(stock_exchanges) == 2
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_screens_stay_in_the_jvm(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for job in (catalog.trend_screen, catalog.screen_every_date, catalog.validate_responses, catalog.latest_landed_bars):
        plan = _plan(job(spark, folder))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_snapshot_scan_reads_recent_dates_only(spark, data_dir):
    df = catalog.factor_snapshot(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(dt," in plan


def test_keep_latest_combines_before_its_shuffle(spark, data_dir):
    plan = _plan(catalog.latest_landed_bars(spark, os.path.join(data_dir, "sf0.001")))
    lines = plan.splitlines()
    partial = [i for i, line in enumerate(lines) if "partial_max_by" in line]
    exchange = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(dt" in line]
    # the plan prints top-down: the partial aggregate sits below (after) the exchange
    assert partial and exchange and min(partial) > min(exchange)


def test_fetch_health_combines_before_its_shuffle(spark, data_dir):
    plan = _plan(catalog.fetch_health(spark, os.path.join(data_dir, "sf0.001")))
    assert "partial_count" in plan and "partial_max_by" in plan
