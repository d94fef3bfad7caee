"""Plan shape: per-ticker work shuffles once and nothing funnels bars through one partition."""

import os

import pytest

from candlewick.plans import daily, intraday, modeling, refresh


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicator_build_shuffles_once(spark, data_root):
    plan = plan_text(daily.all_daily_indicators(spark, os.path.join(data_root, "sf0.01")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("job", [daily.limit_hit_days, daily.rsi14, refresh.build_feature_table,
                                 refresh.build_dashboard_table, intraday.encode_bar_messages,
                                 
                                 modeling.backtest_linear_models])
def test_no_single_partition_stage(spark, data_root, job):
    plan = plan_text(job(spark, os.path.join(data_root, "sf0.01")))
    assert "SinglePartition" not in plan


def test_scan_pushes_filters_and_prunes_columns(spark, data_root):
    plan = plan_text(daily.trailing_window_bars(spark, os.path.join(data_root, "sf0.01")))
    assert "PushedFilters: [IsNotNull(time), IsNotNull(close), GreaterThan(close,0.0)" in plan
    req = plan_text(intraday.minute_bars_for_day(spark, os.path.join(data_root, "sf0.01")))
    assert "GreaterThanOrEqual(time," in req and "LessThan(time," in req
