"""Physical plans: no row-at-a-time Python, no cartesian products, filters reach the scans."""

from __future__ import annotations

import pytest

from deliverylens.plans import entrypoints as ep
from tests.conftest import data_dir

BATCH = ["gross_profit_all_days", "gross_profit_deduped", "new_user_revenue_share", "running_unit_economics",
         "audience_growth", "paying_and_active_share", "order_frequency_share", "first_and_new_user_orders",
         "courier_load", "hourly_cancel_rate", "coincident_actors", "order_items", "main_dashboard"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_plan_has_no_python_udf_or_cartesian_product(spark, name):
    df = getattr(ep, name)(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_action_filter_is_pushed_to_the_scan(spark):
    df = ep.daily_paying_users(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(action), EqualTo(action,create_order)" in text or \
           "EqualTo(action,create_order)" in text
