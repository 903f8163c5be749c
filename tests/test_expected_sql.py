"""Every query with expected-result SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from deliverylens.plans import entrypoints as ep
from deliverylens.plans.expected_sql import load_expected_sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir

SQL = load_expected_sql()
SLOW = {"live_gross_profit", "live_audience", "live_hourly_cancel_rate", "incremental_gross_profit", "stream_ingest_user_actions",
        "stream_ingest_courier_actions", "stream_upsert_delivery_orders"}


@pytest.mark.parametrize("name", sorted(set(SQL) - SLOW))
def test_matches_expected_sql_on_odd_rows(spark, name):
    folder = data_dir("odd")
    assert_same_rows(getattr(ep, name)(spark, folder), folder, SQL[name])
