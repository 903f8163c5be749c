"""Approximate aggregates stay within 2% of their exact values."""

from __future__ import annotations

import datetime as dt

from deliverylens.operators import audience as aud
from deliverylens.operators import couriers as cour
from deliverylens.sources.tables import load_tables
from tests.conftest import data_dir
from tests.fixture import tables


def test_approx_paying_users_within_two_percent(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    approx = {r["date"]: r["paying_users_estimate"]
              for r in aud.approx_daily_paying_users(t.user_actions).collect()}
    exact = {r["date"]: r["paying_users"] for r in aud.daily_paying_users(t.user_actions).collect()}
    exact[None] = aud.live_create_rows(t.user_actions).select("user_id").distinct().count()
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.02 * v, (k, approx[k], v)


def test_delivery_quantiles_within_two_percent(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    minutes = cour.delivered_orders(t.user_actions, t.courier_actions, t.orders).toPandas()
    got = {r["date"]: r for r in cour.delivery_time_quantiles(t.user_actions, t.courier_actions, t.orders).collect()}
    for day, grp in minutes.groupby("date"):
        values = sorted(grp["minutes"])
        n = len(values)
        for q, col in ((0.5, "p50_minutes"), (0.9, "p90_minutes")):
            exact = next(v for i, v in enumerate(values, 1) if i >= q * n)
            assert abs(got[day][col] - exact) <= 0.02 * exact, (day, q, got[day][col], exact)
        assert got[day]["delivered_orders"] == n


def test_daily_delivery_time_crossing_midnight_stays_on_creation_day(spark):
    t = tables(spark)
    got = {r["date"]: r for r in cour.daily_delivery_time(t.user_actions, t.courier_actions, t.orders).collect()}
    assert got[dt.date(2022, 8, 31)]["max_minutes"] == 30.0
