"""Fleet planning and customer figures with rows worked out by hand; the orders are those of the fixture."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from deliverylens.operators.reconcile import order_faults
from deliverylens.plans import planning
from tests.fixture import d, tables


def test_idle_time_counts_gaps_within_a_day(spark):
    got = {(r.courier_id, r.date): (r.gaps, r.idle_minutes, r.longest_minutes)
           for r in planning.courier_idle_time(tables(spark).courier_actions).collect()}
    assert got == {(10, d("08-31")): (1, 801.0, 801.0),  # 10:30 to 23:51
                   (10, d("09-01")): (4, 683.0, 590.0),  # from 00:10 to 10:00, then three times 31 minutes
                   (11, d("08-31")): (0, 0.0, None), (12, d("09-03")): (0, 0.0, None)}


def test_idle_time_goes_once_through_a_busy_hour(spark):
    # A frame up to the last row is read anew for every row: with one very busy courier that takes the square of their events.
    plan = planning.courier_idle_time(tables(spark).courier_actions)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_dispatch_plan_equals_a_replayed_queue(spark, scratch):
    # Made-up trips on a grid of five minutes, so that many start and end together; some last past midnight.
    rng, start = random.Random(5), dt.datetime(2022, 9, 1, 20)
    rows = []
    for order in range(300):
        begin = start + dt.timedelta(minutes=5 * rng.randrange(100))
        end = begin + dt.timedelta(minutes=5 * rng.randrange(12))
        rows += [(rng.randrange(9), order, "accept_order", begin), (rng.randrange(9), order, "deliver_order", end)] * rng.choice((1, 1, 2))
    rows += [(1, 900, "accept_order", start), (1, 901, "deliver_order", start), (1, 902, "Accept_Order", start)]
    trips = defaultdict(list)
    for order in range(300):
        begin, end = (min(r[3] for r in rows if r[1:3] == (order, action)) for action in ("accept_order", "deliver_order"))
        if begin < end:
            trips[begin.date()].append((begin, order, end))
    expected = {}
    for date, day in trips.items():
        couriers = max(sum(b <= t < e for b, _, e in day) for t, _, _ in day)
        line, out = list(range(1, couriers + 1)), []
        for begin, order, end in sorted(day):
            back = sorted(x for x in out if x[0] <= begin)
            out = [x for x in out if x[0] > begin]
            line += [courier for _, _, courier in back]
            courier = line.pop(0)
            out.append((end, order, courier))
            expected[order] = (date, order, begin, end, courier, couriers)
    got = planning.dispatch_plan(tables(spark, ca=rows).courier_actions, scratch + "/plan").collect()
    assert len(got) == len(expected) and {r.order_id: tuple(r) for r in got} == expected
    assert planning.dispatch_plan(tables(spark).courier_actions.limit(0), scratch + "/empty").count() == 0


def test_shortage_by_hour(spark):
    got = {r.hour: tuple(r)[1:] for r in planning.courier_shortage_by_hour(tables(spark)).collect()}
    assert got[dt.datetime(2022, 8, 31, 10)] == (2, 1, 50, 0.5, 1, 1)
    assert got[dt.datetime(2022, 9, 1, 0)] == (0, 0, None, None, 1, 1)  # a trip from the evening before
    assert got[dt.datetime(2022, 9, 2, 10)] == (1, 0, 0, None, 0, 0)


def test_faults_of_single_orders(spark):
    got = {(r.order_id, r.fault) for r in order_faults(tables(spark)).collect()}
    assert got == {(6, "unpriced_item"), (7, "empty_basket")}


def test_forecast_uses_only_earlier_days(spark):
    def forecast(last_day_orders: int) -> list:
        times = [(day, hour) for day, n in ((1, 10), (2, 20), (3, last_day_orders)) for hour in (9, 18) for _ in range(n)]
        rows = [(i, dt.datetime(2022, 9, day, hour, 5), [1]) for i, (day, hour) in enumerate(times)]
        return planning.hourly_order_forecast(tables(spark, o=rows + rows[:3]).orders).collect()

    few, many = forecast(1), forecast(50)
    assert len(few) == 48 and [r.forecast for r in few[:24]] == [r.forecast for r in many[:24]]
    assert {r.hour: r.forecast for r in few[:24] if r.forecast} == {9: 30.0, 18: 30.0}  # 20, 40, so 60
    assert [r.actual for r in many if r.actual] == [50, 50] and many[24].actual is None
    assert planning.hourly_order_forecast(tables(spark).orders.limit(0)).count() == 0
