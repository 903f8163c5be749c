"""Properties of the reports over randomly generated small tables.

All rows are made up for the tests: a few users, couriers and products,
orders with random baskets (including empty, NULL and unknown ids), cancels
at any later time, and accepts and deliveries that may cross midnight.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from deliverylens.plans import reports as rep
from deliverylens.sources.tables import from_frames

START = dt.datetime(2022, 8, 28)
PRODUCTS = [(1, "хлеб", Decimal("55.00")), (2, "кофе", Decimal("100.00")), (3, "чай", Decimal("30.03")),
            (4, "сыр", None), (5, "молоко", Decimal("0.00"))]

order_st = st.tuples(
    st.integers(1, 6),                                   # user
    st.integers(0, 6 * 24 * 60),                         # minutes after START
    st.one_of(st.none(), st.lists(st.integers(1, 7), max_size=5)),  # basket; 6 and 7 are unknown ids
    st.one_of(st.none(), st.integers(1, 5 * 24 * 60)),   # cancel delay, minutes
    st.one_of(st.none(), st.integers(1, 4)),             # courier
    st.integers(0, 5),                                   # minutes to accept
    st.one_of(st.none(), st.integers(10, 90)),           # minutes from accept to delivery
    st.integers(1, 2),                                   # create rows (a re-sent event gives 2)
)


def build(spark, orders):
    ua, ca, o = [], [], []
    for oid, (user, minute, basket, cancel, courier, to_accept, to_deliver, creates) in enumerate(orders, 1):
        created = START + dt.timedelta(minutes=minute)
        o.append((oid, created, basket))
        for _ in range(creates):
            ua.append((user, oid, "create_order", created))
        if cancel is not None:
            ua.append((user, oid, "cancel_order", created + dt.timedelta(minutes=cancel)))
        if courier is not None:
            accepted = created + dt.timedelta(minutes=to_accept)
            ca.append((courier, oid, "accept_order", accepted))
            if to_deliver is not None:
                ca.append((courier, oid, "deliver_order", accepted + dt.timedelta(minutes=to_deliver)))
    return ua, ca, o


def tables(spark, ua, ca, o, partitions=None):
    frames = [
        spark.createDataFrame(ua, "user_id long, order_id long, action string, time timestamp_ntz"),
        spark.createDataFrame(ca, "courier_id long, order_id long, action string, time timestamp_ntz"),
        spark.createDataFrame(o, "order_id long, creation_time timestamp_ntz, product_ids array<long>"),
        spark.createDataFrame(PRODUCTS, "product_id long, name string, price decimal(12,2)"),
    ]
    if partitions:
        frames = [f.repartition(partitions) for f in frames]
    return from_frames(*frames)


SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(order_st, min_size=1, max_size=25))
def test_new_and_old_shares_sum_to_100(spark, orders):
    for r in rep.new_user_revenue_share(tables(spark, *build(spark, orders))).collect():
        if r["new_users_revenue_share"] is not None:
            assert r["new_users_revenue_share"] + r["old_users_revenue_share"] == 100


@SETTINGS
@given(st.lists(order_st, min_size=1, max_size=25), st.integers(0, 24))
def test_cancelling_never_raises_revenue(spark, orders, pick):
    ua, ca, o = build(spark, orders)
    before = {r["date"]: r["revenue"] for r in rep.gross_profit(tables(spark, ua, ca, o)).collect()}
    oid = pick % len(o) + 1
    ua2 = ua + [(99, oid, "cancel_order", START + dt.timedelta(days=9))]
    after = {r["date"]: r["revenue"] for r in rep.gross_profit(tables(spark, ua2, ca, o)).collect()}
    assert set(after) <= set(before)
    for day, revenue in after.items():
        if revenue is not None and before[day] is not None:
            assert revenue <= before[day]


@SETTINGS
@given(st.lists(order_st, min_size=1, max_size=25))
def test_repartitioning_changes_nothing(spark, orders):
    rows = build(spark, orders)
    for build_report in (rep.gross_profit, rep.courier_load, rep.audience_growth, rep.paying_and_active_share):
        assert build_report(tables(spark, *rows)).collect() == build_report(tables(spark, *rows, partitions=7)).collect()


@SETTINGS
@given(st.lists(order_st, min_size=1, max_size=25))
def test_first_orders_sum_to_distinct_payers(spark, orders):
    ua, ca, o = build(spark, orders)
    cancelled = {r[1] for r in ua if r[2] == "cancel_order"}
    payers = {r[0] for r in ua if r[2] == "create_order" and r[1] not in cancelled}
    report = rep.first_and_new_user_orders(tables(spark, ua, ca, o)).collect()
    assert sum(r["first_orders"] for r in report) == len(payers)


@SETTINGS
@given(st.lists(order_st, min_size=1, max_size=25))
def test_profit_and_new_user_reports_agree_on_revenue_with_single_events(spark, orders):
    single = [(u, m, b, None, c, a, d, 1) for (u, m, b, _, c, a, d, _) in orders]
    t = tables(spark, *build(spark, single))
    profit = {r["date"]: r["revenue"] for r in rep.gross_profit(t).collect()}
    split = {r["date"]: r["revenue"] for r in rep.new_user_revenue_share(t).collect()}
    assert profit == split
