"""Refreshed distinct counts and first orders after late cancels and repeated batches; all rows are made up."""

from __future__ import annotations

from deliverylens.operators import audience as aud
from deliverylens.operators import couriers as cour
from deliverylens.streaming import audience
from tests.fixture import rows, tables, ts


def test_counts_and_first_orders_follow_late_cancels(spark, scratch):
    ua, ca, o = rows()
    # User 1's first order is cancelled days later, and so is user 4's only one.
    late = [(1, 1, "cancel_order", ts("09-06", "09:00")), (4, 9, "cancel_order", ts("09-06", "10:00"))]
    batches = [([r for r in ua if r[1] % 2], [r for r in ca if r[1] < 5], o), ([r for r in ua if not r[1] % 2], [r for r in ca if r[1] >= 5], []),
               (late, [], []), (late, [], [])]
    for i, (users, couriers, orders) in enumerate(batches):
        part = tables(spark, ua=users, ca=couriers, o=orders)
        number = min(i, 2)  # the last batch is repeated
        got = audience.refresh(spark, scratch, number, part.user_actions, part.courier_actions, part.orders, orders_per_block=2)
        if i < 2:
            continue
        full = tables(spark, ua=ua + late, ca=ca, o=o)
        want = [(aud.daily_paying_users(full.user_actions), "paying_users"), (cour.daily_active_couriers(full.courier_actions), "active_couriers"),
                (cour.daily_engaged_couriers(full.user_actions, full.courier_actions, full.orders).withColumnRenamed("couriers", "engaged_couriers"),
                 "engaged_couriers"), (aud.daily_new_payers(full.user_actions), "new_payers")]
        found = got.collect()
        for frame, column in want:
            assert {r["date"]: r[column] for r in found if r[column]} == {r["date"]: r[column] for r in frame.collect()}, column
        firsts = audience.first_order_dates(spark, scratch).collect()
        assert sorted(map(tuple, firsts)) == sorted(map(tuple, aud.first_order_date(full.user_actions).collect()))
        days = [r["date"] for r in found]
        assert audience.distinct_over(spark, scratch, "paying_users", days) == len(firsts) == 3
