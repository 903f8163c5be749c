"""The regression's weights against the plain definition of its loss; all rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np

from deliverylens.plans.drivers import FACTORS, cancel_drivers
from tests.fixture import tables


def test_weights_minimise_the_loss_over_orders(spark):
    rng, day = random.Random(5), dt.datetime(2022, 8, 25)
    products = [(1, "a", Decimal("10.00")), (2, "b", None), (3, "c", Decimal("5.00"))]
    orders = [(i, day + dt.timedelta(minutes=rng.randrange(4 * 1440)), rng.choice([None, [], [1], [1, 3, 3], [2, 1], [99], [None]])) for i in range(400)]
    users = [(rng.randrange(60), i, "create_order", time) for i, time, _ in orders]
    cancels = [(u, i, "cancel_order", time) for (u, i, _, time) in users if rng.random() < (0.6 if time.hour > 17 else 0.2)]
    couriers = [(rng.randrange(9), i, "accept_order", time) for i, time, _ in orders if rng.random() < 0.5]
    t = tables(spark, ua=users + cancels, ca=couriers, o=orders + orders[:20], products=products)
    found = {r["factor"]: (r["odds_ratio"], r["std_error"]) for r in cancel_drivers(t).collect()}

    first, prices = {}, {p for p, _, price in products if price is not None}
    for u, _, _, time in users:
        first[u] = min(first.get(u, time), time)
    rows, gone = [], {i for _, i, _, _ in cancels}
    for (i, time, basket), (user, *_) in zip(orders, users):
        same = lambda other: (other.date(), other.hour) == (time.date(), time.hour)
        load = math.log((sum(same(x[1]) for x in orders) + 1) / (len({c for c, _, _, at in couriers if same(at)}) + 1))
        rows.append([1, *[time.hour == h for h in range(24)], math.log(1 + len(basket or [])), any(p not in prices for p in basket or []),
                     first[user].date() >= time.date(), load])
    x, y = np.array(rows, float), np.array([i in gone for i, _, _ in orders], float)
    w = np.log([found[name][0] for name in FACTORS])
    p = 1 / (1 + np.exp(-x @ w))
    assert np.abs(x.T @ (p - y) + w).max() < 1e-6
    curvature = x.T @ (x * (p * (1 - p))[:, None]) + np.eye(len(w))
    assert np.allclose([found[name][1] for name in FACTORS], np.sqrt(np.diag(np.linalg.inv(curvature))))


def test_without_orders_all_odds_are_equal(spark):
    assert {(r["odds_ratio"], r["std_error"]) for r in cancel_drivers(tables(spark, ua=[], ca=[], o=[])).collect()} == {(1.0, 1.0)}
