"""A nine-order day-by-day fixture with expected report rows worked out by hand.

All rows are made up for the tests.  Products: bread at the reduced VAT rate,
coffee, and tea priced so that its VAT is a rounding tie.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from deliverylens.sources.tables import DeliveryTables, from_frames


def ts(day: str, hm: str) -> dt.datetime:
    m, d = (int(x) for x in day.split("-"))
    h, mi = (int(x) for x in hm.split(":"))
    return dt.datetime(2022, m, d, h, mi)


# order, user, created, basket, cancelled, courier, accepted, delivered
ORDERS = [
    (1, 1, ("08-31", "10:00"), [1, 2, 2], None, 10, ("08-31", "10:00"), ("08-31", "10:30")),
    (2, 1, ("08-31", "23:50"), [3], None, 10, ("08-31", "23:51"), ("09-01", "00:10")),
    (3, 2, ("08-31", "10:15"), [2], ("09-01", "09:00"), 11, ("08-31", "10:16"), None),
    (4, 2, ("09-01", "10:00"), [1], None, 10, ("09-01", "10:00"), ("09-01", "10:30")),
    (5, 3, ("09-01", "11:00"), [2], None, 10, ("09-01", "11:01"), ("09-01", "11:30")),
    (6, 3, ("09-01", "12:00"), [1, 99], None, 10, ("09-01", "12:01"), ("09-01", "12:30")),
    (7, 1, ("09-01", "13:00"), [], None, 10, ("09-01", "13:01"), ("09-01", "13:30")),
    (8, 1, ("09-02", "10:00"), [2], None, None, None, None),
    (9, 4, ("09-03", "10:00"), [1, 2], None, 12, ("09-03", "10:00"), None),
]

PRODUCTS = [(1, "хлеб", Decimal("55.00")), (2, "кофе", Decimal("100.00")), (3, "чай", Decimal("30.03"))]


def rows():
    ua, ca, o = [], [], []
    for oid, user, created, basket, cancel, courier, accept, deliver in ORDERS:
        o.append((oid, ts(*created), basket))
        ua.append((user, oid, "create_order", ts(*created)))
        if cancel:
            ua.append((user, oid, "cancel_order", ts(*cancel)))
        if accept:
            ca.append((courier, oid, "accept_order", ts(*accept)))
        if deliver:
            ca.append((courier, oid, "deliver_order", ts(*deliver)))
    return ua, ca, o


def tables(spark, ua=None, ca=None, o=None, products=None) -> DeliveryTables:
    base_ua, base_ca, base_o = rows()
    ua = base_ua if ua is None else ua
    ca = base_ca if ca is None else ca
    o = base_o if o is None else o
    products = PRODUCTS if products is None else products
    return from_frames(
        spark.createDataFrame(ua, "user_id long, order_id long, action string, time timestamp_ntz"),
        spark.createDataFrame(ca, "courier_id long, order_id long, action string, time timestamp_ntz"),
        spark.createDataFrame(o, "order_id long, creation_time timestamp_ntz, product_ids array<long>"),
        spark.createDataFrame(products, "product_id long, name string, price decimal(12,2)"))


def d(s: str) -> dt.date:
    m, day = (int(x) for x in s.split("-"))
    return dt.date(2022, m, day)
