"""Refresh and streaming jobs when a result is empty, and order upserts with changed rows; all rows are made up."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from deliverylens.sources.schemas import SCHEMAS
from deliverylens.streaming import hourly, ingest, refresh

DAY = dt.datetime(2022, 8, 25, 10)
LATER = dt.datetime(2022, 8, 27, 10)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_a_cancel_that_empties_the_report_is_not_forgotten(spark, scratch):
    products = frame(spark, "products", [(1, "bread", Decimal("10.00"))])

    def apply(batch, users, orders):
        out = refresh.apply_batch(spark, scratch, products, batch, frame(spark, "user_actions", users),
                                  frame(spark, "courier_actions", []), frame(spark, "delivery_orders", orders))
        return [(r["date"], r["revenue"]) for r in out.collect()]

    assert apply(0, [(1, 1, "create_order", DAY)], [(1, DAY, [1])]) == [(DAY.date(), Decimal("10.00"))]
    assert apply(1, [(1, 1, "cancel_order", LATER)], []) == []
    assert apply(2, [(2, 2, "create_order", LATER)], [(2, LATER, [1])]) == [(LATER.date(), Decimal("10.00"))]


def sources(spark, scratch, users):
    for name, rows in (("user_actions", users), ("courier_actions", []), ("delivery_orders", [])):
        frame(spark, name, rows).coalesce(1).write.parquet(os.path.join(scratch, name))
    return {name: os.path.join(scratch, name) for name in ("user_actions", "courier_actions", "delivery_orders")}


def test_streams_without_revenue_or_orders(spark, scratch):
    paths = sources(spark, scratch, [(1, 1, "create_order", DAY)])
    products = frame(spark, "products", [])
    refresh.live_gross_profit(spark, paths, products, f"{scratch}/a", f"{scratch}/a/checkpoint").awaitTermination()
    assert refresh.read_report(spark, f"{scratch}/a").count() == 0
    hourly.live_hourly_cancel_rate(spark, paths, f"{scratch}/b", f"{scratch}/b/checkpoint").awaitTermination()
    assert hourly.read_report(spark, f"{scratch}/b").count() == 0


def test_a_log_without_valid_rows(spark, scratch):
    paths = sources(spark, scratch, [(1, 1, "Create Order", DAY)])
    for kind in ("user_actions", "courier_actions"):
        ingest.ingest_log(spark, paths[kind], f"{scratch}/clean", kind, f"{scratch}/checkpoint-{kind}").awaitTermination()
        assert ingest.read_clean_log(spark, f"{scratch}/clean", kind).count() == 0


def test_an_unreadable_store_is_not_taken_for_an_empty_one(spark, scratch):
    with open(f"{scratch}/part-0.parquet", "wb") as file:
        file.write(b"no parquet file" * 10)
    with pytest.raises(Exception):
        ingest.read_if_exists(spark, scratch)


@pytest.mark.parametrize("compact_every", [1, 20])
def test_the_last_arriving_order_row_wins(spark, scratch, compact_every):
    source = f"{scratch}/orders"
    for i, rows in enumerate([[(1, DAY, [1]), (2, DAY, [5]), (1, DAY, [2])], [(1, DAY, [3]), (1, LATER, [4])]]):
        frame(spark, "delivery_orders", rows).coalesce(1).write.mode("append").parquet(source)
        ingest.upsert_orders(spark, source, f"{scratch}/t", f"{scratch}/checkpoint", compact_every=compact_every).awaitTermination()
        found = {r["order_id"]: (r["creation_time"], r["product_ids"]) for r in ingest.read_order_table(spark, f"{scratch}/t").collect()}
        assert found == {1: (DAY, [2]) if i == 0 else (LATER, [4]), 2: (DAY, [5])}
