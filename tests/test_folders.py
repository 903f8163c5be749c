"""Folder tables, and that the refresh jobs open only the blocks of their own orders; all rows are made up."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from deliverylens.plans import reports as rep
from deliverylens.sources.folders import FolderTable
from deliverylens.streaming import refresh
from deliverylens.streaming.ledger import OrderLedger
from tests.fixture import rows, tables, ts


def blocks_read(df) -> set[int]:
    return {int(re.search(r"block=(\d+)", path)[1]) for path in df.inputFiles()}


def test_batches_are_replaced_merged_and_read_by_key(spark, scratch):
    total = lambda df: df.groupBy("block", "name").sum("n").withColumnRenamed("sum(n)", "n")
    table = FolderTable(spark, f"{scratch}/t", "block long, name string, n long", "block", fold=total, most_batches=2)

    def put(batch, *found):
        table.write(spark.createDataFrame(found, "block long, name string, n long"), batch)
        table.tidy([1, 2], batch)

    def get(values, before=None):
        return sorted(tuple(r) for r in total(table.read(values, before)).collect())

    assert get([1]) == []
    put(0, (1, "a", 1), (2, "a", 5), (None, "a", 9))
    put(1, (1, "a", 2))
    put(1, (1, "a", 3))  # again, after a failure
    assert get([1]) == [(1, "a", 4)] and get([1, 2], before=1) == [(1, "a", 1), (2, "a", 5)]
    put(2, (1, "b", 7))
    put(3, (1, "a", 9))  # the batches before it are merged
    put(3, (1, "a", 1))
    assert get([1]) == [(1, "a", 5), (1, "b", 7)] and get([1], before=3) == [(1, "a", 4), (1, "b", 7)]
    assert len(table.read([1]).inputFiles()) == 2 and blocks_read(table.read([2])) == {2}


def test_a_batch_reads_the_blocks_of_its_own_orders(spark, scratch, monkeypatch):
    ua, ca, o = rows()
    t, late = tables(spark, ua=ua, ca=ca, o=o), (1, 7, "cancel_order", ts("09-05", "09:00"))
    refresh.apply_batch(spark, scratch, t.products, 0, t.user_actions, t.courier_actions, t.orders, orders_per_block=2)
    seen, read = {}, FolderTable.read

    def watched(self, values, before=None):
        found = read(self, values, before)
        if self.key == "block":
            seen[self.path.rsplit("/", 1)[1]] = blocks_read(found)
        return found

    monkeypatch.setattr(FolderTable, "read", watched)
    cancel = tables(spark, ua=[late], ca=[], o=[])
    got = refresh.apply_batch(spark, scratch, t.products, 1, cancel.user_actions, cancel.courier_actions, cancel.orders, orders_per_block=2)
    assert got.collect() == rep.gross_profit(tables(spark, ua=[*ua, late], ca=ca, o=o)).collect()
    days = {r[1].date() for r in o if r[0] == 7} | {r[3].date() for r in ca if r[1] == 7}
    theirs = {r[0] // 2 for r in o if r[1].date() in days} | {r[1] // 2 for r in ca if r[3].date() in days}
    assert seen["order_days"] == {7 // 2}
    assert seen["user_actions"] <= theirs < {r[0] // 2 for r in o}


def test_the_ledger_takes_back_what_a_cancelled_order_added(spark, scratch):
    ua, ca, o = rows()
    late = [(1, 7, "cancel_order", ts("09-05", "09:00")), (2, 3, "create_order", ts("09-06", "10:00"))]
    batches = [([r for r in ua if r[1] % 2 == i], [r for r in ca if r[1] % 2 != i], o if i else []) for i in range(2)]
    batches += [(late, ca[:2], o[:1])]
    for i, _ in enumerate(batches):
        for _ in range(1 + (i == 2)):  # the last batch is repeated
            part = tables(spark, *[batches[i][k] for k in range(3)])
            got = refresh.enter_batch(spark, scratch, part.products, i, part.user_actions, part.courier_actions, part.orders,
                                      orders_per_block=3)
            so_far = tables(spark, *[[r for b in batches[:i + 1] for r in b[k]] for k in range(3)])
            assert got.collect() == rep.gross_profit(so_far).collect()


def test_changes_cover_the_batch_alone(spark, scratch):
    day = dt.datetime(2022, 8, 25, 10)
    t = tables(spark, ua=[(1, 1, "create_order", day), (1, 2, "create_order", day)], ca=[(5, 1, "deliver_order", day)], o=[(1, day, [1])])
    ledger = OrderLedger(spark, scratch, orders_per_block=1)
    ledger.changes(0, t.user_actions, t.courier_actions, t.orders, t.products)
    late = tables(spark, ua=[(1, 1, "cancel_order", day)], ca=[], o=[])
    changes = ledger.changes(1, late.user_actions, late.courier_actions, late.orders, t.products)
    assert {(r["order_id"], r["sign"], r["cancelled"]) for r in changes.collect()} == {(1, -1, False), (1, 1, True)}
    assert blocks_read(changes) == {1}
    assert isinstance(changes.where("source = 'order'").first()["value"], Decimal)


def test_new_facts_are_shuffled_once(spark, scratch):
    t = tables(spark)
    changes = OrderLedger(spark, scratch).changes(0, t.user_actions, t.courier_actions, t.orders, t.products)
    assert changes.count() > 0
    assert changes._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_many_rows_of_one_key_are_written_by_several_tasks(spark, scratch):
    table = FolderTable(spark, f"{scratch}/t", "block long, n long", "block")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        table.write(spark.range(0, 200_000, 1, 8).selectExpr("1L AS block", "xxhash64(id) AS n"), 0)
    finally:
        spark.conf.set(size, before)
    found = table.read([1])
    assert found.distinct().count() == 200_000 and len(found.inputFiles()) > 3
