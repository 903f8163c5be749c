"""Keeping the gross profit report current as rows arrive.

A late ``cancel_order`` rewrites history: it removes its order from the order's
creation day and from every day a courier touched it, so no finite watermark
yields the batch answer.  Two jobs keep the report equal to the batch one:

* :func:`apply_batch` stores the rows of each batch and computes the days again
  that the batch touches.  An index in blocks of neighbouring ``order_id`` says
  which days an order touched, so a batch reads the blocks of its own orders, the
  touched days' rows and the user events of these days' orders, and nothing else.
* :func:`live_gross_profit` streams.  It enters each micro-batch in a ledger
  (:mod:`.ledger`) and changes the daily totals by what the batch's orders add
  now less what they added before.

Both may repeat a batch after a failure: it replaces its own earlier attempt.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deliverylens.functions.money import MONEY
from deliverylens.functions.tariff import DEFAULT_TARIFF
from deliverylens.operators import finance as fin
from deliverylens.plans.reports import GROSS_PROFIT_COLUMNS, profit_columns
from deliverylens.sources.folders import FolderTable
from deliverylens.sources.schemas import SCHEMAS
from deliverylens.streaming.changes import run_on_changes
from deliverylens.streaming.ledger import ORDERS_PER_BLOCK, OrderLedger, block_of
from deliverylens.streaming.versions import read_latest_version, write_version

DAILY_SCHEMA = "date date, revenue decimal(38,2), costs decimal(38,2), tax decimal(38,2)"


class History:
    """The rows applied so far: orders and courier events by day; user events, and each order's days, by block of orders."""

    def __init__(self, spark: SparkSession, root: str, orders_per_block: int = ORDERS_PER_BLOCK):
        def table(name: str, key: str, kind: str, schema) -> FolderTable:
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
            return FolderTable(spark, os.path.join(root, "store", name), f"{columns}, {key} {kind}", key)

        self.orders_per_block = orders_per_block
        self.orders = table("delivery_orders", "date", "date", SCHEMAS["delivery_orders"])
        self.courier_actions = table("courier_actions", "date", "date", SCHEMAS["courier_actions"])
        self.user_actions = table("user_actions", "block", "long", SCHEMAS["user_actions"])
        self.order_days = FolderTable(spark, os.path.join(root, "store", "order_days"), "order_id long, date date, block long",
                                      "block", fold=DataFrame.distinct)

    def blocks(self, order_ids: DataFrame) -> list[int]:
        """The blocks of some orders: one number for each million neighbouring ids."""
        return [r["block"] for r in order_ids.select(self.block()).distinct().collect() if r["block"] is not None]

    def block(self) -> F.Column:
        return block_of("order_id", self.orders_per_block).alias("block")

    def add(self, batch_id: int, user_actions: DataFrame, courier_actions: DataFrame, orders: DataFrame) -> None:
        """Store a batch, replacing an earlier attempt."""
        orders = orders.withColumn("date", F.to_date("creation_time"))
        courier_actions = courier_actions.withColumn("date", F.to_date("time"))
        self.orders.write(orders, batch_id)
        self.courier_actions.write(courier_actions, batch_id)
        self.user_actions.write(user_actions.withColumn("block", self.block()), batch_id)
        days = orders.select("order_id", "date").unionByName(courier_actions.select("order_id", "date")).distinct()
        self.order_days.write(days.withColumn("block", self.block()), batch_id)

    def touched_days(self, order_ids: DataFrame, upto: int) -> list:
        """Every day on which one of the orders was created or had a courier event."""
        rows = self.order_days.read(self.blocks(order_ids), upto + 1).join(order_ids, "order_id", "left_semi")
        return [r["date"] for r in rows.select("date").distinct().collect()]

    def of_days(self, days: list, upto: int) -> tuple[DataFrame, DataFrame, DataFrame]:
        """User events, courier events and orders of the orders seen on ``days``; the last two on these days alone."""
        orders, courier_actions = self.orders.read(days, upto + 1), self.courier_actions.read(days, upto + 1)
        ids = orders.select("order_id").unionByName(courier_actions.select("order_id")).distinct()
        users = self.user_actions.read(self.blocks(ids), upto + 1).join(ids, "order_id", "left_semi")
        return users, courier_actions, orders

    def tidy(self, days: list, blocks: list[int], upto: int) -> None:
        """Merge the folders of days and blocks that many batches have touched."""
        for table in (self.orders, self.courier_actions):
            table.tidy(days, upto)
        for table in (self.user_actions, self.order_days):
            table.tidy(blocks, upto)


def latest_daily(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The newest version of the daily table (optionally older than version ``before``)."""
    return read_latest_version(spark, os.path.join(root, "daily"), DAILY_SCHEMA, before)


def apply_batch(spark: SparkSession, root: str, products: DataFrame, batch_id: int,
                user_actions: DataFrame, courier_actions: DataFrame, orders: DataFrame,
                tariff=DEFAULT_TARIFF, orders_per_block: int = ORDERS_PER_BLOCK) -> DataFrame:
    """Apply one batch of rows and return the refreshed gross profit report.

    Batches are numbered in the order in which they are first applied.
    """
    history = History(spark, root, orders_per_block)
    history.add(batch_id, user_actions, courier_actions, orders)
    touched = (user_actions.select("order_id").unionByName(courier_actions.select("order_id"))
               .unionByName(orders.select("order_id")).distinct())
    days = history.touched_days(touched, batch_id)
    users, couriers, created = history.of_days(days, batch_id)
    sales = fin.daily_sales(users, created, products)
    fresh = (sales.join(fin.daily_costs(users, couriers, created, tariff), "date", "left")
             .select("date", "revenue", "costs", "tax"))
    kept = latest_daily(spark, root, before=batch_id).filter(~F.col("date").isin(days)).select("date", "revenue", "costs", "tax")
    daily = kept.unionByName(fresh).select("date", *[F.col(c).cast(MONEY).alias(c) for c in ("revenue", "costs", "tax")])
    write_version(daily, os.path.join(root, "daily"), batch_id)
    history.tidy(days, history.blocks(touched), batch_id)
    return report(spark, root)


def report(spark: SparkSession, root: str) -> DataFrame:
    """The gross profit report over everything applied so far."""
    daily = latest_daily(spark, root).select("date", "revenue", "costs", "tax")
    return profit_columns(daily).select(GROSS_PROFIT_COLUMNS).orderBy("date")


_TOTALS = {"orders": "long", "priced_orders": "long", "valued_orders": "long", "revenue": "decimal(38,2)", "tax": "decimal(38,2)",
           "served_orders": "long", "delivered": "long", "couriers": "long"}
TOTALS_SCHEMA = "date date, " + ", ".join(f"{name} {kind}" for name, kind in _TOTALS.items())


def _added_up(totals: DataFrame) -> DataFrame:
    return totals.groupBy("date").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in _TOTALS.items()])


def day_changes(states: DataFrame) -> DataFrame:
    """What live orders add to each day's totals, from the ledger's changes."""
    def signed(condition: F.Column | str) -> F.Column:
        return F.sum(F.when(F.expr(condition) if isinstance(condition, str) else condition, F.col("sign")).otherwise(0))

    order_days = states.where("user_rows > 0 and not cancelled").groupBy("sign", "order_id", "date").agg(
        F.max("user_rows").cast("decimal(18,0)").alias("times"), F.max(F.col("source") == "order").alias("created"),
        F.max(F.col("source") == "courier").alias("served"), F.sum("delivers").alias("delivers"),
        *[F.sum(c).alias(c) for c in ("units", "value", "tax")])
    money = [F.coalesce(F.sum(F.col("sign") * F.col(c) * F.col("times")), F.lit(0)).cast(MONEY).alias(name)
             for c, name in (("value", "revenue"), ("tax", "tax"))]
    return order_days.groupBy("date").agg(
        signed("created").alias("orders"), signed("created and units > 0").alias("priced_orders"),
        signed("value is not null").alias("valued_orders"), *money, signed("served").alias("served_orders"),
        signed("delivers > 0").alias("delivered")).withColumn("couriers", F.lit(0))


def courier_day_changes(states: DataFrame) -> DataFrame:
    """By how many delivered live orders each courier's days change (``date, courier_id, delivered``)."""
    return (states.where("source = 'courier' and delivers > 0 and user_rows > 0 and not cancelled")
            .select("sign", "order_id", "date", F.col("actor_id").alias("courier_id")).distinct()
            .groupBy("date", "courier_id").agg(F.sum("sign").alias("delivered")).where("delivered <> 0"))


def _deliveries(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date", "courier_id").agg(F.sum("delivered").alias("delivered"))


def enter_batch(spark: SparkSession, root: str, products: DataFrame, batch_id: int, user_actions: DataFrame,
                courier_actions: DataFrame, orders: DataFrame, tariff=DEFAULT_TARIFF,
                orders_per_block: int = ORDERS_PER_BLOCK) -> DataFrame:
    """Enter one batch in the ledger below ``root`` and return the gross profit report with its changes.

    A courier earns the bonus of a day from a number of deliveries on, so these are
    kept per courier and day; everything else is a sum over orders.
    """
    states = OrderLedger(spark, root, orders_per_block).changes(batch_id, user_actions, courier_actions, orders, products).persist()
    couriers = FolderTable(spark, os.path.join(root, "courier_days"), "date date, courier_id long, delivered long", "date",
                           fold=_deliveries)
    couriers.write(courier_day_changes(states), batch_id)
    before = read_latest_version(spark, os.path.join(root, "totals"), TOTALS_SCHEMA, batch_id)
    changes = day_changes(states)
    days = [r["date"] for r in changes.select("date").distinct().collect()]
    bonuses = (_deliveries(couriers.read(days, batch_id + 1)).where(F.col("delivered") >= tariff.bonus_threshold)
               .groupBy("date").agg(F.count("*").alias("couriers")))
    recounted = before.withColumn("couriers", F.when(F.col("date").isin(days), 0).otherwise(F.col("couriers")))
    totals = _added_up(recounted.unionByName(changes).unionByName(bonuses, allowMissingColumns=True))
    write_version(totals, os.path.join(root, "totals"), batch_id)
    couriers.tidy(days, batch_id)
    states.unpersist()
    return profit_of(read_latest_version(spark, os.path.join(root, "totals"), TOTALS_SCHEMA), tariff)


def profit_of(totals: DataFrame, tariff=DEFAULT_TARIFF) -> DataFrame:
    """The gross profit report from daily totals; a day without a courier event has no costs."""
    days = totals.where("priced_orders > 0").withColumn("delivered", F.when(F.col("served_orders") > 0, F.col("delivered")))
    return profit_columns(days.select("date", F.when(F.col("valued_orders") > 0, F.col("revenue")).alias("revenue"),
                                      fin.costs_of(tariff).alias("costs"),
                                      F.when(F.col("valued_orders") > 0, F.col("tax")).alias("tax"))).orderBy("date")


def live_gross_profit(spark: SparkSession, sources: dict[str, str], products: DataFrame, root: str,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True, tariff=DEFAULT_TARIFF, orders_per_block: int = ORDERS_PER_BLOCK) -> StreamingQuery:
    """Streaming job keeping the gross profit report under ``root`` current."""
    def apply(batch_id: int, *rows: DataFrame) -> None:
        out = enter_batch(spark, root, products, batch_id, *rows, tariff, orders_per_block)
        write_version(out, os.path.join(root, "report"), batch_id)

    return run_on_changes(spark, sources, apply, checkpoint, max_files_per_trigger, available_now)


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """The report table written by :func:`live_gross_profit` after its latest micro-batch."""
    schema = profit_of(spark.createDataFrame([], TOTALS_SCHEMA)).schema
    return read_latest_version(spark, os.path.join(root, "report"), schema).select(GROSS_PROFIT_COLUMNS).orderBy("date")
